"""Queries on the outputs of earlier runs: the patient table and the rows of a results CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.functions import stages
from oncostage.operators.results import conform_result_rows, join_keywords
from oncostage.operators.summaries import count_subtypes_by_year
from oncostage.queries.inputs import QueryInputs


def _restage(data: QueryInputs, table: stages.StageTable) -> DataFrame:
    patients = data.stored_patients.withColumns(
        {axis: stages.normalize_category(axis, axis) for axis in "tnm"}
    )
    return patients.select(
        "ipp", table(patients["t"], patients["n"], patients["m"]).alias("stage")
    )


def stage_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage each patient from their stored T, N and M using the general staging table."""
    return _restage(QueryInputs(spark, data_dir), stages.general_stage)


def stage_breast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage each patient from their stored T, N and M using the breast staging table."""
    return _restage(QueryInputs(spark, data_dir), stages.breast_stage)


def stage_melanoma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage each patient from their stored T, N and M using the melanoma staging table."""
    return _restage(QueryInputs(spark, data_dir), stages.melanoma_stage)


def subtype_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored patients by diagnosis year, lobular histology and receptor subtype."""
    return count_subtypes_by_year(QueryInputs(spark, data_dir).stored_patients)


def conform_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the string columns of a results CSV for loading."""
    return join_keywords(conform_result_rows(QueryInputs(spark, data_dir).result_rows))


def normalize_stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each result row's free-form stage to the labels used by the patient and count tables."""
    return QueryInputs(spark, data_dir).result_rows.select(
        "line_no",
        stages.normalize_stage("stage").alias("table_stage"),
        stages.count_label("stage").alias("count_stage"),
    )
