"""Queries on the registry and the cohort list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from oncostage.operators.cohorts import audit_intake, define_invasive_breast_cohort
from oncostage.plans.cohorts import build_working_set, export_cohort
from oncostage.queries.inputs import BREAST_COHORT, QueryInputs


def cohort_c50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each patient's first invasive breast diagnosis since 2015 as JSON and read it back."""
    data = QueryInputs(spark, data_dir)
    return export_cohort(
        data.diagnoses, define_invasive_breast_cohort(), data.new_path("cohort")
    )


def cohort_breast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each patient's first invasive or in-situ breast diagnosis since 2020 as JSON and read it back."""
    data = QueryInputs(spark, data_dir)
    return export_cohort(data.diagnoses, BREAST_COHORT, data.new_path("cohort"))


def cohort_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organ and diagnosis date from each patient's last record in the cohort list."""
    return QueryInputs(spark, data_dir).cohort_list


def cohort_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invasive breast cohort's reports to a working set table and read them back."""
    data = QueryInputs(spark, data_dir)
    working_set = build_working_set(
        data.diagnoses,
        data.archive,
        define_invasive_breast_cohort(),
        data.new_table("working_set"),
    )
    return working_set.select(
        "metadata_file", "ipp", "pdf_present", length("text").alias("text_length")
    )


def registry_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry rows included in the invasive breast cohort, and the excluded rows by reason."""
    return audit_intake(
        QueryInputs(spark, data_dir).diagnoses, define_invasive_breast_cohort()
    )
