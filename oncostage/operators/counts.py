"""Lobular breast cancer counts by year (`annee`) and stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    year,
)

from oncostage.functions.stages import STAGES, UNKNOWN
from oncostage.operators.biomarkers import is_lobular

ALL = "ALL"
COUNT_LABELS = [ALL, *STAGES.labels, UNKNOWN]
COUNT_COLUMN = "cancer_lobulaire_count"


def select_lobular_cases(
    patients: DataFrame, stage_label: Column, cohort: DataFrame
) -> DataFrame:
    """Return `ipp`, `annee` and `stage` for the cohort's lobular patients, one row per patient and `stage_label`."""
    patient_stages = (
        patients.where(is_lobular())
        .select("ipp", stage_label.alias("stage"))
        .distinct()
    )
    return patient_stages.join(
        cohort.select("ipp", year("date_diag_tkc").alias("annee")), "ipp"
    )


def build_zero_counts(spark: SparkSession, years: range) -> DataFrame:
    """Build a zero-filled count table with one row per year and label."""
    return spark.range(years.start, years.stop, numPartitions=1).select(
        col("id").cast("int").alias("annee"),
        explode(lit(COUNT_LABELS)).alias("stage"),
        lit(0).alias(COUNT_COLUMN),
    )


def count_cases(cases: DataFrame, years: range) -> DataFrame:
    """Count distinct patients per year and label, including zeros. Labels not in `COUNT_LABELS` count only in ALL."""
    patient_counts = (
        cases.withColumn("stage", explode(array(lit(ALL), "stage")))
        .groupBy("annee", "stage")
        .agg(count_distinct("ipp").cast("int").alias("patients"))
    )
    dense_counts = build_zero_counts(cases.sparkSession, years).join(
        patient_counts, ["annee", "stage"], "left"
    )
    return dense_counts.select(
        "annee", "stage", coalesce("patients", COUNT_COLUMN).alias(COUNT_COLUMN)
    )
