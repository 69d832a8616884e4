"""Queries that run the refresh jobs for the two published tables: the yearly counts and the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.operators.results import join_keywords
from oncostage.plans.lobular_counts import recount, refresh_counts
from oncostage.plans.patient_table import PatientRefresh
from oncostage.queries.inputs import (
    BREAST_COHORT,
    COUNT_PERIOD,
    EXTRACTION_OPTIONS,
    QueryInputs,
)


def _refresh(data: QueryInputs) -> PatientRefresh:
    return PatientRefresh(
        data.diagnoses, data.reports, data.vocabulary, BREAST_COHORT, EXTRACTION_OPTIONS
    )


def lobular_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lobular breast cancers by year and baseline stage, using the registry and the raw reports."""
    data = QueryInputs(spark, data_dir)
    target = data.new_table("lobular_counts")
    results_csv = data.new_path("results")
    return refresh_counts(
        data.diagnoses,
        data.reports,
        data.vocabulary,
        target,
        results_csv,
        COUNT_PERIOD,
        EXTRACTION_OPTIONS,
    )


def lobular_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yearly lobular counts from the patient table without reading any reports."""
    data = QueryInputs(spark, data_dir)
    return recount(
        data.stored_patients,
        data.diagnoses,
        data.new_table("lobular_counts"),
        COUNT_PERIOD,
    )


def patient_stage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the patient table, recomputing every breast cancer patient who has reports."""
    data = QueryInputs(spark, data_dir)
    return join_keywords(
        _refresh(data).run(data.copy_of("stored_patients"), data.new_path("results"))
    )


def incremental_patient_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only patients with a missing or stale row, and return the upserted rows with the refresh reason."""
    data = QueryInputs(spark, data_dir)
    refreshed = _refresh(data).run_incremental(data.copy_of("stored_patients"))
    return refreshed.select(
        "ipp",
        "due_reason",
        "stage",
        "selection_reason",
        "histology_type",
        "documents_seen",
        "last_update",
    )


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stage and biomarker values that a refresh would insert, fill, update or clear."""
    data = QueryInputs(spark, data_dir)
    return _refresh(data).preview(data.stored_patients)


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List breast cancer patients whose stage, histology or receptor status conflicts with a report near diagnosis."""
    return _refresh(QueryInputs(spark, data_dir)).worklist()
