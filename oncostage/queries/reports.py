"""Queries on report metadata (file names, labels and dates). None of them searches the report text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.operators import reports, summaries
from oncostage.operators.identities import cluster_patient_ids
from oncostage.queries.inputs import QueryInputs


def report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's patient ID, PDF, date, visit and sequence number in the patient's history."""
    identified = reports.identify_reports(QueryInputs(spark, data_dir).archive)
    index = identified.select(
        "metadata_file", "ipp", "pdf_file", "date_key", "document_date", "visit"
    )
    return reports.sequence_reports(index)


def report_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report by document kind and flag anaesthesia files, which are excluded from staging."""
    return (
        QueryInputs(spark, data_dir)
        .classified()
        .select("metadata_file", "document_kind", "excluded")
    )


def report_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's episode and validation dates, and whether each passes the optional date filter."""
    date_bases = ("established", "validation")
    return QueryInputs(spark, data_dir).archive.select(
        "metadata_file",
        *(reports.date_for_basis(basis).alias(f"{basis}_date") for basis in date_bases),
        *(
            reports.passes_date_filter(basis).alias(f"keep_{basis}")
            for basis in date_bases
        ),
    )


def report_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional label filter's result per report: kept, rejected as paperwork or exempt as pathology."""
    data = QueryInputs(spark, data_dir)
    return data.archive.select(
        "metadata_file", reports.label_disposition(data.vocabulary).alias("disposition")
    )


def diagnosis_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's offset in days from the diagnosis date and flag the date windows it falls in."""
    data = QueryInputs(spark, data_dir)
    return reports.attach_cohort(
        reports.identify_reports(data.archive), data.cohort_list
    ).select(
        "metadata_file",
        "ipp",
        "organ",
        "diagnosis_date",
        "document_date",
        "day_offset",
        reports.in_surgery_window().alias("in_0_90"),
        reports.in_staging_window().alias("in_62"),
        reports.in_biomarker_window().alias("in_90"),
    )


def patient_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs linked by reports, to detect histories split across several IDs."""
    return cluster_patient_ids(QueryInputs(spark, data_dir).archive)


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports received per day, along with missing or unreadable PDFs, missing IDs or dates, and late arrivals."""
    return summaries.summarize_daily_intake(
        reports.identify_reports(QueryInputs(spark, data_dir).archive)
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct patient counts by report year and document kind, with subtotals."""
    return summaries.estimate_patient_counts(
        reports.filter_known_patients(QueryInputs(spark, data_dir).classified())
    )


def approx_report_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of days from diagnosis to report by document kind, to assess the date windows."""
    data = QueryInputs(spark, data_dir)
    return summaries.estimate_report_timing(
        reports.attach_cohort(data.classified(), data.cohort_list)
    )
