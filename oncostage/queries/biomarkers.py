"""Report-level and patient-level breast biomarker queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from oncostage.operators import biomarkers, histories, profiles
from oncostage.operators.reports import identify_reports
from oncostage.plans.extraction import (
    build_biomarker_histories,
    find_lobular_evidence,
    profile_patients,
)
from oncostage.queries.inputs import QueryInputs
from oncostage.schemas import BIOMARKERS
from oncostage.vocabulary import Vocabulary


def _extract_per_report(
    data: QueryInputs, *extractors: Callable[[DataFrame, Vocabulary], DataFrame]
) -> DataFrame:
    """Apply `extractors` in order and return the resulting biomarker columns for each readable report."""
    texts = data.tagged()
    for extractor in extractors:
        texts = extractor(texts, data.vocabulary)
    return texts.select(
        "metadata_file", *(name for name in BIOMARKERS.names if name in texts.columns)
    )


def report_histology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the breast histology type from each report."""
    return _extract_per_report(QueryInputs(spark, data_dir), biomarkers.read_histology)


def sbr_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's histological grade and its three sub-scores."""
    return _extract_per_report(QueryInputs(spark, data_dir), biomarkers.read_grade)


def hormone_receptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's oestrogen and progesterone receptor percentage, intensity and status."""
    return _extract_per_report(
        QueryInputs(spark, data_dir), biomarkers.read_hormone_receptors
    )


def her2_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's HER2 immunohistochemistry score and hybridisation result."""
    return _extract_per_report(
        QueryInputs(spark, data_dir), biomarkers.read_her2_assays
    )


def her2_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report as HER2 positive, low, ultralow or null based on its assay results and text."""
    classified = _extract_per_report(
        QueryInputs(spark, data_dir),
        biomarkers.read_her2_assays,
        biomarkers.classify_her2,
    )
    return classified.select(
        "metadata_file", "her2_status", "her2_qualification_project"
    )


def pdl1_cps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's PD-L1 combined positive score."""
    return _extract_per_report(QueryInputs(spark, data_dir), biomarkers.read_pdl1)


def merge_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the eighteen biomarkers over each patient's full report history."""
    data = QueryInputs(spark, data_dir)
    reports = biomarkers.read_biomarkers(data.tagged(), data.vocabulary)
    return histories.aggregate_by_patient(reports, profiles.merged_biomarkers())


def patient_biomarkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's biomarker profile at diagnosis and its source list, prioritising pathology reports."""
    data = QueryInputs(spark, data_dir)
    return profile_patients(data.reports, data.cohort_list, data.vocabulary)


def biomarker_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources of each patient's biomarker profile, one row per report."""
    data = QueryInputs(spark, data_dir)
    reports = build_biomarker_histories(data.reports, data.cohort_list, data.vocabulary)
    patients = histories.aggregate_by_patient(
        reports.rows, profiles.pathology_fields_mask()
    )
    return profiles.list_profile_sources(reports.rows, patients, reports.salting)


def lobular_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients with a lobular pathology report, with their evidence and total report count."""
    data = QueryInputs(spark, data_dir)
    evidence = histories.aggregate_evidence(
        find_lobular_evidence(identify_reports(data.reports), data.vocabulary)
    )
    report_counts = histories.aggregate_by_patient(
        identify_reports(data.archive), {"reports_passed": count("*")}
    )
    return evidence.join(report_counts, "ipp").select(
        "ipp", "evidence_count", "reports_passed", "evidence"
    )
