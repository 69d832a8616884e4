"""Aggregate expressions over a patient's full report history, for grouping by `ipp`.

All of them use map-side partial aggregation, so patients with many reports don't cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from oncostage.operators.biomarkers import is_lobular
from oncostage.operators.cascade import (
    is_staged_before_treatment,
    has_metastasis_signal,
)
from oncostage.operators.reports import (
    HISTORY_ORDER,
    PATHOLOGY,
    citation,
    is_dated,
    is_kind,
    filter_known_patients,
)
from oncostage.operators.rows import filter_without_recompute, alias_columns
from oncostage.operators.skew import concat_ordered_entries, add_running_totals

SURGERY_FIRST = "surgery_first"
NON_SURGICAL_FIRST = "non_surgical_first"


def aggregate_by_patient(
    reports: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute `aggregates`, returning one row per known patient."""
    return filter_known_patients(reports).groupBy("ipp").agg(*alias_columns(aggregates))


def first_report(condition: Column, *fields: Column | str) -> Column:
    """Return an aggregate for `date_key`, `metadata_file` and `fields` of the first report matching `condition`."""
    return F.min(when(condition, struct(*HISTORY_ORDER, *fields)))


def report_counts() -> dict[str, Column]:
    """Return aggregates counting all staged-report rows and those with a pre-treatment stage."""
    return {
        "documents_seen": count("*"),
        "documents_with_stage": count_if(is_staged_before_treatment()),
    }


def match_counts() -> dict[str, Column]:
    """Return aggregates counting the reports with a cascade match and the total matches."""
    return {
        "documents_with_match": count_if(col("match_count") > 0),
        "total_matches": F.sum("match_count"),
    }


def accumulate_match_counts(counts: DataFrame) -> DataFrame:
    """Number the patients in ID order and compute running totals of their `match_counts`."""
    increments = {
        "patient_no": lit(1),
        "cumulative_documents_with_match": col("documents_with_match"),
        "cumulative_matches": col("total_matches"),
    }
    return add_running_totals(counts, ["ipp"], increments).select("ipp", *increments)


def first_treatment_keys() -> dict[str, Column]:
    """Return aggregates for the earliest `date_key` mentioning surgery and the earliest with chemo or radiotherapy."""
    other_treatment = col("chemo_detected") | col("radiotherapy_detected")
    return {
        "first_surgery_key": first_date_key(col("surgery_detected")),
        "first_other_key": first_date_key(other_treatment),
    }


def first_date_key(condition: Column) -> Column:
    """Return an aggregate for the minimum `date_key` among dated reports matching `condition`."""
    return F.min(when(condition & is_dated(), col("date_key")))


def treatment_order() -> Column:
    """Classify which treatment came first, using the columns from `first_treatment_keys`."""
    surgery_key = col("first_surgery_key")
    other_key = col("first_other_key")
    earliest_key = least(surgery_key, other_key)
    return (
        when(surgery_key == other_key, "ambiguous_first_treatment")
        .when(surgery_key == earliest_key, SURGERY_FIRST)
        .when(other_key == earliest_key, NON_SURGICAL_FIRST)
        .otherwise("unknown_first_treatment")
    )


def find_first_metastasis_reports(staged_reports: DataFrame) -> DataFrame:
    """Return each patient's first dated report with a metastasis signal, and the `signal_count` of such reports."""
    signals = filter_without_recompute(
        filter_known_patients(staged_reports).where(is_dated()), has_metastasis_signal()
    )
    earliest_report = F.min(struct(*HISTORY_ORDER, "document_date"))
    per_patient = aggregate_by_patient(
        signals, {"first": earliest_report, "signal_count": count("*")}
    )
    return per_patient.select(
        "ipp",
        "first.metadata_file",
        "first.date_key",
        "first.document_date",
        "signal_count",
    )


def is_lobular_evidence() -> Column:
    """Return whether a report is a lobular pathology report, which qualifies its patient regardless of date."""
    return is_kind(PATHOLOGY) & is_lobular()


def aggregate_evidence(reports: DataFrame) -> DataFrame:
    """Concatenate each patient's report citations into `evidence` and count them in `evidence_count`."""
    per_patient = concat_ordered_entries(
        reports.withColumn("evidence", citation()),
        "ipp",
        ["date_key"],
        "metadata_file",
        "evidence",
    )
    return per_patient.withColumnRenamed("entry_count", "evidence_count")
