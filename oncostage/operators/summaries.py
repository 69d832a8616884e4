"""Small summary tables for archive monitoring and patient statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    product,
    upper,
)

from oncostage.functions.collections import lookup
from oncostage.functions.text import trim
from oncostage.operators.biomarkers import is_lobular
from oncostage.operators.cascade import STATUSES
from oncostage.operators.rows import alias_columns

LATE_THRESHOLD_DAYS = 30

# Hormone receptor status and HER2 status -> subtype.
_SUBTYPES = {
    "POSITIVE/POSITIVE": "hr_pos_her2_pos",
    "POSITIVE/NEGATIVE": "hr_pos_her2_neg",
    "NEGATIVE/POSITIVE": "hr_neg_her2_pos",
    "NEGATIVE/NEGATIVE": "triple_negative",
}

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15

_TIMING_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_daily_intake(reports: DataFrame) -> DataFrame:
    """Count identified reports and their data quality issues per day received. Supports batch and streaming input."""
    received_day = col("received_at").cast("date")
    has_pdf = col("pdf_present")
    issues = {
        "missing_pdf": ~has_pdf,
        "unreadable": has_pdf & isnotnull("extract_error"),
        "without_id": isnull("ipp"),
        "without_date": isnull("document_date"),
        "late": datediff(received_day, "document_date") > LATE_THRESHOLD_DAYS,
    }
    counts = {
        "report_count": count("*"),
        **{name: count_if(condition) for name, condition in issues.items()},
    }
    return reports.groupBy(received_day.alias("received_day")).agg(
        *alias_columns(counts)
    )


def summarize_staging_yield(staged_reports: DataFrame) -> DataFrame:
    """Compute status counts and the share of reports with a stage, per report year (0 if unknown) and kind."""
    year = coalesce(F.year("document_date"), lit(0)).alias("report_year")
    counts = {
        "report_count": count("*"),
        **{status: count_if(col("status") == status) for status in STATUSES},
    }
    summary = staged_reports.groupBy(year, "document_kind").agg(*alias_columns(counts))
    return summary.withColumn("staged_share", col("stage_found") / col("report_count"))


def count_subtypes_by_year(patients: DataFrame) -> DataFrame:
    """Count patients by diagnosis year (0 if unknown), lobular histology and receptor subtype, with subtype shares."""
    hormone, her2 = (
        upper(trim(name)) for name in ("hormone_receptor_status_project", "her2_status")
    )
    group_keys = {
        "annee": coalesce(F.year("date_diag_tkc"), F.year("date_diag_dcc"), lit(0)),
        "lobular": is_lobular(),
        "subtype": coalesce(
            lookup(_SUBTYPES, concat(hormone, lit("/"), her2)), lit("unknown")
        ),
    }
    summary = patients.groupBy(*alias_columns(group_keys)).agg(
        count("*").alias("patients")
    )
    group_total = F.sum("patients").over(Window.partitionBy("annee", "lobular"))
    return summary.withColumn("share", col("patients") / group_total)


def estimate_patient_counts(reports: DataFrame) -> DataFrame:
    """Count reports and approximate distinct patients per year and kind, with subtotals labelled ALL.

    Each report is added to one HyperLogLog sketch. Subtotals union the sketches to avoid double-counting patients.
    """
    year = coalesce(F.year("document_date").cast("string"), lit("UNKNOWN"))
    sketches = reports.groupBy(year.alias("report_year"), "document_kind").agg(
        count("*").alias("reports"), hll_sketch_agg("ipp", _SKETCH_BITS).alias("sketch")
    )
    totals = sketches.cube("report_year", "document_kind").agg(
        F.sum("reports").alias("report_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    )
    return totals.fillna("ALL", ["report_year", "document_kind"])


def estimate_report_timing(reports: DataFrame) -> DataFrame:
    """Compute approximate quantiles of `day_offset` (days from diagnosis to report) per report kind."""
    quantiles = percentile_approx("day_offset", list(_TIMING_QUANTILES.values()))
    by_kind = reports.dropna(subset="day_offset").groupBy("document_kind")
    return by_kind.agg(
        count("*").alias("report_count"),
        *alias_columns(
            {name: quantiles[index] for index, name in enumerate(_TIMING_QUANTILES)}
        ),
    )


def kaplan_meier(follow_up: DataFrame, group: str, output_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate as `output_col`, per `group` and day with an event.

    `follow_up` has one row per subject: the last `day_no` of follow-up, and whether it ended in an `event`.
    Subjects are pre-aggregated by day, so window size depends on the number of days, not subjects.
    """
    daily = follow_up.groupBy(group, "day_no").agg(
        count("*").alias("leaving"), count_if("event").alias("events")
    )
    at_risk = F.sum("leaving").over(Window.partitionBy(group).orderBy(desc("day_no")))
    survival = product(1 - col("events") / col("at_risk")).over(
        Window.partitionBy(group).orderBy("day_no")
    )
    event_days = daily.withColumn("at_risk", at_risk).where(col("events") > 0)
    return event_days.select(
        group, "day_no", "at_risk", "events", survival.alias(output_col)
    )
