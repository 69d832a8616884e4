"""Build one biomarker profile per patient by merging the biomarkers of their reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    when,
)

from oncostage.operators.biomarkers import (
    HER2_QUALIFICATIONS,
    HER2_SCORES,
    INTENSITIES,
    ISH_RESULTS,
    MIXED,
    NEGATIVE,
    POSITIVE,
    STATUSES,
    hormone_receptor_status,
    classify_by_threshold,
)
from oncostage.operators.histories import first_report
from oncostage.operators.reports import (
    CONSULTATION,
    PATHOLOGY,
    RADIOLOGY,
    RCP,
    citation,
    in_biomarker_window,
    is_kind,
)
from oncostage.operators.rows import built_once
from oncostage.operators.skew import Salting, concat_ordered_entries
from oncostage.schemas import BIOMARKERS

PATHOLOGY_TIER = 1
GAP_FILLING_TIER = 2


def _merge_histology(histology: Column) -> Column:
    """Aggregate to the first reported histology type, unless the next distinct type makes it mixed or other.

    The first two distinct types are NST and LOBULAR exactly when both precede any other type.
    Checking this instead of finding the second type needs only `min` aggregates, avoiding a second pass.
    """
    first_type = first_report(histology.isNotNull(), histology.alias("type"))["type"]
    nst = first_report(histology == "NST")
    lobular = first_report(histology == "LOBULAR")
    other = first_report(~histology.isin("NST", "LOBULAR"))
    is_mixed_pair = (
        nst.isNotNull()
        & lobular.isNotNull()
        & (other.isNull() | (greatest(nst, lobular) < other))
    )
    return (
        when(is_mixed_pair | (first_type == MIXED), MIXED)
        .when(F.min(histology) != F.max(histology), "OTHER_SPECIFIED")
        .otherwise(first_type)
    )


# Aggregate function used to merge each field across reports. Numeric fields are not listed and default to max.
_MERGES: dict[str, Callable[[Column], Column]] = {
    "histology_type": _merge_histology,
    "er_intensity": INTENSITIES.highest,
    "er_status": STATUSES.highest,
    "pr_intensity": INTENSITIES.highest,
    "pr_status": STATUSES.highest,
    "hormone_receptor_status_project": STATUSES.highest,
    "her2_ihc_score": HER2_SCORES.highest,
    "her2_ish_result": ISH_RESULTS.highest,
    "her2_status": STATUSES.highest,
    "her2_qualification_project": HER2_QUALIFICATIONS.highest,
    "pdl1_cps_status_project": STATUSES.highest,
}


def _merge(field: str, value: Column) -> Column:
    return _MERGES.get(field, F.max)(value)


def merged_biomarkers() -> dict[str, Column]:
    """Return aggregates that merge each biomarker independently across all reports in a group."""
    return {field: _merge(field, col(field)) for field in BIOMARKERS.names}


def assign_tiers(reports: DataFrame) -> DataFrame:
    """Add `tier`, the source priority of eligible breast reports in the biomarker window; null for other reports."""
    tier = when(is_kind(PATHOLOGY), PATHOLOGY_TIER).when(
        is_kind(CONSULTATION, RCP, RADIOLOGY), GAP_FILLING_TIER
    )
    return reports.withColumn(
        "tier", when(col("mentions_breast") & in_biomarker_window(), tier)
    )


@cache
def tiered_biomarkers() -> dict[str, Column]:
    """Return aggregates that merge each biomarker from pathology reports, falling back to the gap-filling tier."""
    tier_conditions = [
        col("tier") == tier for tier in (PATHOLOGY_TIER, GAP_FILLING_TIER)
    ]
    return {
        field: coalesce(
            *(_merge(field, when(in_tier, col(field))) for in_tier in tier_conditions)
        )
        for field in BIOMARKERS.names
    }


def add_populated_fields_mask(reports: DataFrame) -> DataFrame:
    """Add `offered_fields`, a bitmask of the report's non-null biomarker fields."""
    bit_exprs = (
        f"shiftleft(int({field} IS NOT NULL), {bit})"
        for bit, field in enumerate(BIOMARKERS.names)
    )
    return reports.withColumn("offered_fields", expr(" | ".join(bit_exprs)))


def pathology_fields_mask() -> dict[str, Column]:
    """Return the `pathology_fields` aggregate: the bitwise OR of `offered_fields` over pathology-tier reports."""
    mask = when(col("tier") == PATHOLOGY_TIER, col("offered_fields")).otherwise(0)
    return {"pathology_fields": bit_or(mask)}


@built_once
def reconcile_profiles(profiles: DataFrame) -> DataFrame:
    """Reconcile each status with its measurements, since the two may come from different reports."""
    receptor_statuses = {
        f"{marker}_status": coalesce(
            classify_by_threshold(col(f"{marker}_percent")), f"{marker}_status"
        )
        for marker in ("er", "pr")
    }
    score = col("her2_ihc_score")
    status = col("her2_status")
    qualification = col("her2_qualification_project")
    is_positive = status == POSITIVE
    is_low = (score == "1+") | (
        (score == "2+") & (col("her2_ish_result") == "NOT_AMPLIFIED")
    )
    is_null = (score == "0") & qualification.isNull()
    return profiles.withColumns(receptor_statuses).withColumns(
        {
            "hormone_receptor_status_project": coalesce(
                hormone_receptor_status(), "hormone_receptor_status_project"
            ),
            "her2_status": when(is_positive, POSITIVE)
            .when(is_low | is_null, NEGATIVE)
            .otherwise(status),
            "her2_qualification_project": (
                when(is_positive, POSITIVE)
                .when(is_low, "LOW")
                .when(is_null, "HER2_NULL")
                .otherwise(qualification)
            ),
        }
    )


def list_profile_sources(
    reports: DataFrame, patients: DataFrame, salting: Salting
) -> DataFrame:
    """Return one row per report that populates a field its `tier` may fill, even if the value was not selected.

    Pathology may fill any field; the gap-filling tier may only fill those not in the patient's `pathology_fields`.
    """
    mask = col("offered_fields")
    candidates = reports.where(isnotnull("tier") & (mask != 0))
    is_eligible = (col("tier") == PATHOLOGY_TIER) | (
        mask.bitwiseAND(bitwise_not("pathology_fields")) != 0
    )
    sources = salting.join(
        candidates, patients.select("ipp", "pathology_fields"), "inner"
    ).where(is_eligible)
    return sources.select(
        "ipp", "tier", "date_key", "metadata_file", citation().alias("source")
    )


def with_source_lists(patients: DataFrame, sources: DataFrame) -> DataFrame:
    """Add `breast_anapath_sources`: the citations from `list_profile_sources`, concatenated with pathology first."""
    source_lists = concat_ordered_entries(
        sources, "ipp", ["tier", "date_key"], "metadata_file", "source"
    )
    return patients.join(
        source_lists.select("ipp", col("source").alias("breast_anapath_sources")),
        "ipp",
        "left",
    )
