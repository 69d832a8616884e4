"""Rules for selecting a patient's baseline: the stage of the disease before any treatment.

Breast and melanoma patients have organ-specific rules, and all patients fall back to the general rules.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, datediff, isnotnull, lit, when

from oncostage.functions.collections import OrdinalScale, descending
from oncostage.functions.dates import UNDATED_KEY
from oncostage.functions.stages import (
    STAGE_IV,
    breast_stage,
    melanoma_stage,
    stage_rank,
)
from oncostage.operators.cascade import (
    BREAST_PTNM,
    BRESLOW,
    METASTATIC,
    EXPLICIT_STAGE,
    is_staged,
    is_staged_before_treatment,
    has_metastasis_signal,
)
from oncostage.operators.cohorts import BREAST, MELANOMA
from oncostage.operators.histories import (
    NON_SURGICAL_FIRST,
    SURGERY_FIRST,
    first_date_key,
    first_report,
    first_treatment_keys,
    treatment_order,
)
from oncostage.operators.reports import (
    CONSULTATION,
    OTHER,
    PATHOLOGY,
    RADIOLOGY,
    RCP,
    in_staging_window,
    in_surgery_window,
    is_dated,
    is_kind,
)
from oncostage.operators.selection import (
    REPORT_FIELDS,
    SelectionRule,
    SelectionStrategy,
)

# Overrides that clear a report's staging fields when only a post-treatment stage was found.
_NO_STAGE_OVERRIDES = {
    **dict.fromkeys(("tnm_raw", "t", "n", "m", "stage")),
    "status": "no_pre_treatment_stage_found",
    "tnm_context": "unknown",
    "reason": "Every stage found describes the tumour after treatment",
}


def _earliest_first_key() -> Column:
    return col("date_key")


def _latest_first_key() -> Column:
    return descending("date_key")


def _kind_priority_key(*kinds_by_priority: str) -> Column:
    return OrdinalScale(kinds_by_priority).rank(col("document_kind")).cast("string")


def _descending_count_key(count: Column) -> Column:
    """Return a string sort key that orders counts descending. Counts must be below 90."""
    return (99 - count).cast("string")


def _true_first_key(condition: Column) -> Column:
    return when(condition, "0").otherwise("1")


def _is_known(axis: str) -> Column:
    return (col(axis) != f"{axis}x").eqNullSafe(True)


def _most_complete_key() -> Column:
    return _descending_count_key(sum(_is_known(axis).cast("int") for axis in "tnm"))


def _highest_stage_key() -> Column:
    return _descending_count_key(stage_rank("stage"))


def _in_context(*contexts: str) -> Column:
    return col("tnm_context").isin(*contexts)


def _is_on_or_before(cutoff_col: str) -> Column:
    return is_dated() & (col("date_key") <= col(cutoff_col))


def breast_rules() -> SelectionStrategy:
    """Prefer the first pathological TNM after diagnosis, then the latest report near diagnosis, and restage.

    A *candidate* is a staged report, or one whose T and N are not explicitly unknown. A report without
    any TNM is therefore a candidate, and a late one can leave the patient without a stage. The *pool* is
    the candidates within the staging window, or all candidates if the window has none.
    """
    m = col("m")
    is_metastatic = col("metastasis_detected")
    no_unknown_axis = ~(col("t").eqNullSafe("tx") | col("n").eqNullSafe("nx"))
    is_candidate = (col("organ") == BREAST) & (
        is_staged()
        | (_in_context(BREAST_PTNM, "clinical", "unknown") & no_unknown_axis)
    )
    is_window_candidate = is_candidate & in_staging_window()
    has_window_candidate = count_if(is_window_candidate) > 0
    pool_m0_count = when(
        has_window_candidate, count_if(is_window_candidate & (m == "m0"))
    ).otherwise(count_if(is_candidate & (m == "m0")))

    in_pool = is_window_candidate | (is_candidate & ~col("has_near_hit"))
    is_ptnm = _in_context(BREAST_PTNM)
    kind_priority = _kind_priority_key(PATHOLOGY, RCP, CONSULTATION, RADIOLOGY, OTHER)
    earliest_first = [_earliest_first_key(), kind_priority]
    latest_first = [_latest_first_key(), kind_priority]
    m0_if_unknown = {"m": when(m == "mx", "m0").otherwise(m)}
    m0_always = {"m": "m0"}

    def build_rule(
        reason: str, condition: Column, sort_keys: list[Column], overrides: dict
    ) -> SelectionRule:
        return SelectionRule(
            f"breast_{reason}",
            condition,
            sort_keys,
            changes=overrides,
            restage=breast_stage,
        )

    after_diagnosis = isnotnull("diagnosis_date") & in_surgery_window()
    is_clinical_report = is_kind(CONSULTATION, RCP) & _in_context("clinical", "unknown")
    return SelectionStrategy(
        [
            build_rule(
                "first_ptnm_within_3m_post_diag",
                is_candidate & is_ptnm & after_diagnosis,
                earliest_first,
                m0_if_unknown,
            ),
            build_rule(
                "window_m1_priority",
                in_pool & is_metastatic & (col("pool_m0_count") == 0),
                [],
                {},
            ),
            build_rule(
                "window_ptnm_recent", in_pool & is_ptnm, latest_first, m0_always
            ),
            build_rule(
                "window_recent_tnm_cs_rcp",
                in_pool & is_clinical_report,
                latest_first,
                m0_always,
            ),
            build_rule(
                "fallback", is_candidate & ~is_metastatic, latest_first, m0_if_unknown
            ),
        ],
        {"has_near_hit": has_window_candidate, "pool_m0_count": pool_m0_count},
    )


def melanoma_rules() -> SelectionStrategy:
    """Anchor on the first staged Breslow report and update it with evidence from the next 90 days."""
    is_melanoma_patient = col("organ") == MELANOMA
    is_anchor_candidate = is_melanoma_patient & is_staged() & _in_context(BRESLOW)
    in_window = _in_context(BRESLOW, METASTATIC) & (
        (col("anchor.date_key") == UNDATED_KEY)
        | datediff("document_date", "anchor.document_date").between(0, 90)
    )

    def build_anchor_rule(
        n: str, m: str, reason: str, condition: Column
    ) -> SelectionRule:
        reason = f"melanoma_breslow_plus90d_{reason}"
        return SelectionRule(
            reason,
            condition,
            gives="anchor",
            changes={"n": n, "m": m},
            restage=melanoma_stage,
        )

    return SelectionStrategy(
        [
            SelectionRule(
                "melanoma_breslow_plus90d_metastatic",
                in_window & _in_context(METASTATIC),
            ),
            build_anchor_rule(
                "n1", "m0", "nodal_positive", in_window & (col("n") == "n1")
            ),
            build_anchor_rule(
                "n0", "m0", "imaging_n0m0", in_window & (col("m") == "m0")
            ),
            build_anchor_rule("nx", "mx", "nxmx_no_imaging", is_anchor_candidate),
            SelectionRule(
                "melanoma_non_metastatic_fallback",
                is_melanoma_patient & (col("stage") != STAGE_IV),
            ),
        ],
        {"anchor": first_report(is_anchor_candidate, *REPORT_FIELDS)},
    )


def treatment_rules() -> SelectionStrategy:
    """Select the most complete pathological TNM if surgery came first, otherwise the earliest clinical stage."""
    order = treatment_order()
    surgery_first = order == SURGERY_FIRST
    non_surgical_first = (order == NON_SURGICAL_FIRST) & is_staged()
    t_and_n_known = _is_known("t") & _is_known("n")
    highest_stage = _highest_stage_key()
    completeness_sort_keys = [
        _true_first_key(t_and_n_known & _is_on_or_before("first_pathology_key")),
        _most_complete_key(),
        highest_stage,
        _latest_first_key(),
        _true_first_key(is_kind(PATHOLOGY)),
    ]
    surgical_sort_keys = [
        _earliest_first_key(),
        _kind_priority_key(RCP, PATHOLOGY, CONSULTATION, OTHER, RADIOLOGY),
        highest_stage,
    ]
    clinical_sort_keys = [
        _earliest_first_key(),
        _kind_priority_key(CONSULTATION, RCP, OTHER, PATHOLOGY, RADIOLOGY),
        highest_stage,
    ]
    clinical_contexts = ("clinical", EXPLICIT_STAGE, METASTATIC)
    return SelectionStrategy(
        [
            SelectionRule(
                "surgery_first_pathologic_tnm_precise",
                surgery_first
                & _in_context("pathologic")
                & (is_staged() | t_and_n_known),
                completeness_sort_keys,
            ),
            SelectionRule(
                "surgery_first_non_post_treatment_fallback",
                surgery_first & is_staged_before_treatment(),
                surgical_sort_keys,
            ),
            SelectionRule(
                "non_surgical_first_clinical_tnm_before_treatment",
                non_surgical_first
                & _in_context(*clinical_contexts)
                & _is_on_or_before("first_other_key"),
                clinical_sort_keys,
            ),
            SelectionRule(
                "non_surgical_first_clinical_fallback",
                non_surgical_first & _in_context(*clinical_contexts, "unknown"),
                clinical_sort_keys,
            ),
        ],
        {
            **first_treatment_keys(),
            "first_pathology_key": first_date_key(is_kind(PATHOLOGY)),
        },
    )


def general_rules() -> SelectionStrategy:
    """Return the organ-independent rules, which select a report for every patient."""
    has_valid_stage = is_staged_before_treatment()
    most_complete = _most_complete_key()
    highest_stage = _highest_stage_key()
    earliest_first = [
        _earliest_first_key(),
        _kind_priority_key(PATHOLOGY, RCP, RADIOLOGY, CONSULTATION, OTHER),
        most_complete,
    ]
    is_pre_metastatic = (col("stage") != STAGE_IV) & _is_on_or_before(
        "first_metastasis_key"
    )
    is_first_rcp = col("metadata_file") == col("first_board_file")
    by_metastasis = SelectionStrategy(
        [
            SelectionRule(
                "pre_metastatic_baseline_priority",
                has_valid_stage & is_pre_metastatic,
                earliest_first,
            ),
            SelectionRule(
                "first_rcp_metastatic_stage", is_first_rcp & col("metastasis_detected")
            ),
        ],
        {
            "first_metastasis_key": first_date_key(has_metastasis_signal()),
            "first_board_file": first_report(is_kind(RCP))["metadata_file"],
        },
    )
    by_quality = SelectionStrategy(
        [
            SelectionRule(
                "structured_tnm_first_chronological",
                has_valid_stage & _is_known("t") & _is_known("n"),
                earliest_first,
            ),
            SelectionRule(
                "pathology_best_tnm",
                has_valid_stage & is_kind(PATHOLOGY),
                [most_complete, highest_stage],
            ),
            SelectionRule("best_available_stage", has_valid_stage, [highest_stage]),
        ]
    )
    fallback = _last_resort(
        "post_treatment_only_stage_excluded", "no_valid_stage_found"
    )
    return (
        by_metastasis.or_else(treatment_rules()).or_else(by_quality).or_else(fallback)
    )


def _last_resort(staged_reason: str, unstaged_reason: str) -> SelectionStrategy:
    """With no pre-treatment stage, select the latest staged report and clear its stage, or else the latest report."""
    latest_first = [_latest_first_key(), descending("metadata_file")]
    return SelectionStrategy(
        [
            SelectionRule(
                staged_reason, is_staged(), latest_first, changes=_NO_STAGE_OVERRIDES
            ),
            SelectionRule(unstaged_reason, lit(True), latest_first),
        ]
    )


def _build_pre_treatment_selection(
    reason: str, *sort_keys: Column
) -> SelectionStrategy:
    return SelectionStrategy(
        [SelectionRule(reason, is_staged_before_treatment(), sort_keys)]
    ).or_else(_last_resort(reason, reason))


@cache
def baseline_strategy() -> SelectionStrategy:
    """Apply the organ-specific rules, then fall back to the general rules."""
    return melanoma_rules().or_else(breast_rules()).or_else(general_rules())


def latest_strategy() -> SelectionStrategy:
    """Select the most recent pre-treatment stage. An undated report counts as the most recent."""
    return _build_pre_treatment_selection(
        "latest_document", _latest_first_key(), _highest_stage_key()
    )


def highest_strategy() -> SelectionStrategy:
    """Select the most advanced pre-treatment stage."""
    return _build_pre_treatment_selection(
        "highest_stage_document", _highest_stage_key(), _latest_first_key()
    )


STRATEGIES: dict[str, Callable[[], SelectionStrategy]] = {
    "baseline": baseline_strategy,
    "latest": latest_strategy,
    "highest": highest_strategy,
}
