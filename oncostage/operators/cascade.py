"""Assign each report a single stage and a reason using an ordered cascade of rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from oncostage.functions.collections import case_when, struct_of
from oncostage.functions.stages import STAGE_IV
from oncostage.functions.text import null_string
from oncostage.functions.tnm import POST_TREATMENT
from oncostage.operators.evidence import TREATMENT_FLAGS

# `tnm_context` values set by the cascade and used by baseline selection.
METASTATIC = "metastatic_clinical"
BREAST_PTNM = "breast_pathological_ptnm"
EXPLICIT_STAGE = "explicit_stage"
BRESLOW = "breslow_fallback"

# All report `status` values, ordered from least to most useful.
STATUSES = (
    "filtered_out",
    "missing_pdf",
    "pdf_extract_error",
    "no_tnm_found",
    "tnm_found_stage_unknown",
    "stage_found",
)

FLAGS = (*TREATMENT_FLAGS, "metastasis_detected")

_FINDING_FIELDS = ("t", "n", "m", "stage")


@dataclass(frozen=True)
class _CascadeStep:
    """A rule that selects the struct column named by `find` when it is not null and `only_if`, if set, is true."""

    find: str
    tnm_context: Column | str
    reason: str
    only_if: Column | None = None
    match_count: Column | int = 1

    def case(self) -> tuple[Column, Column]:
        has_finding = isnotnull(self.find)
        result = struct_of(
            **{
                field: col(f"{self.find}.{field}")
                for field in (*_FINDING_FIELDS, "raw")
            },
            tnm_context=self.tnm_context,
            reason=self.reason,
            match_count=self.match_count,
        )
        return (
            has_finding if self.only_if is None else has_finding & self.only_if
        ), result


def _steps() -> list[_CascadeStep]:
    no_nodal_signal = col("melanoma.nodal_signal") != "positive"
    return [
        _CascadeStep("_metastatic", METASTATIC, "The text affirms distant metastasis"),
        _CascadeStep(
            "breast_ptnm",
            BREAST_PTNM,
            "Pathological TNM of a breast report",
            col("is_breast"),
        ),
        _CascadeStep("stated_stage", EXPLICIT_STAGE, "The text states the stage"),
        _CascadeStep(
            "in_situ",
            "pathologic",
            "Pathology describes in-situ carcinoma without invasion",
        ),
        _CascadeStep(
            "breslow",
            BRESLOW,
            "Melanoma staged from its Breslow thickness",
            no_nodal_signal,
        ),
        _CascadeStep(
            "melanoma_t", BRESLOW, "Melanoma staged from its written T", no_nodal_signal
        ),
        _CascadeStep(
            "complete_tnm",
            col("complete_tnm.tnm_context"),
            "Best TNM expression in the text",
            match_count=col("best_tnm.candidate_count"),
        ),
        _CascadeStep(
            "prostate_t", "clinical", "Prostate T without N or M, assumed localised"
        ),
        _CascadeStep(
            "assembled_tnm", "unknown", "T, N and M assembled from separate mentions"
        ),
        _CascadeStep(
            "breslow",
            BRESLOW,
            "Melanoma with nodal signs staged from its Breslow thickness",
        ),
    ]


def _metastatic_finding() -> Column:
    m = coalesce("melanoma.m_subtype", lit("m1"))
    raw = concat_ws(
        ", ",
        lit("distant metastasis"),
        nullif("melanoma.ldh_status", lit("ldh_unknown")),
    )
    return when(
        col("metastasis_detected"),
        struct_of(t=null_string(), n=null_string(), m=m, stage=STAGE_IV, raw=raw),
    )


def _skip_reason() -> Column:
    """Return a struct of `status` and `reason` for a skipped report, or null if its text is used."""
    error_message = concat(lit("The PDF is unreadable: "), "extract_error")
    return (
        when(
            col("excluded"), struct_of(status="filtered_out", reason="Anaesthesia file")
        )
        .when(
            ~col("pdf_present"),
            struct_of(status="missing_pdf", reason="The sidecar has no PDF"),
        )
        .when(
            isnotnull("extract_error"),
            struct_of(status="pdf_extract_error", reason=error_message),
        )
    )


def apply_cascade(reports: DataFrame) -> DataFrame:
    """Add `status`, `tnm_context`, `t`, `n`, `m`, `stage`, `match_count`, `tnm_raw` and `reason`.

    The first matching step is used, even if it has no stage. Excluded, missing and unreadable reports
    are retained, with every flag set to false.
    """
    is_usable = isnull("_skip")
    findings_df = reports.withColumns(
        {"_skip": _skip_reason(), "_metastatic": _metastatic_finding()}
    ).withColumn("_find", when(is_usable, case_when(step.case() for step in _steps())))
    status = (
        when(isnull("_find"), "no_tnm_found")
        .when(isnull("_find.stage"), "tnm_found_stage_unknown")
        .otherwise("stage_found")
    )
    return findings_df.withColumns(
        {
            **{field: col(f"_find.{field}") for field in _FINDING_FIELDS},
            "status": coalesce("_skip.status", status),
            "tnm_context": coalesce(
                "_find.tnm_context", when(col("excluded"), "excluded"), lit("unknown")
            ),
            "match_count": coalesce("_find.match_count", lit(0)),
            "tnm_raw": col("_find.raw"),
            "reason": coalesce(
                "_skip.reason",
                "_find.reason",
                lit("The text holds nothing to stage from"),
            ),
            **{flag: is_usable & col(flag) for flag in FLAGS},
            "treatment_keywords": when(is_usable, col("treatment_keywords")).otherwise(
                array()
            ),
        }
    ).drop("_skip", "_metastatic", "_find")


def is_staged() -> Column:
    """Return whether a report has a stage."""
    return isnotnull("stage")


def is_staged_before_treatment() -> Column:
    """Whether a report has a stage that doesn't describe the tumour after treatment."""
    return is_staged() & ~col("tnm_context").startswith(POST_TREATMENT)


def has_metastasis_signal() -> Column:
    """Return whether a report has the metastasis flag, an M1 category or stage IV; never null."""
    is_m1_or_stage_iv = col("m").startswith("m1") | (col("stage") == STAGE_IV)
    return col("metastasis_detected") | is_m1_or_stage_iv.eqNullSafe(True)
