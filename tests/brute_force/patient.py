"""Select one report per patient by filtering and sorting their full history."""

from datetime import datetime
from types import SimpleNamespace

from tests.brute_force import markers, stages
from tests.brute_force.markers import first

RUN_TIME = datetime(2025, 12, 31, 23)

EARLIEST = (min, lambda r: r.date_key)
LATEST = (max, lambda r: r.date_key)
HIGHEST_STAGE = (max, lambda r: stages.rank(r.stage))
MOST_COMPLETE_TNM = (max, lambda r: sum(map(_is_known, (r.t, r.n, r.m))))
HIGHEST_DOC_SEQ = (max, lambda r: r.doc_seq)


def _kind_priority(kinds):
    return min, lambda r: kinds.split().index(r.document_kind)


def _is_known(value):
    return value not in (None, "tx", "nx", "mx")


def _select_by_criteria(reason, rows, *criteria, table=None, **changes):
    """Filter `rows` by each criterion in priority order and select the first remaining row."""
    for aggregate, key in criteria:
        best_value = aggregate(map(key, rows), default=None)
        rows = [row for row in rows if key(row) == best_value]
    if not rows:
        return None
    selected = vars(rows[0]) | {"selection_reason": reason}
    selected |= {
        name: override(selected[name]) if callable(override) else override
        for name, override in changes.items()
    }
    return (
        selected | {"stage": table(selected["t"], selected["n"], selected["m"])}
        if table
        else selected
    )


class Patient:
    def __init__(self, reports):
        self.history = sorted(
            reports, key=lambda report: (report.date_key, report.file)
        )
        self.organ = reports[0].organ
        self.diagnosis_date = reports[0].diagnosis_date
        self.rows = [
            SimpleNamespace(**r.staged, report=r, doc_seq=seq)
            for seq, r in enumerate(self.history, 1)
        ]
        self.staged = [r for r in self.rows if r.stage]
        self.valid = [
            r for r in self.staged if not r.tnm_context.startswith("post_treatment")
        ]
        self.dated = [r for r in self.rows if r.report.dated]
        self.signals = [
            r
            for r in self.dated
            if r.metastasis_detected
            or (r.m or "").startswith("m1")
            or r.stage == "Stage IV"
        ]
        self.evidence = [
            report for report in self.history if report.is_lobular_evidence
        ]

    def stats(self):
        return {
            "documents_seen": len(self.rows),
            "documents_with_stage": len(self.valid),
            "documents_with_match": sum(r.match_count > 0 for r in self.rows),
            "total_matches": sum(r.match_count for r in self.rows),
        }

    def first_treatment(self):
        surgery_key = min(
            (r.date_key for r in self.dated if r.surgery_detected), default=None
        )
        non_surgical_key = min(
            (
                r.date_key
                for r in self.dated
                if r.chemo_detected or r.radiotherapy_detected
            ),
            default=None,
        )
        order = first(
            (not surgery_key and not non_surgical_key, "unknown_first_treatment"),
            (surgery_key == non_surgical_key, "ambiguous_first_treatment"),
            (
                surgery_key
                and (not non_surgical_key or surgery_key < non_surgical_key),
                "surgery_first",
            ),
            (True, "non_surgical_first"),
        )
        return {
            "first_surgery_key": surgery_key,
            "first_other_key": non_surgical_key,
            "treatment_order": order,
        }

    def first_metastasis(self):
        return (
            vars(self.signals[0]) | {"signal_count": len(self.signals)}
            if self.signals
            else None
        )

    def _last_resort(self, staged_reason, unstaged_reason):
        overrides = dict.fromkeys(("t", "n", "m", "stage"))
        overrides |= {
            "status": "no_pre_treatment_stage_found",
            "tnm_context": "unknown",
        }
        return _select_by_criteria(
            staged_reason, self.staged, HIGHEST_DOC_SEQ, **overrides
        ) or _select_by_criteria(unstaged_reason, self.rows, HIGHEST_DOC_SEQ)

    def latest(self):
        reason = "latest_document"
        return _select_by_criteria(
            reason, self.valid, LATEST, HIGHEST_STAGE
        ) or self._last_resort(reason, reason)

    def highest(self):
        reason = "highest_stage_document"
        return _select_by_criteria(
            reason, self.valid, HIGHEST_STAGE, LATEST
        ) or self._last_resort(reason, reason)

    def breast(self):
        if self.organ != "SEIN":
            return None
        ptnm_context = "breast_pathological_ptnm"
        clinical_contexts = ("clinical", "unknown")
        candidates = [
            r
            for r in self.rows
            if r.stage
            or (
                r.tnm_context in (ptnm_context, *clinical_contexts)
                and r.t != "tx"
                and r.n != "nx"
            )
        ]
        window_rows = [r for r in candidates if r.report.within(-62, 62)] or candidates
        early_ptnm_rows = [
            r
            for r in candidates
            if self.diagnosis_date
            and r.tnm_context == ptnm_context
            and r.report.within(0, 90)
        ]
        metastatic_rows = (
            []
            if any(r.m == "m0" for r in window_rows)
            else [r for r in window_rows if r.metastasis_detected]
        )
        clinical_rows = [
            r
            for r in window_rows
            if r.document_kind in ("consultation", "rcp")
            and r.tnm_context in clinical_contexts
        ]
        kind_priority = _kind_priority("pathology rcp consultation radiology other")

        def select_report(
            reason, rows, *criteria, m=lambda m: "m0" if m == "mx" else m
        ):
            return _select_by_criteria(
                f"breast_{reason}", rows, *criteria, table=stages.breast, m=m
            )

        return (
            select_report(
                "first_ptnm_within_3m_post_diag",
                early_ptnm_rows,
                EARLIEST,
                kind_priority,
            )
            or select_report("window_m1_priority", metastatic_rows)
            or select_report(
                "window_ptnm_recent",
                [r for r in window_rows if r.tnm_context == ptnm_context],
                LATEST,
                kind_priority,
                m="m0",
            )
            or select_report(
                "window_recent_tnm_cs_rcp", clinical_rows, LATEST, kind_priority, m="m0"
            )
            or select_report(
                "fallback",
                [r for r in candidates if not r.metastasis_detected],
                LATEST,
                kind_priority,
            )
        )

    def melanoma(self):
        if self.organ != "MELANOME":
            return None
        breslow_rows = [r for r in self.staged if r.tnm_context == "breslow_fallback"]
        if not breslow_rows:
            return _select_by_criteria(
                "melanoma_non_metastatic_fallback",
                [r for r in self.staged if r.stage != "Stage IV"],
            )
        start_date = breslow_rows[0].document_date
        window_rows = [
            r
            for r in self.rows
            if r.tnm_context in ("breslow_fallback", "metastatic_clinical")
        ]
        if breslow_rows[0].report.dated:
            window_rows = [
                r
                for r in window_rows
                if start_date
                and r.document_date
                and 0 <= (r.document_date - start_date).days <= 90
            ]
        reason_suffix, n, m = first(
            (any(r.n == "n1" for r in window_rows), ("nodal_positive", "n1", "m0")),
            (any(r.m == "m0" for r in window_rows), ("imaging_n0m0", "n0", "m0")),
            (True, ("nxmx_no_imaging", "nx", "mx")),
        )
        metastatic_rows = [
            r for r in window_rows if r.tnm_context == "metastatic_clinical"
        ]
        return _select_by_criteria(
            "melanoma_breslow_plus90d_metastatic", metastatic_rows
        ) or _select_by_criteria(
            f"melanoma_breslow_plus90d_{reason_suffix}",
            breslow_rows,
            table=stages.melanoma,
            n=n,
            m=m,
        )

    def by_treatment(self):
        treatment = self.first_treatment()
        if treatment["treatment_order"] == "surgery_first":
            rows = [
                r
                for r in self.rows
                if r.tnm_context == "pathologic"
                and (r.stage or _is_known(r.t) and _is_known(r.n))
            ]
            cutoff_key = min(
                (r.date_key for r in self.dated if r.document_kind == "pathology"),
                default="",
            )
            early_rows = [
                r
                for r in rows
                if _is_known(r.t)
                and _is_known(r.n)
                and r.report.dated
                and r.date_key <= cutoff_key
            ]
            pathology_first = (max, lambda r: r.document_kind == "pathology")
            kind_priority = _kind_priority("rcp pathology consultation other radiology")
            return _select_by_criteria(
                "surgery_first_pathologic_tnm_precise",
                early_rows or rows,
                MOST_COMPLETE_TNM,
                HIGHEST_STAGE,
                LATEST,
                pathology_first,
            ) or _select_by_criteria(
                "surgery_first_non_post_treatment_fallback",
                self.valid,
                EARLIEST,
                kind_priority,
                HIGHEST_STAGE,
            )
        if treatment["treatment_order"] == "non_surgical_first":
            contexts = ("clinical", "explicit_stage", "metastatic_clinical", "unknown")
            rows = [r for r in self.staged if r.tnm_context in contexts]
            early_rows = [
                r
                for r in rows
                if r.report.dated and r.date_key <= treatment["first_other_key"]
            ]
            early_rows = [r for r in early_rows if r.tnm_context != "unknown"]
            criteria = (
                EARLIEST,
                _kind_priority("consultation rcp other pathology radiology"),
                HIGHEST_STAGE,
            )
            return _select_by_criteria(
                "non_surgical_first_clinical_tnm_before_treatment",
                early_rows,
                *criteria,
            ) or _select_by_criteria(
                "non_surgical_first_clinical_fallback", rows, *criteria
            )
        return None

    def general(self):
        earliest_criteria = (
            EARLIEST,
            _kind_priority("pathology rcp radiology consultation other"),
            MOST_COMPLETE_TNM,
        )
        cutoff_key = self.signals[0].date_key if self.signals else ""
        pre_metastatic_rows = [
            r
            for r in self.valid
            if r.report.dated and r.stage != "Stage IV" and r.date_key <= cutoff_key
        ]
        first_rcp = [r for r in self.rows if r.document_kind == "rcp"][:1]
        structured_rows = [r for r in self.valid if _is_known(r.t) and _is_known(r.n)]
        return (
            _select_by_criteria(
                "pre_metastatic_baseline_priority",
                pre_metastatic_rows,
                *earliest_criteria,
            )
            or _select_by_criteria(
                "first_rcp_metastatic_stage",
                [r for r in first_rcp if r.metastasis_detected],
            )
            or self.by_treatment()
            or _select_by_criteria(
                "structured_tnm_first_chronological",
                structured_rows,
                *earliest_criteria,
            )
            or _select_by_criteria(
                "pathology_best_tnm",
                [r for r in self.valid if r.document_kind == "pathology"],
                MOST_COMPLETE_TNM,
                HIGHEST_STAGE,
            )
            or _select_by_criteria("best_available_stage", self.valid, HIGHEST_STAGE)
            or self._last_resort(
                "post_treatment_only_stage_excluded", "no_valid_stage_found"
            )
        )

    def baseline(self):
        return self.melanoma() or self.breast() or self.general()

    def result(self, strategy="baseline"):
        selected = getattr(self, strategy)()
        audit_fields = {
            "source_pdf": selected["report"].pdf_file,
            "last_update": RUN_TIME,
            "stage_confidence": "high",
        }
        return (
            selected
            | self.stats()
            | markers.build_biomarker_profile(self.history)
            | audit_fields
        )
