"""Compute the expected rows for the queries that depend on report text."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force import markers, notation, stages
from tests.brute_force.markers import first
from tests.brute_force.mentions import TermMatcher, Text, strip
from tests.brute_force.patient import Patient
from tests.brute_force.report import Report, normalize_text, parse_date_key

LABELS = [
    "ALL",
    "UNKNOWN",
    *(
        f"Stage {s}"
        for s in "0 I IA IB IC II IIA IIB IIC III IIIA IIIB IIIC IV".split()
    ),
]
STATUSES = "filtered_out missing_pdf pdf_extract_error no_tnm_found tnm_found_stage_unknown stage_found".split()

# Query name -> the `Report` property (readable reports only) or `Patient` method that returns its expected rows.
PER_REPORT_QUERIES = {
    "treatment_signals": "treatments",
    "organ_context": "organs",
    "metastasis_mentions": "metastasis_mentions",
    "nodal_status": "nodes",
    "melanoma_spread": "melanoma",
    "metastasis_flag": "metastasis",
    "tnm_tokens": "tokens",
    "tnm_matches": "matches",
    "tnm_candidates": "candidates",
    "best_tnm": "best",
    "complete_tnm": "completed",
    "breast_ptnm": "ptnm",
    "stated_stage": "stated",
    "in_situ_reports": "in_situ",
    "breslow_stage": "breslow",
    "melanoma_t_stage": "melanoma_t",
    "prostate_t_stage": "prostate_t",
    "assembled_tnm": "assembled",
    "report_histology": "biomarkers",
    "sbr_grade": "biomarkers",
    "hormone_receptors": "biomarkers",
    "her2_assays": "biomarkers",
    "her2_classification": "biomarkers",
    "pdl1_cps": "biomarkers",
}
PER_PATIENT_QUERIES = {
    "patient_report_stats": "stats",
    "first_treatment": "first_treatment",
    "first_metastasis": "first_metastasis",
    "latest_stage": "latest",
    "highest_stage": "highest",
    "breast_baseline": "breast",
    "melanoma_baseline": "melanoma",
    "treatment_baseline": "by_treatment",
    "general_baseline": "general",
    "stage_patients": "result",
}


def group_by_patient(reports):
    grouped = defaultdict(list)
    for report in reports:
        grouped[report.ipp].append(report)
    return {
        ipp: Patient(patient_reports)
        for ipp, patient_reports in grouped.items()
        if ipp is not None
    }


def _count_by_key(key_columns, keys, count_column="patients"):
    return [
        dict(zip(key_columns.split(), key)) | {count_column: count}
        for key, count in Counter(keys).items()
    ]


def _sum_by_key(rows, *keys):
    totals = defaultdict(Counter)
    for row in rows:
        totals[tuple(row.pop(key) for key in keys)].update(
            {name: int(value) for name, value in row.items()}
        )
    return [dict(zip(keys, key)) | dict(sums) for key, sums in totals.items()]


def _decode_sidecar(content):
    def reject_constant(constant):
        raise ValueError(constant)

    for encoding, codec in (
        ("utf-8", "utf-8-sig"),
        ("cp1252", "cp1252"),
        ("latin-1", "latin-1"),
    ):
        try:
            parsed = json.loads(
                content.decode(codec), parse_int=str, parse_constant=reject_constant
            )
            return (encoding, parsed) if isinstance(parsed, dict) else (None, {})
        except UnicodeDecodeError:
            continue
        except ValueError:
            break
    return None, {}


class Archive:
    def __init__(self, folder):
        self.folder = folder
        self.terms = TermMatcher(
            (row["concept"], row["term"], row["edges"])
            for row in self.table("clinical_terms")
        )

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def expected(self, query):
        if query in PER_REPORT_QUERIES:
            results = (
                (report.file, getattr(report, PER_REPORT_QUERIES[query]))
                for report in self.readable
            )
            file_rows = (
                (file, rows if isinstance(rows, list) else [rows])
                for file, rows in results
                if rows
            )
            return [
                row | {"metadata_file": file}
                for file, rows in file_rows
                for row in rows
            ]
        if query in PER_PATIENT_QUERIES:
            results = (
                (ipp, getattr(patient, PER_PATIENT_QUERIES[query])())
                for ipp, patient in self.patients.items()
            )
            return [row | {"ipp": ipp} for ipp, row in results if row]
        return list(getattr(self, query)())

    @cached_property
    def cohort_list(self):
        cohort = {}
        for record in sorted(
            self.table("cohort_records"), key=lambda record: record["record_no"]
        ):
            date_keys = [
                strip(record[field])[:10].replace("-", "")
                for field in ("date_diag_tkc", "date_diag_dcc")
            ]
            date_keys = [
                text
                for text in date_keys
                if len(text) == 8 and text.isascii() and text.isdigit()
            ] + [""]
            if strip(record["ipp"]):
                cohort[strip(record["ipp"])] = strip(
                    record["organe"]
                ).upper() or None, parse_date_key(date_keys[0])
        return cohort

    @cached_property
    def reports(self):
        return [
            Report(row, self.terms, self.cohort_list) for row in self.table("reports")
        ]

    @cached_property
    def readable(self):
        return [report for report in self.reports if report.readable]

    @cached_property
    def patients(self):
        return group_by_patient(self.reports)

    def _registry_cohort(self, code_prefixes, start, end):
        """Return each patient's earliest matching registry row, with diagnosis `day` and `patient` (None if no reports)."""
        timestamp_columns = (
            "date_prelevement",
            "stage_date",
            "date_diagnostic_created_at",
        )
        rows = self.table("diagnoses")
        rows.sort(
            key=lambda row: (
                [row[column] or datetime.max for column in timestamp_columns],
                row["diagnostic_id"],
            )
        )
        members = {}
        for row in rows:
            ipp, day = (
                strip(row["ipp_ocr"]),
                row["date_prelevement"] and row["date_prelevement"].date(),
            )
            if (
                ipp
                and day
                and start <= day <= end
                and strip(row["code_cim"]).upper().startswith(code_prefixes)
            ):
                members.setdefault(ipp, row | {"ipp": ipp, "day": day})
        cohort = {ipp: ("SEIN", member["day"]) for ipp, member in members.items()}
        patients = group_by_patient(
            Report(r.row, self.terms, cohort) for r in self.reports if r.ipp in cohort
        )
        return [
            member | {"patient": patients.get(ipp)} for ipp, member in members.items()
        ]

    @cached_property
    def invasive(self):
        members = self._registry_cohort(("C50",), date(2015, 1, 1), date.max)
        for member in members:
            result = (
                member["patient"].result() if member["patient"] else defaultdict(str)
            )
            member["gated"] = bool(member["patient"] and member["patient"].evidence)
            member["counted"] = member["gated"] and "LOBULAR" in (
                result["histology_type"] or ""
            )
            member["label"] = stages.to_count_label(result["stage"])
        return members

    @cached_property
    def refreshed(self):
        rows = {}
        for member in self._registry_cohort(
            ("C50", "D05"), date(2020, 1, 1), date(2025, 12, 31)
        ):
            if member["patient"]:
                row = {
                    k: strip(v) if isinstance(v, str) else v
                    for k, v in member["patient"].result().items()
                }
                row |= {
                    "organe": "SEIN",
                    "code_cim": strip(member["code_cim"]),
                    "patient": member["patient"],
                }
                row |= {"date_diag_tkc": member["day"], "date_diag_dcc": None}
                row |= {"stage": row["stage"] and stages.to_count_label(row["stage"])}
                rows[member["ipp"]] = row | {
                    "treatment_keywords": row["treatment_keywords"] or None
                }
        return rows

    @cached_property
    def stored(self):
        rows = {row["ipp"]: row for row in self.table("stored_patients")}
        for row in rows.values():
            if row["treatment_keywords"] is not None:
                row["treatment_keywords"] = " | ".join(
                    word for word in row["treatment_keywords"] if word is not None
                )
        return rows

    def report_kind(self):
        return [
            {"metadata_file": r.file, "document_kind": r.kind, "excluded": r.excluded}
            for r in self.reports
        ]

    def _disposition(self, row):
        labels = [
            Text(self.terms, strip(row[f]))
            for f in ("type_description", "format_com_desc", "prescription_desc")
        ]
        doc_type, doc_format, prescription = labels
        is_discharge_letter = (
            doc_format.low
            == "lettre de liaison à la sortie d'un établissement de soins"
        )
        if doc_type.low == "hl7" or not (
            is_discharge_letter
            or prescription.has("unwanted_prescription")
            or doc_type.has("unwanted_type")
        ):
            return "kept"
        is_pathology = any(
            word in label.low
            for label in labels
            for word in ("anapath", "anatomo", "histolog", "cytolog")
        )
        return "pathology_override" if is_pathology else "rejected"

    def report_label_filter(self):
        return [
            {"metadata_file": r.file, "disposition": self._disposition(r.row)}
            for r in self.reports
        ]

    def report_text(self):
        return [
            {
                "metadata_file": r.file,
                "text": r.text.text,
                "text_length": len(r.text.text),
            }
            for r in self.readable
        ]

    def term_mentions(self):
        return [
            {
                "metadata_file": r.file,
                "concept": concept,
                "start_pos": start + 1,
                "mention": r.text.text[start:end],
            }
            for r in self.readable
            for concept in self.terms.by_concept
            for start, end in r.text.mentions(concept)
        ]

    def stage_reports(self):
        doc_seq_by_file = {
            row.metadata_file: row.doc_seq
            for patient in self.patients.values()
            for row in patient.rows
        }
        return [
            report.staged | {"doc_seq": doc_seq_by_file.get(report.file)}
            for report in self.reports
        ]

    def merge_biomarkers(self):
        biomarkers_by_ipp = {
            ipp: [r.biomarkers for r in p.history if r.readable]
            for ipp, p in self.patients.items()
        }
        return [
            markers.merge(biomarkers) | {"ipp": ipp}
            for ipp, biomarkers in biomarkers_by_ipp.items()
            if biomarkers
        ]

    def patient_biomarkers(self):
        return [
            markers.build_biomarker_profile(patient.history) | {"ipp": ipp}
            for ipp, patient in self.patients.items()
        ]

    def biomarker_sources(self):
        for ipp, patient in self.patients.items():
            sources = (
                markers.build_biomarker_profile(patient.history)[
                    "breast_anapath_sources"
                ]
                or ""
            ).split(";")
            for r in (
                report for report in patient.history if report.citation in sources
            ):
                tier = 1 if r.kind == "pathology" else 2
                yield {
                    "ipp": ipp,
                    "tier": tier,
                    "date_key": r.date_key,
                    "metadata_file": r.file,
                    "source": r.citation,
                }

    def lobular_gate(self):
        for ipp, patient in self.patients.items():
            if patient.evidence:
                counts = {
                    "evidence_count": len(patient.evidence),
                    "reports_passed": len(patient.history),
                }
                yield {
                    "ipp": ipp,
                    "evidence": ";".join(
                        report.citation for report in patient.evidence
                    ),
                } | counts

    def running_match_totals(self):
        document_count = match_count = 0
        for patient_no, ipp in enumerate(sorted(self.patients), 1):
            stats = self.patients[ipp].stats()
            document_count = document_count + stats["documents_with_match"]
            match_count = match_count + stats["total_matches"]
            running_totals = {
                "cumulative_documents_with_match": document_count,
                "cumulative_matches": match_count,
            }
            yield {"ipp": ipp, "patient_no": patient_no} | running_totals

    def strategy_comparison(self):
        strategy_results = (
            (p.baseline(), p.latest(), p.highest()) for p in self.patients.values()
        )
        labels = (
            tuple(stages.to_count_label(result["stage"]) for result in results)
            for results in strategy_results
        )
        return _count_by_key("baseline_label latest_label highest_label", labels)

    def extraction_yield(self):
        rows = [
            {
                "report_year": r.date.year if r.date else 0,
                "document_kind": r.kind,
                "report_count": 1,
            }
            | {status: r.staged["status"] == status for status in STATUSES}
            for r in self.reports
        ]
        groups = _sum_by_key(rows, "report_year", "document_kind")
        return [
            group | {"staged_share": group["stage_found"] / group["report_count"]}
            for group in groups
        ]

    def lobular_counts_refresh(self):
        lobular_members = [member for member in self.invasive if member["counted"]]
        counts = Counter(
            (member["day"].year, label)
            for member in lobular_members
            for label in ("ALL", member["label"])
        )
        group_keys = [(year, label) for year in range(2015, 2026) for label in LABELS]
        return [
            {
                "annee": year,
                "stage": label,
                "cancer_lobulaire_count": counts[year, label],
            }
            for year, label in group_keys
        ]

    def lobular_funnel(self):
        def build_funnel_row(member):
            history = member["patient"].history if member["patient"] else []
            return {
                "annee": member["day"].year,
                "in_cohort": True,
                "with_reports": bool(history),
                "with_pathology": any(
                    report.readable and report.kind == "pathology" for report in history
                ),
                "passed_gate": member["gated"],
                "counted": member["counted"],
                "staged": member["counted"] and member["label"] != "UNKNOWN",
            }

        return _sum_by_key(map(build_funnel_row, self.invasive), "annee")

    def registry_stage_concordance(self):
        def derive_registry_stage(tnm_code):
            for match in notation.find_strict_matches(tnm_code or "")[:1]:
                return stages.breast(
                    match["t"],
                    match["n"],
                    "m0" if match["m"] in (None, "mx") else match["m"],
                )
            return None

        pairs = (
            (derive_registry_stage(member["tnm_code"]) or "UNKNOWN", member["label"])
            for member in self.invasive
        )
        return _count_by_key("registry_stage report_stage", pairs)

    def morphology_concordance(self):
        groups = [
            "neither_lobular",
            "text_only",
            "registry_only",
            "both_lobular",
            "uncoded",
        ]

        def build_concordance_row(member):
            digits = "".join(
                c for c in member["code_morphologique"] or "" if c in "0123456789"
            )
            member_group = groups[
                (
                    2 * digits.startswith(("8520", "8522")) + member["gated"]
                    if digits
                    else -1
                )
            ]
            return {"annee": member["day"].year} | {
                group: group == member_group for group in groups
            }

        return _sum_by_key(map(build_concordance_row, self.invasive), "annee")

    def metastasis_free_curve(self):
        def get_follow_up_days(rows):
            return [
                row.report.offset
                for row in rows
                if row.report.offset is not None and row.report.offset >= 0
            ]

        outcomes_by_stage = defaultdict(list)
        for member in self.invasive:
            if member["patient"] and (
                follow_up_days := get_follow_up_days(member["patient"].rows)
            ):
                events = get_follow_up_days(member["patient"].signals)
                outcomes_by_stage[member["label"]].append(
                    (min(events), True) if events else (max(follow_up_days), False)
                )
        for stage, outcomes in outcomes_by_stage.items():
            survival = 1.0
            for day in sorted({day for day, is_event in outcomes if is_event}):
                at_risk = sum(duration >= day for duration, _ in outcomes)
                events = outcomes.count((day, True))
                survival *= 1 - events / at_risk
                yield {
                    "stage": stage,
                    "day_no": day,
                    "at_risk": at_risk,
                    "events": events,
                    "metastasis_free": survival,
                }

    def patient_stage_refresh(self):
        ids = {*self.stored, *self.refreshed}
        return [
            self.stored.get(ipp, {"review_note": None}) | self.refreshed.get(ipp, {})
            for ipp in ids
        ]

    def incremental_patient_refresh(self):
        for ipp, new in self.refreshed.items():
            old = self.stored.get(ipp)
            last_received_at = max(r.row["received_at"] for r in new["patient"].history)
            if reason := first(
                (not old, "new_patient"),
                (
                    old and old["date_diag_tkc"] != new["date_diag_tkc"],
                    "diagnosis_changed",
                ),
                (
                    old and (old["last_update"] or datetime.min) < last_received_at,
                    "new_report",
                ),
            ):
                yield new | {"due_reason": reason}

    def refresh_change_log(self):
        for ipp, row in self.refreshed.items():
            for field in (
                "stage",
                "histology_type",
                "er_status",
                "pr_status",
                "her2_status",
            ):
                old = self.stored.get(ipp, {}).get(field)
                new = row[field]
                change = first(
                    (ipp not in self.stored, "inserted"),
                    (old is None, "filled"),
                    (new is None, "erased"),
                )
                if old != new:
                    values = {
                        "old_value": old,
                        "new_value": new,
                        "change_type": change or "changed",
                    }
                    yield {"ipp": ipp, "field_name": field} | values

    def review_worklist(self):
        def get_report_value(report, field):
            if field != "stage":
                return report.biomarkers[field] if report.readable else None
            stage = report.staged["stage"]
            context = report.staged["tnm_context"]
            return (
                stages.to_count_label(stage)
                if stage and not context.startswith("post_treatment")
                else None
            )

        for ipp, row in self.refreshed.items():
            reports_in_window = [
                report
                for report in row["patient"].history
                if report.within(-90, 90, True)
            ]
            for field in (
                "stage",
                "histology_type",
                "er_status",
                "pr_status",
                "her2_status",
            ):
                observations = [
                    (r.file, get_report_value(r, field))
                    for r in reports_in_window
                    if get_report_value(r, field)
                ]
                if conflicts := [
                    observation
                    for observation in observations
                    if observation[1] != row[field]
                ]:
                    review_row = {
                        "ipp": ipp,
                        "field_name": field,
                        "patient_value": row[field],
                    }
                    review_row |= {
                        "agreeing": len(observations) - len(conflicts),
                        "dissenting": len(conflicts),
                    }
                    yield review_row | dict(
                        zip(("metadata_file", "report_value"), conflicts[0])
                    )

    def decode_sidecars(self):
        for file in self.table("sidecar_files"):
            if file["file_path"].endswith(".json.txt") and "/" not in file["file_path"]:
                encoding, payload = _decode_sidecar(file["content"])
                patient, episode, document = (
                    payload.get(key) or {} for key in ("Patient", "Episode", "Document")
                )
                yield {
                    "metadata_file": file["file_path"],
                    "decoded": encoding is not None,
                    "encoding": encoding,
                    "patient_ipp": patient.get("IPP"),
                    "top_ipp": payload.get("IPP"),
                    "start_date": episode.get("StartDate"),
                    "visit_number": episode.get("VisitNumber"),
                    "numero_episode": episode.get("NumeroEpisode"),
                    "file_name": document.get("FileName"),
                    "pdf_document_name": document.get("PDFDocumentName"),
                    "type_description": document.get("TypeDescription"),
                    "format_com_desc": document.get("FormatComDesc"),
                    "prescription_desc": document.get("PrescriptionDesc"),
                    "create_date": document.get("CreateDate"),
                    "update_date": document.get("UpdateDate"),
                    "received_at": file["modified_at"],
                    "sidecar_bytes": len(file["content"]),
                }

    def extract_pdf_text(self):
        for file in self.table("pdf_files"):
            native, ocr = (
                normalize_text("\n".join(p or "" for p in file[f] or []))
                for f in ("native_pages", "ocr_pages")
            )
            source, text = first(
                (file["read_error"] is not None, ("error", None)),
                (len(strip(native)) < 40 and ocr, ("ocr", ocr)),
                (True, ("native", native)),
            )
            row = {"pdf_file": file["file_path"], "text_source": source, "text": text}
            if file["file_path"].endswith(".pdf"):
                yield row | {"extract_error": file["read_error"]}

    def landed_reports(self):
        pdfs = {
            row["pdf_file"]: row | {"pdf_present": True}
            for row in self.extract_pdf_text()
        }
        missing_pdf = {"pdf_present": False, "text": None, "extract_error": None}
        decoded = [row for row in self.decode_sidecars() if row["decoded"]]
        return [
            row
            | pdfs.get(
                row["metadata_file"].removesuffix("json.txt") + "pdf", missing_pdf
            )
            for row in decoded
        ]

    def ingest_landing_folder(self):
        archive = {
            row["metadata_file"]: row | {"action": "kept"}
            for row in self.table("reports")
        }
        for row in self.landed_reports():
            existing = archive.get(row["metadata_file"])
            if not existing or row["received_at"] > existing["received_at"]:
                archive[row["metadata_file"]] = row | {
                    "action": "replaced" if existing else "inserted"
                }
        return [
            row | {"text_length": None if row["text"] is None else len(row["text"])}
            for row in archive.values()
        ]

    def recover_unread_reports(self):
        def is_text_too_short(row):
            return len(strip(normalize_text(row["text"] or ""))) < 40

        pdfs = {row["pdf_file"]: row for row in self.extract_pdf_text()}
        for report in self.reports:
            row, pdf = report.row, pdfs.get(report.pdf_file)
            failure_reason = first(
                (not row["pdf_present"], "missing_pdf"),
                (row["extract_error"] is not None, "pdf_extract_error"),
                (is_text_too_short(row), "no_text"),
            )
            is_usable = (
                pdf and pdf["extract_error"] is None and not is_text_too_short(pdf)
            )
            outcome = first(
                (not pdf, "not_landed"),
                (is_usable, "recovered"),
                (True, "still_unread"),
            )
            row = row | pdf | {"pdf_present": True} if is_usable else row
            if failure_reason:
                length = None if row["text"] is None else len(row["text"])
                yield row | {
                    "ipp": report.ipp,
                    "fault": failure_reason,
                    "outcome": outcome,
                    "text_length": length,
                }

    @cached_property
    def landed(self):
        return [
            Report(row, self.terms, self.cohort_list) for row in self.landed_reports()
        ]

    def extract_folder_to_csv(self):
        def format_csv_value(value):
            return first(
                (value is None, "null"),
                (value is True, "yes"),
                (value is False, "no"),
                (True, str(value)),
            )

        for result in (
            patient.result() for patient in group_by_patient(self.landed).values()
        ):
            result["document_date"] = (
                result["date_key"] if result["report"].dated else None
            )
            yield {name: format_csv_value(value) for name, value in result.items()}

    def _judged(self):
        for report in (
            report for report in self.landed if report.ipp in self.cohort_list
        ):
            dates = [
                parse_date_key(strip(report.row[field])[:8])
                for field in ("create_date", "update_date")
            ]
            is_recent = min(filter(None, dates), default=date.min) >= date(2020, 1, 1)
            yield report, self._disposition(report.row) if is_recent else "too_old"

    def export_cohort_files(self):
        for report, disposition in self._judged():
            if disposition in ("kept", "pathology_override"):
                export_flags = {
                    "pdf_copied": report.row["pdf_present"],
                    "by_override": disposition != "kept",
                }
                yield report.row | {
                    "ipp": report.ipp,
                    "pdf_file": report.pdf_file,
                } | export_flags

    def selection_audit(self):
        def build_audit_counts(disposition, has_pdf, decode_errors=0):
            is_copied = disposition in ("kept", "pathology_override")
            return {
                "copied_json": is_copied,
                "copied_pdf": is_copied and has_pdf,
                "missing_pdf": is_copied and not has_pdf,
                "decode_errors": decode_errors,
                "filtered_by_date": disposition == "too_old",
                "filtered_by_label": disposition == "rejected",
                "kept_by_override": disposition == "pathology_override",
            }

        total_key = {"scope": "total", "ipp": "ALL"}
        rows = [
            total_key
            | build_audit_counts(
                None, False, sum(not row["decoded"] for row in self.decode_sidecars())
            )
        ]
        for report, disposition in self._judged():
            report_counts = build_audit_counts(disposition, report.row["pdf_present"])
            rows += [
                total_key | report_counts,
                {"scope": "patient", "ipp": report.ipp} | report_counts,
            ]
        return _sum_by_key(rows, "scope", "ipp")
