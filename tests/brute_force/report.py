"""Reference implementation of the extraction and staging rules for a single report."""

import re
from datetime import date
from functools import cached_property

from tests.brute_force import markers, notation, stages
from tests.brute_force.markers import first
from tests.brute_force.mentions import (
    Text,
    is_word_boundary,
    find_overlapping_matches,
    strip,
    remove_overlaps,
)

UNDATED = "99999999"
TREATMENTS = ("treatment", "surgery", "chemo", "radiotherapy")


def parse_date_key(date_key):
    try:
        return (
            date.fromisoformat(date_key) if re.fullmatch("[0-9]{8}", date_key) else None
        )
    except ValueError:
        return None


def normalize_text(text):
    normalized = (text or "").translate(
        {0xA0: " ", 0xAD: "", 0xFB01: "fi", 0xFB02: "fl", 0x0D: "\n"}
    )
    return re.sub("[ \t]+", " ", normalized)


def _make_finding(t, n, m, table, **extra_fields):
    return {"t": t, "n": n, "m": m, "stage": table(t, n, m), **extra_fields}


class Report:
    def __init__(self, row, terms, cohort):
        self.row = row
        self.terms = terms
        self.file = row["metadata_file"]
        self.ipp = (
            strip(row["patient_ipp"] or row["top_ipp"] or self.file.split("_")[0])
            or None
        )
        self.organ, self.diagnosis_date = cohort.get(self.ipp, (None, None))
        self.pdf_file = self.file.removesuffix(".json.txt") + ".pdf"
        sidecar_date = (
            row["start_date"] or row["create_date"] or row["update_date"] or UNDATED
        )
        self.date_key = self._name_date() or sidecar_date[:8]
        self.date, self.dated = parse_date_key(self.date_key), self.date_key != UNDATED
        self.offset = (
            (self.date - self.diagnosis_date).days
            if self.date and self.diagnosis_date
            else None
        )
        self.readable = row["pdf_present"] and row["extract_error"] is None
        self.text = Text(terms, normalize_text(row["text"]))
        self.excluded = self.labels(
            "prescription_desc type_description format_com_desc"
        ).has("anaesthesia_label")

    def _name_date(self):
        filename = self.pdf_file
        match = re.search(r"_([0-9]{8})_[0-9]+\.pdf\Z", filename) or re.search(
            r"_([0-9]{8})\.pdf\Z", filename
        )
        key = match[1] if match else "00000000"
        return (
            key
            if 2000 <= int(key[:4]) <= 2100
            and 1 <= int(key[4:6]) <= 12
            and 1 <= int(key[6:]) <= 31
            else None
        )

    def labels(self, fields):
        return Text(
            self.terms, " ".join(self.row[field] or "" for field in fields.split())
        )

    def within(self, min_days, max_days, include_undated=False):
        return self.diagnosis_date is None or (
            include_undated
            if self.offset is None
            else min_days <= self.offset <= max_days
        )

    @cached_property
    def kind(self):
        labels = self.labels(
            "metadata_file file_name pdf_document_name type_description format_com_desc prescription_desc"
        )
        return first(
            ("rcp" in labels.low, "rcp"),
            (labels.has("pathology_label"), "pathology"),
            (
                re.search("scanner|irm|pet|echograph|radio|imagerie", labels.low),
                "radiology",
            ),
            (re.search("consult|crcssur", labels.low), "consultation"),
            (True, "other"),
        )

    @property
    def citation(self):
        return f"{self.pdf_file}:{self.date_key if self.dated else 'null'}:{self.kind}"

    @cached_property
    def biomarkers(self):
        return markers.read(self.text)

    @property
    def is_lobular_evidence(self):
        return (
            self.readable
            and self.kind == "pathology"
            and "LOBULAR" in (self.biomarkers["histology_type"] or "")
        )

    @cached_property
    def treatments(self):
        keywords = sorted(
            {self.text.low[start:end] for start, end in self.text.mentions("treatment")}
        )
        flags = {
            f"{concept}_detected": self.text.has(concept) for concept in TREATMENTS
        }
        return flags | {"treatment_keywords": " | ".join(keywords[:20])}

    @cached_property
    def organs(self):
        is_prostate = self.text.has("prostate") or self.organ == "PROSTATE"
        is_breast = not is_prostate and (
            self.text.has("breast") or self.organ == "SEIN"
        )
        flags = {
            "is_prostate": is_prostate,
            "is_breast": is_breast,
            "is_melanoma": self.text.has("melanoma"),
        }
        return flags | {"organ": self.organ}

    @cached_property
    def metastasis_mentions(self):
        mentions = []
        for span in self.text.mentions("metastasis"):
            local_context = self.text.window(span, 180, 120)
            wide_context = self.text.window(span, 420, 420)
            is_regional = local_context.has("regional_node") and (
                not local_context.has("distant_site") or self.text.has("no_other_site")
            )
            exclusion_reason = first(
                (
                    wide_context.chain(
                        ["board_diagnostic", "board_surgical", "board_metastatic"], 160
                    ),
                    "board_header",
                ),
                (len(wide_context.mentions("service_menu")) >= 2, "service_menu"),
                (self.text.lead(span, 180).has("negation"), "negated_before"),
                (local_context.has("local_negation"), "negated_near"),
                (local_context.has("form_label"), "form_label"),
                (
                    local_context.pair("negation", "secondary_location", 40),
                    "location_negated",
                ),
                (is_regional, "regional_node"),
            )
            mentions.append(
                {
                    "start_pos": span[0] + 1,
                    "veto": exclusion_reason,
                    "affirmed": exclusion_reason is None,
                }
            )
        return mentions

    @cached_property
    def nodes(self):
        text = self.text

        def find_non_negated(concept):
            return [
                span
                for span in text.mentions(concept)
                if not text.lead(span, 120).has("node_negation")
            ]

        is_positive = any(
            not text.window(span, 120, 80).has("node_suspect")
            for span in find_non_negated("node_positive")
        )
        is_uncertain = bool(find_non_negated("node_suspect"))
        has_imaging = self.kind == "radiology" or text.has("imaging")
        n = first(
            (is_positive, "n1"), (is_uncertain, "nx"), (has_imaging, "n0"), (True, "nx")
        )
        return {
            "nodes_positive": is_positive,
            "nodes_uncertain": is_uncertain,
            "has_imaging": has_imaging,
            "inferred_n": n,
        }

    @cached_property
    def melanoma(self):
        text = self.text
        if not text.has("melanoma"):
            return None
        non_negated_spans = [
            span
            for span in text.mentions("far_node")
            if not text.lead(span, 160).has("node_negation")
        ]
        distant_node_windows = [
            text.window(span, 220, 220) for span in non_negated_spans
        ]
        distant_node_windows = [
            window
            for window in distant_node_windows
            if not window.has("hedge", "benign", "surveillance")
        ]
        distant_node_windows = [
            window
            for window in distant_node_windows
            if window.has("spread") or not text.has("sentinel")
        ]
        is_node_positive = (
            text.has("satellite") and not text.has("sentinel")
        ) or self.nodes["nodes_positive"]
        exclusion_concepts = ["hedge", "benign"] + ["past"] * text.has("surveillance")
        ldh_cases = (
            (text.chain(["ldh", level], 40, "\n"), level)
            for level in ("ldh_high", "ldh_normal")
        )
        return {
            "nodal_signal": first(
                (distant_node_windows, "non_regional"),
                (is_node_positive, "positive"),
                (True, "unknown"),
            ),
            "confirmed": any(
                not text.window(span, 200, 100).has(*exclusion_concepts)
                for span in text.mentions("spread")
            ),
            "m_subtype": first(
                *((text.has(f"site_m1{site}"), f"m1{site}") for site in "dbca"),
                (True, "m1"),
            ),
            "ldh_status": first(*ldh_cases, (True, "ldh_unknown")),
        }

    @cached_property
    def metastasis(self):
        text = self.text
        detected = affirmed = any(
            mention["affirmed"] for mention in self.metastasis_mentions
        )
        if (
            text.has("breast")
            and not text.has("distant_site")
            and text.pair("node_metastasis", "breast_node_area", 80)
        ):
            detected = False
        if self.organs["is_breast"] and not text.has("distant_site", "breast_distant"):
            detected = False
        if self.melanoma:
            is_metastatic = (
                self.melanoma["confirmed"]
                or self.melanoma["nodal_signal"] == "non_regional"
            )
            detected = is_metastatic or (
                detected and not text.has("surveillance", "hedge", "benign")
            )
        return {"mention_affirmed": affirmed, "metastasis_detected": detected}

    @cached_property
    def tokens(self):
        return notation.find_standalone_tokens(self.text.text)

    @cached_property
    def matches(self):
        return notation.matches(self.text.text)

    @cached_property
    def candidates(self):
        candidates_by_tnm = {}
        for match in self.matches:
            t = match["t"]
            n = match["n"]
            m = match["m"]
            prefixes = match["prefixes"]
            basis = first(
                ("p" in prefixes, "pathologic"), ("c" in prefixes, "clinical")
            )
            context = (
                "_".join(
                    filter(
                        None,
                        ["post_treatment" * bool(set(prefixes) & set("yr")), basis],
                    )
                )
                or "unknown"
            )
            is_uncertain = (
                n == "nx"
                and self.text.has("prostate")
                and self.nodes["nodes_uncertain"]
            )
            stage = None if is_uncertain else stages.general(t, n, m)
            candidates_by_tnm.setdefault(
                (t, n, m),
                match | {"m": m or "mx", "tnm_context": context, "stage": stage},
            )
        return list(candidates_by_tnm.values())

    @cached_property
    def best(self):
        eligible = self.candidates
        if self.organs["is_prostate"]:
            eligible = [
                c
                for c in eligible
                if not c["tnm_context"].startswith("post")
                and not notation.has_y_token(c["raw"])
            ]
        has_surgery = self.text.has("surgery")
        has_non_surgical = self.text.has("chemo", "radiotherapy")
        context_priority = first(
            (
                self.kind == "pathology"
                or (self.kind == "rcp" and has_surgery and not has_non_surgical),
                "pathologic clinical unknown",
            ),
            (
                self.kind == "consultation"
                or (self.kind == "rcp" and has_non_surgical > has_surgery),
                "clinical unknown pathologic",
            ),
            (True, "clinical pathologic unknown"),
        ).split()

        def sort_key(c):
            context_rank = (
                context_priority.index(c["tnm_context"])
                if c["tnm_context"] in context_priority
                else 3
            )
            return (
                context_rank,
                -stages.rank(c["stage"]),
                c["m"] == "mx",
                -len(c["raw"]),
                c["start_pos"],
            )

        return (
            min(eligible, key=sort_key) | {"candidate_count": len(eligible)}
            if eligible
            else None
        )

    @cached_property
    def completed(self):
        if not self.best:
            return None
        t, n, m, stage = (self.best[field] for field in ("t", "n", "m", "stage"))
        if self.organs["is_breast"]:
            stage = stages.breast(t, n, m) or stage
        has_conflict = self.metastasis["metastasis_detected"] or (
            n == "nx"
            and (self.nodes["nodes_positive"] or self.nodes["nodes_uncertain"])
        )
        if (
            self.organs["is_prostate"]
            and stage is None
            and t != "tx"
            and m == "m"
            and not has_conflict
        ):
            imputed = _make_finding(
                t, "n0" if n == "nx" else n, "m0", stages.general, assumed=True
            )
            if imputed["stage"]:
                return self.best | imputed
        return self.best | {"stage": stage, "assumed": False}

    @cached_property
    def ptnm(self):
        return notation.extract_pathological_tnm(self.text.text)

    def _between_edges(self, pattern):
        low = self.text.low
        return [
            match
            for match in find_overlapping_matches(pattern, low)
            if all(is_word_boundary(low, pos) for pos in match.span())
        ]

    @cached_property
    def stated(self):
        for match in self._between_edges(
            r"(?:stade|stage)\s*(?:ajcc)?\s*([0-4]|iv|(?:iii|ii|i)[abc]?)"
        )[:1]:
            window = self.text.window(match.span(), 80, 80)
            if window.has("oncology") and not window.has("stage_veto"):
                label = (
                    ["I", "I", "II", "III", "IV"][int(match[1])]
                    if match[1].isdigit()
                    else match[1].upper()
                )
                return {"start_pos": match.start() + 1, "stage": f"Stage {label}"}
        return None

    @cached_property
    def in_situ(self):
        has = self.text.has
        invasion_negated = has("in_situ") and has("no_invasion")
        basis = first(
            (has("ductal_in_situ"), "ductal_term"),
            (invasion_negated, "no_invasion_phrase"),
        )
        is_in_situ = basis and self.kind == "pathology" and not has("invasion")
        return {"basis": basis, "t": "tis", "stage": "Stage I"} if is_in_situ else None

    def _melanoma_find(self, t, **extra_fields):
        return _make_finding(
            t,
            self.nodes["inferred_n"],
            "m0" if self.nodes["has_imaging"] else "mx",
            stages.melanoma,
            **extra_fields,
        )

    @cached_property
    def breslow(self):
        if not self.melanoma:
            return None
        number = "([0-9]+(?:[.,][0-9]+)?)"
        patterns = (
            rf"breslow\s*(?:de|:|=)?\s*{number}\s*mm",
            rf"{number}\s*mm\s+d'[eé]paisseur\s+selon\s+breslow",
        )
        matches = remove_overlaps(
            (*match.span(), match[1])
            for pattern in patterns
            for match in self._between_edges(pattern)
        )
        measurements = [
            f"0.{text[1:]}" if text.isdigit() and text[0] == "0" else text
            for _, _, text in matches
        ]
        if not measurements:
            return None
        thickness_mm = max(float(text.replace(",", ".")) for text in measurements)
        ulceration = first(
            *(
                (self.text.has(f"ulcer_{state}"), state)
                for state in ("absent", "present")
            ),
            (True, "unknown"),
        )
        t = (
            f"t{1 + (thickness_mm > 1) + (thickness_mm > 2) + (thickness_mm > 4)}"
            + {"present": "b", "absent": "a", "unknown": ""}[ulceration]
        )
        t = "t1b" if 0.8 <= thickness_mm <= 1 and ulceration != "unknown" else t
        return self._melanoma_find(t, thickness_mm=thickness_mm, ulceration=ulceration)

    def _untreated(self, axis):
        return [
            token
            for token in self.tokens
            if token["axis"] == axis and not token["post_treatment"]
        ]

    def _usable_t(self):
        return (
            []
            if self.metastasis["metastasis_detected"]
            else [t for t in self._untreated("t") if t["value"] != "tx"]
        )

    @cached_property
    def melanoma_t(self):
        t_values = self.melanoma and [token["value"] for token in self._usable_t()]
        return (
            self._melanoma_find(max(t_values, key=stages.t_rank)) if t_values else None
        )

    @cached_property
    def prostate_t(self):
        t_tokens = (
            self.text.has("prostate")
            and not self.nodes["nodes_positive"]
            and self._usable_t()
        )
        if not t_tokens:
            return None
        t = max(
            (
                token["value"]
                for token in [t for t in t_tokens if t["before_irm"]] or t_tokens
            ),
            key=stages.t_rank,
        )
        if self.nodes["nodes_uncertain"]:
            return {"t": t, "n": "nx", "m": "m0", "stage": None}
        return _make_finding(t, "n0", "m0", stages.general)

    @cached_property
    def assembled(self):
        t_values, n_values, m_values = (
            [token["value"] for token in self._untreated(axis)] for axis in "tnm"
        )
        if not (t_values and n_values and m_values):
            return None
        n, m = (
            sorted(values, key=lambda value: value.endswith("x"))[0]
            for values in (n_values, m_values)
        )
        finding = _make_finding(min(t_values, key=stages.t_rank), n, m, stages.general)
        return finding if finding["stage"] else None

    def _cascade(self):
        if self.metastasis["metastasis_detected"]:
            m = self.melanoma["m_subtype"] if self.melanoma else "m1"
            yield "metastatic_clinical", {"m": m, "stage": "Stage IV"}
        yield "breast_pathological_ptnm", self.organs["is_breast"] and self.ptnm
        yield "explicit_stage", self.stated
        yield "pathologic", self.in_situ
        if self.melanoma and self.melanoma["nodal_signal"] != "positive":
            yield "breslow_fallback", self.breslow or self.melanoma_t
        yield self.completed and self.completed["tnm_context"], self.completed
        yield "clinical", self.prostate_t
        yield "unknown", self.assembled
        yield "breslow_fallback", self.breslow

    @property
    def unstaged(self):
        row = {
            "ipp": self.ipp,
            "date_key": self.date_key,
            "document_date": self.date,
            "document_kind": self.kind,
        }
        row |= {
            "metadata_file": self.file,
            "tnm_context": "unknown",
            "match_count": 0,
            "treatment_keywords": "",
        }
        row |= dict.fromkeys(("t", "n", "m", "stage"))
        return row | {
            f"{concept}_detected": False for concept in (*TREATMENTS, "metastasis")
        }

    @cached_property
    def staged(self):
        row = self.unstaged
        if self.excluded:
            return row | {"status": "filtered_out", "tnm_context": "excluded"}
        if not self.readable:
            return row | {
                "status": (
                    "pdf_extract_error" if self.row["pdf_present"] else "missing_pdf"
                )
            }
        row |= self.treatments | self.metastasis
        for context, finding in self._cascade():
            if finding:
                status = (
                    "stage_found" if finding["stage"] else "tnm_found_stage_unknown"
                )
                match_stats = {"match_count": finding.get("candidate_count", 1)}
                return (
                    row
                    | finding
                    | match_stats
                    | {"tnm_context": context, "status": status}
                )
        return row | {"status": "no_tnm_found"}
