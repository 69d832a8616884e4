"""Extract biomarkers from report text and merge them across a patient's reports."""

import re

from tests.brute_force.mentions import is_word_boundary

ORDINAL_SCALES = {
    "intensity": ["0", "+", "++", "+++"],
    "ihc_score": ["0", "1+", "2+", "3+"],
    "ish_result": ["NOT_AMPLIFIED", "AMPLIFIED"],
    "qualification": ["HER2_NULL", "ULTRALOW", "LOW", "POSITIVE"],
    "status": ["NEGATIVE", "POSITIVE"],
}
BIOMARKER_FIELDS = (
    "histology_type grade_sbr sbr_tubule_score sbr_nuclear_score sbr_mitotic_score er_percent er_intensity er_status "
    "pr_percent pr_intensity pr_status hormone_receptor_status_project her2_ihc_score her2_ish_result her2_status "
    "her2_qualification_project pdl1_cps_value pdl1_cps_status_project"
).split()
HISTOLOGY_TYPES = (
    "nst lobular mucinous tubular cribriform papillary micropapillary metaplastic apocrine neuroendocrine "
    "other_specified"
).split()


def first(*cases):
    return next((value for condition, value in cases if condition), None)


def _status_from_threshold(value):
    return None if value is None else "POSITIVE" if value >= 10 else "NEGATIVE"


def _combined_receptor_status(values):
    statuses = (values["er_status"], values["pr_status"])
    return first(
        ("POSITIVE" in statuses, "POSITIVE"),
        (statuses == ("NEGATIVE", "NEGATIVE"), "NEGATIVE"),
    )


def _extract_histology(text):
    matched_types = (
        []
        if text.has("in_situ_only")
        else [name.upper() for name in HISTOLOGY_TYPES if text.has(name)]
    )
    if matched_types:
        return (
            "MIXED_NST_LOBULAR"
            if matched_types[:2] == ["NST", "LOBULAR"]
            else matched_types[0]
        )
    return first(
        (text.has("carcinoma_in_situ") and not text.has("invasive"), "IN_SITU")
    )


def _extract_grade(text):
    grade_by_numeral = {"i": 1, "ii": 2, "iii": 3, "1": 1, "2": 2, "3": 3}
    grade_pattern = re.compile(r"\s*(?:de\s+)?(?:grade)?\s*(iii|ii|i|1|2|3)")
    matches = (
        grade_pattern.match(text.low, end)
        for _, end in text.mentions("grade") + text.mentions("grade_eponym")
    )
    grade = max(
        (
            grade_by_numeral[match[1]]
            for match in matches
            if match and is_word_boundary(text.low, match.end())
        ),
        default=None,
    )
    triples = text.taken(
        "grade", text.values(r"\(([1-3]\s*,\s*[1-3]\s*,\s*[1-3])\)", False), 80, "\n()"
    )
    scores = max(
        ([int(part) for part in triple.split(",")] for triple in triples),
        key=sum,
        default=[None] * 3,
    )
    return dict(zip(BIOMARKER_FIELDS[1:5], [grade, *scores]))


def _extract_receptors(text):
    intensity_by_prefix = {"fa": "+", "mo": "++", "fo": "+++", "in": "+++"}
    percentages = text.values(r"(100|[1-9][0-9]|[0-9])\s*%")
    intensities = text.values(
        r"intensit[ée]\s*[:=]?\s*(0|\+\+\+|\+\+|\+|faible|mod[ée]r[ée]|fort|intense)"
    )
    values = {}
    for marker in ("er", "pr"):
        percent = max(map(int, text.taken(marker, percentages, 120)), default=None)
        levels = [
            intensity_by_prefix.get(word[:2], word)
            for word in text.taken(marker, intensities, 140)
        ]
        explicit_status = first(
            (text.has(f"{marker}_positive"), "POSITIVE"),
            (text.has(f"{marker}_negative"), "NEGATIVE"),
        )
        values[f"{marker}_percent"] = percent
        values[f"{marker}_intensity"] = max(
            levels, key=ORDINAL_SCALES["intensity"].index, default=None
        )
        values[f"{marker}_status"] = _status_from_threshold(percent) or explicit_status
    explicit_status = first(
        (text.has("hr_positive"), "POSITIVE"),
        (text.has("hr_negative", "triple_negative"), "NEGATIVE"),
    )
    return values | {
        "hormone_receptor_status_project": _combined_receptor_status(values)
        or explicit_status
    }


def _extract_her2(text):
    score = max(
        text.taken("her2", text.values(r"(?:score\s*)?(0|1\+|2\+|3\+)"), 180),
        default=None,
    )
    ish = first(
        (text.chain(["her2", "ish", "ish_not_amplified"], 160, "\n"), "NOT_AMPLIFIED"),
        (text.chain(["her2", "ish", "ish_amplified"], 160, "\n"), "AMPLIFIED"),
    )
    status = first(
        (ish == "NOT_AMPLIFIED", None),
        (text.has("her2_positive"), "POSITIVE"),
        (text.has("her2_negative"), "NEGATIVE"),
    )
    status, qualification = first(
        (score == "3+" or ish == "AMPLIFIED", ("POSITIVE", "POSITIVE")),
        (score == "2+" and ish == "NOT_AMPLIFIED", ("NEGATIVE", "LOW")),
        (score == "1+" or text.has("her2_low"), (status or "NEGATIVE", "LOW")),
        (text.has("her2_ultralow"), (status, "ULTRALOW")),
        (score == "0" or text.has("her2_null"), (status or "NEGATIVE", "HER2_NULL")),
        (text.has("triple_negative"), ("NEGATIVE", None)),
        (True, (status, None)),
    )
    return dict(zip(BIOMARKER_FIELDS[12:16], [score, ish, status, qualification]))


def _extract_pdl1(text):
    score_pattern = re.compile(r"\s*[=:<>≥≤]?\s*([0-9]+)")
    scores = [
        (start, int(match[1]))
        for start, end in text.mentions("cps")
        if (match := score_pattern.match(text.low, end))
    ]
    max_score = max(text.taken("pdl1", scores, 120, "\n"), default=None)
    value = max_score if max_score is not None and max_score < 2**31 else None
    return {
        "pdl1_cps_value": value,
        "pdl1_cps_status_project": _status_from_threshold(max_score),
    }


def read(text):
    return (
        {"histology_type": _extract_histology(text)}
        | _extract_grade(text)
        | _extract_receptors(text)
        | _extract_her2(text)
        | _extract_pdl1(text)
    )


def _merge_histology_types(types):
    distinct = list(dict.fromkeys(types))[:2]
    if len(distinct) < 2 or distinct[0] == "MIXED_NST_LOBULAR":
        return distinct[0] if distinct else None
    return (
        "MIXED_NST_LOBULAR"
        if sorted(distinct) == ["LOBULAR", "NST"]
        else "OTHER_SPECIFIED"
    )


def merge(records):
    merged = {}
    for field in BIOMARKER_FIELDS:
        values = [record[field] for record in records if record[field] is not None]
        sort_key = first(
            *((name in field, labels.index) for name, labels in ORDINAL_SCALES.items())
        )
        merged[field] = (
            _merge_histology_types(values)
            if field == "histology_type"
            else max(values, key=sort_key, default=None)
        )
    return merged


def build_biomarker_profile(history):
    eligible_reports = [
        r
        for r in history
        if r.readable and r.within(-90, 90, True) and r.text.has("breast")
    ]
    pathology_reports = [r for r in eligible_reports if r.kind == "pathology"]
    fallback_reports = [
        r for r in eligible_reports if r.kind in ("consultation", "rcp", "radiology")
    ]
    values, fallback_values = merge([r.biomarkers for r in pathology_reports]), merge(
        [r.biomarkers for r in fallback_reports]
    )
    missing_fields = [field for field in BIOMARKER_FIELDS if values[field] is None]
    values |= {field: fallback_values[field] for field in missing_fields}
    for marker in ("er", "pr"):
        values[f"{marker}_status"] = (
            _status_from_threshold(values[f"{marker}_percent"])
            or values[f"{marker}_status"]
        )
    values["hormone_receptor_status_project"] = (
        _combined_receptor_status(values) or values["hormone_receptor_status_project"]
    )
    score, ish, status, qualification = (
        values[field] for field in BIOMARKER_FIELDS[12:16]
    )
    values["her2_status"], values["her2_qualification_project"] = first(
        (status == "POSITIVE", (status, "POSITIVE")),
        (score == "1+" or (score, ish) == ("2+", "NOT_AMPLIFIED"), ("NEGATIVE", "LOW")),
        (score == "0" and qualification is None, ("NEGATIVE", "HER2_NULL")),
        (True, (status, qualification)),
    )
    sources = [
        report.citation
        for reports, fields in (
            (pathology_reports, BIOMARKER_FIELDS),
            (fallback_reports, missing_fields),
        )
        for report in reports
        if any(report.biomarkers[field] is not None for field in fields)
    ]
    return values | {"breast_anapath_sources": ";".join(sources) or None}
