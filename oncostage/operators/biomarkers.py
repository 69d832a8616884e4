"""Extract breast histology, grade, hormone receptors, HER2 and PD-L1 from each report's text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    length,
    lit,
    transform,
    translate,
    upper,
    when,
)

from oncostage.functions.collections import (
    OrdinalScale,
    array_max_by,
    case_when,
    lookup,
)
from oncostage.functions.matches import find_all
from oncostage.functions.patterns import (
    ANY_CHAR,
    OPTIONAL_SPACE,
    NON_NEWLINE_CHAR,
    SPACES,
    WORD_END,
    WORD_START,
    sequence_pattern,
)
from oncostage.operators.rows import built_once
from oncostage.vocabulary import Vocabulary

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
MIXED = "MIXED_NST_LOBULAR"

# Ordinal biomarker scales, each ordered from lowest to highest.
STATUSES = OrdinalScale([NEGATIVE, POSITIVE])
INTENSITIES = OrdinalScale(["0", "+", "++", "+++"])
HER2_SCORES = OrdinalScale(["0", "1+", "2+", "3+"])
ISH_RESULTS = OrdinalScale(["NOT_AMPLIFIED", "AMPLIFIED"])
HER2_QUALIFICATIONS = OrdinalScale(["HER2_NULL", "ULTRALOW", "LOW", POSITIVE])

# A receptor percentage or a PD-L1 score is positive at or above this value.
POSITIVITY_THRESHOLD = 10

# Invasive histology concepts in order of precedence. NST is carcinoma of no special type.
_HISTOLOGIES = (
    "nst",
    "lobular",
    "mucinous",
    "tubular",
    "cribriform",
    "papillary",
    "micropapillary",
    "metaplastic",
    "apocrine",
    "neuroendocrine",
    "other_specified",
)

HISTOLOGY_CONCEPTS = (*_HISTOLOGIES, "in_situ_only", "carcinoma_in_situ", "invasive")

# Maps staining intensity words (accents removed) to their symbols.
_INTENSITY_WORDS = {"faible": "+", "modere": "++", "fort": "+++", "intense": "+++"}

# Patterns for the values that follow a marker. Each captures the value as its only group. Word
# boundary checks are slow, so a lookahead tests the first character beforehand.
_GRADE_PATTERN = f"{OPTIONAL_SPACE}(?:de{SPACES})?(?:grade{OPTIONAL_SPACE})?(i{{1,3}}|[123]){WORD_END}"
_SUBSCORES_PATTERN = rf"\(([123](?:{OPTIONAL_SPACE},{OPTIONAL_SPACE}[123]){{2}})\)"
_PERCENTAGE_PATTERN = f"(?=[0-9]){WORD_START}(100|[1-9]?[0-9]){OPTIONAL_SPACE}%"
_INTENSITY_PATTERN = rf"(?=i){WORD_START}intensit[eé]{OPTIONAL_SPACE}[:=]?{OPTIONAL_SPACE}(0|\+{{1,3}}|faible|mod[eé]r[eé]|fort|intense)"
_HER2_SCORE_PATTERN = rf"(?=[s0-3]){WORD_START}(?:score{OPTIONAL_SPACE})?(0|[123]\+)"
_CPS_NUMBER_PATTERN = f"{OPTIONAL_SPACE}[=:<>≥≤]?{OPTIONAL_SPACE}([0-9]+)"


def classify_by_threshold(value: Column) -> Column:
    """Return POSITIVE at or above `POSITIVITY_THRESHOLD`, NEGATIVE below it, and null for null input."""
    return when(value >= POSITIVITY_THRESHOLD, POSITIVE).when(
        value < POSITIVITY_THRESHOLD, NEGATIVE
    )


def hormone_receptor_status() -> Column:
    """Return POSITIVE if `er_status` or `pr_status` is positive, NEGATIVE if both are negative, otherwise null."""
    er, pr = col("er_status"), col("pr_status")
    return when((er == POSITIVE) | (pr == POSITIVE), POSITIVE).when(
        (er == NEGATIVE) & (pr == NEGATIVE), NEGATIVE
    )


def is_lobular() -> Column:
    """Return whether `histology_type` is lobular, including mixed types; never null."""
    return upper("histology_type").contains("LOBULAR").eqNullSafe(True)


def _extract_values_after(
    vocabulary: Vocabulary, *markers: str, value: str, gap: int, between: str = ANY_CHAR
) -> Column:
    """Extract the next `value` within `gap` characters of each marker mention, even if it belongs to another marker."""
    pattern = f"{vocabulary.pattern(*markers)}(?={sequence_pattern('', value, gap=gap, between=between)})"
    return when(vocabulary.holds(*markers), find_all("folded", pattern, 1))


def read_histology(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `histology_type`: the highest-precedence invasive type mentioned, else IN_SITU. Negation is ignored."""
    has_concept = vocabulary.holds
    histology_cases = [
        (has_concept(concept), concept.upper()) for concept in _HISTOLOGIES
    ]
    invasive = when(
        ~has_concept("in_situ_only"),
        case_when(
            [(has_concept("nst") & has_concept("lobular"), MIXED), *histology_cases]
        ),
    )
    in_situ = when(
        has_concept("carcinoma_in_situ") & ~has_concept("invasive"), "IN_SITU"
    )
    return texts.withColumn("histology_type", coalesce(invasive, in_situ))


def read_grade(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the highest `grade_sbr` and, independently, the three sub-scores with the largest sum."""

    def parse_grade(grade: Column) -> Column:
        return when(grade.startswith("i"), length(grade)).otherwise(
            grade.try_cast("int")
        )

    def parse_subscores(triple: Column) -> Column:
        return find_all(triple, "[123]").cast("array<int>")

    grades = _extract_values_after(
        vocabulary, "grade", "grade_eponym", value=_GRADE_PATTERN, gap=0
    )
    triples = _extract_values_after(
        vocabulary, "grade", value=_SUBSCORES_PATTERN, gap=80, between=r"[^\n()]"
    )
    max_subscores = array_max_by(
        transform(triples, parse_subscores),
        lambda scores: [scores[0] + scores[1] + scores[2]],
    )
    graded_df = texts.withColumns(
        {
            "grade_sbr": array_max(transform(grades, parse_grade)),
            "_subscores": max_subscores,
        }
    )
    subscore_cols = ("sbr_tubule_score", "sbr_nuclear_score", "sbr_mitotic_score")
    return graded_df.withColumns(
        {name: get("_subscores", index) for index, name in enumerate(subscore_cols)}
    ).drop("_subscores")


def read_hormone_receptors(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the percentage, intensity and status of the oestrogen (ER) and progesterone (PR) receptors.

    The percentage determines the status. A status stated in the text is used only if there is no percentage.
    """

    def normalize_intensity(raw_value: Column) -> Column:
        return coalesce(
            lookup(_INTENSITY_WORDS, translate(raw_value, "é", "e")), raw_value
        )

    def get_stated_status(marker: str, *extra_negative_concepts: str) -> Column:
        is_negative = vocabulary.holds(f"{marker}_negative", *extra_negative_concepts)
        return when(vocabulary.holds(f"{marker}_positive"), POSITIVE).when(
            is_negative, NEGATIVE
        )

    measurement_cols, status_cols = {}, {}
    for marker in ("er", "pr"):
        percentages = _extract_values_after(
            vocabulary, marker, value=_PERCENTAGE_PATTERN, gap=120
        )
        intensities = _extract_values_after(
            vocabulary, marker, value=_INTENSITY_PATTERN, gap=140
        )
        measurement_cols[f"{marker}_percent"] = array_max(
            percentages.cast("array<int>")
        )
        measurement_cols[f"{marker}_intensity"] = INTENSITIES.highest_of(
            transform(intensities, normalize_intensity)
        )
        status_cols[f"{marker}_status"] = coalesce(
            classify_by_threshold(col(f"{marker}_percent")), get_stated_status(marker)
        )
    overall_status = coalesce(
        hormone_receptor_status(), get_stated_status("hr", "triple_negative")
    )
    return (
        texts.withColumns(measurement_cols)
        .withColumns(status_cols)
        .withColumn("hormone_receptor_status_project", overall_status)
    )


def read_her2_assays(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the highest immunohistochemistry `her2_ihc_score` and the hybridisation `her2_ish_result`."""

    def has_ish_result(result: str) -> Column:
        pattern = sequence_pattern(
            *map(vocabulary.pattern, ("her2", "ish", result)),
            gap=160,
            between=NON_NEWLINE_CHAR,
        )
        return vocabulary.holds("ish") & col("folded").rlike(pattern)

    score = HER2_SCORES.highest_of(
        _extract_values_after(vocabulary, "her2", value=_HER2_SCORE_PATTERN, gap=180)
    )
    ish = when(has_ish_result("ish_not_amplified"), "NOT_AMPLIFIED").when(
        has_ish_result("ish_amplified"), "AMPLIFIED"
    )
    return texts.withColumns({"her2_ihc_score": score, "her2_ish_result": ish})


def classify_her2(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `her2_status` and `her2_qualification_project` from the first matching rule. Run after `read_her2_assays`."""
    has_concept = vocabulary.holds
    score = col("her2_ihc_score")
    ish = col("her2_ish_result")
    not_amplified = ish == "NOT_AMPLIFIED"
    stated_status = (
        when(not_amplified, None)
        .when(has_concept("her2_positive"), POSITIVE)
        .when(has_concept("her2_negative"), NEGATIVE)
    )
    stated_or_negative = coalesce(stated_status, lit(NEGATIVE))
    rules = [
        ((score == "3+") | (ish == "AMPLIFIED"), POSITIVE, POSITIVE),
        ((score == "2+") & not_amplified, NEGATIVE, "LOW"),
        ((score == "1+") | has_concept("her2_low"), stated_or_negative, "LOW"),
        (has_concept("her2_ultralow"), stated_status, "ULTRALOW"),
        ((score == "0") | has_concept("her2_null"), stated_or_negative, "HER2_NULL"),
        (has_concept("triple_negative"), NEGATIVE, None),
    ]
    return texts.withColumns(
        {
            "her2_status": case_when(
                [(condition, status) for condition, status, _ in rules], stated_status
            ),
            "her2_qualification_project": case_when(
                (condition, qualification) for condition, _, qualification in rules
            ),
        }
    )


def read_pdl1(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the maximum PD-L1 combined positive score (CPS) and its status. Comparison operators are ignored."""
    cps_pattern = vocabulary.pattern("cps") + _CPS_NUMBER_PATTERN
    scores = _extract_values_after(
        vocabulary, "pdl1", value=cps_pattern, gap=120, between=NON_NEWLINE_CHAR
    )
    max_cps = col("_cps")
    return (
        texts.withColumn("_cps", array_max(scores.cast("array<double>")))
        .withColumns(
            {
                "pdl1_cps_value": max_cps.try_cast("int"),
                "pdl1_cps_status_project": classify_by_threshold(max_cps),
            }
        )
        .drop("_cps")
    )


@built_once
def read_biomarkers(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add all eighteen biomarker columns."""
    for step in (
        read_histology,
        read_grade,
        read_hormone_receptors,
        read_her2_assays,
        classify_her2,
        read_pdl1,
    ):
        texts = step(texts, vocabulary)
    return texts
