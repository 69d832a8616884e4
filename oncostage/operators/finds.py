"""Rules for staging a report from evidence other than a plain TNM expression.

Each step takes normalized texts and adds one *finding*: a struct with `t`, `n`, `m`, `stage` and the `raw`
source text, or null if the rule doesn't match. The cascade then selects the first applicable finding.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    transform,
    translate,
    upper,
    when,
)

from oncostage.functions.collections import (
    array_max_by,
    case_when,
    let,
    lookup,
    struct_of,
)
from oncostage.functions.matches import (
    MatchContextExtractor,
    find_all,
    extract_groups,
    find_start_positions,
)
from oncostage.functions.patterns import OPTIONAL_SPACE, SPACES, WORD_END, WORD_START
from oncostage.functions.stages import (
    ROMAN,
    T_CATEGORIES,
    StageTable,
    breast_stage,
    general_stage,
    melanoma_stage,
)
from oncostage.functions.text import contains_any, null_string, collapse_whitespace
from oncostage.functions.tnm import (
    N_CATEGORY,
    SEPARATOR,
    T_CATEGORY,
    TOKEN_END,
    TOKEN_START,
    is_post_treatment,
)
from oncostage.operators.reports import PATHOLOGY, is_kind
from oncostage.vocabulary import Vocabulary


def _join_with_optional_space(*items: str) -> str:
    return OPTIONAL_SPACE.join(items)


# Boundary checks are slow, so these patterns first test for a letter, which rules out most positions.

# Pathological TNM, with optional whitespace between tokens: "p T 1c p N 0".
_PT_PATTERN = "(?i)" + _join_with_optional_space(
    f"p(?<={TOKEN_START}.)", "t", f"({T_CATEGORY})"
)
_PN_PATTERN = _join_with_optional_space("p?", "n", f"({N_CATEGORY})")
_PM_PATTERN = _join_with_optional_space("p?", "m", "(x|0|1[abc]?)")
_FULL_PTNM_PATTERN = (
    f"{_PT_PATTERN}{SEPARATOR}{_PN_PATTERN}{SEPARATOR}(?:{_PM_PATTERN})?"
)
_STANDALONE_PT_PATTERN = _PT_PATTERN + TOKEN_END

# Explicitly stated stage: "stade IIB", "stage AJCC 2".
_STAGE_LABEL_PATTERN = "(?:[0-4]|iv|i{1,3}[abc]?)"
_STAGE_PHRASE_PATTERN = (
    _join_with_optional_space(
        f"sta[dg]e(?<={WORD_START}.{{5}})", "(?:ajcc)?", _STAGE_LABEL_PATTERN
    )
    + WORD_END
)

# Melanoma thickness: "Breslow 2,5 mm", "2,5 mm d'épaisseur selon Breslow".
_THICKNESS_PATTERN = "[0-9]++(?:[.,][0-9]++)?"
_BRESLOW_PREFIX_PATTERN = _join_with_optional_space(
    "breslow", "(?:de|:|=)?", _THICKNESS_PATTERN, "mm"
)
_BRESLOW_SUFFIX_PATTERN = SPACES.join(
    (
        _join_with_optional_space(_THICKNESS_PATTERN, "mm"),
        "d'[eé]paisseur",
        "selon",
        "breslow",
    )
)
_BRESLOW_MEASUREMENT_PATTERN = f"(?=[b0-9]){WORD_START}(?:{_BRESLOW_PREFIX_PATTERN}|{_BRESLOW_SUFFIX_PATTERN}){WORD_END}"

# Maximum Breslow thickness in mm for each T category below T4.
_BRESLOW_LIMITS = {"t1": 1.0, "t2": 2.0, "t3": 4.0}

# Thickness range in mm that is classified as T1b even without ulceration.
_T1B_THICKNESS_RANGE = (0.8, 1.0)


def _build_staged_finding(
    evidence: Column,
    build_categories: Callable[[Column], Column],
    stage_table: StageTable,
) -> Column:
    """Build a finding from `build_categories(evidence)` with its stage from `stage_table`; null if `evidence` is null."""
    findings = transform(array_compact(array(evidence)), build_categories)
    return get(
        transform(
            findings,
            lambda finding: finding.withField(
                "stage", stage_table(finding["t"], finding["n"], finding["m"])
            ),
        ),
        0,
    )


def find_breast_ptnm(texts: DataFrame) -> DataFrame:
    """Add `breast_ptnm`: the most complete pTNM, falling back to the highest standalone pT with N0 M0 `inferred`."""

    def parse_full_ptnm(match: Column) -> Column:
        def build_categories(groups: Column) -> Column:
            t, n, m = (
                concat(lit(axis), groups[index]) for index, axis in enumerate("tnm")
            )
            return struct_of(
                t=t,
                n=n,
                m=when(m == "m", "mx").otherwise(m),
                raw=collapse_whitespace(match),
                inferred=False,
            )

        return let(extract_groups(match, _FULL_PTNM_PATTERN, 3), build_categories)

    def parse_standalone_pt(match: Column) -> Column:
        t = concat(lit("t"), extract_groups(match, _STANDALONE_PT_PATTERN, 1)[0])
        return struct_of(
            t=t, n="n0", m="m0", raw=collapse_whitespace(match), inferred=True
        )

    def completeness_key(finding: Column) -> list[Column]:
        return [sum((finding[axis] != f"{axis}x").cast("int") for axis in "tnm")]

    full_ptnm = array_max_by(
        transform(find_all("text", _FULL_PTNM_PATTERN), parse_full_ptnm),
        completeness_key,
    )
    standalone_pts = F.filter(
        transform(find_all("text", _STANDALONE_PT_PATTERN), parse_standalone_pt),
        lambda finding: finding["t"] != "tx",
    )
    best_finding = coalesce(
        full_ptnm,
        array_max_by(standalone_pts, lambda finding: [T_CATEGORIES.rank(finding["t"])]),
    )
    may_have_pt = col("folded").rlike(
        _join_with_optional_space("p", "t", "(?:is|[x0-4])")
    )
    return texts.withColumn(
        "breast_ptnm",
        when(
            may_have_pt,
            _build_staged_finding(best_finding, lambda finding: finding, breast_stage),
        ),
    )


def find_stated_stage(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `stated_stage`: the first "stade X" phrase, if oncology terms are nearby. Stage 0 maps to stage I."""
    folded = col("folded")

    def has_oncology_context(window: Column) -> Column:
        return vocabulary.found_in(window, "oncology") & ~vocabulary.found_in(
            window, "stage_veto"
        )

    def parse_stage_phrase(phrase: Column) -> Column:
        label = upper(regexp_substr(phrase, lit(rf"{_STAGE_LABEL_PATTERN}\z")))
        return struct_of(
            t=null_string(),
            n=null_string(),
            m=null_string(),
            stage=concat(
                lit("Stage "), coalesce(lookup({"0": "I", **ROMAN}, label), label)
            ),
            raw=collapse_whitespace(phrase),
            start_pos=find_start_positions(folded, _STAGE_PHRASE_PATTERN)[0],
        )

    is_cancer_stage = let(
        get(MatchContextExtractor(80).excerpts(folded, _STAGE_PHRASE_PATTERN), 0),
        has_oncology_context,
    )
    finding = let(regexp_extract(folded, _STAGE_PHRASE_PATTERN, 0), parse_stage_phrase)
    return texts.withColumn(
        "stated_stage",
        when(contains_any(folded, "stade", "stage") & is_cancer_stage, finding),
    )


def find_in_situ(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `in_situ`: Tis for a pathology report of in-situ carcinoma without any invasion term, negated or not."""
    holds = vocabulary.holds
    basis = when(holds("ductal_in_situ"), "ductal_term").when(
        holds("in_situ") & holds("no_invasion"), "no_invasion_phrase"
    )
    finding = struct_of(
        t="tis",
        n=null_string(),
        m=null_string(),
        stage="Stage I",
        raw="carcinoma in situ",
        basis=basis,
    )
    return texts.withColumn(
        "in_situ",
        when(is_kind(PATHOLOGY) & ~holds("invasion") & basis.isNotNull(), finding),
    )


def _infer_m_category() -> Column:
    return when(col("has_imaging"), "m0").otherwise("mx")


def find_breslow(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `breslow`: a melanoma staged from its maximum `thickness_mm` and its `ulceration`. Requires `tag_nodes`."""
    ulcer_absent = vocabulary.holds("ulcer_absent")
    ulcer_present = vocabulary.holds("ulcer_present")

    def parse_measurement(match: Column) -> Column:
        number = translate(regexp_extract(match, _THICKNESS_PATTERN, 0), ",", ".")
        with_implied_decimal = regexp_replace(number, r"\A0(?=[0-9]+\z)", "0.")
        return struct_of(
            mm=with_implied_decimal.cast("double"), raw=collapse_whitespace(match)
        )

    def build_categories(measurement: Column) -> Column:
        mm = measurement["mm"]
        t_category = case_when(
            [(mm <= limit, t) for t, limit in _BRESLOW_LIMITS.items()], "t4"
        )
        t_suffix = (
            when(~(ulcer_absent | ulcer_present), "")
            .when(ulcer_absent & ~mm.between(*_T1B_THICKNESS_RANGE), "a")
            .otherwise("b")
        )
        return struct_of(
            t=concat(t_category, t_suffix),
            n=col("inferred_n"),
            m=_infer_m_category(),
            raw=measurement["raw"],
            thickness_mm=mm,
            ulceration=when(ulcer_absent, "absent")
            .when(ulcer_present, "present")
            .otherwise("unknown"),
        )

    max_measurement = array_max_by(
        transform(find_all("folded", _BRESLOW_MEASUREMENT_PATTERN), parse_measurement),
        lambda item: [item["mm"]],
    )
    finding = _build_staged_finding(max_measurement, build_categories, melanoma_stage)
    return texts.withColumn("breslow", when(vocabulary.holds("melanoma"), finding))


def _pre_treatment_tokens(axis: str) -> Column:
    return F.filter(
        "tnm_tokens",
        lambda token: token["value"].startswith(axis)
        & ~is_post_treatment(token["prefix"]),
    )


def _usable_t_tokens() -> Column:
    return F.filter(_pre_treatment_tokens("t"), lambda token: token["value"] != "tx")


def find_melanoma_t(texts: DataFrame) -> DataFrame:
    """Add `melanoma_t`: a melanoma staged from its highest explicit T, with N and M inferred.

    Applies only when no metastasis is detected. Requires `find_tnm_tokens`, `tag_organs` and `tag_nodes`.
    """

    def build_categories(t: Column) -> Column:
        return struct_of(t=t, n=col("inferred_n"), m=_infer_m_category(), raw=t)

    highest_t = T_CATEGORIES.highest_of(_usable_t_tokens()["value"])
    return texts.withColumn(
        "melanoma_t",
        when(
            col("is_melanoma"),
            _build_staged_finding(highest_t, build_categories, melanoma_stage),
        ),
    )


def find_prostate_t(texts: DataFrame) -> DataFrame:
    """Add `prostate_t`: the highest T, preferring MRI values, with N0 M0 assumed.

    Suspicious nodes yield Nx and a null stage. Applies only when no metastasis is detected. Requires
    `find_tnm_tokens`, `tag_organs` and `tag_nodes`.
    """

    def build_categories(t: Column) -> Column:
        return struct_of(
            t=t, n=when(col("nodes_uncertain"), "nx").otherwise("n0"), m="m0", raw=t
        )

    def derive_stage(t: Column, n: Column, m: Column) -> Column:
        return when(n == "n0", general_stage(t, n, m))

    best_token = array_max_by(
        _usable_t_tokens(),
        lambda token: [token["before_irm"], T_CATEGORIES.rank(token["value"])],
    )
    is_applicable = col("mentions_prostate") & ~col("nodes_positive")
    return texts.withColumn(
        "prostate_t",
        when(
            is_applicable,
            _build_staged_finding(best_token["value"], build_categories, derive_stage),
        ),
    )


def find_assembled_tnm(texts: DataFrame) -> DataFrame:
    """Add `assembled_tnm`: the lowest T with the first known N and M, if they map to a stage.

    Requires `find_tnm_tokens`.
    """

    def get_first_known(axis: str) -> Column:
        return array_max_by(
            _pre_treatment_tokens(axis)["value"], lambda value: [value != f"{axis}x"]
        )

    def build_finding(tnm: Column) -> Column:
        t, n, m = tnm["t"], tnm["n"], tnm["m"]
        raw = concat(t, lit(" "), n, lit(" "), m)
        stage = general_stage(t, n, m)
        return when(
            raw.isNotNull() & stage.isNotNull(),
            struct_of(t=t, n=n, m=m, raw=raw, stage=stage),
        )

    lowest_t = array_max_by(
        _pre_treatment_tokens("t")["value"], lambda value: [-T_CATEGORIES.rank(value)]
    )
    tnm = struct_of(t=lowest_t, n=get_first_known("n"), m=get_first_known("m"))
    return texts.withColumn(
        "assembled_tnm", when(size("tnm_tokens") >= 3, let(tnm, build_finding))
    )
