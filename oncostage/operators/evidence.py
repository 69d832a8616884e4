"""Context-aware detection of treatment and cancer spread in report text.

The `tag_` steps need only the text, so they run where it is read. `resolve_organ` and
`resolve_metastasis` need the patient's organ but no text, so they run after the cohort join.
All distances are in characters.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    isnull,
    lit,
    regexp_count,
    size,
    sort_array,
    transform,
    when,
)

from oncostage.functions.collections import case_when, struct_of
from oncostage.functions.matches import (
    MatchContextExtractor,
    find_all,
    find_start_positions,
    with_start_positions,
)
from oncostage.functions.patterns import (
    NON_NEWLINE_CHAR,
    either_order_pattern,
    sequence_pattern,
)
from oncostage.operators.cohorts import BREAST, PROSTATE
from oncostage.operators.reports import RADIOLOGY, is_kind
from oncostage.operators.rows import unnest
from oncostage.vocabulary import Vocabulary

MAX_KEYWORDS = 20

# Maps each flag column to the concept that sets it.
TREATMENT_FLAGS = {
    "treatment_detected": "treatment",
    "surgery_detected": "surgery",
    "chemo_detected": "chemo",
    "radiotherapy_detected": "radiotherapy",
}

# Melanoma M1 subtypes in order of precedence: brain, lung, other viscera, distant skin or nodes.
_M1_SUBTYPES = ("m1d", "m1b", "m1c", "m1a")

_METASTASIS_CONTEXT = MatchContextExtractor(420)


def tag_treatments(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the treatment flags and up to `MAX_KEYWORDS` sorted, distinct `treatment_keywords`. Negation is ignored."""
    flags = {
        name: vocabulary.holds(concept) for name, concept in TREATMENT_FLAGS.items()
    }
    keywords = sort_array(
        array_distinct(find_all("folded", vocabulary.pattern("treatment")))
    )
    capped_keywords = when(
        flags["treatment_detected"], F.slice(keywords, 1, MAX_KEYWORDS)
    ).otherwise(array())
    return texts.withColumns({**flags, "treatment_keywords": capped_keywords})


def tag_organs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `mentions_breast`, `mentions_prostate` and `is_melanoma`, based on the text alone."""
    concepts = {
        "mentions_breast": "breast",
        "mentions_prostate": "prostate",
        "is_melanoma": "melanoma",
    }
    return texts.withColumns(
        {name: vocabulary.holds(concept) for name, concept in concepts.items()}
    )


def resolve_organ(reports: DataFrame) -> DataFrame:
    """Add `is_prostate` and `is_breast` from text mentions or the patient's organ. Prostate takes precedence."""
    organ = col("organ")
    is_prostate = col("mentions_prostate") | organ.eqNullSafe(PROSTATE)
    is_breast = ~is_prostate & (col("mentions_breast") | organ.eqNullSafe(BREAST))
    return reports.withColumns({"is_prostate": is_prostate, "is_breast": is_breast})


def tag_nodes(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `nodes_positive`, `nodes_uncertain` and `has_imaging`, and derive `inferred_n` from them."""
    extractor = MatchContextExtractor(120)

    def is_not_negated(excerpt: Column) -> Column:
        return ~vocabulary.found_in(extractor.lead(excerpt, 120), "node_negation")

    def is_certain(excerpt: Column) -> Column:
        return is_not_negated(excerpt) & ~vocabulary.found_in(
            extractor.window(excerpt, before=120, after=80), "node_suspect"
        )

    flagged = texts.withColumns(
        {
            "nodes_positive": exists(
                _extract_excerpts(vocabulary, "node_positive", extractor), is_certain
            ),
            "nodes_uncertain": exists(
                _extract_excerpts(vocabulary, "node_suspect", extractor), is_not_negated
            ),
            "has_imaging": is_kind(RADIOLOGY) | vocabulary.holds("imaging"),
        }
    )
    is_imaging_negative = col("has_imaging") & ~col("nodes_uncertain")
    inferred_n = (
        when(col("nodes_positive"), "n1")
        .when(is_imaging_negative, "n0")
        .otherwise("nx")
    )
    return flagged.withColumn("inferred_n", inferred_n)


def tag_metastasis(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `mention_affirmed` and the two flags that can override it in a breast report."""

    def is_affirmed(excerpt: Column) -> Column:
        # Precedence doesn't matter here, so check the most common veto first to short-circuit.
        vetoes = _build_veto_conditions(vocabulary, excerpt)
        most_common_veto = vetoes.pop("negated_near")
        return ~reduce(or_, vetoes.values(), most_common_veto)

    folded = col("folded")
    regional_nodes_pattern = either_order_pattern(
        *map(vocabulary.pattern, ("node_metastasis", "breast_node_area")), gap=80
    )
    may_be_regional = vocabulary.holds("node_metastasis") & vocabulary.holds("breast")
    return texts.withColumns(
        {
            "mention_affirmed": exists(
                _extract_excerpts(vocabulary, "metastasis", _METASTASIS_CONTEXT),
                is_affirmed,
            ),
            "breast_nodes_only": may_be_regional
            & ~vocabulary.holds("distant_site")
            & folded.rlike(regional_nodes_pattern),
            "names_distant_site": vocabulary.holds("distant_site", "breast_distant"),
        }
    )


def list_metastasis_mentions(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per metastasis mention, with its exclusion reason, if any, in `veto`."""

    def classify_mention(excerpt: Column) -> Column:
        return struct_of(
            veto=case_when(
                (condition, veto)
                for veto, condition in _build_veto_conditions(
                    vocabulary, excerpt
                ).items()
            )
        )

    classified = texts.withColumn(
        "mentions",
        transform(
            _extract_excerpts(vocabulary, "metastasis", _METASTASIS_CONTEXT),
            classify_mention,
        ),
    )
    with_positions = with_start_positions(
        "mentions", find_start_positions("folded", vocabulary.pattern("metastasis"))
    )
    mentions = unnest(
        classified, "metadata_file", when(size("mentions") > 0, with_positions)
    )
    return mentions.select(
        "metadata_file", "start_pos", "veto", isnull("veto").alias("affirmed")
    )


def tag_melanoma_spread(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `melanoma` struct, null unless the report mentions melanoma. Requires `tag_nodes`.

    Its fields are `nodal_signal`, `confirmed` (distant spread), `m_subtype`, `ldh_status` and `hedged`.
    """
    extractor = MatchContextExtractor(220)
    holds = vocabulary.holds
    found_in = vocabulary.found_in
    uncertainty_concepts = ("hedge", "benign", "surveillance")

    def is_distant_node(excerpt: Column) -> Column:
        window = extractor.window(excerpt, before=220, after=220)
        is_sentinel_only = holds("sentinel") & ~found_in(window, "spread")
        return ~(
            found_in(extractor.lead(excerpt, 160), "node_negation")
            | found_in(window, *uncertainty_concepts)
            | is_sentinel_only
        )

    def is_confirmed(excerpt: Column) -> Column:
        window = extractor.window(excerpt, before=200, after=100)
        return ~(
            found_in(window, "hedge", "benign")
            | (holds("surveillance") & found_in(window, "past"))
        )

    def has_ldh_level(level: str) -> Column:
        ldh_pattern = sequence_pattern(
            vocabulary.pattern("ldh"),
            vocabulary.pattern(level),
            gap=40,
            between=NON_NEWLINE_CHAR,
        )
        return holds("ldh") & col("folded").rlike(ldh_pattern)

    nodal_signal = (
        when(
            exists(
                _extract_excerpts(vocabulary, "far_node", extractor), is_distant_node
            ),
            "non_regional",
        )
        .when(
            (holds("satellite") & ~holds("sentinel")) | col("nodes_positive"),
            "positive",
        )
        .otherwise("unknown")
    )
    spread = struct_of(
        nodal_signal=nodal_signal,
        confirmed=exists(
            _extract_excerpts(vocabulary, "spread", extractor), is_confirmed
        ),
        m_subtype=case_when(
            [(holds(f"site_{subtype}"), subtype) for subtype in _M1_SUBTYPES], "m1"
        ),
        ldh_status=case_when(
            [(has_ldh_level(level), level) for level in ("ldh_high", "ldh_normal")],
            "ldh_unknown",
        ),
        hedged=holds(*uncertainty_concepts),
    )
    return texts.withColumn("melanoma", when(holds("melanoma"), spread))


def resolve_metastasis(reports: DataFrame) -> DataFrame:
    """Add `metastasis_detected`, which follows `mention_affirmed` unless a breast or melanoma rule overrides it."""
    unsupported = col("breast_nodes_only") | (
        col("is_breast") & ~col("names_distant_site")
    )
    detected = (
        when(
            col("melanoma.confirmed")
            | (col("melanoma.nodal_signal") == "non_regional"),
            True,
        )
        .when(col("melanoma.hedged"), False)
        .otherwise(col("mention_affirmed") & ~unsupported)
    )
    return reports.withColumn("metastasis_detected", detected)


def _extract_excerpts(
    vocabulary: Vocabulary, concept: str, extractor: MatchContextExtractor
) -> Column:
    excerpts = extractor.excerpts("folded", vocabulary.pattern(concept))
    return when(vocabulary.holds(concept), excerpts).otherwise(array())


def _build_veto_conditions(
    vocabulary: Vocabulary, excerpt: Column
) -> dict[str, Column]:
    """Build the conditions that exclude the metastasis mention in `excerpt`, in order of precedence.

    Sentence boundaries are ignored, so an unrelated negation nearby also excludes a mention.
    """
    pattern = vocabulary.pattern
    found_in = vocabulary.found_in
    window = _METASTASIS_CONTEXT.window(excerpt, before=180, after=120)
    board_header_pattern = sequence_pattern(
        *map(pattern, ("board_diagnostic", "board_surgical", "board_metastatic")),
        gap=160,
    )
    no_distant_site = ~found_in(window, "distant_site") | vocabulary.holds(
        "no_other_site"
    )
    return {
        "board_header": excerpt.rlike(board_header_pattern),
        "service_menu": regexp_count(excerpt, lit(pattern("service_menu"))) >= 2,
        "negated_before": found_in(_METASTASIS_CONTEXT.lead(excerpt, 180), "negation"),
        "negated_near": found_in(window, "local_negation"),
        "form_label": found_in(window, "form_label"),
        "location_negated": window.rlike(
            either_order_pattern(
                pattern("negation"), pattern("secondary_location"), gap=40
            )
        ),
        "regional_node": found_in(window, "regional_node") & no_distant_site,
    }
