"""Extract TNM expressions from report text and select the best one for each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    element_at,
    get,
    isnotnull,
    length,
    lit,
    size,
    substring,
    transform,
    when,
)

from oncostage.functions.collections import (
    collection_literal,
    array_max_by,
    let,
    struct_of,
)
from oncostage.functions.matches import (
    find_all,
    find_start_positions,
    with_start_positions,
)
from oncostage.functions.stages import breast_stage, general_stage, stage_rank
from oncostage.functions.tnm import (
    STANDALONE_TOKEN,
    LOOSE_FORM,
    POST_TREATMENT,
    STRICT_FORM,
    axis_anchored_pattern,
    is_post_treatment,
    extract_standalone_tokens,
    read_loose,
    read_strict,
    has_post_treatment_token,
    tnm_context,
)
from oncostage.operators.reports import CONSULTATION, PATHOLOGY, RCP, is_kind
from oncostage.operators.rows import unnest


def find_tnm_tokens(texts: DataFrame) -> DataFrame:
    """Add `tnm_tokens`, the standalone tokens; null when a cheap pre-check shows there are none."""
    folded = col("folded")
    may_have_token = folded.rlike("[tnm][x0-4]") | folded.contains("tis")
    return texts.withColumn(
        "tnm_tokens", when(may_have_token, extract_standalone_tokens("text"))
    )


def list_tnm_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per standalone T, N or M token."""
    tokens = with_start_positions(
        "tnm_tokens", find_start_positions("text", STANDALONE_TOKEN)
    )
    return unnest(
        find_tnm_tokens(texts), "metadata_file", when(size("tnm_tokens") > 0, tokens)
    ).select(
        "metadata_file",
        "start_pos",
        substring("value", 1, 1).alias("axis"),
        "value",
        is_post_treatment(col("prefix")).alias("post_treatment"),
        "before_irm",
    )


def find_tnm_matches(texts: DataFrame, *, positions: bool = False) -> DataFrame:
    """Add `tnm_matches`: the strict-form matches, falling back to loose-form matches if there are none.

    With `positions`, each match also gets a `start_pos`, which downstream steps preserve.
    """
    folded = col("folded")
    strict = find_all("text", axis_anchored_pattern(STRICT_FORM, "t"), 1)
    strict_df = texts.withColumn("_strict", when(folded.rlike("n[x0-3]"), strict))
    is_strict = array_size("_strict") > 0
    loose = when(
        ~is_strict & folded.rlike("m[x01]"),
        transform(find_all("text", LOOSE_FORM), read_loose),
    )
    df = strict_df.withColumn(
        "tnm_matches",
        when(is_strict, transform("_strict", read_strict)).otherwise(loose),
    )
    if positions:
        starts = when(is_strict, find_start_positions("text", STRICT_FORM)).otherwise(
            find_start_positions("text", LOOSE_FORM)
        )
        matches_with_positions = when(
            size("tnm_matches") > 0, with_start_positions("tnm_matches", starts)
        )
        df = df.withColumn("tnm_matches", matches_with_positions)
    return df.drop("_strict")


def find_tnm_candidates(texts: DataFrame) -> DataFrame:
    """Add `tnm_candidates`: the first match of each distinct (T, N, M) triple, with its context and general stage.

    Nx yields a null stage in prostate reports with uncertain nodal status. Requires `find_tnm_matches`,
    `tag_organs` and `tag_nodes`.
    """
    matches = col("tnm_matches")
    prostate_nodes_uncertain = col("mentions_prostate") & col("nodes_uncertain")

    def deduplicate_matches(triples: Column) -> Column:
        indices = transform(
            array_distinct(triples),
            lambda triple: array_position(triples, triple).cast("int"),
        )
        return transform(indices, lambda index: element_at(matches, index))

    def build_candidate(match: Column) -> Column:
        t, n, m = match["t"], match["n"], match["m"]
        return (
            match.withField("m", coalesce(m, lit("mx")))
            .withField("tnm_context", tnm_context(match["prefixes"]))
            .withField(
                "stage",
                when((n != "nx") | ~prostate_nodes_uncertain, general_stage(t, n, m)),
            )
            .dropFields("prefixes")
        )

    triples = transform(
        matches, lambda match: concat_ws(" ", match["t"], match["n"], match["m"])
    )
    return texts.withColumn(
        "tnm_candidates", transform(let(triples, deduplicate_matches), build_candidate)
    )


def rank_tnm_candidates(texts: DataFrame) -> DataFrame:
    """Add `best_overall` and `best_untreated`, the top-ranked candidates including and excluding post-treatment ones.

    The choice between them depends on the patient's organ and is deferred to `settle_best_tnm`, so only
    these two candidates go through the cohort join. Requires `find_tnm_candidates` and `tag_treatments`.
    """
    preference = _context_preference()

    def rank_key(candidate: Column) -> list[Column]:
        context_rank = array_position(preference, candidate["tnm_context"])
        return [
            context_rank,
            stage_rank(candidate["stage"]),
            candidate["m"] != "mx",
            length(candidate["raw"]),
        ]

    def select_best(candidates: Column) -> Column:
        return let(
            array_max_by(candidates, rank_key),
            lambda top: top.withField("candidate_count", size(candidates)),
        )

    def is_untreated(candidate: Column) -> Column:
        return ~(
            candidate["tnm_context"].startswith(POST_TREATMENT)
            | has_post_treatment_token(candidate["raw"])
        )

    best_candidates = transform(
        array("tnm_candidates", F.filter("tnm_candidates", is_untreated)), select_best
    )
    ranked = texts.withColumn(
        "_best", when(size("tnm_candidates") > 0, best_candidates)
    )
    return ranked.withColumns(
        {"best_overall": get("_best", 0), "best_untreated": get("_best", 1)}
    ).drop("_best")


def settle_best_tnm(reports: DataFrame) -> DataFrame:
    """Add `best_tnm`, excluding post-treatment candidates for prostate reports. Requires `resolve_organ`."""
    best = when(col("is_prostate"), col("best_untreated")).otherwise(
        col("best_overall")
    )
    return reports.withColumn("best_tnm", best)


def complete_best_tnm(reports: DataFrame) -> DataFrame:
    """Add `complete_tnm`: `best_tnm` restaged for breast, or with N0 M0 imputed for prostate.

    Imputation needs an M with no value and no contrary evidence, and sets `assumed`. Requires `resolve_metastasis`.
    """
    t, n, m, stage = (col(f"best_tnm.{field}") for field in ("t", "n", "m", "stage"))
    n_resolvable = (n != "nx") | ~(col("nodes_positive") | col("nodes_uncertain"))
    incomplete = col("is_prostate") & (m == "m") & stage.isNull() & (t != "tx")
    assumed_stage = when(
        incomplete & n_resolvable & ~col("metastasis_detected"),
        general_stage(t, n, lit("m0")),
    )
    is_assumed = isnotnull("_assumed_stage")
    completed = struct_of(
        t=t,
        n=when(is_assumed & (n == "nx"), "n0").otherwise(n),
        m=when(is_assumed, "m0").otherwise(m),
        stage=coalesce(
            "_assumed_stage", when(col("is_breast"), breast_stage(t, n, m)), stage
        ),
        raw=col("best_tnm.raw"),
        tnm_context=col("best_tnm.tnm_context"),
        assumed=is_assumed,
    )
    return (
        reports.withColumn("_assumed_stage", assumed_stage)
        .withColumn("complete_tnm", when(isnotnull("best_tnm"), completed))
        .drop("_assumed_stage")
    )


def _context_preference() -> Column:
    """Return the TNM contexts in ascending order of preference, based on the report's kind and treatments."""

    def context_array(*contexts: str) -> Column:
        return collection_literal(contexts, "array<string>")

    has_surgery = col("surgery_detected")
    has_other_treatment = col("chemo_detected") | col("radiotherapy_detected")
    is_surgical = is_kind(PATHOLOGY) | (
        is_kind(RCP) & has_surgery & ~has_other_treatment
    )
    is_medical = is_kind(CONSULTATION) | (
        is_kind(RCP) & has_other_treatment & ~has_surgery
    )
    return (
        when(is_surgical, context_array("unknown", "clinical", "pathologic"))
        .when(is_medical, context_array("pathologic", "unknown", "clinical"))
        .otherwise(context_array("unknown", "pathologic", "clinical"))
    )
