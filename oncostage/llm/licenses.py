"""License scanning by diagonal voting, using only DataFrame operations.

Each word n-gram of a document is joined to its occurrences in the templates. A hit at text position p
and template position t votes for the diagonal p - t. An exact copy of a template puts all its votes on
one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals
are therefore merged into a candidate span, which is verified by aligning its words with the template's.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oncostage.errors import InputError
from oncostage.functions.collections import collection_literal, let, struct_of
from oncostage.llm.corpus import ascii_lower, select_keyed_texts, extract_words
from oncostage.llm.license_templates import TEMPLATES, LicenseTemplate

# A run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Caps the broadcast template index, which has one row per word. Large enough for all published license texts.
MAX_TEMPLATE_WORDS = 1_000_000

# Shorter templates must match exactly, since a single word can indicate a different license.
MIN_FUZZY_MATCH_WORDS = 10

_DOCUMENT_COLUMNS = ("row_key", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "length", "gram_size")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_size: int = 3,
    max_shift: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and the `spans` that match a template, sorted by position.

    A span holds the word range [`start`, `end`), the `template` index into `templates`, its `label`,
    and a `similarity`: the number of aligned words divided by the template or span length, whichever is
    greater. Diagonals are merged if they are within both `max_shift` and a quarter of the template length.

    Null and empty texts have no words and no spans, and long texts are not truncated. Null ids are treated
    like any other id. Rows are deduplicated on id and text. Other columns are ignored.
    """
    template_lengths = [
        len(re.findall(WORD_PATTERN, template.wording.encode().lower().decode()))
        for template in templates
    ]
    if (
        not template_lengths
        or not all(template_lengths)
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise InputError(
            f"give templates with at least one word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    gram_sizes = sorted({min(length, gram_size) for length in template_lengths})

    diagonal_hits = _collect_diagonal_hits(
        _explode_ngrams(select_keyed_texts(docs), gram_sizes),
        _build_template_index(docs.sparkSession, templates, gram_sizes),
    )
    candidates = _merge_diagonals(diagonal_hits, max_shift).select(
        *_DOCUMENT_COLUMNS, "length", inline(array(_aligned_span()))
    )
    is_verified = col("similarity") >= when(
        col("length") < MIN_FUZZY_MATCH_WORDS, 1.0
    ).otherwise(min_similarity)
    verified_span = when(
        is_verified, struct("start", "end", "template", "label", "similarity")
    )
    spans = sort_array(collect_list(verified_span)).alias("spans")
    return (
        candidates.groupBy(*_DOCUMENT_COLUMNS)
        .agg(spans)
        .select("row_key.doc_id", "n_words", "spans")
    )


def _explode_ngrams(df: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    """Explode `text` into one row per word and n-gram size: `n_words`, `position`, the words `ahead` and `gram_hash`."""
    other_columns = [name for name in df.columns if name != "text"]
    shifted_words = (
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(gram_sizes[-1])
    )
    ngram_words = [col("ahead")[f"word_{shift}"] for shift in range(gram_sizes[-1])]
    hashes = array(*(xxhash64(lit(size), *ngram_words[:size]) for size in gram_sizes))
    return (
        df.select(
            *other_columns,
            extract_words(ascii_lower(col("text")), WORD_PATTERN).alias("words"),
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            *other_columns,
            "n_words",
            posexplode_outer(arrays_zip(*shifted_words)).alias("position", "ahead"),
        )
        .select("*", posexplode(hashes).alias("size_index", "gram_hash"))
        .withColumn("ahead", array(*ngram_words))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_sizes: Sequence[int]
) -> DataFrame:
    """Index each template's n-grams, using the largest n-gram size that fits the template."""
    rows = [
        {"template": index, "label": label, "text": text}
        for index, (label, text) in enumerate(templates)
    ]
    template_array = collection_literal(
        rows, "array<struct<template:int,label:string,text:string>>"
    )
    return (
        _explode_ngrams(
            spark.range(1, numPartitions=1).select(inline(template_array)), gram_sizes
        )
        .withColumn("gram_size", get(lit(list(gram_sizes)), "size_index"))
        .where(col("gram_size") == least("n_words", lit(gram_sizes[-1])))
        .where(col("position") + col("gram_size") <= col("n_words"))
        .withColumns(
            {"length": col("n_words"), "gram": F.slice("ahead", 1, "gram_size")}
        )
        .select(
            *_TEMPLATE_COLUMNS,
            "gram",
            "gram_hash",
            col("position").alias("template_position"),
        )
    )


def _collect_diagonal_hits(ngrams: DataFrame, template_index: DataFrame) -> DataFrame:
    """Group hits by diagonal. Keep each document's first row so unmatched documents don't need a second scan."""
    hit = struct_of(
        position=col("position"),
        template_position=col("template_position"),
        is_literal=F.slice("ahead", 1, "gram_size") == col("gram"),
    )
    return (
        ngrams.join(broadcast(template_index), "gram_hash", "left")
        .where(col("template").isNotNull() | (coalesce("position", lit(0)) == 0))
        .groupBy(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            (col("position") - col("template_position")).alias("diagonal"),
        )
        .agg(collect_set(hit).alias("hits"))
    )


def _merge_diagonals(diagonal_hits: DataFrame, max_shift: int) -> DataFrame:
    window = Window.partitionBy("row_key").orderBy("template", "diagonal")
    max_gap = when(col("length") < MIN_FUZZY_MATCH_WORDS, 0).otherwise(
        least(lit(max_shift), col("length") / 4)
    )
    return (
        diagonal_hits.withColumn(
            "is_apart", col("diagonal") - lag("diagonal").over(window) > max_gap
        )
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    )


def _aligned_span() -> Column:
    """Build a scored span by chaining exact hits that advance in both text and template, counting each word once."""
    gram_size = col("gram_size")

    def extend_chain(chain: Column, hit: Column) -> Column:
        end = hit["position"] + gram_size
        template_end = hit["template_position"] + gram_size
        added_words = least(
            gram_size, end - chain["end"], template_end - chain["template_end"]
        )
        start = coalesce(chain["start"], hit["position"])
        extended_chain = struct_of(
            start=start,
            end=end,
            template_end=template_end,
            aligned=chain["aligned"] + added_words,
        )
        return when(hit["is_literal"] & (added_words > 0), extended_chain).otherwise(
            chain
        )

    def score_chain(chain: Column) -> Column:
        similarity = chain["aligned"] / greatest(
            "length", chain["end"] - chain["start"]
        )
        bounds = {
            "start": chain["start"].cast("long"),
            "end": chain["end"].cast("long"),
        }
        return struct_of(
            **bounds,
            template=col("template"),
            label=col("label"),
            similarity=similarity,
        )

    empty_chain = struct_of(
        start=lit(None).cast("int"), end=0, template_end=0, aligned=0
    )
    return let(aggregate("hits", empty_chain, extend_chain), score_chain)
