"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark passage.

Documents are searched map-side, without a shuffle. The benchmark is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    length,
    sort_array,
    struct,
)

from oncostage.llm.arrays import slice_batches
from oncostage.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    row_key,
    sanitize_text,
)
from oncostage.llm.qgram_search import PassageIndex, MatchTolerance
from oncostage.operators.skew import add_running_totals
from oncostage.session import new_work_folder, stored

BLOCK_CHARS = 1_000_000

_LEAK_SCHEMA = f"row_key {ROW_KEY_TYPE}, item_id long, start long, end long, edits long, coverage double"
_BYTES_PER_SEARCH = 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that share a passage.

    Matching ignores case and punctuation. Each row has the document's `row_key`, the `item_id`, the `start`
    and `end` code point offsets spanning the matches in the document, `edits` (the edit distance of the
    closest match) and `coverage` (the fraction of the item's passages that matched). The documents are
    scanned once per `block_chars` of benchmark text.

    Null and empty texts never match, on either side, and long texts are not truncated. Items are
    deduplicated by text, keeping the smallest id. Duplicate documents produce duplicate rows.
    """
    output_dir = new_work_folder(docs.sparkSession, "leaks")
    for items in _split_benchmark(benchmark, block_chars):
        _search_leaks(docs, items, tolerance).write.parquet(output_dir, mode="append")
    return docs.sparkSession.read.schema(_LEAK_SCHEMA).parquet(output_dir)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and its `leaks` from `find_leaks` sorted by item id.

    Rows with null or duplicate ids are each evaluated on their own text. Other columns are ignored.
    """
    leak = struct("item_id", "start", "end", "edits", "coverage")
    leaks = (
        find_leaks(docs, benchmark, tolerance)
        .groupBy("row_key")
        .agg(collect_set(leak).alias("leaks"))
    )
    return (
        docs.select(row_key())
        .join(leaks, "row_key", "left")
        .select(
            "row_key.doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce(sort_array("leaks"), array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that `find_leaks` would match, preserving all columns. Documents are not shuffled."""
    for block_index, items in enumerate(_split_benchmark(benchmark, block_chars)):
        remaining = stored(docs, "decontaminated") if block_index else docs
        docs = remaining.where(_is_clean(items, tolerance))
    return docs


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and yield them in one or more blocks.

    Each block has at most `block_chars` characters, excluding its first item.
    """
    deduplicated = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = add_running_totals(deduplicated, ["text"], {"chars_so_far": length("text")})
    items = stored(
        items.withColumn("block", floor(col("chars_so_far") / block_chars)), "benchmark"
    )
    for block_index in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        yield items.where(col("block") == block_index).select(
            "item_id", "text"
        ).toArrow()


def _is_clean(items: pa.Table, tolerance: MatchTolerance) -> Column:
    @arrow_udf("boolean")
    def is_clean(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(items["text"], tolerance)
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), _BYTES_PER_SEARCH
        ):
            yield pa.array(
                np.isin(
                    np.arange(len(batch)),
                    index.search(batch["text"])["text"],
                    invert=True,
                )
            )

    return is_clean(sanitize_text())


def _search_leaks(
    docs: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(items["text"], tolerance)
        for batch in slice_batches(batches, _BYTES_PER_SEARCH):
            matches = index.search(batch["text"])
            keys = {
                "row_key": batch["row_key"].take(matches["text"]),
                "item_id": items["item_id"].take(matches["item"]),
            }
            match_columns = {
                name: matches[name] for name in ("start", "end", "edits", "coverage")
            }
            yield from pa.table(keys | match_columns).to_batches()

    return select_keyed_texts(docs).mapInArrow(search_partition, _LEAK_SCHEMA)
