"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks. The top
of the trie is therefore a shuffle on each block's value, and tasks traverse the subtrees below it. An
oversized subtree is split the same way on its remaining bits, so skew is handled without losing edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    size,
    transform,
    xxhash64,
)

from oncostage.errors import InputError
from oncostage.functions.collections import hashed_lookup, let, struct_of
from oncostage.llm.arrays import sizes_to_offsets, split_by_budget, run_bounds
from oncostage.llm.corpus import (
    ROW_KEY_TYPE,
    ascii_lower,
    select_keyed_rows,
    select_keyed_texts,
    shuffle_partitions,
    extract_words,
)
from oncostage.llm.hamming_trie import linked_components
from oncostage.operators.identities import connected_components
from oncostage.operators.skew import Salting
from oncostage.session import stored

FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 200_000,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `subtree_size` caps the
    number of fingerprints per subtree, which affects the execution plan but not the result.

    Null texts and texts without words get fingerprint zero and are matched like any other. Long texts
    are not truncated, and duplicate rows are preserved. Null ids sort last, so `component_id` is null
    only if every id in the group is null. Other columns are ignored.
    """
    return _with_group_representative(
        docs, shingle_words, max_distance, subtree_size
    ).select(
        "row_key.doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 200_000,
) -> DataFrame:
    """Keep one row with the smallest id from each `group_near_duplicates` group, preserving all columns."""
    groups = _with_group_representative(docs, shingle_words, max_distance, subtree_size)
    # An inner join on a plain key leaves the rows partitioned for deduplication, so the texts are shuffled only once.
    join_key = col("row_key").cast("string").alias("key")
    representatives = (
        groups.where(col("row_key") == col("first")).select(join_key).distinct()
    )
    return (
        select_keyed_rows(docs)
        .select(join_key, "row")
        .join(representatives, "key")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `row_key` and SimHash `fingerprint`, the strict bitwise majority of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(_: Column, index: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, index + offset) for offset in range(shingle_words)),
                )
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - (shingle_words - 1), lit(1))),
            hash_shingle,
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hashes"]
            chunks = split_by_budget(
                hashes.value_lengths().to_numpy(), _HASH_BATCH_SIZE
            )
            fingerprints = np.concatenate(
                [_majority_bits(hashes[start:end]) for start, end in chunks]
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": fingerprints.view(np.int64),
                }
            )

    hashes = let(extract_words(ascii_lower(col("text"))), hash_shingles).alias("hashes")
    return (
        select_keyed_texts(docs)
        .select("row_key", hashes)
        .mapInArrow(compute_fingerprints, f"row_key {ROW_KEY_TYPE}, fingerprint long")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, subtree_size: int = 200_000
) -> DataFrame:
    """Return edges (`node`, `other`) giving the same components as all distinct fingerprint pairs within `max_distance`.

    Each subtree emits a spanning forest, so the edge count for a dense near-duplicate group is linear in its size.
    """
    if max_distance < 0 or subtree_size < 2 ** (max_distance + 1):
        raise InputError(
            "max_distance must not be negative, and subtree_size must be at least 2 ** (max_distance + 1)"
        )

    def build_spanning_forest(subtrees: pa.Table) -> pa.Table:
        subtree_ids = subtrees["subtree"].to_numpy()
        keys = subtrees["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, subtree_ids))
        subtree_ids = subtree_ids[order]
        keys = keys[order]
        roots = keys[linked_components(keys, run_bounds(subtree_ids), max_distance)]
        return pa.table(
            {"node": keys.view(np.int64), "other": roots.view(np.int64)}
        ).filter(keys != roots)

    num_tasks = math.ceil(fingerprints.count() * (max_distance + 1) / subtree_size)
    task_id = pmod("subtree", lit(max(num_tasks, shuffle_partitions(fingerprints))))
    subtrees = _partition_into_subtrees(
        fingerprints, max_distance + 1, subtree_size
    ).withColumn("task", task_id)
    return subtrees.groupBy("task").applyInArrow(
        build_spanning_forest, "node long, other long"
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, subtree_size: int
) -> DataFrame:
    """Return `row_key`, `fingerprint` and the group representative's row key (`first`). Exact duplicates share a node."""
    rows = stored(fingerprint_texts(docs, shingle_words), "fingerprints")
    sort_key = struct_of(lacks_id=isnull("row_key.doc_id"), row_key=col("row_key"))
    nodes = stored(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "distinct-fingerprints",
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, subtree_size)
    )
    linked = stored(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint"),
        "linked",
    )
    with_min_key = Salting.measure(linked, "component", "fingerprint").with_group_facts(
        linked, {"eldest": F.min("own")}
    )
    representatives = nodes.join(
        with_min_key.select("fingerprint", "eldest"), "fingerprint", "left"
    ).select("fingerprint", coalesce("eldest", "own")["row_key"].alias("first"))
    return Salting.measure(rows, "fingerprint", "row_key").join(
        rows, representatives, "inner"
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return each list's bitwise majority. Each pass counts two bit positions, one in each half of a 64-bit sum."""
    values = hashes.flatten().to_numpy().view(np.uint64)
    sizes = hashes.value_lengths().to_numpy()
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    thresholds = sizes[non_empty, None] // 2
    majority = np.zeros((len(sizes), 2), np.uint32)
    for bit in range(FINGERPRINT_BITS // 2):
        bit_counts = np.add.reduceat(
            (values >> np.uint64(bit)) & np.uint64(2**32 + 1), starts
        )
        majority[non_empty] |= (
            bit_counts.view(np.uint32).reshape(-1, 2) > thresholds
        ).astype(np.uint32) << np.uint32(bit)
    return majority.view(np.uint64).ravel()


def _partition_into_subtrees(
    fingerprints: DataFrame, blocks: int, subtree_size: int
) -> DataFrame:
    """Assign each `fingerprint` to several `subtree` buckets so that any two near-duplicates share at least one."""
    pending, masks, bounded_dfs = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask")),
        {0},
        [],
    )
    while True:
        refinements = {str(mask): _refine_mask(mask, blocks) for mask in masks}
        masks = {mask for child_masks in refinements.values() for mask in child_masks}
        child_masks = hashed_lookup(
            refinements, col("mask").cast("string"), "array<bigint>"
        )
        members = pending.select(
            "fingerprint", explode(child_masks).alias("mask")
        ).withColumn(
            "subtree", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        sizes = members.groupBy("subtree").count()
        oversized = stored(
            sizes.where(col("count") > subtree_size).select("subtree"),
            "crowded-subtrees",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, members).drop("mask")
        salting = Salting.measure(members, "subtree", "fingerprint")
        bounded_dfs.append(salting.join(members, oversized, "left_anti"))
        pending = stored(
            salting.join(members, oversized, "left_semi").distinct(), "crowded-members"
        )


def _refine_mask(mask: int, blocks: int) -> list[int]:
    """Split the unset bits evenly into `blocks` groups and return `mask` ORed with each, as signed 64-bit integers."""
    unset_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    child_masks = (
        mask | sum(1 << bit for bit in unset_bits[block::blocks])
        for block in range(blocks)
    )
    return [
        (value + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for value in child_masks
    ]
