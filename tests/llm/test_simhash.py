import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from oncostage.llm import hamming_trie
from oncostage.llm.simhash import (
    _partition_into_subtrees,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    normalize_rows,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] != components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def close(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints in a few dense clusters, including the minimum and maximum uint64 values."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(count)
    )
    return sorted({*centres, *(rng.choice(centres) ^ mask for mask in flip_masks)})


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_close_pairs_match_brute_force_within_each_trie(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 50)
    tries = [
        generate_clustered_fingerprints(1, 300),
        [7],
        generate_clustered_fingerprints(2, 200),
    ]
    keys = np.array(sum(tries, []), np.uint64)
    bounds = np.cumsum([0, *map(len, tries)])
    batches = hamming_trie.find_close_pairs(keys, bounds, distance)
    actual = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(keys[left].tolist(), keys[right].tolist())
    ]
    assert sorted(actual) == sorted(
        pair for trie in tries for pair in close(trie, distance)
    )


def test_splitting_oversized_subtrees_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(3, 700)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    sizes_df = (
        _partition_into_subtrees(fingerprints_df, blocks=3, subtree_size=40)
        .groupBy("subtree")
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) <= 40
    edges = [
        (row.node % 2**64, row.other % 2**64)
        for row in link_fingerprints(fingerprints_df, subtree_size=40).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close(fingerprints, 2)
    )


def test_groups_match_brute_force(spark):
    words = generate_text("base", 1500).split()
    truncated_texts = [" ".join(words[:-n_dropped]) for n_dropped in range(1, 120, 2)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(truncated_texts, 200),
        (7, "Two WORDS"),
        (8, "two\twords"),
        (9, "É"),
        (10, "é"),
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(fingerprints, close(set(fingerprints), 2))
    assert any(
        not close([left, right], 2)
        for members in components.values()
        for left, right in combinations(members, 2)
    )

    def get_component_id(fingerprint):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert normalize_rows(
        group_near_duplicates(make_documents_df(spark, rows))
    ) == normalize_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, generate_text("repeated").replace("a", "A")),
            (None, generate_text("first use")),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert normalize_rows(deduped_df.select("doc_id")) == normalize_rows(
        zip([101, 104, 105, None, 106, 106, 3, -5])
    )


def test_texts_are_shuffled_once(spark, small_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(spark.read.parquet(f"{small_dir}/documents.parquet")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search(r"\b(row|text|valueSet)#", columns)
            ]
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
