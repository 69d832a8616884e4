import os
import random

import numpy as np
import pytest

from oncostage.errors import InputError
from oncostage.llm import repeats
from oncostage.llm.collection_bwt import PAD_BYTE, build_bwt, window_classes
from oncostage.llm.repeats import deduplicate_substrings
from oncostage.llm.segments import SegmentLayout
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    normalize_rows,
)


def remove_repeats_brute_force(rows, min_length):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for doc_id, rank, data in docs:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                is_removed[start : start + min_length] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            data, np.uint8
        )[~is_removed].tobytes()


def found_in(spark, rows, *settings, **options):
    deduped_rows = deduplicate_substrings(
        make_documents_df(spark, rows), *settings, **options
    ).collect()
    return normalize_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    )


@pytest.mark.parametrize("block", [1, 13, 10_000])
def test_bwt_matches_naive_suffix_sort(tmp_path, block):
    rng = random.Random(block)
    strings = [
        bytes(rng.choices(b"\x00aaab\xfe", k=rng.randrange(13))) for _ in range(40)
    ]
    suffixes = sorted(
        (text[start:], row, start)
        for row, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    matrix = np.array(
        [list(text.rjust(12, bytes([PAD_BYTE]))) for text in strings], np.uint8
    )
    bwt, lcp = build_bwt(matrix, tmp_path.as_uri(), block)
    assert bwt.tolist() == [
        strings[row][start - 1] if start else PAD_BYTE for _, row, start in suffixes
    ]
    common_prefixes = (
        os.path.commonprefix([prev[0], curr[0]])
        for prev, curr in zip(suffixes, suffixes[1:])
    )
    assert lcp.tolist() == [0, *map(len, common_prefixes)]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"crowded_anchor": 2, "shard_bytes": 9_000}), (9, {})],
)
def test_deduplication_matches_brute_force(spark, length, options):
    rng = random.Random(1)
    source = generate_text("source", 300)

    def concat_random_excerpts():
        starts = (rng.randrange(len(source)) for _ in range(rng.randrange(6)))
        return "".join(
            source[start : start + rng.randrange(35, 120)] + rng.choice(["", "é", "è"])
            for start in starts
        )

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (rng.choice([None, *range(80)]), concat_random_excerpts())
            for _ in range(150)
        ),
    ]
    rows += [
        (300, "a" * 400),
        (301, "b" + "a" * 700),
        (302, "ab" * 90),
        (303, "ba" * 30),
        (99, generate_text("repeated")),
    ]
    assert found_in(spark, rows, length, **options) == normalize_rows(
        remove_repeats_brute_force(rows, length)
    )


@pytest.mark.parametrize("segments_per_part", [40, 10_000])
def test_bucket_sorts_only_duplicate_candidates(
    tmp_path, monkeypatch, segments_per_part
):
    sorted_texts = []

    def spy_window_classes(strings, *args):
        sorted_texts.extend(row[row != PAD_BYTE].tobytes() for row in strings)
        return window_classes(strings, *args)

    monkeypatch.setattr(repeats, "window_classes", spy_window_classes)
    monkeypatch.setattr(repeats, "_SEGMENTS_PER_PART", segments_per_part)
    stages = repeats._DedupStages(SegmentLayout(50), 1, 50_000, tmp_path.as_uri())
    records = np.zeros(200, stages._segment_record)
    records["doc_id"], records["part"] = np.arange(200), np.arange(200) // 2
    segments = records["bytes"]
    segments[:] = np.random.default_rng(1).integers(97, 123, segments.shape)
    segments[:, 30:50] = segments[0, 30:50]
    segments[7, 20:72] = segments[6, 5:57]

    responses = stages.judge_windows(
        0, repeats._encode_messages(np.zeros(200, int), 0, records)
    )
    duplicate_flags = np.unpackbits(
        repeats._decode_messages(responses, stages._verdict_record)[1], axis=1
    )
    assert np.argwhere(duplicate_flags).tolist() == [[7, 20], [7, 21], [7, 22]]
    assert sorted_texts == [segments[6, 5:57].tobytes()]


def test_bucket_count_grows_slower_than_shard_count():
    assert [
        repeats._bucket_count(n_shards, cores=12) for n_shards in (12, 400, 2_400)
    ] == [12, 192, 300]


def test_removes_only_full_windows_seen_in_an_earlier_document(spark):
    text = generate_text(1).encode("ascii", "ignore").decode()
    rows = list(
        enumerate(
            [
                text[:80],
                text[80:160],
                text[:49],
                text[:50],
                text[55:105],
                text[200:260] * 2,
            ]
        )
    )
    assert [removed for _, removed, _ in found_in(spark, rows)] == [
        [],
        [],
        [],
        [(0, 50)],
        [],
        [],
    ]


def test_texts_are_shuffled_once(spark, small_dir):
    deduped_df = deduplicate_substrings(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") >= 2


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert found_in(spark, []) == []
    with pytest.raises(InputError):
        found_in(spark, [], 5)
