import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from oncostage.errors import InputError
from oncostage.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from oncostage.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    round_down,
    solve_relaxation,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    normalize_rows,
)


def count_packed_sequences(histogram):
    plan = plan_sequences(histogram)
    packed_counts = Counter()
    for configuration, count in plan:
        assert sum(configuration) < len(histogram) and count > 0
        packed_counts.update(
            {
                length: count * n_pieces
                for length, n_pieces in Counter(configuration).items()
            }
        )
    assert packed_counts == {
        length: count for length, count in enumerate(histogram) if count
    }
    return sum(count for _, count in plan)


def assert_contiguous(packed_rows, capacity):
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id):
        next_offset = 0
        for piece in pieces:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert next_offset <= capacity


def test_knapsack_matches_naive_recurrence():
    rng = np.random.default_rng(1)
    prices = np.where(
        rng.random(61) < 0.3, np.arange(61) * rng.uniform(0.7, 1.3, 61), -np.inf
    )
    expected = [0.0]
    for capacity in range(1, 61):
        expected.append(
            max(
                expected[-1],
                *(
                    prices[length] + expected[capacity - length]
                    for length in range(1, capacity + 1)
                ),
            )
        )
    assert solve_knapsack(prices) == pytest.approx(expected)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_is_near_lower_bound_and_mostly_from_lp_relaxation(scale):
    lengths = np.random.default_rng(2).lognormal(4.5, 1, 50_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513) * scale
    lower_bound = math.ceil(int(lengths.sum()) * scale / 512)
    assert lower_bound <= count_packed_sequences(histogram) <= lower_bound * 1.001
    assert (
        round_down(solve_relaxation(histogram), histogram)[0].total()
        >= lower_bound * 0.95
    )


def test_plan_beats_best_fit_decreasing():
    # Best-fit decreasing needs 1,100 sequences for this input.
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert count_packed_sequences(histogram) == 900


@pytest.mark.parametrize(
    ("lengths", "needed"),
    [([], 0), ([8] * 5, 5), ([1] * 17, 3), ([5] * 3, 3), ([3] * 5, 3)],
)
def test_sequence_count_for_simple_histograms(lengths, needed):
    assert (
        count_packed_sequences(np.bincount(np.array(lengths, int), minlength=9))
        == needed
    )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer, encode):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 127), (2, "a " * 128)]
    rows += [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200, 300)]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), tokenizer, 0, 128), 128
    )
    packed_rows = packed_df.collect()
    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    expected = [
        (doc_id, pos // 128, pos, ids[pos : pos + 128])
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 128)
    ]
    assert normalize_rows(
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows
    ) == normalize_rows(expected)
    assert_contiguous(packed_rows, 128)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_skewed_piece_lengths(spark):
    length_col = (
        when(col("id") % 5 > 0, 24).otherwise(col("id") % 64 + 1).alias("length")
    )
    pieces_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length_col
    )
    pieces_df = pieces_df.withColumn("rank", lit("x"))
    packed_rows = pack_pieces(pieces_df, 64).collect()
    assert len(packed_rows) == 20_000 and {row.rank for row in packed_rows} == {"x"}
    assert_contiguous(packed_rows, 64)
    assert normalize_rows(pack_pieces(pieces_df.repartition(5), 64)) == normalize_rows(
        packed_rows
    )
    with pytest.raises(InputError):
        pack_pieces(pieces_df, 32)


def test_handles_empty_input(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), tokenizer, 0)
        ).collect()
        == []
    )
