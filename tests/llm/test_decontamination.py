import random

import numpy as np
import pyarrow as pa
import pytest

from oncostage.errors import InputError
from oncostage.llm import qgram_search
from oncostage.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from oncostage.llm.qgram_search import PassageIndex, MatchTolerance
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    normalize_rows,
)

BENCHMARK_ITEM = generate_text("item", 40)


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, computed without banding."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "y" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("length", [24, 45, 64])
def test_qgram_search_finds_all_matches_within_edit_budget(length, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_PER_STEP", 40)
    rng = random.Random(length)
    tolerance = MatchTolerance()
    passage = BENCHMARK_ITEM.replace(" ", "")[:length]
    texts = [
        "z" * rng.randrange(30)
        + apply_random_edits(passage, rng.randrange(10), rng)
        + "zz"
        for _ in range(400)
    ]
    distances = dict(
        enumerate(substring_edit_distance(passage, text) for text in texts)
    )
    expected = {
        i: edits
        for i, edits in distances.items()
        if edits <= tolerance.budgets(np.array(length))
    }
    matches = PassageIndex(pa.array([passage]), tolerance).search(pa.array(texts))
    assert (
        dict(zip(matches["text"].to_pylist(), matches["edits"].to_pylist())) == expected
    )
    assert 0 < len(expected) < len(texts)


def test_matches_do_not_cross_text_boundaries():
    passage = BENCHMARK_ITEM[:60]
    assert not PassageIndex(pa.array([passage]), MatchTolerance()).search(
        pa.array([passage[:30], passage[30:]])
    )


def test_finds_leaks_ignoring_case_and_punctuation(spark):
    prefix = "😀 É!!  " + generate_text(1) + " -- "
    rows = [
        (1, prefix + BENCHMARK_ITEM + ". " + generate_text(2)),
        (2, "!! ".join(BENCHMARK_ITEM.upper().split())),
        (3, generate_text(3) + " " + BENCHMARK_ITEM[100:190]),
        (4, generate_text(4) + " " + BENCHMARK_ITEM[100:140]),
        (
            5,
            generate_text(5, 30_000)
            + " "
            + apply_random_edits(BENCHMARK_ITEM, 8, random.Random(1)),
        ),
    ]
    items = [
        (7, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (None, None),
        (2, ""),
        (3, "of the"),
    ]
    items += [(item_id, generate_text(f"other {item_id}")) for item_id in range(10, 16)]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    leaks_by_doc = {row.row_key.doc_id: row for row in leaks_df.collect()}
    assert {doc_id: row.item_id for doc_id, row in leaks_by_doc.items()} == {
        1: 7,
        2: 7,
        3: 7,
        5: 7,
    }
    assert tuple(leaks_by_doc[1])[2:] == (
        len(prefix),
        len(prefix) + len(BENCHMARK_ITEM),
        0,
        1.0,
    )
    assert leaks_by_doc[3].coverage < 0.3 < leaks_by_doc[5].coverage
    assert normalize_rows(
        find_leaks(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, items),
            block_chars=1_000,
        )
    ) == normalize_rows(leaks_df)
    clean_df = drop_contaminated(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_chars=1_000,
    )
    assert clean_df.select("doc_id").collect() == [(4,)]


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, BENCHMARK_ITEM),
            (106, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(None, BENCHMARK_ITEM)])
    flagged = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(flagged) == len(EDGE_CASE_ROWS) + 4
    assert all(len(row.leaks) == row.contaminated for row in flagged)
    assert normalize_rows(
        (row.doc_id,) for row in flagged if row.contaminated
    ) == normalize_rows(zip([None, 106, 8, 8]))
    assert normalize_rows(drop_contaminated(docs_df, benchmark_df)) == normalize_rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_tolerance_that_violates_qgram_lemma():
    with pytest.raises(InputError):
        MatchTolerance(q=12)
