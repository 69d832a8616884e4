import random
import re
from collections import Counter

from oncostage.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
    normalize_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "b", "#|", "😀", " ", " ", " ", "\n", "\r\n", "\xa0"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(100)
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows))
    result_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert normalize_rows(result_df) == normalize_rows(
        (doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows
    )


def test_counts_repeats_in_long_repetitive_text(spark):
    row = evaluate_quality(
        make_documents_df(spark, [(1, f"{generate_text(1, 1_000)}\n" * 200)])
    ).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (200_000, 200_000, 199)


def test_each_rule_rejects_only_its_violating_text(spark):
    # Synthetic low-quality texts, each built to violate one rule.
    lines = [generate_text(seed, 12) for seed in range(10)]
    violating_texts = {
        "too_short": generate_text(1, 49),
        "repetitive": f"{generate_text(2, 30)} {generate_text(2, 30)}",
        "odd_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in generate_text(3).split()
        ),
        "many_symbols": generate_text(4).replace("a", "a#"),
        "many_non_words": f"{generate_text(5)} {' '.join(map(str, range(1000, 1030)))}",
        "mostly_capitals": generate_text(6).upper(),
        "few_stop_words": " ".join(
            word for word in generate_text(7).split() if len(word) > 3
        ),
        "repeated_lines": "\n".join([generate_text(8), *["menu"] * 5]),
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... \r" for line in lines),
    }
    rows = list(enumerate([*violating_texts.values(), generate_text(9, 50)]))
    results = (
        evaluate_quality(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.broken_rules, row.kept) for row in results] == [
        *(([name], False) for name in violating_texts),
        ([], True),
    ]


def test_filter_preserves_columns_and_accepts_custom_rules(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert normalize_rows(filtered_df.select("doc_id")) == normalize_rows(
        [(105,), (None,), (106,), (106,), (107,), (107,)]
    )
    assert (
        drop_low_quality(docs_df, [QualityRule("too_long", "n_words", most=80)]).count()
        == len(EDGE_CASE_ROWS) - 1
    )
    assert drop_low_quality(docs_df, []).count() == len(EDGE_CASE_ROWS)


def test_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    result_df = evaluate_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert not uses_python_udf(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
