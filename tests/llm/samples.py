"""Synthetic text generators and DataFrame helpers for the tests."""

import random

import pyarrow as pa

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po qua re si tö vu wé".split()
_STOP_WORDS = ["the", "of", "and"]


def generate_text(seed, n_words=80):
    """Generate deterministic synthetic text that shares no passage with the text of any other seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(_STOP_WORDS) if i % 6 == 3 else word for i, word in enumerate(words)
    )


# Null, empty, whitespace-only, non-ASCII and long texts, null IDs, a duplicate ID and a duplicate row.
EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \t\r\n\x0b\x0c "),
    (104, "İstanbul ΟΔΟΣ straße\xa0Kelvin 日本語 😀 é \x00 <|endoftext|> it's"),
    (105, generate_text("long", 30_000)),
    (None, generate_text("no id")),
    (None, None),
    (106, generate_text("first use")),
    (106, generate_text("second use")),
    (107, generate_text("repeated")),
    (107, generate_text("repeated")),
    (-5, "One"),
]

# Column names that the operators use internally.
CLASHING_COLUMNS = "row row_key words hashes fingerprint shard lot edits kinds length ids score host count a.b".split()


def table(spark, rows, **types):
    """Build a DataFrame from `rows` and the column `types`, with extra columns to expose name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def normalize_rows(rows):
    """Convert rows or a DataFrame to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("Python", "InArrow", "InPandas"))
