"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, (list, bytearray)) else value


def _to_multiset(rows, columns):
    return Counter(
        tuple((name, _to_hashable(row[name])) for name in columns) for row in rows
    )


def assert_rows_equal(df, expected, ignore=()):
    """Assert that `df` contains exactly the `expected` rows, ignoring any extra keys in those rows."""
    columns = [name for name in df.columns if name not in ignore]
    actual_counts = _to_multiset(df.collect(), columns)
    expected_counts = _to_multiset(expected, columns)
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {[dict(row) for row in unexpected[:1]]}; "
        f"{len(missing)} missing rows, such as {[dict(row) for row in missing[:1]]}"
    )


def collect_by_key(df, key):
    """Collect the rows of `df` as dicts indexed by the `key` column, which must be unique."""
    rows = [row.asDict() for row in df.collect()]
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def nonzero_counts(counts_df):
    """Return the nonzero counts, keyed by year and stage label."""
    counts = {
        (row.annee, row.stage): row.cancer_lobulaire_count
        for row in counts_df.collect()
    }
    return {key: count for key, count in counts.items() if count != 0}
