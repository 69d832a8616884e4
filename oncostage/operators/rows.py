"""DataFrame helpers for working with columns that are expensive to compute.

Predicate pushdown inlines upstream projection expressions into the filter, which would evaluate the
text rules twice. Spark does not push a filter on a generator's output below that generator, so
`filter_without_recompute` and `unnest` use one as an optimization barrier.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import lru_cache, reduce, wraps
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, explode_outer, lit, struct, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def pack_struct(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Pack finalized `columns` into one struct, so downstream steps copy them as a block instead of field by field."""
    return df.withColumn(name, struct(*columns)).drop(*columns)


def filter_without_recompute(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by `condition`, evaluating the columns it depends on only once."""
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def unnest(df: DataFrame, key: str, records: Column | str) -> DataFrame:
    """Explode the `records` array into one row per non-null struct, with `key` and the struct's fields."""
    exploded = df.select(key, explode_outer(records).alias("record"))
    return exploded.where(col("record").isNotNull()).select(key, "record.*")


def built_once(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Cache the expressions of a `step` that only adds and drops columns, keyed by its non-DataFrame arguments.

    Building the rule expressions takes thousands of JVM calls, which would otherwise be repeated for
    every query in a session and every streaming micro-batch.
    """

    @lru_cache(maxsize=4)
    def record_edits(*args: Hashable, **kwargs: Hashable) -> list[methodcaller]:
        return step(_ColumnEditRecorder(), *args, **kwargs)

    @wraps(step)
    def wrapper(df: DataFrame, *args: Hashable, **kwargs: Hashable) -> DataFrame:
        return reduce(lambda acc, edit: edit(acc), record_edits(*args, **kwargs), df)

    return wrapper


class _ColumnEditRecorder(list):
    """DataFrame proxy that records a step's column operations for later replay."""

    def transform(
        self, step: Callable[..., _ColumnEditRecorder], *args: object
    ) -> _ColumnEditRecorder:
        return step(self, *args)

    def __getattr__(self, method: str) -> Callable[..., _ColumnEditRecorder]:
        if method not in ("withColumn", "withColumns", "drop"):
            raise AttributeError(f"a step that is built once can't use {method}")
        return lambda *args: _ColumnEditRecorder([*self, methodcaller(method, *args)])
