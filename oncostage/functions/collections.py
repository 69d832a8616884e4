"""Constant lookup tables, ordinal scales and row-level array helpers."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    concat,
    crc32,
    from_json,
    get,
    length,
    lit,
    size,
    struct,
    transform,
    translate,
    when,
)

_KEYS_PER_MAP = 8


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a literal column from a list or dict in a single call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(mapping: Mapping[str, str | None], key: Column) -> Column:
    """Look up `key` in a constant `mapping`, returning null if it is missing."""
    return collection_literal(mapping, "map<string,string>")[key]


def hashed_lookup(
    mapping: Mapping[str, object], key: Column, value_type: str
) -> Column:
    """Look up `key` in a large constant `mapping`. Spark scans maps linearly, so the keys are hashed into buckets."""
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_MAP + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (crc32(key) % len(buckets)).cast("int")
    return get(
        collection_literal(buckets, f"array<map<string,{value_type}>>"), bucket_index
    )[key]


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def struct_of(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return get(transform(array(value), body), 0)


def array_max_by(
    items: Column | str, sort_key: Callable[[Column], Sequence[Column]]
) -> Column:
    """Return the element with the largest `sort_key` (the first on ties), or null for an empty array."""

    def with_sort_key(item: Column, index: Column) -> Column:
        return struct_of(merit=struct(*sort_key(item), -index), item=item)

    return array_max(transform(items, with_sort_key))["item"]


def running_sum(numbers: Column) -> Column:
    """Compute the prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def accumulate(values: Column) -> Column:
        strides = collection_literal([2**power for power in range(31)], "array<int>")
        return aggregate(
            F.slice(strides, 1, length(F.bin(size(values)))), values, add_shifted
        )

    return let(numbers, accumulate)


def descending(text: Column | str) -> Column:
    """Encode `text` as a string that sorts in reverse order, for mixed-direction sort keys."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("Z")
    )


@dataclass(frozen=True)
class OrdinalScale:
    """An ordinal scale with `labels` ordered from lowest to highest."""

    labels: Sequence[str]

    def rank(self, label: Column) -> Column:
        """Return the 1-based rank of `label`, 0 for an unknown label, or null for null input."""
        return array_position(collection_literal(self.labels, "array<string>"), label)

    def label(self, rank: Column) -> Column:
        """Return the label at `rank`, or null if it is out of range."""
        return get(
            collection_literal([None, *self.labels], "array<string>"), rank.cast("int")
        )

    def highest_of(self, labels: Column) -> Column:
        """Return the highest-ranked label in an array."""
        return self.label(array_max(transform(labels, self.rank)))

    def highest(self, label: Column) -> Column:
        """Aggregate function: return the highest-ranked label in the group."""
        return self.label(F.max(self.rank(label)))
