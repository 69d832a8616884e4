"""Skew-resistant joins, running totals and list aggregations for data with hot keys.

The catch-all id for unidentified patients is a hot key, so no operator sorts or joins a patient's
reports in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from oncostage.functions.collections import hashed_lookup
from oncostage.functions.text import or_empty
from oncostage.operators.rows import alias_columns
from oncostage.session import checkpoint

# Any key outside the top 1,000 holds less than 0.1% of the rows, so it is joined without salting.
MAX_HOT_KEYS = 1_000
MIN_ROWS_PER_SALT = 1_000
SALTS_PER_PARTITION = 4

# Placeholder id shared by all unidentified patients.
CATCH_ALL_ID = "999999999"

# Maximum number of 64-bit words in the `prefilter` Bloom filter. Only non-zero words are stored, so it grows
# with the cohort. The false positive rate is about 10% at 200 million members.
FILTER_WORDS = 2**24


@dataclass(frozen=True)
class Salting:
    """Salting configuration that spreads hot keys over several tasks in a many-to-one join.

    `salts` maps each hot value of `key`, as a string, to its salt bucket count; the empty string represents null.
    The salt is a hash of the `spread_by` column, so it is deterministic across task retries.
    """

    key: str = "ipp"
    spread_by: str = "metadata_file"
    salts: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, df: DataFrame, key: str = "ipp", spread_by: str = "metadata_file"
    ) -> Salting:
        """Detect the hot keys of `df` by counting rows per `key`, reading only that column.

        A stream can't be counted in advance, so the catch-all id and null keys are assumed to be hot.
        """
        num_buckets = SALTS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if df.isStreaming:
            return cls(key, spread_by, dict.fromkeys((CATCH_ALL_ID, ""), num_buckets))
        counts = df.select(_key_as_string(key).alias("key")).rollup("key").count()
        top_counts = dict(counts.orderBy(desc("count"), "key").take(MAX_HOT_KEYS + 1))
        bucket_size = max(top_counts.pop(None, 0) / num_buckets, MIN_ROWS_PER_SALT)
        salts = {
            value: math.ceil(count / bucket_size)
            for value, count in top_counts.items()
            if count > bucket_size
        }
        return cls(key, spread_by, salts)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join `df` to a `lookup_df` with one row per key; `how` is `inner`, `left`, `left_semi` or `left_anti`.

        Only the lookup rows of hot keys are replicated. Spark still auto-broadcasts a small lookup table.
        """
        if not self.salts:
            return df.join(lookup_df, self.key, how)
        num_buckets = coalesce(
            hashed_lookup(self.salts, _key_as_string(self.key), "int"), lit(1)
        )
        salted = df.withColumn("_salt", pmod(F.hash(self.spread_by), num_buckets))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")

    def with_group_facts(self, df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        """Add per-key aggregates to each row, using a salted join to avoid the skew of a window function.

        `df` is read twice, and rows with a null key are dropped.
        """
        return (
            self.join(df, df.groupBy(self.key).agg(*alias_columns(aggs)), "inner")
            if aggs
            else df
        )


def _key_as_string(key: str) -> Column:
    return or_empty(col(key).cast("string"))


def prefilter(
    reports: DataFrame, patients: DataFrame, *, exact: bool = False
) -> DataFrame:
    """Filter `reports` to those of `patients`, allowing false positives unless `exact` is set.

    A size-bounded Bloom filter of patient ids is broadcast to avoid shuffling the reports, regardless
    of cohort size. With `exact`, only the reports that pass the filter are shuffled.
    """
    ids = patients.select("ipp")
    candidates = _apply_bloom_filter(reports, ids)
    return (
        Salting.measure(candidates).join(candidates, ids.distinct(), "left_semi")
        if exact
        else candidates
    )


def _apply_bloom_filter(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the reports whose patient id matches a blocked Bloom filter in which each id sets three bits of one word."""
    word_index = pmod(xxhash64("ipp"), lit(FILTER_WORDS))
    mask = expr(" | ".join(f"shiftleft(1L, hash({seed}, ipp))" for seed in range(3)))
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return reports.join(broadcast(bloom_filter), might_contain, "left_semi")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each of `amounts` within each `group`, ordered by `order_by`.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition is summed
    independently, then offset by the group's total from preceding partitions. `order_by` must be unique
    within a group, and `group` must have no nulls.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = ["_range", *group]

    # Each group has at most one row per partition here, so this window stays small regardless of skew.
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*alias_columns({name: F.sum(amount) for name, amount in amounts.items()}))
        .select(
            *keys,
            *alias_columns(
                {f"_before_{name}": F.sum(name).over(offset_window) for name in amounts}
            ),
        )
        .dropna()
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(amount).over(window) + coalesce(f"_before_{name}", lit(0))
        for name, amount in amounts.items()
    }
    return partitioned.join(offsets, keys, "left").select(
        *df.columns, *alias_columns(totals)
    )


def concat_ordered_entries(
    df: DataFrame, key: str, chunk_by: Sequence[str], order_by: str, entry: str
) -> DataFrame:
    """Return one row per `key`, with its `entry` values sorted by `chunk_by`, then `order_by`, and joined with `;`.

    Chunks are sorted and concatenated in parallel. The final aggregation only combines those partial strings,
    so only the output string grows with a key's row count. `entry_count` is the number of entries.
    """

    def concat_sorted(*sort_cols: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(*sort_cols, entry)))[entry], ";"
        ).alias(entry)

    chunks = df.groupBy(key, *chunk_by).agg(
        concat_sorted(order_by), F.count("*").alias("entry_count")
    )
    return chunks.groupBy(key).agg(
        concat_sorted(*chunk_by), F.sum("entry_count").alias("entry_count")
    )
