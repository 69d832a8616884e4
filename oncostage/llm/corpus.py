"""Shared helpers for the operators' input schema: a documents table with nullable `doc_id` and `text` columns.

Operators select these two columns first, so other input columns can't collide with their internal ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from oncostage.functions.collections import struct_of
from oncostage.functions.text import or_empty

ROW_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"

# A token delimited by ASCII whitespace.
NON_WHITESPACE_TOKEN = r"[^\x20\x09-\x0D]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_words(text: Column, pattern: str = NON_WHITESPACE_TOKEN) -> Column:
    """Return an array of all matches of `pattern` in `text`."""
    return regexp_extract_all(text, lit(pattern), 0)


def row_key() -> Column:
    """Build a join key that identifies documents even if ids are null or reused. Only duplicate rows share a key."""
    return struct_of(
        doc_id=col("doc_id").cast("long"), text_hash=xxhash64(or_empty("text"))
    ).alias("row_key")


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full sanitized `text` of every row."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `row_key` and the full sanitized `text` of every row."""
    return docs.select(row_key(), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `row_key` and a `row` struct of all input columns, for joining to an operator's results."""
    return docs.select(row_key(), struct("*").alias("row"))


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about `shard_bytes` of text each, with at least one shard per core."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
