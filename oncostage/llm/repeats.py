"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

Corpus suffixes are partitioned into buckets by anchor, which identical windows share, and each partition
of a bucket is sorted as one collection (`collection_bwt`). Texts are shuffled once into shards, which
exchange messages with the buckets in two rounds:

1. Shards send their anchors, and buckets report which occur more than once. The rest of the text is unique.
2. Shards send their distinct segments with those anchors, and buckets report which windows occur in an
   earlier document.

A request is one row of packed arrays, and its response holds flags in the same order. Shards recompute
their requests, so positions are never shuffled. Windows with a skewed anchor are routed individually.
Hashes are used only for routing and pruning: window equality is decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from oncostage.errors import InputError
from oncostage.llm.arrays import to_binary_array, run_bounds
from oncostage.llm.collection_bwt import MAX_STRING_LENGTH, window_classes
from oncostage.llm.corpus import shard_count, texts
from oncostage.llm.segments import (
    NO_ID,
    SegmentLayout,
    Segments,
    Shard,
    find_first_occurrences,
    flag_duplicate_window_hashes,
    trim_rows,
)
from oncostage.session import new_work_folder
from oncostage.sources.filesystem import SharedPath

# Messages get smaller as the bucket count grows. Skip compression when they average fewer bytes than this.
_COMPRESSION_THRESHOLD = 512

# Every shard writes to every bucket, so each bucket takes as many shards' worth of data as fits in a task.
_SHARDS_PER_BUCKET = 8
_BUCKETS_PER_CORE = 16

# Approximate number of segments a bucket processes at a time.
_SEGMENTS_PER_PART = 2**16

_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "size": pa.int64(),
        "is_compressed": pa.bool_(),
        "records": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "removed": _SPANS_TYPE, "kept": pa.binary()}
)
_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("count", "<u4")])
_UNIQUE, _SHARED, _CROWDED = range(3)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2**22,
    crowded_anchor: int = 50_000,
) -> DataFrame:
    """Return each row's `doc_id`, `removed` byte ranges (`start`, `end`) and `kept` bytes of its UTF-8 text.

    A byte is removed if it lies in a window of `min_bytes` bytes that also occurs in a document with a
    smaller id. Removal may split a multi-byte character. Each shard holds about `shard_bytes` of text, and
    an anchor with more than `crowded_anchor` segments is treated as skewed and spread across all buckets;
    neither setting affects the result.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    layout = SegmentLayout(min_bytes)
    spark = docs.sparkSession
    if layout.anchor > min_bytes or layout.width > MAX_STRING_LENGTH:
        raise InputError("min_bytes must lie between 8 and 159")
    num_shards = shard_count(docs, shard_bytes)
    num_buckets = _bucket_count(num_shards, spark.sparkContext.defaultParallelism)
    stages = _DedupStages(
        layout,
        num_buckets,
        crowded_anchor,
        SharedPath(spark, new_work_folder(spark, "suffixes")).uri(),
    )
    shard_col = pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard")
    docs_by_shard = (
        texts(docs)
        .select(shard_col, "doc_id", col("text").cast("binary"))
        .repartition("shard")
        .groupBy("shard")
    )

    def apply_per_bucket(messages: DataFrame, stage: Callable) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(
            lambda key, rows: stage(key[0].as_py(), rows), messages.schema
        )

    def apply_per_shard(
        messages: DataFrame, stage: Callable, schema: pa.Schema
    ) -> DataFrame:
        cogrouped = docs_by_shard.cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda key, shard_docs, rows: stage(key[0].as_py(), shard_docs, rows),
            from_arrow_schema(schema),
        )

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    anchors_df = docs_by_shard.applyInArrow(
        lambda key, shard_docs: stages.send_anchors(key[0].as_py(), shard_docs),
        message_schema,
    )
    statuses_df = apply_per_bucket(anchors_df, stages.count_anchors)
    flags_df = apply_per_bucket(
        apply_per_shard(statuses_df, stages.send_segments, _MESSAGE_SCHEMA),
        stages.judge_windows,
    )
    responses_df = statuses_df.withColumn("is_verdict", lit(False)).union(
        flags_df.withColumn("is_verdict", lit(True))
    )
    return apply_per_shard(responses_df, stages.cut, _RESULT_SCHEMA)


def _bucket_count(num_shards: int, cores: int) -> int:
    """Return the smallest bucket count that fits in task memory and balances the load across cores."""
    return max(
        math.ceil(num_shards / _SHARDS_PER_BUCKET),
        min(num_shards, _BUCKETS_PER_CORE * cores),
    )


@dataclass(frozen=True)
class _DedupStages:
    """The alternating per-shard and per-bucket stages of substring deduplication."""

    geometry: SegmentLayout
    buckets: int
    crowded_anchor: int
    folder: str

    def send_anchors(self, shard_id: int, docs: pa.Table) -> pa.Table:
        """Count a shard's segments per anchor and send each count to the anchor's bucket."""
        routing_keys, counts = np.unique(
            self._addresses(Shard(docs, self.geometry).segments()), return_counts=True
        )
        records = np.rec.fromarrays(
            [routing_keys.astype(np.uint32), counts], _ANCHOR_DTYPE
        )
        return _encode_messages(shard_id, routing_keys >> 32, records)

    def count_anchors(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Sum a bucket's anchor counts and classify each anchor as unique, shared or skewed (`_CROWDED`)."""
        shard_ids, records = _decode_messages(messages, _ANCHOR_DTYPE)
        inverse = np.unique(records["anchor"], return_inverse=True)[1]
        counts = np.bincount(inverse, records["count"])[inverse]
        statuses = np.select(
            [counts == 1, counts > self.crowded_anchor], [_UNIQUE, _CROWDED], _SHARED
        )
        return _encode_messages(shard_ids, bucket_id, statuses.astype(np.uint8))

    def send_segments(
        self, shard_id: int, docs: pa.Table, statuses: pa.Table
    ) -> pa.Table:
        """Send a shard's distinct candidate segments to their buckets, each with its smallest document id."""
        shard = Shard(docs, self.geometry)
        candidates, _ = self._questions(shard, statuses)
        records = np.empty(len(candidates.start), self._segment_record)
        records["doc_id"], records["bytes"] = shard.ids_of(candidates), shard.rows(
            candidates
        )
        records["part"] = (candidates.anchor >> np.uint64(24)).astype(np.uint8)
        return _encode_messages(shard_id, self._addresses(candidates) >> 32, records)

    def judge_windows(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Suffix-sort a bucket's segments and flag each window that also occurs in a document with a smaller id."""
        shard_ids, records = _decode_messages(messages, self._segment_record)
        packed_flags = np.empty(len(records), self._verdict_record)
        partition_ids = records["part"] % np.uint32(
            math.ceil(len(records) / _SEGMENTS_PER_PART)
        )
        for partition_id in np.unique(partition_ids):
            record_idx = np.flatnonzero(partition_ids == partition_id)
            rows = records["bytes"][record_idx]
            ids = records["doc_id"][record_idx]
            first_idx, inverse = find_first_occurrences(rows, ids)
            is_duplicate = (
                self._first_homes(rows[first_idx], ids[first_idx])[inverse]
                < ids[:, None]
            )
            packed_flags[record_idx] = np.packbits(is_duplicate, axis=1)
        return _encode_messages(shard_ids, bucket_id, packed_flags)

    def cut(self, shard_id: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Propagate duplicate flags to all copies of a shard's segments and remove the duplicate windows."""
        shard = Shard(docs, self.geometry)
        max_windows = self.geometry.windows_per_segment
        candidates, canonical_pairs = self._questions(
            shard, responses.filter(pc.invert(responses["is_verdict"]))
        )
        packed_flags = _decode_messages(
            responses.filter(responses["is_verdict"]), self._verdict_record
        )[1]
        flags = np.unpackbits(packed_flags, axis=1, count=max_windows).view(bool)
        is_duplicate = np.zeros(len(shard.data), bool)
        is_duplicate[candidates.windows()] = flags[
            np.arange(max_windows) >= max_windows - candidates.size[:, None]
        ]
        for copies, canonical in canonical_pairs:
            is_later = np.repeat(
                shard.ids_of(canonical) < shard.ids_of(copies), copies.size
            )
            is_duplicate[copies.windows()] = (
                is_duplicate[canonical.windows()] | is_later
            )
        return pa.table(
            [docs["doc_id"], *shard.without_windows(np.flatnonzero(is_duplicate))],
            schema=_RESULT_SCHEMA,
        )

    @property
    def _segment_record(self) -> np.dtype:
        return np.dtype(
            [("doc_id", "<i8"), ("part", "u1"), ("bytes", "u1", self.geometry.width)]
        )

    @property
    def _verdict_record(self) -> np.dtype:
        return np.dtype((np.uint8, (math.ceil(self.geometry.windows_per_segment / 8),)))

    def _first_homes(self, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the smallest document id in `ids` containing each window of the distinct segments `rows`.

        As the corpus grows, more segments share an anchor without sharing a full window, so each segment
        is trimmed to its potentially duplicated windows before sorting.
        """
        min_ids = np.repeat(ids[:, None], self.geometry.windows_per_segment, axis=1)
        is_candidate = flag_duplicate_window_hashes(rows, self.geometry.window)
        candidate_idx = np.flatnonzero(is_candidate.any(axis=1))
        if len(candidate_idx):
            trimmed_rows, shifts = trim_rows(
                rows[candidate_idx], is_candidate[candidate_idx]
            )
            first_idx, inverse = find_first_occurrences(
                trimmed_rows, ids[candidate_idx]
            )
            classes = window_classes(
                trimmed_rows[first_idx], self.geometry.window, self.folder
            )
            trimmed_idx, start = np.nonzero(is_candidate[candidate_idx])
            class_ids = classes[inverse[trimmed_idx], start + shifts[trimmed_idx]]
            row_idx = candidate_idx[trimmed_idx]
            min_id_by_class = np.full(classes.max() + 1, NO_ID)
            np.minimum.at(min_id_by_class, class_ids, ids[row_idx])
            min_ids[row_idx, start] = min_id_by_class[class_ids]
        return min_ids

    def _addresses(self, segments: Segments) -> np.ndarray:
        """Return each segment's routing key: the bucket id in the high bits, then the low 32 bits of its anchor."""
        bucket_ids = (segments.anchor >> np.uint64(32)).astype(
            np.int64
        ) * self.buckets >> 32
        return bucket_ids << 32 | segments.anchor.astype(np.uint32)

    def _questions(
        self, shard: Shard, statuses: pa.Table
    ) -> tuple[Segments, list[tuple[Segments, Segments]]]:
        """Return candidate segments sorted by bucket, and (copies, canonical) pairs in flag propagation order."""
        segments = shard.segments()
        inverse = np.unique(self._addresses(segments), return_inverse=True)[1]
        status = _decode_messages(statuses, np.dtype(np.uint8))[1][inverse]
        canonical_pairs = []

        def deduplicate(copies: Segments) -> Segments:
            first_idx, inverse = find_first_occurrences(
                shard.rows(copies), shard.ids_of(copies)
            )
            canonical_pairs.insert(0, (copies, copies.where(first_idx[inverse])))
            return copies.where(first_idx)

        shared = deduplicate(segments.where(status == _SHARED))
        skewed = deduplicate(
            shard.single_windows(deduplicate(segments.where(status == _CROWDED)))
        )
        candidates = Segments(*map(np.concatenate, zip(shared, skewed)))
        return (
            candidates.where(np.argsort(self._addresses(candidates), kind="stable")),
            canonical_pairs,
        )


def _encode_messages(
    shard_ids: np.ndarray | int, bucket_ids: np.ndarray | int, records: np.ndarray
) -> pa.Table:
    """Serialize `records` into one message per (shard, bucket) run. Either the shard or the bucket must be constant."""
    shard_ids, bucket_ids = np.broadcast_arrays(shard_ids, bucket_ids)
    bounds = run_bounds(shard_ids + bucket_ids)
    offsets = bounds * records[:1].nbytes
    payloads = to_binary_array(records.tobytes(), offsets)
    if is_compressed := records.nbytes >= _COMPRESSION_THRESHOLD * len(payloads):
        codec = pa.Codec("zstd")
        payloads = [
            codec.compress(payload, asbytes=True) for payload in payloads.to_pylist()
        ]
    columns = [
        shard_ids[bounds[:-1]],
        bucket_ids[bounds[:-1]],
        np.diff(offsets),
        np.full(len(payloads), is_compressed),
        payloads,
    ]
    return pa.table(columns, schema=_MESSAGE_SCHEMA)


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `messages` in bucket order, returning each record's shard id and the records."""
    messages = messages.sort_by("bucket")
    sizes = messages["size"].to_numpy()
    flags = messages["is_compressed"].to_numpy()
    codec = pa.Codec("zstd")
    data = bytearray()
    for payload, size, is_compressed in zip(
        messages["records"].to_numpy(), sizes.tolist(), flags.tolist()
    ):
        data += (
            codec.decompress(payload, size, asbytes=True) if is_compressed else payload
        )
    return np.repeat(
        messages["shard"].to_numpy(), sizes // dtype.itemsize
    ), np.frombuffer(data, dtype)
