"""Pack documents into as few fixed-length training sequences as possible, splitting only those that are too long.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it has one
slot per piece, and pieces are assigned to slots by their rank within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oncostage.errors import InputError
from oncostage.functions.collections import collection_literal
from oncostage.llm.arrays import (
    concat_ranges,
    sizes_to_offsets,
    sizes_to_run_ids,
    slice_batches,
)
from oncostage.llm.corpus import shuffle_partitions, texts
from oncostage.llm.packing_plan import Configuration, plan_sequences
from oncostage.llm.tokenizing import BATCH_BYTES, Encoder, serialize_token_ids
from oncostage.session import stored

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result every `capacity` tokens.

    Each row has `doc_id`, a zero-based `piece` index, its `start` in the document, its `length`, and its
    token `ids` as 32-bit little-endian. A null or empty text yields one piece containing only `eos_id`.
    Rows with null or duplicate document ids are split independently. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path, eos_id)
        for batch in slice_batches(batches, BATCH_BYTES):
            token_ids, doc_lengths = encoder.encode(batch["text"])
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = sizes_to_run_ids(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": serialize_token_ids(
                        token_ids, sizes_to_offsets(piece_lengths)
                    ),
                }
            )

    return texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences are numbered from 0 and have no gaps.

    Requires `doc_id`, `piece` and `length`, and passes other columns through. Pieces of equal length are ordered
    deterministically by their values, and duplicate rows each get their own slot. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored_pieces = stored(
        pieces.select(col("length").cast("long"), struct("*").alias("row")), "pieces"
    )
    histogram = _length_histogram(stored_pieces, capacity)
    slots = stored_pieces.sparkSession.createDataFrame(
        _slots(plan_sequences(histogram))
    )

    # Safe to broadcast: the slot table has a few rows per configuration, regardless of the number of pieces.
    joined = _with_rank_per_length(stored_pieces, histogram).join(
        broadcast(slots), "length"
    )
    relative_rank = col("rank") - col("first_rank")
    return joined.where((relative_rank >= 0) & (col("rank") < col("end_rank"))).select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths`, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
            }
        )
        .drop("pieces")
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InputError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _with_rank_per_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each piece length. Frequent lengths are salted to avoid skew."""
    rows_per_partition = max(histogram.sum() // shuffle_partitions(pieces), 1)
    num_buckets = get(
        collection_literal(
            (histogram // rows_per_partition + 1).tolist(), "array<int>"
        ),
        col("length").cast("int"),
    )
    salted = pieces.withColumn(
        "part", pmod(xxhash64("row.doc_id", "row.piece"), num_buckets)
    )

    # The broadcast table is bounded: at most one salt bucket per length, plus two per shuffle partition.
    cumulative_window = Window.partitionBy("length").orderBy("part")
    rank_offset = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "before"
    )
    bucket_offsets = (
        salted.groupBy("length", "part").count().select("length", "part", rank_offset)
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    )
    return salted.join(broadcast(bucket_offsets), ["length", "part"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )


def _slots(plan: Sequence[tuple[Configuration, int]]) -> pa.Table:
    """Build one row per configuration and length, with its rank range and its first piece's sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for configuration, num_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )
