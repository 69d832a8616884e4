"""Read and write fixed-length token id sequences as Arrow stream files that a trainer can memory-map.

A token folder contains the shard files under `shards` and a Parquet `manifest` that lists them in order.
Each task attempt writes to a unique file name, and only files in the manifest are read, so partial
output from a lost executor is never visible.

Within a shard, documents are concatenated and split into sequences. Each row has the fixed-size lists
`input_ids` and `attention_mask`; the mask is false for the padding in the shard's last row. `doc_ids`
and `doc_ends` hold the ids and end offsets of the documents that end in the row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from oncostage.llm.arrays import sizes_to_run_ids, slice_batches
from oncostage.llm.corpus import shard_count, texts
from oncostage.llm.tokenizing import BATCH_BYTES, Encoder, serialize_token_ids
from oncostage.operators.skew import add_running_totals
from oncostage.sources.filesystem import SharedPath

_MANIFEST_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 2**26,
) -> None:
    """Tokenize all texts, append `eos_id` to each, and write the packed sequences to a new token `folder`.

    Documents are written in ascending `doc_id` order, with about `shard_bytes` of text per file. Null ids
    sort last, and rows with duplicate ids are all written, ordered by text hash. A null or empty text
    yields only `eos_id`, and a long text spans multiple sequences. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    shards_uri = (SharedPath(docs.sparkSession, folder) / "shards").uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(
            batches, Encoder(tokenizer_path, eos_id), sequence_length
        )
        if (first_batch := next(sequences, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"{shard_id:07}-{uuid.uuid4().hex}.arrows"
        manifest_entry = {
            "shard": shard_id,
            "file": file_name,
            "n_sequences": 0,
            "n_tokens": 0,
        }
        filesystem, path = fs.FileSystem.from_uri(shards_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}"
        ) as sink, pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                manifest_entry["n_sequences"] += len(batch)
                manifest_entry["n_tokens"] += batch["attention_mask"].values.true_count
        yield pa.RecordBatch.from_pylist([manifest_entry])

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        texts(docs)
        .repartitionByRange(shard_count(docs, shard_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's `uri`, sequence and token counts, and global `first_sequence` and `first_token` offsets."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    totals = add_running_totals(
        manifest,
        ["shard"],
        {"sequences": col("n_sequences"), "tokens": col("n_tokens")},
    )
    return totals.select(
        "shard",
        concat_ws("/", lit((SharedPath(spark, folder) / "shards").uri()), "file").alias(
            "uri"
        ),
        "n_sequences",
        "n_tokens",
        (col("sequences") - col("n_sequences")).alias("first_sequence"),
        (col("tokens") - col("n_tokens")).alias("first_token"),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start` and little-endian uint32 `ids` from a token folder."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = fs.FileSystem.from_uri(shard["uri"])
            with filesystem.open_input_stream(path) as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), shard["first_token"]
                )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


class TokenShard:
    """Memory-mapped random access to the sequences of a shard file on a mounted disk. Ids and masks are zero-copy."""

    def __init__(self, path: str) -> None:
        self._rows = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        return (
            self._rows["input_ids"][index].values.to_numpy(),
            self._rows["attention_mask"][index].values,
        )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack them into fixed-length rows, carrying leftover tokens over to the next batch."""
    id_dtype = np.uint16 if encoder.id_limit <= 2**16 else np.uint32
    ids = np.empty(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    for batch in slice_batches(batches, BATCH_BYTES):
        new_ids, token_counts = encoder.encode(batch["text"])
        doc_ends = np.concatenate([doc_ends, len(ids) + np.cumsum(token_counts)])
        ids = np.concatenate([ids, new_ids.astype(id_dtype)])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if num_tokens := len(ids) // length * length:
            num_docs = np.searchsorted(doc_ends, num_tokens, side="right")
            yield _rows(
                ids[:num_tokens], doc_ids[:num_docs], doc_ends[:num_docs], length
            )
            ids = ids[num_tokens:]
            doc_ids = doc_ids[num_docs:]
            doc_ends = doc_ends[num_docs:] - num_tokens
    if len(ids):
        yield _rows(ids, doc_ids, doc_ends, length)


def _rows(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    row_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(ids) + length, length), side="right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                row_offsets, ((doc_ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents of a shard whose first token is at global offset `start`."""
    leftover_ids = np.empty(0, np.uint32)
    for batch in batches:
        row_starts = (
            sizes_to_run_ids(batch["doc_ends"].value_lengths().to_numpy())
            * batch["input_ids"].type.list_size
        )
        offsets = np.concatenate(
            [
                [0],
                len(leftover_ids) + row_starts + batch["doc_ends"].flatten().to_numpy(),
            ]
        )
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.concatenate([leftover_ids, unpadded_ids.to_numpy()])
        doc_ids = batch["doc_ids"].flatten()
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "ids": serialize_token_ids(ids, offsets),
            }
        )
        leftover_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
