"""Helpers for reading file streams and starting streaming queries that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from oncostage.sources.published import Table


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `folder`, reading at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    `every` is the trigger interval (e.g. `"5 minutes"`); by default the query processes available data and stops.
    `progress_folder` must be on storage shared by all executors. Reusing it resumes from the last checkpoint.
    """

    progress_folder: str
    every: str | None = None

    def writer(self, stream: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a configured writer for `stream`. The caller sets the sink."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.progress_folder}/checkpoint"
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
        )

    def each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that calls `batch_fn` on each micro-batch. It must be idempotent, as batches can be replayed."""
        return (
            self.writer(stream, output_mode)
            .foreachBatch(lambda batch_df, _: batch_fn(batch_df))
            .start()
        )

    def merge_into(
        self, aggregated_df: DataFrame, target: Table, key: str
    ) -> StreamingQuery:
        """Start a query that upserts the changed rows of a streaming aggregation, grouped by `key`, into `target`."""
        target.create_if_absent(aggregated_df.schema)
        return self.each_batch(
            aggregated_df,
            "update",
            lambda batch_df: target.append_changes(batch_df, key),
        )
