"""Record indexing across input files, which defines the order for last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
)

# Number of low bits in `monotonically_increasing_id` that hold the row position within a partition.
_POSITION_BITS = 33

_SPLIT_SCHEMA = pa.schema(
    {"_file": pa.string(), "_offset": pa.int64(), "_split_no": pa.int64()}
)


def input_split_columns() -> dict[str, Column]:
    """Return the file path and block offset of a record's input split. Only valid directly on a file scan."""
    return {"_file": input_file_name(), "_offset": input_file_block_start()}


def add_record_index(
    df: DataFrame, index_col: str, splits: Collection[tuple[str, int]] | None = None
) -> DataFrame:
    """Add a monotonically increasing `index_col`, ordered by file path and then by position within the file.

    `df` must come directly from a file scan. If the scan splits files, `splits` must list every distinct
    value of `input_split_columns`; that collection is the same size as Spark's own list of input splits.
    """
    splits = sorted(splits or ((path, 0) for path in df.inputFiles()))
    split_rows = [
        {"_file": path, "_offset": offset, "_split_no": index}
        for index, (path, offset) in enumerate(splits)
    ]
    splits_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(split_rows, _SPLIT_SCHEMA)
    )
    position = monotonically_increasing_id() % 2**_POSITION_BITS
    split_no = coalesce(
        "_split_no", raise_error(concat(lit("not in the scan's listing: "), "_file"))
    )
    return (
        df.withColumns({**input_split_columns(), "_position": position})
        .join(splits_df, ["_file", "_offset"], "left")
        .withColumn(
            index_col, shiftleft(split_no, _POSITION_BITS) + col("_position") + 1
        )
        .drop(*_SPLIT_SCHEMA.names, "_position")
    )
