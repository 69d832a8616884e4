"""Readers and writers for the 42-column extraction results CSV consumed by users and loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.functions.text import or_empty
from oncostage.operators.results import format_csv_rows
from oncostage.schemas import RESULT_ROWS, RESULTS_CSV
from oncostage.sources.numbering import add_record_index
from oncostage.sources.published import VersionedOutput

# Follow RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_string_csv(df: DataFrame, path: str) -> None:
    """Publish string columns as a new version of CSV files, each with a header."""
    with VersionedOutput(df.sparkSession, path).new_version() as folder:
        df.write.options(**_CSV_OPTIONS).csv(str(folder))


def write_results_csv(results: DataFrame, path: str) -> None:
    """Publish patient results globally sorted by `ipp`, with part files in file name order."""
    write_string_csv(format_csv_rows(results).orderBy("ipp"), path)


def read_raw_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the result columns present in a CSV file, directory or published output as strings."""
    source_path = str(VersionedOutput(spark, path).as_input() or path)
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(source_path)
    return raw_df.select(
        *(
            or_empty(name).alias(name)
            for name in RESULTS_CSV.names
            if name in raw_df.columns
        )
    )


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read results with an increasing `line_no` and nulls for missing columns. Files must have the same header.

    Fields may contain line breaks, so each file is parsed by a single task and then repartitioned for parallelism.
    """
    return (
        add_record_index(read_raw_results_csv(spark, path), "line_no")
        .repartition("line_no")
        .to(RESULT_ROWS)
    )
