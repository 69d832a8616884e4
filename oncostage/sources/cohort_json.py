"""Read and write cohorts as JSON, the interchange format used with other tools."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    input_file_name,
    lit,
    md5,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from oncostage.functions.parsing import decode_text
from oncostage.functions.text import or_empty, trim
from oncostage.operators.rows import alias_columns
from oncostage.schemas import COHORT_RECORDS, STRING, STRING_ARRAY, build_schema
from oncostage.sources.numbering import add_record_index, input_split_columns
from oncostage.sources.published import VersionedOutput

RECORDS_KEY = "ipp_records"
IDS_KEY = "ipp_list"

# A top-level object is either a single record or a wrapper around an array of records or patient IDs.
_DOCUMENT_SCHEMA = StructType(
    [
        *COHORT_RECORDS,
        StructField(RECORDS_KEY, ArrayType(COHORT_RECORDS)),
        StructField(IDS_KEY, STRING_ARRAY),
    ]
)
_ENVELOPE_SCHEMA = build_schema(
    documents=ArrayType(_DOCUMENT_SCHEMA), seal=STRING, malformed=STRING
)

# Matches lines that are blank or enclosed in brackets. Multi-line JSON has at least one line that doesn't match.
_JSON_LINE_PATTERN = r"(?s)\A\uFEFF?\s*+(?:[\[{].*[\]}]\s*)?\z"


def write_cohort(cohort: DataFrame, path: str) -> DataFrame:
    """Publish the cohort records and ID list as JSON Lines, and return the records read back from the output."""
    spark = cohort.sparkSession
    with VersionedOutput(spark, path).new_version() as folder:
        cohort.write.json(str(folder / RECORDS_KEY), ignoreNullFields=False)
        written_df = spark.read.schema(cohort.schema).json(str(folder / RECORDS_KEY))
        written_df.select("ipp").write.json(str(folder / IDS_KEY))
    return written_df


def read_cohort_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort list with the `schemas.COHORT_RECORDS` schema. A malformed file fails the job.

    `path` is a cohort published by `write_cohort`, or JSON files that each contain `{"ipp_records": [...]}`,
    `{"ipp_list": [...]}`, a top-level array of records or one record per line. Records without a `record_no`
    are numbered by file and position. JSON Lines files can be split across tasks, while each multi-line
    file is read by a single task.
    """
    version_path = VersionedOutput(spark, path).as_input()
    lines = spark.read.text(str(version_path / RECORDS_KEY) if version_path else path)
    is_fragment = ~col("value").rlike(_JSON_LINE_PATTERN)
    split_flags = (
        lines.select(
            *alias_columns(input_split_columns()), is_fragment.alias("is_fragment")
        )
        .distinct()
        .collect()
    )
    splits = {(file, offset) for file, offset, _ in split_flags}
    multiline_files = sorted(
        {file for file, _, has_fragment in split_flags if has_fragment}
    )

    is_jsonl_file = ~input_file_name().isin(multiline_files)
    scans = [lines.select(when(is_jsonl_file, col("value")).alias("value"))]
    if multiline_files:
        scans.append(
            spark.read.text(list(map(unquote, multiline_files)), wholetext=True)
        )
    indexed_dfs = (
        add_record_index(_parse_records(scan, path), "position", splits)
        for scan in scans
    )
    records_df = reduce(DataFrame.union, indexed_dfs)
    return records_df.withColumn("record_no", coalesce("record_no", "position")).select(
        *COHORT_RECORDS.names
    )


def _parse_records(json_df: DataFrame, path: str) -> DataFrame:
    """Parse each JSON `value` once and explode it into cohort records.

    Spark's parser ignores trailing content, so each value is wrapped in an envelope that ends with a
    checksum sentinel. The value is accepted only if the parser reaches that sentinel.
    """
    text, parsed = col("text"), col("parsed")
    array_json = when(text.startswith("["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    envelope_json = concat(
        lit('{"documents":'), array_json, lit(',"seal":"'), md5(text), lit('"}')
    )
    is_valid = parsed["malformed"].isNull() & (parsed["seal"] == md5(text))
    parse_error = raise_error(lit(f"malformed JSON in the cohort list {path}"))
    top_level_record = struct(*COHORT_RECORDS.names)
    id_records = transform(IDS_KEY, lambda ipp: top_level_record.withField("ipp", ipp))
    return (
        json_df.select(
            trim(decode_text(or_empty("value").cast("binary"), lit("utf-8"))).alias(
                "text"
            )
        )
        .withColumn(
            "parsed",
            from_json(
                envelope_json,
                _ENVELOPE_SCHEMA,
                {"columnNameOfCorruptRecord": "malformed"},
            ),
        )
        .select(inline(when(is_valid, parsed["documents"]).otherwise(parse_error)))
        .select(inline(coalesce(RECORDS_KEY, id_records, array(top_level_record))))
    )
