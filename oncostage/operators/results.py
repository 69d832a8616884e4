"""Convert patient results between typed rows, CSV rows and patient table rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    lower,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField

from oncostage import schemas
from oncostage.functions.collections import struct_of
from oncostage.functions.dates import format_date_key, wall_clock
from oncostage.functions.parsing import (
    date_cell,
    flag_cell,
    integer_cell,
    list_cell,
    text_cell,
)
from oncostage.functions.stages import normalize_stage
from oncostage.functions.text import trim
from oncostage.operators.rows import alias_columns

KEYWORD_SEPARATOR = " | "

_PARSERS: dict[DataType, Callable[[Column], Column]] = {
    schemas.BOOLEAN: flag_cell,
    schemas.INT: integer_cell,
    schemas.DATE: date_cell,
    schemas.STRING_ARRAY: list_cell,
}

# `last_update` is set to the load timestamp, so the value in the file is ignored.
_LOADED_FIELDS = [field for field in schemas.RESULT if field.name != "last_update"]


def join_keywords(df: DataFrame) -> DataFrame:
    """Join the `treatment_keywords` array into a delimited string."""
    return df.withColumn(
        "treatment_keywords", array_join("treatment_keywords", KEYWORD_SEPARATOR)
    )


def format_csv_rows(results: DataFrame) -> DataFrame:
    """Format typed results as the 42 string columns of a results CSV, using the literals `null`, `yes` and `no`.

    The date comes from the selected report's `date_key`, so invalid calendar dates are preserved.
    """

    def format_cell(field: StructField) -> Column:
        value = (
            format_date_key(col("date_key"))
            if field.name == "document_date"
            else col(field.name)
        )
        text = (
            when(value, "yes").when(~value, "no")
            if field.dataType == schemas.BOOLEAN
            else value.cast("string")
        )
        return coalesce(text, lit("null")).alias(field.name)

    return join_keywords(results).select("ipp", *map(format_cell, schemas.RESULT))


def is_patient_row() -> Column:
    """Whether a raw row of a results CSV has a patient id and is not an embedded header."""
    return lower(text_cell("ipp")) != "ipp"


def conform_result_rows(raw_rows: DataFrame) -> DataFrame:
    """Parse raw results CSV rows into typed columns, dropping embedded headers and rows without a patient id.

    Values that can't be parsed become null. `line_no` is preserved.
    """
    text_columns = {
        name: text_cell(name)
        for name in ("ipp", *(field.name for field in _LOADED_FIELDS))
    }
    typed_columns = {
        field.name: _PARSERS[field.dataType](col(field.name))
        for field in _LOADED_FIELDS
        if field.dataType in _PARSERS
    }
    records = raw_rows.where(is_patient_row()).select(
        "line_no", *alias_columns(text_columns)
    )
    return records.withColumns({**typed_columns, "stage": normalize_stage("stage")})


def deduplicate_by_last_line(results: DataFrame) -> DataFrame:
    """Keep the full row with the highest `line_no` for each patient. Supports batch and streaming input."""
    row = struct(
        "line_no", *(name for name in results.columns if name not in ("line_no", "ipp"))
    )
    return results.groupBy("ipp").agg(F.max(row).alias("row")).select("ipp", "row.*")


def conform_extracted(results: DataFrame) -> DataFrame:
    """Conform extracted results to the patient table: trim strings, normalize stages and null empty keyword arrays."""
    trimmed = {
        field.name: trim(field.name)
        for field in schemas.RESULT
        if field.dataType == schemas.STRING
    }
    keywords = when(size("treatment_keywords") > 0, col("treatment_keywords"))
    return results.withColumns(
        {**trimmed, "stage": normalize_stage("stage"), "treatment_keywords": keywords}
    )


def to_patient_rows(
    conformed: DataFrame, cohort: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the 46-column patient table row for each cohort patient with one conformed result."""
    with_diagnosis = conformed.join(
        cohort.select(*schemas.PATIENT_DIAGNOSIS.names), "ipp"
    )
    return with_diagnosis.withColumn("last_update", wall_clock(run_time)).select(
        *schemas.PATIENT_TABLE.names
    )


def find_patients_to_refresh(
    cohort: DataFrame, reports: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return cohort patients with identified `reports` whose `stored` row is missing or stale, adding `due_reason`."""
    last_received = reports.groupBy("ipp").agg(
        F.max("received_at").alias("last_received")
    )
    stored_dates = stored.select(
        "ipp", struct("date_diag_tkc", "last_update").alias("stored")
    )
    last_update = col("stored.last_update")
    reason = (
        when(isnull("stored"), "new_patient")
        .when(
            ~col("stored.date_diag_tkc").eqNullSafe(col("date_diag_tkc")),
            "diagnosis_changed",
        )
        .when(last_update.isNull() | (col("last_received") > last_update), "new_report")
    )
    joined = cohort.join(last_received, "ipp").join(stored_dates, "ipp", "left")
    return joined.select(*cohort.columns, reason.alias("due_reason")).dropna(
        subset="due_reason"
    )


def list_changes(
    updates: DataFrame, stored: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Diff `updates` against `stored`, returning one row per patient and string field that would change."""
    old_values = stored.select("ipp", struct(*fields).alias("old"))
    value_pairs = array(
        *(
            struct_of(
                field_name=name, old_value=col(f"old.{name}"), new_value=col(name)
            )
            for name in fields
        )
    )
    change_type = (
        when(col("is_new"), "inserted")
        .when(isnull("old_value"), "filled")
        .when(isnull("new_value"), "erased")
        .otherwise("changed")
    )
    return (
        updates.join(old_values, "ipp", "left")
        .select("ipp", isnull("old").alias("is_new"), inline(value_pairs))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "ipp",
            "field_name",
            "old_value",
            "new_value",
            change_type.alias("change_type"),
        )
    )
