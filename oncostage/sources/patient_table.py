"""Patient table access: one row per patient, with 46 typed columns plus any manually maintained ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncostage.errors import TargetError
from oncostage.schemas import PATIENT_TABLE
from oncostage.sources.published import Table, with_stored_columns


def read_validated(table: Table) -> DataFrame:
    """Read the patient table, raising `TargetError` if a required column is missing or has the wrong type."""
    stored_df = table.read()
    actual_types = dict(stored_df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in PATIENT_TABLE
    }
    schema_errors = [
        (
            f"{name} is {actual_types[name]} but must be {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if schema_errors:
        raise TargetError(f"{table} is not a patient table: {'; '.join(schema_errors)}")
    return stored_df


def upsert_patients(
    table: Table,
    updates: DataFrame,
    *,
    keep_files: bool = False,
    keys: DataFrame | None = None,
) -> bool:
    """Insert new patients and overwrite the 46 required columns of existing ones, even with nulls.

    Other columns and patients are preserved. If `updates` is empty, write nothing and return False.
    See `Table.merge` for options; `keep_files` suits small updates, as a full cohort touches every file.
    """
    full_rows_df = with_stored_columns(updates, read_validated(table), "ipp")
    return table.merge(full_rows_df, "ipp", keep_files=keep_files, keys=keys)
