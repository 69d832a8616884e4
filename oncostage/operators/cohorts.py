"""Cohort selection: the patients included in a run, with their organ and diagnosis date.

`ipp` is the patient ID. It is a string, so leading zeros and case are significant.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    min_by,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substring,
    upper,
    when,
)

from oncostage.functions.collections import struct_of
from oncostage.functions.dates import (
    DateBound,
    parse_compact_date,
    resolve_start_date,
    resolve_end_date,
    wall_clock,
)
from oncostage.functions.text import empty_to_null, trim, trim_to_null

# Organs with organ-specific rules, spelled as in the cohort lists.
BREAST = "SEIN"
MELANOMA = "MELANOME"
PROSTATE = "PROSTATE"

_COPIED_COLUMNS = (
    "diagnostic_id",
    "libelle_cim",
    "code_morphologique",
    "tnm_code",
    "cancer_type",
    "cancer_site",
)


@dataclass(frozen=True)
class CohortDefinition:
    """Inclusion criteria for registry rows: ICD-10 code prefixes and an inclusive sampling date range."""

    prefixes: tuple[str, ...]
    start: DateBound
    end: DateBound | None = None
    organ: str = BREAST

    def has_code(self) -> Column:
        """Return whether a registry row's code starts with one of the prefixes (case-insensitive)."""
        code = upper(trim("code_cim"))
        return reduce(
            or_, (code.startswith(prefix.upper()) for prefix in self.prefixes)
        )

    def has_started(self) -> Column:
        """Return whether a registry row was sampled on or after the start date."""
        return col("date_prelevement") >= wall_clock(resolve_start_date(self.start))

    def has_ended(self) -> Column:
        """Return whether a registry row was sampled after the end date."""
        if self.end is None:
            return lit(False)
        return col("date_prelevement") >= wall_clock(
            resolve_end_date(self.end) + timedelta(days=1)
        )


def define_invasive_breast_cohort(
    start: DateBound = 2015, end: DateBound | None = None
) -> CohortDefinition:
    """Define the invasive breast cancer cohort used for the yearly lobular counts."""
    return CohortDefinition(("C50",), start, end)


def define_all_breast_cohort(
    start: DateBound = 2020, end: DateBound | None = "today"
) -> CohortDefinition:
    """Define the invasive and in-situ breast cancer cohort used for the patient table."""
    return CohortDefinition(("C50", "D05"), start, end)


def select_cohort(diagnoses: DataFrame, definition: CohortDefinition) -> DataFrame:
    """Return each patient's earliest eligible diagnosis from a registry table or stream.

    Rows are ordered by sampling time, staging time, creation time and ID, with nulls last. They are
    filtered before ranking, so an earlier ineligible diagnosis does not exclude the patient.
    """
    eligible = diagnoses.withColumn("ipp", trim_to_null("ipp_ocr")).where(
        col("ipp").isNotNull()
        & definition.has_code()
        & definition.has_started()
        & ~definition.has_ended()
    )
    sort_key = struct_of(
        sampled=col("date_prelevement"),
        unstaged=isnull("stage_date"),
        staged=col("stage_date"),
        unentered=isnull("date_diagnostic_created_at"),
        entered=col("date_diagnostic_created_at"),
        id=col("diagnostic_id"),
    )
    entry = struct("code_cim", "date_prelevement", "stage_date", *_COPIED_COLUMNS)
    earliest = (
        eligible.groupBy("ipp")
        .agg(min_by(entry, sort_key).alias("entry"))
        .select("ipp", "entry.*")
    )
    return earliest.select(
        "ipp",
        lit(definition.organ).alias("organe"),
        trim("code_cim").alias("code_cim"),
        col("date_prelevement").cast("date").alias("date_diag_tkc"),
        lit(None).cast("date").alias("date_diag_dcc"),
        *_COPIED_COLUMNS,
        col("stage_date").cast("date").alias("stage_date"),
    )


def is_coded_lobular() -> Column:
    """Return whether `code_morphologique` is lobular (8520) or mixed lobular (8522); null if it has no digits."""
    digits = empty_to_null(regexp_replace("code_morphologique", "[^0-9]", ""))
    return substring(digits, 1, 4).isin("8520", "8522")


def to_cohort_list(cohort: DataFrame) -> DataFrame:
    """Convert a registry cohort to the extraction input schema: `ipp`, `organ` and `diagnosis_date`."""
    diagnosis_date = coalesce("date_diag_tkc", "date_diag_dcc")
    return cohort.select(
        "ipp", col("organe").alias("organ"), diagnosis_date.alias("diagnosis_date")
    )


def resolve_cohort_list(records: DataFrame) -> DataFrame:
    """Deduplicate a cohort list by patient, deriving `organ` and `diagnosis_date` from the last record only.

    Falls back to `date_diag_dcc` only if `date_diag_tkc` doesn't have eight digits.
    """

    def extract_date_digits(col_name: str) -> Column:
        return regexp_substr(
            replace(substring(trim(col_name), 1, 10), lit("-")), lit(r"\A[0-9]{8}\z")
        )

    record = struct("record_no", "organe", "code_cim", "date_diag_tkc", "date_diag_dcc")
    valid_records = records.withColumn("ipp", trim_to_null("ipp")).dropna(subset="ipp")
    last_records = (
        valid_records.groupBy("ipp")
        .agg(F.max(record).alias("record"))
        .select("ipp", "record.*")
    )
    return last_records.select(
        "ipp",
        "record_no",
        upper(trim_to_null("organe")).alias("organ"),
        trim_to_null("code_cim").alias("code_cim"),
        parse_compact_date(
            coalesce(
                extract_date_digits("date_diag_tkc"),
                extract_date_digits("date_diag_dcc"),
            )
        ).alias("diagnosis_date"),
    )


def audit_intake(diagnoses: DataFrame, definition: CohortDefinition) -> DataFrame:
    """Count rows and patients per selection outcome, accounting for every registry row.

    Rows with the same `diagnostic_id` are duplicates, and all but one of them count as `repeated_row`.
    """
    ipp = trim_to_null("ipp_ocr")
    status = (
        when(ipp.isNull(), "blank_id")
        .when(~definition.has_code().eqNullSafe(True), "other_code")
        .when(isnull("date_prelevement"), "no_date")
        .when(~definition.has_started(), "before_start")
        .when(definition.has_ended(), "after_end")
        .otherwise("later_diagnosis")
    )
    per_patient = diagnoses.groupBy(ipp.alias("ipp"), status.alias("verdict")).agg(
        count("*").alias("rows"), count_distinct("diagnostic_id").alias("entries")
    )
    selected_count = (col("verdict") == "later_diagnosis").cast("long")
    outcomes = array(
        struct_of(outcome="selected", row_count=selected_count),
        struct_of(outcome=col("verdict"), row_count=col("entries") - selected_count),
        struct_of(outcome="repeated_row", row_count=col("rows") - col("entries")),
    )
    return (
        per_patient.select("ipp", inline(outcomes))
        .where(col("row_count") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("ipp").alias("patient_count"),
        )
    )
