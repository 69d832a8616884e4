"""Derive each report's patient id, date and kind from its file name and sidecar metadata.

A patient's history is ordered by `date_key`, then `metadata_file`. Downstream steps compare this sort
key directly, so only `sequence_reports` needs to convert it to a sequence number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    when,
)

from oncostage.errors import InputError
from oncostage.functions.dates import (
    UNDATED_KEY,
    DateBound,
    parse_compact_date,
    format_date_key,
    resolve_start_date,
)
from oncostage.functions.text import (
    contains_any,
    first_non_empty,
    fold_case,
    or_empty,
    trim,
    trim_to_null,
)
from oncostage.operators.rows import built_once
from oncostage.operators.skew import Salting, add_running_totals
from oncostage.vocabulary import Vocabulary

HISTORY_ORDER = ("date_key", "metadata_file")

# Report kinds. An RCP is a tumour-board report.
RCP = "rcp"
PATHOLOGY = "pathology"
RADIOLOGY = "radiology"
CONSULTATION = "consultation"
OTHER = "other"

# Label substrings, matched even inside a word, and the only format label treated as administrative.
_RADIOLOGY_FRAGMENTS = ("scanner", "irm", "pet", "echograph", "radio", "imagerie")
_CONSULTATION_FRAGMENTS = ("consult", "crcssur")
_PATHOLOGY_FRAGMENTS = ("anapath", "anatomo", "histolog", "cytolog")
_DISCHARGE_LETTER = "lettre de liaison à la sortie d'un établissement de soins"

# Default start date for each basis of the optional date filter.
DATE_BASES = {
    "none": None,
    "established": date(2019, 1, 1),
    "validation": date(2020, 1, 1),
}


def pdf_file() -> Column:
    """Derive the PDF file name from the sidecar file name."""
    return concat(regexp_replace("metadata_file", r"\.json\.txt\z", ""), lit(".pdf"))


def patient_id_from_filename() -> Column:
    """Extract the untrimmed patient id from the sidecar file name."""
    return substring_index("metadata_file", "_", 1)


def is_readable() -> Column:
    """Whether a report's PDF exists and text extraction succeeded."""
    return col("pdf_present") & isnull("extract_error")


def is_dated() -> Column:
    """Whether a report has a `date_key`, even one that is not a valid calendar date."""
    return col("date_key") != UNDATED_KEY


def is_kind(*kinds: str) -> Column:
    """Whether a classified report's `document_kind` is one of `kinds`."""
    return col("document_kind").isin(*kinds)


def citation() -> Column:
    """Format a report as a source list entry: `file:date:kind`."""
    return concat_ws(":", pdf_file(), format_date_key(col("date_key")), "document_kind")


@built_once
def identify_reports(reports: DataFrame) -> DataFrame:
    """Add `ipp`, `pdf_file`, `date_key`, `document_date` and `visit`.

    `date_key` is the date in the file name if plausible, else the date prefix of the first non-empty
    sidecar date. It is compared as a string, so 31 February still sorts in order despite a null `document_date`.
    """
    filename_digits = regexp_extract(pdf_file(), r"_([0-9]{8})(?:_[0-9]+)?\.pdf\z", 1)
    filename_date = regexp_substr(
        filename_digits, lit("(?:20..|2100)(?:0[1-9]|1[0-2])(?:0[1-9]|[12].|3[01])")
    )
    sidecar_date = substring(
        first_non_empty("start_date", "create_date", "update_date"), 1, 8
    )
    identified = reports.withColumns(
        {
            "ipp": trim_to_null(
                first_non_empty("patient_ipp", "top_ipp", patient_id_from_filename())
            ),
            "pdf_file": pdf_file(),
            "date_key": coalesce(filename_date, sidecar_date, lit(UNDATED_KEY)),
            "visit": first_non_empty("visit_number", "numero_episode"),
        }
    )
    return identified.withColumn("document_date", parse_compact_date("date_key"))


def filter_known_patients(reports: DataFrame) -> DataFrame:
    """Filter identified reports to those with a patient id."""
    return reports.where(isnotnull("ipp"))


def sequence_reports(reports: DataFrame) -> DataFrame:
    """Add `doc_seq`, the 1-based position in the patient's history; null if the patient id is missing.

    Every column of `reports` is shuffled, so drop the report text first.
    """
    keyed = reports.withColumn("_patient", or_empty("ipp"))
    numbered = add_running_totals(
        keyed, HISTORY_ORDER, {"doc_seq": lit(1)}, group=["_patient"]
    )
    return numbered.withColumn(
        "doc_seq", when(isnotnull("ipp"), col("doc_seq").cast("int"))
    ).drop("_patient")


def _concat_labels(*fields: str) -> Column:
    return fold_case(concat_ws(" ", *map(or_empty, fields)))


@built_once
def classify_reports(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `document_kind`, derived from file names and labels, and `excluded`, which flags anaesthesia files."""
    fields = (
        "metadata_file",
        "file_name",
        "pdf_document_name",
        "type_description",
        "format_com_desc",
    )
    labels = col("_labels")
    kind = (
        when(labels.contains("rcp"), RCP)
        .when(vocabulary.found_in(labels, "pathology_label"), PATHOLOGY)
        .when(contains_any(labels, *_RADIOLOGY_FRAGMENTS), RADIOLOGY)
        .when(contains_any(labels, *_CONSULTATION_FRAGMENTS), CONSULTATION)
        .otherwise(OTHER)
    )
    descriptions = _concat_labels(
        "prescription_desc", "type_description", "format_com_desc"
    )
    return (
        reports.withColumn("_labels", _concat_labels(*fields, "prescription_desc"))
        .withColumns(
            {
                "document_kind": kind,
                "excluded": vocabulary.found_in(descriptions, "anaesthesia_label"),
            }
        )
        .drop("_labels")
    )


def date_for_basis(basis: str) -> Column:
    """Return the episode start for `established`, or the earlier of the create and update dates for `validation`."""

    def parse_date(field: str) -> Column:
        return parse_compact_date(substring(trim(field), 1, 8))

    return (
        parse_date("start_date")
        if basis == "established"
        else least(parse_date("create_date"), parse_date("update_date"))
    )


def passes_date_filter(basis: str, min_date: DateBound | None = None) -> Column:
    """Whether a report's `date_for_basis` is non-null and on or after `min_date`. Always true for basis `none`."""
    if basis not in DATE_BASES:
        raise InputError(
            f"date basis must be one of {', '.join(DATE_BASES)}, not {basis!r}"
        )
    if basis == "none":
        return lit(True)
    return coalesce(
        date_for_basis(basis) >= resolve_start_date(min_date or DATE_BASES[basis]),
        lit(False),
    )


def label_disposition(vocabulary: Vocabulary) -> Column:
    """Return `rejected` for administrative documents (`pathology_override` if labelled as pathology), else `kept`."""
    report_type, report_format, prescription = (
        trim(_concat_labels(field))
        for field in ("type_description", "format_com_desc", "prescription_desc")
    )
    is_administrative = (
        (report_format == _DISCHARGE_LETTER)
        | vocabulary.found_in(prescription, "unwanted_prescription")
        | vocabulary.found_in(report_type, "unwanted_type")
    )
    descriptions = _concat_labels(
        "type_description", "format_com_desc", "prescription_desc"
    )
    return (
        when((report_type == "hl7") | ~is_administrative, "kept")
        .when(contains_any(descriptions, *_PATHOLOGY_FRAGMENTS), "pathology_override")
        .otherwise("rejected")
    )


def attach_cohort(
    reports: DataFrame,
    cohort_list: DataFrame,
    salting: Salting | None = None,
    *,
    members_only: bool = False,
) -> DataFrame:
    """Add the patient's `organ` and `diagnosis_date`, and the report's `day_offset` from that date.

    Reports of patients outside the cohort are kept, with nulls, unless `members_only` is set.
    """
    salting = salting or Salting.measure(reports)
    patients = cohort_list.select("ipp", "organ", "diagnosis_date")
    joined = salting.join(reports, patients, "inner" if members_only else "left")
    return joined.withColumn("day_offset", datediff("document_date", "diagnosis_date"))


def _within_days(min_offset: int, max_offset: int, *, undated: bool) -> Column:
    """Whether `day_offset` is in the inclusive range. Always true when the diagnosis date is null."""
    return isnull("diagnosis_date") | coalesce(
        col("day_offset").between(min_offset, max_offset), lit(undated)
    )


def in_surgery_window() -> Column:
    """Whether a report is from the 90 days after diagnosis, when the first surgery is expected."""
    return _within_days(0, 90, undated=False)


def in_staging_window() -> Column:
    """Whether a report is within 62 days of diagnosis."""
    return _within_days(-62, 62, undated=False)


def in_biomarker_window() -> Column:
    """Whether a report is within 90 days of diagnosis or has no valid date."""
    return _within_days(-90, 90, undated=True)
