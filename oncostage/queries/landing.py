"""Queries on the sidecars and PDFs in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from oncostage.operators import landing
from oncostage.operators.reports import identify_reports
from oncostage.plans.landing import (
    export_files,
    extract_to_csv,
    ingest,
    recover_unreadable_reports,
)
from oncostage.queries.inputs import EXTRACTION_OPTIONS, QueryInputs
from oncostage.schemas import SIDECAR_KEYS
from oncostage.sources.landing import open_landing

_EXPORT_FILTERS = landing.ExportFilters(date_basis="validation", drop_paperwork=True)


def decode_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sidecar's fields regardless of encoding, flagging files that can't be decoded."""
    return (
        open_landing(spark, data_dir)
        .sidecars()
        .select("metadata_file", "decoded", "encoding", *SIDECAR_KEYS)
    )


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PDF's text layer, falling back to OCR text for scanned documents."""
    path = col("file_path")
    texts = landing.choose_pdf_text(
        open_landing(spark, data_dir).pdf_files.where(path.endswith(landing.PDF_SUFFIX))
    )
    return texts.select(path.alias("pdf_file"), "text_source", "text", "extract_error")


def landed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each decoded sidecar to its PDF, returning rows in the report archive schema."""
    return open_landing(spark, data_dir).reports()


def file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sidecars and PDFs are paired and which are still unmatched."""
    files = open_landing(spark, data_dir)
    return landing.compute_pairing_status(files.sidecar_files, files.pdf_files)


def ingest_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed reports into a copy of the archive and return each row with its merge action."""
    data = QueryInputs(spark, data_dir)
    return ingest(
        open_landing(spark, data_dir),
        data.copy_of("reports"),
        data.new_table("quarantine"),
    ).select(
        "metadata_file",
        "action",
        "patient_ipp",
        "type_description",
        "pdf_present",
        "extract_error",
        length("text").alias("text_length"),
        "received_at",
    )


def recover_unread_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to recover unreadable reports from landed PDFs in a copy of the archive, and return each outcome."""
    attempts = identify_reports(
        recover_unreadable_reports(
            open_landing(spark, data_dir),
            QueryInputs(spark, data_dir).copy_of("reports"),
        )
    )
    text_length = length("text").alias("text_length")
    return attempts.select(
        "metadata_file",
        "ipp",
        "fault",
        "outcome",
        "pdf_present",
        "extract_error",
        text_length,
    )


def extract_folder_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extraction results for the landed reports to CSV and read them back."""
    data = QueryInputs(spark, data_dir)
    files = open_landing(spark, data_dir)
    return extract_to_csv(
        files,
        data.vocabulary,
        data.new_path("results"),
        data.cohort_records,
        EXTRACTION_OPTIONS,
    )


def export_cohort_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort's files that pass the validation-date and label filters, and return the manifest."""
    data = QueryInputs(spark, data_dir)
    files = open_landing(spark, data_dir)
    return export_files(
        files,
        data.cohort_list,
        data.vocabulary,
        data.new_path("export"),
        _EXPORT_FILTERS,
    ).manifest


def selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sidecars that the cohort export keeps, rejects or can't decode, per patient and overall."""
    data = QueryInputs(spark, data_dir)
    files = open_landing(spark, data_dir)
    return landing.audit_export(
        landing.classify_for_export(
            files.sidecars(),
            files.pdf_files,
            data.cohort_list,
            data.vocabulary,
            _EXPORT_FILTERS,
        )
    )
