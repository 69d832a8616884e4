"""Ingestion of landing folder files into report rows. Each report is a JSON sidecar and a matching PDF."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    when,
)

from oncostage import schemas
from oncostage.functions.dates import DateBound
from oncostage.functions.parsing import (
    decode_text,
    detect_encoding,
    is_json,
    parse_json,
)
from oncostage.functions.text import normalize, trim
from oncostage.operators.reports import (
    identify_reports,
    label_disposition,
    passes_date_filter,
    pdf_file,
)
from oncostage.operators.rows import filter_without_recompute, alias_columns
from oncostage.operators.skew import Salting
from oncostage.session import checkpoint
from oncostage.vocabulary import Vocabulary

SIDECAR_SUFFIX = ".json.txt"
PDF_SUFFIX = ".pdf"

# A PDF whose text layer has fewer characters than this is treated as a scan.
MIN_NATIVE_CHARACTERS = 40

RECOVERED = "recovered"

_PDF_COLUMNS = ("pdf_present", "extract_error", "text")


def is_top_level(suffix: str) -> Column:
    """Return whether `file_path` ends with `suffix` (case-sensitive) and is not in a subfolder."""
    path = col("file_path")
    return path.endswith(suffix) & ~path.contains("/")


def decode_sidecar_files(files: DataFrame) -> DataFrame:
    """Parse the sidecars in `files`, adding `metadata_file`, `decoded`, `encoding` and the twelve report fields.

    If a file is not exactly one JSON object, `decoded` is false and `encoding` and the report fields are null.
    """
    content, text = col("content"), col("_json")
    decoded = col("decoded")
    parsed = (
        files.where(is_top_level(SIDECAR_SUFFIX))
        .withColumns(
            {"metadata_file": col("file_path"), "encoding": detect_encoding(content)}
        )
        .withColumn("_json", decode_text(content, col("encoding")))
        .withColumn("decoded", is_json(text, "{"))
        .withColumn("_sidecar", when(decoded, parse_json(text, schemas.SIDECAR)))
    )
    fields = {
        name: col(f"_sidecar.{key}") for name, key in schemas.SIDECAR_KEYS.items()
    }
    return parsed.withColumns(
        {"encoding": when(decoded, col("encoding")), **fields}
    ).drop("_json", "_sidecar")


def concat_pages(pages: Column | str) -> Column:
    """Concatenate an array of pages into normalized text, treating a null page or array as empty."""
    return normalize(array_join(pages, "\n", null_replacement=""))


def is_likely_scanned(native_text: Column | str) -> Column:
    """Return whether a PDF's text layer is short enough to indicate a scan."""
    return length(trim(native_text)) < MIN_NATIVE_CHARACTERS


def choose_pdf_text(pdfs: DataFrame) -> DataFrame:
    """Add `text`, `text_source` and `extract_error` to rows with the `schemas.PDF_PAGES` columns.

    Scanned PDFs use OCR text when available. Unreadable PDFs are kept with null text.
    """
    source_expr = (
        when(isnotnull("read_error"), "error")
        .when((col("_ocr") != "") & is_likely_scanned("_native"), "ocr")
        .otherwise("native")
    )
    text_source = col("text_source")
    text = when(text_source == "native", col("_native")).when(
        text_source == "ocr", col("_ocr")
    )
    return (
        pdfs.withColumns(
            {"_native": concat_pages("native_pages"), "_ocr": concat_pages("ocr_pages")}
        )
        .withColumn("text_source", source_expr)
        .withColumns({"text": text, "extract_error": col("read_error")})
        .drop("_native", "_ocr", *schemas.PDF_PAGES.names)
    )


def attach_pdfs(sidecars: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Left join sidecars to their PDFs, adding `pdf_file`, `pdf_present` and the other columns of `pdfs`."""
    available_pdfs = (
        pdfs.drop("modified_at")
        .withColumnRenamed("file_path", "pdf_file")
        .withColumn("pdf_present", lit(True))
    )
    return (
        sidecars.withColumn("pdf_file", pdf_file())
        .join(available_pdfs, "pdf_file", "left")
        .fillna({"pdf_present": False})
    )


def select_decoded_sidecars(sidecars: DataFrame) -> DataFrame:
    """Select report metadata from the decoded sidecars, using the modification time as `received_at`."""
    received_at = col("modified_at").alias("received_at")
    return filter_without_recompute(sidecars, col("decoded")).select(
        "metadata_file", *schemas.SIDECAR_KEYS, received_at
    )


def to_archive_rows(paired: DataFrame) -> DataFrame:
    """Convert valid sidecars joined with their PDF pages to the report archive schema."""
    texts = choose_pdf_text(paired).withColumn(
        "text", when(col("pdf_present"), col("text"))
    )
    return texts.select(*schemas.REPORTS.names)


def find_problem_files(sidecars: DataFrame, paired: DataFrame) -> DataFrame:
    """Return the files that need manual review, with the `schemas.SIDECAR_FILES` columns and a `problem` column.

    These are the `unread` or `undecodable` files in `sidecars` and the PDFs in `paired` that failed OCR.
    """
    problem = coalesce(concat(lit("unread: "), "open_error"), lit("undecodable")).alias(
        "problem"
    )
    ocr_failures = paired.dropna(subset="ocr_error").select(
        col("pdf_file").alias("file_path"),
        concat(lit("OCR failed: "), "ocr_error").alias("problem"),
    )
    invalid_sidecars = sidecars.where(~col("decoded")).select(
        *schemas.SIDECAR_FILES.names, problem
    )
    return invalid_sidecars.unionByName(ocr_failures, allowMissingColumns=True)


def find_unreadable_reports(archive: DataFrame) -> DataFrame:
    """Return archived reports with no usable text, replacing the three PDF columns with the reason in `fault`."""
    failure_reason = (
        when(~col("pdf_present"), "missing_pdf")
        .when(isnotnull("extract_error"), "pdf_extract_error")
        .when(is_likely_scanned(normalize("text")), "no_text")
    )
    return filter_without_recompute(
        archive.withColumn("fault", failure_reason), isnotnull("fault")
    ).drop(*_PDF_COLUMNS)


def evaluate_recovery(paired: DataFrame) -> DataFrame:
    """Add the three PDF columns and an `outcome` to `find_unreadable_reports` rows joined with landed PDF pages."""
    outcome = (
        when(~col("pdf_present"), "not_landed")
        .when(isnotnull("extract_error") | is_likely_scanned("text"), "still_unread")
        .otherwise(RECOVERED)
    )
    return choose_pdf_text(paired).withColumn("outcome", outcome)


def select_archive_upserts(incoming: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert into the archive, with `action` set to `inserted` or `replaced`."""
    archived = archive.select("metadata_file", col("received_at").alias("_archived_at"))
    is_newer = col("received_at") > col("_archived_at")
    action = when(isnull("_archived_at"), "inserted").when(is_newer, "replaced")
    joined = incoming.join(archived, "metadata_file", "left").withColumn(
        "action", action
    )
    return joined.dropna(subset="action").drop("_archived_at")


def compute_pairing_status(sidecars: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Return one row per file stem, showing whether it is `paired` or missing a file. Accepts tables or streams."""

    def select_arrival_times(
        files: DataFrame, suffix: str, timestamp_col: str
    ) -> DataFrame:
        stem = left("file_path", length("file_path") - len(suffix))
        return files.where(is_top_level(suffix)).select(
            stem.alias("stem"), col("modified_at").alias(timestamp_col)
        )

    arrivals = select_arrival_times(sidecars, SIDECAR_SUFFIX, "sidecar_at").unionByName(
        select_arrival_times(pdfs, PDF_SUFFIX, "pdf_at"), allowMissingColumns=True
    )
    state = (
        when(isnull("pdf_at"), "missing_pdf")
        .when(isnull("sidecar_at"), "orphan_pdf")
        .otherwise("paired")
    )
    latest_arrivals = arrivals.groupBy("stem").agg(
        F.max("sidecar_at").alias("sidecar_at"), F.max("pdf_at").alias("pdf_at")
    )
    return latest_arrivals.select(
        "stem", state.alias("pair_state"), "sidecar_at", "pdf_at"
    )


@dataclass(frozen=True)
class ExportFilters:
    """Filters applied to a cohort's files on export. By default, all files are exported.

    `date_basis` is `none`, `established` or `validation`, and `earliest` overrides its start date.
    `drop_paperwork` excludes administrative reports based on their labels.
    """

    date_basis: str = "none"
    earliest: DateBound | None = None
    drop_paperwork: bool = False

    def disposition(self, vocabulary: Vocabulary) -> Column:
        """Return the label filter's result for a report, or `kept` if the filter is disabled."""
        return label_disposition(vocabulary) if self.drop_paperwork else lit("kept")


def classify_for_export(
    sidecars: DataFrame,
    pdfs: DataFrame,
    patients: DataFrame,
    vocabulary: Vocabulary,
    filters: ExportFilters,
) -> DataFrame:
    """Assign an export status to each sidecar of `patients` and to each undecodable one, whose patient is unknown.

    The `verdict` column is `undecodable`, `too_old` or the label disposition. `patients` has one row per `ipp`.
    """
    decoded = col("decoded")
    status = (
        when(~decoded, "undecodable")
        .when(~passes_date_filter(filters.date_basis, filters.earliest), "too_old")
        .otherwise(filters.disposition(vocabulary))
    )
    patient_id = when(decoded, col("ipp")).alias("ipp")
    classified = checkpoint(
        identify_reports(sidecars).select(
            "metadata_file", patient_id, status.alias("verdict")
        )
    )
    cohort_sidecars = Salting.measure(classified).join(
        classified, patients.select("ipp"), "left_semi"
    )
    relevant_sidecars = cohort_sidecars.unionByName(
        classified.where(col("verdict") == "undecodable")
    )
    return attach_pdfs(relevant_sidecars, pdfs.select("file_path"))


def is_exported() -> Column:
    """Return whether a classified sidecar is included in the export."""
    return col("verdict").isin("kept", "pathology_override")


def audit_export(classified: DataFrame) -> DataFrame:
    """Count export outcomes per patient, plus a summary row with scope `total` that is always present."""
    status = col("verdict")
    has_pdf = col("pdf_present")
    conditions = {
        "copied_json": is_exported(),
        "copied_pdf": is_exported() & has_pdf,
        "missing_pdf": is_exported() & ~has_pdf,
        "decode_errors": status == "undecodable",
        "filtered_by_date": status == "too_old",
        "filtered_by_label": status == "rejected",
        "kept_by_override": status == "pathology_override",
    }
    counts = alias_columns(
        {name: count_if(condition) for name, condition in conditions.items()}
    )
    per_patient = (
        classified.dropna(subset="ipp")
        .groupBy(lit("patient").alias("scope"), "ipp")
        .agg(*counts)
    )
    return per_patient.unionByName(
        classified.agg(lit("total").alias("scope"), lit("ALL").alias("ipp"), *counts)
    )
