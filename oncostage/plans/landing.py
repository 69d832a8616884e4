"""Landing zone jobs: extract results, ingest into the archive, recover unreadable reports and export files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, length, when

from oncostage import schemas
from oncostage.errors import InputError
from oncostage.operators import landing as files
from oncostage.operators.cohorts import resolve_cohort_list
from oncostage.operators.landing import ExportFilters
from oncostage.operators.reports import identify_reports
from oncostage.plans.extraction import ExtractionOptions, stage_patients
from oncostage.session import checkpoint, create_empty_df
from oncostage.sources.landing import LandingZone
from oncostage.sources.published import VersionedOutput, Table
from oncostage.sources.results_csv import read_raw_results_csv, write_results_csv
from oncostage.vocabulary import Vocabulary

log = logging.getLogger(__name__)


def extract_to_csv(
    landing: LandingZone,
    vocabulary: Vocabulary,
    output_dir: str,
    cohort_records: DataFrame | None = None,
    options: ExtractionOptions | None = None,
) -> DataFrame:
    """Write one CSV row per patient with a report in `landing`, and return the raw CSV values read back.

    Patients missing from `cohort_records` are staged with the general rules. Invalid sidecars
    and OCR failures are recorded in the `<output_dir>/problems` table.
    """
    spark = landing.spark
    if not landing.has_sidecars():
        raise InputError(
            f"there is no sidecar (*{files.SIDECAR_SUFFIX}) in {landing.folder}"
        )
    records = (
        create_empty_df(spark, schemas.COHORT_RECORDS)
        if cohort_records is None
        else cohort_records
    )
    sidecars = _load_decoded_sidecars(landing)
    paired = landing.paired(files.select_decoded_sidecars(sidecars))
    Table(spark, f"{output_dir}/problems").replace(
        files.find_problem_files(sidecars, paired)
    )
    results = stage_patients(
        files.to_archive_rows(paired), resolve_cohort_list(records), vocabulary, options
    )
    write_results_csv(results, output_dir)
    return read_raw_results_csv(spark, output_dir)


def ingest(landing: LandingZone, archive: Table, quarantine: Table) -> DataFrame:
    """Upsert the reports in `landing` into the archive, and return the archive with each row's `action`.

    An existing report is updated only by a newer delivery with the same file name. This is determined from
    the sidecars, so already archived PDFs are never decoded again. Invalid sidecars and OCR failures
    are recorded in `quarantine`.
    """
    archived = (
        archive.read()
        if archive.exists()
        else create_empty_df(landing.spark, schemas.REPORTS)
    )
    sidecars = _load_decoded_sidecars(landing)
    upserts = checkpoint(
        files.select_archive_upserts(files.select_decoded_sidecars(sidecars), archived)
    )
    paired = landing.paired(upserts)
    quarantine.merge(files.find_problem_files(sidecars, paired), "file_path")
    if archive.merge(files.to_archive_rows(paired), "metadata_file", keys=upserts):
        archived = archive.read()
    return archived.join(
        upserts.select("metadata_file", "action"), "metadata_file", "left"
    ).fillna({"action": "kept"})


def recover_unreadable_reports(landing: LandingZone, archive: Table) -> DataFrame:
    """Backfill text from PDFs in `landing` for archived reports whose PDF was missing, unreadable or had no text.

    No new sidecar is needed. Returns each such report from the updated archive, with its `fault`, its `outcome`
    (`recovered`, `still_unread` or `not_landed`) and any `ocr_error`.
    """
    landing.require_decoder()
    archived = archive.read()
    attempts = checkpoint(
        files.evaluate_recovery(landing.paired(files.find_unreadable_reports(archived)))
    )
    recovered = attempts.where(col("outcome") == files.RECOVERED).select(
        *archived.columns
    )
    archive.merge(recovered, "metadata_file", keys=recovered)
    return archive.read().join(
        attempts.select("metadata_file", "fault", "outcome", "ocr_error"),
        "metadata_file",
    )


def _load_decoded_sidecars(landing: LandingZone) -> DataFrame:
    """Decode and checkpoint the sidecars in one pass, retaining raw bytes only where decoding failed."""
    landing.require_decoder()
    return checkpoint(
        landing.sidecars().withColumn("content", when(~col("decoded"), col("content")))
    )


@dataclass(frozen=True)
class ExportResult:
    """An export's `manifest` (one row per sidecar, read from the output), its `audit`, and whether any sidecar `matched`."""

    manifest: DataFrame
    audit: DataFrame
    matched: bool


def export_files(
    landing: LandingZone,
    patients: DataFrame,
    vocabulary: Vocabulary,
    target: str,
    filters: ExportFilters = ExportFilters(),
    *,
    replace: bool = False,
) -> ExportResult:
    """Copy the sidecars that belong to `patients` and match `filters`, along with their PDFs, to `target`.

    `patients` must have one row per `ipp`. An existing export at `target` is superseded only if `replace` is set.
    """
    output = VersionedOutput(landing.spark, target)
    if output.current() and not replace:
        raise InputError(
            f"{target} already holds an export; ask to replace it or choose another target"
        )
    classified = checkpoint(
        files.classify_for_export(
            landing.sidecars(), landing.pdf_files, patients, vocabulary, filters
        )
    )
    to_export = classified.where(files.is_exported())
    has_matches = not to_export.isEmpty()
    if not has_matches:
        log.warning(
            "no sidecar in %s matched the cohort and the filters", landing.folder
        )
    with output.new_version() as version_dir:
        file_paths = to_export.select(
            explode(array("metadata_file", "pdf_file")).alias("file_path")
        )
        exported = landing.copy_files(file_paths, version_dir)
    return ExportResult(
        _manifest(exported, vocabulary, filters),
        files.audit_export(classified),
        has_matches,
    )


def _manifest(
    exported: LandingZone, vocabulary: Vocabulary, filters: ExportFilters
) -> DataFrame:
    paired = files.attach_pdfs(
        identify_reports(exported.sidecars()), exported.pdf_files.select("file_path")
    )
    return paired.select(
        "metadata_file",
        "ipp",
        "pdf_file",
        length("content").cast("long").alias("sidecar_bytes"),
        col("pdf_present").alias("pdf_copied"),
        (filters.disposition(vocabulary) == "pathology_override").alias("by_override"),
    )
