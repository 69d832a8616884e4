"""CLI option definitions and helpers that build library objects from the parsed values."""

from __future__ import annotations

import argparse
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from oncostage import schemas
from oncostage.operators.baselines import STRATEGIES
from oncostage.operators.cohorts import (
    CohortDefinition,
    define_all_breast_cohort,
    resolve_cohort_list,
)
from oncostage.operators.reports import DATE_BASES
from oncostage.plans.extraction import ExtractionOptions
from oncostage.plans.lobular_counts import CountPeriod
from oncostage.queries.catalogue import QUERIES
from oncostage.sources import tables
from oncostage.sources.cohort_json import read_cohort_records
from oncostage.sources.landing import LandingZone, open_landing
from oncostage.sources.published import Table
from oncostage.streaming.runs import StreamConfig, read_stream
from oncostage.vocabulary import Vocabulary

_BOOLEAN_FLAG = {"action": "store_true"}

OPTIONS = {
    "diagnoses": {"help": "the diagnosis registry: a Parquet path or table:<name>"},
    "reports": {"help": "the report archive: a Parquet path or table:<name>"},
    "terms": {"help": "the clinical vocabulary: a Parquet path or table:<name>"},
    "patients": {"help": "the patient table to read: a Parquet path or table:<name>"},
    "landing": {
        "help": "a folder of sidecars and PDFs, or one with sidecar_files.parquet and pdf_files.parquet"
    },
    "manifest": {
        "help": "file_path and modified_at of the landed files, to use in place of listing the folder"
    },
    "cohort": {
        "help": "a cohort list: JSON, an exported cohort, a .parquet path or table:<name>"
    },
    "ipp": {"nargs": "+", "help": "patient ids, in place of --cohort"},
    "results": {
        "help": "the per-patient results: CSV, or for a stream a folder of Parquet result rows"
    },
    "sidecars": {"help": "the folder in which Parquet rows of sidecar files arrive"},
    "pdfs": {"help": "the folder in which Parquet rows of PDF files arrive"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "a folder that holds each input table as <name>.parquet"},
    "model": {"help": "where the model is published"},
    "target": {
        "help": "where the output is published: a folder, or for a table also table:<name>"
    },
    "counts": {
        "help": "where the yearly counts are published: a folder or table:<name>"
    },
    "quarantine": {
        "help": "where unusable sidecars and scans that OCR failed on are listed"
    },
    "seed": {
        "help": "Parquet files that the target starts from while it has no version; they are never changed"
    },
    "create": {
        **_BOOLEAN_FLAG,
        "help": "start from an empty patient table if the target doesn't exist",
    },
    "replace": {**_BOOLEAN_FLAG, "help": "supersede an earlier export"},
    "incremental": {
        **_BOOLEAN_FLAG,
        "help": "recompute only new patients and those whose inputs changed",
    },
    "codes": {"nargs": "+", "help": "ICD-10 code prefixes, such as C50 D05"},
    "start": {"help": "the first day of diagnosis: a date, a year or 'today'"},
    "end": {"help": "the last day of diagnosis: a date, a year or 'today'"},
    "as-of": {"help": "the counts run to this day's year (default: today)"},
    "test-from": {"help": "the first day that is held out from training"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "the value of last_update (default: now, in UTC)",
    },
    "strategy": {
        "choices": list(STRATEGIES),
        "help": "which report stages a patient (default: baseline)",
    },
    "require-lobular": {
        **_BOOLEAN_FLAG,
        "help": "keep only patients with a lobular pathology report",
    },
    "list-sources": {
        "action": argparse.BooleanOptionalAction,
        "help": "fill breast_anapath_sources (default: yes)",
    },
    "date-basis": {
        "choices": list(DATE_BASES),
        "help": "the date that --earliest applies to (default: none)",
    },
    "earliest": {
        "help": "the first day to export (default: 2019 for established, 2020 for validation)"
    },
    "drop-paperwork": {**_BOOLEAN_FLAG, "help": "leave out administrative reports"},
    "progress": {"help": "the shared folder in which the stream keeps its progress"},
    "every": {
        "help": "run a batch this often, such as '5 minutes' (default: take what has arrived and stop)"
    },
    "files-per-batch": {"type": int, "help": "the most files that one batch takes"},
}


@dataclass(frozen=True)
class Invocation:
    """The SparkSession and parsed options for a command invocation."""

    spark: SparkSession
    options: argparse.Namespace

    def given(self, *names: str) -> dict[str, object]:
        """Return the options in `names` that are set, so library defaults apply to the rest."""
        return {
            name: value
            for name in names
            if (value := getattr(self.options, name, None)) is not None
        }

    def diagnoses(self) -> DataFrame:
        """Read the diagnosis registry from --diagnoses."""
        return tables.read_diagnoses(self.spark, self.options.diagnoses)

    def reports(self) -> DataFrame:
        """Read the report archive from --reports."""
        return tables.read_reports(self.spark, self.options.reports)

    def vocabulary(self) -> Vocabulary:
        """Read the vocabulary from --terms."""
        return tables.read_vocabulary(self.spark, self.options.terms)

    def stored_patients(self) -> DataFrame:
        """Read the patient table from --patients."""
        return tables.read_table(
            self.spark, self.options.patients, schemas.PATIENT_TABLE
        )

    def landing(self) -> LandingZone:
        """Open the landing zone at --landing, using --manifest as the file listing if set."""
        manifest = self.options.manifest and tables.read_table(
            self.spark, self.options.manifest, schemas.FILE_LISTING
        )
        return open_landing(self.spark, self.options.landing, manifest=manifest)

    def cohort_records(self) -> DataFrame:
        """Read cohort records from --cohort, falling back to one record per --ipp id. Empty if neither is set."""
        source = self.options.cohort
        if source is None:
            patient_ids = lit(self.given("ipp").get("ipp", [])).cast(
                schemas.STRING_ARRAY
            )
            return (
                self.spark.range(1)
                .select(explode(patient_ids).alias("ipp"))
                .to(schemas.COHORT_RECORDS)
            )
        if source.startswith(tables.CATALOG_PREFIX) or source.endswith(".parquet"):
            return tables.read_table(self.spark, source, schemas.COHORT_RECORDS)
        return read_cohort_records(self.spark, source)

    def cohort_list(self) -> DataFrame:
        """Resolve `cohort_records` to one row per patient."""
        return resolve_cohort_list(self.cohort_records())

    def target(self) -> Table:
        """Open the table at --target. With --create, create an empty patient table if it doesn't exist."""
        table = tables.open_target(
            self.spark, self.options.target, **self.given("seed")
        )
        if getattr(self.options, "create", False):
            table.create_if_absent(schemas.PATIENT_TABLE)
        return table

    def count_period(self) -> CountPeriod:
        """Return the period covered by the yearly counts."""
        return CountPeriod(**self.given("start", "as_of"))

    def breast_cohort(self) -> CohortDefinition:
        """Return the cohort definition for the patient table."""
        return define_all_breast_cohort(**self.given("start", "end"))

    def extraction(self) -> ExtractionOptions:
        """Return the extraction options used to stage patients."""
        return ExtractionOptions(
            **self.given("strategy", "require_lobular", "list_sources", "run_time")
        )

    def stream(self, path: str, schema: StructType) -> DataFrame:
        """Read the directory at `path` as a streaming DataFrame."""
        return read_stream(self.spark, path, schema, **self.given("files_per_batch"))

    def stream_run(self) -> StreamConfig:
        """Return the stream's checkpoint location and trigger interval."""
        return StreamConfig(self.options.progress, self.options.every)
