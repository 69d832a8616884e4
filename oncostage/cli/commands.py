"""Subcommand handlers. Each passes its options to one library job, and its docstring is used as the CLI help text."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.functions import col

from oncostage import schemas
from oncostage.cli.options import Invocation
from oncostage.errors import TargetError
from oncostage.learning import lobular_patients, report_kinds
from oncostage.learning.models import load_model
from oncostage.operators.cohorts import (
    CohortDefinition,
    define_invasive_breast_cohort,
    select_cohort,
)
from oncostage.operators.landing import ExportFilters
from oncostage.operators.reports import identify_reports
from oncostage.plans import cohorts, extraction, landing, lobular_counts, patient_table
from oncostage.queries.catalogue import QUERIES
from oncostage.sources.published import Table
from oncostage.sources.tables import open_target
from oncostage.streaming import jobs as streams

EXIT_NO_MATCHES = 3

CommandHandler = Callable[[Invocation], int | None]


class Command(NamedTuple):
    """A subcommand's handler and option names. The handler may return an exit status."""

    run: CommandHandler
    required: list[str]
    optional: list[str]


COMMANDS: dict[str, Command] = {}


def _register_command(
    required: str, optional: str = ""
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, required.split(), optional.split()
        )
        return handler

    return register


def _build_cohort_definition(call: Invocation) -> CohortDefinition:
    return CohortDefinition(
        tuple(call.options.codes), call.options.start, call.options.end
    )


def _build_patient_refresh(call: Invocation) -> patient_table.PatientRefresh:
    inputs = call.diagnoses(), call.reports(), call.vocabulary()
    return patient_table.PatientRefresh(
        *inputs, call.breast_cohort(), call.extraction()
    )


@_register_command(
    "diagnoses reports terms target results", "start as-of run-time list-sources"
)
def refresh_counts(call: Invocation) -> None:
    """Publish the yearly lobular counts, and the patient results behind them, from the raw reports."""
    inputs = call.diagnoses(), call.reports(), call.vocabulary()
    lobular_counts.refresh_counts(
        *inputs,
        call.target(),
        call.options.results,
        call.count_period(),
        call.extraction(),
    )


@_register_command("results diagnoses target", "start as-of")
def load_counts(call: Invocation) -> None:
    """Publish the yearly lobular counts from a results CSV."""
    lobular_counts.load_counts(
        call.options.results, call.diagnoses(), call.target(), call.count_period()
    )


@_register_command("patients diagnoses target", "start as-of")
def recount(call: Invocation) -> None:
    """Publish the yearly lobular counts from the patient table."""
    lobular_counts.recount(
        call.stored_patients(), call.diagnoses(), call.target(), call.count_period()
    )


@_register_command(
    "diagnoses reports terms target",
    "results seed create incremental start end strategy run-time list-sources",
)
def refresh_patients(call: Invocation) -> None:
    """Upsert each breast patient's baseline stage and biomarkers into the patient table."""
    refresh = _build_patient_refresh(call)
    run_refresh = refresh.run_incremental if call.options.incremental else refresh.run
    run_refresh(call.target(), call.options.results)


@_register_command("diagnoses reports terms patients target", "start end strategy")
def preview_refresh(call: Invocation) -> None:
    """Publish the list of stored stages and biomarkers that refresh-patients would change."""
    call.target().replace(_build_patient_refresh(call).preview(call.stored_patients()))


@_register_command("diagnoses reports terms target", "start end strategy")
def review_worklist(call: Invocation) -> None:
    """Publish the stages and biomarkers that a patient's own reports contradict, each with a report to open."""
    call.target().replace(_build_patient_refresh(call).worklist())


@_register_command("results diagnoses target counts", "seed create as-of run-time")
def publish_results(call: Invocation) -> None:
    """Upsert a results CSV into the patient table, then rebuild the yearly counts from that table."""
    targets = call.target(), open_target(call.spark, call.options.counts)
    patient_table.publish_results(
        call.options.results,
        call.diagnoses(),
        *targets,
        **call.given("as_of", "run_time"),
    )


@_register_command("results diagnoses target", "seed create start end run-time")
def load_patients(call: Invocation) -> None:
    """Upsert the rows of a results CSV into the patient table."""
    inputs = call.options.results, call.diagnoses()
    patient_table.load_patients(
        *inputs, call.target(), call.breast_cohort(), call.options.run_time
    )


@_register_command(
    "landing terms target",
    "manifest cohort strategy require-lobular run-time list-sources",
)
def extract(call: Invocation) -> None:
    """Turn a folder of sidecars and PDFs into the CSV of patient results."""
    target = call.options.target
    landing.extract_to_csv(
        call.landing(),
        call.vocabulary(),
        target,
        call.cohort_records(),
        call.extraction(),
    )


@_register_command("landing target quarantine", "manifest seed")
def ingest(call: Invocation) -> None:
    """Merge newly landed and re-delivered files into the report archive."""
    landing.ingest(
        call.landing(), call.target(), Table(call.spark, call.options.quarantine)
    )


@_register_command("landing target", "manifest seed")
def recover_reports(call: Invocation) -> None:
    """Repair archived reports without a usable text from the PDFs now landed, and print how many were."""
    outcome_counts = (
        landing.recover_unreadable_reports(call.landing(), call.target())
        .groupBy("outcome")
        .count()
    )
    for outcome, count in sorted(outcome_counts.collect()):
        print(f"{outcome}: {count}")


@_register_command(
    "landing terms target",
    "manifest cohort ipp date-basis earliest drop-paperwork replace",
)
def export_files(call: Invocation) -> int | None:
    """Copy some patients' sidecars and PDFs to a working folder, and print what was kept and why not."""
    filters = ExportFilters(**call.given("date_basis", "earliest", "drop_paperwork"))
    inputs = call.landing(), call.cohort_list(), call.vocabulary()
    export = landing.export_files(
        *inputs, call.options.target, filters, replace=call.options.replace
    )
    totals = export.audit.where(col("scope") == "total").drop("scope", "ipp").first()
    for name, count in totals.asDict().items():
        print(f"{name}: {count}")
    return None if export.matched else EXIT_NO_MATCHES


@_register_command("diagnoses codes start target", "end")
def export_cohort(call: Invocation) -> None:
    """Publish each patient's first diagnosis with one of the codes, as JSON."""
    cohorts.export_cohort(
        call.diagnoses(), _build_cohort_definition(call), call.options.target
    )


@_register_command("diagnoses reports codes start target", "end")
def gather_reports(call: Invocation) -> None:
    """Publish all reports of a cohort's patients as a working set."""
    cohorts.build_working_set(
        call.diagnoses(), call.reports(), _build_cohort_definition(call), call.target()
    )


@_register_command("reports terms target", "cohort")
def stage_reports(call: Invocation) -> None:
    """Publish every report's explained stage, its biomarkers and all its TNM expressions."""
    inputs = call.reports(), call.cohort_list(), call.vocabulary()
    call.target().replace(
        extraction.stage_reports(*inputs, biomarkers=True, details=True).rows
    )


@_register_command("reports terms model test-from target")
def learn_kinds(call: Invocation) -> None:
    """Learn report kinds from text; publish the model and its predictions."""
    options = call.options
    call.target().replace(
        report_kinds.train_kind_classifier(
            call.reports(), call.vocabulary(), options.model, options.test_from
        )
    )


@_register_command("reports model target")
def predict_kinds(call: Invocation) -> None:
    """Publish the kind that a saved model suggests for each readable report."""
    predictions = report_kinds.predict_kinds(
        call.reports(), load_model(call.spark, call.options.model)
    )
    call.target().replace(predictions.select("metadata_file", "predicted_kind"))


@_register_command("diagnoses reports model test-from target", "start")
def learn_lobular(call: Invocation) -> None:
    """Learn which patients' reports suggest lobular cancer; publish the model and its scores."""
    cohort = select_cohort(
        call.diagnoses(), define_invasive_breast_cohort(**call.given("start"))
    )
    options = call.options
    call.target().replace(
        lobular_patients.train_lobular_classifier(
            cohort, call.reports(), options.model, options.test_from
        )
    )


@_register_command("reports model target")
def score_lobular(call: Invocation) -> None:
    """Publish the lobular score that a saved model gives each patient."""
    patient_words = lobular_patients.extract_patient_words(
        identify_reports(call.reports())
    )
    call.target().replace(
        lobular_patients.score_patients(
            patient_words, load_model(call.spark, call.options.model)
        )
    )


@_register_command("reports terms target progress", "cohort every files-per-batch")
def stream_stages(call: Invocation) -> None:
    """Stage reports as they arrive and append them to a Parquet folder."""
    inputs = (
        call.stream(call.options.reports, schemas.REPORTS),
        call.cohort_list(),
        call.vocabulary(),
    )
    streams.append_staged_reports(
        *inputs, call.options.target, call.stream_run()
    ).awaitTermination()


@_register_command("diagnoses codes start target progress", "end every files-per-batch")
def stream_cohort(call: Invocation) -> None:
    """Keep a cohort current as registry rows arrive."""
    diagnoses = call.stream(call.options.diagnoses, schemas.DIAGNOSES)
    streams.maintain_cohort(
        diagnoses, _build_cohort_definition(call), call.target(), call.stream_run()
    ).awaitTermination()


@_register_command("sidecars pdfs target progress", "every files-per-batch")
def stream_pairs(call: Invocation) -> None:
    """Keep track of which landed files still wait for their sibling."""
    sidecars = call.stream(call.options.sidecars, schemas.SIDECAR_FILES)
    pdfs = call.stream(call.options.pdfs, schemas.PDF_FILES)
    streams.maintain_file_pairs(
        sidecars, pdfs, call.target(), call.stream_run()
    ).awaitTermination()


@_register_command(
    "results diagnoses target progress",
    "seed create start end run-time every files-per-batch",
)
def stream_patients(call: Invocation) -> None:
    """Upsert result rows into the patient table as they arrive."""
    inputs = call.stream(call.options.results, schemas.RESULT_ROWS), call.diagnoses()
    settings = call.stream_run(), call.breast_cohort(), call.options.run_time
    streams.maintain_patient_table(*inputs, call.target(), *settings).awaitTermination()


@_register_command(
    "reports diagnoses terms target progress", "start as-of every files-per-batch"
)
def stream_counts(call: Invocation) -> None:
    """Keep the yearly lobular counts current as reports arrive."""
    inputs = (
        call.stream(call.options.reports, schemas.REPORTS),
        call.diagnoses(),
        call.vocabulary(),
    )
    streams.maintain_lobular_counts(
        *inputs, call.target(), call.stream_run(), call.count_period()
    ).awaitTermination()


@_register_command("reports target progress", "every files-per-batch")
def stream_intake(call: Invocation) -> None:
    """Keep the daily intake counts current as reports arrive."""
    reports = call.stream(call.options.reports, schemas.REPORTS)
    streams.maintain_intake_counts(
        reports, call.target(), call.stream_run()
    ).awaitTermination()


@_register_command("name data target")
def query(call: Invocation) -> None:
    """Publish the result of a ready-made query over a data folder."""
    call.target().replace(QUERIES[call.options.name](call.spark, call.options.data))


@_register_command("target")
def list_unused(call: Invocation) -> None:
    """Print the version folders of an output that it no longer needs. Removing them is left to you."""
    print(*call.target().unused_versions(), sep="\n")


@_register_command("target")
def locate(call: Invocation) -> int | None:
    """Print the folders and files that make up the current version of a published output."""
    table = call.target()
    if table.pending_changes():
        raise TargetError(
            f"{table} has changes from a stream that its files alone don't show; compact it first"
        )
    locations = table.locations()
    print(*locations, sep="\n")
    return None if locations else EXIT_NO_MATCHES


@_register_command("target")
def compact(call: Invocation) -> None:
    """Rewrite a published table as one self-contained version."""
    call.target().compact()
