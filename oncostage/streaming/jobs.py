"""Streaming jobs that keep target tables up to date.

No watermarks are set, because registry entries and reports can arrive years late and must still count. State
therefore grows with the number of patients or files, and `build_session` configures RocksDB to store it.
Each micro-batch writes only changed rows, either exactly once or as an upsert, so replays are idempotent.
Static inputs, such as the cohort that reports are joined to, are read once when the stream starts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from oncostage import schemas
from oncostage.functions.stages import count_label
from oncostage.operators import results
from oncostage.operators.cohorts import (
    CohortDefinition,
    define_all_breast_cohort,
    to_cohort_list,
    select_cohort,
)
from oncostage.operators.counts import select_lobular_cases
from oncostage.operators.landing import compute_pairing_status
from oncostage.operators.reports import identify_reports
from oncostage.operators.skew import Salting, prefilter
from oncostage.operators.summaries import summarize_daily_intake
from oncostage.plans.extraction import (
    ExtractionOptions,
    StagedReports,
    find_lobular_patients,
    stage_reports,
    summarize_patients,
    utc_now,
)
from oncostage.plans.lobular_counts import CountPeriod, publish_counts
from oncostage.session import checkpoint
from oncostage.sources.patient_table import read_validated
from oncostage.sources.published import Table
from oncostage.streaming.runs import StreamConfig
from oncostage.vocabulary import Vocabulary


def append_staged_reports(
    reports: DataFrame,
    cohort_list: DataFrame,
    vocabulary: Vocabulary,
    target: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Stage each incoming report and append it exactly once to the Parquet directory `target`."""
    staged_df = stage_reports(reports, checkpoint(cohort_list), vocabulary).rows
    return config.writer(staged_df, "append").format("parquet").start(target)


def maintain_cohort(
    diagnoses: DataFrame,
    definition: CohortDefinition,
    target: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert each patient's first diagnosis into `target`. A late-arriving entry with an earlier date replaces it."""
    return config.merge_into(select_cohort(diagnoses, definition), target, "ipp")


def maintain_file_pairs(
    sidecars: DataFrame, pdfs: DataFrame, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain one row per file stem in `target`, updated when the matching sidecar or PDF arrives."""
    return config.merge_into(compute_pairing_status(sidecars, pdfs), target, "stem")


def maintain_intake_counts(
    reports: DataFrame, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Overwrite `target` with the intake counts, one row per day, on each micro-batch."""
    return config.each_batch(
        summarize_daily_intake(identify_reports(reports)), "complete", target.replace
    )


def maintain_patient_table(
    result_rows: DataFrame,
    diagnoses: DataFrame,
    target: Table,
    config: StreamConfig,
    definition: CohortDefinition = define_all_breast_cohort(),
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Upsert result rows into `target`, keeping the highest `line_no` per patient regardless of arrival order.

    Rows are timestamped with `run_time`, which defaults to the micro-batch's processing time.
    """
    read_validated(target)
    cohort = checkpoint(select_cohort(diagnoses, definition))

    def upsert_batch(batch_df: DataFrame) -> None:
        target.append_changes(
            results.to_patient_rows(
                checkpoint(batch_df), cohort, run_time or utc_now()
            ),
            "ipp",
        )

    return config.each_batch(
        results.deduplicate_by_last_line(results.conform_result_rows(result_rows)),
        "update",
        upsert_batch,
    )


def maintain_lobular_counts(
    reports: DataFrame,
    diagnoses: DataFrame,
    vocabulary: Vocabulary,
    target: Table,
    config: StreamConfig,
    period: CountPeriod = CountPeriod(),
) -> StreamingQuery:
    """Overwrite `target` with the cumulative lobular counts after each micro-batch.

    Only patients with a lobular pathology report are eligible, so reports are buffered, unstaged, in a table
    in the stream's progress folder until their patient has one. The patient is then tracked in two narrow
    state tables, for staged reports and outcomes. No report is staged twice, and each micro-batch
    recomputes only the patients it contains. A file name must not be reused for a different patient.
    """
    cohort = checkpoint(period.cohort(diagnoses))
    cohort_reports = prefilter(identify_reports(reports), cohort).select(
        *schemas.REPORTS.names, "ipp"
    )
    buffer_table = Table(target.spark, f"{config.progress_folder}/arrived_reports")
    staged_table = Table(target.spark, f"{config.progress_folder}/staged_reports")
    outcomes_table = Table(target.spark, f"{config.progress_folder}/outcomes")

    def select_eligible_patients(batch_df: DataFrame) -> DataFrame:
        """Return cohort patients who are already tracked (`followed`) or have a lobular report in `batch_df`."""
        # Outcomes are written after staged reports, so a replayed batch never skips a patient's buffered reports.
        tracked_df = (
            outcomes_table.read() if outcomes_table.exists() else cohort.limit(0)
        ).select("ipp", lit(True).alias("followed"))
        lobular_df = find_lobular_patients(batch_df, vocabulary).withColumn(
            "followed", lit(False)
        )
        return cohort.join(
            tracked_df.union(lobular_df)
            .groupBy("ipp")
            .agg(bool_or("followed").alias("followed")),
            "ipp",
        )

    def stage_pending_reports(batch_df: DataFrame, patients: DataFrame) -> DataFrame:
        buffered_df = buffer_table.read(
            only=lambda df: prefilter(df, patients.where("NOT followed"))
        )
        pending_df = checkpoint(
            prefilter(batch_df, patients.where("followed")).unionByName(buffered_df)
        )
        return stage_reports(
            pending_df,
            to_cohort_list(patients),
            vocabulary,
            members_only=True,
            biomarkers=True,
        ).rows

    def update_counts(source_df: DataFrame) -> None:
        # Use the persisted copy: each action on `source_df` would rescan its files, including non-cohort reports.
        batch_df = buffer_table.append_changes(source_df, "metadata_file")
        patients = checkpoint(select_eligible_patients(batch_df))
        staged_df = staged_table.append_changes(
            stage_pending_reports(batch_df, patients), "metadata_file"
        )
        history_df = checkpoint(
            staged_table.read(only=lambda df: prefilter(df, staged_df))
        )
        summaries_df = summarize_patients(
            StagedReports(history_df, Salting.measure(history_df)), ExtractionOptions()
        )
        outcomes_table.append_changes(
            summaries_df.select("ipp", "passed_gate", "histology_type", "stage"), "ipp"
        )
        eligible_df = outcomes_table.read().where("passed_gate")
        publish_counts(
            select_lobular_cases(eligible_df, count_label("stage"), patients),
            target,
            period,
        )

    return config.each_batch(cohort_reports, "append", update_counts)
