"""Jobs that publish yearly lobular case counts from reports, a results CSV or the patient table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from oncostage import schemas
from oncostage.functions.dates import DateBound, resolve_start_date, resolve_end_date
from oncostage.functions.stages import UNKNOWN, count_label
from oncostage.functions.text import trim, trim_to_null
from oncostage.operators.cohorts import (
    to_cohort_list,
    define_invasive_breast_cohort,
    select_cohort,
)
from oncostage.operators.counts import (
    count_cases,
    select_lobular_cases,
    build_zero_counts,
)
from oncostage.operators.results import is_patient_row
from oncostage.plans.extraction import ExtractionOptions, extract_results
from oncostage.session import checkpoint
from oncostage.sources.published import Table
from oncostage.sources.results_csv import read_results_csv, write_results_csv
from oncostage.vocabulary import Vocabulary

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountPeriod:
    """Reporting period for yearly counts of first invasive diagnoses, from `start` through the year of `as_of`."""

    start: DateBound = 2015
    as_of: DateBound = "today"

    @property
    def years(self) -> range:
        """The years covered by the counts table."""
        return range(
            resolve_start_date(self.start).year, resolve_end_date(self.as_of).year + 1
        )

    def cohort(self, diagnoses: DataFrame) -> DataFrame:
        """Return the patients eligible for counting, with their diagnosis."""
        return select_cohort(
            diagnoses, define_invasive_breast_cohort(self.start)
        ).select(*schemas.PATIENT_DIAGNOSIS.names)


def publish_counts(cases: DataFrame, target: Table, period: CountPeriod) -> DataFrame:
    """Overwrite `target`, including its schema, with the counts of `cases`, and return the written table."""
    target.replace(
        count_cases(cases, period.years)
        .coalesce(1)
        .sortWithinPartitions("annee", "stage")
    )
    return target.read()


def _skip_publish(target: Table, period: CountPeriod, reason: str) -> DataFrame:
    log.warning("%s is left as it is: %s", target, reason)
    return build_zero_counts(target.spark, period.years)


def refresh_counts(
    diagnoses: DataFrame,
    reports: DataFrame,
    vocabulary: Vocabulary,
    target: Table,
    results_csv: str,
    period: CountPeriod = CountPeriod(),
    options: ExtractionOptions | None = None,
) -> DataFrame:
    """Stage the cohort patients with lobular evidence, write their results as CSV and publish the counts.

    If there are no reports, leave `target` unchanged and return zero counts.
    """
    if reports.isEmpty():
        return _skip_publish(target, period, "there are no reports")
    cohort = checkpoint(period.cohort(diagnoses))
    lobular_options = replace(options or ExtractionOptions(), require_lobular=True)
    results = extract_results(
        reports, to_cohort_list(cohort), vocabulary, lobular_options, members_only=True
    )
    write_results_csv(results.complete(), results_csv)
    return publish_counts(
        select_lobular_cases(results.rows, count_label("stage"), cohort), target, period
    )


def load_counts(
    results_csv: str,
    diagnoses: DataFrame,
    target: Table,
    period: CountPeriod = CountPeriod(),
) -> DataFrame:
    """Publish lobular counts from a results CSV. A patient with multiple rows is counted under each of their stages.

    If no row has a patient ID, leave `target` unchanged and return zero counts.
    """
    results = read_results_csv(target.spark, results_csv)
    if results.where(is_patient_row()).isEmpty():
        return _skip_publish(target, period, f"no row of {results_csv} names a patient")
    cases = select_lobular_cases(
        results.withColumn("ipp", trim("ipp")),
        count_label("stage"),
        period.cohort(diagnoses),
    )
    return publish_counts(cases, target, period)


def select_stored_cases(
    patients: DataFrame, diagnoses: DataFrame, period: CountPeriod
) -> DataFrame:
    """Select lobular cases from the patient table. Stages are used as stored, so non-standard ones count only in ALL."""
    return select_lobular_cases(
        patients,
        coalesce(trim_to_null("stage"), lit(UNKNOWN)),
        period.cohort(diagnoses),
    )


def recount(
    patients: DataFrame,
    diagnoses: DataFrame,
    target: Table,
    period: CountPeriod = CountPeriod(),
) -> DataFrame:
    """Rebuild the counts from the patient table without reading any reports."""
    return publish_counts(
        select_stored_cases(patients, diagnoses, period), target, period
    )
