"""Jobs that update the patient table, by full or incremental refresh from reports or by loading a CSV."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from oncostage import schemas
from oncostage.functions.dates import DateBound
from oncostage.operators import results
from oncostage.operators.cohorts import (
    CohortDefinition,
    define_all_breast_cohort,
    to_cohort_list,
    select_cohort,
)
from oncostage.operators.reports import identify_reports
from oncostage.operators.review import list_discrepancies
from oncostage.plans.extraction import (
    ExtractionOptions,
    PatientResults,
    extract_results,
    utc_now,
)
from oncostage.plans.lobular_counts import CountPeriod, recount
from oncostage.session import checkpoint
from oncostage.sources.patient_table import read_validated, upsert_patients
from oncostage.sources.published import Table
from oncostage.sources.results_csv import read_results_csv, write_results_csv
from oncostage.vocabulary import Vocabulary

REVIEWED_FIELDS = ("stage", "histology_type", "er_status", "pr_status", "her2_status")


@dataclass(frozen=True)
class PatientRefresh:
    """Job that recomputes the rows of cohort patients with reports and upserts them into a table.

    The target schema is validated first, so a missing or mistyped required column fails fast.
    """

    diagnoses: DataFrame
    reports: DataFrame
    vocabulary: Vocabulary
    definition: CohortDefinition = define_all_breast_cohort()
    options: ExtractionOptions = field(default_factory=ExtractionOptions)

    def run(self, target: Table, results_csv: str | None = None) -> DataFrame:
        """Run a full refresh, optionally write the results as CSV, and return the updated table."""
        read_validated(target)
        self._refresh(checkpoint(self._cohort()), target, results_csv)
        return target.read()

    def run_incremental(
        self, target: Table, results_csv: str | None = None
    ) -> DataFrame:
        """Refresh only new patients and those with a changed diagnosis or a newer report.

        Returns their rows from the updated table, each with its `due_reason`.
        """
        to_refresh = checkpoint(
            results.find_patients_to_refresh(
                self._cohort(), identify_reports(self.reports), read_validated(target)
            )
        )
        self._refresh(to_refresh, target, results_csv, keep_files=True)
        return to_refresh.select("ipp", "due_reason").join(target.read(), "ipp")

    def preview(self, existing: DataFrame) -> DataFrame:
        """Return the changes `run` would make to the `REVIEWED_FIELDS` of `existing`, without publishing them."""
        extracted = self._extract(checkpoint(self._cohort())).rows
        return results.list_changes(
            results.conform_extracted(extracted), existing, REVIEWED_FIELDS
        )

    def worklist(self) -> DataFrame:
        """Return the `REVIEWED_FIELDS` values `run` would write that conflict with a report near the diagnosis date."""
        extracted = self._extract(checkpoint(self._cohort()))
        return list_discrepancies(
            extracted.histories.rows,
            extracted.rows,
            REVIEWED_FIELDS,
            extracted.histories.salting,
        )

    def _cohort(self) -> DataFrame:
        return select_cohort(self.diagnoses, self.definition).select(
            *schemas.PATIENT_DIAGNOSIS.names
        )

    def _extract(self, cohort: DataFrame) -> PatientResults:
        return extract_results(
            self.reports,
            to_cohort_list(cohort),
            self.vocabulary,
            self.options,
            members_only=True,
        )

    def _refresh(
        self,
        cohort: DataFrame,
        target: Table,
        results_csv: str | None,
        *,
        keep_files: bool = False,
    ) -> None:
        extracted = self._extract(cohort)
        full_results = extracted.complete()
        if results_csv:
            write_results_csv(full_results, results_csv)
        updates = results.to_patient_rows(
            results.conform_extracted(full_results), cohort, self.options.run_time
        )
        upsert_patients(target, updates, keep_files=keep_files, keys=extracted.rows)


def load_patients(
    results_csv: str,
    diagnoses: DataFrame,
    target: Table,
    definition: CohortDefinition = define_all_breast_cohort(),
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert each cohort patient's last row from a results CSV, and return the updated table."""
    deduplicated = results.deduplicate_by_last_line(
        results.conform_result_rows(read_results_csv(target.spark, results_csv))
    )
    cohort = select_cohort(diagnoses, definition)
    upsert_patients(
        target, results.to_patient_rows(deduplicated, cohort, run_time or utc_now())
    )
    return target.read()


def publish_results(
    results_csv: str,
    diagnoses: DataFrame,
    patients: Table,
    counts: Table,
    as_of: DateBound = "today",
    run_time: datetime | None = None,
) -> DataFrame:
    """Load a results CSV into `patients`, rebuild `counts` from the full patient table, and return the written counts."""
    updated_patients = load_patients(
        results_csv, diagnoses, patients, define_all_breast_cohort(end=as_of), run_time
    )
    return recount(updated_patients, diagnoses, counts, CountPeriod(as_of=as_of))
