"""Shared inputs and fixed reference dates for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from oncostage.operators.cohorts import define_all_breast_cohort, resolve_cohort_list
from oncostage.operators.corpus import normalize_readable_texts, tag_concepts
from oncostage.operators.reports import (
    attach_cohort,
    classify_reports,
    identify_reports,
)
from oncostage.plans.extraction import (
    ExtractionOptions,
    StagedReports,
    read_evidence,
    settle_evidence,
    stage_reports,
)
from oncostage.plans.lobular_counts import CountPeriod
from oncostage.plans.studies import CohortStudy
from oncostage.session import new_work_folder
from oncostage.sources.published import Table
from oncostage.sources.tables import DataFolder

# Fix the date and run time so that results are deterministic for the same input tables.
AS_OF = date(2025, 12, 31)
RUN_TIME = datetime(2025, 12, 31, 23, 0)

COUNT_PERIOD = CountPeriod(as_of=AS_OF)
BREAST_COHORT = define_all_breast_cohort(end=AS_OF)
EXTRACTION_OPTIONS = ExtractionOptions(run_time=RUN_TIME)


class QueryInputs(DataFolder):
    """Input tables from a data folder, plus the preprocessing steps that many queries share."""

    @cached_property
    def cohort_list(self) -> DataFrame:
        """The cohort list, resolved to one organ and diagnosis date per patient."""
        return resolve_cohort_list(self.cohort_records)

    def classified(self) -> DataFrame:
        """Return all reports with their patient ID, date and document kind."""
        return classify_reports(identify_reports(self.archive), self.vocabulary)

    def texts(self) -> DataFrame:
        """Return the readable reports with their patient ID, date and normalized text."""
        return normalize_readable_texts(identify_reports(self.reports))

    def tagged(self) -> DataFrame:
        """Return `texts` tagged with document kind and clinical concepts."""
        return tag_concepts(
            classify_reports(self.texts(), self.vocabulary), self.vocabulary
        )

    def with_evidence(self) -> DataFrame:
        """Return `tagged` with organ, treatment, lymph node and metastasis evidence added."""
        return read_evidence(self.tagged(), self.vocabulary)

    def settled(self, reports: DataFrame) -> DataFrame:
        """Resolve organ and metastasis for reports from `with_evidence`, using the cohort list."""
        return settle_evidence(attach_cohort(reports, self.cohort_list))

    def staged(self) -> StagedReports:
        """Run staging on all reports."""
        return stage_reports(self.reports, self.cohort_list, self.vocabulary)

    def study(self) -> CohortStudy:
        """Build the study of the invasive breast cancer cohort."""
        return CohortStudy(self.diagnoses, self.reports, self.vocabulary, COUNT_PERIOD)

    def new_path(self, purpose: str) -> str:
        """Return a unique output path."""
        return new_work_folder(self.spark, purpose)

    def new_table(self, purpose: str) -> Table:
        """Return a handle to a new table that hasn't been written yet."""
        return Table(self.spark, self.new_path(purpose))

    def copy_of(self, table_name: str) -> Table:
        """Return a new table seeded with the rows of an input table."""
        return Table(self.spark, self.new_path(table_name), seed=self.path(table_name))
