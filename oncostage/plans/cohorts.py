"""Jobs that export a cohort as JSON for downstream tools or as a working set of its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncostage.operators.cohorts import CohortDefinition, select_cohort
from oncostage.operators.reports import identify_reports
from oncostage.operators.skew import prefilter
from oncostage.session import checkpoint
from oncostage.sources.cohort_json import write_cohort
from oncostage.sources.published import Table


def export_cohort(
    diagnoses: DataFrame, definition: CohortDefinition, target: str
) -> DataFrame:
    """Select a cohort, write its records and patient ID list as JSON, and return the records read back."""
    return write_cohort(select_cohort(diagnoses, definition), target)


def build_working_set(
    diagnoses: DataFrame,
    reports: DataFrame,
    definition: CohortDefinition,
    target: Table,
) -> DataFrame:
    """Overwrite `target` with all of the cohort's reports, adding `ipp`, and return the written table.

    If the cohort is empty, leave `target` unchanged and return an empty DataFrame.
    """
    cohort = checkpoint(select_cohort(diagnoses, definition).select("ipp"))
    cohort_reports = prefilter(identify_reports(reports), cohort, exact=True).select(
        *reports.columns, "ipp"
    )
    if cohort.isEmpty():
        return cohort_reports
    target.replace(cohort_reports)
    return target.read()
