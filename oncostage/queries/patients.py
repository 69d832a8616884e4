"""Queries that aggregate reports to one row per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oncostage.operators import baselines, histories
from oncostage.operators.cohorts import BREAST, MELANOMA
from oncostage.operators.evidence import TREATMENT_FLAGS, tag_treatments
from oncostage.operators.reports import identify_reports
from oncostage.operators.results import join_keywords
from oncostage.operators.selection import SelectionStrategy
from oncostage.plans import extraction
from oncostage.plans.studies import compare_strategies
from oncostage.queries.inputs import EXTRACTION_OPTIONS, QueryInputs
from oncostage.schemas import RESULT
from oncostage.session import checkpoint

_SELECTION_COLUMNS = (
    "ipp",
    "metadata_file",
    "selection_reason",
    "t",
    "n",
    "m",
    "stage",
)


def _select_reports(data: QueryInputs, strategy: SelectionStrategy) -> DataFrame:
    staged = data.staged()
    return (staged.histories() if strategy.facts else staged).choose(strategy)


def _select_reports_for_organ(
    data: QueryInputs, organ: str, strategy: SelectionStrategy
) -> DataFrame:
    patients = checkpoint(data.cohort_list.where(col("organ") == organ))
    staged = extraction.stage_reports(
        data.reports, patients, data.vocabulary, members_only=True
    )
    return staged.histories().choose(strategy)


def stage_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's baseline stage with its rationale, report counts and breast biomarker profile."""
    data = QueryInputs(spark, data_dir)
    results = extraction.stage_patients(
        data.reports, data.cohort_list, data.vocabulary, EXTRACTION_OPTIONS
    )
    return join_keywords(results).select("ipp", *RESULT.names)


def patient_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, staged reports and TNM matches per patient."""
    count_exprs = {**histories.report_counts(), **histories.match_counts()}
    return histories.aggregate_by_patient(
        QueryInputs(spark, data_dir).staged().rows, count_exprs
    )


def running_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of matches and matched reports, ordered by patient."""
    counts = histories.aggregate_by_patient(
        QueryInputs(spark, data_dir).staged().rows, histories.match_counts()
    )
    return histories.accumulate_match_counts(counts)


def first_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each patient's reports mention surgery or another treatment first, ignoring anaesthesia files."""
    data = QueryInputs(spark, data_dir)
    texts = extraction.prepare_reports(identify_reports(data.reports), data.vocabulary)
    masked_flags = {flag: col(flag) & ~col("excluded") for flag in TREATMENT_FLAGS}
    tagged = tag_treatments(texts, data.vocabulary).withColumns(masked_flags)
    treatment_keys = histories.aggregate_by_patient(
        tagged, histories.first_treatment_keys()
    )
    return treatment_keys.withColumn("treatment_order", histories.treatment_order())


def first_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest dated report with evidence of metastasis."""
    return histories.find_first_metastasis_reports(
        QueryInputs(spark, data_dir).staged().rows
    )


def latest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most recent pre-treatment stage."""
    return _select_reports(
        QueryInputs(spark, data_dir), baselines.latest_strategy()
    ).select(*_SELECTION_COLUMNS, "status")


def highest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most advanced pre-treatment stage."""
    return _select_reports(
        QueryInputs(spark, data_dir), baselines.highest_strategy()
    ).select(*_SELECTION_COLUMNS, "status")


def breast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each breast cancer patient's baseline report near diagnosis, restaged with the breast staging table."""
    return _select_reports_for_organ(
        QueryInputs(spark, data_dir), BREAST, baselines.breast_rules()
    ).select(*_SELECTION_COLUMNS)


def melanoma_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each melanoma patient's first Breslow report, upstaged using evidence from the next 90 days."""
    return _select_reports_for_organ(
        QueryInputs(spark, data_dir), MELANOMA, baselines.melanoma_rules()
    ).select(*_SELECTION_COLUMNS)


def treatment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each patient's baseline report based on their first treatment."""
    return _select_reports(
        QueryInputs(spark, data_dir), baselines.treatment_rules()
    ).select(*_SELECTION_COLUMNS)


def general_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each patient's baseline report using the general rules, regardless of organ."""
    return _select_reports(
        QueryInputs(spark, data_dir), baselines.general_rules()
    ).select(*_SELECTION_COLUMNS)


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient stages across the baseline, latest and highest selection strategies."""
    return compare_strategies(QueryInputs(spark, data_dir).staged().histories())
