"""Queries that explain the yearly counts, validate them against the registry, or train models on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncostage.learning.lobular_patients import train_lobular_classifier
from oncostage.learning.missing_stages import counts_with_imputation, impute_stages
from oncostage.learning.report_kinds import train_kind_classifier
from oncostage.operators.cohorts import define_invasive_breast_cohort, select_cohort
from oncostage.queries.inputs import QueryInputs


def lobular_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients remaining at each funnel step, from the registry to staged lobular cases, by year."""
    return QueryInputs(spark, data_dir).study().funnel()


def registry_stage_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stage derived from the registry's TNM code with the baseline stage extracted from reports."""
    return QueryInputs(spark, data_dir).study().stage_concordance()


def morphology_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lobular cases identified by registry morphology code with those found in pathology reports, by year."""
    return QueryInputs(spark, data_dir).study().morphology_concordance()


def metastasis_free_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of patients with no reported metastasis, by baseline stage."""
    return QueryInputs(spark, data_dir).study().metastasis_free_curve()


def learn_report_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier and predict each readable report's kind, holding out reports from 2024 onward."""
    data = QueryInputs(spark, data_dir)
    return train_kind_classifier(
        data.reports,
        data.vocabulary,
        data.new_path("report_kind_model"),
        test_from=2024,
    )


def learn_lobular_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lobular cancer classifier on reports and score each cohort patient, holding out diagnoses from 2023 onward."""
    data = QueryInputs(spark, data_dir)
    cohort = select_cohort(data.diagnoses, define_invasive_breast_cohort())
    return train_lobular_classifier(
        cohort, data.reports, data.new_path("lobular_model"), test_from=2023
    )


def impute_missing_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a stage for each patient in the lobular counts whose rule-based stage is UNKNOWN."""
    return impute_stages(QueryInputs(spark, data_dir).study())


def imputed_lobular_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly lobular counts with and without imputed stages."""
    return counts_with_imputation(QueryInputs(spark, data_dir).study())
