"""Analyses that validate and explain extraction results against the registry, across strategies and over time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    regexp_substr,
    when,
    year,
)

from oncostage.functions.collections import let
from oncostage.functions.stages import UNKNOWN, breast_stage, count_label
from oncostage.functions.tnm import STRICT_FORM, read_strict
from oncostage.operators.baselines import STRATEGIES, baseline_strategy
from oncostage.operators.biomarkers import is_lobular
from oncostage.operators.cascade import has_metastasis_signal
from oncostage.operators.cohorts import (
    to_cohort_list,
    define_invasive_breast_cohort,
    is_coded_lobular,
    select_cohort,
)
from oncostage.operators.histories import aggregate_by_patient
from oncostage.operators.reports import (
    PATHOLOGY,
    classify_reports,
    identify_reports,
    is_kind,
    is_readable,
)
from oncostage.operators.rows import alias_columns
from oncostage.operators.skew import prefilter
from oncostage.operators.summaries import kaplan_meier
from oncostage.plans.extraction import (
    ExtractionOptions,
    StagedReports,
    find_lobular_patients,
    stage_patients,
    stage_reports,
    summarize_patients,
)
from oncostage.plans.lobular_counts import CountPeriod
from oncostage.session import checkpoint
from oncostage.vocabulary import Vocabulary


def compare_strategies(histories: StagedReports) -> DataFrame:
    """Count patients by the combination of stage labels that the three selection strategies assign."""
    label_dfs = [
        histories.choose(strategy()).select(
            "ipp", count_label("stage").alias(f"{name}_label")
        )
        for name, strategy in STRATEGIES.items()
    ]
    joined = reduce(lambda left, right: left.join(right, "ipp"), label_dfs).drop("ipp")
    return joined.groupBy(*joined.columns).agg(count("*").alias("patients"))


@dataclass(frozen=True)
class CohortStudy:
    """Analyses of the invasive breast cohort used for the yearly counts."""

    diagnoses: DataFrame
    reports: DataFrame
    vocabulary: Vocabulary
    period: CountPeriod = CountPeriod()

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort's patients, with their diagnosis year (`annee`) and registry tumour attributes."""
        cohort = select_cohort(
            self.diagnoses, define_invasive_breast_cohort(self.period.start)
        )
        columns = (
            "ipp",
            "organe",
            "date_diag_tkc",
            "date_diag_dcc",
            "tnm_code",
            "code_morphologique",
        )
        return checkpoint(cohort.select(*columns, year("date_diag_tkc").alias("annee")))

    def results(self, extra_aggs: Mapping[str, Column]) -> DataFrame:
        """Return the full result for each cohort patient with reports, plus the aggregates in `extra_aggs`."""
        return summarize_patients(
            self._histories(biomarkers=True), ExtractionOptions(), extra_aggs
        )

    def funnel(self) -> DataFrame:
        """Count, per year, the patients remaining after each step from the registry to a staged lobular case."""
        classified = classify_reports(identify_reports(self.reports), self.vocabulary)
        pathology_flags = aggregate_by_patient(
            classified, {"has_pathology": bool_or(is_readable() & is_kind(PATHOLOGY))}
        )
        options = ExtractionOptions(require_lobular=True, list_sources=False)
        lobular_results = stage_patients(
            self.reports,
            to_cohort_list(self.cohort),
            self.vocabulary,
            options,
            members_only=True,
        )
        steps = {
            "in_cohort": lit(True),
            "with_reports": isnotnull("has_pathology"),
            "with_pathology": col("has_pathology"),
            "passed_gate": col("passed_gate"),
            "counted": is_lobular(),
            "staged": is_lobular() & (count_label("stage") != UNKNOWN),
        }
        return _count_by_year(
            self.cohort.join(pathology_flags, "ipp", "left").join(
                lobular_results, "ipp", "left"
            ),
            steps,
        )

    def stage_concordance(self) -> DataFrame:
        """Count patients by registry TNM stage and extracted baseline stage. An unknown registry M is treated as M0."""

        def stage_from_tnm(tnm: Column) -> Column:
            return breast_stage(
                tnm["t"], tnm["n"], coalesce(nullif(tnm["m"], lit("mx")), lit("m0"))
            )

        registry_stage = let(
            read_strict(regexp_substr("tnm_code", lit(STRICT_FORM))), stage_from_tnm
        )
        stage_columns = {
            "registry_stage": coalesce(registry_stage, lit(UNKNOWN)),
            "report_stage": count_label("stage"),
        }
        patients = self.cohort.join(
            self._histories().choose(baseline_strategy()), "ipp", "left"
        )
        return (
            patients.select(*alias_columns(stage_columns))
            .groupBy(*stage_columns)
            .agg(count("*").alias("patients"))
        )

    def morphology_concordance(self) -> DataFrame:
        """Count, per year, the patients classified as lobular by morphology code, pathology report, both or neither."""
        reports = prefilter(identify_reports(self.reports), self.cohort)
        lobular_patients = find_lobular_patients(reports, self.vocabulary).withColumn(
            "passed_gate", lit(True)
        )
        lobular_in_registry = is_coded_lobular()
        lobular_in_text = isnotnull("passed_gate")
        conditions = {
            "both_lobular": lobular_in_registry & lobular_in_text,
            "registry_only": lobular_in_registry & ~lobular_in_text,
            "text_only": ~lobular_in_registry & lobular_in_text,
            "neither_lobular": ~lobular_in_registry & ~lobular_in_text,
            "uncoded": lobular_in_registry.isNull(),
        }
        return _count_by_year(
            self.cohort.join(lobular_patients, "ipp", "left"), conditions
        )

    def metastasis_free_curve(self) -> DataFrame:
        """Estimate the Kaplan-Meier curve of days from diagnosis to reported metastasis for each baseline stage.

        Patients with no metastasis signal are censored at their last report.
        """
        follow_up_day = when(col("day_offset") >= 0, col("day_offset"))
        follow_up_aggs = {
            "event_day": F.min(when(has_metastasis_signal(), follow_up_day)),
            "last_day": F.max(follow_up_day),
        }
        follow_up = (
            self._histories()
            .choose(baseline_strategy(), follow_up_aggs)
            .dropna(subset="last_day")
            .select(
                count_label("stage").alias("stage"),
                coalesce("event_day", "last_day").alias("day_no"),
                isnotnull("event_day").alias("event"),
            )
        )
        return kaplan_meier(follow_up, "stage", "metastasis_free")

    def _histories(self, *, biomarkers: bool = False) -> StagedReports:
        cohort_list = to_cohort_list(self.cohort)
        staged = stage_reports(
            self.reports,
            cohort_list,
            self.vocabulary,
            members_only=True,
            biomarkers=biomarkers,
        )
        return staged.histories()


def _count_by_year(patients: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    return patients.groupBy("annee").agg(
        *alias_columns(
            {name: count_if(condition) for name, condition in conditions.items()}
        )
    )
