"""Impute stages for lobular patients whose rule-based stage is UNKNOWN, as a sensitivity analysis of the counts.

The rules stage a patient from a single report, but the other reports often contain a T category, an explicit
stage or evidence of treatment. Each hint is encoded as a term and omitted when unknown, so a patient with
no hints is assigned the most frequent stage.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_substr,
    when,
)

from oncostage.functions.stages import STAGES, UNKNOWN, count_label, stage_rank
from oncostage.functions.text import null_string
from oncostage.learning.models import fit_label_classifier
from oncostage.operators.biomarkers import is_lobular
from oncostage.operators.cascade import is_staged_before_treatment
from oncostage.operators.counts import COUNT_COLUMN, count_cases
from oncostage.operators.reports import in_biomarker_window
from oncostage.plans.studies import CohortStudy
from oncostage.session import checkpoint

NUM_FEATURES = 2**9


def collect_stage_hints() -> Column:
    """Aggregate a patient's staged reports in the window around diagnosis into feature terms such as `t=t2`."""

    def when_in_window(value: Column) -> Column:
        return when(in_biomarker_window(), value)

    hints = {
        **{
            axis: F.max(when_in_window(regexp_substr(axis, lit(f"{axis}[0-4]"))))
            for axis in "tnm"
        },
        "stage": STAGES.label(
            F.max(
                when_in_window(when(is_staged_before_treatment(), stage_rank("stage")))
            )
        ),
        "grade": F.max(when_in_window(col("grade_sbr"))),
        "chemo": nullif(bool_or(when_in_window(col("chemo_detected"))), lit(False)),
    }
    return array_compact(
        array(
            *(
                concat(lit(f"{name}="), hint.cast("string"))
                for name, hint in hints.items()
            )
        )
    )


def predict_stages(train_df: DataFrame, patients: DataFrame) -> DataFrame:
    """Train on the `terms` and `stage` of `train_df`, then add `imputed_stage` and its `probability` to `patients`.

    Both columns are null if `train_df` is empty.
    """
    model = fit_label_classifier(train_df, "stage", "imputed_stage", NUM_FEATURES)
    if model is None:
        return patients.withColumns(
            {"imputed_stage": null_string(), "probability": lit(None).cast("double")}
        )
    probability = array_max(vector_to_array(col("probability"))).alias("probability")
    return model.transform(patients).select(
        *patients.columns, "imputed_stage", probability
    )


def _predict_counted_patient_stages(study: CohortStudy) -> DataFrame:
    """Predict a stage for each patient included in the counts, training on all staged patients in the cohort."""
    results = study.results({"terms": collect_stage_hints()}).join(
        study.cohort.select("ipp", "annee"), "ipp"
    )
    is_counted = (col("passed_gate") & is_lobular()).alias("is_counted")
    patients = checkpoint(
        results.select(
            "ipp", "annee", count_label("stage").alias("stage"), "terms", is_counted
        )
    )
    return predict_stages(
        patients.where(col("stage") != UNKNOWN), patients.where("is_counted")
    )


def impute_stages(study: CohortStudy) -> DataFrame:
    """Return `annee`, `imputed_stage`, `probability` and the `hints` used for each unstaged patient in the counts."""
    unstaged = _predict_counted_patient_stages(study).where(col("stage") == UNKNOWN)
    return unstaged.select(
        "ipp",
        "annee",
        "imputed_stage",
        "probability",
        array_join("terms", " ").alias("hints"),
    )


def counts_with_imputation(study: CohortStudy) -> DataFrame:
    """Return the yearly counts, plus an `imputed_count` computed with unknown stages replaced by imputed ones."""
    cases = _predict_counted_patient_stages(study)
    imputed_cases = cases.withColumn(
        "stage", coalesce(nullif("stage", lit(UNKNOWN)), "imputed_stage", "stage")
    )
    imputed_counts = count_cases(imputed_cases, study.period.years).withColumnRenamed(
        COUNT_COLUMN, "imputed_count"
    )
    return count_cases(cases, study.period.years).join(
        imputed_counts, ["annee", "stage"]
    )
