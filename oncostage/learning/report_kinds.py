"""Predict a report's kind from its text, for reports that can't be classified by name or label."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from oncostage.functions.dates import DateBound, resolve_start_date, wall_clock
from oncostage.functions.text import null_string
from oncostage.learning.models import fit_label_classifier, save_model, words
from oncostage.operators.corpus import normalize_readable_texts
from oncostage.operators.reports import OTHER, classify_reports, is_kind
from oncostage.vocabulary import Vocabulary

NUM_FEATURES = 2**16


def predict_kinds(reports: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the readable reports with a `predicted_kind` column, which is null only if `model` is None."""
    tokenized = _with_terms(reports)
    return (
        model.transform(tokenized)
        if model
        else tokenized.withColumn("predicted_kind", null_string())
    )


def train_kind_classifier(
    reports: DataFrame, vocabulary: Vocabulary, model_path: str, test_from: DateBound
) -> DataFrame:
    """Train on labelled reports received before `test_from`, save the model and classify all reports.

    Returns the `label_kind`, `split` (train, test or unlabelled) and `predicted_kind` of each readable report.
    """
    is_before_cutoff = col("received_at") < wall_clock(resolve_start_date(test_from))
    split = (
        when(is_kind(OTHER), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    labelled = classify_reports(reports, vocabulary).withColumns(
        {"label_kind": col("document_kind"), "split": split}
    )
    train_df = _with_terms(labelled.where(col("split") == "train"))
    model = fit_label_classifier(train_df, "label_kind", "predicted_kind", NUM_FEATURES)
    if model:
        save_model(reports.sparkSession, model, model_path)
    return predict_kinds(labelled, model).select(
        "metadata_file", "label_kind", "split", "predicted_kind"
    )


def _with_terms(reports: DataFrame) -> DataFrame:
    return normalize_readable_texts(reports).withColumn("terms", words("folded"))
