"""Shared model utilities: tokenization, a label classifier and model persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession

from oncostage.errors import InputError
from oncostage.functions.matches import find_all
from oncostage.sources.published import VersionedOutput

# Most hash buckets are empty, so the default Laplace (add-one) smoothing would suppress rare labels.
SMOOTHING = 0.05


def words(lowercase_text: Column | str) -> Column:
    """Tokenize lowercased text into words of two or more letters, preserving order."""
    return find_all(lowercase_text, r"[\p{L}\p{M}]{2,}")


def fit_label_classifier(
    train_df: DataFrame, label_col: str, prediction_col: str, num_features: int
) -> PipelineModel | None:
    """Fit a naive Bayes model that predicts the string column `label_col` from the `terms` array.

    Training takes one pre-aggregated pass, and terms are hashed into `num_features` buckets, so the model
    size is independent of the data. Returns None if `train_df` is empty.
    """
    if train_df.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    naive_bayes = NaiveBayes(smoothing=SMOOTHING).fit(
        hashing_tf.transform(indexer.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=indexer.labelsArray[0]
    )
    return PipelineModel([hashing_tf, naive_bayes, label_decoder])


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish `model` as the latest version at `path`."""
    with VersionedOutput(spark, path).new_version() as version_dir:
        model.save(str(version_dir))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version published at `path`."""
    version_dir = VersionedOutput(spark, path).current()
    if version_dir is None:
        raise InputError(f"there is no model at {path}")
    return PipelineModel.load(str(version_dir))
