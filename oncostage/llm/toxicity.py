"""Toxicity scoring: train a recurrent network on a bounded sample of labelled documents and score each text in full."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    octet_length,
    xxhash64,
)

from oncostage.llm.arrays import slice_batches
from oncostage.llm.corpus import texts
from oncostage.llm.toxicity_model import (
    BATCH_BYTES,
    Hyperparameters,
    ToxicityModel,
    fit_model,
)
from oncostage.session import stored


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: Hyperparameters = Hyperparameters(),
    max_documents: int = 8_000,
    max_bytes: int = 24_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in `labels` (`doc_id`, `toxic` as 0 or 1).

    Distinct, untruncated texts are sampled by text hash, up to `max_documents` and `max_bytes`, with half
    of each limit per class. Null ids and null labels are dropped, and a text with conflicting labels is
    treated as toxic. If there are no toxic examples, the model scores every text 0.
    """
    model = fit_model(
        select_training_sample(docs, labels, max_documents, max_bytes), settings
    )

    # Training batches are class-balanced, so add the prior log odds to calibrate the score as a probability.
    is_toxic = col("toxic").cast("boolean")
    toxic_count, clean_count = labels.agg(
        count_if(is_toxic), count_if(~is_toxic)
    ).first()
    model.weights["output_bias"] += np.log((toxic_count + 1) / (clean_count + 1))
    return model


def select_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Return the sample's `text` and `toxic` columns. Sampling on hashes and sizes avoids shuffling unselected text."""
    hashed_df = texts(docs).withColumn("lot", xxhash64("text"))
    doc_labels_df = (
        labels.where(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    candidates_df = stored(
        hashed_df.select("doc_id", "lot", octet_length("text").alias("size"))
        .join(doc_labels_df, "doc_id")
        .groupBy("lot", "size")
        .agg(F.max("toxic").alias("toxic"))
        .where(col("size") <= max_bytes // 2),
        "labelled-texts",
    )

    def sample_class(label: bool) -> pa.Table:
        sampled = (
            candidates_df.where(col("toxic") == label)
            .orderBy("lot")
            .limit(max_documents // 2)
            .toArrow()
        )
        return sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= max_bytes // 2)

    sample_keys = pa.concat_tables([sample_class(False), sample_class(True)])
    sample_df = hashed_df.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), "lot"
    ).select("lot", "text", "toxic")
    return sample_df.distinct().toArrow().sort_by("lot").drop_columns("lot")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the maximum window `score` (0 to 1) and `n_windows` per row. The windows cover the whole text.

    Only the text is scored, so null ids, duplicate ids and other columns do not affect the score. A text
    with no words, including a null or empty one, has no windows and scores 0.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            scores, window_counts = model.score(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "n_windows": window_counts}
            )

    return texts(docs).mapInArrow(
        score_batches, "doc_id long, score double, n_windows long"
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write `model` to a new Parquet directory so that later corpora can be scored consistently."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, embeddings=model.embeddings, evidence=model.evidence, **model.weights
    )
    row = pa.table(
        {
            "settings": [json.dumps(asdict(model.settings))],
            "arrays": [buffer.getvalue()],
        }
    )
    spark.createDataFrame(row).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save_toxicity_model`."""
    row = spark.read.parquet(path).first()
    weights = dict(np.load(io.BytesIO(row.arrays)))
    embeddings = weights.pop("embeddings")
    evidence = weights.pop("evidence")
    return ToxicityModel(
        Hyperparameters(**json.loads(row.settings)), weights, embeddings, evidence
    )
