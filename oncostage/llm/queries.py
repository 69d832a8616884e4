"""Queries that run each operator on the tables in a data directory, using the project's standard settings.

The directory contains `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from oncostage.llm.decontamination import flag_contaminated
from oncostage.llm.license_templates import KEY_PHRASES, TEMPLATES
from oncostage.llm.licenses import scan_licenses
from oncostage.llm.packing import tokenize_and_split, pack_pieces
from oncostage.llm.pii import pseudonymize
from oncostage.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from oncostage.llm.repeats import deduplicate_substrings
from oncostage.llm.simhash import group_near_duplicates
from oncostage.llm.site_templates import extract_main_text
from oncostage.llm.token_files import read_token_files, write_token_files
from oncostage.llm.tokenizing import resolve_tokenizer_path
from oncostage.llm.toxicity import score_toxicity, train_toxicity
from oncostage.session import new_work_folder

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 50
TOXICITY_THRESHOLD = 0.7

SECRET_CONF_KEY = "spark.oncostage.surrogates.secret"

# Makes trial runs reproducible. This value is public, so set SECRET_CONF_KEY for real data.
EXAMPLE_SECRET = "example"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning single-file input because it may have only one row group."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_partitions = spark.sparkContext.defaultParallelism
    return df.repartition(num_partitions, df[0]) if len(df.inputFiles()) == 1 else df


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret used to generate PII surrogates, logging a warning if it is the public default."""
    secret = spark.conf.get(SECRET_CONF_KEY, EXAMPLE_SECRET)
    if secret == EXAMPLE_SECRET:
        log.warning(
            "surrogates use a public secret and can be traced back; set %s for real data",
            SECRET_CONF_KEY,
        )
    return secret


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum item coverage."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return flag_contaminated(
        read_corpus_table(spark, sf_dir, "documents"), benchmark_df
    ).select(
        "doc_id",
        "contaminated",
        _array_size("leaks").alias("n_items"),
        _join_sorted_distinct("leaks.item_id").alias("items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = train_toxicity(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        FILE_END_ID,
        SEQUENCE_LENGTH,
    )
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's matches for the three key phrases, all license labels and maximum span similarity."""
    key_templates = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned_df = scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(key_templates))
    ).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct("base.label").alias("base_labels"),
        _join_sorted_distinct("spans.label").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, too-short-or-repetitive flag, `kept` flag and violated rules."""
    base_failed = arrays_overlap("broken_rules", lit([TOO_SHORT.name, REPETITIVE.name]))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        _join_sorted_distinct("broken_rules").alias("broken_rules"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a packed training sequence."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII values replaced."""
    pseudonymized_df = pseudonymize(
        read_corpus_table(spark, sf_dir, "documents"), get_surrogate_secret(spark)
    )
    return pseudonymized_df.select(
        "row.doc_id",
        "text",
        _array_size("kinds").alias("n_replaced"),
        _join_sorted_distinct("kinds").alias("kinds"),
    )


def repeat_removal_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and the SHA-256 digest of the remaining bytes."""
    deduped_df = deduplicate_substrings(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), MIN_REPEAT_BYTES
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main text and the number of site template characters removed."""
    extracted_df = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def _array_size(array_col: str) -> Column:
    return size(array_col).cast("long")


def _join_sorted_distinct(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)).cast("array<string>"), ",")
