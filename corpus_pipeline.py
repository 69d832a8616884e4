"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from oncostage.llm import queries as settings
from oncostage.llm.decontamination import drop_contaminated
from oncostage.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from oncostage.llm.pii import replace_personal_data
from oncostage.llm.quality import drop_low_quality
from oncostage.llm.simhash import drop_near_duplicates
from oncostage.llm.tokenizing import resolve_tokenizer_path
from oncostage.session import build_session, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values in every document. Null text stays null."""
    return replace_personal_data(docs, settings.get_surrogate_secret(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a sequence position. Null text yields only the end token."""
    chunks = tokenize_and_split(
        docs,
        resolve_tokenizer_path(settings.TOKENIZER),
        settings.PACKING_END_ID,
        settings.SEQUENCE_LENGTH,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), settings.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output."""
    docs = settings.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write the training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    assemble_sequences(run(spark or build_session(), options.data)).write.parquet(
        options.target
    )


if __name__ == "__main__":
    main()
