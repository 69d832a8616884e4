"""Queries that extract organ, treatment and tumour spread evidence from report text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, length

from oncostage.operators import evidence
from oncostage.operators.corpus import list_mentions
from oncostage.operators.reports import attach_cohort
from oncostage.operators.results import join_keywords
from oncostage.operators.rows import unnest
from oncostage.queries.inputs import QueryInputs


def report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full normalised text of each readable report."""
    return (
        QueryInputs(spark, data_dir)
        .texts()
        .select("metadata_file", "text", length("text").alias("text_length"))
    )


def term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mention of a vocabulary concept, with its position and matched text."""
    data = QueryInputs(spark, data_dir)
    return list_mentions(data.tagged(), data.vocabulary)


def treatment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatment flags and matched keywords for each readable report."""
    data = QueryInputs(spark, data_dir)
    return join_keywords(
        evidence.tag_treatments(data.tagged(), data.vocabulary)
    ).select(
        "metadata_file",
        "treatment_detected",
        "treatment_keywords",
        "surgery_detected",
        "chemo_detected",
        "radiotherapy_detected",
    )


def organ_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the prostate, breast or melanoma rules apply to each readable report."""
    data = QueryInputs(spark, data_dir)
    tagged = evidence.tag_organs(data.tagged(), data.vocabulary)
    resolved = evidence.resolve_organ(attach_cohort(tagged, data.cohort_list))
    return resolved.select(
        "metadata_file", "organ", "is_prostate", "is_breast", "is_melanoma"
    )


def metastasis_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metastasis mention, with any negation, form boilerplate or regional node context that excludes it."""
    data = QueryInputs(spark, data_dir)
    return evidence.list_metastasis_mentions(data.tagged(), data.vocabulary)


def nodal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable report's positive and uncertain lymph node findings and the inferred N category."""
    data = QueryInputs(spark, data_dir)
    tagged = evidence.tag_nodes(data.tagged(), data.vocabulary)
    return tagged.select(
        "metadata_file",
        "nodes_positive",
        "nodes_uncertain",
        "has_imaging",
        "inferred_n",
    )


def melanoma_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodal and distant spread, M1 subtype and LDH status for each melanoma report."""
    data = QueryInputs(spark, data_dir)
    tagged = evidence.tag_melanoma_spread(
        evidence.tag_nodes(data.tagged(), data.vocabulary), data.vocabulary
    )
    return unnest(tagged, "metadata_file", array("melanoma")).drop("hedged")


def metastasis_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable report's metastasis flag before and after applying the breast and melanoma rules."""
    data = QueryInputs(spark, data_dir)
    return data.settled(data.with_evidence()).select(
        "metadata_file", "mention_affirmed", "metastasis_detected"
    )
