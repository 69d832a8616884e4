"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, spark_partition_id

from oncostage import schemas
from oncostage.operators.identities import connected_components
from oncostage.operators.skew import (
    Salting,
    concat_ordered_entries,
    prefilter,
    add_running_totals,
)
from tests.comparing import assert_rows_equal
from tests.rows import make_df

NUM_ROWS = 30_000


@pytest.fixture
def reports(spark):
    """Return skewed reports: a third share one patient ID and another third have a null ID."""
    ipp = expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN CAST(id % 1000 AS STRING) END"
    )
    return spark.range(NUM_ROWS).select(
        ipp.alias("ipp"), col("id").cast("string").alias("metadata_file")
    )


@pytest.fixture
def patients(spark):
    rows = [
        {"ipp": ipp, "organ": f"organ of {ipp}"}
        for ipp in ["hot", "absent", *map(str, range(0, 1000, 2))]
    ]
    return make_df(
        spark, rows, schemas.build_schema(ipp=schemas.STRING, organ=schemas.STRING)
    )


def test_only_hot_keys_are_salted(reports):
    assert Salting.measure(reports).salts == {"hot": 10, "": 10}
    assert Salting.measure(reports.where(lit(False))).salts == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(reports, patients, how):
    assert_rows_equal(
        Salting.measure(reports).join(reports, patients, how),
        reports.join(patients, "ipp", how).collect(),
    )


def test_salted_join_spreads_hot_keys_across_partitions(reports, patients, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_rows = (
        Salting.measure(reports)
        .join(reports, patients, "left")
        .select("ipp", spark_partition_id())
        .collect()
    )
    assert max(Counter(joined_rows).values()) < NUM_ROWS / 6


def test_prefilter_keeps_all_matching_reports(reports, patients):
    assert_rows_equal(
        prefilter(reports, patients),
        reports.join(patients, "ipp", "left_semi").collect(),
    )


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    reports, patients, monkeypatch
):
    monkeypatch.setattr("oncostage.operators.skew.FILTER_WORDS", 16)
    filtered_df = prefilter(reports, patients)
    matched_df = reports.join(patients, "ipp", "left_semi")
    assert (
        set(matched_df.collect()) < set(filtered_df.collect()) < set(reports.collect())
    )
    assert_rows_equal(prefilter(reports, patients, exact=True), matched_df.collect())


@pytest.mark.parametrize("group", [["ipp"], []])
def test_running_totals_match_window_sum_across_range_partitions(
    reports, settings, group
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    df = reports.dropna()
    amount = length("metadata_file")
    expected_df = df.withColumn(
        "total", F.sum(amount).over(Window.partitionBy(*group).orderBy("metadata_file"))
    )
    assert_rows_equal(
        add_running_totals(df, ["metadata_file"], {"total": amount}, group),
        expected_df.collect(),
    )


def test_ordered_concat_keeps_all_entries_for_hot_key(reports):
    df = reports.withColumns(
        {"section": length("metadata_file"), "entry": col("metadata_file")}
    )
    hot_row = (
        concat_ordered_entries(df, "ipp", ["section"], "metadata_file", "entry")
        .where("ipp = 'hot'")
        .first()
    )
    assert (hot_row.entry, hot_row.entry_count) == (
        ";".join(map(str, range(0, NUM_ROWS, 3))),
        NUM_ROWS / 3,
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"chain{i}" for i in range(100_000)]
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *(("star", f"star{n}") for n in range(3_000)),
        ("lone", "lone"),
    ] * 2
    schema = schemas.build_schema(node=schemas.STRING, other=schemas.STRING)
    labelled_nodes = connected_components(
        make_df(spark, [{"node": a, "other": b} for a, b in edges], schema)
    ).collect()
    sizes = Counter((row.node[:4], row.component) for row in labelled_nodes)
    sizes_by_prefix = sorted((prefix, size) for (prefix, _), size in sizes.items())
    assert sizes_by_prefix == [("chai", 100_000), ("lone", 1), ("star", 3_001)]
    assert len({component for _, component in sizes}) == 3
