"""Identity resolution: clustering of patient IDs that appear together on a report."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from oncostage.functions.collections import struct_of
from oncostage.functions.text import trim_to_null
from oncostage.operators.reports import patient_id_from_filename
from oncostage.operators.skew import Salting
from oncostage.session import checkpoint, new_work_folder, spill


def cluster_patient_ids(reports: DataFrame) -> DataFrame:
    """Cluster transitively linked patient IDs, returning each ID with its cluster's minimum ID and size."""
    ids = array_distinct(
        array_compact(
            array(
                *map(
                    trim_to_null, ("patient_ipp", "top_ipp", patient_id_from_filename())
                )
            )
        )
    )
    edges = reports.select(ids.alias("ids")).select(
        explode("ids").alias("node"), get("ids", 0).alias("other")
    )
    components = checkpoint(connected_components(edges))
    aggregates = {"cluster_ipp": F.min("node"), "cluster_size": F.count("*")}
    clustered = Salting.measure(components, "component", "node").with_group_facts(
        components, aggregates
    )
    return clustered.select(col("node").alias("ipp"), *aggregates)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return one row per `node` of the undirected `input_edges` (`node`, `other`), with its `component` label.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node merges into its neighbor with the lowest hash, which shrinks every component by a
    constant factor. A chain of n nodes thus takes about log n iterations, each on a smaller graph.
    """
    both_directions = array(
        struct("node", "other"), struct_of(node=col("other"), other=col("node"))
    )
    work_folder = new_work_folder(input_edges.sparkSession, "components")
    edges = spill(
        input_edges.select(inline(both_directions)).distinct(), f"{work_folder}/links"
    )
    levels = []
    for seed in count():
        salting = Salting.measure(edges, "node", "other")
        node_mapping = checkpoint(_contract_nodes(edges, seed))
        levels.append((node_mapping, salting))
        contracted = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, node_mapping, salting),
            node_mapping,
            salting,
        )
        edges = spill(
            contracted.where(col("node") != col("other")).distinct(),
            f"{work_folder}/pass-{seed}",
        )
        if edges.isEmpty():
            break

    labels, _ = levels.pop()
    for node_mapping, salting in reversed(levels):
        reverse_mapping = node_mapping.select(
            col("component").alias("node"), col("node").alias("other")
        )
        labels = salting.join(reverse_mapping, labels, "left").select(
            col("other").alias("node"), coalesce("component", "node").alias("component")
        )
    return labels


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(col_name: str) -> Column:
        return struct_of(lot=xxhash64(lit(seed), col_name), id=col(col_name))

    return edges.groupBy("node").agg(
        F.min(least(hash_sort_key("node"), hash_sort_key("other")))["id"].alias(
            "component"
        )
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, node_mapping: DataFrame, salting: Salting
) -> DataFrame:
    return salting.join(edges, node_mapping, "inner").select(
        col("other").alias("node"), col("component").alias("other")
    )
