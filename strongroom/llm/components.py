"""Connected components over integer node ids, using graph contraction with union-find in each task."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from strongroom.llm.hashing import mix64
from strongroom.session import measured

LINKS_PER_TASK = 500_000


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node connected to it by ``src``-``dst`` edges."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add connected component labels to ``nodes``, which must have ``node`` and ``first_id`` columns.

    ``component`` is a representative node, and ``component_id`` is the minimum ``first_id`` in the component.
    """
    labels = connected_components(edges, links_per_task)
    component_ids = (
        nodes.join(labels, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    return nodes.join(
        labels.join(measured(component_ids), "component"), "node", "left"
    ).withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of ``edges``, which has columns ``node`` and ``other``.

    Each iteration hashes the edges into partitions of about ``links_per_task``, so high-degree nodes
    cause no skew, and contracts each partition into stars centred on the nodes with the lowest random
    rank. Every node is then merged into its lowest-ranked centre across all partitions. This shrinks
    the graph by a constant factor and repeats until the remaining edges fit in one partition.
    """
    leader_mappings = []
    for salt in count():
        edges = measured(
            edges.select("node", "other").filter(col("node") != col("other")).distinct()
        )
        num_partitions = edges.count() // links_per_task + 1
        stars = measured(_contract_to_stars(edges, num_partitions, salt))
        if num_partitions == 1:
            break
        leaders = measured(
            stars.groupBy("node").agg(min_by("centre", "rank").alias("leader"))
        )
        leader_mappings.append(leaders)
        merged = stars.join(leaders, "node").join(
            leaders.toDF("centre", "centre_leader"), "centre"
        )
        endpoint_columns = "leader", "centre_leader"
        edges = merged.select(
            least(*endpoint_columns).alias("node"),
            greatest(*endpoint_columns).alias("other"),
        )

    labels = stars.select("node", col("centre").alias("component"))
    for leaders in reversed(leader_mappings):
        labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = measured(
            labelled.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _contract_to_stars(edges: DataFrame, num_partitions: int, salt: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["node"].to_numpy(), partition["other"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(salt)).view(
            np.int64
        )
        ranks, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centres = label_local_components(*inverse.reshape(2, -1), len(ranks))
        return pa.table(
            {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
        )

    partitioned_edges = edges.withColumn(
        "part", pmod(xxhash64("node", "other", lit(salt)), lit(num_partitions))
    )
    return partitioned_edges.groupBy("part").applyInArrow(
        contract_partition, "node bigint, centre bigint, rank bigint"
    )
