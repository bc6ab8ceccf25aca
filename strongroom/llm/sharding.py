"""Assign documents to balanced shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (WSDM 2013). Linked documents start evenly distributed. In each
iteration they request a move to the shard with most of their neighbours, and the highest-gain
requests are accepted subject to each shard's quota. Unlinked documents are assigned last to
balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from strongroom.llm import corpus
from strongroom.llm.batches import configure
from strongroom.operators.ordered import with_running_total
from strongroom.session import measured

# Move requests are aggregated into cells by target and priority, and accepted one whole cell at a time.
_PRIORITY_CLASSES = 5
_CELLS_PER_CLASS = 1 << 13


def link_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Link each row to the minimum ``doc_id`` with the same ``key``: one link per row, regardless of group size."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), count("*").alias("members")
    )
    representatives = measured(groups.filter(col("members") > 1).drop("members"))
    return (
        df.select("doc_id", key).join(representatives, key).select("doc_id", "other_id")
    )


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    shards: int = 16,
    slack: float = 0.003,
    max_iterations: int = 12,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 per shard) to rows with ``doc_id`` and ``size``.

    ``links`` holds undirected edges as ``doc_id`` and ``other_id``. No move takes a shard more than
    ``slack`` above the mean size, which bounds the imbalance to within the largest row. A group too
    large for one shard is split. The iteration with the fewest cut edges determines the result.

    Links are deduplicated; self-links and links to null or unknown ids are ignored. Linked rows that
    share an id move together, rows with a null id are unlinked, and a size that is null or below 1 is
    treated as 1. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    configure(df.sparkSession)
    endpoints = col("doc_id").cast("bigint"), col("other_id").cast("bigint")
    symmetric_edges = array(
        *(
            struct(src.alias("doc_id"), dst.alias("other_id"))
            for src, dst in (endpoints, endpoints[::-1])
        )
    )
    edges = measured(
        links.filter(endpoints[0] != endpoints[1])
        .select(inline(symmetric_edges))
        .distinct()
    )

    size = greatest(col("size").cast("bigint"), lit(1))
    is_linked = col("linked")
    docs = df.select(corpus.doc_id(), size.alias("size"), struct("*").alias("row"))
    docs = docs.join(
        measured(edges.groupBy("doc_id").agg(count("*").alias("degree"))),
        "doc_id",
        "left",
    )
    docs = docs.withColumns(
        {"linked": col("degree").isNotNull(), "draw": xxhash64("doc_id")}
    )
    ordered_docs = with_running_total(
        docs, ["linked"], ["draw", "size"], "size", "reach"
    )
    ordered_docs = measured(
        ordered_docs.withColumn("middle", col("reach") - col("size") / 2)
    )
    totals = dict(ordered_docs.groupBy("linked").sum("size").collect())

    degree_score = F.max("degree") + pmod(F.max("draw"), lit(1 << 20)) / (1 << 20)
    initial_shard = _fill_emptiest_shards(
        F.min("middle"), np.zeros(shards), totals.get(True, 0)
    )
    nodes = ordered_docs.filter(is_linked).groupBy("doc_id")
    nodes = nodes.agg(
        F.sum("size").alias("size"),
        degree_score.alias("seniority"),
        initial_shard.alias("shard"),
    )
    labels, loads = _propagate_labels(
        measured(nodes),
        edges,
        shards,
        sum(totals.values()) / shards * (1 + slack),
        max_iterations,
    )

    shard = coalesce(
        "shard", _fill_emptiest_shards(col("middle"), loads, totals.get(False, 0))
    )
    assigned = ordered_docs.join(labels, "doc_id", "left").select(
        "row", "doc_id", "size", shard.alias("shard")
    )
    assigned = with_running_total(
        assigned.withColumn("one", lit(1)), ["shard"], ["doc_id", "size"], "one", "rank"
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("rank") - 1)
    return assigned.select(row.alias("row")).select("row.*")


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_iterations: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the best ``shard`` found for each linked ``doc_id``, and the shard sizes counting only those documents."""
    cut_history = []
    for iteration in range(max_iterations + 1):
        requests = measured(_build_move_requests(nodes, edges, shards, iteration))
        sums = (F.sum(name).alias(name) for name in ("size", "cut", "gain"))
        cells = requests.groupBy("shard", "target", "priority").agg(*sums).collect()
        loads = np.zeros(shards)
        for cell in cells:
            loads[cell.shard] += cell.size
        cut_history.append(sum(cell.cut for cell in cells))
        if cut_history[-1] == min(cut_history):
            best = requests.select("doc_id", "shard"), loads
        if (
            not any(cell.gain for cell in cells)
            or cut_history.index(min(cut_history)) <= iteration - 2
        ):
            break
        is_accepted = col("priority") > get(
            lit(_compute_rejection_cutoffs(cells, loads, capacity)), "target"
        )
        nodes = requests.withColumn(
            "shard", when(is_accepted, col("target")).otherwise(col("shard"))
        )
    return best


def _build_move_requests(
    nodes: DataFrame, edges: DataFrame, shards: int, iteration: int
) -> DataFrame:
    """Return each node with its ``cut`` edge count, best possible ``gain``, and requested ``target`` shard, if any.

    Two neighbours moving at once would only swap shards. To prevent this, a node may only move towards
    a neighbour with higher ``seniority`` (degree plus a hash tie-breaker) in one iteration, and lower in the next.
    """
    nodes = nodes.select("doc_id", "size", "seniority", "shard")
    precedence = col("seniority") * (-1) ** iteration
    neighbour_shards = edges.join(
        nodes.withColumnRenamed("doc_id", "other_id"), "other_id"
    ).groupBy("doc_id", "shard")
    neighbour_shards = neighbour_shards.agg(
        count("*").alias("links"), F.max(precedence).alias("standing")
    )
    neighbour_stats = neighbour_shards.groupBy("doc_id").agg(
        collect_list(struct("links", "standing", "shard")).alias("tallies"),
        F.sum("links").alias("degree"),
    )

    local_links = coalesce(
        array_max(F.filter("tallies", lambda stats: stats.shard == col("shard")))[
            "links"
        ],
        lit(0),
    )
    best_move = array_max(
        F.filter(
            "tallies",
            lambda stats: (stats.links > local_links) & (stats.standing > precedence),
        )
    )
    priority = _move_priority(
        best_move["links"] - local_links,
        F.abs(best_move["standing"]),
        shards,
        iteration,
    )
    return nodes.join(neighbour_stats, "doc_id", "left").select(
        *nodes.columns,
        coalesce(col("degree") - local_links, lit(0)).alias("cut"),
        coalesce(array_max("tallies.links") - local_links, lit(0)).alias("gain"),
        best_move["shard"].alias("target"),
        when(best_move.isNotNull(), priority).alias("priority"),
    )


def _move_priority(
    gain: Column, neighbour_degree: Column, shards: int, iteration: int
) -> Column:
    """Rank moves by gain, then prefer moves towards low-degree hubs, whose groups can still be fully co-located."""
    gain_class = least(floor(log2(gain)), lit(_PRIORITY_CLASSES - 1))
    hub_class = greatest(
        _PRIORITY_CLASSES - 1 - floor(log(4.0, neighbour_degree)), lit(0)
    )
    num_buckets = max(1, _CELLS_PER_CLASS // shards**2)
    bucket = pmod(xxhash64("doc_id", lit(iteration)), lit(num_buckets))
    return (
        (gain_class * _PRIORITY_CLASSES + hub_class) * num_buckets + bucket
    ) * shards + col("shard")


def _compute_rejection_cutoffs(
    cells: Sequence[Row], loads: np.ndarray, capacity: float
) -> list[int]:
    """Return the highest rejected priority for each target shard.

    All requests are accepted initially, so that full shards can still exchange documents. The
    lowest-priority requests are then rolled back until no shard exceeds its quota.
    """
    quotas, loads = np.maximum(loads, capacity), loads.copy()
    accepted = [[] for _ in loads]
    cutoffs = [-1] * len(loads)
    for cell in sorted(
        (cell for cell in cells if cell.target is not None),
        key=lambda cell: -cell.priority,
    ):
        accepted[cell.target].append(cell)
        loads[[cell.shard, cell.target]] += -cell.size, cell.size
    while (excess := loads - quotas).max() > 0:
        cell = accepted[excess.argmax()].pop()
        cutoffs[cell.target] = cell.priority
        loads[[cell.shard, cell.target]] += cell.size, -cell.size
    return cutoffs


def _fill_emptiest_shards(
    position: Column, loads: np.ndarray, total_size: int
) -> Column:
    """Distribute ``total_size`` over the least-loaded shards by water-filling and return the shard at ``position``."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    return F.size(
        F.filter(lit(bounds).cast("array<double>"), lambda bound: bound <= position)
    )
