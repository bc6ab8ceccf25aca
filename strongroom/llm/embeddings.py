"""Near-duplicate embedding detection using multi-index hashing of learned binary codes.

Vectors share a bucket when their codes have the same key in a hash table (Norouzi, Punjani and Fleet,
CVPR 2012). Each bucket is first filtered by the Hamming distance between short sketches. Full vectors
are joined and compared by cosine similarity only for the remaining candidates. Pairs are never
shuffled: for each vector, a task emits a link count and a single edge that preserves connectivity.

Skew is reduced up front. Identical vectors are deduplicated, and members of a dense cluster of
near-duplicates (the ``crowd`` column) are compared with everything in their buckets except each other.
"""

from __future__ import annotations

from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from strongroom.llm.batches import (
    Columns,
    RaggedArray,
    configure,
    flatten,
    map_batches,
    stack_rows_by_length,
)
from strongroom.llm.components import label_local_components, assign_component_ids
from strongroom.llm.crowds import NO_CLUSTER, DenseClusters
from strongroom.llm.quantiser import (
    SKETCH_WORDS,
    Quantiser,
    rescale_vectors,
    to_unit_vectors,
)
from strongroom.session import measured

_BUCKET_KEY = ["length", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.998,
    sample_rows: int = 10_000,
    bucket_rows: int = 16,
    part_rows: int = 256,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. There
    are no false positives. A pair exactly at the threshold is found with a probability of about
    ``recall``, more similar pairs with a higher probability, and identical vectors always. The
    quantiser is fitted on at most ``sample_rows`` vectors and then applied to all of them.
    ``bucket_rows`` is the target number of unrelated vectors per bucket. A bucket larger than
    ``part_rows`` is split into parts, and each pair of parts is compared in some task. Clusters of
    more than ``part_rows`` near-duplicates that are detected in the sample take linear time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are never linked to each other. Every row is returned and contributes
    to other rows' link counts, even if its id is null or duplicated. ``kept`` is true when a row's id
    equals its component id, which holds for a null id only if the component has no non-null id.
    """
    configure(embeddings.sparkSession)
    hashed = embeddings.select(
        col("vec_id").cast("bigint"),
        "embedding",
        _hash_vector(col("embedding")).alias("digest"),
    )
    distinct = hashed.filter(col("digest").isNotNull()).groupBy("digest")
    distinct = distinct.agg(
        first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    vectors = measured(distinct.withColumn("node", monotonically_increasing_id()))

    count = max(vectors.count(), 1)
    sample = _sample_unit_vectors(vectors, count, sample_rows)
    quantiser = Quantiser.fit(sample, count / bucket_rows, threshold, recall)
    codes = measured(
        _quantise_vectors(
            vectors,
            quantiser,
            DenseClusters.find(sample, threshold, part_rows * len(sample) / count),
        )
    )
    candidates = _filter_by_sketch_distance(_tiles(codes, part_rows), quantiser.radius)
    candidates = candidates.join(
        codes.select("node", "crowd", "copies", "keys", "embedding"), "node"
    )
    links = measured(
        _find_links(candidates, threshold).unionByName(
            _find_links_within_clusters(codes)
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(vectors.drop("embedding"), links).join(
        link_counts, "node", "left"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    components = measured(
        components.select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed.join(components, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is null, empty, zero or has a null or non-finite element."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = (xxhash64(lit(field), vector).alias(field) for field in ("high", "low"))
    return when(is_finite & exists(vector, lambda value: value != 0), struct(*hashes))


def _sample_unit_vectors(
    vectors: DataFrame, count: int, sample_rows: int
) -> np.ndarray:
    """Sample up to ``sample_rows`` of ``count`` vectors and return those of the most common length as unit vectors."""
    sampled = vectors.filter(pmod("digest.low", lit(max(count // sample_rows, 1))) == 0)
    sampled = sampled.orderBy("digest").limit(sample_rows).select("embedding").toArrow()
    arrays = [vector.values.to_numpy() for vector in sampled["embedding"]] or [
        np.ones(1)
    ]
    length = mode(map(len, arrays))
    return to_unit_vectors(
        np.array([vector for vector in arrays if len(vector) == length]), length
    )


def _quantise_vectors(
    vectors: DataFrame, quantiser: Quantiser, clusters: DenseClusters
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = flatten(batch["embedding"])
        values = values.to_numpy()
        lengths = np.diff(offsets)
        unit_vectors = np.empty((len(lengths), len(quantiser.centre)))
        for length in np.unique(lengths):
            row_idx = np.flatnonzero(lengths == length)
            unit_vectors[row_idx] = to_unit_vectors(
                values[offsets[row_idx, None] + np.arange(length)],
                unit_vectors.shape[1],
            )
        keys, sketches = quantiser.encode(unit_vectors)
        cluster_ids = np.where(
            lengths == unit_vectors.shape[1], clusters.numbers(unit_vectors), NO_CLUSTER
        )
        return *batch.columns, lengths, cluster_ids, list(keys), *sketches.T

    vectors = vectors.select("node", "copies", "embedding")
    sketch_schema = ", ".join(f"{name} bigint" for name in _SKETCH_COLUMNS)
    return map_batches(
        vectors,
        encode_batch,
        f"{vectors.schema.toDDL()}, length int, crowd int, keys array<bigint>, {sketch_schema}",
    )


def _tiles(codes: DataFrame, part_rows: int) -> DataFrame:
    """Explode each code into one row per tile, where a tile is a (``low``, ``high``) pair of parts of a bucket.

    When a bucket is split, each dense cluster gets its own consecutive parts, which are not paired with each other.
    """
    entries = codes.select(
        "node",
        "length",
        "crowd",
        *_SKETCH_COLUMNS,
        posexplode("keys").alias("table", "key"),
    )
    bucket_window = Window.partitionBy(*_BUCKET_KEY)
    n_cluster_parts = ceil(F.count("*") / part_rows)
    splits = entries.groupBy(*_BUCKET_KEY, "crowd").agg(
        n_cluster_parts.alias("own_parts"),
        (
            F.sum(n_cluster_parts).over(bucket_window.orderBy("crowd"))
            - n_cluster_parts
        ).alias("first_part"),
        F.sum(n_cluster_parts).over(bucket_window).alias("parts"),
        when(col("crowd") != NO_CLUSTER, n_cluster_parts).alias("skipped"),
        (F.sum(F.count("*")).over(bucket_window) > part_rows).alias("is_cut"),
    )
    entries = entries.join(
        measured(splits.filter("is_cut")), [*_BUCKET_KEY, "crowd"], "left"
    )
    entries = entries.fillna(
        {"own_parts": 1, "first_part": 0, "parts": 1, "skipped": 0}
    )

    first_part = col("first_part")
    n_pairs = col("parts") - col("skipped")
    pair_idx = col("turn")
    entries = entries.filter(n_pairs > 0).withColumn(
        "turn", explode(sequence(lit(0), n_pairs - 1))
    )
    part = first_part + pmod(F.hash("node"), "own_parts")
    paired_part = when(pair_idx < first_part, pair_idx).otherwise(
        pair_idx + col("skipped")
    )
    return entries.withColumns(
        {
            "part": part,
            "low": least(part, paired_part),
            "high": greatest(part, paired_part),
        }
    )


def _build_comparison_mask(
    parts: np.ndarray, cluster_ids: np.ndarray, is_within_part: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs to compare in stacked tiles: all pairs in a single-part tile, else cross-part pairs.

    Self-pairs and pairs within the same dense cluster are always excluded.
    """
    is_cross_part = parts[:, :, None] != parts[:, None, :]
    no_shared_cluster = (cluster_ids[:, :, None] != cluster_ids[:, None, :]) | (
        cluster_ids == NO_CLUSTER
    )[:, :, None]
    return (
        (is_cross_part | is_within_part[:, None, None])
        & no_shared_cluster
        & ~np.eye(parts.shape[1], dtype=bool)
    )


def _collect_tile_members(entries: DataFrame, *fields: str) -> DataFrame:
    members = collect_list(struct("node", "part", "crowd", *fields)).alias("members")
    return entries.groupBy(*_TILE_KEY).agg(members).filter(size("members") > 1)


def _filter_by_sketch_distance(entries: DataFrame, radius: int) -> DataFrame:
    """Keep entries whose sketch is within Hamming distance ``radius`` of another sketch in the same tile."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        members, offsets = flatten(batch["members"])
        nodes, parts, cluster_ids, *sketch_words = (
            column.to_numpy() for column in members.flatten()
        )
        is_within_part = batch["low"].to_numpy() == batch["high"].to_numpy()
        is_candidate = np.zeros(len(nodes), bool)
        for tiles, member_idx in stack_rows_by_length(offsets):
            words = (word.view(np.uint64)[member_idx] for word in sketch_words)
            distances = sum(
                np.bitwise_count(word[:, :, None] ^ word[:, None, :]) for word in words
            )
            comparison_mask = _build_comparison_mask(
                parts[member_idx], cluster_ids[member_idx], is_within_part[tiles]
            )
            is_candidate[member_idx] = ((distances <= radius) & comparison_mask).any(
                axis=2
            )
        tiles, _ = RaggedArray(nodes, offsets).locate(np.flatnonzero(is_candidate))
        return (
            *batch.select(_TILE_KEY).take(tiles).columns,
            nodes[is_candidate],
            parts[is_candidate],
        )

    tile_schema = "length int, table int, key bigint, low int, high int"
    return map_batches(
        _collect_tile_members(entries, *_SKETCH_COLUMNS),
        filter_batch,
        f"{tile_schema}, node bigint, part int",
    )


def _find_links(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the linked row count (``links``) and local component root (``other``) per tile and linked ``node``.

    To avoid double counting, a pair is counted only in the first hash table where its keys match.
    """

    def find_batch_links(batch: pa.RecordBatch) -> Columns:
        members, offsets = flatten(batch["members"])
        nodes, parts, cluster_ids, copies = (
            members.field(name).to_numpy()
            for name in ("node", "part", "crowd", "copies")
        )
        keys = members.field("keys").flatten().to_numpy().reshape(len(nodes), -1)
        values, vector_offsets = flatten(members.field("embedding"))
        values, (lengths, tables, _, low, high) = values.to_numpy(), (
            batch[name].to_numpy() for name in _TILE_KEY
        )
        link_counts = np.zeros(len(nodes), np.int64)
        root_nodes = nodes.copy()
        for tiles, member_idx in stack_rows_by_length(
            offsets, lengths.astype(np.int64)
        ):
            adjacency = _build_comparison_mask(
                parts[member_idx], cluster_ids[member_idx], low[tiles] == high[tiles]
            )
            for table in range(tables[tiles].max()):
                key = keys[member_idx, table]
                adjacency &= (key[:, :, None] != key[:, None, :]) | (
                    tables[tiles] <= table
                )[:, None, None]
            vectors = rescale_vectors(
                values[vector_offsets[member_idx, None] + np.arange(lengths[tiles[0]])]
            )
            norms = np.linalg.norm(vectors, axis=2)
            adjacency &= (
                vectors
                @ vectors.transpose(0, 2, 1)
                / (norms[:, :, None] * norms[:, None, :])
                >= threshold
            )
            (tile, src, dst), tile_size = np.nonzero(adjacency), member_idx.shape[1]
            link_counts[member_idx] = np.einsum(
                "tij,tj->ti", adjacency, copies[member_idx]
            )
            root_idx = label_local_components(
                tile * tile_size + src, tile * tile_size + dst, member_idx.size
            )
            root_nodes[member_idx.ravel()] = nodes[member_idx.ravel()[root_idx]]
        return (
            nodes[link_counts > 0],
            root_nodes[link_counts > 0],
            link_counts[link_counts > 0],
        )

    tile_members = _collect_tile_members(candidates, "copies", "keys", "embedding")
    return map_batches(
        tile_members, find_batch_links, "node bigint, other bigint, links bigint"
    )


def _find_links_within_clusters(codes: DataFrame) -> DataFrame:
    """Return the intra-cluster links that ``_find_links`` skips, with the same schema.

    Cluster totals are safe to broadcast because there are fewer clusters than sampled vectors.
    """
    members = codes.filter(col("crowd") != NO_CLUSTER)
    cluster_totals = members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return members.join(broadcast(cluster_totals), "crowd").select(
        "node", "other", link_count
    )
