"""Detect near-duplicate texts with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007).

Two fingerprints within Hamming distance k differ in at most k blocks, however the bits are split
into blocks. Joining on every combination of all but k blocks therefore puts them in a common bucket.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, explode, lit
from xxhash import xxh64_intdigest

from strongroom.llm import corpus
from strongroom.llm.batches import (
    Columns,
    RaggedArray,
    flatten,
    map_batches,
    lengths_to_offsets,
    stack_rows_by_length,
)
from strongroom.llm.components import label_local_components, assign_component_ids
from strongroom.llm.words import Words
from strongroom.operators.joins import union_all
from strongroom.session import measured

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BUCKET_KEY = ["mask", "shared_bits"]


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``row_key`` and a 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Shingles are n-grams of
    ``shingle_words`` words, ASCII-lowercased and joined by single spaces. A text with fewer words
    forms one shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch["row_key"], _compute_majority_bits(
            _hash_shingles(batch["text"], shingle_words)
        )

    return map_batches(
        documents.select(corpus.row_key(), corpus.text()),
        fingerprint_batch,
        f"{corpus.ROW_KEY}, fingerprint bigint",
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_blocks: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated,
    then joined on ``key_blocks`` blocks at a time, in buckets of at most ``bucket_size``; neither
    setting affects the result. Texts with no words are linked like any others. Every row is returned,
    even if its id is null or duplicated. ``component_id`` is null only if all ids in the component
    are null; ``component`` distinguishes such groups.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("a bucket must be able to hold 2 ** max_distance fingerprints")
    fingerprints = measured(compute_fingerprints(documents, shingle_words))
    by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = measured(by_fingerprint.agg(F.min("row_key.doc_id").alias("first_id")))
    links = _find_verified_links(
        _build_candidate_buckets(nodes, max_distance, key_blocks, bucket_size),
        max_distance,
    )
    components = measured(
        assign_component_ids(nodes, links).withColumnRenamed("node", "fingerprint")
    )
    members = fingerprints.join(components, "fingerprint")
    return members.select(
        "row_key.doc_id", "fingerprint", "component_id", "component", "row_key"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum id from each ``near_duplicates`` component, preserving all columns."""
    components = near_duplicates(documents, shingle_words, max_distance)
    min_id_rows = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = min_id_rows.groupBy("component").agg(
        F.min("row_key").alias("row_key"), lit(True).alias("stays")
    )
    decisions = (
        components.groupBy("row_key").count().join(representatives, "row_key", "left")
    )
    # Most rows pass through. Only rows that are dropped or occur more than once need a decision.
    duplicate_decisions = measured(
        decisions.filter(col("stays").isNull() | (col("count") > 1)).select(
            "row_key", "stays"
        )
    )
    deduplicated = corpus.join_decisions(
        documents, duplicate_decisions.filter("stays"), "left_semi"
    ).dropDuplicates(["row_key"])
    return corpus.unwrap_documents(
        corpus.join_decisions(documents, duplicate_decisions, "left_anti").unionByName(
            deduplicated
        )
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    words = Words.find(RaggedArray.from_binary(pc.ascii_lower(texts)))
    lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    normalised = np.insert(words.letters, np.cumsum(lengths), ord(" ")).tobytes()
    starts = lengths_to_offsets(lengths + 1)
    shingle_counts = np.where(
        word_counts >= shingle_words,
        word_counts - shingle_words + 1,
        np.minimum(word_counts, 1),
    )
    offsets = lengths_to_offsets(shingle_counts)
    start_word = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], shingle_counts
    )
    end_word = start_word + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    spans = map(slice, memoryview(starts[start_word]), memoryview(starts[end_word] - 1))
    hashes = map(xxh64_intdigest, map(normalised.__getitem__, spans), repeat(_SEED))
    return RaggedArray(np.fromiter(hashes, "<u8", len(start_word)), offsets)


def _compute_majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, counted one byte at a time."""
    counts = np.diff(hashes.offsets)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_column in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _expand_mask(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Split the bits outside ``mask`` into blocks and extend it with each combination of ``key_blocks`` blocks."""
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -1 << 63)
        if not mask & bit
    ]
    num_blocks = max_distance + key_blocks
    blocks = [
        sum(
            free_bits[
                i
                * len(free_bits)
                // num_blocks : (i + 1)
                * len(free_bits)
                // num_blocks
            ]
        )
        for i in range(num_blocks)
    ]
    return [mask | sum(selected) for selected in combinations(blocks, key_blocks)]


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, key_blocks: int, bucket_size: int
) -> DataFrame:
    """Build buckets of at most ``bucket_size`` distinct fingerprints, such that every near-duplicate pair shares one.

    Oversized buckets are split by reapplying the pigeonhole principle to the unmasked bits. This
    terminates after a few iterations, because f unmasked bits allow at most 2 ** f members.
    """

    def add_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("node", explode(masks).alias("mask"))
        return masked.withColumn("shared_bits", col("node").bitwiseAND(col("mask")))

    masks = _expand_mask(0, max_distance, key_blocks)
    entries = add_bucket_keys(nodes, lit(masks).cast("array<bigint>"))
    final_entries = []
    while True:
        oversized = measured(
            entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > bucket_size)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        final_entries.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        expanded_masks = [(mask, _expand_mask(mask, max_distance, 1)) for mask in masks]
        expanded_masks = nodes.sparkSession.createDataFrame(
            expanded_masks, "mask bigint, wider array<bigint>"
        )
        entries_to_split = entries.join(oversized, _BUCKET_KEY, "left_semi").join(
            broadcast(expanded_masks), "mask"
        )
        entries = measured(add_bucket_keys(entries_to_split, col("wider")).distinct())
    buckets = (
        union_all([*final_entries, entries])
        .groupBy(*_BUCKET_KEY)
        .agg(collect_set("node").alias("nodes"))
    )
    return buckets.filter(F.size("nodes") > 1).select("nodes")


def _find_verified_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Check Hamming distances within each bucket and emit at most one link per member, preserving connectivity."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        members, offsets = flatten(batch["nodes"])
        members = members.to_numpy()
        representatives = members.copy()
        for _, indices in stack_rows_by_length(offsets):
            bits = members[indices].view(np.uint64)
            size = indices.shape[1]
            bucket, src, dst = np.nonzero(
                np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= max_distance
            )
            roots = label_local_components(
                bucket * size + src, bucket * size + dst, indices.size
            )
            representatives[indices.ravel()] = members[indices.ravel()[roots]]
        return (
            members[representatives != members],
            representatives[representatives != members],
        )

    return map_batches(buckets, verify_batch, "node bigint, other bigint")
