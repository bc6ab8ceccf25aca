"""Find and remove passages that are exact or near duplicates of text in a document with a lower id.

The search is a seed-chain-align pipeline:

1. Every short word n-gram is a seed, so each passage keeps some intact. Each seed is joined only to the first
   document that contains it, so the number of anchors is linear in the seed's frequency rather than quadratic.
2. The anchors of each document pair are chained, and the words along each chain are aligned. Seeds carry
   a fingerprint of their flanking words, so no words are fetched for a short chain that cannot be extended.
3. A passage has no usable chain if its seeds point to different documents that each contain only a fragment.
   So every unmatched full-length n-gram whose seeds are all anchored is looked up directly.
4. Segments that still have unresolved seeds (anchored but unmatched) are joined to other candidate sources:
   one per distinct segment, compared at every position. Only the rarest seeds of a chain are needed as join keys.
   Keys combine two seeds, plus a rare word if the seeds are frequent (see ``phrases``), to avoid an all-pairs
   join on boilerplate. A Bloom filter of the seeds prunes more pairs before any words are shuffled.
   Candidates for frequent seeds are processed in rounds of growing size. A segment drops out once all its seeds
   are matched, which avoids comparing all near duplicates with each other; one that stays unresolved is
   compared with every candidate that shares a key.

Steps that shuffle more data than the corpus size run in multiple passes, and intermediate results are dropped
once they are no longer needed, so disk usage stays a small multiple of the corpus size.

Every full-length exact duplicate is therefore found, regardless of what else is in the corpus. Words are split
on whitespace and compared without normalization, using 32-bit hashes for words and 64-bit hashes for n-grams.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import blake2b
from itertools import compress, groupby, pairwise
from math import ceil
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from strongroom.llm import chaining, corpus, flanks
from strongroom.llm.batches import (
    PACKED_BUCKET_SCHEMA,
    Columns,
    RaggedArray,
    flatten,
    collect_records,
    find_group_offsets,
    map_batches,
    map_buckets,
    map_partitions,
    lengths_to_offsets,
    pack_by_bucket,
    ranges,
    unpack_records,
)
from strongroom.llm.hashing import (
    HashFilter,
    is_in,
    probe_bloom_filters,
    mix64,
    hash_ngrams,
    build_bloom_filters,
)
from strongroom.llm.phrases import (
    FREQUENT_LEVEL,
    IN_DOUBT,
    MATCHED,
    TextLayout,
    Phrases,
    KeyFilter,
)
from strongroom.llm.words import WHITE_SPACE, Words
from strongroom.operators.joins import union_all
from strongroom.session import measured, scratch_tables

Materializer = Callable[[DataFrame], DataFrame]

_WORD_DTYPE = np.dtype("<u4")

# A text is keyed by ``doc`` (its id) and ``version`` (the high 32 bits of its hash). The ``place`` column
# packs the version and a word index into one value.
_TEXT_KEY = ["doc", "version"]
_LOW_32_MASK = (1 << 32) - 1
_NO_ID = (1 << 63) - 1
_OCCURRENCE_SCHEMA = "hash bigint, doc bigint, place bigint"
_MATCH_SCHEMA = "start bigint, end bigint, source_start bigint, source_end bigint, edits bigint, source bigint"

_SEED_DTYPE = np.dtype(
    [("hash", "<i8"), ("doc", "<i8"), ("place", "<i8"), ("flanks", "<i8")]
)
# ``shift`` is the source ``place`` minus the word index. It is constant along a copied span, so it compresses well.
_ANCHOR_DTYPE = np.dtype(
    [
        ("word", "<i4"),
        ("source", "<i8"),
        ("shift", "<i8"),
        ("level", "u1"),
        ("sides", "u1"),
    ]
)
_TEXT_ANCHOR_DTYPE = np.dtype(
    [("doc", "<i8"), ("version", "<i4"), ("anchor", f"V{_ANCHOR_DTYPE.itemsize}")]
)
_ANCHORS_SCHEMA = "doc bigint, version bigint, records binary"

_SEEDS_PER_BUCKET = 1 << 18
_PAIRS_PER_TASK = 1 << 15
_HOT_LEVEL = 8
# Counts at which a seed is a hot key that would skew its bucket: within one batch, or as reported by all batches.
_SWELLS_IN_BATCH, _SWELLS_IN_ALL = 1 << 9, 1 << 11
# Frequency levels (log2 of a seed's count) completed per round, so each round covers 16x as many candidates.
_LEVELS_PER_WAVE = 4
# Seeds of one origin first occur within this many words of a text. A wider window would group unrelated phrases.
_ORIGIN_WORDS = 8
# Each pass shuffles roughly the size of the hashed corpus or this many bytes, whichever is larger.
_MIN_TURN_BYTES = 32 << 20
# Approximate shuffle size of one anchor, join key or segment pair.
_ROW_BYTES = 32


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search parameters for duplicate passages.

    Every n-gram of ``seed_words`` words is a seed. Four is the longest n-gram that survives when every
    fifth word is changed. Seeds that are more than ``max_gap`` words apart are not chained.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    max_gap: int = 40

    def __post_init__(self) -> None:
        if self.min_seeds < 2:
            raise ValueError(
                "the shortest passage must keep two seeds, wherever its edits fall"
            )

    @cached_property
    def min_seeds(self) -> int:
        """The minimum number of seeds that a passage shares with its source."""
        return self.intact_runs(self.seed_words)

    @cached_property
    def min_span(self) -> float:
        """The minimum distance between the first and last seed of a chain that covers most of a passage."""
        return round(self.min_words * self.min_identity, 6) - self.seed_words

    def intact_runs(self, ngram_size: int) -> int:
        """Return the minimum number of n-grams a passage shares with its source. An edit breaks up to ``ngram_size``."""
        max_broken = ngram_size * self.min_words * (1 - self.min_identity)
        return ceil(round(self.min_words - ngram_size + 1 - max_broken, 6))


@dataclass(frozen=True)
class _HashedCorpus:
    """The materialized word hashes of a corpus, and their size in bytes."""

    rows: DataFrame
    size: int

    def turns(self, shuffle_bytes: int) -> list[Callable[..., Column]]:
        """Split a shuffle into hash-partitioned passes, returning one row predicate on key columns per pass."""
        num_passes = shuffle_bytes // max(self.size, _MIN_TURN_BYTES) + 1
        return [
            lambda *key_cols, pass_idx=pass_idx: pmod(
                xxhash64(*key_cols), lit(num_passes)
            )
            == pass_idx
            for pass_idx in range(num_passes)
        ]


class _Excerpt(NamedTuple):
    """The ``words`` of a ``source`` starting at index ``first``, with the positions of its ``chains`` in both texts."""

    source: int
    first: int
    words: np.ndarray
    chains: list[tuple[list[int], list[int]]]


def find_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per duplicate passage. Documents without duplicates produce no rows.

    Words ``start`` to ``end`` of ``doc_id`` (zero-based, end exclusive) match words ``source_start`` to
    ``source_end`` of ``source_doc_id`` with ``edits`` edits. Passages of a document may overlap. Repeats
    within one document, or between rows that share an id, are ignored, and duplicate rows count once.
    A null id sorts last. A null text is treated as empty.
    """
    with scratch_tables(documents.sparkSession) as store:
        hashed_df = store(_hash_words(documents).dropDuplicates(_TEXT_KEY))
        texts = _HashedCorpus(hashed_df, _sum_column(hashed_df, length("words")))
        chains = _build_initial_chains(texts, search, store)
        matches = _find_initial_matches(chains, texts, search, store)
        matches = _drop_redundant_matches(
            _add_remaining_matches(chains, matches, texts, search, store)
        )
        return measured(
            matches.select(*_TEXT_KEY, inline("matches")).select(
                nullif("doc", lit(_NO_ID)).alias("doc_id"),
                "start",
                "end",
                col("source").alias("source_doc_id"),
                "source_start",
                "source_end",
                "edits",
                "version",
            )
        )


def remove_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove the passages found by ``find_passages`` from each text, preserving all other columns.

    The first document that contains a passage keeps it. Rows with all their words removed are dropped.
    Rows with nothing to remove are unchanged, including those with null or empty text.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_spans(text, text_spans) if text_spans else None
                for text, text_spans in rows
            ],
            pa.string(),
        )

    passages_by_row = find_passages(documents, search).groupBy(
        struct("doc_id", "version").alias("row_key")
    )
    spans_df = measured(
        passages_by_row.agg(
            sort_array(collect_list(array("start", "end"))).alias("spans")
        )
    )
    join_key = struct(corpus.doc_id(), _text_version()).alias("row_key")
    joined_df = corpus.join_decisions(documents, spans_df, "left", join_key)
    remaining_text = remove_spans_udf(
        when(col("spans").isNotNull(), corpus.text("document.text")), "spans"
    )
    # Drop empty texts with explode: Spark would push a filter below the projection and evaluate the UDF twice.
    non_empty_text = explode(array_remove(array(remaining_text), ""))
    return corpus.unwrap_documents(
        joined_df.select("document", non_empty_text.alias("rest")), "rest"
    )


def _find_initial_matches(
    chains: DataFrame, texts: _HashedCorpus, search: SearchConfig, store: Materializer
) -> DataFrame:
    """Return one row per match found by chain alignment or exact n-gram lookup."""
    # Excerpts of the same source overlap, so they compress to about half their size.
    passes = texts.turns(
        texts.size + _sum_column(chains, col("count")) * _WORD_DTYPE.itemsize // 2
    )
    aligned_df = union_all(
        [
            store(_aligned(chains.filter(in_pass(*_TEXT_KEY)), texts.rows, search))
            for in_pass in passes
        ]
    )
    matches = aligned_df.select(*_TEXT_KEY, "matches").unionByName(
        store(_look_up_unresolved_runs(aligned_df, texts.rows, search, store))
    )
    return matches.select(*_TEXT_KEY, inline("matches"))


def _add_remaining_matches(
    chains: DataFrame,
    matches: DataFrame,
    texts: _HashedCorpus,
    search: SearchConfig,
    store: Materializer,
) -> DataFrame:
    """Extend ``matches`` by aligning unresolved segments with other source segments that share their seeds."""
    with scratch_tables(chains.sparkSession) as store_temp:

        def materialize_segments(df: DataFrame, key_filter: KeyFilter) -> DataFrame:
            passes = texts.turns(texts.size)
            pass_dfs = (
                df.filter(in_pass(*_TEXT_KEY)).join(
                    texts.rows.filter(in_pass(*_TEXT_KEY)), _TEXT_KEY
                )
                for in_pass in passes
            )
            base_id = monotonically_increasing_id() * len(passes)
            segment_dfs = (
                _stretches(pass_df, search, key_filter) for pass_df in pass_dfs
            )
            return union_all(
                store_temp(segment_df.withColumn("id", base_id + pass_idx))
                for pass_idx, segment_df in enumerate(segment_dfs)
            )

        # Force a sort-merge join: these rows compress so well that Spark would broadcast far too many.
        text_seeds = (
            chains.filter(col("levels").isNotNull())
            .select(*_TEXT_KEY, "anchored", "levels", "origins")
            .hint("merge")
        )
        matched_spans = matches.groupBy(*_TEXT_KEY).agg(
            collect_list(array("start", "end")).alias("spans")
        )
        unresolved_segments = materialize_segments(
            text_seeds.join(matched_spans, _TEXT_KEY, "left").hint("merge"),
            partial(np.zeros_like, dtype=bool),
        )
        if unresolved_segments.isEmpty():
            return matches
        query_key_filter = HashFilter(
            unresolved_segments.select(explode("seeks").alias("hash")), "hash"
        )
        source_segments, round_num = (
            materialize_segments(text_seeds.drop("anchored"), query_key_filter.passes),
            1,
        )
        while not unresolved_segments.isEmpty():
            candidates = source_segments.filter(
                _is_holder_by_wave(round_num) & ~_is_holder_by_wave(round_num - 1)
            )
            pairs = _find_candidate_pairs(
                unresolved_segments, candidates, texts, search, store_temp
            )
            if not pairs.isEmpty():
                matches = matches.unionByName(
                    _match_candidate_pairs(pairs, texts, search, store)
                )
            unresolved_segments = store_temp(
                _filter_unresolved(
                    unresolved_segments.filter(
                        col("level") > round_num * _LEVELS_PER_WAVE
                    ),
                    matches,
                    search,
                )
            )
            round_num += 1
        return matches


def _is_holder_by_wave(round_num: int) -> Column:
    """Return whether a segment is sampled as a candidate source by ``round_num``. Identical segments share a round."""
    sample_fraction = (
        F.pow(2, round_num * _LEVELS_PER_WAVE - col("level")) if round_num else lit(0.0)
    )
    return crc32("digest") < sample_fraction * (1 << 32)


def _filter_unresolved(
    sought: DataFrame, matches: DataFrame, search: SearchConfig
) -> DataFrame:
    """Filter ``doubts`` to the seeds that still have an unmatched word, and drop segments with none left."""

    def is_unmatched(word_idx: Column) -> Column:
        return col("spans").isNull() | ~exists(
            "spans", lambda span: (span.start <= word_idx) & (word_idx < span.end)
        )

    matched_spans = matches.groupBy(*_TEXT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    unresolved_seeds = F.filter(
        "doubts",
        lambda seed: exists(sequence(seed, seed + search.seed_words - 1), is_unmatched),
    )
    return (
        sought.join(matched_spans, _TEXT_KEY, "left")
        .withColumn("doubts", unresolved_seeds)
        .filter(F.size("doubts") > 0)
        .drop("spans")
    )


def _find_candidate_pairs(
    sought: DataFrame,
    held: DataFrame,
    texts: _HashedCorpus,
    search: SearchConfig,
    store: Materializer,
) -> DataFrame:
    """Return pairs of a query segment (``own``, with its ``doubts``) and a source segment (``other``) that may match."""
    with scratch_tables(sought.sparkSession) as store_temp:
        passes = texts.turns(
            (_sum_column(sought, F.size("seeks")) + _sum_column(held, F.size("keys")))
            * _ROW_BYTES
        )
        pair_dfs = [
            store_temp(_join_candidate_sources(sought, held, in_pass))
            for in_pass in passes
        ]
        pairs = _promising(
            store_temp(union_all(pair_dfs).distinct()) if pair_dfs[1:] else pair_dfs[0],
            sought,
            held,
            texts,
            search,
            store_temp,
        )
        location = struct(*_TEXT_KEY, "first", "count")
        query_df = sought.select(
            col("id").alias("own_id"), location.alias("own"), "doubts"
        )
        source_df = held.select(col("id").alias("other_id"), location.alias("other"))
        return store(
            pairs.join(source_df, "other_id")
            .join(query_df, "own_id")
            .select("own", "other", "doubts")
        )


def _match_candidate_pairs(
    pairs: DataFrame, texts: _HashedCorpus, search: SearchConfig, store: Materializer
) -> DataFrame:
    """Return one row per match between paired segments. The source segment's words are shuffled twice."""
    words_per_pair = (
        col("own.count") + 2 * col("other.count").cast("bigint") + 6 * search.min_words
    )
    passes = texts.turns(_sum_column(pairs, words_per_pair) * _WORD_DTYPE.itemsize)
    with scratch_tables(pairs.sparkSession) as store_temp:
        text_keys = store_temp(
            pairs.select(inline(array("own", "other"))).select(*_TEXT_KEY).distinct()
        )
        paired_texts = texts.rows.join(text_keys, _TEXT_KEY, "left_semi")
        return union_all(
            [
                store(
                    _realigned(
                        pairs.filter(in_pass("own", "other")), paired_texts, search
                    )
                )
                for in_pass in passes
            ]
        )


def _sum_column(df: DataFrame, amount: Column) -> int:
    return df.agg(F.sum(amount)).first()[0] or 0


def _text_version() -> Column:
    return xxhash64(corpus.text()).bitwiseAND(~_LOW_32_MASK).alias("version")


def _hash_words(documents: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.find(RaggedArray.from_binary(batch["text"]))
        return (
            batch["doc"],
            batch["version"],
            RaggedArray(words.hashes().astype(_WORD_DTYPE), words.offsets).to_binary(),
        )

    texts = documents.select(
        coalesce(corpus.doc_id(), lit(_NO_ID)).alias("doc"),
        _text_version(),
        corpus.text(),
    )
    return map_batches(texts, hash_batch, "doc bigint, version bigint, words binary")


def _ngram_start_mask(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Return a mask of the n-grams in a batch that do not cross a text boundary."""
    mask = np.ones(len(words.values), bool)
    mask[
        ranges(
            np.maximum(words.offsets[1:] - ngram_size + 1, words.offsets[:-1]),
            words.offsets[1:],
        )[1]
    ] = False
    return mask[: max(len(mask) - ngram_size + 1, 0)]


def _build_occurrences(
    batch: pa.RecordBatch, words: RaggedArray, hashes: np.ndarray, indices: np.ndarray
) -> Columns:
    rows, positions = words.locate(indices)
    return (
        hashes[indices],
        batch["doc"].to_numpy()[rows],
        batch["version"].to_numpy()[rows] + positions,
    )


def _find_first_occurrences(held: DataFrame, *extra_cols: str) -> DataFrame:
    """For each ``hash`` in multiple documents, return the lowest id, its ``place`` and ``extra_cols``, and the total count.

    Hot keys are reduced by partial aggregation here, and split by adaptive query execution in joins.
    """
    first_occurrences = held.groupBy("hash").agg(
        F.min("doc").alias("source"),
        *(
            min_by(name, "doc").alias(f"source_{name}")
            for name in ("place", *extra_cols)
        ),
        F.max("doc").alias("last"),
        F.count("*").alias("occurrences"),
    )
    return first_occurrences.filter(col("source") < col("last")).drop("last")


def _group_anchors_by_text(anchors: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each text's occurrences, already joined to their first documents, into an unordered ``anchors`` array."""
    anchor = struct(
        col("place").bitwiseAND(_LOW_32_MASK).alias("word"),
        "source",
        "source_place",
        *extra_cols,
    )
    by_text = anchors.groupBy(
        "doc", col("place").bitwiseAND(~_LOW_32_MASK).alias("version")
    )
    return by_text.agg(collect_list(anchor).alias("anchors"))


def _iter_anchor_lists(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    anchors, offsets = flatten(batch["anchors"])
    anchors = RaggedArray(np.column_stack(anchors.flatten()), offsets)
    for row, (doc, version) in enumerate(
        zip(batch["doc"].to_pylist(), batch["version"].to_pylist())
    ):
        text_anchors = anchors.row(row)
        yield doc, version, text_anchors[text_anchors[:, 0].argsort()]


def _to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype))


def _build_repeated_seed_filters(
    texts: DataFrame, buckets: int, search: SearchConfig
) -> tuple[HashFilter, HashFilter, int]:
    """Return filters for repeated seeds and for hot seeds, and the approximate number of repeated occurrences.

    Most seeds occur only once, and so cost just four bytes of shuffle each.
    """

    def bucket_seeds(batch: pa.RecordBatch) -> Columns:
        hashes = hash_ngrams(
            RaggedArray.from_binary(batch["words"], _WORD_DTYPE).values,
            search.seed_words,
        )
        keys = np.sort(
            (hashes >> 32 & _LOW_32_MASK) * buckets & ~_LOW_32_MASK
            | hashes & _LOW_32_MASK
        )
        # Each bucket has a companion bucket for the seeds that are already known to be hot.
        hot_keys = _values_with_min_count(keys, _SWELLS_IN_BATCH) + (buckets << 32)
        keys = np.concatenate(
            [keys[:2], keys[2:][keys[2:] != keys[:-2]], hot_keys.repeat(2)]
        )
        offsets = find_group_offsets(keys >> 32)
        return (
            keys[offsets[:-1]] >> 32,
            RaggedArray(keys.astype(_WORD_DTYPE), offsets).to_binary(),
        )

    def count_repeated_keys(bucket: int, keys: np.ndarray) -> Columns:
        keys = np.sort(keys)
        repeated, counts = np.unique(
            keys[1:][keys[1:] == keys[:-1]], return_counts=True
        )
        return (
            repeated.astype(np.int64),
            counts + 1,
            (counts >= _SWELLS_IN_ALL) | (bucket >= buckets),
        )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        keys = map(unpack_records(batch, _WORD_DTYPE).row, range(batch.num_rows))
        return list(
            map(
                np.concatenate,
                zip(*map(count_repeated_keys, batch["bucket"].to_pylist(), keys)),
            )
        )

    counts_schema = "hash bigint, count bigint, swells boolean"
    with scratch_tables(texts.sparkSession) as store_temp:
        seed_counts = store_temp(
            map_batches(
                collect_records(
                    map_batches(texts, bucket_seeds, PACKED_BUCKET_SCHEMA), "bucket"
                ),
                count_batch,
                counts_schema,
            )
        )
        return (
            HashFilter(seed_counts, "hash"),
            HashFilter(seed_counts.filter("swells"), "hash"),
            _sum_column(seed_counts, col("count")),
        )


def _values_with_min_count(sorted_values: np.ndarray, min_count: int) -> np.ndarray:
    shifted = sorted_values[min_count - 1 :]
    return np.unique(shifted[shifted == sorted_values[: len(shifted)]])


def _build_initial_chains(
    texts: _HashedCorpus, search: SearchConfig, store: Materializer
) -> DataFrame:
    """Build chains for all texts by joining each seed shared between documents to its first document.

    Seeds are shuffled to hash buckets as packed records. Hot seeds would skew a bucket, so they use a row-level join.
    """
    buckets = texts.size // _WORD_DTYPE.itemsize // _SEEDS_PER_BUCKET + 1
    repeated_filter, hot_filter, num_repeated = _build_repeated_seed_filters(
        texts.rows, buckets, search
    )
    num_passes = len(texts.turns(num_repeated * _SEED_DTYPE.itemsize))

    def extract_seeds(
        batch: pa.RecordBatch, select_indices: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        words = RaggedArray.from_binary(batch["words"], _WORD_DTYPE)
        hashes = hash_ngrams(words.values, search.seed_words)
        indices = select_indices(hashes)
        indices = indices[_ngram_start_mask(words, search.seed_words)[indices]]
        return *_build_occurrences(
            batch, words, hashes, indices
        ), flanks.compute_fingerprints(words.values, indices, search.seed_words)

    def extract_hot_seeds(batch: pa.RecordBatch) -> Columns:
        return extract_seeds(
            batch, lambda hashes: np.flatnonzero(hot_filter.passes(hashes))
        )

    def pack_seeds(batch: pa.RecordBatch, pass_idx: int) -> Columns:
        def select_indices(hashes: np.ndarray) -> np.ndarray:
            indices = np.flatnonzero(
                (hashes & _LOW_32_MASK) * num_passes >> 32 == pass_idx
            )
            indices = indices[repeated_filter.passes(hashes[indices])]
            return indices[~hot_filter.passes(hashes[indices])]

        records = _to_records(_SEED_DTYPE, *extract_seeds(batch, select_indices))
        return pack_by_bucket(
            records, (records["hash"] >> 32 & _LOW_32_MASK) * buckets_per_pass >> 32
        )

    buckets_per_pass = ceil(buckets / num_passes)
    with scratch_tables(texts.rows.sparkSession) as store_temp:
        packed_dfs = (
            map_batches(
                texts.rows, partial(pack_seeds, pass_idx=pass_idx), PACKED_BUCKET_SCHEMA
            )
            for pass_idx in range(num_passes)
        )
        anchor_dfs = [
            store_temp(_find_anchors_in_buckets(packed_df, buckets_per_pass))
            for packed_df in packed_dfs
        ]
        anchor_dfs.append(
            _find_anchors_by_join(
                store_temp(
                    map_batches(
                        texts.rows,
                        extract_hot_seeds,
                        f"{_OCCURRENCE_SCHEMA}, flanks bigint",
                    )
                )
            )
        )
        return store(
            _build_chains(collect_records(union_all(anchor_dfs), *_TEXT_KEY), search)
        )


def _find_anchors_in_buckets(packed_seeds: DataFrame, buckets: int) -> DataFrame:
    """Find each text's anchors in ``packed_seeds``, regrouping them by text through ``buckets`` hash buckets."""

    def find_anchors(seeds: np.ndarray) -> Columns:
        seeds = seeds.take(seeds["hash"].argsort())
        doc = seeds["doc"].copy()
        place = seeds["place"].copy()
        offsets = find_group_offsets(seeds["hash"])
        starts, counts = offsets[:-1], np.diff(offsets)
        min_doc = np.minimum.reduceat(doc, starts)
        max_doc = np.maximum.reduceat(doc, starts)
        in_first_doc = doc == min_doc.repeat(counts)
        source_place = np.maximum.reduceat(
            np.where(in_first_doc, place, ~_NO_ID), starts
        )
        source_idx = np.flatnonzero(
            in_first_doc & (place == source_place.repeat(counts))
        ).repeat(counts)
        word_idx = place & _LOW_32_MASK
        duplicate_idx = np.flatnonzero(~in_first_doc)
        sides = np.zeros(len(seeds), np.uint8)
        sides[duplicate_idx] = flanks.matching_sides_numpy(
            seeds["flanks"][duplicate_idx], seeds["flanks"][source_idx[duplicate_idx]]
        )
        shift = place[source_idx] - word_idx
        level = np.log2(counts).astype(np.uint8).repeat(counts)
        shared_idx = np.flatnonzero((min_doc < max_doc).repeat(counts))
        anchors = _build_text_anchors(
            doc, place >> 32, word_idx, doc[source_idx], shift, level, sides
        ).take(shared_idx)
        return pack_by_bucket(
            anchors, (mix64(anchors["doc"] + anchors["version"]) >> 32) * buckets >> 32
        )

    return map_buckets(
        map_buckets(packed_seeds, _SEED_DTYPE, find_anchors, PACKED_BUCKET_SCHEMA),
        _TEXT_ANCHOR_DTYPE,
        _pack_anchors_by_text,
        _ANCHORS_SCHEMA,
    )


def _find_anchors_by_join(seeds: DataFrame) -> DataFrame:
    """Find each text's anchors with a row-level join that tolerates hot ``seeds``. A text may produce several rows."""

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        return _pack_anchors_by_text(
            _build_text_anchors(*(column.to_numpy() for column in batch.columns))
        )

    word_idx = col("place").bitwiseAND(_LOW_32_MASK)
    anchors = seeds.join(_find_first_occurrences(seeds, "flanks"), "hash").select(
        "doc",
        shiftright("place", 32).alias("version"),
        word_idx.alias("word"),
        "source",
        (col("source_place") - word_idx).alias("shift"),
        floor(log2("occurrences")).alias("level"),
        flanks.matching_sides("flanks", "source_flanks").alias("sides"),
    )
    return map_batches(anchors, pack_batch, _ANCHORS_SCHEMA)


def _build_text_anchors(
    doc: np.ndarray, version: np.ndarray, *anchor_fields: np.ndarray
) -> np.ndarray:
    return _to_records(
        _TEXT_ANCHOR_DTYPE,
        doc,
        version,
        _to_records(_ANCHOR_DTYPE, *anchor_fields).view(_TEXT_ANCHOR_DTYPE["anchor"]),
    )


def _pack_anchors_by_text(anchors: np.ndarray) -> Columns:
    anchors = anchors.take(
        (mix64(anchors["doc"]).view(np.int64) + anchors["version"]).argsort()
    )
    offsets = find_group_offsets(anchors["doc"], anchors["version"])
    doc, version = (anchors[name][offsets[:-1]].astype(np.int64) for name in _TEXT_KEY)
    return (
        doc,
        version << 32,
        RaggedArray(anchors["anchor"].copy(), offsets).to_binary(),
    )


def _build_chains(anchors_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per text and source excerpt, with the chains (even single anchors) that can extend over it.

    Each text also gets a self-referencing row that covers all its words, with an ``anchored`` flag per seed.
    That row also holds the seeds' frequency ``levels`` (one byte each, 0 for seeds unique to the text)
    and the ``origins`` of its shared seeds.
    """

    def iter_excerpt_requests(batch: pa.RecordBatch) -> Iterator[tuple]:
        anchors, offsets = unpack_records(batch, _ANCHOR_DTYPE)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        starts = lengths_to_offsets(
            np.maximum.reduceat(anchors["word"], offsets[:-1]) + 1
        )
        positions = starts[rows] + anchors["word"]
        has_earlier_source = anchors["source"] < batch["doc"].to_numpy()[rows]
        is_anchored, levels, anchor_idx = (
            np.zeros(starts[-1], dtype) for dtype in (bool, np.uint8, np.int32)
        )
        is_anchored[positions], levels[positions], anchor_idx[positions] = (
            has_earlier_source,
            anchors["level"],
            np.arange(len(anchors)),
        )
        text_keys = list(zip(batch["doc"].to_pylist(), batch["version"].to_pylist()))
        origin_window = (
            anchors["shift"] + anchors["word"]
        ) // _ORIGIN_WORDS * _ORIGIN_WORDS + anchors["level"]
        origins = mix64(mix64(anchors["source"]).view(np.int64) + origin_window).astype(
            _WORD_DTYPE
        )[anchor_idx[levels > 0]]
        columns = (
            RaggedArray(is_anchored, starts),
            RaggedArray(levels, starts),
            RaggedArray(origins, offsets),
        )
        for text_key, *seed_fields in zip(
            text_keys, *(column.to_binary().to_pylist() for column in columns)
        ):
            yield *text_key, *text_key, 0, None, [], [], *seed_fields
        order = anchor_idx[is_anchored]
        chains_by_excerpt = defaultdict(list)
        for row, *source_key, query_positions, source_positions in _iter_viable_chains(
            anchors.take(order), rows[order], search
        ):
            start = max(source_positions[0] - search.min_words, 0)
            num_words = (
                source_positions[-1] + search.seed_words + search.min_words - start
            )
            chains_by_excerpt[*text_keys[row], *source_key, start, num_words].append(
                (query_positions, source_positions)
            )
        for excerpt_key, chains in chains_by_excerpt.items():
            yield *excerpt_key, *zip(*chains), None, None, None

    source_schema = "source bigint, source_version bigint, first int, count int"
    seeds_schema = "here array<array<int>>, there array<array<int>>, anchored binary, levels binary, origins binary"
    schema = f"doc bigint, version bigint, {source_schema}, {seeds_schema}"
    return map_batches(
        anchors_df, lambda batch: list(zip(*iter_excerpt_requests(batch))), schema
    )


def _iter_viable_chains(
    anchors: np.ndarray, rows: np.ndarray, search: SearchConfig
) -> Iterator[tuple]:
    """Yield the row, source key and positions of each viable chain. ``anchors`` must be sorted by row and word index.

    A chain cannot become a match if fewer than ``min_seeds`` of the seeds within its range occur in lower ids,
    or if it is too short and cannot be extended at either end.
    """
    anchor_keys = (rows << 32) + anchors["word"]
    margin = search.seed_words + search.min_words
    is_consecutive = (
        (np.diff(anchor_keys) == 1)
        & (np.diff(anchors["source"]) == 0)
        & (np.diff(anchors["shift"]) == 0)
    )
    thinned_idx = np.flatnonzero(
        _thin_anchor_runs(anchors["word"], is_consecutive, search)
    )
    anchors, rows = anchors.take(thinned_idx), rows[thinned_idx]
    versions = anchors["shift"] + anchors["word"] & ~_LOW_32_MASK
    order = np.lexsort((versions, anchors["source"], rows))
    anchors, rows, versions = anchors.take(order), rows[order], versions[order]
    query_positions, sources, shifts, sides = (
        anchors[name] for name in ("word", "source", "shift", "sides")
    )
    window_starts, window_ends = (
        anchor_keys.searchsorted((rows << 32) + query_positions + delta)
        for delta in (-margin, margin)
    )

    def is_viable(
        first: np.ndarray, last: np.ndarray, same_diagonal: np.ndarray
    ) -> np.ndarray:
        cannot_extend = (sides[first] & flanks.BEFORE | sides[last] & flanks.AFTER) == 0
        too_short = (
            cannot_extend
            & same_diagonal
            & (
                query_positions[last] + search.seed_words - query_positions[first]
                < search.min_words
            )
        )
        return ~too_short & (
            window_ends[last] - window_starts[first] >= search.min_seeds
        )

    # Most sources share only a few words by chance, so prune them before chaining their anchors.
    offsets = find_group_offsets(rows, sources, versions)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    shift_changes = lengths_to_offsets(np.diff(shifts) != 0)
    viable_mask = is_viable(
        first_idx, last_idx, shift_changes[first_idx] == shift_changes[last_idx]
    )
    source_positions = shifts + query_positions & _LOW_32_MASK
    candidates = []
    for low, high in zip(
        first_idx[viable_mask].tolist(), (last_idx[viable_mask] + 1).tolist()
    ):
        group_positions = query_positions[low:high].tolist()
        for chain in chaining.chains(
            list(zip(group_positions, source_positions[low:high].tolist())),
            search.max_gap,
        ):
            endpoints = low + bisect_left(
                group_positions, chain[0][0]
            ), low + bisect_left(group_positions, chain[-1][0])
            candidates.append(
                (
                    *endpoints,
                    len({source_pos - query_pos for query_pos, source_pos in chain})
                    == 1,
                    chain,
                )
            )
    if candidates:
        *chain_fields, chains = zip(*candidates)
        first_idx, last_idx, same_diagonal = map(np.array, chain_fields)
        keyed_chains = zip(
            rows[first_idx].tolist(),
            sources[first_idx].tolist(),
            versions[first_idx].tolist(),
            chains,
        )
        for *chain_key, chain in compress(
            keyed_chains, is_viable(first_idx, last_idx, same_diagonal).tolist()
        ):
            yield *chain_key, *zip(*chain)


def _thin_anchor_runs(
    positions: np.ndarray, is_consecutive: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """Return a mask that keeps the endpoints of each run of consecutive anchors, and enough others to chain them."""
    is_interior = np.zeros(len(positions), bool)
    is_interior[1:-1] = is_consecutive[:-1] & is_consecutive[1:]
    return ~is_interior | (positions % max(search.max_gap // 3, 1) == 0)


def _has_enough_overlap(
    words: RaggedArray,
    other_words: RaggedArray,
    other_rows: np.ndarray,
    search: SearchConfig,
) -> np.ndarray:
    """Return whether each row of ``words`` may share enough short n-grams with its row of ``other_words`` to match."""
    ngram_size = max(search.seed_words - 1, 1)

    def hash_row_ngrams(rows: RaggedArray, row_ids: np.ndarray) -> np.ndarray:
        return hash_ngrams(
            np.pad(rows.values, (0, ngram_size - 1)), ngram_size
        ) + np.repeat(row_ids, np.diff(rows.offsets))

    bitmap = np.zeros(1 << min(len(other_words.values).bit_length() + 4, 26), bool)
    bitmap[
        hash_row_ngrams(other_words, np.arange(len(other_words.offsets) - 1))
        & (len(bitmap) - 1)
    ] = True
    cumulative_hits = lengths_to_offsets(
        bitmap[hash_row_ngrams(words, other_rows) & (len(bitmap) - 1)]
    )
    return np.diff(cumulative_hits[words.offsets]) >= search.intact_runs(ngram_size)


def _filter_alignable_chains(
    words: np.ndarray, parts: list[_Excerpt], search: SearchConfig
) -> Iterator[tuple]:
    """Yield each excerpt's chains. If it has more than two, skip single anchors that cannot extend to full length.

    A single anchor extends only over shared n-grams that are close together in both texts. Highly repetitive
    text has such an anchor at every word.
    """
    ngram_size = min(search.seed_words, chaining.RESUME_WORDS)
    ngrams = None

    def get_max_extent(is_shared: np.ndarray, positions: np.ndarray) -> np.ndarray:
        starts = is_shared.nonzero()[0]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] - starts[:-1] > chaining.MAX_SKIP + ngram_size
        first_positions = starts[is_boundary[:-1]]
        last_positions = starts[is_boundary[1:]]
        return (last_positions + ngram_size - first_positions)[
            last_positions.searchsorted(positions)
        ]

    for excerpt in parts:
        chains = excerpt.chains
        if len(chains) > 2:
            ngrams = hash_ngrams(words, ngram_size) if ngrams is None else ngrams
            query_starts, source_starts = np.array(
                [
                    (query_positions[0], source_positions[0])
                    for query_positions, source_positions in chains
                ]
            ).T
            low = max(query_starts.min() - search.min_words, 0)
            high = query_starts.max() + search.min_words + search.seed_words
            query_ngrams = ngrams[low:high]
            source_ngrams = hash_ngrams(excerpt.words, ngram_size)
            extendable = (
                get_max_extent(is_in(query_ngrams, source_ngrams), query_starts - low)
                >= search.min_words
            )
            if extendable.any():
                extendable &= (
                    get_max_extent(
                        is_in(source_ngrams, query_ngrams),
                        source_starts - excerpt.first,
                    )
                    >= search.min_span + search.seed_words
                )
            chains = [
                chain
                for chain, can_extend in zip(chains, extendable.tolist())
                if can_extend or len(chain[0]) > 1
            ]
        yield from ((*chain, excerpt) for chain in chains)


def _build_excerpts(parts: pa.StructArray) -> list[_Excerpt]:
    def split(items: list, offsets: np.ndarray) -> list[list]:
        return [items[low:high] for low, high in pairwise(offsets.tolist())]

    (query_positions, offsets), (source_positions, _) = flatten(
        parts.field("here")
    ), flatten(parts.field("there"))
    position_lists = (
        split(positions.to_numpy().tolist(), bounds)
        for positions, bounds in map(flatten, (query_positions, source_positions))
    )
    sources, starts = (
        parts.field(name).to_numpy().tolist() for name in ("source", "first")
    )
    words = map(
        RaggedArray.from_binary(parts.field("words"), _WORD_DTYPE).row,
        range(len(parts)),
    )
    return list(
        map(
            _Excerpt, sources, starts, words, split(list(zip(*position_lists)), offsets)
        )
    )


def _aligned(chains: DataFrame, texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Align each text's chains. Return its ``matches``, and the ``hashes`` and ``places`` of its unresolved n-grams."""

    def align_chain(
        words: np.ndarray,
        query_positions: list[int],
        source_positions: list[int],
        excerpt: _Excerpt,
    ) -> Iterator[tuple]:
        start = max(query_positions[0] - search.min_words, 0)
        query_words = words[
            start : query_positions[-1] + search.seed_words + search.min_words
        ].tolist()
        anchors = [
            (query_pos - start, source_pos - excerpt.first)
            for query_pos, source_pos in zip(query_positions, source_positions)
        ]
        for match in chaining.align(
            query_words,
            excerpt.words.tolist(),
            anchors,
            search.min_words,
            search.min_identity,
        ):
            yield *map(
                add, match, (start, start, excerpt.first, excerpt.first, 0)
            ), excerpt.source

    def align_text(
        doc: int,
        version: int,
        words: np.ndarray,
        anchored_flags: bytes,
        parts: list[_Excerpt],
    ) -> tuple:
        matches = []
        is_unmatched = np.ones(len(words), bool)
        alignable_chains = sorted(
            _filter_alignable_chains(words, parts, search),
            key=lambda chain: (-len(chain[0]), chain[0][0]),
        )
        for query_positions, source_positions, excerpt in alignable_chains:
            if (
                len(query_positions) > 1
                or not matches
                or is_unmatched[
                    query_positions[0] : query_positions[0] + search.seed_words
                ].any()
            ):
                for match in align_chain(
                    words, query_positions, source_positions, excerpt
                ):
                    matches.append(match)
                    is_unmatched[match[0] : match[1]] = False
        hashes = places = []
        if _has_anchored_run(anchored_flags, search) and is_unmatched.any():
            unresolved_starts = _find_unresolved_runs(
                words,
                np.flatnonzero(np.frombuffer(anchored_flags, bool)),
                is_unmatched,
                search,
            )
            if len(unresolved_starts):
                hashes = hash_ngrams(words, search.min_words)[unresolved_starts]
                places = version + unresolved_starts
        return doc, version, _find_minimal_cover(matches), hashes, places

    def align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        parts, offsets = flatten(batch["parts"])
        is_query = parts.field("anchored").is_valid()
        words = parts.field("words")
        is_source = ~is_query.to_numpy(zero_copy_only=False)
        excerpts, query_words = (
            RaggedArray.from_binary(words.filter(mask), _WORD_DTYPE)
            for mask in (is_source, is_query)
        )
        parent_rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        keep_mask = is_source.copy()
        keep_mask[is_source] = _has_enough_overlap(
            excerpts, query_words, parent_rows[is_source], search
        )
        excerpts = _build_excerpts(parts.filter(keep_mask))
        bounds = pairwise(lengths_to_offsets(keep_mask)[offsets].tolist())
        text_fields = (
            batch["doc"],
            batch["version"],
            parts.field("anchored").drop_null(),
        )
        columns = (column.to_pylist() for column in text_fields)
        for row, (doc, version, anchored_flags, (low, high)) in enumerate(
            zip(*columns, bounds)
        ):
            if low < high or _has_anchored_run(anchored_flags, search):
                yield align_text(
                    doc,
                    version,
                    query_words.row(row),
                    anchored_flags,
                    excerpts[low:high],
                )

    num_bytes = coalesce(col("count") * _WORD_DTYPE.itemsize, length("words"))
    excerpt_words = substring(
        "words", col("first") * _WORD_DTYPE.itemsize + 1, num_bytes
    ).alias("words")
    joined_df = chains.join(
        texts.toDF("source", "source_version", "words"), ["source", "source_version"]
    )
    excerpt_struct = struct(
        "source", "first", "here", "there", "anchored", excerpt_words
    )
    excerpts_df = joined_df.groupBy(*_TEXT_KEY).agg(
        collect_list(excerpt_struct).alias("parts")
    )
    unresolved_schema = "hashes array<bigint>, places array<bigint>"
    schema = f"doc bigint, version bigint, matches array<struct<{_MATCH_SCHEMA}>>, {unresolved_schema}"
    return map_batches(
        excerpts_df, lambda batch: list(zip(*align_batch(batch))), schema
    )


def _has_anchored_run(anchored_flags: bytes, search: SearchConfig) -> bool:
    """Return whether any full-length n-gram consists entirely of anchored seeds."""
    return b"\1" * (search.min_words - search.seed_words + 1) in anchored_flags


def _find_unresolved_runs(
    words: np.ndarray,
    anchored_positions: np.ndarray,
    is_unmatched: np.ndarray,
    search: SearchConfig,
) -> np.ndarray:
    """Return the start positions of full-length n-grams whose seeds are all anchored but that have an unmatched word."""

    def is_window_all_false(flags: np.ndarray, window_size: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(flags)
        return prefix_sums[window_size:] == prefix_sums[:-window_size]

    is_unanchored = np.ones(len(words), bool)
    is_unanchored[anchored_positions] = False
    seeds_per_ngram = search.min_words - search.seed_words + 1
    is_fully_anchored = is_window_all_false(
        is_unanchored[: len(words) - search.seed_words + 1], seeds_per_ngram
    )
    return np.flatnonzero(
        is_fully_anchored & ~is_window_all_false(is_unmatched, search.min_words)
    )


def _look_up_unresolved_runs(
    aligned_df: DataFrame, texts: DataFrame, search: SearchConfig, store: Materializer
) -> DataFrame:
    """Return each text's ``matches`` for the unresolved n-grams that occur verbatim in a document with a lower id."""
    ngram_size = search.min_words
    unresolved_df = aligned_df.select(
        "doc", inline(arrays_zip("hashes", "places"))
    ).toDF("doc", "hash", "place")
    unresolved_filter = HashFilter(unresolved_df, "hash")

    def find_occurrences(batch: pa.RecordBatch) -> Columns:
        words = RaggedArray.from_binary(batch["words"], _WORD_DTYPE)
        hashes = hash_ngrams(words.values, ngram_size)
        return _build_occurrences(
            batch,
            words,
            hashes,
            np.flatnonzero(
                unresolved_filter.passes(hashes) & _ngram_start_mask(words, ngram_size)
            ),
        )

    def merge_consecutive_anchors(rows: np.ndarray) -> Iterator[tuple]:
        anchors = rows.tolist()
        group_keys = (
            (source, word_idx - i, place - i)
            for i, (word_idx, source, place) in enumerate(anchors)
        )
        cursor = 0
        for _, group in groupby(group_keys):
            (word_idx, source, place), count = anchors[cursor], sum(1 for _ in group)
            source_start = place & _LOW_32_MASK
            num_words = count + ngram_size - 1
            cursor = cursor + count
            yield word_idx, word_idx + num_words, source_start, source_start + num_words, 0, source

    def build_matches(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(
                *(
                    (*text_key, _find_minimal_cover(merge_consecutive_anchors(anchors)))
                    for *text_key, anchors in _iter_anchor_lists(batch)
                )
            )
        )

    first_occurrences = store(
        _find_first_occurrences(
            map_batches(texts, find_occurrences, _OCCURRENCE_SCHEMA)
        )
    )
    anchors_df = _group_anchors_by_text(
        unresolved_df.join(first_occurrences, "hash").filter(col("source") < col("doc"))
    )
    return map_batches(
        anchors_df,
        build_matches,
        f"doc bigint, version bigint, matches array<struct<{_MATCH_SCHEMA}>>",
    )


def _build_layout(
    batch: pa.RecordBatch, search: SearchConfig
) -> tuple[TextLayout, np.ndarray]:
    """Return a batch's padded text layout and seed levels. Seed states are set only if it has matched ``spans``."""
    texts = RaggedArray.from_binary(batch["words"], _WORD_DTYPE)
    padding = max(search.min_words, search.max_gap) + 1
    lengths = np.diff(texts.offsets)
    starts = lengths_to_offsets(lengths + padding)

    def pad_rows(rows: RaggedArray) -> np.ndarray:
        values = np.zeros(starts[-1], rows.values.dtype)
        for start, (low, high) in zip(starts.tolist(), pairwise(rows.offsets.tolist())):
            values[start : start + high - low] = rows.values[low:high]
        return values

    levels = pad_rows(RaggedArray.from_binary(batch["levels"]))
    origins = np.zeros(len(levels), _WORD_DTYPE)
    states = np.zeros_like(levels)
    origins[levels > 0] = RaggedArray.from_binary(batch["origins"], _WORD_DTYPE).values
    if "spans" in batch.schema.names:
        is_unmatched = np.repeat(lengths >= search.min_words, lengths + padding)
        for text_start, spans in zip(starts.tolist(), batch["spans"].to_pylist()):
            for start, end in spans or []:
                is_unmatched[text_start + start : text_start + end] = False
        anchored_positions = np.flatnonzero(
            pad_rows(RaggedArray.from_binary(batch["anchored"], bool))
        )
        is_unresolved = np.logical_or.reduce(
            [
                is_unmatched[anchored_positions + offset]
                for offset in range(search.seed_words)
            ]
        )
        states[anchored_positions] = np.where(is_unresolved, IN_DOUBT, MATCHED)
    return (
        TextLayout(
            pad_rows(texts), origins, states, starts[:-1], starts[:-1] + lengths
        ),
        levels,
    )


def _stretches(
    texts: DataFrame, search: SearchConfig, key_filter: KeyFilter
) -> DataFrame:
    """Find the segments in which seeds at or above a frequency level could be chained over most of a passage.

    In both of its texts, a chain lies within a segment at the level of its rarest seed. So a segment's join keys
    start from the seeds at exactly its level, and an isolated boilerplate line does not form a segment.

    If ``texts`` has matched ``spans``, return the query segments that have keys to look up. ``doubts`` holds the
    positions of their anchored but unmatched seeds, provided the text is long enough for a match. ``seeds``
    holds all anchored seeds within alignment range, and ``in_doubt`` flags the unresolved ones. Otherwise, return
    the source segments, with the keys that pass ``key_filter`` and a Bloom filter (``sketch``) of the shared
    seeds within range.
    """
    is_query = "spans" in texts.columns

    def iter_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        layout, levels = _build_layout(batch, search)
        hashes = hash_ngrams(layout.words, search.seed_words)
        positions = np.flatnonzero(levels > 0)
        eligible_positions = (
            np.flatnonzero(layout.states > 0) if is_query else positions
        )
        while len(
            positions := _filter_to_segments(
                positions,
                layout.states[positions] == IN_DOUBT if is_query else None,
                search,
            )
        ):
            level = int(levels[positions].min())
            bounds = _segment_offsets(positions, search)
            source_keys, query_keys = _build_join_keys(
                hashes,
                positions[levels[positions] == level],
                positions,
                level,
                search,
                layout,
                key_filter,
            )
            keys = query_keys if is_query else source_keys
            # Identical segments are deduplicated to the first, so keep any whose keys may depend on surrounding words.
            segment_idx = (
                np.unique(keys.index)
                if is_query or level >= FREQUENT_LEVEL
                else np.arange(len(bounds) - 1)
            )
            keys = RaggedArray(
                keys.to_numpy(),
                np.append(keys.index.searchsorted(segment_idx), len(keys)),
            )
            first, last = (
                positions[bounds[segment_idx]],
                positions[bounds[segment_idx + 1] - 1],
            )
            rows, ends = (
                layout.ends.searchsorted(first, side="right"),
                last + search.seed_words,
            )
            low, high = eligible_positions.searchsorted(
                [first - search.min_words, last + search.min_words + 1]
            )
            nearby_positions = eligible_positions[ranges(low, high)[1]]
            seeds = RaggedArray(
                hashes[nearby_positions].astype(_WORD_DTYPE),
                lengths_to_offsets(high - low),
            )
            if is_query:
                unresolved = positions[layout.states[positions] == IN_DOUBT]
                low, high = unresolved.searchsorted([first, last + 1])
                parent_segments, indices = ranges(low, high)
                unresolved = RaggedArray(
                    unresolved[indices] - layout.starts[rows][parent_segments],
                    lengths_to_offsets(high - low),
                )
                is_unresolved = RaggedArray(
                    layout.states[nearby_positions] == IN_DOUBT, seeds.offsets
                )
                extra_cols = (
                    unresolved.to_lists(),
                    seeds.to_binary(),
                    is_unresolved.to_binary(),
                )
            else:
                segment_words = (
                    layout.words[start:end]
                    for start, end in zip(first.tolist(), ends.tolist())
                )
                extra_cols = [
                    blake2b(segment, digest_size=16).digest()
                    for segment in segment_words
                ], build_bloom_filters(seeds).to_binary()
            location_cols = (
                *batch.select(_TEXT_KEY).take(rows).columns,
                first - layout.starts[rows],
                ends - first,
            )
            yield *location_cols, np.full(
                len(segment_idx), level
            ), keys.to_lists(), *extra_cols
            positions = positions[levels[positions] > level]

    query_schema = (
        "seeks array<bigint>, doubts array<bigint>, seeds binary, in_doubt binary"
    )
    source_schema = "keys array<bigint>, digest binary, sketch binary"
    schema = f"doc bigint, version bigint, first int, count int, level int, {query_schema if is_query else source_schema}"
    return map_partitions(
        texts,
        lambda batches: (
            segments for batch in batches for segments in iter_segments(batch)
        ),
        schema,
    )


def _segment_offsets(positions: np.ndarray, search: SearchConfig) -> np.ndarray:
    return np.concatenate(
        [[0], np.flatnonzero(np.diff(positions) > search.max_gap) + 1, [len(positions)]]
    )


def _filter_to_segments(
    positions: np.ndarray, required_mask: np.ndarray | None, search: SearchConfig
) -> np.ndarray:
    """Keep the ``positions`` within a segment. Given ``required_mask``, the segment must contain a flagged position."""
    if not len(positions):
        return positions
    offsets = _segment_offsets(positions, search)
    sizes = np.diff(offsets)
    spans = positions[offsets[1:] - 1] - positions[offsets[:-1]]
    keep_mask = (sizes >= search.min_seeds) & (spans >= search.min_span)
    if required_mask is not None:
        keep_mask &= np.logical_or.reduceat(required_mask, offsets[:-1])
    return positions[keep_mask.repeat(sizes)]


def _build_join_keys(
    hashes: np.ndarray,
    rarest_positions: np.ndarray,
    seed_positions: np.ndarray,
    level: int,
    search: SearchConfig,
    layout: TextLayout | None = None,
    key_filter: KeyFilter | None = None,
) -> Columns:
    """Return the source-side and query-side join keys for the segments formed by ``seed_positions``."""
    phrases = Phrases(
        hashes,
        rarest_positions,
        seed_positions,
        level,
        search,
        layout or TextLayout.of_seeds(hashes),
    )
    return (
        phrases.held(key_filter or partial(np.ones_like, dtype=bool)),
        phrases.sought(),
    )


def _join_candidate_sources(
    sought: DataFrame, held: DataFrame, in_pass: Callable[..., Column]
) -> DataFrame:
    """Pair each query segment in ``sought`` with the distinct source segments in ``held`` that share a join key.

    Returns segment id pairs whose source has a lower document id. Only keys selected by ``in_pass`` are joined.
    Hot keys are salted to spread their pairs over several tasks.
    """
    sort_key = struct(*_TEXT_KEY, "first", "count", "id")
    first_segment = min_by(
        struct(col("id").alias("other_id"), col("doc").alias("source"), "keys"),
        sort_key,
    )
    num_salts = F.ceil(F.pow(2, (col("level") - _HOT_LEVEL) / 2))
    held = (
        held.groupBy("digest", "level")
        .agg(first_segment.alias("least"))
        .select("least.*", "level")
    )
    held = held.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    held = held.select(
        "other_id", "source", "salt", explode("keys").alias("hash")
    ).filter(in_pass("hash"))
    sought = sought.withColumn("salt", pmod(xxhash64("id"), num_salts))
    sought = sought.select(
        col("id").alias("own_id"), "doc", "salt", explode("seeks").alias("hash")
    )
    # Force a sort-merge join: Spark estimates the size before the explode and would broadcast far too many rows.
    joined_df = sought.filter(in_pass("hash")).join(
        held.hint("merge"), ["hash", "salt"]
    )
    return (
        joined_df.filter(col("source") < col("doc"))
        .select("own_id", "other_id")
        .distinct()
    )


def _promising(
    pairs: DataFrame,
    sought: DataFrame,
    held: DataFrame,
    texts: _HashedCorpus,
    search: SearchConfig,
    store: Materializer,
) -> DataFrame:
    """Keep the pairs whose source Bloom filter contains an unresolved seed and ``min_seeds`` closely spaced seeds.

    There are no false negatives: a match of any length has that many seeds within ``2 * min_words`` words.
    """

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        seeds = RaggedArray.from_binary(batch["seeds"], _WORD_DTYPE)
        lag = search.min_seeds - 1
        hits = np.flatnonzero(
            probe_bloom_filters(
                seeds, RaggedArray.from_binary(batch["sketch"], np.uint64)
            )
        )
        rows, _ = seeds.locate(hits)
        is_dense = (rows[lag:] == rows[:-lag]) & (
            hits[lag:] - hits[:-lag] < 2 * search.min_words
        )
        is_unresolved = RaggedArray.from_binary(batch["in_doubt"], bool).values[hits]
        return (
            batch.select(["own_id", "other_id"])
            .take(np.intersect1d(rows[lag:][is_dense], rows[is_unresolved]))
            .columns
        )

    query_df = sought.select(col("id").alias("own_id"), "seeds", "in_doubt")
    source_df = held.select(
        col("id").alias("other_id"), "sketch", length("sketch").alias("bytes")
    )
    pair_counts = pairs.groupBy("other_id").count().join(source_df, "other_id")
    passes = texts.turns(
        _sum_column(pair_counts, col("count") * (col("bytes") + _ROW_BYTES))
    )
    pass_inputs = (
        (pairs.filter(in_pass("own_id")), query_df.filter(in_pass("own_id")))
        for in_pass in passes
    )
    joined_dfs = (
        pass_pairs.join(source_df, "other_id").join(pass_seeds, "own_id")
        for pass_pairs, pass_seeds in pass_inputs
    )
    return union_all(
        [
            store(map_batches(df, filter_batch, "own_id bigint, other_id bigint"))
            for df in joined_dfs
        ]
    )


def _realigned(pairs: DataFrame, texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Align segment pairs along the chains that span an unresolved seed, returning one row per match."""

    def with_words(df: DataFrame, side: str) -> DataFrame:
        segment = col(side)
        start = greatest(segment["first"] - search.min_words, lit(0))
        num_words = segment["first"] + segment["count"] + search.min_words - start
        excerpt = substring(
            "words", start * _WORD_DTYPE.itemsize + 1, num_words * _WORD_DTYPE.itemsize
        )
        joined_df = df.withColumns({name: segment[name] for name in _TEXT_KEY}).join(
            texts, _TEXT_KEY
        )
        return joined_df.withColumns(
            {f"{side}_first": start, f"{side}_words": excerpt}
        ).drop(*_TEXT_KEY, "words")

    def align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        query_excerpts, source_excerpts = (
            RaggedArray.from_binary(batch[name], _WORD_DTYPE)
            for name in ("own_words", "other_words")
        )
        query_hashes = RaggedArray(
            hash_ngrams(query_excerpts.values, search.seed_words),
            query_excerpts.offsets,
        )
        source_hashes = RaggedArray(
            hash_ngrams(source_excerpts.values, search.seed_words),
            source_excerpts.offsets,
        )
        positions, offsets = flatten(batch["doubts"])
        unresolved_by_row = RaggedArray(positions.to_numpy(), offsets)
        columns = (
            batch[name].to_numpy().tolist()
            for name in (*_TEXT_KEY, "source", "own_first", "other_first")
        )
        for row, (doc, version, source, query_start, source_start) in enumerate(
            zip(*columns)
        ):
            query_words = query_excerpts.row(row)
            source_words = source_excerpts.row(row)
            if not _can_match(query_words, source_words, search):
                continue
            query_seeds = query_hashes.row(row)[
                : len(query_words) - search.seed_words + 1
            ]
            source_seeds = source_hashes.row(row)[
                : len(source_words) - search.seed_words + 1
            ]
            is_shared = is_in(query_seeds, source_seeds)
            unresolved = unresolved_by_row.row(row) - query_start
            unresolved = unresolved[is_shared[unresolved]]
            if not len(unresolved) or np.count_nonzero(is_shared) < search.min_seeds:
                continue
            word_lists = (query_words.tolist(), source_words.tolist())
            unresolved_positions = unresolved.tolist()
            for chain in chaining.chains(
                _find_nearby_anchors(unresolved, query_seeds, source_seeds, search),
                search.max_gap,
            ):
                if bisect_left(unresolved_positions, chain[0][0]) < bisect_left(
                    unresolved_positions, chain[-1][0] + 1
                ):
                    for match in chaining.align(
                        *word_lists, chain, search.min_words, search.min_identity
                    ):
                        shifted = np.add(
                            match,
                            (query_start, query_start, source_start, source_start, 0),
                        )
                        yield doc, version, *shifted.tolist(), source

    excerpts_df = with_words(with_words(pairs, "other"), "own")
    id_cols = {
        "doc": col("own.doc"),
        "version": col("own.version"),
        "source": col("other.doc"),
    }
    # Pairs are small but expensive to align, so size-based partitioning would put too many in one task.
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // _PAIRS_PER_TASK,
    )
    excerpts_df = (
        excerpts_df.repartition(num_partitions, "own", "other")
        .withColumns(id_cols)
        .drop("own", "other")
    )
    return map_batches(
        excerpts_df,
        lambda batch: list(zip(*align_batch(batch))),
        f"doc bigint, version bigint, {_MATCH_SCHEMA}",
    )


def _can_match(words: np.ndarray, source: np.ndarray, search: SearchConfig) -> bool:
    """Return whether any full-length span starts and ends with n-grams of ``source`` and shares enough of its words."""
    ngram_size = min(search.seed_words, chaining.RESUME_WORDS)
    starts = np.flatnonzero(
        is_in(hash_ngrams(words, ngram_size), hash_ngrams(source, ngram_size))
    )
    num_valid_starts = starts.searchsorted(
        starts + ngram_size - search.min_words, side="right"
    )
    if not num_valid_starts.any():
        return False
    prefix_scores = lengths_to_offsets(
        is_in(words, source)
    ) - search.min_identity * np.arange(len(words) + 1)
    best_scores = (
        prefix_scores[starts + ngram_size]
        - np.minimum.accumulate(prefix_scores[starts])[num_valid_starts - 1]
    )
    return bool((best_scores[num_valid_starts > 0].round(6) >= 0).any())


def _find_nearby_anchors(
    sought: np.ndarray, query_seeds: np.ndarray, held: np.ndarray, search: SearchConfig
) -> list[chaining.Anchor]:
    """Pair the seeds near the ``sought`` positions with all their occurrences in ``held``, sorted for chaining.

    Source positions with identical context are deduplicated, or highly repetitive text would pair with every one.
    """
    radius = search.min_words + search.max_gap
    positions = np.arange(len(query_seeds))
    query_positions = positions[
        sought.searchsorted(positions - radius)
        < sought.searchsorted(positions + radius, side="right")
    ]
    source_positions = held.argsort()
    if (held[source_positions[1:]] == held[source_positions[:-1]]).any():
        _, source_positions = np.unique(
            hash_ngrams(np.pad(held, radius), 2 * radius + 1), return_index=True
        )
        source_positions = source_positions[held[source_positions].argsort()]
    low, high = (
        held[source_positions].searchsorted(query_seeds[query_positions], side=side)
        for side in ("left", "right")
    )
    query_idx, source_idx = ranges(low, high)
    query_positions, source_positions = (
        query_positions[query_idx],
        source_positions[source_idx],
    )
    anchors = np.column_stack([query_positions, source_positions])[
        np.lexsort((query_positions, source_positions - query_positions))
    ]
    anchors = anchors[
        _thin_anchor_runs(
            anchors[:, 0], (np.diff(anchors, axis=0) == 1).all(axis=1), search
        )
    ]
    return list(
        map(tuple, anchors[np.lexsort((-anchors[:, 1], anchors[:, 0]))].tolist())
    )


def _drop_redundant_matches(matches: DataFrame) -> DataFrame:
    """Reduce each text's ``matches`` to the smallest subset that covers the same words."""

    def prune_batch(batch: pa.RecordBatch) -> Columns:
        batch_matches, offsets = flatten(batch["matches"])
        batch_matches = RaggedArray(np.column_stack(batch_matches.flatten()), offsets)
        covers = [
            _find_minimal_cover(map(tuple, batch_matches.row(row).tolist()))
            for row in range(batch.num_rows)
        ]
        return batch["doc"], batch["version"], covers

    by_text = matches.groupBy(*_TEXT_KEY).agg(
        collect_list(struct(*matches.drop(*_TEXT_KEY).columns)).alias("matches")
    )
    return map_batches(
        by_text,
        prune_batch,
        f"doc bigint, version bigint, matches array<struct<{_MATCH_SCHEMA}>>",
    )


def _find_minimal_cover(matches: Iterable[tuple]) -> list[tuple]:
    """Return the smallest subset of ``(start, end, ...)`` matches that covers the same words."""
    cover = []
    for match in sorted(matches, key=lambda match: (match[0], -match[1], match[2:])):
        if not cover or match[1] > cover[-1][1]:
            if len(cover) > 1 and cover[-2][1] >= match[0]:
                cover.pop()
            cover.append(match)
    return cover


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    """Remove word spans and their trailing whitespace from ``text``. ``spans`` must be in ascending order."""
    texts = RaggedArray.from_binary(pa.array([text], pa.large_string()))
    text_bytes = texts.values.tobytes()
    word_starts = Words.find(texts).starts
    chunks, cursor = [], 0
    for start, end in spans:
        chunks.append(text_bytes[cursor : word_starts[start]])
        if end == len(word_starts):
            return b"".join(chunks).rstrip(WHITE_SPACE).decode()
        cursor = max(cursor, word_starts[end])
    return b"".join([*chunks, text_bytes[cursor:]]).decode()
