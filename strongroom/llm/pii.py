"""Detect and redact PII, using the context of known identifiers to discover ones in unknown formats.

Emails, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words form
context patterns, such as "reach me _". Patterns and the identifiers they match form a bipartite graph,
scored iteratively as in Snowball (Agichtein and Gravano, 2000): a pattern is trusted if most of its
matches are known identifiers, and its other matches then become known throughout the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
)
from xxhash import xxh3_64_intdigest

from strongroom.llm import corpus
from strongroom.llm.batches import (
    Columns,
    RaggedArray,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from strongroom.llm.hashing import HashFilter
from strongroom.llm.identifiers import (
    Span,
    Terms,
    find_known_spans,
    find_candidate_rows,
)
from strongroom.session import measured

DISCOVERED_KIND = "identifier"

_PATTERNS_PER_BATCH = 500_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A candidate is a term of at least ``min_length`` bytes containing a digit, ``@`` or ``_``. A pattern must
    match ``min_support`` distinct known identifiers and reach ``min_confidence``. Confidence is the fraction of
    its occurrences that surround a candidate rather than a plain word, times the fraction of its candidates
    that are known. An unknown candidate may still be PII, so it counts only ``unknown_weight`` against the pattern.
    """

    min_length: int = 6
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    max_turns: int = 4


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind`` and character offsets ``start`` and ``end`` (exclusive).

    Spans are ordered by kind (email, ip, card, phone, then identifier for discovered spans), then by start.
    Spans of different seed kinds may overlap; discovered spans never overlap another span. Null or empty
    texts have no spans. Rows with null or duplicate ids are processed like any other.
    """

    def process_batch(batch: pa.RecordBatch) -> Columns:
        texts = RaggedArray.from_binary(batch["text"])
        spans = [[]] * batch.num_rows
        for row, byte_spans in _find_spans_by_row(texts, batch["discovered"]).items():
            char_offsets = lengths_to_offsets(texts.row(row) & 0xC0 != 0x80)
            spans[row] = [
                (kind, char_offsets[start], char_offsets[end])
                for kind, start, end in byte_spans
            ]
        return batch["doc_id"], spans

    joined = corpus.join_decisions(
        documents.select("doc_id", "text"), _discover_spans(documents, config), "left"
    )
    joined = joined.select("document.*", "discovered").select(
        corpus.doc_id(), corpus.text(), "discovered"
    )
    return map_batches(
        joined,
        process_batch,
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and take the first span's tag. Rows without spans are unchanged.
    """

    @arrow_udf("string")
    def redact_text(column: pa.Array, discovered: pa.Array) -> pa.Array:
        texts = RaggedArray.from_binary(column)
        results = [None] * len(column)
        for row, spans in _find_spans_by_row(texts, discovered).items():
            results[row] = _replace_spans_with_tags(texts.row(row).tobytes(), spans)
        return pa.array(results, pa.string())

    joined = corpus.join_decisions(
        documents, _discover_spans(documents, config), "left"
    )
    return corpus.unwrap_documents(
        joined.withColumn(
            "new", redact_text(corpus.text("document.text"), "discovered")
        ),
        "new",
    )


def _discover_spans(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the byte spans of ``discovered`` identifiers for each ``row_key`` that has any."""
    texts = documents.select(corpus.row_key(), corpus.text())
    mentions = measured(_extract_mentions(texts, config.min_length))
    seeds = mentions.filter("is_seed").select("instance").distinct()
    known_instances = _expand_seed_instances(
        _build_pattern_graph(mentions, texts, config), seeds, config
    )
    discovered_by_row = (
        mentions.filter(~col("is_seed"))
        .join(known_instances, "instance", "left_semi")
        .groupBy("row_key")
    )
    return measured(
        discovered_by_row.agg(
            sort_array(collect_set(array("start", "end"))).alias("discovered")
        )
    )


def _extract_mentions(texts: DataFrame, min_length: int) -> DataFrame:
    """Extract each seed and candidate mention with its byte span, hash (``instance``) and context ``patterns``."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.take(find_candidate_rows(RaggedArray.from_binary(batch["text"])))
        text_bytes = RaggedArray.from_binary(batch["text"])
        terms = Terms.find(batch["text"])
        seeds = []
        in_seed = np.zeros(len(text_bytes.values), bool)
        for row, offset in enumerate(text_bytes.offsets[:-1]):
            for _, start, end in find_known_spans(text_bytes.row(row).tobytes()):
                seeds.append((offset + start, offset + end))
                in_seed[offset + start : offset + end] = True
        marked_spans = zip(
            terms.words.starts[terms.firsts[terms.marked]],
            terms.words.ends[terms.lasts[terms.marked]],
        )
        candidates = [
            (start, end)
            for start, end in marked_spans
            if end - start >= min_length and not in_seed[start:end].any()
        ]
        if not (spans := seeds + candidates):
            return []

        starts, ends = np.array(spans).T
        start_idx = np.searchsorted(terms.words.ends, starts, "right")
        end_idx = np.searchsorted(terms.words.starts, ends)
        has_words = start_idx < end_idx
        patterns = iter(
            terms.contexts(start_idx[has_words], end_idx[has_words] - 1).tolist()
        )
        instances = [
            xxh3_64_intdigest(text_bytes.values[start:end].tobytes().lower()) >> 1
            for start, end in spans
        ]
        row_idx, positions = text_bytes.locate(starts)
        columns = (
            np.arange(len(spans)) < len(seeds),
            instances,
            [next(patterns) if has_word else [] for has_word in has_words],
        )
        return (
            batch["row_key"].take(row_idx),
            positions,
            positions + ends - starts,
            *columns,
        )

    mention_fields = "is_seed boolean, instance bigint, patterns array<bigint>"
    return map_batches(
        texts,
        process_batch,
        f"{corpus.ROW_KEY}, start bigint, end bigint, {mention_fields}",
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the edges between ``pattern`` and ``instance``, pruning patterns that can never be trusted.

    Each edge has its pattern's distinct instance count (``fillers``) and ``selectivity``: the fraction of its
    corpus-wide occurrences that surround a candidate. Without it, generic patterns like "the _" would score well.
    """
    edges = measured(
        mentions.withColumn("pattern", explode("patterns"))
        .groupBy("pattern", "instance")
        .count()
    )
    patterns = edges.groupBy("pattern").agg(
        count("*").alias("fillers"), F.sum("count").alias("uses")
    )
    patterns = measured(patterns.filter(col("fillers") > config.min_support))
    pattern_filter = HashFilter(patterns, "pattern")

    def count_plain_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pattern_counts = Counter()
        for batch in batches:
            terms = Terms.find(batch["text"])
            contexts = terms.contexts(
                terms.firsts[~terms.marked], terms.lasts[~terms.marked]
            ).T
            pattern_hashes, counts = np.unique(
                contexts[pattern_filter.passes(contexts)], return_counts=True
            )
            pattern_counts.update(dict(zip(pattern_hashes.tolist(), counts.tolist())))
            if len(pattern_counts) > _PATTERNS_PER_BATCH:
                yield list(pattern_counts), list(pattern_counts.values())
                pattern_counts.clear()
        yield list(pattern_counts), list(pattern_counts.values())

    plain_counts = map_partitions(
        texts.select("text"), count_plain_contexts, "pattern bigint, plain bigint"
    )
    patterns = patterns.join(
        plain_counts.groupBy("pattern").agg(F.sum("plain").alias("plain")),
        "pattern",
        "left",
    )
    selectivity = col("uses") / (col("uses") + coalesce("plain", lit(0)))
    selective_patterns = patterns.filter(selectivity >= config.min_confidence)
    return edges.join(
        measured(
            selective_patterns.select(
                "pattern", "fillers", selectivity.alias("selectivity")
            )
        ),
        "pattern",
    )


def _expand_seed_instances(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Iteratively expand the seed set. Each new instance takes the ``confidence`` of the best pattern that found it."""
    graph = measured(graph)
    known_instances = measured(seeds.withColumn("confidence", lit(1.0)))
    for _ in range(config.max_turns):
        scores = graph.join(known_instances, "instance").groupBy(
            "pattern", "fillers", "selectivity"
        )
        scores = scores.agg(
            count("*").alias("support"),
            _pattern_confidence(config.unknown_weight).alias("confidence"),
        )
        is_trusted = (col("support") >= config.min_support) & (
            col("confidence") >= config.min_confidence
        )
        matches = graph.join(
            measured(scores.filter(is_trusted).select("pattern", "confidence")),
            "pattern",
        )
        matches = matches.groupBy("instance").agg(
            F.max("confidence").alias("confidence")
        )
        new_instances = measured(matches.join(known_instances, "instance", "left_anti"))
        if new_instances.isEmpty():
            break
        known_instances = known_instances.unionByName(new_instances)
    return known_instances


def _pattern_confidence(unknown_weight: float) -> Column:
    """Aggregate a pattern's confidence over its known instances. Adding one to the denominator penalises low support."""
    known_count = count("*")
    return (
        col("selectivity")
        * F.sum("confidence")
        / (known_count + unknown_weight * (col("fillers") - known_count) + 1)
    )


def _find_spans_by_row(
    texts: RaggedArray, discovered: pa.Array
) -> dict[int, list[Span]]:
    spans_by_row = {
        row: [
            *find_known_spans(texts.row(row).tobytes()),
            *((DISCOVERED_KIND, *span) for span in discovered[row].as_py() or ()),
        ]
        for row in find_candidate_rows(texts).tolist()
    }
    return {row: spans for row, spans in spans_by_row.items() if spans}


def _replace_spans_with_tags(text: bytes, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]".encode()
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]]).decode()
