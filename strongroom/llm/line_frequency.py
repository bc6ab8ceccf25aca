"""Quality filters: drop short or repetitive documents and remove per-host boilerplate lines.

Implemented entirely with Spark SQL expressions. Each text is scanned once into a profile of counts
and line hashes that drives the filter decisions; only ``clean_documents`` reads the text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strongroom.llm import corpus
from strongroom.llm.batches import configure
from strongroom.session import measured

_SPACE, _SYMBOL = r"[\x20\x09-\x0D]", "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality, per-host line frequency and the content left after line removal.

    A line is removed if it appears in more than ``line_share`` of its host's documents. That
    threshold is clamped to between ``line_floor`` and ``line_ceiling`` documents.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    line_share: float = 0.01
    line_floor: int = 5
    line_ceiling: int = 1000
    min_remaining_percent: int = 30


def judge(
    documents: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a filter decision for each row.

    ``base_failed`` is true if a text has too few words, or too many words in repeated n-grams.
    ``removed_lines`` holds the zero-based indices of lines above their host's frequency threshold.
    Lines are compared after normalizing case, whitespace and numbers. A document is ``kept``
    unless it fails the base rules or has too few words left after line removal.

    Identical texts on a host count as one document, so duplicates do not inflate line frequencies
    and are left to deduplication. Null hosts are grouped together. A null text has no words and
    fails. Rows with null or duplicate ids are evaluated normally, and duplicate input rows produce
    duplicate output rows.
    """
    configure(documents.sparkSession)
    profiles = measured(_profile_documents(documents, host_col, rules))
    lines = profiles.select("row_key", "host", inline("lines"))
    removals = lines.join(
        measured(_find_frequent_lines(profiles, rules)), ["host", "line"], "left_semi"
    )
    removals = removals.groupBy("row_key").agg(
        sort_array(collect_set(struct("number", "words"))).alias("gone")
    )

    n_words = col("n_words")
    removed_lines = coalesce("gone", array())
    n_removed = _array_sum(removed_lines["words"])
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < rules.min_words) | (
        100 * (n_words - n_removed) < rules.min_remaining_percent * n_words
    )
    return profiles.join(measured(removals), "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        removed_lines["number"].alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        "row_key",
    )


def clean_documents(
    documents: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``judge``, with boilerplate lines removed and all columns preserved."""
    decisions = judge(documents, host_col, rules).filter(
        ~col("kept") | (size("removed_lines") > 0)
    )
    changes = measured(decisions.select("row_key", "kept", "removed_lines").distinct())
    filtered_df = corpus.join_decisions(
        documents, changes, "left", corpus.row_key(host_col)
    ).filter(coalesce("kept", lit(True)))

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    cleaned_text = when(
        col("removed_lines").isNotNull(),
        _let(split("document.text", "\n"), remove_boilerplate),
    )
    return corpus.unwrap_documents(
        filtered_df.withColumn("shortened", cleaned_text), "shortened"
    )


def _profile_documents(
    documents: DataFrame, host_col: str, rules: QualityThresholds
) -> DataFrame:
    def build_profile(lines: Column, words_by_line: Column) -> Column:
        nonblank_lines = F.filter(lines, lambda _, i: size(words_by_line[i]) > 0)
        line_profiles = transform(
            words_by_line,
            lambda words, i: struct(
                i.alias("number"),
                size(words).alias("words"),
                _line_hash(words).alias("line"),
            ),
        )
        return _let(
            flatten(words_by_line),
            lambda words: struct(
                size(words).cast("bigint").alias("n_words"),
                length(array_join(words, "")).cast("bigint").alias("word_chars"),
                (size(nonblank_lines) - size(array_distinct(nonblank_lines)))
                .cast("bigint")
                .alias("n_dup_lines"),
                _count_repeated_words(words, rules.window_words).alias(
                    "n_repeat_words"
                ),
                F.filter(line_profiles, lambda line: line["words"] > 0).alias("lines"),
            ),
        )

    def tokenize_and_profile(lines: Column) -> Column:
        words_by_line = transform(
            lines, lambda line: array_remove(split(line, _SPACE), "")
        )
        return _let(words_by_line, lambda words: build_profile(lines, words))

    texts = documents.select(
        corpus.row_key(host_col), xxhash64(host_col).alias("host"), corpus.text()
    )
    n_symbols = regexp_count("text", lit(_SYMBOL)).cast("bigint").alias("n_symbols")
    return texts.select(
        "row_key",
        "host",
        n_symbols,
        inline(array(_let(split("text", "\n"), tokenize_and_profile))),
    )


def _line_hash(words: Column) -> Column:
    return xxhash64(regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0"))


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts take the fast path: if all n-gram hashes are distinct, nothing repeats. Otherwise the
    n-grams are sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(1), size(words) - n + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, n)))
    ngrams = transform(
        starts,
        lambda start: struct(
            array_join(F.slice(words, start, n), " ").alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        return _array_sum(
            transform(
                dup_starts,
                lambda start, i: least(get(dup_starts, i + 1) - start, lit(n)),
            )
        )

    return (
        when(size(words) <= n, 0)
        .when(size(array_distinct(hashes)) == size(words) - n + 1, 0)
        .otherwise(
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _find_frequent_lines(profiles: DataFrame, rules: QualityThresholds) -> DataFrame:
    """Return ``host`` and ``line`` for lines above their host's document frequency threshold.

    Distinct counts use partial aggregation, which avoids hot keys.
    """
    doc_lines = profiles.select(
        "host", "row_key.digest", array_distinct("lines.line").alias("lines")
    )
    uncapped_threshold = count_distinct("digest") * rules.line_share
    thresholds = doc_lines.groupBy("host").agg(
        least(uncapped_threshold, lit(rules.line_ceiling)).alias("limit")
    )
    counts = doc_lines.select("host", "digest", explode("lines").alias("line")).groupBy(
        "host", "line"
    )
    counts = counts.agg(count_distinct("digest").alias("holders")).filter(
        col("holders") > rules.line_floor
    )
    return (
        counts.join(measured(thresholds), "host")
        .filter(col("holders") > col("limit"))
        .select("host", "line")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise inline it into every lambda call."""
    return transform(array(value), body)[0]
