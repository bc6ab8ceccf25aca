import re
from collections import Counter

import pytest

from strongroom.llm import line_frequency
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    documents,
    generate_text,
    split_words,
)

COLUMNS = "doc_id bigint, text string, source string"
FOOTER = generate_text("footer", 18)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_quality_counts_match_reference(spark):
    repeated_text = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in (7, 8, 9, 50_000)),
        *(generate_text(2, count) for count in (19, 20, 60_000)),
        *(
            f"{repeated_text} {generate_text(3, gap)}\n{repeated_text}"
            for gap in (69, 70)
        ),
        "a\n\n \na\na \n \r\na\r\na\r\n#*$%&|<>@",
        "a b c d e f g h i a b c d e f g h j b c d e f g h i ab c d e f g h",
    ]
    rows = (
        [(doc_id, text, "h") for doc_id, text in enumerate(texts)]
        + [(None, texts[-1], None)] * 2
        + [(4, "b", "h")]
    )
    results = line_frequency.judge(documents(spark, rows, COLUMNS)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text, _ in rows
    )
    assert all(row.kept is not row.base_failed for row in results)


def test_removes_frequent_lines_and_drops_documents_left_too_short(spark):
    footers = [
        f"{FOOTER} 2020",
        f" {FOOTER.upper()}  7\r",
        FOOTER.replace(" ", "\t") + " 31",
    ] * 2
    trimmed = [
        (doc_id, generate_text(doc_id, 30), host)
        for doc_ids, host in ((range(6), "a"), (range(10, 16), None))
        for doc_id in doc_ids
    ]
    unchanged = [
        *(
            (20 + i, f"{generate_text(20 + i, 30)}\n{footers[i]}", "few")
            for i in range(5)
        ),
        *((30 + i, generate_text("copied", 40), "a") for i in range(9)),
        *[(None, generate_text("no id", 25), "a")] * 2,
        (0, f"{generate_text(0, 30)}\n{footers[0]}\n\nend0x", "elsewhere"),
    ]
    rejected = [
        (40, f"{generate_text(40, 19)}\n{footers[0]}", "a"),
        (41, None, "a"),
        (42, "", None),
        (43, "spam " * 40, "a"),
    ]
    rows = [
        (doc_id, f"{text}\n{footers[doc_id % 10]}\n\nend0{'x' * (doc_id + 1)}", host)
        for doc_id, text, host in trimmed
    ]
    df = documents(spark, rows + unchanged + rejected, COLUMNS).selectExpr(
        "*", "length(text) AS n_chars"
    )

    cleaned = assert_input_preserved(line_frequency.clean_documents(df), df)
    expected = [
        (doc_id, f"{text}\n\nend0{'x' * (doc_id + 1)}", host)
        for doc_id, text, host in trimmed
    ] + unchanged
    assert Counter(row[:3] for row in cleaned) == Counter(expected)
    assert all(row.n_chars == len(row.text) for row in cleaned)


@pytest.mark.parametrize("ceiling, removed", [(1000, 0), (9, 10)])
def test_frequency_threshold_scales_with_host_size_up_to_ceiling(
    spark, many_tasks, ceiling, removed
):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 25)
            + f"\n{generate_text('notice', 60)}" * (doc_id < 10),
            "a",
        )
        for doc_id in range(100)
    ]
    thresholds = line_frequency.QualityThresholds(line_share=0.1, line_ceiling=ceiling)
    results = line_frequency.judge(
        documents(spark, rows, COLUMNS), rules=thresholds
    ).collect()
    assert [
        (row.removed_lines, row.n_removed_words) for row in results if not row.kept
    ] == [([1], 60)] * removed


def test_empty_input_returns_empty_output(spark):
    assert line_frequency.clean_documents(documents(spark, [], COLUMNS)).isEmpty()
