"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import pii
from strongroom.llm.identifiers import find_known_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    documents,
    generate_text,
)


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"@@...-+ _(a1", "a@b.c", "1.2.3.4", "256", "007", "4111 1111", "+49"]
        ),
        max_size=14,
    )
)
def test_known_pii_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert list(find_known_spans(text.encode())) == reference_spans(text)


def test_very_long_words_and_numbers_take_linear_time():
    text = (
        b"a" * 10**6
        + b" "
        + b"1" * 10**6
        + b" "
        + b"9" * 10**5
        + b".1.1.1 "
        + b" @a.b" * 10**5
        + b" x@y.z"
    )
    assert list(find_known_spans(text)) == [("email", len(text) - 5, len(text))]


def test_bootstraps_unseen_identifiers_from_seed_contexts(spark, many_tasks):
    handles = [f"handle_{i}" for i in range(12)]
    phrases = [f"reach me under user{i}@example.org" for i in range(40)]
    phrases += [
        f"{context} {handle}"
        for handle in handles
        for context in ("Reach me under:", "posted by")
    ]
    phrases += [
        "posted by ghost.77x",
        "é ghost.77x",
        "reach me under 555 010 9999",
        "reach me under water",
    ]
    # Seeds follow "the" too, but so do far more ordinary words.
    phrases += [f"the 10.0.0.{i}" for i in range(30)] + [
        "the house of the rising sun"
    ] * 30
    phrases += [
        "the A320neo-2",
        "serial XK-99231",
        "card 4111-1111-1111-1111, +1 (555) 010-0000",
        "-@-.-",
    ]
    texts = [
        f"{generate_text(doc_id, 9)} {phrase} {generate_text(-doc_id - 0.5, 9)}"
        for doc_id, phrase in enumerate(phrases)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(0, 50_000) + " 1.2.3.4"]),
        (None, texts[40]),
        (None, texts[40]),
    ]

    def get_expected_spans(text):
        unseen = re.finditer(r"handle_\d+|ghost\.77x|555 010 9999", text or "")
        return (
            *reference_spans(text),
            *(("identifier", *match.span()) for match in unseen),
        )

    actual = pii.find_personal_data(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in actual
    ) == Counter((doc_id, get_expected_spans(text)) for doc_id, text in rows)


def test_redaction_changes_only_pii_spans(spark):
    expected_by_text = {
        **{f"write to a{i}@example.org now": "write to [EMAIL] now" for i in range(4)},
        "é write to secret_name now é": "é write to [IDENTIFIER] now é",
        "語 +10.20.30.40 5.": "語 [PHONE].",
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    df = documents(
        spark, [(doc_id, text) for text in expected_by_text for doc_id in (1, 1, None)]
    )
    redacted = assert_input_preserved(pii.redact(df), df)
    assert Counter(row[:2] for row in redacted) == Counter(
        (doc_id, expected)
        for expected in expected_by_text.values()
        for doc_id in (1, 1, None)
    )


def test_empty_input_returns_empty_output(spark):
    assert pii.redact(documents(spark, [])).isEmpty()


def test_texts_without_identifiers_have_no_spans(spark):
    actual = pii.find_personal_data(
        documents(spark, [(1, None), (2, "plain words"), (3, "?")])
    ).collect()
    assert sorted(actual) == [(1, []), (2, []), (3, [])]
