"""Detect known PII types and other candidate identifiers in a batch of texts.

Spans are byte offsets. All matches are ASCII, so spans always fall on character boundaries.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.batches import RaggedArray
from strongroom.llm.hashing import mix64
from strongroom.llm.words import Words, byte_class

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_DIGITS = string.digits.encode()
_ALPHANUMERIC = string.ascii_letters.encode() + _DIGITS

# Emails are matched domain first, and IP addresses only from the start of a number. This gives the same
# matches as the naive regexes, which would take quadratic time on a long word or number.
_MAILBOX = _ALPHANUMERIC + b"._%+-"
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

_WORD_BYTES = byte_class(_ALPHANUMERIC + b"@_" + bytes(range(0x80, 0x100)))
_JOINERS = byte_class(b"./+-%")
_MARKS = byte_class(_DIGITS + b"@_")
_IS_DIGIT = byte_class(_DIGITS)

# Context windows, as word offsets before (negative) and after (positive) an entity.
_CONTEXT_OFFSETS = ((-1,), (-2, -1), (1, 2), (-1, 1))


def find_known_spans(text: bytes) -> Iterator[Span]:
    """Yield validated PII spans ordered by kind, then start. Matches are leftmost and non-overlapping per kind."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        search_start = max(last_end, text.rfind(b"@", last_end, domain.start()))
        start = search_start + len(text[search_start : domain.start()].rstrip(_MAILBOX))
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidate_rows(texts: RaggedArray) -> np.ndarray:
    """Return the indices of texts with a digit, ``@`` or ``_``. Only these can contain a match."""
    return np.unique(texts.locate(np.flatnonzero(_MARKS.take(texts.values)))[0])


class Terms(NamedTuple):
    """Words grouped into terms, joined by a single punctuation mark or by a space between digits.

    ``marked`` flags terms containing a digit, ``@`` or ``_``. Term ``i`` spans words ``firsts[i]`` to ``lasts[i]``.
    """

    words: Words
    firsts: np.ndarray
    lasts: np.ndarray
    marked: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array) -> Terms:
        lowercased = RaggedArray.from_binary(pc.ascii_lower(texts))
        data = lowercased.values
        words = Words.find(lowercased, _WORD_BYTES)
        gaps = words.ends[:-1]
        within_number = (
            (data[gaps] == ord(" "))
            & _IS_DIGIT[data[gaps - 1]]
            & _IS_DIGIT[data[words.starts[1:]]]
        )
        is_term_start = np.ones(len(words.starts) + 1, bool)
        is_term_start[1:-1] = (words.starts[1:] - gaps != 1) | ~(
            _JOINERS[data[gaps]] | within_number
        )
        is_term_start[words.offsets] = True
        bounds = np.flatnonzero(is_term_start)
        marked = np.zeros(len(bounds) - 1, bool)
        marked[
            np.searchsorted(
                words.starts[bounds[:-1]],
                np.flatnonzero(_MARKS.take(data)),
                side="right",
            )
            - 1
        ] = True
        return cls(words, bounds[:-1], bounds[1:] - 1, marked)

    def contexts(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Return one row per word span with one hash per context window, zero-padded at text boundaries."""
        word_counts = np.diff(self.words.offsets)
        indices = np.arange(word_counts.sum()) + np.repeat(
            2 * np.arange(1, len(word_counts) + 1), word_counts
        )
        padded = np.zeros(len(indices) + 2 * len(word_counts) + 2, np.uint64)
        padded[indices] = self.words.hashes()
        starts = indices[firsts]
        ends = indices[lasts]
        hashes = np.zeros((len(_CONTEXT_OFFSETS), len(firsts)), np.uint64)
        for i, window in enumerate(_CONTEXT_OFFSETS):
            for offset in window:
                hashes[i] = mix64(
                    hashes[i] + padded[(starts if offset < 0 else ends) + offset] + i
                )
        return hashes.view(np.int64).T


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b"+ ().-")


def _is_ip(match: bytes) -> bool:
    return all(
        len(octet := digits.lstrip(b"0")) <= 3 and int(octet or b"0") <= 255
        for digits in match.split(b".")
    )


def _is_phone(match: bytes) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_card(match: bytes) -> bool:
    digits = _extract_digits(match)
    luhn_products = (
        (digit - ord("0")) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_products) % 10 == 0
    )
