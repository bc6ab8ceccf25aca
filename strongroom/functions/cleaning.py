"""Parse raw text into typed values. Invalid values become null; rows are never dropped.

Each parser validates the format before casting, because Spark's casts accept more than the
delivery format allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    upper,
    when,
)

from strongroom.functions.money import MONEY

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Delivery formats: month/day/year dates, ISO timestamps without time zone or fractional seconds, plain numbers.
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_TIME = rf"{_YEAR}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_AMOUNT = rf"{_DECIMAL}(?:[eE][+-]?0*\d{{1,4}})?"
_ROUNDS_TO_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_DECIMAL}[eE]-0*+\d{{5,}}"
_PADDING = r"\p{IsWhite_Space}*+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def as_code(text: Column) -> Column:
    """Normalise a status, method or country code by trimming and uppercasing it."""
    return upper(trimmed(text))


def as_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like ``1/5/2024`` or ``01/05/2024``."""
    # Rearranging the parts for a cast takes half the time of parsing them with a date pattern.
    return regexp_replace(
        text, rf"(?s)\A(?:{_PADDING}{_DATE}{_PADDING}\z|.*)", "$3-$1-$2"
    ).try_cast("date")


def as_time(text: Column) -> Column:
    """Read a UTC time written like ``2024-01-05T01:02:03``."""
    return _trim_if_matches(text, _TIME).try_cast("timestamp")


def as_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer. Values such as ``2.0`` and ``1e3`` become null."""
    return _trim_if_matches(text, _INTEGER).try_cast("bigint")


def as_amount(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent to scale 9, rounding half away from zero.

    Huge exponents bypass the cast, which would spend minutes expanding ``1e-99999999``.
    """
    rounds_to_zero = text.rlike(rf"\A{_PADDING}(?:{_ROUNDS_TO_ZERO}){_PADDING}\z")
    return coalesce(
        _trim_if_matches(text, _AMOUNT).try_cast(MONEY),
        when(rounds_to_zero, 0).cast(MONEY),
    )


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches ``pattern``, else an empty string. Unpadded text is not copied."""
    extracted = regexp_extract(text, rf"\A{_PADDING}({pattern}){_PADDING}\z", 1)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text).otherwise(extracted)
