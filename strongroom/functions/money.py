"""Exact arithmetic on monetary amounts. Requires a session set up with ``strongroom.configure``.

Decimal negation and absolute value are avoided because Spark rounds both to 34 digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    transform,
    translate,
    try_multiply,
    try_subtract,
    when,
)

MONEY = "decimal(38,9)"

# Maximum absolute difference at which two amounts still match.
TOLERANCE = 1

# Sums are accumulated in parts that cannot overflow within a trillion rows. Ordinary values are summed
# directly. Huge values are scaled by 1e9 and split into 13-digit limbs, least significant first.
SUM_PARTS = ("ordinary", "limb_0", "limb_1", "limb_2", "limb_3")
_HUGE = "1000000000000000BD"
_LIMB_DIGITS = 13
_LIMB = "decimal(38,0)"

# Sums are subtracted as high and low parts. The low part's integer digits are capped so that five of them fit MONEY.
_LOW_DIGITS = 28


def line_value() -> Column:
    """Return an order line's quantity times its unit price; null if either is null or on overflow."""
    return try_multiply(col("quantity"), col("unit_price")).cast(MONEY)


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by more than the tolerance; null if either is null."""
    # A difference that overflows also exceeds the tolerance.
    return coalesce(
        ~try_subtract(left, right).between(-TOLERANCE, TOLERANCE), left != right
    )


def format_amount(amount: Column) -> Column:
    """Format an amount without an exponent or trailing zeros: ``0``, ``100``, ``10.5``, ``-0.25``."""
    return regexp_replace(amount.cast(MONEY).cast("string"), r"\.?0+\z", "")


def split_into_sum_parts(amount: str, multiplier: str = "1") -> list[Column]:
    """Split the product of the column ``amount`` and the integer column ``multiplier`` into ``SUM_PARTS``."""
    value = f"try_multiply({multiplier}, {amount})"
    is_ordinary = f"{value} > -{_HUGE} AND {value} < {_HUGE}"
    amount_limbs = _split_into_limbs(amount, 3)
    multiplier_limbs = _split_into_limbs(multiplier, 2)
    products = (
        " + ".join(
            f"{amount_limbs[i - j]} * {limb}"
            for j, limb in enumerate(multiplier_limbs)
            if 0 <= i - j < 3
        )
        for i in range(4)
    )
    limbs = (
        expr(f"CAST(if({is_ordinary}, NULL, {product}) AS {_LIMB})")
        for product in products
    )
    return [expr(f"CAST(if({is_ordinary}, {value}, NULL) AS {MONEY})"), *limbs]


def exact_sum(parts: Iterable[Column | str]) -> Column:
    """Sum the ``split_into_sum_parts`` columns into a full-precision decimal string; null if all are null."""
    ordinary_sum, *limbs = map(F.sum, parts)
    digits = lpad(
        translate(ordinary_sum.cast("string"), "-.", ""), 4 * _LIMB_DIGITS, "0"
    )

    def add_ordinary_part(limb: Column, index: Column) -> Column:
        chunk = substring(digits, -_LIMB_DIGITS * (index + 1), lit(_LIMB_DIGITS)).cast(
            "bigint"
        )
        return limb + coalesce(chunk * F.sign(ordinary_sum).cast("bigint"), lit(0))

    all_limbs = concat(
        transform(array(*limbs), add_ordinary_part), array_repeat(lit(0).cast(_LIMB), 2)
    )
    return when(limbs[0].isNull(), format_amount(ordinary_sum)).otherwise(
        _format_limbs(all_limbs)
    )


def try_cast_amount(text: Column | str) -> Column:
    """Cast an exact sum to ``MONEY``; null on overflow."""
    return (col(text) if isinstance(text, str) else text).try_cast(MONEY)


def subtract_exact_sums(left: Column, right: Column) -> Column:
    """Return ``left - right`` as ``MONEY``. Exact up to 1e28; larger differences keep their sign and stay huge."""

    def get_high_part(text: Column) -> Column:
        return coalesce(
            regexp_extract(text, rf"\A(-?\d+)\d{{{_LOW_DIGITS}}}", 1).try_cast(_LIMB),
            lit(0),
        )

    def get_low_part(text: Column) -> Column:
        return regexp_replace(text, rf"\d+(\d{{{_LOW_DIGITS}}})", "$1").cast(MONEY)

    # The low parts differ by less than two high-part units, so the high difference can be clamped to [-3, 3].
    high_diff = greatest(
        least(get_high_part(left) - get_high_part(right), lit(3)), lit(-3)
    )
    fallback_diff = (
        high_diff * lit(f"1e{_LOW_DIGITS}").cast(MONEY)
        + get_low_part(left)
        - get_low_part(right)
    )
    return coalesce(
        try_subtract(try_cast_amount(left), try_cast_amount(right)), fallback_diff
    )


def _split_into_limbs(number: str, num_limbs: int) -> list[str]:
    digits = (
        f"lpad(translate(string({number}), '-.', ''), {num_limbs * _LIMB_DIGITS}, '0')"
    )
    chunks = (
        f"substring({digits}, {-_LIMB_DIGITS * (i + 1)}, {_LIMB_DIGITS})"
        for i in range(num_limbs)
    )
    return [
        f"CAST(if({number} < 0, '-', '') || {chunk} AS decimal({_LIMB_DIGITS},0))"
        for chunk in chunks
    ]


def _format_limbs(limbs: Column) -> Column:
    """Propagate carries and format as a decimal string. Try both signs and use the one with no final borrow."""
    base = 10**_LIMB_DIGITS
    initial = struct(lit(0).cast(_LIMB).alias("carry"), lit("").alias("digits"))

    def format_with_sign(sign: Column) -> Column:
        def propagate_carry(acc: Column, limb: Column) -> Column:
            total = acc["carry"] + when(sign == "-", 0 - limb).otherwise(limb)
            remainder = pmod(total, lit(base)).cast("bigint")
            digits = concat(
                lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
            )
            return struct(
                ((total - remainder) / base).cast(_LIMB).alias("carry"),
                digits.alias("digits"),
            )

        def format_result(acc: Column) -> Column:
            number = regexp_replace(acc["digits"], r"\A0*(\d+)(\d{9})\z", "$1.$2")
            return when(
                acc["carry"] == 0, concat(sign, regexp_replace(number, r"\.?0+\z", ""))
            )

        return aggregate(limbs, initial, propagate_carry, format_result)

    return get(array_compact(transform(lit(["", "-"]), format_with_sign)), 0)
