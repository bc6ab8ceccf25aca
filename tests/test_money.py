"""Test sums of very large amounts against Python's Decimal arithmetic."""

import random
from decimal import Decimal, localcontext
from itertools import product

from strongroom.operators import quality, settlement
from strongroom.schema import ORDER_ITEMS, ORDERS, PAYMENTS, RETURNS
from tests.support.rows import assert_rows_equal, create_dataframe

LARGEST = Decimal(f"{'9' * 29}.{'9' * 9}")
HUGE = Decimal("9e28")


def test_sums_are_exact_at_any_magnitude(spark):
    rng = random.Random(0)
    quantities = [None, 0, 1, -1, 7, 10**13, 10**18, 2**63 - 1, -(2**63)]
    prices = [
        None,
        LARGEST,
        LARGEST.copy_negate(),
        HUGE,
        -HUGE,
        *map(Decimal, ("0", "1e-9", "-0.25", "1e12", "1e15")),
    ]
    line_items = [
        (f"O{i // 3}", rng.choice(quantities), rng.choice(prices)) for i in range(3000)
    ]
    line_items += [
        ("cancels", 10**18, HUGE),
        ("cancels", 10**18, -HUGE),
        ("cancels", 2, Decimal("-0.25")),
    ]
    line_items += [
        ("zero", 1, HUGE),
        ("zero", -1, HUGE),
        *[("many", 2**63 - 1, LARGEST)] * 2000,
    ]

    with localcontext(prec=100):
        sums = dict.fromkeys(order_id for order_id, _, _ in line_items)
        for order_id, quantity, price in line_items:
            if quantity is not None and price is not None:
                sums[order_id] = (sums[order_id] or 0) + quantity * price
        formatted_sums = {
            order_id: f"{total.normalize():f}"
            for order_id, total in sums.items()
            if total is not None
        }
        amounts = {
            order_id: sums[order_id]
            for order_id in formatted_sums
            if abs(sums[order_id]) <= LARGEST
        }
    items_df = create_dataframe(
        spark,
        {
            name: ORDER_ITEMS.types[name]
            for name in ("order_id", "quantity", "unit_price")
        },
        line_items,
    )
    assert_rows_equal(
        settlement.sum_order_items(items_df),
        [(key, amounts.get(key), formatted_sums.get(key)) for key in sums],
    )


def test_huge_line_item_is_flagged_and_unmatched_rows_do_not_affect_orders(spark):
    ten = Decimal(10)
    rows = {
        ORDERS: [(order_id, None, None, None, ten, None) for order_id in ("O1", "O2")],
        ORDER_ITEMS: [
            ("I", order_id, None, None, quantity, price)
            for order_id, quantity, price in [
                ("O1", 1, ten),
                ("O1", 10**18, Decimal("1e12")),
                ("O2", 1, ten),
            ]
            + [("unknown", 1, HUGE)] * 2
        ],
        PAYMENTS: [("Y", "O1", None, None, HUGE, "PAID")] * 2
        + [("Y", "O2", None, None, ten, "PAID")],
        RETURNS: [
            ("R", order_id, None, None, HUGE)
            for order_id in ("O2", "O2", "unknown", "unknown")
        ],
    }

    def read_records(entity):
        return create_dataframe(spark, entity.types, rows[entity])

    assert_rows_equal(
        quality.TOTAL_MATCHES_LINES.find(read_records),
        [("O1", f"order_total=10 vs items_sum={10**30 + 10}")],
    )
    expected = [
        ("O1", ten, None, None, 0, "OVERPAID", False),
        ("O2", ten, ten, ten, None, "SETTLED", True),
    ]
    assert_rows_equal(settlement.reconcile_order_amounts(read_records), expected)
    totals_df = (
        settlement.control_totals(read_records)
        .filter("table_name = 'order_items'")
        .drop("table_name")
    )
    assert_rows_equal(totals_df, [("unknown", 3, 0, None), ("unmatched", 2, 0, None)])


def test_sums_that_overflow_the_amount_type_are_compared_exactly(spark):
    deltas = [
        Decimal(delta)
        for delta in ("-1.000000001", "-1", "0", "1", "1.000000001", "-9e28", "9e28")
    ]
    base_amounts = [
        [LARGEST],
        [LARGEST.copy_negate()],
        [HUGE] * 3,
        [-HUGE] * 3,
        [LARGEST] * 20,
    ]
    rows = {ORDERS: [], ORDER_ITEMS: [], PAYMENTS: [], RETURNS: []}
    expected = []
    for i, (payments, refunds, delta) in enumerate(
        product(base_amounts, base_amounts, deltas)
    ):
        order_id, total = f"O{i}", refunds[0]
        rows[ORDERS].append((order_id, None, None, None, total, None))
        rows[PAYMENTS] += [
            ("Y", order_id, None, None, amount, "PAID") for amount in (*payments, delta)
        ]
        rows[RETURNS] += [("R", order_id, None, None, amount) for amount in refunds]
        with localcontext(prec=100):
            paid = sum(payments) + delta
            state = (
                "OVERPAID"
                if paid - total > 1
                else "UNDERPAID" if total - paid > 1 else "SETTLED"
            )
            expected.append((order_id, state, sum(refunds) - paid > 1))

    reconciled_df = settlement.reconcile_order_amounts(
        lambda entity: create_dataframe(spark, entity.types, rows[entity])
    )
    assert_rows_equal(
        reconciled_df.select("order_id", "state", "over_refunded"), expected
    )
