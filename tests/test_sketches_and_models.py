"""Test approximate aggregates against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, to_date

from strongroom import Snapshot
from strongroom.learning import document_types, order_anomalies, retrieval_demand
from strongroom.queries import loads, logs, models
from strongroom.schema import ORDERS, RETURNS, string_columns
from tests.support.rows import (
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    collect_rows,
    select,
)
from tests.support.snapshots import write_snapshot

LAST_WEEK = date(2024, 6, 16)
THIS_WEEK = date(2024, 6, 23)


def assert_quantiles_within_tolerance(quantiles_df, database):
    columns = {
        "orders": "order_total",
        "order_items": "unit_price",
        "payments": "amount",
        "returns": "refund_amount",
    }
    amounts = {
        (table, day): sorted(values)
        for table, column in columns.items()
        for day, values in select(
            database,
            f"SELECT ingest_date, list({column}) FROM cleaned_{table} WHERE {column} IS NOT NULL GROUP BY 1",
        )
    }
    rows = sorted(collect_rows(quantiles_df))
    assert [row[:3] for row in rows] == [
        (*load_key, percent)
        for load_key in sorted(amounts)
        for percent in (1, 25, 50, 75, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[:2], row[4]))
    for table, day, percent, count, value in rows:
        values = amounts[table, day]
        assert count == len(values)
        assert value in values
        assert 100 * bisect_right(values, value) >= (percent - 1) * count
        assert 100 * bisect_left(values, value) <= (percent + 1) * count


def test_amount_quantiles(spark, sample_folder, sample_db, awkward_folder, awkward_db):
    assert_quantiles_within_tolerance(
        loads.approx_amount_quantiles(spark, sample_folder), sample_db
    )
    assert_quantiles_within_tolerance(
        loads.approx_amount_quantiles(spark, awkward_folder), awkward_db
    )


def test_amount_quantiles_beyond_double_precision(spark, tmp_path):
    returns = [
        ("R", "O", None, None, f"{10**20}.{i:09}", THIS_WEEK) for i in range(300)
    ]
    folder = write_snapshot(
        tmp_path, raw_returns=[*returns, ("R", "O", None, None, "n/a", LAST_WEEK)]
    )
    assert_quantiles_within_tolerance(
        loads.approx_amount_quantiles(spark, folder), connect_duckdb(folder)
    )


def test_hot_keys(spark, sample_folder, sample_db, awkward_folder, awkward_db):
    columns = [
        ("orders", "customer_id"),
        ("order_items", "order_id"),
        ("order_items", "product_id"),
        ("payments", "order_id"),
    ]
    for folder, database in ((sample_folder, sample_db), (awkward_folder, awkward_db)):
        rows = collect_rows(loads.approx_hot_keys(spark, folder))
        for table, column in columns:
            exact_counts = Counter(
                value
                for value, in select(database, f"SELECT {column} FROM raw_{table}")
                if value is not None
            )
            hot_keys = [row[2:] for row in rows if row[:2] == (table, column)]
            assert {
                value
                for value, count in exact_counts.items()
                if 100 * count >= exact_counts.total()
            } <= {row[0] for row in hot_keys}
            for value, count, total in hot_keys:
                assert total == exact_counts.total()
                assert (
                    200 * abs(count - exact_counts[value])
                    <= total
                    <= 200 * exact_counts[value]
                )


def test_distinct_failing_records(
    spark, sample_folder, sample_db, awkward_folder, awkward_db
):
    statement = """
        SELECT table_name, rule_name, coalesce(month, 'all'), count(DISTINCT record_id)
        FROM (SELECT *, strftime(checked_at, '%Y-%m') AS month FROM dq_failures WHERE record_id IS NOT NULL)
        GROUP BY table_name, rule_name, ROLLUP (month)
    """
    for folder, database in ((sample_folder, sample_db), (awkward_folder, awkward_db)):
        estimates, exact_counts = sorted(
            collect_rows(logs.approx_failing_records(spark, folder))
        ), sorted(select(database, statement))
        assert estimates == [
            (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_counts
        ]


def test_document_classifier_learns_every_class_at_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(document_types, "_WEIGHTS", 1 << 16)
    labels = [f"Type{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(105)]
    pages_df = create_dataframe(
        spark,
        string_columns("label", "page_text"),
        [(label, f"{label} {label.upper()} of") for label in labels * 3],
    )
    predictions_df = document_types.predict(
        document_types.fit(pages_df.coalesce(1)), pages_df
    )
    assert_rows_equal(
        predictions_df.select("label", "predicted"),
        [(label, label) for label in labels * 3],
    )


def test_document_classifier_on_held_out_uploads(spark, sample_folder, tmp_path):
    rows = collect_rows(
        models.learn_document_type(
            spark, sample_folder, model_folder=str(tmp_path / "model")
        )
    )
    held_out_matches = [
        label == predicted for _, label, split, predicted, _ in rows if split == "test"
    ]
    assert len(held_out_matches) > 50
    assert sum(held_out_matches) / len(held_out_matches) >= 0.75
    train_labels = {label for _, label, split, _, _ in rows if split == "train"}
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )
    assert all(
        (label is None) == (split == "unlabelled") for _, label, split, _, _ in rows
    )

    page_df = create_dataframe(
        spark,
        string_columns("page_text"),
        [("CREDIT NOTE Issued for goods sent back",)],
    )
    reloaded_predictions_df = models.learn_document_type(
        spark, sample_folder, held_out_days=99, model_folder=str(tmp_path / "model")
    )
    assert_rows_equal(
        reloaded_predictions_df.select("path", "predicted"),
        [(row[0], row[3]) for row in rows],
    )
    assert (
        document_types.predict(PipelineModel.load(str(tmp_path / "model")), page_df)
        .first()
        .predicted
        == "CREDIT_NOTE"
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], (None, None)), ([("RECEIPT", "123")], ("RECEIPT", 1.0))],
)
def test_document_classifier_with_minimal_training_data(spark, examples, expected):
    model = document_types.fit(
        create_dataframe(spark, string_columns("label", "page_text"), examples)
    )
    assert_rows_equal(
        document_types.predict(
            model, create_dataframe(spark, string_columns("page_text"), [("text",)])
        ),
        [("text", *expected)],
    )


def test_retrieval_demand_on_held_out_weeks(spark, sample_folder, sample_db):
    rows = collect_rows(models.learn_retrieval_demand(spark, sample_folder))
    statement = """
        SELECT order_id, EXISTS (FROM retrieval_requests WHERE order_id = placed.order_id
                                 AND requested_at::DATE BETWEEN DATE '2024-06-02' AND DATE '2024-06-29')
        FROM curated_orders AS placed WHERE order_date < DATE '2024-06-02'
    """
    assert sorted(row[:2] for row in rows) == sorted(select(sample_db, statement))
    positive_scores, negative_scores = (
        sorted(score for _, requested, score in rows if requested == label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.75
    assert (
        len(positive_scores) / 2
        <= sum(positive_scores) + sum(negative_scores)
        <= 2 * len(positive_scores)
    )


def test_demand_features_do_not_leak_events_on_or_after_cutoff(spark, awkward_folder):
    snapshot = Snapshot(spark, awkward_folder)
    cutoff = date(2024, 6, 9)
    requests_df = snapshot.table("retrieval_requests")
    returns_df = snapshot.records(RETURNS)
    past_events = requests_df.filter(
        to_date("requested_at") < cutoff
    ), returns_df.filter(col("return_date") < cutoff)
    with_future_df, past_only_df = (
        retrieval_demand.build_demand_features(
            snapshot.records(ORDERS), *events, [cutoff]
        ).drop("requested")
        for events in ((requests_df, returns_df), past_events)
    )
    assert_rows_equal(with_future_df, collect_rows(past_only_df))


def test_retrieval_demand_without_request_history(spark, tmp_path):
    orders = [("O1", "C1", "1/5/2024", None, None, None, THIS_WEEK)]
    folder = write_snapshot(
        tmp_path,
        raw_orders=orders,
        retrieval_requests=[(1, datetime(2024, 6, 2), "O1", None, None, None)],
    )
    assert_rows_equal(models.learn_retrieval_demand(spark, folder), [("O1", True, 0.0)])


def test_injected_anomalies_score_highest(spark, tmp_path):
    orders, items, payments = [], [], []
    for i in range(400):
        order_id = f"O{i}"
        order_date = date(2024, 1, 1) + timedelta(days=i % 90)
        quantity = 900 if i == 1 else 1 + i % 3
        price = 10 + i % 17
        payment_date = order_date + timedelta(days=-200 if i == 2 else i % 4)
        paid = quantity * price * (100 if i == 3 else 1)
        orders.append(
            (
                order_id,
                "C1",
                f"{order_date:%m/%d/%Y}",
                "PLACED",
                str(quantity * price),
                None,
                THIS_WEEK,
            )
        )
        items.append(
            (order_id, order_id, "P1", None, str(quantity), str(price), THIS_WEEK)
        )
        payments.append(
            (
                order_id,
                order_id,
                f"{payment_date:%m/%d/%Y}",
                "CARD",
                str(paid),
                "PAID",
                THIS_WEEK,
            )
        )
    folder = write_snapshot(
        tmp_path, raw_orders=orders, raw_order_items=items, raw_payments=payments
    )
    scores_df = models.learn_order_anomalies(
        spark, folder, model_folder=str(tmp_path / "model")
    )
    anomalies = dict(
        collect_rows(scores_df.filter("is_unusual"), "order_id", "main_trait")
    )
    assert anomalies == {
        "O1": "top_quantity",
        "O2": "days_to_payment",
        "O3": "paid_vs_total",
    }
    assert (
        "paid_vs_total"
        in order_anomalies.OrderAnomalyModel.load(str(tmp_path / "model")).traits
    )


def test_every_order_gets_a_finite_anomaly_score(spark, awkward_folder, awkward_db):
    scores = dict(
        collect_rows(
            models.learn_order_anomalies(spark, awkward_folder), "order_id", "score"
        )
    )
    assert set(scores) == {
        order_id
        for order_id, in select(awkward_db, "SELECT order_id FROM curated_orders")
    }
    assert all(0 <= score < float("inf") for score in scores.values())


def test_learned_rules_detect_data_drift(spark, tmp_path):
    def build_payments(
        ingest_date, id_prefix, methods, amount_multiplier, has_order_id
    ):
        payment_dates = [
            f"{ingest_date - timedelta(days=days_ago):%m/%d/%Y}"
            for days_ago in range(7)
        ]
        return [
            (
                f"{id_prefix}{i}",
                has_order_id and f"O{i}",
                payment_dates[i % 7],
                methods[i % 2],
                f"{(i + 5) * amount_multiplier}.50",
                "PAID",
                ingest_date,
            )
            for i in range(200)
        ]

    payments = build_payments(
        LAST_WEEK, "Y", ["card", "CASH"], 1, True
    ) + build_payments(THIS_WEEK, "y-", ["CARD", "IOU"], 100, None)
    results_df = models.learn_quality_rules(
        spark, write_snapshot(tmp_path, raw_payments=payments)
    )
    outcomes = {
        (column, kind): outcome
        for column, kind, outcome in collect_rows(
            results_df, "column_name", "kind", "outcome"
        )
    }
    assert {rule for rule, outcome in outcomes.items() if outcome == "BROKEN"} == {
        ("payment_id", "FORMAT"),
        ("order_id", "NOT_NULL"),
        ("payment_method", "CODE_LIST"),
        ("amount", "RANGE"),
    }
    assert (
        outcomes["payment_date", "RANGE"]
        == outcomes["payment_status", "CODE_LIST"]
        == "HOLDS"
    )
    assert outcomes["order_id", "FORMAT"] == "UNTESTED"
    assert ("payment_id", "CODE_LIST") not in outcomes
