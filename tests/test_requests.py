"""Test retrieval from a stored archive with small and large sets of IDs."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5

from strongroom import Snapshot
from strongroom.plans import requests
from strongroom.queries.rehearsal import create_archive_from_snapshot
from strongroom.queries.sql import load_statements
from strongroom.schema import ENTITIES, PDF_INDEX, string_columns
from tests.support.rows import assert_matches_sql, create_dataframe, get_local_root


@pytest.fixture(scope="module")
def stored(spark, awkward_folder):
    return create_archive_from_snapshot(
        Snapshot(spark, awkward_folder), ENTITIES, [PDF_INDEX]
    )


@pytest.mark.parametrize("ranges", [requests.FILTER_RANGES, 2], ids=["narrow", "wide"])
@pytest.mark.parametrize(
    ("answer", "statement"),
    [
        (requests.export_orders, "retrieve_order_records"),
        (requests.find_documents, "retrieve_order_documents"),
        (requests.find_orders, "retrieve_customer_orders"),
    ],
)
def test_retrieval_results_match_sql(
    spark, stored, awkward_folder, awkward_db, monkeypatch, answer, statement, ranges
):
    monkeypatch.setattr(requests, "FILTER_RANGES", ranges)
    requests_df = Snapshot(spark, awkward_folder).table("retrieval_requests")
    assert_matches_sql(
        answer(stored, requests_df), awkward_db, load_statements()[statement]
    )


def test_small_id_lookup_skips_most_rows(spark, archive):
    columns = {name: lit("x") for name in PDF_INDEX.columns}
    columns |= {
        "order_id": md5(col("id").cast("string")),
        "processed_at": lit(datetime(2024, 7, 1)),
    }
    archive.table(PDF_INDEX).append(spark.range(1_000_000).withColumns(columns))
    for file in get_local_root(archive).rglob("*.parquet"):
        order_ids = pq.ParquetFile(file).read(["order_id"])["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)

    sparse_ids = [(f"{prefix}{i}",) for prefix in ("01", "fe") for i in range(10)]
    filtered_df = requests._build_request_filter(
        create_dataframe(spark, string_columns("order_id"), sparse_ids), "order_id"
    )(archive.read(PDF_INDEX))
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_range_filter_is_pushed_down_for_any_number_of_ids(spark, stored, capsys):
    for count in (1, 201, 5000):
        ids_df = spark.range(count).selectExpr("string(id) AS order_id")
        requests._build_request_filter(ids_df, "order_id")(
            stored.read(PDF_INDEX)
        ).explain("formatted")
        assert "GreaterThanOrEqual(order_id" in capsys.readouterr().out
