"""Test the file layout, updates and write failure handling of stored tables."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, upper, when

from strongroom.errors import ConcurrentWriteError, NullKeyError
from strongroom.plans.expiry import expirable_files
from strongroom.plans.structured_load import merge_load
from strongroom.queries.rehearsal import DEFAULT_RUN, create_empty_archive
from strongroom.queries.tables import create_tables
from strongroom.schema import AMOUNT, DATE, TEXT, Entity, TableSpec, partition_by_month
from strongroom.sources import table as tables
from tests.support.rows import assert_rows_equal, create_dataframe, collect_rows, select

EVENTS = TableSpec(
    "events",
    {"id": "string", "day": "date", "owner": "string"},
    ("id",),
    partition_by_month("day"),
    ("owner",),
)
JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)
MAY = date(2024, 5, 5)
ROWS = [("a", JANUARY, "x"), ("b", MARCH, "y"), ("c", None, None)]
VOUCHERS = Entity(
    "vouchers",
    {"code": TEXT, "issued": DATE, "worth": AMOUNT},
    ("code",),
    ("code",),
    partition_by_month("issued"),
)


@pytest.fixture
def table(spark, archive):
    events_table = archive.table(EVENTS)
    events_table.append(create_dataframe(spark, EVENTS.columns, ROWS))
    return events_table


def list_superseded_files(archive):
    return [
        location
        for location, *_ in collect_rows(
            expirable_files(archive).filter("kind = 'SUPERSEDED'")
        )
    ]


def test_new_table_is_empty(archive):
    table = archive.table(EVENTS)
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().dtypes == list(EVENTS.columns.items())
    assert_rows_equal(table.read(), [])


def test_create_tables_preserves_existing_rows(spark, awkward_folder, awkward_db):
    schema_rows = collect_rows(create_tables(spark, awkward_folder))
    row_counts = {table: row_count for table, *_, row_count in schema_rows}
    assert len(row_counts) == 10
    assert (
        sum(row_counts.values())
        == row_counts["audit_log"]
        == len(select(awkward_db, "FROM audit_log"))
    )
    assert sorted(row[1:4] for row in schema_rows if row[0] == "returns") == [
        ("_curated_at", 6, "timestamp"),
        ("order_id", 2, "string"),
        ("reason", 4, "string"),
        ("refund_amount", 5, "decimal(38,9)"),
        ("return_date", 3, "date"),
        ("return_id", 1, "string"),
    ]
    assert ("dq_summary_weekly", "week_ending", 1, "date", 0) in schema_rows


def test_upsert_moves_row_between_partitions_and_rewrites_only_affected_file(
    spark, archive, table
):
    original_df = table.read()
    table.upsert(
        create_dataframe(spark, EVENTS.columns, [("a", MAY, None), ("d", MAY, "z")])
    )
    assert_rows_equal(table.read(), [("a", MAY, None), *ROWS[1:], ("d", MAY, "z")])
    (replaced_file,) = set(original_df.inputFiles()) - set(table.read().inputFiles())
    assert "=2024-01/" in replaced_file
    assert [path.rsplit("/", 2)[1:] for path in list_superseded_files(archive)] == [
        replaced_file.rsplit("/", 2)[1:]
    ]
    assert_rows_equal(original_df, ROWS)


def test_compaction_rewrites_only_partitions_with_multiple_files(spark, archive, table):
    table.append(create_dataframe(spark, EVENTS.columns, [("d", MARCH, "z")]))
    for _ in range(2):
        table.compact()
    assert_rows_equal(table.read(), [*ROWS, ("d", MARCH, "z")])
    assert len(table.read().inputFiles()) == 3
    assert ["=2024-03/" in path for path in list_superseded_files(archive)] == [
        True,
        True,
    ]


def test_replace_where_keeps_rows_when_predicate_is_null(table):
    table.replace_where(col("day") < MARCH)
    assert_rows_equal(table.read(), ROWS[1:])


@pytest.mark.parametrize("method", ["append", "overwrite", "upsert"])
def test_failed_write_leaves_table_unchanged(table, method):
    failing_df = table.read().withColumn(
        "owner", when(col("id") == "b", raise_error(lit("disk full"))).otherwise("z")
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, method)(failing_df)
    assert_rows_equal(table.read(), ROWS)


def test_rewrite_of_concurrently_modified_rows_is_rejected(table):
    def delete_concurrently(df):
        table.replace_where(col("id") == "a")
        return df

    with pytest.raises(ConcurrentWriteError):
        table.revise(lambda df: df, delete_concurrently)
    assert_rows_equal(table.read(), ROWS[1:])


def test_concurrent_commits_all_persist_and_reads_do_not_list_versions(
    table, monkeypatch
):
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: table.mark({str(i): i}), range(100)))
    monkeypatch.setattr(table.folder, "entries", None)
    assert (table.version(), len(table.marks())) == (101, 100)


def test_append_retries_with_next_version_after_commit_conflict(
    spark, table, monkeypatch
):
    original_create_once = tables.create_once
    new_row = ("d", MAY, "me")
    concurrent_row = ("e", MAY, "them")

    def create_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(create_dataframe(spark, EVENTS.columns, [concurrent_row]))
        return original_create_once(*args)

    monkeypatch.setattr(tables, "create_once", create_after_concurrent_append)
    table.append(create_dataframe(spark, EVENTS.columns, [new_row]))
    assert_rows_equal(table.read(), [*ROWS, new_row, concurrent_row])


def count_shuffled_rows(spark, action):
    def get_shuffle_counts_by_stage():
        sc = spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo,
            sc.statusTracker().getJobIdsForGroup(job_group),
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        ]

    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(get_shuffle_counts_by_stage())


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_upsert_keeps_files_sorted_and_broadcast_avoids_shuffling_unchanged_rows(
    spark, archive, monkeypatch, can_broadcast
):
    if not can_broadcast:
        monkeypatch.setattr(tables, "_BROADCAST_BYTES", 0)
    table = archive.table(EVENTS)
    df = spark.range(20_000).selectExpr(
        "string(id) AS id", "DATE '2024-05-05' AS day", "md5(string(id)) AS owner"
    )
    table.append(df)
    updates_df = df.filter("id % 20 = 0").withColumn("owner", upper("owner"))
    assert (
        count_shuffled_rows(spark, lambda: table.upsert(updates_df)) < 1100
    ) == can_broadcast
    assert (
        table.read().count()
        == table.read().exceptAll(updates_df).count() + 1000
        == 20_000
    )
    for file in table.read().inputFiles():
        owners = (
            pq.ParquetFile(unquote(file.removeprefix("file://")))
            .read(["owner"])["owner"]
            .to_pylist()
        )
        assert owners == sorted(owners)


def test_date_range_read_prunes_partitions(table, tmp_path):
    assert_rows_equal(table.read(first_day=date(2024, 1, 6)), ROWS[1:2])
    assert_rows_equal(table.read(last_day=JANUARY), ROWS[:1])
    for file in tmp_path.rglob("*.parquet"):
        if "=2024-03" not in str(file):
            # Corrupt the file so the test fails if its partition is not pruned.
            file.write_bytes(b"?" * file.stat().st_size)
    assert_rows_equal(table.read(MARCH, MARCH), ROWS[1:2])


def test_clustering_range_partitions_files_and_splits_hot_key(
    spark, archive, many_tasks
):
    rows = [(str(i), MAY, "hot" if i % 2 else f"{i:04}") for i in range(4000)]
    archive.table(EVENTS).overwrite(create_dataframe(spark, EVENTS.columns, rows))
    file_stats_df = (
        archive.read(EVENTS)
        .groupBy("_metadata.file_path")
        .agg(F.min("owner"), F.max("owner"), F.count("*"))
    )
    file_stats = sorted(row[1:] for row in collect_rows(file_stats_df))
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )
    assert max(count for _, _, count in file_stats) < 1000


def test_null_key_rejects_entire_load(spark, archive):
    batch_df = create_dataframe(
        spark, VOUCHERS.raw_types, [("a", None, "1", MAY), (None, None, "2", MAY)]
    )
    with pytest.raises(NullKeyError, match="1 rows have no code"):
        merge_load(archive, VOUCHERS, batch_df, DEFAULT_RUN.clock)
    assert_rows_equal(archive.records(VOUCHERS), [])


VOUCHER_ROWS = st.tuples(
    st.sampled_from(["", "a", "A", " a"]),
    st.sampled_from([None, "1/5/2024", "11/5/2023"]),
    st.sampled_from([None, "9", "10"]),
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(VOUCHER_ROWS, min_size=3, max_size=8), min_size=2, max_size=2))
def test_merge_matches_dict_update_and_is_idempotent(spark, batches):
    archive = create_empty_archive(spark)
    expected = {}
    for batch in [*batches, batches[-1]]:
        merge_load(
            archive,
            VOUCHERS,
            create_dataframe(spark, VOUCHERS.raw_types, [(*row, MAY) for row in batch]),
            DEFAULT_RUN.clock,
        )
    for batch in batches:
        cleaned_rows = [
            (
                code,
                day and datetime.strptime(day, "%m/%d/%Y").date(),
                amount and Decimal(amount),
            )
            for code, day, amount in batch
        ]
        expected |= {
            row[0]: row
            for row in sorted(
                cleaned_rows, key=lambda row: (row[1] or date.min, row[2] or 0)
            )
        }
    assert_rows_equal(archive.records(VOUCHERS).drop("_curated_at"), expected.values())
