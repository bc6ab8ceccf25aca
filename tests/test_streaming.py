"""Test that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strongroom import Snapshot
from strongroom.plans.structured_load import BAD_LINES, FILE_VALIDATION_RESULTS
from strongroom.queries.rehearsal import DEFAULT_RUN
from strongroom.queries.sql import load_statements
from strongroom.schema import RETURNS
from strongroom.sources.table import Table
from strongroom.streaming import documents, failures, records
from tests.support.brute_force import DocumentModel, get_file_name
from tests.support.rows import assert_matches_sql, assert_rows_equal, select

NUM_PARTS = 3


@pytest.fixture
def replay_once(monkeypatch):
    """Run a stream, inject a failure right after it commits a write to ``spec``, then restart it."""

    def run(spec, start_query):
        original_publish = Table._publish

        def publish_then_fail(table, *args):
            original_publish(table, *args)
            if table.spec.name == spec.name:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, awkward_folder, tmp_path, replay_once):
    """Stream randomly ordered rows as part files with decreasing modification times, replaying the second part."""

    def run(spec, start_query, *table_names):
        tables = {
            name: pq.read_table(f"{awkward_folder}/{name}.parquet")
            for name in table_names
        }
        for part in range(NUM_PARTS):
            for name, table in tables.items():
                file = tmp_path / f"{name}.parquet" / f"{part}.parquet"
                file.parent.mkdir(exist_ok=True)
                pq.write_table(
                    table.take(
                        random.Random(1).sample(range(len(table)), len(table))[
                            part::NUM_PARTS
                        ]
                    ),
                    file,
                )
                os.utime(file, (0, file.stat().st_mtime - part * 30 * 86_400))

            def resume_query():
                return start_query(*map(Snapshot(spark, tmp_path).stream, table_names))

            (
                replay_once(spec, resume_query)
                if part == 1
                else resume_query().awaitTermination()
            )

    return run


@pytest.mark.parametrize(
    ("statement", "job", "spec", "sources"),
    [
        (
            "stream_dq_trailing_week",
            failures.count_trailing_weeks,
            failures.TRAILING_WEEKS,
            ["dq_failures"],
        ),
        (
            "stream_failure_alerts",
            failures.raise_alerts,
            failures.ALERTS,
            ["dq_failures"],
        ),
        (
            "stream_amount_mismatch",
            records.watch_payments,
            records.AMOUNT_MISMATCHES,
            ["raw_payments", "raw_orders"],
        ),
        (
            "stream_orphan_resolution",
            documents.resolve_orphans,
            documents.ORPHANS,
            ["pdf_index", "raw_orders"],
        ),
    ],
)
def test_sink_table_matches_batch_result(
    archive, awkward_db, feed, statement, job, spec, sources
):
    feed(spec, lambda *streams: job(archive, *streams), *sources)
    assert_matches_sql(archive.read(spec), awkward_db, load_statements()[statement])


def test_each_upload_gets_one_validation_result(
    spark, archive, awkward_folder, awkward_db, feed
):
    snapshot = Snapshot(spark, awkward_folder)
    model = DocumentModel(awkward_db)

    def start_query(uploads_df):
        return documents.validate_uploads(
            archive, uploads_df, snapshot.records, snapshot.table("pdf_index")
        )

    feed(documents.UPLOAD_VALIDATION_RESULTS, start_query, "landing_objects")
    expected = [
        (path, model.judge(path).status)
        for path in model.landed
        if get_file_name(path) not in model.archived
    ]
    assert_rows_equal(
        archive.read(documents.UPLOAD_VALIDATION_RESULTS).select("path", "status"),
        expected,
    )


def test_each_landing_file_is_loaded_exactly_once(archive, replay_once):
    def start_query():
        return records.load_files(archive, lambda: DEFAULT_RUN)

    archive.folder.write("landing/csv/returns/a.csv", b"header\nR1,O1,,,\n,O1,,,\n")
    start_query().awaitTermination()
    archive.folder.write("landing/csv/returns/_b.csv", b"header\r\nR1,O2,,,\r\n")
    archive.folder.write(
        "landing/csv/returns/c 01:00.csv", b"header\nR3,O3,,,\nshort\n"
    )
    replay_once(RETURNS.raw_table, start_query)
    assert_rows_equal(
        archive.read(RETURNS.raw_table).select("return_id", "order_id"),
        [("R1", "O1"), (None, "O1"), ("R1", "O2")],
    )
    assert_rows_equal(
        archive.read(FILE_VALIDATION_RESULTS).select("verdict"),
        [("NULL_KEY",), ("ACCEPTED",), ("MALFORMED",)],
    )
    assert_rows_equal(
        archive.read(BAD_LINES).select("line_no", "line"), [(3, ",O1,,,"), (3, "short")]
    )
