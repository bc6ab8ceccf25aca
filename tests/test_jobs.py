"""Test the batch jobs on a small on-disk archive, covering normal runs and crash recovery. All data is synthetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from strongroom import Archive, cli, session
from strongroom.errors import MissingInputError, SettingsError
from strongroom.plans.housekeeping import keep_house, reconcile_orphans
from strongroom.plans.pdf_archival import (
    archive_documents,
    plan_moves,
    get_planned_moves,
    relocate_reconciled,
    requeue_quarantined,
)
from strongroom.plans.stored_files import audit_files, restore_documents
from strongroom.plans.structured_load import (
    BAD_LINES,
    load_delivery,
    log_failures,
    merge_load,
)
from strongroom.plans.weekly import run_week
from strongroom.schema import (
    AUDIT_LOG,
    DQ_FAILURES,
    DQ_SUMMARY,
    ORDER_ITEMS,
    ORDERS,
    PDF_INDEX,
    string_columns,
)
from strongroom.sources.table import Table
from tests.support.jobs import (
    SAMPLE_CSV_BATCH,
    SAMPLE_PDFS,
    EARLY,
    EXPECTED_FAILURES,
    GOOD,
    VALID_PDF_PATH,
    NEXT_RUN,
    EXPECTED_INDEX_ROWS,
    RUN,
    WRONG,
    attempts,
    write_landing_csvs,
    read_pdf_index,
    write_landing_pdfs,
    merge,
)
from tests.support.pdfs import invoice
from tests.support.rows import (
    assert_rows_equal,
    read_archive_files,
    create_dataframe,
    get_local_root,
    collect_rows,
)


def test_cli_runs_weekly_pipeline(archive, capsys):
    write_landing_csvs(archive, SAMPLE_CSV_BATCH)
    archive.folder.write("landing/csv/orders/more.csv", b"header\nO7,C1,,,,\nO8;C1\n")
    write_landing_pdfs(archive, {**SAMPLE_PDFS, "notes.txt": b"x"})
    root = str(get_local_root(archive))
    assert (
        cli.main(
            ["weekly", "--root", root, "--run-id", "w26", "--run-date", "2024-06-30"]
        )
        == 0
    )

    assert_rows_equal(
        archive.records(ORDERS).select("order_id", "order_status"),
        [("O1", "PLACED"), ("O2", "PLACED")],
    )
    assert collect_rows(archive.read(BAD_LINES), "path", "line_no", "line") == [
        ("landing/csv/orders/more.csv", 3, "O8;C1")
    ]
    assert_rows_equal(
        archive.read(DQ_FAILURES).select("rule_name", "record_id"), EXPECTED_FAILURES
    )
    assert_rows_equal(
        archive.read(DQ_SUMMARY).select("rule_name", "failure_count"),
        [(rule, 1) for rule, _ in EXPECTED_FAILURES],
    )
    assert_rows_equal(read_pdf_index(archive), EXPECTED_INDEX_ROWS)
    assert list(read_archive_files(archive, "landing/pdfs")) == [
        "landing/pdfs/notes.txt"
    ]
    assert attempts(archive) == [
        (job, "SUCCESS") for job in ("housekeeping", "pdf_archival", "structured_load")
    ]
    assert cli.main(["report", "orphans", "--root", root]) == 0
    assert EARLY in capsys.readouterr().out


def test_cli_runs_retrieval_and_maintenance_commands(spark, landed, tmp_path, capsys):
    def run_cli(*args):
        assert cli.main([*args, "--root", str(get_local_root(landed))]) == 0
        return capsys.readouterr().out

    requests_path = str(tmp_path / "requests")
    create_dataframe(spark, string_columns("order_id"), [("O1",)]).write.parquet(
        requests_path
    )
    run_cli(
        "archive-documents",
        "--run-id",
        "a",
        "--run-date",
        "2024-06-30",
        "--clock",
        "2024-07-01T00:00Z",
    )
    assert GOOD in run_cli("export", "--requests", requests_path)
    assert f"restore/O1/{GOOD}" in run_cli("restore", "--requests", requests_path)
    assert run_cli("audit-files").count("|OK") == 3
    run_cli("pack")
    assert list(read_archive_files(landed, "bundles").values()) == [SAMPLE_PDFS[GOOD]]
    assert "RESTORED" in run_cli(
        "restore", "--requests", requests_path, "--from-bundles"
    )

    write_landing_csvs(landed, SAMPLE_CSV_BATCH)
    run_cli("stream-csv", "--run-id", "s")
    merge_load(landed, ORDERS, landed.read(ORDERS.raw_table), RUN.clock)
    run_cli("move-cold", "--run-date", "2024-06-30", "--active-days", "30")
    run_cli("compact-tables")
    assert landed.read(ORDERS.cold_table).count() == 2
    assert "/curated/orders/data/" in run_cli("expirable-files")
    assert run_cli("plan-lifecycle", "--requests", requests_path).count("|KEEP") == 3


def test_all_reports_run_on_empty_archive(archive):
    archive.create_tables()
    row_counts = {
        name: len(report(archive, RUN.run_date).collect())
        for name, report in cli.REPORTS.items()
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "tables": 65,
        "scorecard": 10,
    }


def test_cli_query_uses_snapshot_date(spark, awkward_folder, tmp_path):
    args = [
        "--snapshot",
        awkward_folder,
        "--taken-on",
        "2024-06-09",
        "--output",
        str(tmp_path / "result"),
    ]
    assert cli.main(["query", "dq_summary_weekly", *args]) == 0
    assert set(collect_rows(spark.read.parquet(args[-1]), "week_ending")) == {
        (date(2024, 6, 9),)
    }


def test_failure_log_is_scanned_only_on_rerun(spark, archive, monkeypatch):
    def log_failure(run, record_id):
        columns = string_columns("table_name", "rule_name", "record_id", "reason")
        log_failures(
            archive,
            run,
            create_dataframe(
                spark, columns, [("orders", "some_rule", record_id, "why")]
            ),
        )

    log_failure(RUN, "O1")
    with monkeypatch.context() as patched:
        patched.setattr(Table, "_scan", lambda *_: pytest.fail("the log was read"))
        log_failure(NEXT_RUN, "O2")
    log_failure(RUN, "O3")
    assert_rows_equal(
        archive.read(DQ_FAILURES).select("run_id", "record_id"),
        [(RUN.run_id, "O3"), (NEXT_RUN.run_id, "O2")],
    )


def test_invalid_settings_are_rejected_before_any_write(spark, archive):
    for invalid_settings in (
        {"run_id": ""},
        {"run_date": None},
        {"clock": datetime(2024, 7, 1)},
    ):
        with pytest.raises(SettingsError):
            replace(RUN, **invalid_settings)
    with pytest.raises(SettingsError):
        Archive(spark, " ")
    with pytest.raises(SettingsError):
        run_week(archive, RUN, retention_days=-1)
    assert (
        cli.main(
            [
                "load",
                "--root",
                str(get_local_root(archive)),
                "--run-id",
                "",
                "--run-date",
                "2024-06-30",
            ]
        )
        == 1
    )
    assert not get_local_root(archive).exists()


def test_pipeline_fails_when_entity_has_no_valid_file(archive):
    write_landing_csvs(archive, {**SAMPLE_CSV_BATCH, "payments": [",O1,,,,"]})
    with pytest.raises(MissingInputError, match="payments"):
        run_week(archive, RUN)
    assert_rows_equal(archive.records(ORDERS), [])
    assert attempts(archive) == [("structured_load", "FAILED")]


def test_interrupted_load_resumes_and_housekeeping_runs_after_failed_archival(
    archive, stop_at
):
    merge(archive, ORDER_ITEMS, ["I1", "O1", "P1", "old"])
    write_landing_csvs(archive, SAMPLE_CSV_BATCH)
    stop_at(ORDER_ITEMS.curated_table, run_week, archive, RUN)
    assert collect_rows(archive.records(ORDER_ITEMS), "product_name") == [("old",)]

    load_delivery(archive, RUN)
    with pytest.raises(MissingInputError, match="NO_OBJECTS"):
        run_week(archive, RUN)
    assert collect_rows(archive.records(ORDER_ITEMS), "product_name") == [
        ("Mug, blue",)
    ]
    assert (
        archive.read(ORDERS.raw_table).count() == archive.records(ORDERS).count() == 2
    )
    assert_rows_equal(
        archive.read(DQ_FAILURES).select("rule_name", "record_id"), EXPECTED_FAILURES
    )
    load_attempts = [
        ("structured_load", status) for status in ("FAILED", "SUCCESS", "SUCCESS")
    ]
    assert attempts(archive) == [
        ("housekeeping", "SUCCESS"),
        ("pdf_archival", "FAILED"),
        *load_attempts,
    ]


def test_retry_indexes_files_moved_before_crash(landed, stop_at):
    stop_at(PDF_INDEX, archive_documents, landed, RUN)
    assert read_archive_files(landed, "landing") == {}
    assert archive_documents(landed, RUN) == "SUCCESS"
    assert_rows_equal(read_pdf_index(landed), EXPECTED_INDEX_ROWS)
    assert attempts(landed) == [("pdf_archival", "FAILED"), ("pdf_archival", "SUCCESS")]


def test_next_run_completes_interrupted_run_first(landed, stop_at):
    stop_at(PDF_INDEX, archive_documents, landed, RUN)
    write_landing_pdfs(landed, {"late.pdf": b""})
    assert archive_documents(landed, NEXT_RUN) == "SUCCESS"
    expected = [
        *((name, RUN.run_id) for name, _, _ in EXPECTED_INDEX_ROWS),
        ("late.pdf", NEXT_RUN.run_id),
    ]
    assert_rows_equal(landed.read(PDF_INDEX).select("file_name", "run_id"), expected)


def test_archived_files_and_completed_runs_are_not_reprocessed(landed):
    archive_documents(landed, RUN)
    write_landing_pdfs(landed, {GOOD: b"sent again"})
    assert archive_documents(landed, NEXT_RUN) == "NO_OP"
    write_landing_pdfs(landed, {"late.pdf": b""})
    assert archive_documents(landed, RUN) == "NO_OP"
    assert_rows_equal(read_pdf_index(landed), EXPECTED_INDEX_ROWS)
    assert len(read_archive_files(landed, "landing")) == 2


def test_archival_isolates_move_failure_and_accepts_custom_reader(landed):
    landed.folder.write("archive/pdfs/2024/01/O1", b"a file where the folder should be")
    assert (
        archive_documents(landed, RUN, reader=lambda content: (1, "no id here"))
        == "SUCCESS"
    )
    assert_rows_equal(
        read_pdf_index(landed),
        [
            (GOOD, "FAILED", None),
            (WRONG, "VALID", f"archive/pdfs/2024/01/O2/{WRONG}"),
            EXPECTED_INDEX_ROWS[2],
        ],
    )
    assert read_archive_files(landed, "landing") == {
        f"landing/pdfs/{GOOD}": SAMPLE_PDFS[GOOD]
    }


def test_reconciled_orphan_stays_in_quarantine_and_can_be_restored(spark, landed):
    archive_documents(landed, RUN)
    merge(landed, ORDERS, ["O3"])
    keep_house(landed, RUN)
    requeue_quarantined(landed, RUN.run_id)
    assert set(read_archive_files(landed, "landing", "quarantine")) == {
        f"landing/pdfs/sub/{WRONG}",
        f"quarantine/pdfs/{EARLY}",
    }
    restore_documents(
        landed,
        create_dataframe(
            spark, string_columns("order_id"), [("O3",), ("O3",), ("O2",), (None,)]
        ),
    )
    assert read_archive_files(landed, "restore") == {
        f"restore/O3/{EARLY}": SAMPLE_PDFS[EARLY]
    }


def test_interrupted_relocation_resumes_and_keeps_files_consistent_with_index(
    landed, stop_at
):
    archive_documents(landed, RUN)
    merge(landed, ORDERS, ["O3"])
    reconcile_orphans(landed)
    stop_at(PDF_INDEX, relocate_reconciled, landed, NEXT_RUN)
    assert relocate_reconciled(landed, NEXT_RUN) == "SUCCESS"
    assert relocate_reconciled(landed, replace(NEXT_RUN, run_id="again")) == "NO_OP"
    paths = [
        VALID_PDF_PATH,
        f"quarantine/pdfs/{WRONG}",
        f"archive/pdfs/2024/01/O3/{EARLY}",
    ]
    assert_rows_equal(
        audit_files(landed).drop("order_id"), [(path, "OK") for path in paths]
    )


def test_audit_detects_missing_changed_and_unindexed_files(landed):
    archive_documents(landed, RUN)
    # Simulate a misplaced file and a corrupted file.
    landed.folder.move(f"quarantine/pdfs/{WRONG}", "quarantine/pdfs/_stray")
    (get_local_root(landed) / VALID_PDF_PATH).write_bytes(b"")
    files_before = read_archive_files(landed, "archive", "quarantine")
    expected = [
        (VALID_PDF_PATH, "O1", "CHANGED"),
        (f"quarantine/pdfs/{WRONG}", "O2", "MISSING"),
        (f"quarantine/pdfs/{EARLY}", "O3", "OK"),
        ("quarantine/pdfs/_stray", None, "UNINDEXED"),
    ]
    assert_rows_equal(audit_files(landed), expected)
    assert read_archive_files(landed, "archive", "quarantine") == files_before


def test_housekeeping_overwrites_only_current_week_and_applies_retention(
    spark, archive
):
    last_week = (date(2024, 6, 23), "orders", "rule", 7)
    archive.table(DQ_SUMMARY).append(
        create_dataframe(spark, DQ_SUMMARY.columns, [last_week])
    )
    archive.table(DQ_FAILURES).append(
        create_dataframe(
            spark, DQ_FAILURES.columns, [("orders", "rule", None, "", "", RUN.clock)]
        )
    )
    keep_house(archive, RUN)
    keep_house(
        archive, replace(RUN, clock=RUN.clock + timedelta(days=2)), retention_days=1
    )
    assert_rows_equal(
        archive.read(DQ_SUMMARY), [last_week, (RUN.run_date, "orders", "rule", 1)]
    )
    assert collect_rows(archive.read(AUDIT_LOG), "started_at") == [
        (datetime(2024, 7, 3),)
    ]


def test_load_preserves_source_paths_for_special_file_names(archive):
    names = [
        "_late.csv",
        ".x.csv",
        "2024-06-30T01:00.csv",
        "_a=b.csv",
        "_sub/%5F+.csv",
        "x._COPYING_",
    ]
    write_landing_csvs(archive, {**SAMPLE_CSV_BATCH, "orders": []})
    for name in names:
        archive.folder.write(
            f"landing/csv/orders/{name}", f"header\n{name},,,,,".encode()
        )
    load_delivery(archive, RUN)
    loaded_df = archive.read(ORDERS.raw_table).select("order_id", "path", "line_no")
    assert_rows_equal(
        loaded_df, [(name, f"landing/csv/orders/{name}", 2) for name in names]
    )


def test_file_replaced_after_validation_is_deferred_to_next_run(landed):
    plan_moves(landed, RUN)
    write_landing_pdfs(landed, {GOOD: invoice("O2")})
    archive_documents(landed, RUN)
    assert_rows_equal(
        read_pdf_index(landed), [(GOOD, "FAILED", None), *EXPECTED_INDEX_ROWS[1:]]
    )
    assert read_archive_files(landed, "landing", "archive") == {
        f"landing/pdfs/{GOOD}": invoice("O2")
    }

    write_landing_pdfs(landed, {"cut.pdf": invoice("O2")[:-9]})
    archive_documents(landed, NEXT_RUN)
    planned_moves_df = get_planned_moves(landed, NEXT_RUN.run_id).select(
        "file_name", "cause", "parse_error"
    )
    assert_rows_equal(
        planned_moves_df,
        [(GOOD, "CONTENT_MISMATCH", None), ("cut.pdf", "NO_MANIFEST", "TRUNCATED")],
    )


def test_root_without_scheme_never_resolves_to_executor_local_disk(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_single_machine", lambda _: False)
    with pytest.raises(SettingsError, match="own disk"):
        Archive(spark, "/data/archive")
    assert (
        Archive(spark, "file:///mounted/archive").folder.uri
        == "file:///mounted/archive"
    )
    hdfs_session = spark.newSession()
    hdfs_session.conf.set("fs.defaultFS", "hdfs://cluster/")
    assert (
        session.qualify_path(hdfs_session, "/data/archive")
        == "hdfs://cluster/data/archive"
    )
