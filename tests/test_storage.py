"""Test erasure, repair, bundles and expiry on a small on-disk archive. All data and corruption are synthetic."""

import os
import uuid
from datetime import timedelta

import pytest

from strongroom.plans import bundles
from strongroom.plans.expiry import expirable_files
from strongroom.plans.housekeeping import reconcile_orphans
from strongroom.plans.index_repair import LOST_FILES, repair_index
from strongroom.plans.pdf_archival import archive_documents
from strongroom.schema import ORDERS, PDF_INDEX, PDF_MANIFEST
from strongroom.sources.snapshot import REQUESTS_SCHEMA
from strongroom.sources.table import Table
from tests.support.jobs import (
    SAMPLE_PDFS,
    GOOD,
    VALID_PDF_PATH,
    NEXT_RUN,
    EXPECTED_INDEX_ROWS,
    RUN,
    attempts,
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


@pytest.fixture
def dealt_out(monkeypatch):
    """Record the table name and the number of shuffled rows for each write."""
    original_arrange, row_counts = Table._arrange, []

    def count_and_arrange(table, df):
        row_counts.append((table.spec.name, df.count()))
        return original_arrange(table, df)

    monkeypatch.setattr(Table, "_arrange", count_and_arrange)
    return row_counts


def test_reconciliation_shuffles_only_resolved_orphans(spark, archive, dealt_out):
    entries = [
        ("a.pdf", "O1", "ORPHAN"),
        ("b.pdf", "O1", "INVALID"),
        ("c.pdf", "O2", "ORPHAN"),
        ("d.pdf", None, None),
    ]
    rows = [
        (name, order_id, None, None, None, None, status, None, None)
        for name, order_id, status in entries * 2
    ]
    archive.table(PDF_INDEX).append(create_dataframe(spark, PDF_INDEX.columns, rows))
    merge(archive, ORDERS, ["O1"])
    dealt_out.clear()
    reconcile_orphans(archive)
    expected = [("a.pdf", "O1", "VALID"), *entries[1:]] * 2
    assert_rows_equal(
        archive.read(PDF_INDEX).select("file_name", "order_id", "status"), expected
    )
    assert dealt_out == [(PDF_INDEX.name, 2)]


def test_repair_indexes_untracked_files_and_marks_missing_files_idempotently(
    landed, stop_at
):
    archive_documents(landed, RUN)
    landed.folder.move(VALID_PDF_PATH, f"quarantine/pdfs/{GOOD}")
    for path in ("archive/pdfs/.hidden/_empty.pdf", "archive/pdfs/copy.bak"):
        landed.folder.write(path, b"")
    original_files = read_archive_files(landed, "archive", "quarantine")
    stop_at(PDF_INDEX, repair_index, landed, NEXT_RUN)
    assert_rows_equal(read_pdf_index(landed), EXPECTED_INDEX_ROWS)

    new_index_rows = [
        (GOOD, "VALID", f"quarantine/pdfs/{GOOD}"),
        ("_empty.pdf", "INVALID", "archive/pdfs/.hidden/_empty.pdf"),
    ]
    for _ in range(2):
        repair_index(landed, NEXT_RUN)
        assert_rows_equal(
            read_pdf_index(landed),
            [(GOOD, "FAILED", None), *EXPECTED_INDEX_ROWS[1:], *new_index_rows],
        )
    assert collect_rows(landed.read(LOST_FILES), "archive_path") == [(VALID_PDF_PATH,)]
    assert read_archive_files(landed, "archive", "quarantine") == original_files
    assert [status for job, status in attempts(landed) if job == "index_repair"] == [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]


def test_documents_are_restored_from_bundles_without_original_files(spark, landed):
    empty_pdf, missing_pdf, corrupt_pdf = (
        f"invoice_O1_20240{month}05.pdf" for month in (2, 3, 4)
    )
    merge(
        landed,
        PDF_MANIFEST,
        *([name, "O1"] for name in (empty_pdf, missing_pdf, corrupt_pdf)),
    )
    write_landing_pdfs(
        landed, {empty_pdf: b"", missing_pdf: invoice("O1"), corrupt_pdf: invoice("O1")}
    )
    archive_documents(landed, RUN)
    landed.folder.move(f"archive/pdfs/2024/03/O1/{missing_pdf}", "elsewhere/lost")
    bundles.pack_stored_documents(landed)
    landed.folder.move("archive", "elsewhere/archive")
    (bundle,) = (get_local_root(landed) / "bundles/202404").iterdir()
    bundle.write_bytes(bundle.read_bytes().upper())

    restored_df = bundles.restore_from_bundles(
        landed,
        create_dataframe(spark, REQUESTS_SCHEMA, [(1, None, "O1", None, None, None)]),
    )
    expected = [
        (GOOD, "RESTORED"),
        (empty_pdf, "RESTORED"),
        (missing_pdf, "MISSING"),
        (corrupt_pdf, "FAILED"),
    ]
    assert_rows_equal(restored_df.select("file_name", "state"), expected)
    assert read_archive_files(landed, "restore") == {
        f"restore/O1/{GOOD}": SAMPLE_PDFS[GOOD],
        f"restore/O1/{empty_pdf}": b"",
    }


def test_only_unused_files_are_listed_for_expiry(
    archive, stop_at, tmp_path, monkeypatch
):
    for customer_id in ("C1", "C2"):
        merge(archive, ORDERS, ["O1", customer_id])
    stop_at(ORDERS.curated_table, merge, archive, ORDERS, ["O1", "C3"])
    active_dir, stale_dir, recent_dir = (
        tmp_path / "scratch" / str(uuid.uuid4()) for _ in range(3)
    )
    monkeypatch.setattr(
        "strongroom.plans.expiry.checkpoint_folder", lambda _: f"file:{active_dir}"
    )
    for file in (
        active_dir / "a",
        stale_dir / "a",
        recent_dir / "a",
        recent_dir / "b",
        tmp_path / "scratch/not of a session/a",
    ):
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"123")
        if file.name == "a":
            os.utime(file, (0, 0))

    def validate_and_list_files(report_df):
        rows = collect_rows(report_df)
        assert all(
            os.path.getsize(location.removeprefix("file://")) == size and timestamp
            for location, _, size, timestamp in rows
        )
        return sorted(
            (kind, location.removeprefix("file://")) for location, kind, _, _ in rows
        )

    scratch_entry, (kind, _) = validate_and_list_files(expirable_files(archive))
    assert (scratch_entry, kind) == (("SCRATCH", str(stale_dir / "a")), "SUPERSEDED")
    zero_retention_files = validate_and_list_files(
        expirable_files(archive, timedelta(0))
    )
    assert [kind for kind, _ in zero_retention_files] == [
        "ABANDONED",
        *["SCRATCH"] * 3,
        "SUPERSEDED",
    ]
    (active_file,) = archive.records(ORDERS).inputFiles()
    assert not any(
        path.endswith(active_file.rsplit("/", 1)[1]) for _, path in zero_retention_files
    )
