"""Test the PDF queries against a reference model that processes one file at a time."""

import re
import zlib
from collections import Counter
from datetime import datetime

import pytest

from strongroom.queries import jobs, retrieval, streams, values
from strongroom.queries.rehearsal import DEFAULT_RUN
from tests.support.brute_force import (
    DocumentModel,
    get_file_name,
    parse_file_name,
    read_simple_pdf,
    sha256,
)
from tests.support.rows import assert_rows_equal, select


@pytest.fixture(scope="module")
def model(awkward_db):
    return DocumentModel(awkward_db)


@pytest.fixture(scope="module")
def merged_model(awkward_db):
    return DocumentModel(awkward_db, "merged")


def test_archival_indexes_every_new_file(spark, awkward_folder, awkward_db, model):
    new_rows = [
        (
            outcome.name,
            outcome.order_id,
            outcome.destination,
            "INVOICE",
            outcome.digits,
            None,
            outcome.status,
            "run-1",
            DEFAULT_RUN.clock,
        )
        for outcome in model.outcomes()
    ]
    assert_rows_equal(jobs.job_pdf_archival(spark, awkward_folder), new_rows)
    assert_rows_equal(
        jobs.pdf_index_append(spark, awkward_folder),
        new_rows + select(awkward_db, "FROM pdf_index"),
    )


def test_archival_without_inputs_indexes_nothing(spark, empty_folder):
    assert_rows_equal(jobs.job_pdf_archival(spark, empty_folder), [])


@pytest.mark.parametrize(
    ("query", "top"),
    [(jobs.pdf_archive_move, "archive/"), (jobs.pdf_quarantine_move, "quarantine/")],
)
def test_move_preserves_file_content(spark, awkward_folder, model, query, top):
    moved = {
        outcome.destination: model.objects[outcome.path]
        for outcome in model.outcomes()
        if outcome.destination
    }
    expected = [
        (path, len(content), sha256(content))
        for path, content in moved.items()
        if path.startswith(top)
    ]
    assert_rows_equal(query(spark, awkward_folder), expected)


def test_results_union_includes_archive_and_quarantine_outcomes(
    spark, awkward_folder, model
):
    expected = [
        (outcome.name, outcome.path, outcome.cause, outcome.status, outcome.destination)
        for outcome in model.outcomes()
    ]
    assert_rows_equal(jobs.pdf_results_union(spark, awkward_folder), expected)


def test_restored_documents_match_landing_files(
    spark, awkward_folder, awkward_db, model
):
    request_counts = Counter(
        order_id
        for order_id, in select(awkward_db, "SELECT order_id FROM retrieval_requests")
    )
    expected = [
        (
            name,
            order_id,
            destination,
            f"restore/{order_id}/{name}",
            request_counts[order_id],
            len(content),
            sha256(content),
        )
        for path, name, order_id, _, status, _, destination in model.outcomes()
        if status == "VALID" and request_counts[order_id]
        for content in [model.objects[path]]
    ]
    assert expected
    assert_rows_equal(
        retrieval.retrieve_document_bytes(spark, awkward_folder), expected
    )


def test_reprocessing_validates_rejected_files_against_merged_tables(
    spark, awkward_folder, model, merged_model
):
    expected = [
        (first.name, first.status, second.status, second.order_id, second.destination)
        for first, second in zip(model.outcomes(), merged_model.outcomes(), strict=True)
        if first.status != "VALID"
    ]
    assert any(first != second for _, first, second, _, _ in expected)
    assert_rows_equal(jobs.job_quarantine_reprocess(spark, awkward_folder), expected)


def test_reconciled_orphans_are_relocated(spark, sample_folder, sample_db):
    initial_model = DocumentModel(sample_db)
    orders = DocumentModel(sample_db, "merged").orders
    expected = [
        (
            name,
            "VALID",
            f"archive/pdfs/{date_digits[:4]}/{date_digits[4:6]}/{order_id}/{name}",
        )
        for path, name, order_id, date_digits, status, _, _ in initial_model.outcomes()
        if status == "ORPHAN" and order_id in orders
        if parse_file_name(name)[0] == order_id
        and initial_model.printed_id(path) in (None, order_id)
    ]
    assert expected
    relocated_df = jobs.job_relocate_reconciled(spark, sample_folder)
    assert_rows_equal(
        relocated_df.select("file_name", "status", "archive_path"), expected
    )


def test_stream_validates_each_upload_independently(spark, awkward_folder, model):
    outcomes = [
        model.judge(path)
        for path in model.landed
        if get_file_name(path) not in model.archived
    ]
    expected = [
        (
            outcome.path,
            outcome.name,
            outcome.order_id,
            outcome.status,
            outcome.destination,
        )
        for outcome in outcomes
    ]
    assert_rows_equal(streams.stream_pdf_validation(spark, awkward_folder), expected)


def test_weekly_pipeline_row_counts(spark, awkward_folder, awkward_db, merged_model):
    row_counts = Counter()
    new_rows = [
        (outcome.status, outcome.order_id) for outcome in merged_model.outcomes()
    ]
    for status, order_id in (
        select(awkward_db, "SELECT status, order_id FROM pdf_index") + new_rows
    ):
        row_counts[
            "pdf_index",
            (
                "VALID"
                if status == "ORPHAN" and order_id in merged_model.orders
                else status
            ),
        ] += 1
    for log_table in ("dq_failures", "logged_failures"):
        for rule_name, checked_at in select(
            awkward_db, f"SELECT rule_name, checked_at FROM {log_table}"
        ):
            row_counts["dq_failures", rule_name] += 1
            row_counts["dq_summary_weekly", rule_name] += checked_at >= datetime(
                2024, 6, 23
            )
    for table in (
        "customers",
        "orders",
        "order_items",
        "payments",
        "returns",
        "pdf_manifest",
    ):
        row_counts[table, "all"] = len(select(awkward_db, f"FROM merged_{table}"))
    start_times = select(awkward_db, "SELECT started_at FROM audit_log")
    row_counts["audit_log", "all"] = 3 + sum(
        start is None or start >= datetime(2024, 4, 2) for start, in start_times
    )
    assert_rows_equal(
        jobs.job_weekly_chain(spark, awkward_folder),
        [(*key, total) for key, total in row_counts.items() if total],
    )


def get_expected_failure_reason(content):
    for predicate, reason in [
        (lambda: content is None, "FETCH_ERROR"),
        (lambda: not content, "EMPTY"),
        (lambda: not content.startswith(b"%PDF-"), "NOT_PDF"),
        (lambda: not content.rstrip().endswith(b"%%EOF"), "TRUNCATED"),
        (lambda: b"/Encrypt" in content, "UNSUPPORTED"),
    ]:
        if predicate():
            return reason
    try:
        return None if read_simple_pdf(content)[1] else "NO_TEXT"
    except zlib.error:
        return "CORRUPT"


def read_stored_pdfs(connection):
    rows = select(connection, "SELECT path, content FROM stored_objects")
    return {
        path: content
        for path, content in rows
        if re.fullmatch(r"(?s)(archive|quarantine)/pdfs/.*\.pdf", path)
    }


def test_run_report_counts_inputs_and_outcomes_per_run(
    spark, awkward_folder, awkward_db
):
    model, expected = DocumentModel(awkward_db), []
    for run_id in ("run-1", "run-2"):
        outcomes = model.outcomes()
        valid = [outcome for outcome in outcomes if outcome.status == "VALID"]
        status_counts = (
            sum(outcome.status == status for outcome in outcomes)
            for status in ("INVALID", "ORPHAN", "FAILED")
        )
        unreadable_count = sum(
            model.pages[outcome.path][0] is None for outcome in valid
        )
        initial_counts = len(model.landed), len(model.archived), len(outcomes)
        expected.append(
            (
                run_id,
                "SUCCESS",
                *initial_counts,
                len(outcomes),
                len(valid),
                *status_counts,
                unreadable_count,
            )
        )
        model.archived |= {outcome.name for outcome in valid}
        model.landed = sorted(
            set(model.landed)
            - {outcome.path for outcome in outcomes if outcome.destination}
        )
    assert_rows_equal(jobs.pdf_run_report(spark, awkward_folder), expected)
