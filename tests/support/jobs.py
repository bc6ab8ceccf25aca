"""Synthetic runs, CSV batch and PDFs for a small test archive, with helpers to load them."""

from datetime import date, datetime, timezone

from strongroom import Run
from strongroom.plans.structured_load import merge_load
from strongroom.schema import AUDIT_LOG, PDF_INDEX
from tests.support.pdfs import invoice
from tests.support.rows import create_dataframe, collect_rows

RUN = Run("week 26", date(2024, 6, 30), datetime(2024, 7, 1, tzinfo=timezone.utc))
NEXT_RUN = Run("week 27", date(2024, 7, 7), datetime(2024, 7, 8, tzinfo=timezone.utc))
GOOD, WRONG, EARLY = (
    f"invoice_{order_id}_20240105.pdf" for order_id in ("O1", "O2", "O3")
)
VALID_PDF_PATH = f"archive/pdfs/2024/01/O1/{GOOD}"
SAMPLE_PDFS = {GOOD: invoice("O1"), f"sub/{WRONG}": invoice("O1"), EARLY: invoice("O3")}
EXPECTED_INDEX_ROWS = [
    (GOOD, "VALID", VALID_PDF_PATH),
    (WRONG, "INVALID", f"quarantine/pdfs/{WRONG}"),
    (EARLY, "ORPHAN", f"quarantine/pdfs/{EARLY}"),
]
SAMPLE_CSV_BATCH = {
    "customers": ["C1,Ann,,,1/1/2024,in"],
    "orders": ["O1,C1,1/5/2024,placed,10,", "O2,C9,1/5/2024,placed,0,"],
    "order_items": ['I1,O1,P1,"Mug, blue",2,5'],
    "payments": ["Y1,O1,1/5/2024,card,10,paid"],
    "returns": [],
    "pdf_manifest": [
        f"{name},{name.split('_')[1]},invoice,1/5/2024" for name in (GOOD, WRONG, EARLY)
    ],
}
EXPECTED_FAILURES = [("invalid_customer_fk", "O2"), ("orphan_pdf", "O3")]


class SimulatedCrash(Exception):
    pass


def write_landing_csvs(archive, csv_batch):
    for entity, lines in csv_batch.items():
        archive.folder.write(
            f"landing/csv/{entity}/{entity}.csv", "\n".join(["header", *lines]).encode()
        )


def write_landing_pdfs(archive, documents):
    for name, content in documents.items():
        archive.folder.write(f"landing/pdfs/{name}", content)


def merge(archive, entity, *records):
    rows = [
        (*record, *[None] * (len(entity.columns) - len(record)), RUN.run_date)
        for record in records
    ]
    merge_load(
        archive,
        entity,
        create_dataframe(archive.spark, entity.raw_types, rows),
        RUN.clock,
    )


def attempts(archive):
    return sorted(collect_rows(archive.read(AUDIT_LOG), "job_id", "status"))


def read_pdf_index(archive):
    return archive.read(PDF_INDEX).select("file_name", "status", "archive_path")
