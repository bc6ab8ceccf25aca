"""Write test snapshots. All names, contact details and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from strongroom.schema import ENTITIES
from strongroom.sources.snapshot import SNAPSHOT_TABLES
from tests.support.pdfs import build_content_stream, invoice, pdf
from tests.support.rows import create_arrow_table

LOAD_DAYS = [
    date(2024, 1, 7),
    date(2024, 3, 3),
    date(2024, 6, 9),
    date(2024, 6, 16),
    date(2024, 6, 23),
]
TIMESTAMPS = [
    boundary + timedelta(microseconds=offset)
    for boundary in (
        datetime(2024, 4, 2),
        datetime(2024, 6, 9),
        datetime(2024, 6, 23),
        datetime(2024, 7, 7),
    )
    for offset in (-1, 0, 1_500_000)
]
ORDER_IDS = [
    *(f"O{number}" for number in range(1, 25)),
    "",
    "o1",
    " O2",
    "O\u0663",
    "\U0001f9fe",
    "\uffee",
]
ORDER_FOREIGN_KEYS = [*ORDER_IDS, *["O1"] * 12, None, "O99", "o3\t", "\xa0O4", "NULL"]
CUSTOMER_IDS = [*(f"C{number}" for number in range(1, 60)), "", " C1"]
DATES = [
    None,
    "",
    "1/5/24",
    "2024-01-05",
    "02/30/2024",
    "6/30/2023",
    "07/01/2023",
    " 06/30/2024\t",
    "7/1/2024",
]
DATES += ["1/1/1500", *(f"5/{day}/2024" for day in (1, 1, 2, 5, 9, 13))]
UPDATE_TIMESTAMPS = [
    None,
    "2024-01-05T01:02:03",
    "2024-1-5T1:2:3",
    "2024-06-01T00:00:00",
    "2024-06-01T00:00:00Z",
    "soon",
]
AMOUNTS = [
    None,
    " ",
    "NaN",
    "1,000",
    "0",
    "-0.25",
    "1e2",
    "+100.",
    ".5",
    "1",
    "9",
    "11",
    "11.000000001",
    "1e30",
]
AMOUNTS += [
    "10",
    "10.0",
    "\xa010.00",
    "1000e-2",
    "0.0000000005",
    "123456789012345.123456789",
]
PDF_FILE_NAMES = [
    f"invoice_{order}_{day}.pdf"
    for order in [*ORDER_IDS[:16], "O\u0663", "O99"]
    for day in (20240105, 20241399)
]
PDF_FILE_NAMES += [
    ".pdf",
    "_a.pdf",
    ".b.pdf",
    "a b+c%20d.pdf",
    "reçu [1]{2}*?.pdf",
    "a:b#c.pdf",
    "invoice_O1_20240105.pdf\n.pdf",
]
TEXTS = [None, "", " ", "Zoë", 'a "b", c', "back\\slash", "NULL", "long " * 2000]


def write_snapshot(snapshot_dir, **tables):
    """Write a snapshot with the given rows, leaving unspecified tables empty."""
    for name, columns in SNAPSHOT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            f"{snapshot_dir}/{name}.parquet",
        )
    return str(snapshot_dir)


def write_edge_case_snapshot(snapshot_dir, sample_dir, seed=7):
    """Copy the sample snapshot and add rows of low-cardinality edge-case values to force ties and key collisions."""
    for name, rows in generate_edge_case_tables(random.Random(seed)).items():
        edge_case_table = create_arrow_table(SNAPSHOT_TABLES[name], rows)
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            f"{snapshot_dir}/{name}.parquet",
        )
    return str(snapshot_dir)


def generate_edge_case_tables(rng):
    def generate_rows(count, *pools):
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rows[: count // 10]

    def generate_ids(prefix, count):
        return ["", *(f"{prefix}{number}" for number in range(count))]

    emails = [
        None,
        "none",
        *["nobody@example.test"] * 25,
        *(f" Person{n}@Example.test" for n in range(15)),
    ]
    phones = [None, "12-34", *(f"+0 (555) 010-{n:02}" for n in range(40))]
    pools = {
        "customers": (
            CUSTOMER_IDS,
            TEXTS,
            emails,
            phones,
            DATES,
            [None, "\tin\xa0", "méxico", "IN"],
        ),
        "orders": (
            ORDER_IDS,
            [None, "C0", *CUSTOMER_IDS[:4], ""],
            DATES,
            [None, "placed", "PLACED ", ""],
            AMOUNTS,
            UPDATE_TIMESTAMPS,
        ),
        "order_items": (
            generate_ids("I", 80),
            ORDER_FOREIGN_KEYS,
            [None, "", "P1", "P1"],
            TEXTS,
            [None, "1", "+002", "-1", "2.0"],
            AMOUNTS,
        ),
        "payments": (
            generate_ids("Y", 120),
            ORDER_FOREIGN_KEYS,
            DATES,
            [None, "card"],
            AMOUNTS,
            [None, "FAILED", *[" paid"] * 8],
        ),
        "returns": (generate_ids("R", 30), ORDER_FOREIGN_KEYS, DATES, TEXTS, AMOUNTS),
        "pdf_manifest": (
            PDF_FILE_NAMES[20:],
            ORDER_FOREIGN_KEYS,
            [None, "", "invoice", "Receipt"],
            DATES,
        ),
    }
    tables = {
        f"raw_{name}": generate_rows(160, *columns, LOAD_DAYS)
        + generate_rows(3, [None], *columns[1:], LOAD_DAYS[1:3])
        for name, columns in pools.items()
    }
    tables["raw_returns"].append((None, "O1", None, None, None, LOAD_DAYS[-1]))
    tables["raw_pdf_manifest"] += [
        (name, name.split("_")[1], "INVOICE", None, LOAD_DAYS[-1])
        for name in PDF_FILE_NAMES[4:36:2]
    ]

    run_ids = ["a", "b", "c", ""]
    pdf_statuses = ["VALID", "INVALID", "ORPHAN", "ORPHAN", "FAILED", "valid"]
    paths = [None, "quarantine/pdfs/x.pdf", "archive/pdfs/x.pdf"]
    job_statuses = [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "UPSTREAM_FAILED",
        "NO_OP",
        "SKIPPED",
        "failed",
    ]
    date_bounds = [None, None, date(2023, 7, 1), date(2024, 5, 2), date(2024, 5, 9)]
    requests = generate_rows(
        80,
        TIMESTAMPS,
        ORDER_FOREIGN_KEYS,
        [None, "C0", "C1", "C2", ""],
        date_bounds,
        date_bounds,
    )
    stored_objects = [
        obj
        for obj in _generate_landing_objects(random.Random(0))
        if obj[0].startswith("landing/")
    ]
    erasure_ids = [None, "C1", "C1", " C2", "C3", "c4", "C40"]
    return {
        **tables,
        "landing_csv_lines": _generate_landing_csv_lines(
            rng, {name: generate_rows(20, *columns) for name, columns in pools.items()}
        ),
        "landing_objects": _generate_landing_objects(rng),
        "pdf_index": generate_rows(
            40,
            PDF_FILE_NAMES[::3],
            ORDER_FOREIGN_KEYS,
            paths,
            ["INVOICE"],
            [None],
            [None],
            pdf_statuses,
            run_ids,
            TIMESTAMPS,
        ),
        "dq_failures": generate_rows(
            150,
            ["orders", ""],
            ["x", "X"],
            [None, "", "O1", "O2"],
            ["why", "Why"],
            run_ids,
            TIMESTAMPS,
        ),
        "audit_log": generate_rows(
            90,
            run_ids,
            ["job", ""],
            [None, "", "step"],
            job_statuses,
            [None, *TIMESTAMPS],
            [None, *TIMESTAMPS],
            LOAD_DAYS,
        ),
        "retrieval_requests": [
            (-number, *request) for number, request in enumerate(requests, start=1)
        ],
        "stored_objects": [
            *(
                (path.replace("landing/", "quarantine/"), *metadata, content or b"")
                for path, *metadata, content in stored_objects
            ),
            ("archive/pdfs/x.pdf", 0, TIMESTAMPS[0], b""),
        ],
        "erasure_requests": [
            (-number, TIMESTAMPS[0], customer_id)
            for number, customer_id in enumerate(erasure_ids, start=1)
        ],
    }


def _generate_landing_csv_lines(rng, records):
    def format_csv_field(value):
        if value is None:
            return ""
        needs_quotes = value == "" or "," in value or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    files = {
        "landing/csv/other/a.csv": {1: "a", 2: "b"},
        "landing/csv/orders.csv": {2: "x"},
        "elsewhere.csv": {2: "x"},
    }
    for entity in ENTITIES:
        header = ",".join(entity.columns)
        delimiters = "," * (len(entity.columns) - 1)
        entity_dir = f"landing/csv/{entity.name}"
        lines = [
            ",".join(map(format_csv_field, record)).replace("\n", " ")
            for record in records[entity.name]
        ]
        files[f"{entity_dir}/a b+c%20é.csv"] = dict(
            enumerate([f'\ufeff"{header.upper()}"', "", *lines], start=1)
        )
        files[f"{entity_dir}/.deeper/_gaps 12:00.csv"] = {
            2: f'12" pipe{delimiters}',
            7: f'""{delimiters}"carriage\rreturn"',
        }
        files[f"{entity_dir}/header only.csv"] = {1: f"{header},"}
        files[f"{entity_dir}/keyless.csv"] = {1: header, 2: lines[0], 3: delimiters}
        for number, malformed_line in enumerate(
            [f'"open{delimiters}', f'"a"b{delimiters}', f"a{delimiters},", " "]
        ):
            files[f"{entity_dir}/broken {number}.csv"] = {
                1: "",
                2: lines[1],
                3: delimiters,
                4: malformed_line,
            }
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in lines.items()
    ]


def _generate_landing_objects(rng):
    def generate_content(name):
        order_id = (
            name.split("_")[1]
            if name.startswith("invoice_O") and name.isascii()
            else "O5"
        )
        valid_pdf = invoice(
            order_id,
            f"Order Date: {rng.choice(DATES[2:])}",
            "Subtotal: 3",
            f"Total: {rng.choice(AMOUNTS[2:])}",
        )
        multipage_pdf = pdf(
            build_content_stream("Reçu (copy)"),
            build_content_stream("Order ID: O7"),
            flate=True,
            stored_backwards=True,
        )
        return rng.choice(
            [
                *[valid_pdf] * 6,
                valid_pdf[:-9],
                multipage_pdf,
                invoice("O2"),
                invoice(f"{order_id},"),
                pdf(b""),
                b"",
                b"<p>",
                None,
            ]
        )

    paths = [f"landing/pdfs/{name}" for name in PDF_FILE_NAMES]
    paths += [
        f"landing/pdfs/{folder}/{name}"
        for folder in ("a b", "z/y")
        for name in rng.sample(PDF_FILE_NAMES, 8)
    ]
    paths += [
        "landing/pdfs/a.PDF",
        "landing/pdfs/a.pdf.gz",
        "landing/pdfs.pdf",
        "landing/inbox/a.pdf",
        "inbox/a.pdf",
    ]
    objects = [
        (path, 1, rng.choice(TIMESTAMPS), generate_content(path.rsplit("/", 1)[1]))
        for path in paths
    ]
    return [
        *objects,
        ("landing/pdfs/z/", 0, TIMESTAMPS[0], b""),
        ("landing/pdfs//x.pdf", 1, TIMESTAMPS[0], b"x"),
    ]
