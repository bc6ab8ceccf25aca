"""Pure-Python reference implementation of the document pipeline that processes a snapshot one file at a time."""

import hashlib
import re
import zlib
from collections import namedtuple

from tests.support.rows import select

Verdict = namedtuple("Verdict", "path name order_id digits status cause destination")


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def get_file_name(path):
    return path.rsplit("/", 1)[-1]


def parse_file_name(name):
    match = re.fullmatch(r"invoice_(O\d+)_(\d{8})\.pdf", name)
    return match.groups() if match else (None, None)


def word_after(label, text):
    words = (text or "").partition(label)[2].split()
    return words[0] if words else None


def read_simple_pdf(content):
    """Return a PDF's page count and first-page text. Assumes a single page list and lines drawn in order."""
    if (
        not content
        or not content.startswith(b"%PDF")
        or not content.rstrip().endswith(b"%%EOF")
    ):
        return None, None

    def get_object_body(object_number):
        return content.partition(b"\n%b 0 obj\n" % object_number)[2]

    pages = re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]
    header, _, data = get_object_body(
        re.search(rb"/Contents (\d+)", get_object_body(pages[0]))[1]
    ).partition(b"stream\n")
    data = data[: int(re.search(rb"/Length (\d+)", header)[1])]
    lines = (zlib.decompress(data) if b"Flate" in header else data).split(b"\n")
    escaped_text = b" ".join(
        b"".join(re.findall(rb"\(((?:\\.|[^\\)])*)\)", line)) for line in lines
    )
    text = re.sub(
        rb"\\(\d{3}|.)",
        lambda match: bytes([int(match[1], 8)]) if match[1].isdigit() else match[1],
        escaped_text,
    )
    return len(pages), " ".join(text.decode("cp1252").split())


class DocumentModel:
    """Reference model of document validation. ``state`` is ``curated``, or ``merged`` for the post-delivery tables."""

    def __init__(self, database, state="curated"):
        self.objects = dict(
            select(database, "SELECT path, content FROM landing_objects")
        )
        self.landed = sorted(
            path
            for path in self.objects
            if path.startswith("landing/pdfs/") and path.endswith(".pdf")
        )
        self.pages = {path: read_simple_pdf(self.objects[path]) for path in self.landed}
        self.manifest = dict(
            select(database, f"SELECT file_name, order_id FROM {state}_pdf_manifest")
        )
        orders = select(
            database, f"SELECT order_id, order_date, order_total FROM {state}_orders"
        )
        self.orders = {order_id: values for order_id, *values in orders}
        self.archived = {
            name
            for name, in select(
                database, "SELECT file_name FROM pdf_index WHERE status = 'VALID'"
            )
        }

    def printed_id(self, path):
        return word_after("Order ID:", self.pages[path][1])

    def judge(self, path):
        name = get_file_name(path)
        if self.objects[path] is None:
            return Verdict(path, name, None, None, "INVALID", "FETCH_ERROR", None)
        (filename_order_id, date_digits), manifest_order_id = parse_file_name(
            name
        ), self.manifest.get(name)
        checks = [
            (manifest_order_id is None, "INVALID", "NO_MANIFEST"),
            (manifest_order_id not in self.orders, "ORPHAN", "NO_ORDER"),
            (filename_order_id != manifest_order_id, "INVALID", "NAME_MISMATCH"),
            (
                self.printed_id(path) not in (None, manifest_order_id),
                "INVALID",
                "CONTENT_MISMATCH",
            ),
        ]
        for failed, status, cause in checks:
            if failed:
                return Verdict(
                    path,
                    name,
                    manifest_order_id or filename_order_id,
                    date_digits,
                    status,
                    cause,
                    f"quarantine/pdfs/{name}",
                )
        return Verdict(
            path,
            name,
            filename_order_id,
            date_digits,
            "VALID",
            "OK",
            f"archive/pdfs/{date_digits[:4]}/{date_digits[4:6]}/{filename_order_id}/{name}",
        )

    def verdicts(self):
        min_path_by_name = {get_file_name(path): path for path in reversed(self.landed)}
        return [
            self.judge(path)
            for name, path in min_path_by_name.items()
            if name not in self.archived
        ]

    def outcomes(self):
        """Return the validation results after files are moved, marking those without a destination as FAILED."""
        return [
            result if result.destination else result._replace(status="FAILED")
            for result in self.verdicts()
        ]


def find_connected_components(members_by_key):
    """Return the sets of keys that are transitively connected by overlapping values."""
    components = []
    for key, members in members_by_key.items():
        overlapping = [
            component
            for component in components
            if any(members & members_by_key[other_key] for other_key in component)
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [{key}.union(*overlapping)]
    return components
