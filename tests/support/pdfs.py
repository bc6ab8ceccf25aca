"""Build small synthetic PDFs for tests."""

import zlib


def build_content_stream(*lines):
    escaped = (
        line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for line in lines
    )
    return (
        "BT /F1 11 Tf 14 TL 56 780 Td\n"
        + "".join(f"({line}) Tj T*\n" for line in escaped)
        + "ET"
    ).encode("cp1252")


def pdf(*pages, flate=False, stored_backwards=False):
    """Build a PDF with one page per content stream."""
    page_ids = [3 + 2 * index for index in range(len(pages))][
        :: -1 if stored_backwards else 1
    ]
    page_refs = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%b] /Count %d >>" % (page_refs, len(pages)),
    }
    for page_id, page in zip(page_ids, pages):
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = stream(page, flate)
    return assemble_pdf(objects)


def stream(data, flate=False):
    data, filters = (
        (zlib.compress(data), b" /Filter /FlateDecode") if flate else (data, b"")
    )
    return b"<< /Length %d%b >>\nstream\n%b\nendstream" % (len(data), filters, data)


def assemble_pdf(objects):
    """Serialize objects into a PDF. They must be numbered from 1, with the catalog as object 1."""
    body = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id in sorted(objects):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (object_id, objects[object_id])
    return (
        body
        + xref_table
        + b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (
            len(objects) + 1,
            len(body),
        )
    )


def invoice(order_id, *extra_lines):
    return pdf(build_content_stream("INVOICE", f"Order ID: {order_id}", *extra_lines))
