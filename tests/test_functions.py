"""Test column functions on hand-picked values. All malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, transform, when

from strongroom.functions import cleaning, csv_fields, invoices, money, periods
from tests.support.rows import create_dataframe, collect_rows


def apply_column_function(spark, function, texts):
    df = create_dataframe(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(collect_rows(df, "text", function(col("text")).alias("value")))


def build_null_cases(*texts):
    return dict.fromkeys([None, "", " ", *texts])


CASES = {
    cleaning.trimmed: {
        "\t a b\xa0\u3000\n": "a b",
        "\u200ba\x1f": "\u200ba\x1f",
        " ": "",
        None: None,
    },
    cleaning.as_code: {
        "\tin\xa0": "IN",
        "méxico": "MÉXICO",
        "straße": "STRASSE",
        "": "",
        None: None,
    },
    cleaning.as_date: {
        **dict.fromkeys(["01/05/2024", "1/5/2024", " 1/05/2024\t"], date(2024, 1, 5)),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        **build_null_cases(
            "2/29/2023",
            "02/30/2024",
            "13/1/2024",
            "0/1/2024",
            "1/1/0000",
            "2024-01-05",
            "1/5/24",
        ),
        **build_null_cases(
            "001/5/2024", "1/5/2024x", "1/5/+2024", "1/5/20245", "١/٥/٢٠٢٤"
        ),
    },
    cleaning.as_time: {
        **dict.fromkeys(
            ["2024-01-05T01:02:03", "\xa02024-1-5T1:2:3 "],
            datetime(2024, 1, 5, 1, 2, 3),
        ),
        "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        **build_null_cases(
            "2024-01-05 01:02:03",
            "2024-01-05T01:02:03Z",
            "2024-01-05T01:02:03.5",
            "2024-01-05",
        ),
        **build_null_cases(
            "2024-01-05T24:00:00",
            "2024-01-05T23:59:60",
            "2024-02-30T00:00:00",
            "2024-01-05t01:02:03",
        ),
    },
    cleaning.as_integer: {
        "+007": 7,
        " -3\t": -3,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "1": 1,
        **build_null_cases(
            "9223372036854775808", "2.0", "1e3", "0x1F", "1 000", "+", "٣", "\x001"
        ),
    },
    cleaning.as_amount: {
        **dict.fromkeys(
            ["1e3", "+1000.", " 1E+0003\xa0", "0" * 50 + "1000", ".1e4"], Decimal(1000)
        ),
        **dict.fromkeys(
            ["-0", "0e99", "0.0e999999", "1e-9999", "1e-99999999", "0.0000000004"],
            Decimal(0),
        ),
        "0.0000000005": Decimal("0.000000001"),
        "-0.0000000005": Decimal("-0.000000001"),
        "9" * 29 + ".999999999": Decimal("9" * 29 + ".999999999"),
        **build_null_cases(
            "9" * 29 + ".9999999995",
            "1e29",
            "1e99999999",
            "1,000",
            "NaN",
            "Infinity",
            ".",
            "1e",
            "1d",
            "٣",
        ),
    },
    invoices.name_order_id: {
        "invoice_O12_20241399.pdf": "O12",
        "invoice_O٣_٢٠٢٤٠١٠٥.pdf": "O٣",
        **build_null_cases(
            "x_invoice_O1_20240105.pdf",
            "invoice_O1_20240105.pdf\n",
            "invoice_o1_20240105.pdf",
        ),
        **build_null_cases(
            "invoice_O1_240105.pdf", "invoice_O1_20240105.PDF", "invoice_O_20240105.pdf"
        ),
    },
    invoices.archive_path: {
        "invoice_O1_20241399.pdf": "archive/pdfs/2024/13/O1/invoice_O1_20241399.pdf",
        **build_null_cases("scan.pdf"),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == CASES[function]


def test_extracts_word_after_label(spark):
    cases = {
        "Order ID:O1, x": "O1,",
        "Order ID:\n\xa0O1 Order ID: O2": "O1",
        "order id: O1": None,
        "Order ID: ": None,
    }
    assert (
        apply_column_function(
            spark, lambda text: invoices.extract_word_after("Order ID:", text), cases
        )
        == cases
    )


def test_formats_amounts_as_plain_decimals(spark):
    cases = {
        "0": "0",
        "1e2": "100",
        "10.50": "10.5",
        "-.25": "-0.25",
        "1e-9": "0.000000001",
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda text: money.format_amount(cleaning.as_amount(text)), cases
        )
        == cases
    )


def test_tolerance_is_exact_to_last_decimal_place(spark):
    cases = {
        "11": False,
        "9": False,
        "11.000000001": True,
        "8.999999999": True,
        "-" + "9" * 29: True,
        None: None,
    }
    reference_amount = lit(10).cast(money.MONEY)
    assert (
        apply_column_function(
            spark,
            lambda text: money.amounts_differ(
                cleaning.as_amount(text), reference_amount
            ),
            cases,
        )
        == cases
    )


def test_weeks_start_on_sunday(spark):
    cases = {
        "2024-06-22T23:59:59": date(2024, 6, 16),
        "2024-06-23T00:00:00": date(2024, 6, 23),
    }
    assert (
        apply_column_function(
            spark, lambda text: periods.week_start(cleaning.as_time(text)), cases
        )
        == cases
    )


def parse_csv_line_reference(line):
    """Parse a CSV line one character at a time and return its fields, or None if it is malformed."""
    fields, value, state = [], None, "start"
    for character in line + ",":
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            fields = [*fields, value]
            value = None
            state = "start"
        elif character == '"' and state != "bare":
            state, value = "quoted", "" if state == "start" else value + '"'
        elif state == "closed":
            return None
        else:
            state, value = "bare", (value or "") + character
    return fields if state == "start" else None


def test_csv_fields_match_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a,"\\', repeat=length)
    ]
    lines.append('"' + 'x"", ' * 100_000 + '",,' + "y" * 100_000)

    def parse_fields(line):
        parsed = transform(csv_fields.split_fields(line), csv_fields.field_value)
        return when(csv_fields.is_well_formed(line, 3), parsed)

    reference_fields = {line: parse_csv_line_reference(line) or [] for line in lines}
    assert apply_column_function(spark, parse_fields, lines) == {
        line: fields if len(fields) == 3 else None
        for line, fields in reference_fields.items()
    }


def test_header_match_ignores_only_bom_quotes_and_ascii_case(spark):
    cases = {
        '\ufeff"KEY",Is': True,
        "key,is": True,
        "\u212aey,is": False,
        "key, is": False,
        '"\ufeffkey,is': False,
    }
    assert (
        apply_column_function(
            spark, lambda line: csv_fields.is_header(line, ["key", "is"]), cases
        )
        == cases
    )
