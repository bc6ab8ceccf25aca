"""Column expressions for strict CSV parsing.

Spark's CSV reader silently repairs bad quoting, cannot distinguish a quoted empty field from a
missing one and does not track line numbers. The archive must reject malformed files and report the
error location, so deliveries are read as lines and parsed here, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# A quoted field, with quotes escaped by doubling, or an unquoted field. Possessive quantifiers keep
# matching linear and avoid stack overflows for fields of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def is_well_formed(line: Column, num_fields: int) -> Column:
    """Check that the line has exactly ``num_fields`` fields and each quoted field ends at its closing quote."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")


def is_first_field_null(line: Column) -> Column:
    """Check whether the first field of a well-formed line is null."""
    return line.startswith(",")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into raw fields, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null unless it is quoted."""
    unquoted = field.substr(lit(2), length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def is_header(line: Column, columns: list[str]) -> Column:
    """Check whether the line lists ``columns``, ignoring any byte-order mark, quotes and ASCII case."""
    stripped = regexp_replace(line, rf'\A{_BYTE_ORDER_MARK}|"', "")
    return stripped.rlike(rf"(?i)\A\Q{','.join(columns)}\E\z")
