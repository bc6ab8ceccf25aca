"""Create small DataFrames and compare results as multisets of tuples, ignoring row order."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from strongroom.queries.sql import prepend_ctes
from strongroom.sources.snapshot import SNAPSHOT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def create_arrow_table(columns, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, columns, rows):
    return spark.createDataFrame(create_arrow_table(columns, rows))


def plain(row):
    """Convert a row to a tuple with timezone-naive timestamps. All timestamps are assumed to be UTC."""
    return tuple(
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row
    )


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        plain(row) for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(df, expected):
    actual_rows = Counter(collect_rows(df))
    expected_rows = Counter(map(plain, expected))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def connect_duckdb(snapshot_dir):
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SNAPSHOT_TABLES:
        connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
    return connection


def select(connection, statement):
    return [plain(row) for row in connection.sql(prepend_ctes(statement)).fetchall()]


def assert_matches_sql(df, connection, statement):
    expected = connection.sql(statement)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def get_local_root(archive):
    return Path(archive.folder.uri.removeprefix("file://"))


def read_archive_files(archive, *directories):
    """Return a mapping of relative path to bytes for every file under the given archive directories."""
    root = get_local_root(archive)
    paths = (
        path
        for directory in directories
        for path in (root / directory).rglob("*")
        if path.is_file()
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}
