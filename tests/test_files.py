"""Test executor-side file operations and line-based reading and writing of CSV deliveries."""

import pytest
from pyspark.sql.functions import spark_partition_id

from strongroom.schema import string_columns
from strongroom.sources import files
from strongroom.sources.delivery import LINES_SCHEMA, read_delivery, write_delivery
from tests.support.brute_force import sha256
from tests.support.rows import (
    assert_rows_equal,
    read_archive_files,
    create_dataframe,
    collect_rows,
)


@pytest.fixture(autouse=True, params=["mounted", "remote"])
def storage(request, archive):
    """Run each test on local and simulated remote storage; the latter uses PyArrow listing and multithreaded reads."""
    archive.folder.is_local = request.param == "mounted"


def test_listing_includes_all_files(spark, archive):
    contents = {
        "in/_a": b"1",
        "in/.b": b"",
        "in/c d%20+é.gz": b"123",
        "in/x/y/z/deep": b"12",
        "more/e": b"1",
    }
    for path, content in {**contents, "other/f": b"1"}.items():
        archive.folder.write(path, content)
    assert read_archive_files(archive, "in", "more") == contents
    for depth in (0, 2):
        listing_df = files.list_files(
            spark, archive.folder, ["in", "more", "absent"], depth
        )
        assert_rows_equal(
            listing_df, [(path, len(content)) for path, content in contents.items()]
        )


def test_new_local_file_skips_rename_and_overwrite_keeps_backup(archive, monkeypatch):
    original_move = archive.folder.move
    move_calls = []
    monkeypatch.setattr(
        archive.folder,
        "move",
        lambda *paths: (move_calls.append(paths), original_move(*paths)),
    )
    archive.folder.write("in/new/é", b"1")
    assert bool(move_calls) != archive.folder.is_local
    archive.folder.write("in/new/é", b"2")
    assert read_archive_files(archive, "in", "_unfinished") == {"in/new/é": b"2"}
    assert list(read_archive_files(archive, "displaced").values()) == [b"1"]


def test_invalid_path_fails_only_its_own_row(spark, archive, tmp_path):
    archive.folder.write("in/a", b"1")
    (tmp_path / "outside").write_bytes(b"2")
    paths_df = create_dataframe(
        spark,
        string_columns("path"),
        [
            ("in/a",),
            ("in/absent",),
            ("in",),
            ("../outside",),
            (f"{tmp_path}/outside",),
            (None,),
        ],
    )
    rows = collect_rows(files.read_files(paths_df, archive.folder))
    assert [(path, content) for path, content, error in rows if error is None] == [
        ("in/a", b"1")
    ]
    assert len(rows) == 6


def test_move_is_idempotent_and_verifies_destination_checksum(spark, archive):
    archive.folder.write("in/a", b"1")
    archive.folder.write("out/lost", b"someone else's")
    moves_df = create_dataframe(
        spark,
        string_columns("path", "to", "sha256"),
        [(f"in/{name}", f"out/{name}", sha256(b"1")) for name in ("a", "lost")],
    )
    for _ in range(2):
        result_df = files.move_files(moves_df, archive.folder, "path", "to")
        assert collect_rows(result_df.filter("error IS NULL"), "path") == [("in/a",)]
    assert read_archive_files(archive, "in", "out") == {
        "out/a": b"1",
        "out/lost": b"someone else's",
    }
    with pytest.raises(OSError, match="lost"):
        files.require_success(result_df)


def test_move_retry_removes_copied_source_but_keeps_new_upload(spark, archive):
    for path, content in {
        "in/a": b"1",
        "out/a": b"1",
        "in/b": b"new",
        "out/b": b"1",
    }.items():
        archive.folder.write(path, content)
    moves_df = create_dataframe(
        spark,
        string_columns("path", "to", "sha256"),
        [(f"in/{n}", f"out/{n}", sha256(b"1")) for n in "ab"],
    )
    files.require_success(files.move_files(moves_df, archive.folder, "path", "to"))
    assert read_archive_files(archive, "in", "out") == {
        "out/a": b"1",
        "in/b": b"new",
        "out/b": b"1",
    }


def test_overwritten_file_is_backed_up(archive):
    for content in (b"first", b"second", b"second"):
        archive.folder.write("out/a", content)
    assert read_archive_files(archive, "out") == {"out/a": b"second"}
    assert list(read_archive_files(archive, "displaced").values()) == [b"first"]


def test_line_numbers_are_stable_across_input_splits(spark, archive, with_settings):
    lines = [
        ("landing/csv/orders/a+b %41.csv", number, f"é,{number}\r" * (number % 4))
        for number in range(1, 5000)
    ]
    lines.append(("landing/csv/orders/landing/csv/returns/b.csv", 1, "x"))
    write_delivery(
        create_dataframe(
            spark, LINES_SCHEMA, [row for row in reversed(lines) if row[2]]
        ),
        archive.folder,
    )
    with_settings({"spark.sql.files.maxPartitionBytes": "4096"})
    with read_delivery(spark, archive.folder) as lines_df:
        assert_rows_equal(lines_df, lines)
        # Simulate losing all executors and recomputing on a resized cluster.
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        with_settings({"spark.sql.files.maxPartitionBytes": "1000"})
        assert_rows_equal(lines_df.filter("line_no > 0"), lines)


def test_stores_and_lists_object_keys_that_are_invalid_file_names(spark, archive):
    contents = {
        "in/marker/": b"",
        "in/marker/a": b"1",
        "in//b.pdf": b"12",
        "in/../c": b"123",
    }
    for path, content in contents.items():
        archive.folder.write(path, content)
    listing_df = files.read_files(
        files.list_files(spark, archive.folder, ["in"]), archive.folder
    )
    assert_rows_equal(listing_df.select("path", "content"), contents.items())


def test_flat_directory_and_large_file_are_split_across_partitions(spark, archive):
    for number in range(60):
        archive.folder.write(f"flat/{number}", b"1")
    listing_df = files.list_files(spark, archive.folder, ["flat"])
    inventory_df = create_dataframe(
        spark, string_columns("path"), [(f"flat/{number}",) for number in range(70)]
    ).coalesce(1)
    for df in (listing_df, files.filter_existing_files(inventory_df, archive.folder)):
        sizes, partition_ids = zip(
            *collect_rows(df, "size_bytes", spark_partition_id())
        )
        assert sizes == (1,) * 60
        assert len(set(partition_ids)) > 3

    lines = [
        ("landing/csv/orders/_big.csv", number, f"line {number}")
        for number in range(1, 30_000, 7)
    ]
    write_delivery(
        create_dataframe(spark, LINES_SCHEMA, lines), archive.folder, pieces_per_part=2
    )
    assert len(read_archive_files(archive, "landing")) == 8
    with read_delivery(spark, archive.folder) as lines_df:
        assert_rows_equal(lines_df.filter("line != ''"), lines)


def test_file_is_created_only_once(spark, archive):
    assert files.create_once(spark, archive.folder, "once/a", b"first")
    if archive.folder.is_local:
        assert not files.create_once(spark, archive.folder, "once/a", b"second")
    assert archive.folder.read("once/a") == b"first"
