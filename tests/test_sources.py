"""Tests for source readers on externally produced files."""

import json
import zipfile
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from millrace import storage
from millrace.plans import logs, shop
from millrace.sources import delimited, direct, registry, text
from millrace.sources.landing import LandingFolder
from tests.samples import write_csv_file
from tests.support import assert_rows, to_rows, settings


def test_read_csv_preserves_quotes_and_backslashes(spark, tmp_path):
    records = [['tray 11", blue', "ends in \\"], ["#1", " padded "], ["", '""']]
    df = delimited.read_csv(
        spark, write_csv_file(tmp_path / "a.csv", records, ["Name", " Note"])
    )
    assert df.columns == ["Name", " Note"]
    assert to_rows(df) == [
        ('tray 11", blue', "ends in \\"),
        ("#1", " padded "),
        (None, '""'),
    ]


def test_read_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        delimited.read_csv(spark, str(tmp_path / "absent.csv"))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", [["1", "2"]], ["x", "y"])
    write_csv_file(tmp_path / "b.csv", [["2", "1"]], ["y", "x"])
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("headers", [None, ["street", "city"]])
def test_read_csv_preserves_quoted_line_breaks(spark, tmp_path, ending, headers):
    records = [("a\rb", "x"), ("c\r\nd", "y"), ("e\nf", "z")]
    path = write_csv_file(tmp_path / "a.csv", records, headers, lineterminator=ending)
    assert (
        to_rows(
            delimited.read_csv(
                spark, path, ["street", "city"], header=bool(headers), multiline=True
            )
        )
        == records
    )


@pytest.mark.parametrize(
    ("note", "is_split"),
    [('11", blue', True), ("two\nlines", False), ("two\rlines", False)],
)
def test_read_csv_splits_only_files_without_multiline_fields(
    spark, tmp_path, note, is_split
):
    records = [
        (str(number), note if number == 700 else "plain") for number in range(1000)
    ]
    path = write_csv_file(tmp_path / "a.csv", records, ["number", "note"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = delimited.read_csv(spark, path, multiline=True)
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert_rows(df, records)


def test_read_csv_handles_line_endings_and_splitting_per_file(spark, tmp_path):
    single_line_rows = [(str(i), "CLOSED") for i in range(500)]
    multiline_rows = [("a\n" * 300, "OPEN"), ("b", "c\r\nd")]
    for name, ending in {"unix": "\n", "windows": "\r\n"}.items():
        write_csv_file(
            tmp_path / f"{name}.csv", single_line_rows, None, lineterminator=ending
        )
        write_csv_file(
            tmp_path / f"{name} [breaks].csv",
            multiline_rows,
            None,
            lineterminator=ending,
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = delimited.read_csv(
            spark, str(tmp_path), ["id", "status"], header=False, multiline=True
        )
        assert df.rdd.getNumPartitions() > 4
        assert_rows(df, (single_line_rows + multiline_rows) * 2)


def test_known_types_override_inferred_types(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "a.csv",
        [["007", "1", "2.5"], ["8", "", "3"]],
        ["code", "n", "price.net"],
    )
    typed_df = delimited.with_inferred_types(
        delimited.read_csv(spark, path), known_types={"code": "string"}
    )
    assert typed_df.dtypes == [
        ("code", "string"),
        ("n", "int"),
        ("price.net", "double"),
    ]
    assert to_rows(typed_df) == [("007", 1, 2.5), ("8", None, 3.0)]


def test_read_records_returns_fields_by_position_and_header(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "a.txt", [["Ana, B|C", ""]], ["Name", "Age"], delimiter="|"
    )
    (row,) = delimited.read_records(spark, path, "|").collect()
    assert (row.fields, row.record) == (
        ["Ana, B|C", ""],
        {"Name": "Ana, B|C", "Age": ""},
    )


def test_with_position_follows_file_order_across_partitions(spark, tmp_path):
    for name, numbers in {
        "b.csv": range(301, 2001),
        "a.csv": range(1, 301),
        "c.csv": range(2001, 2002),
    }.items():
        write_csv_file(tmp_path / name, zip(numbers), ["number"])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = delimited.read_csv(
            spark, str(tmp_path), also=delimited.file_position_columns()
        )
        numbered_rows = to_rows(delimited.with_position(df))
    assert sorted(numbered_rows) == [(number, str(number)) for number in range(1, 2002)]


def test_registry_names_columns_by_position_and_ignores_declared_types(spark, tmp_path):
    entries = [
        {"column_name": "status", "data_type": "", "column_position": 10},
        {"column_name": "id", "data_type": "timestamp", "column_position": 2},
    ]
    (tmp_path / "registry.json").write_text(json.dumps({"orders": entries}))
    path = write_csv_file(tmp_path / "o.csv", [["1", "OPEN"]], None)
    registry_path = str(tmp_path / "registry.json")
    orders_df = registry.read_dataset(spark, path, registry_path, "orders")
    assert (orders_df.dtypes, to_rows(orders_df)) == (
        [("id", "int"), ("status", "string")],
        [(1, "OPEN")],
    )
    with pytest.raises(KeyError, match="customers"):
        registry.read_dataset(spark, path, registry_path, "customers")


def test_reads_stripped_lines_and_fingerprints_files(spark, tmp_path):
    content = " é😀 \n\n\tlast \n"
    (tmp_path / "odd name+50%.log").write_text(content, encoding="utf-8")
    lines_df = text.read_lines(spark, str(tmp_path), stripped=True)
    assert to_rows(lines_df) == [
        ("odd name+50%.log", line) for line in ("é😀", "", "last")
    ]
    fingerprint = (
        "odd name+50%.log",
        3,
        len(content),
        sha256(content.encode()).hexdigest(),
    )
    assert to_rows(text.fingerprint_files(spark, str(tmp_path))) == [fingerprint]


def test_text_readers_handle_hidden_files_and_special_characters_in_names(
    spark, tmp_path
):
    names = ["a.log", "_b.log", ".c.log", "app-10:00.log", "_old/d.log"]
    content = "one\r\n\ntwö\n"
    (tmp_path / "_old").mkdir()
    for name in names:
        (tmp_path / name).write_bytes(content.encode())
    names[-1] = "d.log"
    assert_rows(
        text.read_lines(spark, str(tmp_path)),
        [(name, line) for name in names for line in ("one", "", "twö")],
    )
    assert_rows(
        text.read_whole_files(spark, str(tmp_path)), [(name, content) for name in names]
    )


@pytest.mark.parametrize("block_bytes", [1, 4, 9])
def test_each_line_is_read_once_across_block_boundaries(spark, tmp_path, block_bytes):
    (tmp_path / "_a").write_bytes(b"abc\n\na much longer line\r\nx\ry\nend")
    lines_df = direct.lines_of(
        spark, storage.list_files(spark, str(tmp_path)), block_bytes
    )
    assert [row[-1] for row in sorted(to_rows(lines_df))] == [
        "abc",
        "",
        "a much longer line",
        "x",
        "y",
        "end",
    ]


def test_reads_customer_records_and_combines_logs_idempotently(spark, table, tmp_path):
    path = write_csv_file(
        tmp_path / "c.txt",
        [["7", "", "a\nb"]],
        ["id", "customer_email", "customer_street"],
    )
    assert to_rows(shop.read_customer_records(spark, path, ",")) == [
        ("7", ["7", "", "a\nb"], "", "a\nb")
    ]
    lines_df = table(
        "file_name string, log_line string", [("b", " x"), ("a", "x"), ("a", "")]
    )
    for _ in range(2):
        assert_rows(
            logs.combine_files(lines_df, str(tmp_path / "combined")),
            [("x", 2), ("", 1)],
        )


@pytest.fixture
def landing(spark, tmp_path):
    write_csv_file(
        tmp_path / "b [1].csv",
        [["1", "x"], ["2", ""]],
        ["id", "note"],
        datetime(2025, 1, 1, 9),
    )
    write_csv_file(
        tmp_path / "year=1/a.csv",
        [["y", "z", "3"]],
        ["note", "extra", "id"],
        datetime(2025, 1, 1, 9),
    )
    write_csv_file(tmp_path / "blank.csv", [], None, datetime(2025, 1, 1, 8))
    write_csv_file(
        tmp_path / "header.csv", [], ["id", "note"], datetime(2025, 1, 1, 10)
    )
    write_csv_file(tmp_path / "c.csv.tmp", [["", ""]], ["id", "note"])
    write_csv_file(tmp_path / "D.CSV", [], None)
    return LandingFolder(spark, str(tmp_path))


def test_landing_sorts_files_by_mtime_then_name_and_maps_columns_by_header(landing):
    names = [delivery.name for delivery in landing.deliveries()]
    assert names == ["blank.csv", "b [1].csv", "year=1/a.csv", "header.csv"]
    df = landing.read(landing.deliveries(), ["id", "note"]).drop("place")
    assert_rows(
        df,
        [("1", "x", "b [1].csv"), ("2", None, "b [1].csv"), ("3", "y", "year=1/a.csv")],
    )
    with pytest.raises(ValueError, match="extra"):
        landing.read(landing.deliveries(), ["id", "extra"])


def test_landing_filters_files_by_extension_only(spark, table, tmp_path):
    names = ["a.csv", "_late.csv", ".x.csv", "_in/c.csv", "at 10:00.csv"]
    records = [(' 11", b\\', "1"), (None, "2")]
    for name in names:
        write_csv_file(tmp_path / name, records, ["note", "id"])
    landing = LandingFolder(spark, str(tmp_path))
    assert sorted(map(landing.delivery, names)) == landing.deliveries()
    df = landing.read(landing.deliveries(), ["id", "note"]).drop("place")
    assert_rows(df, [(key, note, name) for name in names for note, key in records])
    assert_rows(
        landing.manifest(table("file_name string", zip(names))),
        [(name, "ready", 2) for name in names],
    )


def test_manifest_distinguishes_empty_from_missing_files(landing, table):
    expected = [
        ("b [1].csv", "ready", 2),
        ("year=1/a.csv", "ready", 1),
        ("a.csv", "missing", None),
        ("blank.csv", "empty", 0),
        ("header.csv", "empty", 0),
        ("c.csv.tmp", "ignored", 1),
        ("D.CSV", "ignored", 0),
    ]
    assert_rows(
        landing.manifest(table("file_name string", [row[:1] for row in expected])),
        expected,
    )
