"""Tests for sinks: lossless round trips, overwrites, upserts and interrupted writes."""

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from millrace.operators.merge import upsert
from millrace.sinks import files, windows
from millrace.sinks.batch_log import BatchLog
from millrace.sinks.keyed_table import KeyedTable, MergeCounts
from millrace.sources.delimited import read_csv
from millrace.sources.text import count_line_occurrences
from tests.support import assert_rows, get_executed_plan, to_rows, settings

SPECIAL_CHAR_TEXT = st.none() | st.text('a ,|"\\#\n\r\té😀', min_size=1, max_size=6)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize(("header", "separator"), [(True, "|"), (False, ",")])
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=80, max_size=80
    )
)
@example(rows=[("a\rb", '"'), ("#", "\\"), (" ", '\\"'), (None, None), ('",', "\r\n")])
def test_csv_round_trip_is_lossless(
    spark, table, tmp_path_factory, header, separator, rows
):
    path = str(tmp_path_factory.mktemp("csv"))
    files.write_csv(
        table("a string, b string", rows), path, header=header, separator=separator
    )
    assert_rows(
        read_csv(
            spark, path, ["a", "b"], header=header, separator=separator, multiline=True
        ),
        rows,
    )


def test_json_lines_preserve_null_fields_and_use_iso_dates(table, tmp_path):
    files.write_json_lines(
        table("day date, note string", [(date(2024, 1, 5), None)]), str(tmp_path)
    )
    (line,) = "".join(
        part_file.read_text() for part_file in tmp_path.glob("*.json")
    ).splitlines()
    assert json.loads(line) == {"day": "2024-01-05", "note": None}


def test_write_lines_supports_overwrite_and_append(spark, table, tmp_path):
    for lines, mode in [
        (["stale"], "overwrite"),
        (["a ", ""], "overwrite"),
        (["\ta", "b"], "append"),
    ]:
        files.write_lines(table("line string", zip(lines)), str(tmp_path), mode)
    assert_rows(
        count_line_occurrences(spark, str(tmp_path)), [("a", 2), ("", 1), ("b", 1)]
    )


def test_overwrite_removes_stale_quarantine_partition(table, tmp_path):
    files.write_with_quarantine(
        table("id int, is_valid boolean", [(1, True), (2, False)]), str(tmp_path)
    )
    assert sorted(path.name for path in tmp_path.glob("verdict=*")) == [
        "verdict=quarantined",
        "verdict=valid",
    ]
    rewritten_df = files.write_with_quarantine(
        table("id int, is_valid boolean", [(3, True)]), str(tmp_path)
    )
    assert to_rows(rewritten_df) == [(3, True)]


def test_write_complete_columns_drops_columns_with_nulls(spark, table, tmp_path):
    df = table("id int, email string, note string", [(1, None, ""), (2, "x", " ")])
    report_df = files.write_complete_columns(df, str(tmp_path))
    assert_rows(
        report_df, [(1, "id", 0, True), (2, "email", 1, False), (3, "note", 0, True)]
    )
    assert_rows(spark.read.parquet(str(tmp_path)), [(1, ""), (2, " ")])
    with pytest.raises(ValueError, match="every column"):
        files.write_complete_columns(df.select("email"), str(tmp_path))


@pytest.fixture
def stored(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path / "a table+1"), ["id"])
    target.upsert(table("id int, value string", [(1, "a"), (None, "null key")]))
    target.upsert(table("id int, value string", [(2, "b")]))
    return target


def test_upsert_rewrites_only_files_with_updated_keys(stored, table):
    before = stored.version()
    assert stored.upsert(
        table("id int, value string", [(2, None), (3, "c")])
    ) == MergeCounts(inserted=1, updated=1)
    added_df, removed_df = stored.changes(before, stored.version())
    assert_rows(added_df, [(2, None), (3, "c")])
    assert_rows(removed_df, [(2, "b")])
    assert stored.upsert(
        table("id int, value string", [(None, "again")])
    ) == MergeCounts(inserted=0, updated=1)
    assert stored.upsert(table("id int, value string", [])) == MergeCounts()
    assert_rows(stored.read(), [(1, "a"), (None, "again"), (2, None), (3, "c")])
    assert_rows(stored.read(before), [(1, "a"), (None, "null key"), (2, "b")])


def test_updating_adjacent_keys_rewrites_at_most_two_files(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        target.upsert(spark.range(200_000).selectExpr("id", "'old' AS value"))
        before = target.version()
        assert (
            target.upsert(
                spark.range(99_950, 100_050).selectExpr("id", "'new' AS value")
            ).updated
            == 100
        )
    assert (
        len(before.files) == 16
        and 1 <= len(target.replaced_files(oldest_needed=2)) <= 2
    )
    assert all(
        changes_df.count() < 40_000
        for changes_df in target.changes(before, target.version())
    )
    assert_rows(
        target.read().groupBy("value").count(), [("old", 199_900), ("new", 100)]
    )


@pytest.fixture
def tolerant(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path / "a table+1"), ["id"], outdated_share=0.2)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"},
    ):
        target.upsert(
            spark.range(100).selectExpr("nullif(id, 0) AS id", "'old' AS value")
        )
    target.upsert(
        spark.range(0, 101, 25).selectExpr("nullif(id, 0) AS id", "'new' AS value")
    )
    return target


@pytest.mark.parametrize("broadcast_places", [0, 100])
def test_merge_on_read_excludes_stale_rows_without_rewriting_files(
    tolerant, table, monkeypatch, broadcast_places
):
    monkeypatch.setattr("millrace.sinks.keyed_table.BROADCAST_PLACES", broadcast_places)
    updates = [(None, "newer"), (7, "newer")]
    assert tolerant.upsert(table("id int, value string", updates)) == MergeCounts(
        updated=2
    )
    v1, v2, v3 = map(tolerant.version, (1, 2, 3))
    assert v3.files.keys() > v2.files.keys() > v1.files.keys()
    expected = {key or None: "old" if key % 25 else "new" for key in range(101)} | dict(
        updates
    )
    assert_rows(tolerant.read(), expected.items())
    added_df, removed_df = tolerant.changes(v2, v3)
    assert_rows(added_df, updates)
    assert_rows(removed_df, [(None, "new"), (7, "old")])
    added_df, removed_df = tolerant.changes(v1, v3)
    assert_rows(
        tolerant.read(v1).exceptAll(removed_df).union(added_df), expected.items()
    )
    assert tolerant.replaced_files(3) == sorted(
        f"{tolerant.path}/{name}" for name in v2.superseded
    )


def test_files_over_stale_row_threshold_are_compacted(spark, tolerant):
    before = tolerant.version()
    assert tolerant.upsert(
        spark.range(1, 100, 2).selectExpr("id", "'odd' AS value")
    ) == MergeCounts(updated=50)
    after = tolerant.version()
    assert not after.outdated and not after.files.keys() & before.files
    expected = [
        (key or None, "odd" if key % 2 else "old" if key % 25 else "new")
        for key in range(101)
    ]
    assert_rows(tolerant.read(), expected)
    assert_rows(tolerant.changes(before, after)[1], to_rows(tolerant.read(before)))


def test_upsert_in_key_order_uses_single_shuffle(spark):
    target_df = spark.range(300).selectExpr(
        "nullif(299 - id, 0) AS id", "'old' AS value"
    )
    source_df = spark.range(250, 350).selectExpr(
        "int(nullif(id, 250)) AS id", "'new' AS value"
    )
    merged_df = upsert(target_df, source_df, ["id"], in_key_order=True)
    assert get_executed_plan(merged_df).count("Exchange") == 1
    assert [key for key, *_ in to_rows(merged_df)] == [None, *range(1, 350)]
    assert_rows(merged_df, to_rows(upsert(target_df, source_df, ["id"])))


@pytest.mark.parametrize(
    ("data_type", "keys"),
    [
        ("long", [None, -5, 2**63 - 1]),
        ("string", [None, "z" * 100, "😀"]),
        ("date", [None, date(1969, 12, 31), date(2024, 1, 1)]),
    ],
)
def test_upsert_skips_files_outside_source_key_range(
    spark, table, tmp_path, monkeypatch, data_type, keys
):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    schema = f"id {data_type}, value string"
    scanned_files = set()
    for key in keys:
        target.upsert(table(schema, [(key, "old")]))
    original_scan = target._scan
    monkeypatch.setattr(
        target,
        "_scan",
        lambda files, columns: scanned_files.update(files)
        or original_scan(files, columns),
    )
    for count, key in enumerate(keys, 1):
        assert target.upsert(table(schema, [(key, "new")])) == MergeCounts(updated=1)
        assert len(scanned_files) == count
    assert_rows(target.read(), [(key, "new") for key in keys])


def test_upsert_scans_files_without_key_range_stats(stored, table):
    entry = stored._journal.get(2)
    stored._journal.put(
        3, {name: value for name, value in entry.items() if name != "ranges"}
    )
    for key in (1, 2):
        assert stored.upsert(
            table("id int, value string", [(key, "new")])
        ) == MergeCounts(updated=1)
    assert_rows(stored.read(), [(1, "new"), (None, "null key"), (2, "new")])


def test_compaction_is_skipped_below_file_count_threshold(spark, stored, table):
    before = stored.version()
    KeyedTable(spark, stored.path, ["id"], compact_bytes=1 << 20).upsert(
        table("id int, value string", [(3, "c")])
    )
    assert stored.version().files.keys() > before.files.keys()


def test_compaction_selects_smallest_files_within_byte_limit(
    spark, stored, table, monkeypatch
):
    monkeypatch.setattr("millrace.sinks.keyed_table.PILE_OF_FILES", 2)
    stored.upsert(
        spark.range(100, 5000, numPartitions=1).selectExpr(
            "int(id) AS id", "md5(string(id)) AS value"
        )
    )
    before = stored.version()
    *small_files, largest_file = sorted(before.files, key=before.files.get)
    target = KeyedTable(
        spark,
        stored.path,
        ["id"],
        compact_bytes=sum(before.files[name] for name in small_files),
    )
    assert target.upsert(table("id int, value string", [(3, "c")])) == MergeCounts(
        inserted=1
    )
    assert target.version().files.keys() & before.files.keys() == {largest_file}
    assert target.upsert(
        table("id int, value string", [(3, "d"), (100, "e")])
    ) == MergeCounts(updated=2)
    assert_rows(
        target.read().filter("id <= 100"), [(1, "a"), (2, "b"), (3, "d"), (100, "e")]
    )
    assert target.read().count() == 4904


def test_upsert_deduplicates_source_to_latest_row_per_key(stored, table):
    source_df = table(
        "id int, value string, day int",
        [(1, "late", 2), (1, "early", 1), (None, None, 5), (None, "x", 4)],
    )
    assert stored.upsert(source_df, latest_by=["day"]) == MergeCounts(updated=2)
    assert_rows(stored.read(), [(1, "late"), (None, None), (2, "b")])


def test_failure_before_commit_leaves_table_unchanged(stored, table, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("millrace.storage.Journal.put", fail_commit)
        stored.upsert(table("id int, value string", [(1, "new"), (9, "new")]))
    assert_rows(stored.read(), [(1, "a"), (None, "null key"), (2, "b")])


def test_concurrent_writer_with_stale_version_fails_to_commit(
    stored, table, monkeypatch
):
    stale_version = stored.version(1)
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(stored, "version", lambda: stale_version)
        stored.upsert(table("id int, value string", [(9, "late")]))
    assert stored.read().count() == 3


def test_reading_uninitialized_table_requires_explicit_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["id"]).read()
    empty_df = KeyedTable(spark, str(tmp_path), ["id"], "id int, value string").read()
    assert (empty_df.columns, empty_df.count()) == (["id", "value"], 0)


def test_rewriting_batch_replaces_previous_attempt(spark, table, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id int")
    assert log.read().count() == 0
    for batch_id, ids in [(0, [1]), (1, [2, 9]), (1, [2, 3])]:
        log.write(table("id int", zip(ids)), batch_id)
    assert_rows(log.read(), [(1,), (2,), (3,)])
    assert_rows(log.read(before=1), [(1,)])


def test_backfill_overwrites_only_windows_in_range(spark, table, tmp_path):
    start = datetime(2024, 3, 10, 0, 6)
    path = str(tmp_path)

    def make_events(run_id, minutes):
        return table(
            "at timestamp_ntz, run int",
            [(start + timedelta(minutes=m), run_id) for m in minutes]
            + [(None, run_id)],
        )

    windows.write_windows(
        make_events(1, [-1, 0, 59, 60, 130, 240]), path, "at", start, HOUR
    )
    for _ in range(2):
        windows.backfill(
            make_events(2, [59, 60, 61, 239, 240]),
            path,
            "at",
            start + HOUR,
            start + 4 * HOUR,
            HOUR,
        )
        counts_df = (
            windows.read_windows(spark, path).groupBy("window_start", "run").count()
        )
        expected = [(-1, 1, 1), (0, 1, 2), (1, 2, 2), (3, 2, 1), (4, 1, 1)]
        assert_rows(
            counts_df,
            [
                (start + index * HOUR, run_id, count)
                for index, run_id, count in expected
            ],
        )


def test_backfill_rejects_partial_window(table, tmp_path):
    start = datetime(2024, 1, 1)
    with pytest.raises(ValueError, match="whole windows"):
        windows.backfill(
            table("at timestamp_ntz", []),
            str(tmp_path),
            "at",
            start,
            start + HOUR * 1.5,
            HOUR,
        )
