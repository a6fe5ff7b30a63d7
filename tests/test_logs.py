"""Tests for log parsing and reports. All log lines are synthetic, and many are intentionally malformed."""

import random
from datetime import date, datetime, timedelta

import pytest

from millrace.plans import logs
from tests.support import assert_rows, to_rows

TIMESTAMP_TEXT = "2024-03-10 02:30:00"
TIMESTAMP = datetime(2024, 3, 10, 2, 30)
MALFORMED_LINES = [
    "",
    " \t",
    "Traceback (most recent call last):",
    TIMESTAMP_TEXT,
    f"{TIMESTAMP_TEXT} ",
    f"{TIMESTAMP_TEXT},050 -INFO - other layout",
    "2024-02-30 10:00:00 ERROR impossible day",
    "2024-03-10 24:00:00 ERROR impossible hour",
    "2024-3-10 10:00:00 ERROR short month",
]


@pytest.fixture(scope="module")
def log(table):
    def make_log_df(**lines_by_file):
        lines = [
            (file_name, line)
            for file_name, file_lines in lines_by_file.items()
            for line in file_lines
        ]
        rows = [(3 * index, *line) for index, line in enumerate(lines)]
        return table(
            "line_no bigint, file_name string, log_line string",
            random.Random(0).sample(rows, len(lines)),
        )

    return make_log_df


def test_parse_lines_extracts_fields_and_flags_malformed_lines(log):
    entries = {
        f"{TIMESTAMP_TEXT} INFO": ("INFO", ""),
        " 2024-03-10\t02:30:00  error  Disk  full ": ("error", "Disk full"),
    }
    parsed_df = logs.parse_lines(log(a=[*entries, *MALFORMED_LINES])).drop(
        "line_no", "file_name"
    )
    expected = [(line, TIMESTAMP, *fields, False) for line, fields in entries.items()]
    assert_rows(
        parsed_df,
        expected + [(line, None, None, None, True) for line in MALFORMED_LINES],
    )


def test_summary_breaks_ties_lexicographically(spark, tmp_path):
    entries = [
        "ERROR b",
        "ERROR  a",
        "ERROR b",
        "ERROR a ",
        "DEBUG",
        "DEBUG",
        "DEBUG",
        "DEBUG",
        "INFO",
        "error a",
    ]
    (tmp_path / "a.log").write_text(
        "".join(f"{TIMESTAMP_TEXT} {entry}\n" for entry in entries)
    )
    (tmp_path / "b.log").write_text("\n".join(MALFORMED_LINES))
    assert to_rows(logs.summarize_logs(spark, str(tmp_path))) == [
        (19, 9, 1, 0, 4, "DEBUG", "a", 2)
    ]
    assert to_rows(logs.summarize_logs(spark, str(tmp_path / "b.log"))) == [
        (9, 9, 0, 0, 0, None, None, 0)
    ]


def test_missing_standard_levels_have_zero_counts(log):
    counts_df = logs.count_by_level(
        logs.parse_lines(
            log(a=[f"{TIMESTAMP_TEXT} WARN x", f"{TIMESTAMP_TEXT} INFO x", "", ""])
        )
    )
    expected = {"INFO": 1, "WARNING": 0, "ERROR": 0, "WARN": 1, None: 2}
    assert_rows(
        counts_df, [("a", level, count, 4) for level, count in expected.items()]
    )


def test_rank_errors_by_day(log):
    first_file = [f"{TIMESTAMP_TEXT} ERROR {message}" for message in "bcab"] + [
        f"{TIMESTAMP_TEXT} INFO ERROR a"
    ]
    lines_df = log(
        one=first_file, two=[f"{TIMESTAMP_TEXT} ERROR b", "2024-03-11 23:59:59 ERROR"]
    )
    expected = [
        (date(2024, 3, 10), 1, "b", 3, 2),
        (date(2024, 3, 10), 2, "a", 1, 1),
        (date(2024, 3, 11), 1, "", 1, 1),
    ]
    assert_rows(
        logs.rank_errors_by_day(logs.parse_error_entries(lines_df), 2), expected
    )


def test_stack_traces_span_slices_but_not_files_or_entries(log):
    long_trace = [f"  at frame {index}" for index in range(2000)]
    first_file = [
        "orphan",
        f"{TIMESTAMP_TEXT} ERROR deep",
        *long_trace,
        f"{TIMESTAMP_TEXT} INFO fine",
        "detail",
        f"{TIMESTAMP_TEXT} ERROR bare",
    ]
    second_file = ["orphan", f"{TIMESTAMP_TEXT} ERROR short", " one ", "\t", "two"]
    traces_df = logs.extract_error_traces(log(one=first_file, two=second_file)).select(
        "message", "trace_lines", "trace"
    )
    assert_rows(
        traces_df,
        [
            ("deep", 2000, "\n".join(long_trace)),
            ("bare", 0, None),
            ("short", 2, " one \ntwo"),
        ],
    )


def test_backfilled_windows_record_run_number(spark, log, tmp_path):
    lines_df = log(
        a=[f"{TIMESTAMP_TEXT} ERROR a", "2024-03-10 03:06:00 INFO b", "junk"]
    )
    hour = timedelta(hours=1)
    start = datetime(2024, 3, 10, 2, 6)
    logs.backfill_entries(
        lines_df, str(tmp_path), start, start + 3 * hour, hour, run_no=1
    )
    logs.backfill_entries(
        lines_df, str(tmp_path), start + hour, start + 2 * hour, hour, run_no=2
    )
    assert_rows(
        logs.summarize_stored_windows(spark, str(tmp_path)),
        [(start, 1, 1, 1), (start + hour, 1, 0, 2)],
    )
