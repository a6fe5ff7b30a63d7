"""Tests that each landing file is aggregated exactly once, even with an unusual name. All data is synthetic."""

import csv
import threading
from datetime import datetime

import pytest

from millrace.commands import follow_logs, follow_revenue
from millrace.plans.sales_feed import HEADERS
from millrace.sources.landing import LandingFolder
from millrace.streaming.aggregates import build_level_aggregator
from millrace.streaming.batches import start_polling
from tests.support import assert_rows


def write_sale(path, amount, headers=tuple(HEADERS)):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, headers)
        writer.writeheader()
        writer.writerow(
            {"Row ID": 1, "Order ID": 1, "Order Date": "1/5/2024", "Sales": amount}
        )


def write_error(path, minute):
    path.parent.mkdir(exist_ok=True)
    path.write_text(f"2025-03-02 06:{minute}:00 ERROR disk full\n")


def test_revenue_reads_hidden_files_and_reordered_columns_and_rounds_once(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    write_sale(landing_dir / "a.csv", "0.004")
    write_sale(landing_dir / "_late.csv", "10", HEADERS[::-1])
    assert_rows(
        follow_revenue(spark, str(landing_dir), state_dir).select(
            "line_count", "total_sales"
        ),
        [(2, 10.0)],
    )
    write_sale(landing_dir / "_in/.x.csv", "0.001")
    write_sale(landing_dir / "notes.txt", "500")
    totals_df = follow_revenue(spark, str(landing_dir), state_dir)
    assert_rows(
        totals_df.select("region", "line_count", "total_sales", "total_profit"),
        [(None, 3, 10.01, None)],
    )


def test_interrupted_log_batch_is_counted_exactly_once(spark, tmp_path, monkeypatch):
    log_dir = tmp_path / "logs"
    state_dir = str(tmp_path / "state")
    for minute, name in enumerate(["_b.log", ".c.log", "app-10:00.log"], 10):
        write_error(log_dir / name, minute)

    def fail_upsert(*_, **__):
        raise InterruptedError

    aggregator = build_level_aggregator(LandingFolder(spark, str(log_dir)), state_dir)
    monkeypatch.setattr(aggregator.table, "upsert", fail_upsert)
    with pytest.raises(InterruptedError):
        aggregator.catch_up(files_per_batch=2)
    write_error(log_dir / "a.log", 40)
    expected = [
        (
            datetime(2025, 3, 2, 6),
            "ERROR",
            4,
            datetime(2025, 3, 2, 6, 10),
            datetime(2025, 3, 2, 6, 40),
        )
    ]
    for _ in range(2):
        assert_rows(follow_logs(spark, str(log_dir), state_dir), expected)


def test_polling_invokes_callback_repeatedly(spark, tmp_path):
    polls = threading.Semaphore(0)
    query = start_polling(spark, polls.release, str(tmp_path), every="100 milliseconds")
    try:
        assert all(polls.acquire(timeout=60) for _ in range(3))
    finally:
        query.stop()
