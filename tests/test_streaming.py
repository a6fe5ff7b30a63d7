"""Tests that streaming results match batch results across micro-batch boundaries, failures and restarts."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.sales import REVENUE_KEYS
from millrace.plans.sales_feed import COLUMN_NAMES
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.tables import stream_table
from millrace.streaming import aggregates
from millrace.streaming import lending as live_lending
from millrace.streaming.batches import start_aggregate_upsert
from millrace.streaming.ledger import StreamingLedger
from millrace.streaming.lending import StreamingLending
from tests import models
from tests.samples import (
    ACCOUNT_SCHEMA,
    BOOK_SCHEMA,
    LOAN_EVENT_SCHEMA,
    TXN_SCHEMA,
    make_random_ledger,
    make_random_library,
    make_sales_record,
)
from tests.support import assert_rows, to_rows


@pytest.fixture
def feed(spark, table, tmp_path, monkeypatch):
    """Return a runner that streams three batches, starting a new query for each.

    The second fails before its upsert commits and the third just after. Both are then restarted.
    """
    original_upsert = KeyedTable.upsert

    def fail_before_upsert(*_, **__):
        raise InterruptedError

    def fail_after_upsert(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    def run_batches(schema, batches, start_query):
        for batch, failing_upsert in zip(
            batches, [None, fail_before_upsert, fail_after_upsert], strict=True
        ):
            table(schema, batch).write.mode("append").parquet(
                f"{tmp_path}/input.parquet"
            )
            stream = stream_table(spark, str(tmp_path), "input", schema)
            if failing_upsert:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(KeyedTable, "upsert", failing_upsert)
                    start_query(stream).awaitTermination()
            start_query(stream).awaitTermination()

    return run_batches


def test_revenue_is_rounded_once_and_includes_late_rows(spark, feed, tmp_path):
    totals = KeyedTable(spark, f"{tmp_path}/totals", REVENUE_KEYS)
    sub_cent_row = make_sales_record(1, "1/5/2021", sales="0.0025", profit="1")
    null_key_row = make_sales_record(2, "pending", region=None, sales=None)
    feed(
        ", ".join(f"{name} string" for name in COLUMN_NAMES),
        [
            [sub_cent_row, null_key_row],
            [
                make_sales_record(3, "1/1/2025", profit="0"),
                make_sales_record("x", "1/5/2021"),
            ],
            [sub_cent_row, null_key_row],
        ],
        lambda stream: start_aggregate_upsert(
            aggregates.aggregate_revenue(stream), totals, f"{tmp_path}/checkpoint"
        ),
    )
    expected = [
        ("North", 2021, 1, 2, 2, 0.01, 2.0),
        ("North", 2025, 1, 1, 0, 10.0, 0.0),
        (None, None, None, 2, 0, None, None),
    ]
    assert_rows(totals.read(), expected)


def test_late_log_lines_are_counted_by_event_hour(spark, feed, tmp_path):
    counts = KeyedTable(spark, f"{tmp_path}/counts", aggregates.HOURLY_KEYS)
    # Synthetic log lines.
    batches = [
        ["2024-03-10 02:59:59 INFO a", "junk"],
        ["2024-06-01 03:00:00 odd"],
        ["2024-03-10 02:00:00 INFO b"] * 2,
    ]
    feed(
        "log_line string",
        [zip(lines) for lines in batches],
        lambda stream: start_aggregate_upsert(
            aggregates.count_hourly_levels(stream), counts, f"{tmp_path}/checkpoint"
        ),
    )
    first_hour = datetime(2024, 3, 10, 2)
    last_hour = datetime(2024, 6, 1, 3)
    assert_rows(
        counts.read(),
        [
            (first_hour, "INFO", 3, first_hour, datetime(2024, 3, 10, 2, 59, 59)),
            (last_hour, "odd", 1, last_hour, last_hour),
        ],
    )


def test_ledger_recovers_balances_and_writes_outcomes_exactly_once(
    table, feed, tmp_path
):
    accounts, txns = make_random_ledger(seed=9, count=900)
    ledger = StreamingLedger(
        table(ACCOUNT_SCHEMA, accounts), f"{tmp_path}/ledger", min_slice_rows=60
    )
    feed(TXN_SCHEMA, [txns[:300], txns[280:600], txns[600:] + txns[:20]], ledger.start)

    outcomes = list(
        models.expected_overdraft_outcomes(accounts, txns, as_they_arrive=True)
    )
    assert_rows(ledger.outcomes.read().drop("txn_ts"), outcomes)
    txn_times = {row[0]: row[5] for row in txns}
    outcomes_by_account = defaultdict(list)
    expected = []
    for outcome in outcomes:
        outcomes_by_account[outcome[1]].append(outcome)
    for account_id, rows in outcomes_by_account.items():
        status_counts = Counter(row[2] for row in rows)
        counts = (
            status_counts["accepted"],
            status_counts["over_limit"] + status_counts["invalid_amount"],
            status_counts["late"],
        )
        expected.append(
            (account_id, rows[-1][3], *counts, max(txn_times[row[0]] for row in rows))
        )
    assert_rows(ledger.balances.read(), expected)


def expected_holders(books, events):
    event_times = {row[0]: row[4] for row in events}
    outcomes_by_book = defaultdict(list)
    for outcome in models.expected_loan_outcomes(books, events):
        outcomes_by_book[outcome[1]].append(outcome)
    for book_id, rows in outcomes_by_book.items():
        loan_times = [event_times[row[0]] for row in rows if row[3] == "borrowed"]
        holder = rows[-1][4]
        rejected_count = sum(row[3].startswith("not") for row in rows)
        yield book_id, holder, None if holder is None else loan_times[-1], len(
            loan_times
        ), rejected_count


@pytest.mark.parametrize("in_order", [True, False])
def test_lending_corrects_holders_for_late_requests(table, feed, tmp_path, in_order):
    books, events = make_random_library(seed=10, count=900, members=12)
    input_events = sorted(set(events), key=lambda event: (event[4], event[0]))
    if not in_order:
        input_events = random.Random(1).sample(events, len(events))
    lending = StreamingLending(
        table(BOOK_SCHEMA, books), f"{tmp_path}/lending", min_slice_rows=40
    )
    feed(
        LOAN_EVENT_SCHEMA,
        [input_events[:300], input_events[300:600], input_events[600:]],
        lending.start,
    )
    assert_rows(lending.holders(), expected_holders(books, events))


def test_constant_lateness_replays_book_requests_only_from_previous_batch(
    table, tmp_path, monkeypatch
):
    books, events = make_random_library(seed=11, count=1000, members=5)
    batches = [
        [event for event in events if start <= event[0] < start + 260]
        for start in range(0, 1000, 250)
    ]
    lending = StreamingLending(table(BOOK_SCHEMA, books), str(tmp_path))
    original_replay = live_lending._carry_on
    replayed_keys = []

    def replay_spy(states_df, requests_df, min_slice_rows):
        replayed_keys.append(
            sorted(
                to_rows(
                    requests_df.filter("book_id = 1").select("event_ts", "event_id")
                )
            )
        )
        return original_replay(states_df, requests_df, min_slice_rows)

    monkeypatch.setattr(live_lending, "_carry_on", replay_spy)
    for batch_id, batch in enumerate(batches):
        lending.apply(table(LOAN_EVENT_SCHEMA, batch), batch_id)
    assert_rows(lending.holders(), expected_holders(books, events))

    request_ids = {
        outcome[0]
        for outcome in models.expected_loan_outcomes(books, events)
        if outcome[1] == 1
    }
    sort_keys_by_batch = [
        {(event[4], event[0]) for event in batch if event[0] in request_ids}
        for batch in batches
    ]
    for batch_id in (1, 2, 3):
        seen_keys = set().union(*sort_keys_by_batch[: batch_id + 1])
        assert replayed_keys[batch_id] == sorted(
            key for key in seen_keys if key >= min(sort_keys_by_batch[batch_id - 1])
        )
