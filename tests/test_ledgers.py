"""Test bank and lending rules against sequential reference implementations, with hot keys split into many slices."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from millrace.operators import overdraft
from millrace.plans import bank, lending
from tests import models
from tests.samples import (
    ACCOUNT_SCHEMA,
    BOOK_SCHEMA,
    LOAN_EVENT_SCHEMA,
    START_TIME,
    TXN_SCHEMA,
    make_account,
    money,
    make_random_ledger,
    make_random_library,
    make_txn,
)
from tests.support import assert_rows, to_rows


def test_overdraft_limit_is_inclusive_and_rejections_leave_balance_unchanged(table):
    requests = [
        ("withdraw", 600.01),
        ("withdraw", 600),
        ("withdraw", 0.01),
        ("deposit", 0),
        ("deposit", 1),
        ("withdraw", 1),
    ]
    txns = [
        make_txn(txn_id, 1, txn_type, amount)
        for txn_id, (txn_type, amount) in enumerate(requests)
    ]
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, [make_account(1, 100)]), table(TXN_SCHEMA, txns)
    )
    assert [row[2:] for row in sorted(to_rows(outcomes_df))] == [
        ("over_limit", 100),
        ("accepted", -500),
        ("over_limit", -500),
        ("invalid_amount", -500),
        ("accepted", -499),
        ("accepted", -500),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``_run_trials`` to count the speculative passes over the slices of hot accounts."""
    calls, run_trials = [], overdraft._run_trials
    monkeypatch.setattr(
        overdraft, "_run_trials", lambda *args: calls.append(1) or run_trials(*args)
    )
    return calls


@pytest.mark.parametrize("deposit_share", [0.0, 0.3, 0.5, 0.7])
def test_sliced_overdraft_matches_sequential_reference(table, passes, deposit_share):
    accounts, txns = make_random_ledger(seed=1, count=1500, deposit_share=deposit_share)
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, accounts), table(TXN_SCHEMA, txns), min_slice_rows=100
    )
    assert_rows(outcomes_df, models.expected_overdraft_outcomes(accounts, txns))
    assert passes


def test_speculative_pass_preserves_order_across_chunks(table, passes, monkeypatch):
    monkeypatch.setattr(overdraft, "CHUNK_MOVEMENTS", 7)
    accounts, txns = make_random_ledger(seed=4, count=900)
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, accounts), table(TXN_SCHEMA, txns), min_slice_rows=100
    )
    assert_rows(outcomes_df, models.expected_overdraft_outcomes(accounts, txns))
    assert passes


def test_account_within_limit_skips_speculative_passes(table, passes):
    txns = [
        make_txn(txn_id, 1, "deposit" if txn_id % 2 else "withdraw", 10 + txn_id % 2)
        for txn_id in range(3000)
    ]
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, [make_account(1)]),
        table(TXN_SCHEMA, txns),
        min_slice_rows=50,
    )
    assert_rows(
        outcomes_df, models.expected_overdraft_outcomes([make_account(1)], txns)
    )
    assert not passes


def test_account_near_limit_takes_fixed_number_of_passes(table, passes, monkeypatch):
    stream_balances = overdraft._stream_entry_balances
    monkeypatch.setattr(
        overdraft,
        "_stream_entry_balances",
        lambda *args: passes.append("stream") or stream_balances(*args),
    )
    accounts, txns = make_random_ledger(seed=5, count=4000, deposit_share=0.4)
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, accounts), table(TXN_SCHEMA, txns), min_slice_rows=50
    )
    assert_rows(outcomes_df, models.expected_overdraft_outcomes(accounts, txns))
    assert passes == [1] * overdraft.SPECULATIVE_PASSES + ["stream"]


def test_running_balances_ignore_overdraft_limits(table):
    accounts, txns = make_random_ledger(seed=2, count=1500)
    balances = {row[0]: row[3] or 0 for row in accounts}
    expected = []
    for txn_id, account_id, txn_type, amount, _, _ in sorted(
        set(txns), key=lambda row: (row[5], row[0])
    ):
        if (
            account_id in balances
            and txn_type in ("deposit", "withdraw")
            and amount is not None
        ):
            balances[account_id] += amount if txn_type == "deposit" else -amount
            expected.append((txn_id, balances[account_id]))
    balances_df = bank.compute_running_balances(
        table(ACCOUNT_SCHEMA, accounts), table(TXN_SCHEMA, txns)
    )
    assert_rows(balances_df.select("txn_id", "balance"), expected)


def test_transfer_posts_both_legs_or_neither(table):
    txns = [make_txn(1, 1, "transfer", 5, to=2)] * 2 + [
        make_txn(2, 1, "transfer", 5, to=9),
        make_txn(3, 9, "transfer", 5, to=1),
    ]
    txns += [
        make_txn(4, 1, "transfer", None, to=2),
        make_txn(5, 2, "transfer", -1, to=2),
        make_txn(6, 1, "deposit", 5, to=2),
    ]
    legs_df = bank.build_transfer_legs(
        table(ACCOUNT_SCHEMA, [make_account(1), make_account(2)]),
        table(TXN_SCHEMA, txns),
    ).drop("txn_ts")
    assert_rows(
        legs_df,
        [
            (1, "debit", 1, 2, -5),
            (1, "credit", 2, 1, 5),
            (5, "debit", 2, 2, 1),
            (5, "credit", 2, 2, -1),
        ],
    )


def test_close_period_is_idempotent_and_quarantines_invalid_txns(
    spark, table, tmp_path
):
    accounts = [
        make_account(1, None, kind="SAVINGS"),
        make_account(2, 50, kind=" savings"),
        make_account(3, 9, kind="savings", rate=6),
    ]
    txns = [make_txn(1, 1, "deposit", 10)] * 2 + [
        make_txn(2, 1, "transfer", 10.25, to=2),
        make_txn(3, 2, "transfer", 1, to=2),
    ]
    txns += [
        make_txn(4, 2, "withdraw", 700),
        make_txn(5, 1, "transfer", 3),
        make_txn(6, None, None, None, to=9),
    ]
    for _ in range(2):
        statements_df = bank.close_period(
            table(ACCOUNT_SCHEMA, accounts), table(TXN_SCHEMA, txns), str(tmp_path)
        )
    expected = [
        (1, 10, 0, 0, 10.25, -0.25, -0.01, -0.26),
        (2, 0, 700, 11.25, 1, -639.75, 0, -639.75),
        (3, 0, 0, 0, 0, 9, 0, 9),
    ]
    assert_rows(
        statements_df,
        [(account_id, *map(money, amounts)) for account_id, *amounts in expected],
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/requests/verdict=quarantined"
    ).select("txn_id", "failed_rules")
    assert_rows(
        quarantined_df,
        [(5, "known_receiver"), (6, "known_type,positive_amount,known_account")],
    )


@pytest.mark.parametrize(
    ("opening", "rate"),
    [("100.25", "0.02"), ("-77.77", "0.0125"), ("9999999999.99", "5")],
)
def test_interest_compounds_on_rounded_balances(table, opening, rate):
    txns = [
        make_txn(1, 1, "deposit", 10, at=datetime(2023, 7, 1)),
        make_txn(2, 1, "withdraw", 3, at=datetime(2024, 6, 30, 23, 59, 59)),
        make_txn(3, 1, "withdraw", -3, at=datetime(2024, 7, 1)),
        make_txn(4, 1, "deposit", 1, at=datetime(2025, 1, 1)),
    ]
    balance, expected = Decimal(opening), []
    for month in range(1, 13):
        net_flow = money({1: 10, 6: -3, 12: 1}.get(month, 0))
        interest = ((balance + net_flow) * Decimal(rate)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        balance += net_flow + interest
        expected.append((1, month, net_flow, interest, balance))
    accounts_df = table(
        ACCOUNT_SCHEMA,
        [make_account(1, opening, kind="Savings", rate=rate), make_account(2, 5)],
    )
    assert_rows(
        bank.compound_interest(accounts_df, table(TXN_SCHEMA, txns * 2), 2024), expected
    )


@pytest.mark.parametrize(
    ("members", "min_slice_rows"), [(3, 10**6), (3, 40), (60, 40), (600, 40)]
)
def test_sliced_lending_matches_sequential_reference(table, members, min_slice_rows):
    books, events = make_random_library(seed=3, count=2500, members=members)
    requests_df = lending.get_loan_requests(
        table(BOOK_SCHEMA, books), table(LOAN_EVENT_SCHEMA, events)
    )
    outcomes_df = lending.evaluate_requests(requests_df, min_slice_rows=min_slice_rows)
    actual_df = outcomes_df.select(
        "event_id", "book_id", "member_id", "outcome", "holder_id"
    )
    assert_rows(actual_df, models.expected_loan_outcomes(books, events))


def test_catalog_status_includes_every_copy(table):
    books = [
        (1, "978", "Tide", "Oru", None),
        (2, "978", "Tide", "Oru", True),
        (3, None, None, "Ila", False),
    ]
    requests = [
        (1, 7, "borrow"),
        (1, 8, "return"),
        (2, 7, "borrow"),
        (2, 7, "return"),
        (3, 7, "borrow"),
    ]
    events = [
        (event_id, *request, START_TIME + timedelta(minutes=event_id))
        for event_id, request in enumerate(requests)
    ]
    assert_rows(
        lending.compute_catalog_status(
            table(BOOK_SCHEMA, books), table(LOAN_EVENT_SCHEMA, events)
        ),
        [
            (1, 7, False, "Tide by Oru (ISBN: 978) - Not Available"),
            (2, None, True, "Tide by Oru (ISBN: 978) - Available"),
            (3, None, False, "None by Ila (ISBN: None) - Not Available"),
        ],
    )
