"""Synthetic test data with the nulls, duplicates, ties and hot keys found in real feeds."""

import csv
import os
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from millrace.plans.sales_feed import HEADERS, COLUMN_NAMES

ACCOUNT_SCHEMA = """
    account_id bigint, account_type string, holder_name string, opening_balance decimal(12,2),
    interest_rate decimal(6,4), overdraft_limit decimal(12,2), opened_at timestamp_ntz
"""
TXN_SCHEMA = """
    txn_id bigint, account_id bigint, txn_type string, amount decimal(12,2), to_account_id bigint, txn_ts timestamp_ntz
"""
BOOK_SCHEMA = (
    "book_id bigint, isbn string, title string, author string, available boolean"
)
LOAN_EVENT_SCHEMA = "event_id bigint, book_id bigint, member_id bigint, event_type string, event_ts timestamp_ntz"

# Chosen so generated timestamps cover the hour skipped by daylight saving in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)


def money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def make_account(
    account_id, opening_balance=0, overdraft_limit=None, kind="current", rate=None
):
    return (
        account_id,
        kind,
        "Holder",
        money(opening_balance),
        None if rate is None else Decimal(rate),
        money(overdraft_limit),
        START_TIME,
    )


def make_txn(txn_id, account_id, kind, amount, to=None, at=None):
    return (
        txn_id,
        account_id,
        kind,
        money(amount),
        to,
        at or START_TIME + timedelta(minutes=txn_id),
    )


def make_random_ledger(seed, count, deposit_share=0.45):
    """Generate accounts and transactions, skewed so account 1 has more than half of the transactions."""
    rng = random.Random(seed)
    accounts = [
        make_account(1, 100),
        make_account(2, None, 0),
        make_account(3, -900, 50),
        make_account(4, 10, -20),
        make_account(5, 1),
    ]
    txns = []
    for txn_id in range(count):
        txn_type = "deposit" if rng.random() < deposit_share else "withdraw"
        txn_type = rng.choices([txn_type, "transfer", "Deposit", None], [30, 1, 1, 1])[
            0
        ]
        amount = rng.choices(
            [rng.randint(1, 40_000) / 100, 0, -5, None], [30, 1, 1, 1]
        )[0]
        account_id = rng.choices([1, 2, 3, 4, 99, None], [12, 4, 1, 1, 1, 1])[0]
        txn_ts = START_TIME + timedelta(
            seconds=20 * (txn_id // 3) - rng.choices([0, 900], [9, 1])[0]
        )
        txns += [
            make_txn(txn_id, account_id, txn_type, amount, at=txn_ts)
        ] * rng.choices([1, 3], [20, 1])[0]
    return accounts, txns


def make_random_library(seed, count, members=4):
    """Generate books and loan events, skewed so book 1 has about half of the events."""
    rng = random.Random(seed)
    books = [
        (1, "a", "Tide", "Oru", True),
        (2, "a", None, None, None),
        (3, None, "Fog", "Ila", False),
    ]
    events = []
    for event_id in range(count):
        book_id = rng.choices([1, 2, 3, 99, None], [10, 6, 2, 1, 1])[0]
        member_id = rng.choices([rng.randrange(members) - 1, None], [30, 1])[0]
        event_type = rng.choices(["borrow", "return", "renew", None], [15, 15, 1, 1])[0]
        event_ts = START_TIME + timedelta(
            seconds=20 * (event_id // 3) - rng.choices([0, 900], [9, 1])[0]
        )
        events += [(event_id, book_id, member_id, event_type, event_ts)] * rng.choices(
            [1, 3], [20, 1]
        )[0]
    return books, events


def make_sales_record(row_id, order_date, **fields):
    """Return the 21 string fields of a sales record."""
    values = {
        "row_id": row_id,
        "order_id": "70",
        "order_date": order_date,
        "region": "North",
        "sales": "10",
    } | fields
    return [
        None if values.get(name) is None else str(values[name]) for name in COLUMN_NAMES
    ]


def write_csv_file(path, records, headers=tuple(HEADERS), landed_at=None, **dialect):
    """Write a CSV file as an upstream system would, with ``landed_at`` (UTC) as its modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(
            [headers, *records] if headers else records
        )
    if landed_at is not None:
        mtime = landed_at.replace(tzinfo=UTC).timestamp()
        os.utime(path, (mtime, mtime))
    return str(path)
