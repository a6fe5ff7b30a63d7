"""Row-by-row reference implementations of the library's rules in pure Python."""

import json
import re
from collections import defaultdict
from decimal import Decimal

SEPARATORS = re.compile(r"[^\S\x1c-\x1f]+")


def words(text):
    return [word for word in SEPARATORS.split(text) if word]


def reversed_words(text):
    if text is None:
        return None, None
    reversed_tokens = [word[::-1] for word in words(text)]
    return " ".join(reversed_tokens), " ".join(
        word.capitalize() for word in reversed_tokens
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def _typed_or_none(expected_type, value):
    if expected_type is int and type(value) is int and not -(2**63) <= value < 2**63:
        return None
    return value if type(value) is expected_type else None


def _parse_json_object(body):
    try:
        return _typed_or_none(
            dict, json.loads(body, parse_constant=_reject_json_constant)
        )
    except (TypeError, ValueError):
        return None


def expected_message_fields(body):
    message = _parse_json_object(body)
    if message is None:
        return False, None, None, None
    return (
        True,
        _typed_or_none(int, message.get("order_id")),
        _typed_or_none(str, message.get("order_date")),
        sorted(message),
    )


def expected_message_elements(body):
    message = _parse_json_object(body) or {}
    cities = _typed_or_none(list, message.get("cities")) or []
    lines = _typed_or_none(list, message.get("lines"))
    second_city = _typed_or_none(str, cities[1]) if len(cities) > 1 else None
    if lines is None:
        return second_city, None, None
    records = [_typed_or_none(dict, line) or {} for line in lines]
    line_items = [
        (
            _typed_or_none(int, record.get("position")),
            _typed_or_none(str, record.get("product_name")),
        )
        for record in records
    ]
    line_items.sort(key=lambda line: (line[0] is None, line[0] or 0))
    return second_city, len(lines), [name for _, name in line_items]


def expected_overdraft_outcomes(accounts, txns, as_they_arrive=False):
    """Yield ``(txn_id, account_id, outcome, balance)`` in event-time order.

    With ``as_they_arrive``, process in ``txn_id`` order and flag out-of-order transactions as late.
    """
    balances = {account[0]: account[3] or Decimal(0) for account in accounts}
    limits = {
        account[0]: Decimal(500) if account[5] is None else account[5]
        for account in accounts
    }
    latest_ts = {}
    sort_key = (
        (lambda txn: txn[0]) if as_they_arrive else (lambda txn: (txn[5], txn[0]))
    )
    for txn_id, account_id, txn_type, amount, _, txn_ts in sorted(
        set(txns), key=sort_key
    ):
        if txn_type not in ("deposit", "withdraw") or account_id not in balances:
            continue
        latest_ts[account_id] = max(txn_ts, latest_ts.get(account_id, txn_ts))
        if txn_ts < latest_ts[account_id]:
            outcome = "late"
        elif amount is None or amount <= 0:
            outcome = "invalid_amount"
        elif (
            txn_type == "withdraw"
            and amount > balances[account_id] + limits[account_id]
        ):
            outcome = "over_limit"
        else:
            outcome = "accepted"
            balances[account_id] += amount if txn_type == "deposit" else -amount
        yield txn_id, account_id, outcome, balances[account_id]


def expected_loan_outcomes(books, events):
    """Yield ``(event_id, book_id, member_id, outcome, holder_id)`` in event-time order."""
    available = {book[0]: book[4] is not False for book in books}
    holders = defaultdict(lambda: None)
    for event_id, book_id, member_id, event_type, _ in sorted(
        set(events), key=lambda event: (event[4], event[0])
    ):
        if (
            event_type not in ("borrow", "return")
            or member_id is None
            or book_id not in available
        ):
            continue
        if event_type == "borrow" and available[book_id] and holders[book_id] is None:
            outcome, holders[book_id] = "borrowed", member_id
        elif event_type == "return" and holders[book_id] == member_id:
            outcome, holders[book_id] = "returned", None
        else:
            outcome = "not_available" if event_type == "borrow" else "not_holder"
        yield event_id, book_id, member_id, outcome, holders[book_id]
