"""Library lending: evaluate borrow and return requests and report book availability.

A borrow succeeds if the book is lendable and has no holder. A return succeeds only if made by the current
holder. ``events`` may contain late or duplicate requests; duplicates match on all columns and are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import format_label
from millrace.operators.fold import FOLD_SLICE_ROWS
from millrace.operators.holding import track_holder
from millrace.operators.ordered import number_rows
from millrace.session import materialize

REQUEST_ORDER = ["event_ts", "event_id"]

# Catalog label fields: title, author, ISBN and status.
LABEL_FORMAT = "%s by %s (ISBN: %s) - %s"


def is_lendable() -> Column:
    """Return whether a book can be lent. Only an explicit ``available = false`` makes it non-lendable."""
    return F.coalesce("available", F.lit(True))


def format_catalog_label(is_available: Column) -> Column:
    """Format a book's label for the printed catalog."""
    return format_label(
        LABEL_FORMAT,
        "title",
        "author",
        "isbn",
        F.when(is_available, "Available").otherwise("Not Available"),
    )


def get_loan_requests(books: DataFrame, events: DataFrame) -> DataFrame:
    """Return deduplicated borrow and return requests that have a member and a known book, with a ``lendable`` flag."""
    valid_events = events.filter(
        F.col("event_type").isin("borrow", "return") & F.col("member_id").isNotNull()
    )
    requests = valid_events.select(
        "event_id", "book_id", "member_id", "event_type", "event_ts"
    ).distinct()
    return requests.join(
        books.select("book_id", is_lendable().alias("lendable")), "book_id"
    )


def evaluate_requests(
    requests: DataFrame, min_slice_rows: int = FOLD_SLICE_ROWS
) -> DataFrame:
    """Add each request's ``outcome``, a ``succeeded`` flag and the book's resulting ``holder_id``."""
    is_borrow = F.col("event_type") == "borrow"
    succeeded = F.col("succeeded")
    # No request can acquire a non-lendable book, so it never has a holder and all its requests fail.
    can_acquire = is_borrow & F.col("lendable")
    evaluated = track_holder(
        requests, "book_id", REQUEST_ORDER, "member_id", can_acquire, min_slice_rows
    )
    outcome = F.when(
        is_borrow, F.when(succeeded, "borrowed").otherwise("not_available")
    )
    return evaluated.withColumn(
        "outcome", outcome.when(succeeded, "returned").otherwise("not_holder")
    )


def get_final_states(evaluated: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return each book's final ``holder_id``, latest loan time, loan and refusal counts and latest request sort key."""
    is_borrowed = F.col("outcome") == "borrowed"
    sort_key = F.struct(*REQUEST_ORDER)
    return evaluated.groupBy("book_id", *also_by).agg(
        F.max_by("holder_id", sort_key).alias("holder_id"),
        F.max(F.when(is_borrowed, F.col("event_ts"))).alias("last_borrowed_at"),
        F.count_if(is_borrowed).alias("loan_count"),
        F.count_if(~F.col("succeeded")).alias("refused_count"),
        F.max(sort_key).alias("last_request"),
    )


def compute_catalog_status(books: DataFrame, events: DataFrame) -> DataFrame:
    """Replay all loan events and return each book's holder, availability and catalog label."""
    holders = get_final_states(
        evaluate_requests(get_loan_requests(books, events).filter("lendable"))
    )
    is_available = F.col("holder_id").isNull() & is_lendable()
    return books.join(holders, "book_id", "left").select(
        "book_id",
        "holder_id",
        is_available.alias("is_available"),
        format_catalog_label(is_available).alias("label"),
    )


def compute_member_holdings(books: DataFrame, events: DataFrame) -> DataFrame:
    """Replay all loan events and return each member's open loans, numbered in the order they were borrowed."""
    accepted = evaluate_requests(
        get_loan_requests(books, events).filter("lendable")
    ).filter("succeeded")
    latest = accepted.groupBy("book_id").agg(
        F.max(F.struct(*REQUEST_ORDER, "member_id", "outcome")).alias("last")
    )
    open_loans = materialize(
        latest.select("book_id", "last.*").filter("outcome = 'borrowed'"), "open-loans"
    )
    holdings = number_rows(open_loans, "position", REQUEST_ORDER, ["member_id"]).join(
        books, "book_id"
    )
    return holdings.selectExpr(
        "member_id",
        "book_id",
        "position",
        "event_ts AS held_since",
        "title",
        "author",
        "isbn",
    )
