"""Queries over a library's catalog and its loan requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.search import find_first_matches
from millrace.plans import lending
from millrace.sources.tables import read_table

SEARCH_TERMS = [
    "River",
    "river",
    "Glass Orchard",
    "QUIET",
    "lé",
    "100%",
    "of.B",
    "no such title",
]

# Replays requests in order to derive each outcome and the resulting holder. Requires WITH RECURSIVE.
LOAN_OUTCOMES_CTE = """steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY event_ts, event_id) AS n
    FROM (SELECT DISTINCT * FROM loan_events) JOIN books USING (book_id)
    WHERE event_type IN ('borrow', 'return') AND member_id IS NOT NULL
),
replay AS (
    SELECT book_id, 0::BIGINT AS n, '' AS outcome, NULL::BIGINT AS holder_id FROM books
    UNION ALL
    SELECT s.book_id, s.n,
           CASE WHEN event_type = 'return' THEN CASE WHEN holder_id = member_id THEN 'returned' ELSE 'not_holder' END
                WHEN holder_id IS NULL AND available IS NOT FALSE THEN 'borrowed' ELSE 'not_available' END AS decision,
           CASE decision WHEN 'borrowed' THEN member_id WHEN 'returned' THEN NULL ELSE holder_id END
    FROM replay r JOIN steps s ON s.book_id = r.book_id AND s.n = r.n + 1
),
decided AS (SELECT * FROM replay JOIN steps USING (book_id, n))"""

CATALOG_LABEL_EXPR = """
    coalesce(title, 'None') || ' by ' || coalesce(author, 'None') || ' (ISBN: ' || coalesce(isbn, 'None') || ') - '
    || CASE WHEN is_available THEN 'Available' ELSE 'Not Available' END
"""


def _read_library_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "books"), read_table(
        spark, data_dir, "loan_events"
    )


def lending_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome and resulting book holder for each borrow or return request."""
    outcomes = lending.evaluate_requests(
        lending.get_loan_requests(*_read_library_tables(spark, data_dir))
    )
    return outcomes.select("event_id", "book_id", "member_id", "outcome", "holder_id")


LENDING_STATE_SQL = f"""
WITH RECURSIVE {LOAN_OUTCOMES_CTE} SELECT event_id, book_id, member_id, outcome, holder_id FROM decided
"""


def library_catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's holder, availability and display label after all loan events."""
    return lending.compute_catalog_status(*_read_library_tables(spark, data_dir))


LIBRARY_CATALOG_STATUS_SQL = f"""
WITH RECURSIVE {LOAN_OUTCOMES_CTE}
SELECT book_id, holder_id, holder_id IS NULL AND available IS NOT FALSE AS is_available, {CATALOG_LABEL_EXPR} AS label
FROM replay JOIN books USING (book_id) QUALIFY n = max(n) OVER (PARTITION BY book_id)
"""


def member_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books still on loan to each member, numbered in the order they were borrowed."""
    return lending.compute_member_holdings(*_read_library_tables(spark, data_dir))


MEMBER_HOLDINGS_SQL = f"""
WITH RECURSIVE {LOAN_OUTCOMES_CTE},
last_accepted AS (SELECT * FROM decided WHERE outcome NOT LIKE 'not%' QUALIFY n = max(n) OVER (PARTITION BY book_id))
SELECT member_id, book_id, row_number() OVER (PARTITION BY member_id ORDER BY event_ts, event_id) AS position,
       event_ts AS held_since, title, author, isbn
FROM last_accepted WHERE outcome = 'borrowed'
"""


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each book's display label from the catalog, ignoring loan events."""
    label = lending.format_catalog_label(lending.is_lendable())
    return read_table(spark, data_dir, "books").select("book_id", label.alias("label"))


FORMAT_LABELS_SQL = f"""
SELECT book_id, {CATALOG_LABEL_EXPR} AS label FROM (SELECT *, available IS NOT FALSE AS is_available FROM books)
"""


def search_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, find the book with the lowest ID whose title contains it."""
    books = read_table(spark, data_dir, "books").select("book_id", "title")
    return find_first_matches(books, "title", SEARCH_TERMS, order_by="book_id")


SEARCH_FIRST_MATCH_SQL = f"""
SELECT term, min(book_id) AS book_id, arg_min(title, book_id) AS title
FROM (SELECT unnest({SEARCH_TERMS}) AS term) LEFT JOIN books ON contains(title, term) GROUP BY term
"""
