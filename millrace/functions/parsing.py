"""Strict parsing of strings into numbers, dates and timestamps.

Spark's casts accept padding, exponents and partial dates. In source feeds these indicate spreadsheet corruption such as
``3.00E+09``, so each function validates the exact format first. Invalid values become null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
SLASH_DATE_PATTERN = rf"[0-9]{{1,2}}/[0-9]{{1,2}}/{YEAR_PATTERN}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the regex ``pattern``."""
    return column(text).rlike(rf"^(?:{pattern})\z")


def whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer (an optional minus sign and ASCII digits) that fits in ``data_type``."""
    return F.when(
        matches_pattern(text, INTEGER_PATTERN), column(text).try_cast(data_type)
    )


def plain_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal number with an integer part and an optional fractional part."""
    return F.when(
        matches_pattern(text, DECIMAL_PATTERN), column(text).try_cast(data_type)
    )


def decimal_text(text: ColumnOrName) -> Column:
    """Validate a decimal but keep it as a string, preserving full precision for :mod:`millrace.functions.money`."""
    return plain_decimal(text, "string")


def slash_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``M/d/yyyy`` format."""
    text = column(text)
    # Casting the rearranged string is faster than parsing with a date pattern and is independent of time zone.
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(
        matches_pattern(text, SLASH_DATE_PATTERN),
        F.concat_ws("-", F.substring(text, -4, 4), month_and_day).try_cast("date"),
    )


def iso_date(text: ColumnOrName, allow_time: bool = False) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format. ``allow_time`` also permits a valid `` HH:mm:ss`` suffix."""
    pattern = (
        f"{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?" if allow_time else ISO_DATE_PATTERN
    )
    return F.when(
        matches_pattern(text, pattern),
        F.substring(column(text), 1, 10).try_cast("date"),
    )


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``. Date-only values default to midnight."""
    return F.when(
        matches_pattern(text, f"{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?"),
        column(text).try_cast("timestamp_ntz"),
    )


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(column(date).cast("string"), 1, 7)


def parse_as_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint``, ``double`` or ``date`` (``M/d/yyyy``). Empty text becomes null."""
    if data_type == "string":
        return F.nullif(column(text), F.lit(""))
    if data_type in ("int", "bigint"):
        return whole_number(text, data_type)
    if data_type == "double":
        return plain_decimal(text)
    if data_type == "date":
        return slash_date(text)
    raise ValueError(f"no text conversion to {data_type!r}")
