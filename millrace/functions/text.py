"""Text cleaning that handles all Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def standardize(text: ColumnOrName) -> Column:
    """Strip and lowercase text, so that values differing only in case or padding compare equal."""
    return F.lower(strip(text))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of whitespace into single spaces and trim the result."""
    text = column(text)
    # Most text is already single-spaced printable ASCII, and checking for that is far cheaper than a regex replace.
    is_normalized = text.rlike(r"^[ -~]*\z") & ~text.contains("  ")
    return F.trim(
        F.when(is_normalized, text).otherwise(F.regexp_replace(text, f"{SPACE}+", " "))
    )


def reverse_words(text: ColumnOrName) -> Column:
    """Reverse each word by code point, preserving word order and joining the words with single spaces."""
    # Reversing the whole string and then the word list avoids a function call per word.
    return F.array_join(
        F.reverse(F.split(F.reverse(normalize_whitespace(text)), " ")), " "
    )


def format_label(template: str, *values: ColumnOrName, missing: str = "None") -> Column:
    """Fill the ``%s`` placeholders in ``template``, substituting ``missing`` for null values."""
    return F.format_string(
        template,
        *[F.coalesce(column(value).cast("string"), F.lit(missing)) for value in values],
    )
