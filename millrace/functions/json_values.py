"""Strict, type-aware parsing of JSON with no reliable schema.

``from_json`` accepts text after the closing brace and returns the same string for ``7`` and ``"7"``; ``parse_json``
also accepts trailing text and rejects duplicate keys. :func:`parse_object` works around these limitations. It prefixes
every JSON string with a quote as a type tag, so a value is a string if and only if it starts with one. Numbers, arrays
and objects remain JSON text. The ``as_*`` functions convert these values to Spark types, or to null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, evaluate_once, column
from millrace.functions.parsing import whole_number

QUOTE = '"'
STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
OBJECT_SCHEMA = "map<string,string>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: ColumnOrName) -> Column:
    """Parse text that is exactly one valid JSON object. Return null for anything else."""
    tagged = F.regexp_replace(column(text), STRING_TOKEN, r'"\\"$1')
    # The sentinel is the second item only if the input is one complete value. Input keys are tagged, so none match it.
    wrapped = F.concat(F.lit('{"items": ['), tagged, F.lit(', {"end": null}]}'))
    return evaluate_once(
        F.from_json(
            wrapped,
            f"items array<{OBJECT_SCHEMA}>, corrupt string",
            STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            parsed["corrupt"].isNull()
            & F.map_contains_key(F.get(parsed["items"], 1), "end"),
            F.get(parsed["items"], 0),
        ),
    )


def get_member(parsed: ColumnOrName, key: str) -> Column:
    """Return the value for a case-sensitive key, using the last occurrence if the key is duplicated."""
    parsed = column(parsed)
    position_from_end = F.array_position(
        F.reverse(F.map_keys(parsed)), QUOTE + key
    ).cast("int")
    return F.get(F.map_values(parsed), F.size(parsed) - position_from_end)


def get_member_names(parsed: ColumnOrName) -> Column:
    """Return an object's distinct keys, sorted by code point."""
    return F.transform(
        F.sort_array(F.array_distinct(F.map_keys(column(parsed)))), as_string
    )


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string."""
    return F.when(value.startswith(QUOTE), F.substr(value, F.lit(2)))


def as_long(value: Column) -> Column:
    """Convert a JSON number to a long if it has no fraction or exponent and fits in 64 bits."""
    return whole_number(value)


def as_array(value: Column) -> Column:
    """Parse a JSON array into its element values."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def as_object(value: Column) -> Column:
    """Parse a nested JSON object for use with :func:`get_member`."""
    return F.when(value.startswith("{"), F.from_json(value, OBJECT_SCHEMA))


def as_records(value: Column) -> Column:
    """Parse a JSON array of objects. Non-object elements become null."""
    # An array containing only objects needs a single parse. Mixed arrays fall back to parsing each element.
    object_array = F.when(
        value.startswith("["), F.from_json(value, f"array<{OBJECT_SCHEMA}>")
    )
    return F.coalesce(object_array, F.transform(as_array(value), as_object))


def pluck(records: ColumnOrName, field: str, order_by: str) -> Column:
    """Extract a string field from each record returned by :func:`as_records`, sorted by an integer field.

    The sort is stable, and records without an integer sort key come last.
    """

    def build_sort_struct(record: Column, index: Column) -> Column:
        return evaluate_once(
            as_long(get_member(record, order_by)),
            lambda rank: F.struct(
                rank.isNull().alias("unranked"),
                rank.alias("rank"),
                index.alias("index"),
                get_member(record, field).alias("value"),
            ),
        )

    sorted_records = F.sort_array(F.transform(column(records), build_sort_struct))
    return F.transform(sorted_records["value"], as_string)
