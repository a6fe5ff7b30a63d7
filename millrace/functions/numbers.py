"""Arithmetic and comparisons that handle negative, very large and NaN values correctly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column


def square(number: ColumnOrName) -> Column:
    """Square a 32-bit integer without overflow."""
    long_value = column(number).cast("bigint")
    return long_value * long_value


def floor_divide(number: ColumnOrName, divisor: int) -> Column:
    """Divide by a positive ``divisor``, rounding toward negative infinity. ``pmod`` gives the matching remainder."""
    if divisor <= 0:
        raise ValueError("the divisor must be positive")
    long_value = column(number).cast("bigint")
    return F.call_function(
        "div", long_value - F.pmod(long_value, divisor), F.lit(divisor)
    )


def is_even(number: ColumnOrName) -> Column:
    """Return true for even numbers."""
    return column(number).bitwiseAND(1) == 0


def is_odd(number: ColumnOrName) -> Column:
    """Return true for odd numbers, including negative ones."""
    return column(number).bitwiseAND(1) == 1


def exceeds(number: ColumnOrName, threshold: float) -> Column:
    """Return true for values above ``threshold``, excluding NaN, which Spark orders above every number."""
    return (column(number) > threshold) & ~F.isnan(column(number))
