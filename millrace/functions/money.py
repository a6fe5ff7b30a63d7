"""Exact arithmetic on monetary amounts stored as plain decimal strings.

Doubles lose precision, and their sum depends on task completion order. A single Spark decimal is too narrow for long
amounts, so the integer and fractional parts are processed separately. Only the result is converted to the nearest
double. Amounts or results exceeding 38 integer digits or ``MAX_SCALE`` decimal places raise instead of being truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, evaluate_once, column

MAX_SCALE = 24
INTEGER_PART_TYPE = "decimal(38,0)"
FRACTION_TYPE = f"decimal({MAX_SCALE + 2},{MAX_SCALE})"
# Enough precision to sum a trillion fractions, with room for the carry digit of one more addition.
FRACTION_SUM_TYPE = f"decimal(36,{MAX_SCALE})"
BALANCE_TYPE = "decimal(38,2)"
PARTIAL_SUM_FIELDS = ("whole", "fraction", "present")


def _raise_on_overflow(result: Column, expect_non_null: Column) -> Column:
    return F.coalesce(
        result,
        F.when(
            expect_non_null,
            F.raise_error("an amount has too many digits for exact arithmetic"),
        ),
    )


def _fraction_digits(amount: Column) -> Column:
    """Return the digits after the decimal point, without trailing zeros."""
    return F.rtrim(
        F.substr(amount, F.length(F.substring_index(amount, ".", 1)) + 2), F.lit("0")
    )


def _split_amount(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into integer and fractional parts, both with the amount's sign."""
    amount = column(amount)
    integer_part = F.substring_index(amount, ".", 1).try_cast(INTEGER_PART_TYPE)
    digits = _fraction_digits(amount)
    fraction = F.concat(
        F.when(amount.startswith("-"), "-0.").otherwise("0."), digits
    ).try_cast(FRACTION_TYPE)
    valid_fraction = F.when(F.length(digits) <= MAX_SCALE, fraction)
    return _raise_on_overflow(integer_part, amount.isNotNull()), _raise_on_overflow(
        valid_fraction, amount.isNotNull()
    )


def _to_double(
    integer_part: Column, fraction: Column, scale: int | None = None
) -> Column:
    """Round ``integer_part + fraction`` to ``scale`` places (half away from zero) and return the nearest double."""

    def combine_parts(parts: Column) -> Column:
        floor = F.try_add(parts["whole"], F.floor(parts["fraction"]))
        remainder = F.pmod(parts["fraction"], F.lit(1))
        abs_fraction = F.round(
            F.when(floor < 0, 1 - remainder).otherwise(remainder),
            MAX_SCALE if scale is None else scale,
        )
        integer_str = F.try_add(
            floor,
            F.when(floor < 0, 1 - F.floor(abs_fraction)).otherwise(
                F.floor(abs_fraction)
            ),
        ).cast("string")
        sign = F.when(floor < 0, "-").otherwise("")
        fraction_str = F.substr((abs_fraction + 1).cast("string"), F.lit(2))
        return (
            F.concat(sign, F.ltrim(integer_str, F.lit("-")), fraction_str).cast(
                "double"
            )
            + 0.0
        )

    return evaluate_once(
        F.struct(
            integer_part.alias("whole"),
            fraction.try_cast(FRACTION_SUM_TYPE).alias("fraction"),
        ),
        combine_parts,
    )


def exact_add(amount: ColumnOrName, other: ColumnOrName) -> Column:
    """Add two amounts exactly and return the nearest double, so 0.1 + 0.2 gives 0.3."""
    total = _to_double(*map(F.try_add, _split_amount(amount), _split_amount(other)))
    return _raise_on_overflow(
        total, column(amount).isNotNull() & column(other).isNotNull()
    )


def times(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply an amount exactly by an integer of up to ten digits and return the nearest double."""
    factor = column(count).try_cast("decimal(10,0)")
    product = _to_double(
        *[F.try_multiply(part, factor) for part in _split_amount(amount)]
    )
    return _raise_on_overflow(
        product, column(amount).isNotNull() & column(count).isNotNull()
    )


def partial_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into a partial sum that can be stored, merged and retracted."""
    parts = (*map(F.sum, _split_amount(amount)), F.count(column(amount)))
    return F.struct(
        *[
            part.alias(name)
            for part, name in zip(parts, PARTIAL_SUM_FIELDS, strict=True)
        ]
    )


def merge_partial_sums(partial_sums: ColumnOrName) -> Column:
    """Aggregate partial sums into one."""
    return F.struct(
        *[F.sum(column(partial_sums)[name]).alias(name) for name in PARTIAL_SUM_FIELDS]
    )


def negate_partial_sum(partial: ColumnOrName) -> Column:
    """Negate a partial sum, so that merging the result retracts ``partial``."""
    integer_part, fraction, count = (
        column(partial)[name] for name in PARTIAL_SUM_FIELDS
    )
    # Subtract from zero because Spark's unary minus keeps only 34 digits of a decimal.
    parts = (0 - integer_part, 0 - fraction.cast(FRACTION_SUM_TYPE), -count)
    return F.struct(
        *[
            part.alias(name)
            for part, name in zip(parts, PARTIAL_SUM_FIELDS, strict=True)
        ]
    )


def finalize_partial_sum(partial: ColumnOrName, scale: int | None = 2) -> Column:
    """Convert a partial sum to a double, rounding half away from zero. Return null if it contains no amounts."""

    def compute_total(parts: Column) -> Column:
        integer_part, fraction, count = (parts[name] for name in PARTIAL_SUM_FIELDS)
        return F.when(
            count > 0,
            _raise_on_overflow(_to_double(integer_part, fraction, scale), count > 0),
        )

    return evaluate_once(column(partial), compute_total)


def exact_sum(amount: ColumnOrName, scale: int | None = 2) -> Column:
    """Sum amounts exactly, rounding only the final result."""
    return finalize_partial_sum(partial_sum(amount), scale)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` rounded to two places (half away from zero), or null if ``total`` is 0."""
    part, total = column(part), column(total)
    basis_points = F.abs(
        F.try_divide(part.cast("double") * 10000, total.cast("double"))
    )
    rounded = F.rint(basis_points)

    # Floating point is only unreliable near a rounding tie or when it runs out of precision. In those cases, scale
    # both amounts to integers and use exact integer division.
    scale = F.greatest(
        F.length(_fraction_digits(part)), F.length(_fraction_digits(total))
    )
    scaled = (
        F.concat(
            F.substring_index(amount, ".", 1),
            F.rpad(_fraction_digits(amount), scale, "0"),
        )
        for amount in (part, total)
    )
    numerator, denominator = (
        F.ltrim(digits, F.lit("-")).try_cast(INTEGER_PART_TYPE) for digits in scaled
    )
    dividend = F.try_add(F.try_multiply(numerator, F.lit(20000)), denominator)
    divisor = F.try_multiply(denominator, F.lit(2))
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "string"
    )
    exact_pct = _raise_on_overflow(
        F.concat(quotient, F.lit("e-2")).cast("double"),
        part.isNotNull() & total.rlike("[1-9]"),
    )

    abs_pct = F.when(
        (basis_points < 1e12) & (F.abs(basis_points - rounded) < 0.499), rounded / 100
    ).otherwise(exact_pct)
    return (
        F.when(part.startswith("-") == total.startswith("-"), 1).otherwise(-1) * abs_pct
        + 0.0
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a decimal with scale 2 to cents as a 64-bit integer."""
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to a decimal with scale 2."""
    return (
        column(cents).cast("decimal(19,0)") * F.lit("0.01").cast("decimal(2,2)")
    ).cast(BALANCE_TYPE)


def calculate_interest(balance: ColumnOrName, rate: ColumnOrName) -> Column:
    """Calculate one period's interest on a decimal balance, rounded to cents (half away from zero)."""
    return F.round(column(balance) * column(rate), 2).cast(BALANCE_TYPE)
