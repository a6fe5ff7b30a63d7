"""Data profiling: missing values, duplicates, types and distributions. Each metric covers all columns in one scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.functions.common import ColumnOrName, column
from millrace.functions.parsing import INTEGER_PATTERN, matches_pattern
from millrace.operators.missing import nan_to_null
from millrace.operators.quantiles import QUARTILES, exact_quantiles
from millrace.session import create_small_dataframe

# Ordered narrowest to widest: each type accepts all values of the preceding types.
INFERABLE_TYPES = ["int", "bigint", "double", "string"]
FLOAT_PATTERN = r"-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|Infinity)|NaN"

DESCRIPTION_SCHEMA = """
    column_name string, value_count bigint, mean double, std double,
    min_value double, p25 double, p50 double, p75 double, max_value double
"""


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **metrics: Callable[[Column], Column]
) -> DataFrame:
    """Apply aggregates to each column. Returns ``position``, ``column_name`` and the metrics, even for empty input."""
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            *[
                aggregate(column(name)).alias(metric_name)
                for metric_name, aggregate in metrics.items()
            ],
        )
        for position, name in enumerate(columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the missing values of each column."""
    return aggregate_per_column(
        nan_to_null(df), df.columns, null_count=lambda value: F.count_if(value.isNull())
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and non-missing count."""
    types = F.lit([data_type for _, data_type in df.dtypes])
    counts = aggregate_per_column(nan_to_null(df), df.columns, non_null_count=F.count)
    data_type = F.element_at(types, F.col("position")).alias("data_type")
    return counts.select("position", "column_name", data_type, "non_null_count")


def infer_types(df: DataFrame) -> DataFrame:
    """For each string column, return the narrowest type that fits every value and the non-null count.

    Spark's schema inference parses ``1d`` and ``2f`` as numbers, which would corrupt alphanumeric codes.
    """
    text = column("text")
    int_value = text.try_cast("bigint")
    int_rank = (
        F.when(int_value.between(-(2**31), 2**31 - 1), 0)
        .when(int_value.isNotNull(), 1)
        .otherwise(2)
    )
    type_rank = (
        F.when(matches_pattern(text, INTEGER_PATTERN), int_rank)
        .when(matches_pattern(text, FLOAT_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
    # One expression over unpivoted values compiles to a tight loop. Repeating it per column would generate too much code.
    unpivoted = df.select(
        F.posexplode(F.array(*map(column, df.columns))).alias("index", "text")
    )
    column_stats = unpivoted.groupBy("index").agg(
        F.max(type_rank).alias("widest"), F.count(text).alias("values")
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(df.columns), "index int, column_name string"
    )
    return names_df.join(column_stats, "index", "left").select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce(F.get(F.lit(INFERABLE_TYPES), "widest"), F.lit("string")).alias(
            "data_type"
        ),
        F.coalesce("values", F.lit(0)).alias("non_null_count"),
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_copies``. Null and NaN compare equal."""
    return (
        nan_to_null(df)
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts. First occurrences are not duplicates."""
    totals = _count_row_occurrences(df).agg(
        _count_rows_where(F.lit(True)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return totals.withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows")
    )


def completeness(df: DataFrame) -> DataFrame:
    """Return null and non-null counts per column, plus overall row and duplicate counts, in a single scan."""
    total_rows = _count_rows_where(F.lit(True))
    return aggregate_per_column(
        _count_row_occurrences(df),
        df.columns,
        null_count=lambda value: _count_rows_where(value.isNull()),
        non_null_count=lambda value: _count_rows_where(value.isNotNull()),
        row_count=lambda _: total_rows,
        duplicate_rows=lambda _: total_rows - F.count("*"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, distinguishing exact duplicates from conflicting versions."""
    counts = _count_row_occurrences(df).groupBy(*map(column, keys))
    counts = counts.agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("versions")
    )
    duplicate_metrics = {
        "duplicate_rows": F.col("row_count") - F.col("versions"),
        "has_conflict": F.col("versions") > 1,
    }
    return counts.filter(F.col("row_count") > 1).withColumns(duplicate_metrics)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for ``columns`` (default: all numeric)."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    if not columns:
        return create_small_dataframe(df.sparkSession, [], DESCRIPTION_SCHEMA)
    numeric_df = nan_to_null(
        df.select(*[column(name).cast("double") for name in columns])
    )
    column_stats = aggregate_per_column(
        numeric_df,
        columns,
        value_count=F.count,
        mean=F.avg,
        std=F.stddev_samp,
        min_value=F.min,
        max_value=F.max,
    )
    summary = column_stats.join(
        exact_quantiles(numeric_df, columns, QUARTILES), "column_name", "left"
    )
    return summary.select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def summarize_integers(df: DataFrame, value: ColumnOrName) -> DataFrame:
    """Return one row with the non-null count, maximum, minimum and exact sum of an integer column."""
    return df.agg(
        F.count(column(value)).alias("value_count"),
        F.max(column(value)).alias("largest"),
        F.min(column(value)).alias("smallest"),
        F.coalesce(F.sum(column(value)), F.lit(0)).alias("total"),
    )


def estimated_distinct(value: ColumnOrName, precision: int = 14) -> Column:
    """Estimate the distinct non-null count with HyperLogLog. The standard error is ``1.04 / 2**(precision / 2)``.

    The sketch is one binary value. ``approx_count_distinct`` would need 1,639 buffer columns for the default error.
    """
    hashed = F.when(column(value).isNotNull(), F.xxhash64(column(value)))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision))
