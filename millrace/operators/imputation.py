"""Fit imputation and scaling parameters on a DataFrame and apply them to the same or another DataFrame.

The parameters are one or two numbers per column. They are applied as literals, which needs no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.common import column
from millrace.operators.missing import nan_to_null
from millrace.operators.profiling import aggregate_per_column
from millrace.operators.quantiles import exact_quantiles
from millrace.session import create_small_dataframe

Strategy = Literal["mean", "median", "lower_median", "mode"]
Range = tuple[float | None, float | None]


def learn_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: Strategy
) -> dict[str, float | None]:
    """Compute an exact fill value for each numeric column, or ``None`` if the column has no values.

    For an even count, ``median`` is the mean of the two middle values and ``lower_median`` the lower one.
    ``mode`` is the most frequent value, with ties broken by the smallest.
    """
    if strategy == "mean":
        fill_values = aggregate_per_column(
            nan_to_null(df), columns, fill=lambda value: F.avg(value.cast("double"))
        )
    elif strategy in ("median", "lower_median"):
        fill_values = exact_quantiles(
            df, columns, {"fill": 0.5}, interpolate=strategy == "median"
        )
    elif strategy == "mode":
        fill_values = _compute_modes(df, columns)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return dict.fromkeys(columns) | dict(
        fill_values.select("column_name", "fill").collect()
    )


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mode of every column in one pass, returned as ``column_name`` and ``fill``."""
    numeric_df = df.select(*[column(name).cast("double") for name in columns])
    values = numeric_df.unpivot([], None, "column_name", "value").dropna(
        subset=["value"]
    )
    frequencies = values.groupBy("column_name", "value").count()
    return frequencies.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("fill")
    )


def apply_fill_values(
    df: DataFrame, values: Mapping[str, float | None], suffix: str = ""
) -> DataFrame:
    """Impute numeric columns with fitted values, as doubles. Set ``suffix`` to write the results to new columns."""
    filled = {
        name + suffix: F.coalesce(column(name), F.lit(value).cast("double"))
        for name, value in values.items()
    }
    return nan_to_null(df).withColumns(filled)


def impute(
    df: DataFrame, indicator_columns: Mapping[str, str], strategy: Strategy
) -> DataFrame:
    """Impute each column in ``indicator_columns`` from its own values and add the missing indicator it maps to."""
    flagged = nan_to_null(df).withColumns(
        {
            indicator: column(name).isNull()
            for name, indicator in indicator_columns.items()
        }
    )
    return apply_fill_values(
        flagged, learn_fill_values(df, list(indicator_columns), strategy)
    )


def learn_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, Range]:
    """Compute the minimum and maximum of each numeric column."""
    ranges_df = aggregate_per_column(
        nan_to_null(df),
        columns,
        smallest=lambda value: F.min(value).cast("double"),
        greatest=lambda value: F.max(value).cast("double"),
    )
    return {
        row.column_name: (row.smallest, row.greatest) for row in ranges_df.collect()
    }


def apply_ranges(
    df: DataFrame, ranges: Mapping[str, Range], suffix: str = ""
) -> DataFrame:
    """Min-max scale columns so each range maps to [0, 1]. Values are not clipped, and a zero-width range gives 0."""

    def scale(
        value: Column, min_value: float | None, max_value: float | None
    ) -> Column:
        if min_value is None or max_value is None:
            return F.lit(None).cast("double")
        if min_value == max_value:
            return F.when(value.isNotNull(), 0.0)
        return (value - min_value) / (max_value - min_value)

    return nan_to_null(df).withColumns(
        {name + suffix: scale(column(name), *bounds) for name, bounds in ranges.items()}
    )


def minmax_scale(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Min-max scale columns to [0, 1]."""
    return apply_ranges(df, learn_ranges(df, columns), suffix)


@dataclass(frozen=True)
class Preprocessor:
    """Median imputation and min-max scaling, fitted once so new data is transformed exactly like the training data."""

    medians: dict[str, float | None]
    ranges: dict[str, Range]

    SCHEMA = "column_name string, median double, smallest double, greatest double"

    @classmethod
    def fit(cls, training_df: DataFrame, columns: Sequence[str]) -> Preprocessor:
        """Compute medians and ranges from the training data only."""
        return cls(
            learn_fill_values(training_df, columns, "lower_median"),
            learn_ranges(training_df, columns),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a Parquet table with one row per column."""
        rows = [
            (name, median, *self.ranges[name]) for name, median in self.medians.items()
        ]
        create_small_dataframe(spark, rows, self.SCHEMA).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        rows = spark.read.schema(cls.SCHEMA).parquet(path).collect()
        return cls(
            {row.column_name: row.median for row in rows},
            {row.column_name: (row.smallest, row.greatest) for row in rows},
        )

    def apply(self, df: DataFrame, suffix: str = "_prepared") -> DataFrame:
        """Impute and then scale each row independently, using the fitted parameters."""
        ranges = {name + suffix: bounds for name, bounds in self.ranges.items()}
        return apply_ranges(apply_fill_values(df, self.medians, suffix), ranges)
