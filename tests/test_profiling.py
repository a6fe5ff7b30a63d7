"""Tests for profiling and quantile operators, using pandas and NumPy as references."""

import math

import numpy as np
import pandas as pd
import pytest

from millrace.operators import profiling, quantiles
from millrace.operators.quantiles import QUARTILES, estimated_quantiles, exact_quantiles
from tests.support import assert_rows, to_rows


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "lower")]
)
def test_exact_quantiles_match_numpy_on_high_cardinality_and_skewed_columns(
    table, interpolate, method
):
    rng = np.random.default_rng(7)
    values = {
        "spread": rng.normal(size=6000),
        "tied": np.where(rng.random(6000) < 0.4, 0.0, rng.normal(size=6000)),
    }
    fractions = {"low": 0.0, "p10": 0.1, **QUARTILES, "high": 1.0}
    df = table("spread double, tied double", zip(*values.values(), strict=True))
    expected = [
        (
            name,
            *np.quantile(
                values[name], list(fractions.values()), method=method
            ).tolist(),
        )
        for name in values
    ]
    assert_rows(exact_quantiles(df, list(values), fractions, interpolate), expected)


@pytest.mark.parametrize(
    "values",
    [
        [1.0] * 500 + [2.0] * 500 + [3.0] * 501,
        [1 + step * 2.0**-52 for step in range(4001)] + [-1e300, 1e300],
        [-math.inf, -1.7e308, 0.0, 1.7e308, math.inf],
        [-math.inf] * 3 + [5.0] + [math.inf] * 5,
    ],
    ids=["ties", "neighbouring doubles", "widest range", "infinities"],
)
def test_exact_quantiles_recover_from_worst_case_estimate(table, monkeypatch, values):
    def estimate_full_range(_, fractions):
        return [
            (
                "x",
                p * (len(values) - 1),
                quantiles._ValueRange("x", min(values), max(values)),
            )
            for p in fractions
        ]

    df = table("x double", zip(values))
    sorted_values = sorted(values)
    expected = [
        (
            "x",
            *[
                sorted_values[math.floor(p * (len(values) - 1))]
                for p in QUARTILES.values()
            ],
        )
    ]
    assert to_rows(exact_quantiles(df, ["x"], QUARTILES, interpolate=False)) == expected
    monkeypatch.setattr(quantiles, "_estimate", estimate_full_range)
    assert to_rows(exact_quantiles(df, ["x"], QUARTILES, interpolate=False)) == expected


def test_describe_matches_pandas(table):
    rows = [
        ("a", 1, 4.5, None),
        ("b", 2, math.nan, None),
        ("c", 5, None, None),
        ("d", 9, None, math.nan),
    ]
    pandas_summary = (
        pd.DataFrame(rows, columns=["name", "many", "one", "none"]).describe().T
    )
    expected = [
        (name, int(count), *[None if math.isnan(value) else value for value in stats])
        for name, count, *stats in pandas_summary.itertuples()
    ]
    assert_rows(
        profiling.describe_numeric(
            table("name string, many int, one double, none double", rows)
        ),
        expected,
    )


def test_type_inference_uses_all_column_values(table):
    cases = {
        "small": (["1", "-2147483648", None], "int"),
        "large": (["1", "2147483648", None], "bigint"),
        "vast": (["1", "9" * 20, None], "double"),
        "fraction": (["1", "2.5", "NaN"], "double"),
        "codes": (["1d", "2f", "3d"], "string"),
        "junk": (["1", "2", "n/a"], "string"),
        "dates": (["1/5/2022", "2022-01-05", None], "string"),
        "nothing": ([None, None, None], "string"),
    }
    df = table(
        ", ".join(f"{name} string" for name in cases),
        zip(*(v for v, _ in cases.values()), strict=True),
    )
    expected = [
        (position, name, data_type, 3 - values.count(None))
        for position, (name, (values, data_type)) in enumerate(cases.items(), start=1)
    ]
    assert_rows(profiling.infer_types(df), expected)


def test_duplicate_detection_treats_null_and_nan_as_equal(table):
    df = table(
        "id int, score double",
        [(1, None), (1, math.nan), (1, 2.0), (2, 3.0), (3, 1.0), (3, 1.0)],
    )
    assert to_rows(profiling.duplicate_count(df)) == [(6, 4, 2)]
    assert_rows(
        profiling.completeness(df), [(1, "id", 0, 6, 6, 2), (2, "score", 2, 4, 6, 2)]
    )
    assert_rows(
        profiling.find_duplicate_keys(df, ["id"]),
        [(1, 3, 2, 1, True), (3, 2, 1, 1, False)],
    )
    assert_rows(
        profiling.table_info(df), [(1, "id", "int", 6), (2, "score", "double", 4)]
    )


def test_profiling_handles_empty_table(table):
    empty_df = table("id int", [])
    assert to_rows(profiling.duplicate_count(empty_df)) == [(0, 0, 0)]
    assert to_rows(profiling.completeness(empty_df)) == [(1, "id", 0, 0, 0, 0)]
    assert to_rows(profiling.null_counts(empty_df)) == [(1, "id", 0)]
    assert to_rows(profiling.summarize_integers(empty_df, "id")) == [(0, None, None, 0)]
    assert to_rows(profiling.describe_numeric(empty_df)) == [("id", 0, *[None] * 7)]


def test_integer_sum_does_not_overflow_at_32_bits(table):
    df = table("quantity int", [(2**31 - 1,), (2**31 - 1,), (None,), (-3,)])
    assert to_rows(profiling.summarize_integers(df, "quantity")) == [
        (3, 2**31 - 1, -3, 2**32 - 5)
    ]


def test_estimates_stay_within_tolerance_after_sketch_compression(spark):
    row_count = 1_000_000
    estimates = spark.range(row_count).agg(
        profiling.estimated_distinct("id"), *estimated_quantiles("id", QUARTILES)
    )
    ((distinct_count, *quartiles),) = to_rows(estimates)
    assert distinct_count == pytest.approx(row_count, rel=0.03)
    assert quartiles == pytest.approx(
        [row_count * fraction for fraction in QUARTILES.values()], abs=row_count * 2e-4
    )
