"""Tests for column operators, missing values, imputation, scaling and validation."""

import math
from datetime import date

import pytest

from millrace.operators import columns, imputation, missing
from millrace.operators.columns import Field
from tests.support import assert_rows, to_rows


@pytest.fixture(scope="module")
def people(table):
    rows = [
        ("a", 25, 85.0),
        ("", None, 90.0),
        (None, 30, math.nan),
        ("d", 22, 88.0),
        (None, None, None),
    ]
    return table("name string, ` Age` int, `score.avg` double", rows)


def test_normalizes_column_names_and_rejects_collisions(table):
    assert columns.normalize_names(
        table("` Host Country` int, `Runners-Up` int", [])
    ).columns == [
        "host_country",
        "runners_up",
    ]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_names(table("`A B` int, `a-b` int", []))


def test_fields_are_mapped_by_header_cast_and_truncated(table):
    raw_df = table(
        "Note string, `Row ID` string, Unused string, Day string",
        [("😀bcd", "7", "x", "2/30/2022")],
    )
    fields = [
        Field("Row ID", "row_id", "int"),
        Field("Day", "day", "date"),
        Field("Note", "note", "string"),
    ]
    mapped_df = columns.map_and_cast(raw_df, fields, text_width=2)
    assert mapped_df.dtypes == [("row_id", "int"), ("day", "date"), ("note", "string")]
    assert to_rows(mapped_df) == [(7, None, "😀b")]


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, 2),
        ({"how": "all"}, 4),
        ({"subset": ["score.avg"]}, 3),
        ({"min_values": 2}, 3),
        ({"min_values": 0}, 5),
    ],
)
def test_drop_incomplete_rows(people, options, kept):
    assert missing.drop_incomplete_rows(people, **options).count() == kept


def test_fill_constant_fills_numbers_and_strings_but_not_dates(table):
    df = table(
        "name string, age int, score double, born date",
        [(None, None, math.nan, None), ("", 1, 2.5, date.min)],
    )
    assert to_rows(missing.fill_constant(df, 0)) == [
        ("0", 0, 0.0, None),
        ("", 1, 2.5, date.min),
    ]


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [("mean", 28 / 6), ("median", 3.5), ("lower_median", 2.0), ("mode", 2.0)],
)
def test_learn_fill_values(table, strategy, expected):
    df = table(
        "value double, empty int",
        [(value, None) for value in [9.0, 1.0, None, 2.0, 5.0, math.nan, 9.0, 2.0]],
    )
    fill_values = imputation.learn_fill_values(df, ["value", "empty"], strategy)
    assert fill_values == {"value": pytest.approx(expected), "empty": None}


def test_unknown_imputation_strategy_raises(people):
    with pytest.raises(ValueError, match="average"):
        imputation.learn_fill_values(people, [" Age"], "average")


def test_imputed_mean_of_integer_column_is_not_truncated(people):
    imputed_df = imputation.impute(people, {" Age": "filled"}, "mean").select(
        "` Age`", "filled"
    )
    assert_rows(
        imputed_df,
        [(25.0, False), (77 / 3, True), (30.0, False), (22.0, False), (77 / 3, True)],
    )


def test_minmax_scale(table):
    df = table(
        "age int, flat double, empty double",
        [(25, 4.0, None), (None, math.nan, None), (30, 4.0, None)],
    )
    scaled_df = imputation.minmax_scale(
        df.union(table("a int, b double, c double", [(22, None, None)])), df.columns
    )
    assert_rows(
        scaled_df,
        [(0.375, 0.0, None), (None, None, None), (1.0, 0.0, None), (0.0, None, None)],
    )


def test_saved_preprocessor_uses_only_training_statistics(spark, table, tmp_path):
    train_df = table(
        "x double, y double",
        [(10.0, None), (20.0, None), (30.0, math.nan), (50.0, None)],
    )
    imputation.Preprocessor.fit(train_df, ["x", "y"]).save(
        spark, str(tmp_path / "learned")
    )
    test_df = table("x double, y double", [(None, 1.0), (90.0, 2.0), (0.0, None)])
    prepared_df = imputation.Preprocessor.load(spark, str(tmp_path / "learned")).apply(
        test_df
    )
    assert to_rows(prepared_df.select("x_prepared", "y_prepared")) == [
        (0.25, None),
        (2.0, None),
        (-0.25, None),
    ]
