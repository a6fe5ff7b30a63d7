"""Test order-dependent operators against sequential reference implementations, on groups spanning many slices."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.operators.slices import IS_SPLIT, SLICE, slice_groups
from tests.samples import START_TIME
from tests.support import assert_rows, to_rows

SCHEMA = "key string, place bigint, amount bigint, note string"


def make_skewed_rows(seed, num_rows=4000):
    """Generate rows skewed toward one hot key and the null key, with runs of nulls longer than a slice."""
    rng = random.Random(seed)
    rows = []
    for index in range(num_rows):
        key = rng.choices(["hot", None, f"cold {rng.randrange(200)}"], [5, 2, 3])[0]
        amount = None if index < 50 or rng.random() < 0.3 else rng.randint(-9, 9)
        note = (
            rng.choice(["", "a", "b"])
            if rng.random() < 0.2 and not 1000 < index < 3000
            else None
        )
        rows.append((key, index * 7 - 5000, amount, note))
    return rows


def make_shuffled_df(table, rows):
    return table(SCHEMA, random.Random(0).sample(rows, len(rows)))


def test_slice_groups_splits_only_large_groups_and_preserves_order(table):
    rows = make_skewed_rows(1, 20_000)
    sliced = slice_groups(make_shuffled_df(table, rows), ["key"], ["place"])
    sorted_rows = sorted(to_rows(sliced.rows.select("place", "key", SLICE, IS_SPLIT)))
    slices_by_key = defaultdict(list)
    for _, key, slice_id, is_split in sorted_rows:
        assert is_split == (key in ("hot", None))
        slices_by_key[key].append(slice_id)
    assert all(slice_ids == sorted(slice_ids) for slice_ids in slices_by_key.values())
    assert all(
        len(set(slice_ids)) == 1
        for key, slice_ids in slices_by_key.items()
        if key not in ("hot", None)
    )
    assert max(Counter(slices_by_key["hot"]).values()) < len(slices_by_key["hot"]) * 0.8


def test_slice_groups_splits_timestamp_ties_by_next_sort_column(table):
    timestamp = START_TIME + timedelta(hours=1, microseconds=123_456)
    df = table(
        "at timestamp_ntz, id bigint", [(timestamp, row_id) for row_id in range(5000)]
    )
    slice_sizes = to_rows(
        slice_groups(df, [], ["at", "id"]).rows.groupBy(SLICE).count()
    )
    assert max(size for _, size in slice_sizes) < 2500


def test_running_total_and_max(table):
    rows = make_skewed_rows(2)
    seen, expected = defaultdict(list), []
    for key, position, amount, _ in rows:
        seen[key] += [] if amount is None else [amount]
        expected.append(
            (
                position,
                sum(seen[key]) if seen[key] else None,
                max(seen[key], default=None),
            )
        )
    totals_df = ordered.running_total(
        make_shuffled_df(table, rows), "amount", "total", ["place"], ["key"]
    )
    max_df = ordered.running_max(
        make_shuffled_df(table, rows), {"high": "amount"}, ["place"], ["key"]
    )
    assert totals_df.columns == ["key", "place", "amount", "note", "total"]
    assert_rows(
        totals_df.join(max_df, "place").select("place", "total", "high"), expected
    )


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers_are_consecutive(table, count):
    rows = make_skewed_rows(3, count)
    numbered_df = ordered.number_rows(
        make_shuffled_df(table, rows),
        "number",
        [*ordered.nulls_last("key"), "place"],
        start=10,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    assert_rows(
        numbered_df.select("number", "place"),
        enumerate((row[1] for row in sorted_rows), start=10),
    )


def expected_forward_fill(rows, key_fn):
    last_non_null, filled = {}, {}
    for row in rows:
        for col_idx in (2, 3):
            if row[col_idx] is not None:
                last_non_null[key_fn(row), col_idx] = row[col_idx]
            filled[row[1], col_idx] = last_non_null.get((key_fn(row), col_idx))
    return filled


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("direction", ["forward", "backward", "both"])
def test_fill_gaps_uses_nearest_non_null_in_fill_direction(table, keys, direction):
    rows = make_skewed_rows(4)
    key_fn = (lambda row: row[0] or row[1]) if keys else (lambda row: 0)
    orderings = {
        "forward": [rows],
        "backward": [rows[::-1]],
        "both": [rows, rows[::-1]],
    }[direction]
    fill_maps = [expected_forward_fill(ordering, key_fn) for ordering in orderings]

    def get_fill_value(position, col_idx):
        return next(
            (
                values[position, col_idx]
                for values in fill_maps
                if values[position, col_idx] is not None
            ),
            None,
        )

    filled_df = ordered.fill_gaps(
        make_shuffled_df(table, rows), ["amount", "note"], ["place"], keys, direction
    )
    assert_rows(
        filled_df,
        [
            (key, position, get_fill_value(position, 2), get_fill_value(position, 3))
            for key, position, _, _ in rows
        ],
    )


def test_fill_gaps_handles_nan_and_special_characters_in_column_names(table):
    df = table(
        "`line no` int, `score.avg` double",
        [(1, math.nan), (2, 85.0), (3, math.nan), (4, None), (5, 88.0)],
    )
    filled_df = ordered.fill_gaps(df, ["score.avg"], ["line no"])
    assert_rows(filled_df, [(1, None), (2, 85.0), (3, 85.0), (4, 85.0), (5, 88.0)])


def test_sort_rows_puts_nulls_last_in_both_directions(table):
    df = table(
        "a int, b string", [(None, "x"), (1, None), (2, "é"), (1, "Z"), (2, "z")]
    )
    expected = [(2, "z"), (2, "é"), (1, "Z"), (1, None), (None, "x")]
    assert to_rows(ordered.sort_rows(df, ["a", "b"], [False, True])) == expected


def test_first_rows_globally_and_per_group(table):
    df = table("team string, score int", [("a", 3), ("b", 9), ("a", 7), ("a", 5)])
    assert to_rows(ordered.first_rows(df, 2, ["score"])) == [(1, "a", 3), (2, "a", 5)]
    top_per_team_df = ordered.first_rows_per_group(df, 2, ["team"], [F.desc("score")])
    assert_rows(top_per_team_df, [("a", 7, 1), ("a", 5, 2), ("b", 9, 1)])
