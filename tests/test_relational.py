"""Tests for joins, set operations, grouping, pivots, search and merges."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import batched

import pytest

from millrace.operators import grouping, merge, relational
from millrace.operators.search import find_first_matches
from tests.support import assert_rows, to_rows, settings


@pytest.fixture(scope="module")
def customers(table):
    return table("id int, name string", [(1, "a"), (2, "b"), (None, "nobody")])


@pytest.fixture(scope="module")
def orders(table):
    return table("number int, id int", [(10, 1), (10, 1), (11, None), (12, 9)])


def test_null_safe_join_is_opt_in(customers, orders):
    inner_rows = [(1, "a", 10), (1, "a", 10)]
    assert_rows(relational.inner_join(customers, orders, ["id"]), inner_rows)
    assert_rows(
        relational.inner_join(customers, orders, ["id"], nulls_match=True),
        [*inner_rows, (None, "nobody", 11)],
    )
    left_join_rows = [(10, 1, "a"), (10, 1, "a"), (11, None, None), (12, 9, None)]
    assert_rows(relational.skew_join(orders, customers, "id", "left"), left_join_rows)


def test_lookups_handle_duplicate_null_and_unmatched_keys(customers, orders):
    assert_rows(relational.semi_join(customers, orders.select("id")), [(1, "a")])
    assert_rows(
        relational.anti_join(customers, orders.select("id")),
        [(2, "b"), (None, "nobody")],
    )
    flagged_df = relational.flag_known(orders, "id", customers.select("id"), "known")
    assert_rows(
        flagged_df, [(10, 1, True), (10, 1, True), (11, None, False), (12, 9, False)]
    )


def test_union_aligns_columns_by_name(table):
    union_df = relational.union_by_name(
        table("a int, b string", [(1, "x")] * 2), table("c int, a int", [(3, 2)])
    )
    assert_rows(union_df, [(1, "x", None), (1, "x", None), (2, None, 3)])


@pytest.mark.parametrize(
    ("left", "right"),
    [(["a", "a", "A", "", None], ["a", "b", None]), ([None, ""], [""]), ([], ["a"])],
)
def test_set_operations(table, left, right):
    input_dfs = [table("name string", zip(names)) for names in (left, right)]
    assert_rows(relational.set_union(*input_dfs), zip(set(left) | set(right)))
    assert_rows(relational.set_intersection(*input_dfs), zip(set(left) & set(right)))
    assert_rows(relational.set_difference(*input_dfs), zip(set(left) - set(right)))


def test_grouping_drops_null_keys_and_sums_all_null_group_to_zero(table):
    df = table(
        "key string, value double",
        [("a", 1.0), ("a", math.nan), ("a", 2.0), ("b", None), (None, 5.0)],
    )
    assert_rows(grouping.count_by(df, ["key"], values="value"), [("a", 2), ("b", 0)])
    assert_rows(grouping.sum_by(df, ["key"], total="value"), [("a", 3.0), ("b", 0.0)])


def test_value_counts_break_ties_by_code_point(table):
    rng = random.Random(3)
    names = [
        rng.choice(["", "ｚ", "😀", "hot", "hot", None, f"name {rng.randrange(900)}"])
        for _ in range(6000)
    ]
    ranked = sorted(
        Counter(name for name in names if name is not None).items(),
        key=lambda item: (-item[1], item[0]),
    )
    expected = [
        (name, count, rank) for rank, (name, count) in enumerate(ranked, start=1)
    ]
    assert_rows(
        grouping.value_counts(table("name string", zip(names)), "name"), expected
    )


def test_collect_pages_matches_full_list_when_duplicates_span_pages(table):
    rng = random.Random(4)
    pairs = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([500, rng.randrange(1000)]))
        for _ in range(3000)
    ]
    groups = defaultdict(list)
    for key, value in sorted(pair for pair in pairs if pair[0] is not None):
        groups[key].append(value)
    df = table("key int, value int", pairs)
    pages = [
        (key, i, list(page))
        for key, values in groups.items()
        for i, page in enumerate(batched(values, 64), 1)
    ]
    assert_rows(grouping.collect_by(df, ["key"], "value", "values"), groups.items())
    assert_rows(
        grouping.collect_pages(df, ["key"], "value", "values", page_size=64), pages
    )


def test_pivot_with_explicit_columns(table):
    df = table(
        "month string, status string",
        [("01", "A"), ("01", "A"), ("01", "a"), ("02", "B"), ("03", None)],
    )
    pivot_df = grouping.pivot_counts(
        df, "month", "status", {"A": "a", "B": "b"}, other="rest"
    )
    assert_rows(pivot_df, [("01", 2, None, 1), ("02", None, 1, None)])


def test_dynamic_pivot_sanitizes_column_names_for_parquet(table, tmp_path):
    statuses = ["CLOSED", "closed", "CLOSED ", "", "month", "a.b`c"]
    pivot_df = grouping.pivot_counts_found(
        table("month int, status string", enumerate(statuses)), "month", "status"
    )
    assert pivot_df.columns == [
        "month",
        "_",
        "CLOSED",
        "CLOSED_",
        "a_b_c",
        "closed_2",
        "month_2",
    ]
    assert [field.metadata["value"] for field in pivot_df.schema.fields[1:]] == sorted(
        statuses
    )
    pivot_df.write.parquet(str(tmp_path / "matrix"))


def test_dynamic_pivot_raises_when_max_values_exceeded(spark, table):
    df = table("month int, status int", [(1, status) for status in range(4)])
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="more than 3"
    ):
        grouping.pivot_counts_found(df, "month", "status")


def test_search_terms_are_literal(table):
    books_df = table(
        "id int, title string",
        [(3, "100% River"), (1, None), (2, "ofXB River"), (4, "of.B")],
    )
    matches_df = find_first_matches(
        books_df, "title", ["River", "river", "of.B", "100%", "River"], order_by="id"
    )
    assert_rows(
        matches_df,
        [
            ("River", 2, "ofXB River"),
            ("river", None, None),
            ("of.B", 4, "of.B"),
            ("100%", 3, "100% River"),
        ],
    )


def test_latest_row_per_key(table):
    df = table(
        "id int, day int, line int, value string",
        [(1, 2, 1, None), (1, 1, 9, "old"), (2, 1, 1, "a"), (2, 1, 2, "b")],
    )
    assert_rows(
        merge.latest_per_key(df, ["id"], ["day", "line"]),
        [(1, 2, 1, None), (2, 1, 2, "b")],
    )


def test_upsert_writes_nulls_and_preserves_insert_only_columns(table):
    target_df = table(
        "id int, value string, loaded int",
        [(1, "old", 1), (2, "kept", 1), (None, "old", None)],
    )
    source_df = table(
        "loaded int, id int, value string",
        [(2, 1, None), (2, 3, "new"), (2, None, "new")],
    )
    expected = [
        (1, None, 1, "updated"),
        (2, "kept", 1, "kept"),
        (3, "new", 2, "inserted"),
        (None, "new", None, "updated"),
    ]
    assert_rows(
        merge.upsert(target_df, source_df, ["id"], insert_only=["loaded"]), expected
    )


def test_watermark_is_exclusive_and_monotonic(table):
    earlier = date(2021, 12, 30)
    later = date(2021, 12, 31)
    df = table("day date", [(earlier,), (later,), (None,)])
    assert to_rows(df.filter(merge.is_after_watermark("day", earlier))) == [(later,)]
    assert to_rows(df.filter(merge.is_after_watermark("day", None))) == [
        (earlier,),
        (later,),
    ]
    watermarks = [
        merge.advance_mark(*pair)
        for pair in [(None, None), (None, earlier), (later, earlier)]
    ]
    assert watermarks == [None, earlier, later]
