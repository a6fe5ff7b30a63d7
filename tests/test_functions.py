"""Edge-case tests for column expressions."""

import json
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import money, numbers, parsing, text
from millrace.queries import expressions
from tests import models
from tests.support import assert_rows, to_rows


@pytest.fixture(scope="module")
def apply(table):
    """Provide a function that evaluates a column expression on a list of values, preserving order."""

    def evaluate(expr_fn, values, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in values])
        return [
            result for (result,) in to_rows(df.coalesce(1).select(expr_fn("value")))
        ]

    return evaluate


def test_integer_parsing_is_strict(apply):
    valid = {
        "7": 7,
        "-7": -7,
        "007": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "7.0",
        "1e3",
        "1,000",
        "٣",
        "-",
        "9223372036854775808",
        "#REF!",
    ]
    assert apply(parsing.whole_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)
    assert apply(
        lambda value: parsing.whole_number(value, "int"), ["2147483647", "2147483648"]
    ) == [2**31 - 1, None]


def test_decimal_parsing_is_strict(apply):
    invalid = [
        ".5",
        "5.",
        "1e3",
        "NaN",
        "Infinity",
        "1,204.50",
        "$9.99",
        "(9.99)",
        "1d",
        " 1",
        "1.2.3",
    ]
    assert apply(parsing.plain_decimal, ["-12.3456", "8", *invalid]) == [
        -12.3456,
        8.0,
    ] + [None] * len(invalid)


def test_slash_date_returns_null_for_invalid_dates(apply):
    valid = {
        "1/5/2022": date(2022, 1, 5),
        "01/05/2022": date(2022, 1, 5),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid = [
        "2/29/2023",
        "2/30/2022",
        "13/1/2022",
        "0/1/2022",
        "1/5/22",
        "1/1/0000",
        "2022-01-05",
        "1/5/2022 ",
    ]
    assert apply(parsing.slash_date, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parses_iso_dates_and_timestamps(apply):
    values = [
        "2024-03-10",
        "2024-03-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-3-10",
        "2023-02-29",
        "2024-03-10T01:00:00",
    ]
    day = date(2024, 3, 10)
    assert apply(parsing.iso_date, values) == [day] + [None] * 5
    assert (
        apply(lambda value: parsing.iso_date(value, allow_time=True), values)
        == [day, day] + [None] * 4
    )
    assert (
        apply(parsing.iso_timestamp, values)
        == [datetime(2024, 3, 10), datetime(2024, 3, 10, 2, 30)] + [None] * 4
    )


def test_parse_as_type_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parsing.parse_as_type("value", "boolean")


def test_standardize_trims_unicode_whitespace(apply):
    values = ["\t  ÉMILE  Zol\u3000", text.WHITE_SPACE, "\u200bA", None]
    assert apply(text.standardize, values) == ["émile  zol", "", "\u200ba", None]


def test_whitespace_constant_matches_regex(apply):
    all_chars = "".join(chr(code_point) for code_point in range(1, 0xD800))
    assert apply(
        lambda value: F.regexp_replace(value, text.NOT_SPACE, ""), [all_chars]
    ) == [text.WHITE_SPACE]


@given(
    st.lists(
        st.text("aB ,ßΣσİǆﬁ😀\u0301\t  \x1f'", max_size=12), min_size=60, max_size=60
    )
)
@example(["Hello World Python", "Old ferry,", "", " \t ", None, "Maß ΣΟΔΟ"])
def test_reverse_words_matches_reference(apply, texts):
    expected, expected_initcap = zip(*map(models.reversed_words, texts), strict=True)
    assert apply(text.reverse_words, texts) == list(expected)
    assert apply(lambda value: F.initcap(text.reverse_words(value)), texts) == list(
        expected_initcap
    )


def test_format_label_treats_values_as_literals(apply):
    assert apply(lambda value: text.format_label("<%s>", value), ["100%s", None]) == [
        "<100%s>",
        "<None>",
    ]


def test_integer_arithmetic_at_boundary_values(apply):
    values = [-(2**31), -13, -12, -1, 0, 11, 12, 2**31 - 1]
    assert apply(numbers.square, values, "int") == [value * value for value in values]
    assert apply(lambda value: numbers.floor_divide(value, 12), values, "int") == [
        value // 12 for value in values
    ]
    assert apply(numbers.is_odd, values, "int") == [value % 2 == 1 for value in values]
    assert apply(numbers.is_even, values, "int") == [value % 2 == 0 for value in values]


def test_exceeds_returns_false_for_nan(apply):
    assert apply(
        lambda value: numbers.exceeds(value, 10), [10.0, 10.5, math.nan], "double"
    ) == [False, True, False]


def test_percentage_rounds_half_away_from_zero(table):
    rng = random.Random(5)
    pairs = [
        (Decimal(n) / 10_000, Decimal(whole))
        for n in range(-400, 400)
        for whole in ("2", "-0.4", "0.08")
    ]
    pairs += [
        (
            Decimal(rng.randint(-(10**9), 10**9)) / 100,
            Decimal(rng.randint(1, 10**7)) / 10_000,
        )
        for _ in range(2000)
    ]
    df = table(
        "part string, whole string",
        [(f"{part:f}", f"{whole:f}") for part, whole in pairs],
    )
    expected = [
        (float((100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for part, whole in pairs
    ]
    assert to_rows(df.coalesce(1).select(money.percentage("part", "whole"))) == expected


def round_half_up(value):
    return float(
        math.floor(abs(value) * 100 + Fraction(1, 2))
        * Fraction(1 if value > 0 else -1, 100)
    )


def random_amount(rng):
    int_digits, frac_digits = (
        "".join(rng.choices("00123456799", k=rng.randint(1, max_len)))
        for max_len in (26, 24)
    )
    return f"{rng.choice(['', '-'])}{int_digits}.{frac_digits}"


def test_percentage_handles_high_precision_amounts(table):
    pairs = [
        ("1.0049999999999", "100"),
        ("-1.00499999999999999999", "100"),
        ("1" + "0" * 30, "4" + "0" * 30),
    ]
    pairs += [("9007199254740993", "0.07"), ("-0.00001", "3")]
    df = table(
        "part string, whole string", [*pairs, ("1", "-0.00"), (None, "2"), ("1", None)]
    )
    expected = [
        (round_half_up(100 * Fraction(part) / Fraction(whole)),)
        for part, whole in pairs
    ] + [(None,)] * 3
    assert to_rows(df.select(money.percentage("part", "whole"))) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_and_rounded_once(table, partitions):
    rng = random.Random(6)
    large_amount = "1" + "0" * 18
    groups = [
        ["1", "0.005"],
        ["-1", "-0.005"],
        ["0.1"] * 30,
        ["0.0049999999999"],
        ["-3", "2.005"],
        ["-0.995"],
        ["-2"],
    ]
    groups += [
        ["9007199254740993", "-9007199254740992"],
        [large_amount, "12.34", f"-{large_amount}"],
        ["1" + "0" * 30, "1"],
    ]
    groups += [[random_amount(rng) for _ in range(3)] for _ in range(200)]
    amounts = [
        (group_id, amount) for group_id, group in enumerate(groups) for amount in group
    ]
    df = table("number int, amount string", [*amounts, (-1, None)]).repartition(
        partitions
    )
    totals_df = df.groupBy("number").agg(
        *[money.exact_sum("amount", scale).alias(f"{scale}") for scale in (2, None)]
    )
    exact_sums = enumerate(sum(map(Fraction, group)) for group in groups)
    assert sorted(to_rows(totals_df)) == [
        (-1, None, None),
        *(
            (group_id, round_half_up(total), float(total))
            for group_id, total in exact_sums
        ),
    ]


def test_row_arithmetic_rounds_to_nearest_double(table):
    rng = random.Random(7)
    cases = [
        ("0.1", "0.2", 3),
        ("0.1234567891", "-7", 3),
        ("0.0000000001", "0." + "0" * 40, 3),
    ]
    cases += [
        ("9007199254740993", "-9007199254740992", 0),
        ("1" + "0" * 30, "1" + "0" * 30, 2),
    ]
    cases += [
        (random_amount(rng), random_amount(rng), rng.randint(-(2**31), 2**31 - 1))
        for _ in range(300)
    ]
    df = table("a string, b string, n int", [*cases, (None, "1", 1)])
    expected = [
        (float(Fraction(a) + Fraction(b)), float(Fraction(a) * n)) for a, b, n in cases
    ] + [(None, None)]
    assert (
        to_rows(
            df.select(
                money.exact_add("a", "b").alias("sum"),
                money.times("a", "n").alias("product"),
            )
        )
        == expected
    )


@pytest.mark.parametrize("amount", ["0." + "1" * 25, "9" * 39])
def test_exact_sum_raises_on_too_many_digits(table, amount):
    with pytest.raises(Exception, match="too many digits"):
        table("amount string", [(amount,)]).agg(
            money.exact_sum("amount").alias("total")
        ).collect()


def assert_messages_match_model(spark, table, data_dir, bodies):
    table("message_id bigint, body string", enumerate(bodies)).write.parquet(
        f"{data_dir}/order_messages.parquet"
    )
    expected_fields = [
        (message_id, *models.expected_message_fields(body))
        for message_id, body in enumerate(bodies)
    ]
    expected_elements = [
        (message_id, *models.expected_message_elements(body))
        for message_id, body in enumerate(bodies)
    ]
    assert_rows(expressions.json_object_fields(spark, str(data_dir)), expected_fields)
    assert_rows(
        expressions.json_array_elements(spark, str(data_dir)), expected_elements
    )


def test_json_edge_cases(spark, table, tmp_path):
    # Synthetic message bodies, most of them intentionally malformed.
    bodies = [
        *[
            None,
            "",
            " ",
            "{}",
            " {}\n",
            "null",
            "7",
            '"{}"',
            "[]",
            "[{}]",
            "{} {}",
            "{},{}",
            "{} x",
            "{}]}",
            "{",
        ],
        *[
            '{}, {"end": null}',
            '{}, {"end": null}]}',
            '{}], "other": [{}',
            "{'order_id': 1}",
            '{"a": 1,}',
            '{"a": "',
        ],
        *[
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "\t"}',
            r'{"a": "\x", "b": 1}',
            '{"a": [1,], "b": 1}',
            '{"a": tru}',
        ],
        *[
            f'{{"order_id": {value}}}'
            for value in ("7", "-0", '"7"', "7.0", "7e0", "true", "null", "[7]", 2**63)
        ],
        *[
            f'{{"order_date": {value}}}'
            for value in (r'"é\n\"\\"', '""', "20230502", '{"a": "b"}', r'"\""')
        ],
        '{"order_id": 1, "Order_ID": 2, "order_id": 3, "": null, "corrupt": "x", "end": 1}',
        r'{"order_id": 5, "order_date": "first", "order_date": null, "😀": 1, "ｚ": 2}',
        '{"cities": ["a", 5], "lines": {}}',
        r'{"cities": "[\"a\", \"b\"]", "lines": []}',
        r'{"cities": [null, "b"], "lines": [null, 3, "{\"position\": 0}", [{"position": 0, "product_name": "x"}]]}',
        """{"lines": [{"position": "1", "product_name": "text"}, {"position": 2, "product_name": "z"},
            {"position": 1.0, "product_name": "fraction"}, {"position": 2, "product_name": "a"},
            {"position": 9, "position": -1, "product_name": 4}]}""",
        json.dumps({"order_date": 'long "quoted" \\ text ' * 20_000}),
    ]
    assert_messages_match_model(spark, table, tmp_path, bodies)


JSON_KEYS = st.sampled_from(
    [
        "order_id",
        "order_date",
        "cities",
        "lines",
        "position",
        "product_name",
        '"',
        "end",
    ]
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-3, 3)
    | st.just(1.5)
    | st.text('a"\\[{7é', max_size=3),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(JSON_KEYS, children, max_size=4),
    max_leaves=8,
)


@given(
    st.lists(st.dictionaries(JSON_KEYS, JSON_VALUES), min_size=15, max_size=15),
    st.randoms(use_true_random=True),
)
def test_json_parsing_matches_python_parser(
    spark, table, tmp_path_factory, messages, rng
):
    valid_bodies = [
        json.dumps(
            message, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        for message in messages
    ]
    mutated_bodies = []
    for body in valid_bodies * 20:
        offset = rng.randrange(len(body))
        mutated_bodies.append(
            body[:offset]
            + rng.choice(["", '"', "\\", ",", "}", "]", "1"])
            + body[offset + rng.randrange(3) :]
        )
    assert_messages_match_model(
        spark, table, tmp_path_factory.mktemp("messages"), valid_bodies + mutated_bodies
    )
