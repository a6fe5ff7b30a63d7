"""Tests for web shop exports and reports. All customers and addresses are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from millrace.plans import shop
from tests.samples import write_csv_file
from tests.support import assert_rows, settings


@pytest.fixture
def registry(tmp_path):
    columns_by_dataset = {
        "customers": ["customer_id", "customer_fname", "customer_state"],
        "orders": ["order_id", "order_date", "customer_id", "order_status"],
    }
    schemas = {
        dataset: [
            {"column_name": name, "column_position": columns.index(name)}
            for name in sorted(columns)
        ]
        for dataset, columns in columns_by_dataset.items()
    }
    (tmp_path / "registry.json").write_text(json.dumps(schemas))
    return str(tmp_path / "registry.json")


def test_csv_and_json_exports_are_globally_sorted(spark, registry, tmp_path):
    rng = random.Random(6)
    choices = [
        range(40),
        ["2023-01-05", "2024-12-01 08:00:00", None],
        [1, 20, 3, None],
        ["A", " a\n", None],
    ]
    orders = [tuple(map(rng.choice, choices)) for _ in range(600)] + [
        (7, "2023-01-05", 3, "A")
    ] * 400
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shop.export_sorted_orders(
            spark,
            write_csv_file(tmp_path / "o.csv", orders, None),
            registry,
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("orders_csv/*.csv"))) > 1

    orders.sort(key=lambda order: (order[0], order[3] is None, order[3] or ""))
    orders.sort(key=lambda order: (order[2] or 0, order[1] or ""), reverse=True)
    expected = [
        (fmt, position, *order)
        for fmt in ("csv", "json")
        for position, order in enumerate(orders, start=1)
    ]
    assert_rows(shop.read_sorted_exports(spark, str(tmp_path)), expected)


def test_customer_summary(spark, registry, tmp_path):
    customers_path = write_csv_file(
        tmp_path / "c.csv", [[1, "Ana", ""], [2, "", "VT"], [3, "Idle", "VT"]], None
    )
    orders = [
        [10, "2023-01-05", 1, "CLOSED"],
        [10, "2024-01-31 23:59:59", 1, "ON_HOLD"],
        [11, "2024-01-02", 1, "closed"],
        [12, "2023-02-30", 2, ""],
        [13, "2023-01-05", 9, "CLOSED"],
        [14, "2023-01-05", "", "CLOSED"],
    ]
    orders_path = write_csv_file(tmp_path / "o.csv", orders, None)
    summary_df = shop.export_customer_summary(
        spark, customers_path, orders_path, registry, str(tmp_path / "summary")
    )
    expected = [
        (1, "Ana", None, 2, 1, date(2023, 1, 5), date(2024, 1, 31), 2),
        (2, None, "VT", 1, 0, None, None, 0),
    ]
    assert_rows(summary_df, expected)


def test_emails_are_normalized_before_comparison(table):
    emails = [
        " É@example.org ",
        "é@example.org",
        "b@example.org",
        "none",
        "none",
        " ",
        None,
    ]
    assert_rows(
        shop.validate_emails(
            table("customer_id bigint, customer_email string", enumerate(emails))
        ),
        [
            (0, "é@example.org", True, 0, 2),
            (1, "é@example.org", True, 0, 2),
            (2, "b@example.org", True, 2, 1),
            *[
                (i, email, False, None, None)
                for i, email in enumerate(["none", "none", "", None], start=3)
            ],
        ],
    )


def test_totals_are_exact_beyond_64_bits_and_null_on_decimal_overflow(table):
    max_id = 2**63 - 1
    customers_df = table(
        "customer_id bigint, customer_fname string",
        [(max_id, "Fits"), (max_id - 1, "Vast"), (1, "Vast"), (2, None)],
    )
    orders_df = table(
        "order_id bigint, customer_id bigint",
        [(max_id, max_id), (max_id, max_id - 1), (max_id, max_id - 1), (5, 1), (5, 2)],
    )
    assert_rows(
        shop.sum_order_value_by_first_name(customers_df, orders_df),
        [("Fits", Decimal(max_id * max_id), 1), ("Vast", None, 3)],
    )
