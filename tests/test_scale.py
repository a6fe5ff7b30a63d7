"""Tests for behavior at cluster scale: predicate pushdown, column pruning, data skew and task retries."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.operators import ordered, relational
from millrace.plans import bank, lending, shop
from millrace.queries import logs as log_queries
from millrace.queries import relational as relational_queries
from millrace.queries import sales as sales_queries
from millrace.sinks.keyed_table import KeyedTable, MergeCounts
from tests import models
from tests.samples import (
    ACCOUNT_SCHEMA,
    BOOK_SCHEMA,
    LOAN_EVENT_SCHEMA,
    TXN_SCHEMA,
    make_random_ledger,
    make_random_library,
)
from tests.support import (
    assert_rows,
    get_data_dir,
    get_executed_plan,
    to_rows,
    settings,
)

# Simulate terabyte-scale planning on a few thousand rows: no automatic broadcast joins or partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def accounts(spark):
    return spark.range(500).selectExpr(
        "id AS account_id",
        "'current' AS account_type",
        "1000.00 AS opening_balance",
        "0.0100 AS interest_rate",
        "500.00 AS overdraft_limit",
    )


def requests(spark, txn_type):
    """Generate skewed transactions: account 0 sends a third of them and account 1 receives another third."""
    return spark.range(24_000, numPartitions=8).selectExpr(
        "id AS txn_id",
        "if(id % 3 = 0, 0, id % 500) AS account_id",
        f"'{txn_type}' AS txn_type",
        "1.25 AS amount",
        "if(id % 3 = 1, 1, id % 499) AS to_account_id",
        "timestamp_ntz '2024-01-01' AS txn_ts",
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[0] for row in to_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_counts.values()) / partition_counts.total()


def shared_emails(spark, _):
    email_expr = "if(id % 3 = 0, 0, id) || '@example.org' AS customer_email"
    return shop.validate_emails(
        spark.range(24_000, numPartitions=8).selectExpr("id AS customer_id", email_expr)
    )


def one_overdrawn(spark, accounts):
    overrides = {"txn_id": F.lit(-1), "amount": F.expr("9999.00")}
    over_limit_df = (
        requests(spark, "withdraw").filter("txn_id = 7").withColumns(overrides)
    )
    return bank.enforce_overdraft(
        accounts, requests(spark, "deposit").union(over_limit_df), 500
    )


HOT_KEY_JOBS = {
    "join": lambda spark, accounts: relational.inner_join(
        accounts, requests(spark, "deposit"), ["account_id"]
    ),
    "transfers": lambda spark, accounts: bank.build_transfer_legs(
        accounts, requests(spark, "transfer")
    ),
    "balances": lambda spark, accounts: bank.compute_running_balances(
        accounts, requests(spark, "deposit")
    ),
    "overdraft": lambda spark, accounts: bank.enforce_overdraft(
        accounts, requests(spark, "deposit"), 500
    ),
    "overdraft of another account": one_overdrawn,
    "numbering": lambda spark, _: ordered.number_rows(
        requests(spark, "deposit"), "number", ["txn_ts", "txn_id"]
    ),
    "emails": shared_emails,
}


@pytest.mark.parametrize("job", HOT_KEY_JOBS)
def test_hot_key_is_distributed_across_partitions(spark, accounts, job):
    with settings(spark, LARGE_SCALE_CONF):
        assert max_partition_share(HOT_KEY_JOBS[job](spark, accounts)) < 0.25


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    data_dir = get_data_dir("sf0.001")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(total_sales,10.0)" in get_executed_plan(
            relational_queries.filter_compare(spark, data_dir)
        )
        assert "StringContains(log_line,ERROR)" in get_executed_plan(
            log_queries.log_top_errors(spark, data_dir)
        )
        revenue_plan = get_executed_plan(
            sales_queries.revenue_by_region_month(spark, data_dir)
        )
    required_columns = ["row_id", "order_id", "order_date", "sales", "profit", "region"]
    assert (
        f"ReadSchema: struct<{','.join(f'{name}:string' for name in required_columns)}>"
        in revenue_plan
    )


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_event_replay_is_correct_after_task_retries(table):
    accounts, txns = make_random_ledger(seed=11, count=600)
    outcomes_df = bank.enforce_overdraft(
        table(ACCOUNT_SCHEMA, accounts),
        fail_first_attempt(table(TXN_SCHEMA, txns)),
        min_slice_rows=80,
    )
    assert_rows(outcomes_df, models.expected_overdraft_outcomes(accounts, txns))

    books, events = make_random_library(seed=12, count=600)
    loans_df = lending.get_loan_requests(
        table(BOOK_SCHEMA, books), fail_first_attempt(table(LOAN_EVENT_SCHEMA, events))
    )
    columns = ["event_id", "book_id", "member_id", "outcome", "holder_id"]
    assert_rows(
        lending.evaluate_requests(loans_df, min_slice_rows=80).select(*columns),
        models.expected_loan_outcomes(books, events),
    )


def test_upsert_writes_and_counts_rows_exactly_once_on_task_retry(
    spark, table, tmp_path
):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    assert target.upsert(
        fail_first_attempt(table("id int", zip(range(100))))
    ) == MergeCounts(inserted=100)
    assert target.upsert(
        fail_first_attempt(table("id int", zip(range(90, 120))))
    ) == MergeCounts(inserted=20, updated=10)
    assert_rows(target.read(), zip(range(120)))
