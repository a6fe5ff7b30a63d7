"""Bank ledger jobs: validate and post transaction requests, enforce overdraft limits and credit interest.

``txns`` may contain late-arriving or duplicate requests; duplicates match in every column and are counted once.
Each account's requests are processed in ``txn_ts``, ``txn_id`` order. All amounts are decimals, exact to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.money import BALANCE_TYPE, calculate_interest
from millrace.operators.fold import FOLD_SLICE_ROWS
from millrace.operators.ordered import number_rows, running_total
from millrace.operators.overdraft import apply_floor
from millrace.operators.relational import flag_known
from millrace.operators.validation import tag_failures
from millrace.sinks.files import write_parquet, write_with_quarantine

# Defaults for accounts with missing terms, and the maximum valid interest rate per period.
DEFAULT_INTEREST_RATE = Decimal("0.02")
DEFAULT_OVERDRAFT_LIMIT = Decimal("500")
MAX_INTEREST_RATE = 5

REQUEST_ORDER = ["txn_ts", "txn_id"]
MONTHS = range(1, 13)


def _is_savings() -> Column:
    return F.lower("account_type") == "savings"


def get_account_terms(accounts: DataFrame) -> DataFrame:
    """Return each account's ``opening_balance``, ``overdraft_limit`` and, if it earns interest, ``savings_rate``."""
    rate = F.coalesce("interest_rate", F.lit(DEFAULT_INTEREST_RATE))
    return accounts.select(
        "account_id",
        F.coalesce("opening_balance", F.lit(Decimal(0))).alias("opening_balance"),
        F.coalesce("overdraft_limit", F.lit(DEFAULT_OVERDRAFT_LIMIT)).alias(
            "overdraft_limit"
        ),
        F.when(_is_savings() & rate.between(0, MAX_INTEREST_RATE), rate).alias(
            "savings_rate"
        ),
    )


def assign_account_numbers(accounts: DataFrame) -> DataFrame:
    """Assign account numbers from one sequence in opening order, prefixed ``S`` for savings and ``C`` otherwise."""
    prefixed_df = accounts.select(
        "account_id",
        "opened_at",
        F.when(_is_savings(), "S").otherwise("C").alias("prefix"),
    )
    numbered_df = number_rows(
        prefixed_df, "sequence_no", order_by=["opened_at", "account_id"]
    )
    return numbered_df.select(
        "account_id",
        "sequence_no",
        F.concat("prefix", "sequence_no").alias("account_number"),
    )


def get_cash_requests(txns: DataFrame) -> DataFrame:
    """Return deduplicated deposits and withdrawals, with a ``signed_amount`` that is negated for withdrawals."""
    signed_amount = F.when(F.col("txn_type") == "deposit", F.col("amount")).otherwise(
        -F.col("amount")
    )
    requests = txns.filter(F.col("txn_type").isin("deposit", "withdraw"))
    return requests.select(
        "txn_id", "account_id", "txn_ts", "amount", signed_amount.alias("signed_amount")
    ).distinct()


def compute_running_balances(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the running balance after each deposit or withdrawal with a known account and a non-null amount.

    Overdraft limits are not enforced.
    """
    requests = get_cash_requests(txns.dropna(subset=["account_id", "amount"])).drop(
        "amount"
    )
    flows = running_total(
        requests, "signed_amount", "flow", REQUEST_ORDER, keys=["account_id"]
    )
    balance = (
        (F.col("opening_balance") + F.col("flow")).cast(BALANCE_TYPE).alias("balance")
    )
    matched_df = flows.join(get_account_terms(accounts), "account_id")
    return matched_df.select("txn_id", "account_id", "txn_ts", "signed_amount", balance)


def build_transfer_legs(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Expand each transfer between two known accounts into a debit leg and a credit leg. Drop other transfers."""
    # Deduplicating after the joins would reuse their partitioning and stop Spark from splitting skewed partitions.
    transfers = txns.filter(
        (F.col("txn_type") == "transfer") & F.col("amount").isNotNull()
    ).distinct()
    for join_key in ("account_id", "to_account_id"):
        transfers = transfers.join(
            accounts.select(F.col("account_id").alias(join_key)), join_key, "left_semi"
        )

    def build_leg(
        leg_type: str, account_col: str, counterparty_col: str, amount: Column
    ) -> Column:
        return F.struct(
            F.lit(leg_type).alias("leg"),
            F.col(account_col).alias("account_id"),
            F.col(counterparty_col).alias("counterparty_id"),
            "txn_ts",
            amount.alias("signed_amount"),
        )

    debit = build_leg("debit", "account_id", "to_account_id", -F.col("amount"))
    credit = build_leg("credit", "to_account_id", "account_id", F.col("amount"))
    return transfers.select("txn_id", F.inline(F.array(debit, credit)))


def evaluate_requests(
    requests: DataFrame, order_by: Sequence[str], min_slice_rows: int = FOLD_SLICE_ROWS
) -> DataFrame:
    """Add each cash request's ``outcome`` and resulting ``balance``, dropping the amounts and account terms."""
    is_valid = F.coalesce(F.col("amount") > 0, F.lit(False))
    change = F.when(is_valid, F.col("signed_amount")).otherwise(0)
    movements = requests.withColumns(
        {"is_valid": is_valid, "change": change, "floor": -F.col("overdraft_limit")}
    )
    # Drop unused columns, since every remaining column is serialized to Python and back.
    movements = movements.drop("amount", "signed_amount", "overdraft_limit")
    evaluated_df = apply_floor(
        movements,
        "account_id",
        order_by,
        "change",
        "opening_balance",
        "floor",
        min_slice_rows,
    )
    outcome = (
        F.when(F.col("applied"), "accepted")
        .when(F.col("is_valid"), "over_limit")
        .otherwise("invalid_amount")
    )
    return evaluated_df.withColumn("outcome", outcome).drop("applied", "is_valid")


def enforce_overdraft(
    accounts: DataFrame, txns: DataFrame, min_slice_rows: int = FOLD_SLICE_ROWS
) -> DataFrame:
    """Apply deposits and withdrawals in order, rejecting invalid amounts and withdrawals over the overdraft limit."""
    requests = get_cash_requests(txns).join(
        get_account_terms(accounts).drop("savings_rate"), "account_id"
    )
    return evaluate_requests(requests, REQUEST_ORDER, min_slice_rows).select(
        "txn_id", "account_id", "outcome", "balance"
    )


def validate_requests(
    accounts: DataFrame, txns: DataFrame, output_dir: str
) -> DataFrame:
    """Deduplicate requests, tag them with the rules they fail, and write valid and quarantined rows separately."""
    account_ids = accounts.select("account_id")
    txn_type = F.col("txn_type")
    requests = flag_known(
        flag_known(txns.distinct(), "account_id", account_ids, "_sender"),
        "to_account_id",
        account_ids,
        "_receiver",
    )
    rules = {
        "known_type": txn_type.isin("deposit", "withdraw", "transfer"),
        "positive_amount": F.col("amount") > 0,
        "known_account": F.col("_sender"),
        "known_receiver": F.col("_receiver") | ~txn_type.eqNullSafe("transfer"),
    }
    return write_with_quarantine(
        tag_failures(requests, rules).drop("_sender", "_receiver"), output_dir
    )


def credit_interest(balances: DataFrame) -> DataFrame:
    """Add one period's ``interest`` on ``balance`` at the ``savings_rate``, and the resulting ``closing_balance``."""
    interest = calculate_interest(
        "balance", F.coalesce("savings_rate", F.lit(Decimal(0)))
    )
    return balances.withColumns(
        {
            "interest": interest,
            "closing_balance": (F.col("balance") + interest).cast(BALANCE_TYPE),
        }
    )


def close_period(accounts: DataFrame, txns: DataFrame, output_dir: str) -> DataFrame:
    """Post all valid requests, credit savings interest and overwrite ``statements`` with one row per account.

    Invalid requests are quarantined under ``requests``. Overdraft limits are not enforced.
    """
    valid_df = validate_requests(accounts, txns, f"{output_dir}/requests").filter(
        "is_valid"
    )
    source_leg = F.struct("account_id", F.col("txn_type").alias("kind"))
    receiver_leg = F.struct(
        F.col("to_account_id").alias("account_id"), F.lit("receive").alias("kind")
    )
    legs = F.when(
        F.col("txn_type") == "transfer", F.array(source_leg, receiver_leg)
    ).otherwise(F.array(source_leg))
    total_cols = {
        "deposit": "deposits",
        "withdraw": "withdrawals",
        "receive": "transfers_in",
        "transfer": "transfers_out",
    }
    flows = valid_df.select(F.inline(legs), "amount").groupBy("account_id")
    flows = flows.agg(
        *[
            F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(name)
            for k, name in total_cols.items()
        ]
    )

    statements = get_account_terms(accounts).join(flows, "account_id", "left")
    statements = statements.withColumns(
        {
            name: F.coalesce(name, F.lit(0)).cast(BALANCE_TYPE)
            for name in total_cols.values()
        }
    )
    net_flow = (
        F.col("deposits")
        + F.col("transfers_in")
        - F.col("withdrawals")
        - F.col("transfers_out")
    )
    statements = credit_interest(
        statements.withColumn(
            "balance", (F.col("opening_balance") + net_flow).cast(BALANCE_TYPE)
        )
    )
    output_cols = [
        "account_id",
        *total_cols.values(),
        "balance",
        "interest",
        "closing_balance",
    ]
    return write_parquet(statements.select(*output_cols), f"{output_dir}/statements")


def compound_interest(accounts: DataFrame, txns: DataFrame, year: int) -> DataFrame:
    """Compute each savings account's twelve month-end balances for ``year``, compounding the rounded interest.

    Requests dated before the year are assigned to January, and those dated after it to December.
    """
    month = (
        F.when(F.year("txn_ts") < year, 1)
        .when(F.year("txn_ts") > year, 12)
        .otherwise(F.month("txn_ts"))
    )
    requests = get_cash_requests(txns.filter(F.col("amount") > 0)).withColumn(
        "month_no", month
    )
    monthly_totals = F.array(
        *[
            F.sum(F.when(F.col("month_no") == number, F.col("signed_amount")))
            for number in MONTHS
        ]
    )
    flows = requests.groupBy("account_id").agg(monthly_totals.alias("flows"))
    savings = (
        get_account_terms(accounts)
        .filter(F.col("savings_rate").isNotNull())
        .join(flows, "account_id", "left")
    )

    def close_month(acc: Column, month_no: Column) -> Column:
        net_flow = F.coalesce(F.get("flows", month_no - 1), F.lit(0)).cast(BALANCE_TYPE)
        principal = (
            F.coalesce(F.get(acc, month_no - 2)["closing_balance"], "opening_balance")
            + net_flow
        )
        interest = calculate_interest(principal, "savings_rate")
        return F.array_append(
            acc,
            F.struct(month_no, net_flow, interest, principal + interest).cast(
                month_end_schema
            ),
        )

    month_end_schema = f"struct<month_no: int, net_flow: {BALANCE_TYPE}, interest: {BALANCE_TYPE}, closing_balance: {BALANCE_TYPE}>"
    month_ends = F.aggregate(
        F.lit(list(MONTHS)), F.array().cast(f"array<{month_end_schema}>"), close_month
    )
    return savings.select("account_id", F.inline(month_ends))
