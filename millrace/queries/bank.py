"""Queries over bank accounts and their transaction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import BALANCE_TYPE
from millrace.plans import bank
from millrace.session import create_scratch_dir
from millrace.sources.tables import read_table

INTEREST_YEAR = 2024

# Account terms with defaults applied, deduplicated requests, and deposits and withdrawals for known accounts.
LEDGER_CTE = """terms AS (
    SELECT account_id, coalesce(opening_balance, 0)::DECIMAL(38,2) AS opening,
           coalesce(overdraft_limit, 500) AS overdraft,
           CASE WHEN lower(account_type) = 'savings' AND coalesce(interest_rate, 0.02) BETWEEN 0 AND 5
                THEN coalesce(interest_rate, 0.02) END AS rate
    FROM bank_accounts
),
requests AS (SELECT DISTINCT * FROM bank_txns),
cash AS (
    SELECT *, CASE txn_type WHEN 'deposit' THEN amount ELSE -amount END AS signed_amount
    FROM requests JOIN terms USING (account_id) WHERE txn_type IN ('deposit', 'withdraw')
)"""

# Each request with its failed validation rules.
VALIDATED_REQUESTS_CTE = f"""{LEDGER_CTE},
checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN txn_type IN ('deposit', 'withdraw', 'transfer') THEN NULL ELSE 'known_type' END,
        CASE WHEN amount > 0 THEN NULL ELSE 'positive_amount' END,
        CASE WHEN account_id IN (SELECT account_id FROM terms) THEN NULL ELSE 'known_account' END,
        CASE WHEN to_account_id IN (SELECT account_id FROM terms) THEN NULL
             WHEN txn_type = 'transfer' THEN 'known_receiver' END) AS failed_rules
    FROM requests
)"""


def _read_ledger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bank_accounts"), read_table(
        spark, data_dir, "bank_txns"
    )


def bank_period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one statement per account, after posting all valid requests and crediting savings interest."""
    return bank.close_period(
        *_read_ledger_tables(spark, data_dir), create_scratch_dir(spark, "bank")
    )


BANK_PERIOD_CLOSE_SQL = f"""
WITH {VALIDATED_REQUESTS_CTE},
posted AS (SELECT * FROM checked WHERE failed_rules = ''),
own AS (
    SELECT account_id, sum(amount) FILTER (txn_type = 'deposit') AS paid_in,
           sum(amount) FILTER (txn_type = 'withdraw') AS paid_out, sum(amount) FILTER (txn_type = 'transfer') AS sent
    FROM posted GROUP BY ALL
),
incoming AS (
    SELECT to_account_id AS account_id, sum(amount) AS received FROM posted WHERE txn_type = 'transfer' GROUP BY ALL
)
SELECT account_id, coalesce(paid_in, 0) AS deposits, coalesce(paid_out, 0) AS withdrawals,
       coalesce(received, 0) AS transfers_in, coalesce(sent, 0) AS transfers_out,
       opening + deposits + transfers_in - withdrawals - transfers_out AS balance,
       round(balance * coalesce(rate, 0), 2) AS interest, balance + interest AS closing_balance
FROM terms LEFT JOIN own USING (account_id) LEFT JOIN incoming USING (account_id)
"""


def ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running balance after every deposit and withdrawal."""
    return bank.compute_running_balances(*_read_ledger_tables(spark, data_dir))


LEDGER_BALANCES_SQL = f"""
WITH {LEDGER_CTE}
SELECT txn_id, account_id, txn_ts, signed_amount,
       opening + sum(signed_amount) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS balance
FROM cash WHERE amount IS NOT NULL
"""


def ledger_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debit and credit legs of every transfer between known accounts."""
    return bank.build_transfer_legs(*_read_ledger_tables(spark, data_dir))


LEDGER_TRANSFERS_SQL = f"""
WITH {LEDGER_CTE},
transfers AS (
    SELECT * FROM requests
    WHERE txn_type = 'transfer' AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM terms) AND to_account_id IN (SELECT account_id FROM terms)
)
SELECT txn_id, 'debit' AS leg, account_id, to_account_id AS counterparty_id, txn_ts, -amount AS signed_amount
FROM transfers
UNION ALL SELECT txn_id, 'credit', to_account_id, account_id, txn_ts, amount FROM transfers
"""


def ledger_overdraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and resulting balance of every deposit and withdrawal, enforcing the overdraft limit."""
    return bank.enforce_overdraft(*_read_ledger_tables(spark, data_dir))


LEDGER_OVERDRAFT_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS n FROM cash),
replay AS (
    SELECT account_id, 0::BIGINT AS n, NULL::BIGINT AS txn_id, '' AS outcome, opening AS balance FROM terms
    UNION ALL
    SELECT s.account_id, s.n, s.txn_id,
           CASE WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
                WHEN txn_type = 'withdraw' AND amount > r.balance + overdraft THEN 'over_limit'
                ELSE 'accepted' END AS decision,
           r.balance + CASE WHEN decision = 'accepted' THEN signed_amount ELSE 0 END
    FROM replay r JOIN steps s ON s.account_id = r.account_id AND s.n = r.n + 1
)
SELECT txn_id, account_id, outcome, balance FROM replay WHERE n > 0
"""


def ledger_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one period's interest on each savings account's opening balance."""
    savings = bank.get_account_terms(
        read_table(spark, data_dir, "bank_accounts")
    ).dropna(subset=["savings_rate"])
    return bank.credit_interest(
        savings.select(
            "account_id",
            "savings_rate",
            F.col("opening_balance").cast(BALANCE_TYPE).alias("balance"),
        )
    )


LEDGER_INTEREST_SQL = f"""
WITH {LEDGER_CTE}
SELECT account_id, rate AS savings_rate, opening AS balance, round(opening * rate, 2) AS interest,
       opening + interest AS closing_balance
FROM terms WHERE rate IS NOT NULL
"""


def ledger_compound_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each savings account's net flow, interest and closing balance at twelve month-ends."""
    return bank.compound_interest(*_read_ledger_tables(spark, data_dir), INTEREST_YEAR)


LEDGER_COMPOUND_INTEREST_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
flows AS (
    SELECT account_id, least(12, greatest(1, (year(txn_ts) - {INTEREST_YEAR}) * 12 + month(txn_ts))) AS month_no,
           sum(signed_amount) AS flow
    FROM cash WHERE amount > 0 GROUP BY ALL
),
months AS (
    SELECT account_id, rate, 0 AS month_no, opening AS net_flow, opening AS interest, opening AS closing_balance
    FROM terms WHERE rate IS NOT NULL
    UNION ALL
    SELECT m.account_id, rate, m.month_no + 1, coalesce(flow, 0) AS moved,
           round((closing_balance + moved) * rate, 2) AS earned, closing_balance + moved + earned
    FROM months m LEFT JOIN flows f ON f.account_id = m.account_id AND f.month_no = m.month_no + 1
    WHERE m.month_no < 12
)
SELECT account_id, month_no, net_flow, interest, closing_balance FROM months WHERE month_no > 0
"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined requests separately, then return every request with its failed validation rules."""
    validated = bank.validate_requests(
        *_read_ledger_tables(spark, data_dir),
        f"{create_scratch_dir(spark, 'bank')}/requests",
    )
    return validated.select("txn_id", "failed_rules", "is_valid")


VALIDATE_TRANSACTIONS_SQL = f"WITH {VALIDATED_REQUESTS_CTE} SELECT txn_id, failed_rules, failed_rules = '' AS is_valid FROM checked"


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive account numbers from a single shared sequence, prefixed by account type."""
    return bank.assign_account_numbers(read_table(spark, data_dir, "bank_accounts"))


SURROGATE_KEYS_SQL = """
SELECT account_id, row_number() OVER (ORDER BY opened_at, account_id) AS sequence_no,
       CASE WHEN lower(account_type) = 'savings' THEN 'S' ELSE 'C' END || sequence_no AS account_number
FROM bank_accounts
"""
