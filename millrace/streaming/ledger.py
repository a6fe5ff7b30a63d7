"""Live account balances from a stream of deposits and withdrawals.

State is kept in a table because Spark's per-key state would send all requests for a skewed account to one task,
unsorted. Each micro-batch uses the same sliced replay as the batch ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.money import BALANCE_TYPE
from millrace.operators.fold import FOLD_SLICE_ROWS
from millrace.operators.ordered import running_max
from millrace.operators.relational import skew_join
from millrace.plans.bank import get_account_terms, get_cash_requests, evaluate_requests
from millrace.session import cached, working_tables
from millrace.sinks.batch_log import BatchLog
from millrace.sinks.keyed_table import COMPACTION_THRESHOLD_BYTES, KeyedTable
from millrace.streaming.batches import is_batch_applied, start_foreach_batch

TXN_SCHEMA = "txn_id bigint, account_id bigint, txn_type string, amount decimal(12,2), txn_ts timestamp_ntz"
COUNTED_OUTCOMES = {
    "accepted_count": ["accepted"],
    "refused_count": ["invalid_amount", "over_limit"],
    "late_count": ["late"],
}
BALANCES_SCHEMA = f"""
    account_id bigint, balance {BALANCE_TYPE}, accepted_count bigint, refused_count bigint, late_count bigint,
    last_ts timestamp_ntz
"""
OUTCOMES_SCHEMA = f"txn_id bigint, account_id bigint, txn_ts timestamp_ntz, outcome string, balance {BALANCE_TYPE}"


class StreamingLedger:
    """Maintains per-account ``balances`` and the ``outcomes`` of all requests under one directory.

    Requests are processed in arrival order, which is ``txn_id`` order within a micro-batch. A request older than
    the latest one seen for its account is flagged ``late`` and not applied.
    """

    def __init__(
        self, accounts: DataFrame, path: str, min_slice_rows: int = FOLD_SLICE_ROWS
    ):
        spark = accounts.sparkSession
        self.min_slice_rows = min_slice_rows
        self.terms = get_account_terms(accounts).drop("savings_rate")
        self.balances = KeyedTable(
            spark,
            f"{path}/balances",
            ["account_id"],
            BALANCES_SCHEMA,
            COMPACTION_THRESHOLD_BYTES,
        )
        self.outcomes = BatchLog(spark, f"{path}/outcomes", OUTCOMES_SCHEMA)
        self.checkpoint_path = f"{path}/checkpoint"

    def start(self, txns: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of requests, resuming from the last checkpoint."""
        return start_foreach_batch(txns, self.apply, self.checkpoint_path, every)

    def apply(self, txns: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Balances are committed last, so an incomplete batch is safe to retry."""
        if is_batch_applied(self.balances, batch_id):
            return
        stored_balances = self.balances.read()
        with working_tables(txns.sparkSession, "requests") as materialize:
            requests = materialize(
                self._timed_requests(txns, stored_balances, batch_id)
            )
            is_late = F.col("txn_ts") < F.col("newest_ts")
            masked_requests = requests.withColumn(
                "amount", F.when(~is_late, F.col("amount"))
            )
            evaluated = evaluate_requests(
                masked_requests, ["txn_id"], self.min_slice_rows
            )
            outcome = F.when(is_late, "late").otherwise(F.col("outcome"))
            outcomes = self.outcomes.write(
                evaluated.withColumn("outcome", outcome), batch_id
            )
        with cached(
            _compute_updated_balances(outcomes, stored_balances)
        ) as updated_balances:
            self.balances.upsert(updated_balances, progress=batch_id)

    def _timed_requests(
        self, txns: DataFrame, stored_balances: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return unprocessed requests with their account's current balance and running max timestamp ``newest_ts``."""
        # IDs increase in arrival order, so this filter prunes nearly all earlier outcomes.
        recent_outcomes = self.outcomes.read(before=batch_id).filter(
            F.col("txn_id") >= txns.agg(F.min("txn_id")).scalar()
        )
        new_requests = (
            get_cash_requests(txns)
            .join(recent_outcomes, "txn_id", "left_anti")
            .dropna(subset=["account_id"])
        )
        with_max_ts = running_max(
            new_requests, {"newest_ts": "txn_ts"}, ["txn_id"], ["account_id"]
        )
        current_balance = F.coalesce("balance", "opening_balance").alias(
            "opening_balance"
        )
        accounts = self.terms.join(stored_balances, "account_id", "left")
        account_states = accounts.select(
            "account_id", current_balance, "overdraft_limit", "last_ts"
        )
        return skew_join(with_max_ts, account_states, "account_id").withColumn(
            "newest_ts", F.greatest("newest_ts", "last_ts")
        )


def _compute_updated_balances(
    outcomes: DataFrame, stored_balances: DataFrame
) -> DataFrame:
    """Return the updated state of each account that has outcomes in this batch."""
    batch_totals = outcomes.groupBy("account_id").agg(
        F.max_by("balance", "txn_id").alias("balance"),
        *[
            F.count_if(F.col("outcome").isin(values)).alias(name)
            for name, values in COUNTED_OUTCOMES.items()
        ],
        F.max("txn_ts").alias("last_ts"),
    )
    return batch_totals.join(stored_balances, "account_id", "left").select(
        "account_id",
        batch_totals["balance"],
        *[
            (batch_totals[name] + F.coalesce(stored_balances[name], F.lit(0))).alias(
                name
            )
            for name in COUNTED_OUTCOMES
        ],
        F.greatest(batch_totals["last_ts"], stored_balances["last_ts"]).alias(
            "last_ts"
        ),
    )
