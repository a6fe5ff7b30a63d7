"""Track the current holder of each book from a stream of requests that may arrive out of order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.common import timestamp_ntz_literal, struct_of
from millrace.operators.fold import FOLD_SLICE_ROWS
from millrace.plans.lending import (
    REQUEST_ORDER,
    evaluate_requests,
    get_final_states,
    get_loan_requests,
)
from millrace.session import cached, materialize
from millrace.sinks.batch_log import BatchLog
from millrace.sinks.keyed_table import COMPACTION_THRESHOLD_BYTES, KeyedTable
from millrace.streaming.batches import is_batch_applied, start_foreach_batch

LOAN_EVENT_SCHEMA = "event_id bigint, book_id bigint, member_id bigint, event_type string, event_ts timestamp_ntz"
EVENT_POSITION_TYPE = "struct<event_ts: timestamp_ntz, event_id: bigint>"
STATES_SCHEMA = f"""
    book_id bigint, holder_id bigint, last_borrowed_at timestamp_ntz, loan_count bigint, refused_count bigint,
    last_request {EVENT_POSITION_TYPE}
"""
REQUESTS_SCHEMA = """
    book_id bigint, event_id bigint, member_id bigint, event_type string, event_ts timestamp_ntz, lendable boolean
"""


class StreamingLending:
    """Maintains each book's current state, state snapshots and request log under one directory.

    A book whose new requests all follow its last one continues from its stored state. A late or duplicate request
    can change every later outcome, so that book is replayed from a snapshot. Each batch snapshots the state just
    before its earliest request, which keeps replays short when events arrive with a steady lag.
    """

    def __init__(
        self, books: DataFrame, path: str, min_slice_rows: int = FOLD_SLICE_ROWS
    ):
        spark = books.sparkSession
        self.min_slice_rows = min_slice_rows
        self.books = books
        self.states = KeyedTable(
            spark,
            f"{path}/states",
            ["book_id"],
            STATES_SCHEMA,
            COMPACTION_THRESHOLD_BYTES,
        )
        self.snapshots = BatchLog(
            spark,
            f"{path}/snapshots",
            f"{STATES_SCHEMA}, first_new {EVENT_POSITION_TYPE}",
        )
        self.requests = BatchLog(spark, f"{path}/requests", REQUESTS_SCHEMA)
        self.checkpoint_path = f"{path}/checkpoint"

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of requests, resuming from the last checkpoint."""
        return start_foreach_batch(events, self.apply, self.checkpoint_path, every)

    def holders(self) -> DataFrame:
        """Return the holder, loan start time, loan count and refused request count of each book with requests."""
        held_since = F.when(
            F.col("holder_id").isNotNull(), F.col("last_borrowed_at")
        ).alias("held_since")
        return self.states.read().select(
            "book_id", "holder_id", held_since, "loan_count", "refused_count"
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. States are committed last, so an incomplete batch is safe to retry."""
        if is_batch_applied(self.states, batch_id):
            return
        new_requests = self.requests.write(
            get_loan_requests(self.books, events), batch_id
        )
        earliest = new_requests.groupBy("book_id").agg(
            F.min(F.struct(*REQUEST_ORDER)).alias("first_new")
        )
        with cached(self.states.read().join(earliest, "book_id")) as stored_states:
            is_in_order = F.col("first_new") > F.col("last_request")
            initial_states, stale_states = stored_states.filter(is_in_order).drop(
                "first_new"
            ), stored_states.filter(~is_in_order)
            requests = new_requests.withColumn("is_settled", F.lit(False))
            if not stale_states.isEmpty():
                snapshot_states, replay_requests = self._rewind(stale_states, batch_id)
                initial_states, requests = (
                    initial_states.unionByName(snapshot_states),
                    requests.unionByName(replay_requests).distinct(),
                )
            partial_states = materialize(
                _carry_on(initial_states, requests, self.min_slice_rows), "stretches"
            )
        self.snapshots.write(
            earliest.join(
                _merge_partial_states(partial_states.filter("is_settled")),
                "book_id",
                "left",
            ),
            batch_id,
        )
        self.states.upsert(_merge_partial_states(partial_states), progress=batch_id)

    def _rewind(
        self, stale_states: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each book's latest snapshot not invalidated by a late request, if any, and the requests after it."""
        late_requests = stale_states.select(
            "book_id", F.col("first_new").alias("late_request")
        )
        snapshots = self.snapshots.read_numbered(before=batch_id).join(
            late_requests, "book_id"
        )
        # A book has at most one snapshot per batch, regardless of its request count.
        later_batches = (
            Window.partitionBy("book_id")
            .orderBy(F.desc("batch_id"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_valid = F.col("last_request") < F.least(
            "late_request", F.min("first_new").over(later_batches)
        )
        flagged_snapshots = snapshots.withColumn(
            "usable_batch", F.when(is_valid, F.col("batch_id"))
        )
        latest_valid_state = F.max_by(
            struct_of(stale_states.drop("first_new").columns), "usable_batch"
        ).alias("state")
        restore_points = materialize(
            flagged_snapshots.groupBy("book_id", "late_request").agg(
                latest_valid_state
            ),
            "restarts",
        )

        # Requests arrive roughly in event-time order, so this bound lets the scan skip nearly all older files.
        restore_ts = F.coalesce(
            "state.last_request.event_ts", timestamp_ntz_literal(datetime.min)
        )
        recent_requests = self.requests.read(batch_id).filter(
            F.col("event_ts") >= restore_points.agg(F.min(restore_ts)).scalar()
        )
        position = F.struct(*REQUEST_ORDER)
        after_snapshot = recent_requests.join(restore_points, "book_id").filter(
            F.col("state").isNull() | (position > F.col("state.last_request"))
        )
        requests = after_snapshot.select(
            *self.requests.schema.names,
            (position < F.col("late_request")).alias("is_settled"),
        )
        return restore_points.filter("state IS NOT NULL").select("state.*"), requests


def _carry_on(states: DataFrame, requests: DataFrame, min_slice_rows: int) -> DataFrame:
    """Replay ``requests`` starting from ``states``; a book with no state starts with no holder.

    Returns partial states for each book. ``is_settled`` marks those that end before the book's earliest new request.
    """
    # Represent each open loan as a synthetic borrow event ahead of the requests, to avoid joining them to the states.
    open_loans = states.dropna(subset=["holder_id"]).selectExpr(
        "book_id",
        "last_request.*",
        "holder_id AS member_id",
        "'borrow' AS event_type",
        "true AS lendable",
    )
    evaluated = evaluate_requests(
        requests.unionByName(open_loans, allowMissingColumns=True), min_slice_rows
    )
    replayed_states = get_final_states(
        evaluated.dropna(subset=["is_settled"]), also_by=["is_settled"]
    )
    return states.withColumn("is_settled", F.lit(True)).unionByName(replayed_states)


def _merge_partial_states(partial_states: DataFrame) -> DataFrame:
    """Merge the partial states of consecutive history segments into one state per book."""
    return partial_states.groupBy("book_id").agg(
        F.max_by("holder_id", "last_request").alias("holder_id"),
        F.max("last_borrowed_at").alias("last_borrowed_at"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("refused_count").alias("refused_count"),
        F.max("last_request").alias("last_request"),
    )
