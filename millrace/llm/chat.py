"""Convert conversation logs into training text using only Spark SQL.

Services often log the full conversation after every reply, so the same prefix appears many times. A rolling hash is
computed over each conversation's turns. A conversation whose final hash matches a proper prefix of another is a
snapshot of that longer one, and is removed with an anti-join. Only the remaining (maximal) conversations are rendered.

Deduplication uses only digests. The text itself is shuffled once, by conversation. Only skewed conversations, with too
many rows for one task, are partitioned by turn first and then aggregated by part.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ordered import nulls_last, number_rows, running_total
from millrace.session import materialize, working_tables

# A conversation is skewed if its row count exceeds ``SKEW_THRESHOLD_ROWS`` and total rows / ``MAX_SKEWED_CONVERSATIONS``.
SKEW_THRESHOLD_ROWS = 1024
MAX_SKEWED_CONVERSATIONS = 100_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in logged text by inserting a space, so the text cannot open or close a turn."""
        markers = (
            marker
            for marker in (self.opening, self.separator, self.closing)
            if len(marker.strip()) > 1
        )
        marker_start_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return (
            F.regexp_replace(text, marker_start_pattern, "$0 ")
            if marker_start_pattern
            else text
        )


CHAT_ML = ChatTemplate()


def deduplicate_conversations(turns_df: DataFrame) -> DataFrame:
    """Drop conversations that duplicate or are a prefix of another, and return the remaining turns.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; the result has ``conv_id``, ``position``, ``role``
    and ``text``. ``turn`` is only used for ordering, and ``position`` is 1-based. Among identical conversations, the
    smallest id is kept. A conversation may have any number of turns; long ones are hashed in slices.

    Null roles become ``unknown``, null text becomes empty, a null ``turn`` sorts last, and rows with a null ``conv_id``
    are dropped. Duplicate rows count once, and ties on ``turn`` are broken by content hash. Other columns are ignored,
    and empty input gives an empty result.
    """
    return DataFrame.union(*_get_maximal_turns(turns_df))


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_part: int = 512
) -> DataFrame:
    """Combine :func:`deduplicate_conversations` and :func:`render_conversations` without an extra shuffle."""
    return DataFrame.union(
        *(
            render_conversations(df, template, turns_per_part)
            for df in _get_maximal_turns(turns_df)
        )
    )


def render_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_part: int = 512
) -> DataFrame:
    """Apply a chat template to the output of :func:`deduplicate_conversations`.

    The result has ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Conversations with more than
    ``turns_per_part`` turns are split across rows, whose texts concatenate in ``part`` order. ``loss_spans`` holds the
    ``[start, end)`` code point offsets of the trained role's messages in that row, including the closing marker.
    """
    header = F.concat(
        F.lit(template.opening),
        template.defuse(F.col("role")),
        F.lit(template.separator),
    )
    body = F.concat(template.defuse(F.col("text")), F.lit(template.closing))
    is_trained = F.col("role") == template.trained_role
    turn = F.struct(
        "position",
        header.alias("head"),
        body.alias("body"),
        is_trained.alias("is_trained"),
    )
    grouped_turns = turns_df.groupBy(
        "conv_id", F.expr(f"(position - 1) DIV {turns_per_part}").alias("part")
    )
    spans_sql = """
        aggregate(turns, cast(array() AS array<struct<start: long, end: long>>), (spans, turn) -> array_append(
            spans, named_struct(
                'start', nvl(try_element_at(spans, -1).end + 1, 0) + length(turn.head),
                'end', nvl(try_element_at(spans, -1).end + 1, 0) + length(turn.head) + length(turn.body))))
    """
    return grouped_turns.agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    ).selectExpr(
        "conv_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        "array_join(transform(turns, turn -> concat(turn.head, turn.body, '\\n')), '') AS text",
        f"filter({spans_sql}, (span, at) -> turns[at].is_trained) AS loss_spans",
    )


def _get_maximal_turns(turns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered turns of the maximal conversations as a (non-skewed, skewed) pair of DataFrames."""
    filled_df = turns_df.selectExpr(
        "conv_id", "turn", "nvl(role, 'unknown') AS role", "nvl(text, '') AS text"
    )
    hashed_df = filled_df.filter("conv_id IS NOT NULL").withColumn(
        "digest", F.md5(F.concat(F.md5("role"), "text"))
    )
    with working_tables(turns_df.sparkSession, "chat") as materialize_temp:
        turn_counts_df = materialize_temp(
            hashed_df.groupBy("conv_id", "turn", "digest").agg(
                F.count("*").alias("rows")
            )
        )
        numbered_df = materialize_temp(
            number_rows(
                turn_counts_df.drop("rows"), "position", _turn_order(), ["conv_id"]
            )
        )
        prefix_hashes_df = materialize_temp(
            running_total(
                numbered_df.withColumn("step", _turn_hash()),
                "step",
                "prefix",
                ["position"],
                ["conv_id"],
            )
        )
        maximal_ids_df = materialize(
            _find_maximal_conversation_ids(prefix_hashes_df), "maximal-conversations"
        )
        skewed_ids_df = F.broadcast(
            materialize(
                _find_skewed_conversations(turn_counts_df), "heavy-conversations"
            )
        )
        positions_df = numbered_df.join(skewed_ids_df, "conv_id", "left_semi").join(
            maximal_ids_df, "conv_id", "left_semi"
        )
        positions_df = materialize(
            positions_df.select(_turn_key().alias("key"), "conv_id", "position"),
            "heavy-turns",
        )
    non_skewed_df = hashed_df.join(skewed_ids_df, "conv_id", "left_anti").join(
        maximal_ids_df, "conv_id", "left_semi"
    )
    skewed_df = hashed_df.join(skewed_ids_df, "conv_id", "left_semi").select(
        _turn_key().alias("key"), "role", "text"
    )
    return _number_turns(non_skewed_df), positions_df.join(
        skewed_df.dropDuplicates(["key"]), "key"
    ).drop("key")


def _find_maximal_conversation_ids(prefix_hashes_df: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` for each final hash that does not match a proper prefix of any conversation."""
    final_hashes_df = prefix_hashes_df.groupBy("conv_id").agg(
        F.max("position").alias("turns"), F.sum("step").alias("prefix")
    )
    deduped_df = final_hashes_df.groupBy("turns", "prefix").agg(
        F.min("conv_id").alias("conv_id")
    )
    proper_prefixes_df = prefix_hashes_df.filter("position > 1").selectExpr(
        "position - 1 AS turns", "prefix - step AS prefix"
    )
    return deduped_df.join(
        proper_prefixes_df.distinct(), ["turns", "prefix"], "left_anti"
    ).select("conv_id")


def _find_skewed_conversations(turn_counts_df: DataFrame) -> DataFrame:
    """Return each skewed ``conv_id``. There are fewer than ``MAX_SKEWED_CONVERSATIONS``, so they can be broadcast."""
    threshold = max(
        SKEW_THRESHOLD_ROWS,
        (turn_counts_df.agg(F.sum("rows")).first()[0] or 0) // MAX_SKEWED_CONVERSATIONS,
    )
    row_counts_df = turn_counts_df.groupBy("conv_id").agg(F.sum("rows").alias("rows"))
    return row_counts_df.filter(F.col("rows") > threshold).select("conv_id")


def _number_turns(turns_df: DataFrame) -> DataFrame:
    """Deduplicate turns and assign each a ``position``, for conversations small enough to sort in one task."""
    window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    position = F.dense_rank().over(window)
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    numbered_df = turns_df.withColumns(
        {"position": position.cast("long"), "is_repeat": is_duplicate}
    )
    return numbered_df.filter("NOT is_repeat").select(
        "conv_id", "position", "role", "text"
    )


def _turn_order() -> list[Column]:
    return [*nulls_last("turn"), F.col("digest")]


def _turn_key() -> Column:
    """Build a turn's join key. A string key needs no cast, so the join can reuse the deduplication shuffle."""
    return F.concat_ws(" ", "digest", "conv_id", "turn")


def _turn_hash() -> Column:
    """Return a 93-bit hash of a turn and its position. Prefix hashes sum these, so they accumulate across slices."""
    high = F.xxhash64("position", "digest")
    low = F.pmod(F.xxhash64("digest", "position"), F.lit(1 << 29))
    return (high.cast("decimal(19,0)") * (1 << 29) + low).cast("decimal(28,0)")
