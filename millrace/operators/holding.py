"""Track the holder of an item that can be acquired only when free and released only by its holder.

Each slice of a hot key's history reduces to a *transition table*: the exit holder if the item starts out free, and
likewise for each member who releases it in that slice. Any other entry holder is unchanged. Transitions of adjacent
slices compose with a join, so a parallel prefix scan finds every slice's entry holder in logarithmically many steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.common import ColumnOrName, column
from millrace.functions.numbers import is_odd
from millrace.operators.fold import (
    ENTRY_STATE,
    FOLD_SLICE_ROWS,
    INITIAL_STATE,
    replay_events,
    summarize_slices,
)
from millrace.operators.slices import IS_SPLIT, SLICE, Sliced, slice_groups
from millrace.session import materialize

MEMBER = "_member"
IS_ACQUIRE = "_takes"


def track_holder(
    requests: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    member: ColumnOrName,
    takes: Column,
    min_slice_rows: int = FOLD_SLICE_ROWS,
) -> DataFrame:
    """Add the ``holder_id`` after each request (null if the item is free) and whether the request ``succeeded``.

    Every item starts free. ``member`` is a non-null 64-bit id. ``takes`` is true for an acquire request
    and false for a release request.
    """
    inputs = {
        MEMBER: column(member).cast("bigint"),
        IS_ACQUIRE: takes,
        INITIAL_STATE: F.lit(None).cast("bigint"),
    }
    sliced = slice_groups(requests.withColumns(inputs), [key], order_by, min_slice_rows)
    entry_holders = _find_entry_holders(sliced) if sliced.cut_count else None
    replayed = replay_events(
        sliced, _next_holder, [MEMBER, IS_ACQUIRE], ("_before", "_after"), entry_holders
    )
    output_columns = {
        "holder_id": F.col("_after"),
        "succeeded": ~F.col("_after").eqNullSafe(F.col("_before")),
    }
    return replayed.withColumns(output_columns).drop(
        MEMBER, IS_ACQUIRE, "_before", "_after"
    )


def _next_holder(holder: int | None, member: int, takes: bool) -> int | None:
    if takes:
        return member if holder is None else holder
    return None if holder == member else holder


def _compute_transitions(
    latest_first: Iterator[tuple[int, bool]],
) -> Iterable[tuple[int | None, int | None]]:
    """Return a slice's (entry holder, exit holder) pairs. Entry holders that are not listed remain unchanged."""
    transitions: dict[int | None, int | None] = {None: None}
    for member, is_acquire in latest_first:
        if is_acquire:
            transitions[None] = transitions.get(member, member)
        else:
            transitions[member] = transitions[None]
    return transitions.items()


def _holder_join_key(member: str) -> Column:
    """Wrap an id in a struct to get a null-safe join key, since null means the item is free."""
    return F.struct(F.col(member).alias("member"))


def _apply_transitions(
    states: DataFrame, transitions: DataFrame, slice_keys: list[str]
) -> DataFrame:
    """Map each row's ``exit`` holder through its slice's ``transitions``."""
    lookup = transitions.select(
        *slice_keys, F.col("entry").alias("exit"), F.col("exit").alias("moved")
    )
    return (
        states.join(lookup, [*slice_keys, "exit"], "left")
        .withColumn("exit", F.coalesce("moved", "exit"))
        .drop("moved")
    )


def _find_entry_holders(sliced: Sliced) -> DataFrame:
    """Find the entry holder for each slice of a split group."""
    split_rows = sliced.rows.filter(IS_SPLIT)
    latest_first = [sort_key.desc() for sort_key in sliced.order]
    transitions = summarize_slices(
        sliced,
        split_rows,
        latest_first,
        _compute_transitions,
        [MEMBER, IS_ACQUIRE],
        ["entry", "exit"],
    )
    transitions = materialize(
        transitions.withColumns(
            {name: _holder_join_key(name) for name in (INITIAL_STATE, "entry", "exit")}
        ),
        "moves",
    )
    root_blocks = transitions.groupBy(*sliced.keys, F.col(INITIAL_STATE).alias("entry"))
    root_blocks = root_blocks.agg(
        F.min(SLICE).alias("first_slice"), F.max(SLICE).alias("last_slice")
    )
    left_transitions = _merge_blocks(
        transitions.drop(INITIAL_STATE),
        sliced.unit,
        levels=sliced.cut_count.bit_length(),
    )
    entry_holders = _split_blocks(root_blocks, left_transitions, sliced.unit)
    return materialize(
        entry_holders.select(*sliced.unit, F.col("entry.member").alias(ENTRY_STATE)),
        "entry-holders",
    )


def _merge_blocks(
    transitions: DataFrame, slice_keys: list[str], levels: int
) -> list[DataFrame]:
    """Merge blocks of slices pairwise (up-sweep) and return the left children's transitions at each level."""
    left_transitions = []
    for level in range(levels):
        transitions = materialize(transitions, "block-moves") if level else transitions
        pairs = transitions.withColumns(
            {"is_later": is_odd(SLICE), SLICE: F.shiftright(SLICE, 1)}
        )
        left, right = (
            pairs.filter(predicate).drop("is_later")
            for predicate in ("NOT is_later", "is_later")
        )
        left_transitions.append(left)
        transitions = _apply_transitions(left, right, slice_keys).unionByName(
            right.join(left, [*slice_keys, "entry"], "left_anti")
        )
    return left_transitions


def _split_blocks(
    root_blocks: DataFrame, left_transitions: Sequence[DataFrame], slice_keys: list[str]
) -> DataFrame:
    """Run the down-sweep: a left child inherits its parent's entry holder, and a right child the left's exit holder."""
    blocks = root_blocks.withColumn(SLICE, F.lit(0))
    bound_columns = ["first_slice", "last_slice"]
    for level, left in reversed(list(enumerate(left_transitions))):
        left_states = _apply_transitions(
            blocks.withColumn("exit", F.col("entry")), left, slice_keys
        )
        children = left_states.select(
            *slice_keys,
            *bound_columns,
            F.posexplode(F.array("entry", "exit")).alias("half", "entry"),
        )
        children = children.withColumn(SLICE, F.col(SLICE) * 2 + F.col("half")).drop(
            "half"
        )
        blocks = children.filter(
            F.col(SLICE).between(
                *[F.shiftright(bound, level) for bound in bound_columns]
            )
        )
    return blocks
