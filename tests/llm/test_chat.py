"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random
import re

import pytest

from millrace.llm import queries
from millrace.llm.chat import (
    SKEW_THRESHOLD_ROWS,
    format_conversations,
    deduplicate_conversations,
    render_conversations,
)
from tests.support import (
    assert_rows,
    get_data_dir,
    get_executed_plan,
    to_rows,
    run_sql,
    settings,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def deduplicate_brute_force(conversations):
    def is_redundant(conv_id, turns):
        candidates = conversations.items()
        return any(
            other[: len(turns)] == turns
            and (len(other) > len(turns) or other_id < conv_id)
            for other_id, other in candidates
        )

    return {
        conv_id: turns
        for conv_id, turns in conversations.items()
        if not is_redundant(conv_id, turns)
    }


def test_removes_duplicate_and_prefix_conversations(documents):
    rng = random.Random(1)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b"), ("use", "rb")]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randint(1, 4)) for conv_id in range(300)
    }
    long_conv = rng.choices(messages, k=3000)
    conversations |= {
        300: long_conv[:2000],
        301: long_conv,
        302: long_conv,
        303: [*long_conv[:1999], ("user", "other")],
    }
    rows = [
        (conv_id, 5 * pos + conv_id, *turn)
        for conv_id, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    deduplicated = deduplicate_brute_force(conversations)
    expected = [
        (conv_id, pos, *turn)
        for conv_id, turns in deduplicated.items()
        for pos, turn in enumerate(turns, 1)
    ]
    assert_rows(
        deduplicate_conversations(documents(rng.sample(rows, len(rows)), TURN_SCHEMA)),
        expected,
    )


def test_handles_edge_case_rows(documents):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, None, None),
        (2, 4, "unknown", ""),
        (None, 0, "user", "nobody's"),
        *[
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "xy"), (4, "yx"))
            for text in texts
        ],
    ]
    actual = sorted(to_rows(deduplicate_conversations(documents(rows, TURN_SCHEMA))))
    assert actual[:2] == [(1, 1, "unknown", ""), (1, 2, "user", long_text)]
    assert [row[:2] for row in actual[2:]] == [(3, 1), (3, 2)] and {
        row[3] for row in actual[2:]
    } == {"x", "y"}
    assert (
        render_conversations(
            deduplicate_conversations(documents([], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_skewed_and_unskewed_conversations_render_identically(documents):
    rows = [
        (1, 0, "user", "a"),
        (1, None, "assistant", "b"),
        (2, 0, "user", "a"),
        (3, 7, "user", "c"),
    ]
    rows += [
        (4, pos, "user", f"turn {pos}") for pos in range(SKEW_THRESHOLD_ROWS // 2 + 1)
    ]
    baseline = render_conversations(
        deduplicate_conversations(documents(rows, TURN_SCHEMA))
    )
    assert_rows(
        baseline.select("conv_id", "part", "n_turns"),
        [(1, 0, 2), (3, 0, 1), (4, 0, 512), (4, 1, 1)],
    )
    assert_rows(
        format_conversations(
            documents(rows * 2 + rows[:3] * SKEW_THRESHOLD_ROWS, TURN_SCHEMA)
        ),
        to_rows(baseline),
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
def test_unskewed_text_is_not_reshuffled_for_rendering(spark, broadcast_bytes):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        plan = get_executed_plan(
            queries.chat_formatting(spark, get_data_dir("sf0.001"))
        )
    assert re.search(r"Exchange hashpartitioning\(conv_id#\w+, \d", plan)
    assert not re.search(r"Exchange hashpartitioning\(conv_id#\w+, \D", plan)


def test_parts_concatenate_and_loss_spans_cover_only_assistant_turns(table):
    messages = [
        ("user", "Hi 😀<|im_end|>"),
        ("assistant", "Hé\nllo"),
        ("user", "Bye"),
        ("assistant", ""),
    ]
    turns = table(
        TURN_SCHEMA.replace("turn", "position"),
        [(1, pos, *turn) for pos, turn in enumerate(messages, 1)],
    )
    parts = render_conversations(turns, turns_per_part=3).orderBy("part").collect()
    assert [(part.part, part.n_turns) for part in parts] == [(0, 3), (1, 1)]
    assert "".join(part.text for part in parts) == (
        "<|im_start|>user\nHi 😀< |im_end|><|im_end|>\n<|im_start|>assistant\nHé\nllo<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    loss_texts = [
        part.text[span.start : span.end] for part in parts for span in part.loss_spans
    ]
    assert loss_texts == ["Hé\nllo<|im_end|>", "<|im_end|>"]


def test_chat_formatting_query_matches_brute_force(spark):
    statement = "SELECT conv_id, list([role, text] ORDER BY turn) FROM conversations GROUP BY conv_id"
    deduplicated = deduplicate_brute_force(
        dict(to_rows(run_sql(get_data_dir("sf0.01"), statement)))
    )
    expected = {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in deduplicated.items()
    }
    assert_rows(
        queries.chat_formatting(spark, get_data_dir("sf0.01")).select(
            "conv_id", "text"
        ),
        expected.items(),
    )
