"""Tests for chat log rendering. All conversations are synthetic."""

from __future__ import annotations

import random

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import collect_by_key
from tillscope.llm.chats import ChatLog

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{'unknown' if role is None else role}\n{text or ''}<|im_end|>\n"
        for role, text in turns
    )


def test_render_drops_prefix_and_duplicate_conversations(cluster_like):
    rng = random.Random(0)
    choices = [
        ("user", "hi"),
        (None, "hi"),
        *(("assistant", text) for text in ("é🛒\n", None, "")),
    ]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 4)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id + 2 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rows += [*rows[::7], (None, 0, "user", "nameless")]
    rng.shuffle(rows)
    rendered_df = ChatLog(
        with_conflicting_columns(table(cluster_like, rows, TURNS_SCHEMA))
    ).render()

    prefixes = {
        turns[:length] for turns in chats.values() for length in range(len(turns))
    }
    ids_by_turns = {
        turns: [conv_id for conv_id in chats if chats[conv_id] == turns]
        for turns in chats.values()
    }
    assert collect_by_key(rendered_df, "part", "n_turns", "n_copies", "text") == {
        ids[0]: (0, len(turns), len(ids), render_chatml(turns))
        for turns, ids in ids_by_turns.items()
        if turns not in prefixes
    }
    for row in rendered_df.collect():
        answers = [
            text or "" for role, text in chats[row.conv_id] if role == "assistant"
        ]
        answers = [f"{text}<|im_end|>" for text in answers]
        assert [row.text[start:end] for start, end in row.trained_spans] == answers
    plan = rendered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_render_splits_long_conversation_and_breaks_ties_deterministically(
    cluster_like,
):
    long_chat = [("user", f"line {i}") for i in range(3000)] + [
        ("assistant", "x" * 500_000)
    ]
    tied_turns = [(0, "user", "a"), (0, "user", "b"), (None, "user", "last")]
    rows = [(1, i, *turn) for i, turn in enumerate(long_chat)]
    rows += [(0, i, *turn) for i, turn in enumerate(long_chat[:2000])]
    rows += [(2, *turn) for turn in tied_turns] + [
        (3, *turn) for turn in reversed(tied_turns)
    ]
    *parts, tied_row = sorted(
        ChatLog(table(cluster_like, rows, TURNS_SCHEMA)).render(5000).collect()
    )
    assert len(parts) > 20 and "".join(row.text for row in parts) == render_chatml(
        long_chat
    )
    assert (tied_row.conv_id, tied_row.n_turns, tied_row.n_copies) == (2, 3, 2)
    assert tied_row.text.endswith(render_chatml([("user", "last")]))


def test_render_returns_no_rows_for_empty_log(spark):
    assert ChatLog(table(spark, [], TURNS_SCHEMA)).render().collect() == []
