"""Tests that event logs reduce to the correct messages and rendered text round-trips exactly.

All chat turns here are synthetic.
"""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import chat_format, queries
from carelake.llm.chat_format import DELETE, DELTA, EDIT, REGENERATE, ChatTemplate
from tests.helpers import records

EVENT_SCHEMA = (
    "conv_id long, turn long, message_id long, seq long, kind string, role string, text string, "
    "start int, removed int"
)
FRAGMENTS = [
    "#",
    "###",
    " ",
    "\\",
    "\n",
    ":",
    ": ",
    "<",
    "/turn>",
    "</turn>",
    "<|",
    "|>",
    "é",
    "x",
]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|a|>", "<|z|>", "=>"]), max_size=8
).map("".join)


def make_event(
    turn,
    seq,
    kind,
    text=None,
    *,
    role=None,
    start=None,
    removed=None,
    conv=1,
    message=0,
):
    return conv, turn, message, seq, kind, role, text, start, removed


def make_event_log(spark, events):
    return spark.createDataFrame(
        random.Random(1).sample(events, len(events)), EVENT_SCHEMA
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "=>", "<|z|>")]
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=3))
def test_render_and_parse_round_trip(template, turns):
    rendered = [template.render(role, text) for role, text in turns]
    assert list(template.parse("".join(map("".join, rendered)))) == turns
    for _, body, _ in rendered:
        assert template.opener.strip() not in body and template.closer not in body


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        make_event(0, 1, DELTA, "Waht is é?", role="user"),
        make_event(1, 2, DELTA, "No ", role="assistant"),
        make_event(1, 3, DELTA, "idea."),
        make_event(0, 4, EDIT, "ha", start=1, removed=2),
        make_event(1, 5, REGENERATE, "A "),
        *[make_event(1, 6, DELTA, "### letter")] * 2,
        make_event(1, 10, DELTA, "."),
        make_event(2, 11, DELTA, "Oops", role="user"),
        make_event(2, 12, DELETE),
        make_event(2, 13, DELTA, "late"),
        make_event(3, 14, DELTA, "Thx", role="user"),
        make_event(3, 15, EDIT, "Thanks"),
        make_event(3, 16, "reaction", "ignored"),
    ]
    (row,) = records(chat_format.format_conversations(make_event_log(spark, events)))
    assert row["text"] == (
        "### user: What is é?</turn>\n"
        "### assistant: A #\\## letter.</turn>\n"
        "### user: Thanks</turn>\n"
    )
    assert [row["text"][s["start"] : s["stop"]] for s in row["loss_spans"]] == [
        "A #\\## letter."
    ]


def test_handles_nulls_ties_and_extra_columns(spark):
    events = [
        make_event(None, 1, DELTA, "last", role="user"),
        make_event(0, None, DELTA, "c"),
        make_event(0, 1, DELTA, "b"),
        make_event(0, 1, DELTA, "a"),
        make_event(0, 2, DELTA, None, role="assistant", message=None),
        make_event(0, 3, None, "ignored"),
        make_event(0, 1, EDIT, "nameless", start=9, conv=None),
    ]
    events_df = make_event_log(spark, events).withColumns(
        {"section": F.lit("x"), "piece": F.lit("y")}
    )
    rows = records(chat_format.format_conversations(events_df))
    assert {(row["conv_id"], row["section"]): row["text"] for row in rows} == {
        (1, 0): "### : abc</turn>\n### assistant: </turn>\n",
        (1, None): "### user: last</turn>\n",
        (None, 0): "### : nameless</turn>\n",
    }
    messages = records(chat_format.get_final_messages(events_df))
    assert sorted(row["text"] for row in messages) == ["", "abc", "last", "nameless"]
    assert records(chat_format.format_conversations(events_df.limit(0))) == []


def test_large_conversation_is_split_without_data_loss(spark):
    texts = ["long " * 300_000, *(f"turn {turn} </turn>" for turn in range(1, 1000))]
    roles = ["user", "assistant"] * 500
    events = [
        make_event(i, i, DELTA, text, role=roles[i]) for i, text in enumerate(texts)
    ]
    formatted_df = chat_format.format_conversations(make_event_log(spark, events))
    rows = records(formatted_df)
    chunk_keys = sorted((row["section"], row["piece"]) for row in rows)
    assert chunk_keys == [(0, 0), (0, 1), (1, 0), (2, 0), (3, 0)]
    turns_text = "".join(map("{}\n{}\n".format, roles, texts))
    loss_text = "".join(texts[1::2])
    assert records(queries.conversation_digests(formatted_df)) == [
        {
            "conv_id": 1,
            "n_turns": 1000,
            "turns_sha256": sha256(turns_text.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": sum(len(row["text"]) for row in rows),
        }
    ]


def test_final_messages_match_sequential_replay_of_random_log(spark):
    rng, events, messages = random.Random(10), [], {}
    for seq in range(3000):
        conv = rng.randrange(8)
        turn = rng.randrange(12)
        message = rng.randrange(2)
        (kind,) = rng.choices(
            [DELTA, EDIT, REGENERATE, DELETE, "typing"], [12, 6, 2, 1, 1]
        )
        text = rng.choice([None, *FRAGMENTS])
        role = rng.choice([None, None, "user", "assistant"])
        start = rng.choice([None, -1, 0, 1, 2, 3, 99])
        removed = rng.choice([None, -1, 1, 2])
        events += [
            (conv, turn, message, seq, kind, role, text, start, removed)
        ] * rng.randint(1, 2)
        if kind == "typing":
            continue
        state = messages.setdefault(
            (conv, turn, message), {"role": "", "text": [], "shown": True}
        )
        state["role"] = role or state["role"]
        if kind == DELTA:
            state["text"] += text or ""
        elif kind == EDIT and start is not None:
            state["text"][max(start, 0) : max(start, 0) + max(removed or 0, 0)] = (
                text or ""
            )
        else:
            state["text"] = list(text or "")
            state["shown"] = state["shown"] if kind == EDIT else kind == REGENERATE
    actual = chat_format.get_final_messages(
        make_event_log(spark, events), section_turns=5
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, msg["role"], "".join(msg["text"]))
        for key, msg in messages.items()
        if msg["shown"]
    )
