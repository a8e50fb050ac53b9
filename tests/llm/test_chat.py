"""Tests for formatting and parsing conversations. All messages are synthetic."""

import hashlib
import random
import re

import pytest

from pitscore.llm.chat import ChatTemplate, format_conversations
from pitscore.llm.queries import compute_transcript_digests
from tests.llm.support import get_physical_plan, make_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", "a"),
    ]
    (row,) = format_conversations(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    assert row.formatted == (
        r"<s>user[TEXT]😀[/TEXT]</s><s>assistant[TEXT]a[/TEXT][TEXT]b<\/s>[/TEXT]</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a",
        r"b<\/s>",
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "TEXT]",
        "INST]",
        "</s>",
        "[/TEXT]",
        "$1",
        "%s",
        "\n",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def generate_message():
        return rng.choice(["user", "assistant", generate_text()]), generate_text()

    lengths = [2500, *(rng.randint(1, 7) for _ in range(200))]
    chats = [[generate_message() for _ in range(n)] for n in lengths]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    messages_df = make_df(spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA)
    assert not re.findall(
        "Python|Arrow|Pandas", get_physical_plan(format_conversations(messages_df))
    )
    assert format_conversations(messages_df).where("conv_id = 0").count() == 3
    for row, chat in zip(
        sorted(compute_transcript_digests(messages_df).collect()), chats, strict=True
    ):
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        assert row[1:5] == (
            len(chat),
            compute_digest(transcript),
            len(loss_text),
            compute_digest(loss_text),
        )


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, -5000, "user", "a"),
        (1, 2000, "user", "b"),
        (1, 10**12, "assistant", "c"),
    ]
    (row,) = format_conversations(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    assert (row.part, row.n_parts) == (0, 1)
    assert (
        row.formatted
        == "<s>user[TEXT]a[/TEXT][TEXT]b[/TEXT]</s><s>assistant[TEXT]c[/TEXT]</s>"
    )


def test_part_size_is_bounded_with_tied_turns_and_duplicate_rows(spark, cluster_like):
    rows = [(1, None, "u", f"{n:04}") for n in range(1234)] + [
        (1, 0, "u", "copy")
    ] * 777
    rows += [(2, 0, "u", "copy")] * 100
    parts = sorted(
        format_conversations(
            make_df(spark, rows, MESSAGE_SCHEMA), part_messages=100
        ).collect()
    )
    assert [row[:3] for row in parts] == [*((1, n, 21) for n in range(21)), (2, 0, 1)]
    texts = [re.findall(r"\[TEXT\](\w+)", row.formatted) for row in parts]
    assert list(map(len, texts)) == [100] * 20 + [11, 100]
    assert sum(texts[:-1], []) == ["copy"] * 777 + [f"{n:04}" for n in range(1234)]


def test_escapes_control_strings_in_message_text(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST] a[0] < b")]
    (row,) = format_conversations(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    assert row.formatted == r"<s>user[TEXT]<\/s>[\INST] ok [\/INST] a[0] < b[/TEXT]</s>"


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 300_000
    rows = [
        (1, None, "u", "last"),
        (1, 0, None, None),
        (1, 1, "u", "b"),
        (1, 1, "u", "a"),
    ]
    rows += [(1, 1, "u", "a"), (None, 0, "u", "lost"), (2, 0, "u", long_text)]
    messages_df = make_df(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS part", "0 AS rows", "0 AS pieces"
    )
    assert [
        row.formatted for row in sorted(format_conversations(messages_df).collect())
    ] == [
        "<s>[TEXT][/TEXT]</s><s>u[TEXT]a[/TEXT][TEXT]a[/TEXT][TEXT]b[/TEXT][TEXT]last[/TEXT]</s>",
        f"<s>u[TEXT]{long_text}[/TEXT]</s>",
    ]
    assert (
        compute_transcript_digests(make_df(spark, [], MESSAGE_SCHEMA)).collect() == []
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn_end="\n")
