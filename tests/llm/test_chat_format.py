import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tablewright.llm.queries import conversation_digests
from tablewright.operators.frames import inline_table
from tests.llm.texts import generate_random_text
from tests.support import to_multiset, get_physical_plan

# All conversation turns in this module are synthetic test data.
EDGE_CASE_STRINGS = [
    "<|start|>",
    "<|message|>",
    "<|next|>",
    "<|end|>",
    "<",
    "|",
    "\\",
    "\n",
    "</s>",
    "[INST]",
    "$0",
    "🙂",
    "\ufeff",
    "a",
]


def turns(spark, rows):
    return inline_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 9, "assistant", "B"),
        (1, 2, "user", "hi"),
        (1, 3, "user", "<s>?"),
        (1, 5, "assistant", "é\\"),
    ]

    result_df = format_conversations(turns(spark, rows))
    (actual,) = result_df.collect()

    assert actual.formatted == (
        "<|start|>user<|message|>hi<|next|><\\s>?<|end|>\n<|start|>assistant<|message|>é\\\\<|next|>B<|end|>\n"
    )
    assert actual.n_messages == 2
    assert [
        actual.formatted[start : start + length] for start, length in actual.loss_spans
    ] == ["é\\\\", "B"]
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(parse_conversations(result_df))
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<s>", "[INST]", "[/INST]", "</s>", ("<|",))],
)
def test_conversations_round_trip_through_bounded_segments(
    spark, as_if_large, template
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "<|message|>\n\\"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(0, 6))),
            )
            for _ in range(size)
        ]
        for conv_id, size in enumerate([500, 16, 17, *rng.choices(range(1, 9), k=100)])
    }
    rows = [
        (conv_id, 7 * index, *turn)
        for conv_id, conv_turns in conversations.items()
        for index, turn in enumerate(conv_turns)
    ]
    rng.shuffle(rows)

    formatted_df = format_conversations(turns(spark, rows), template, segment_turns=16)
    segments = (
        parse_conversations(formatted_df, template).sort("conv_id", "segment").collect()
    )

    assert [
        (row.conv_id, row.segment, [tuple(turn) for turn in row.turns])
        for row in segments
    ] == [
        (conv_id, start // 16, conv_turns[start : start + 16])
        for conv_id, conv_turns in conversations.items()
        for start in range(0, len(conv_turns), 16)
    ]
    for row in segments:
        assert row.loss_text == "".join(
            turn.text for turn in row.turns if turn.role == "assistant"
        )
        loss_span_texts = [
            row.formatted[start : start + length] for start, length in row.loss_spans
        ]
        assert not any(
            control in text for control in template.controls for text in loss_span_texts
        )


def test_concatenated_segments_match_unsegmented_output(spark, as_if_large):
    roles_by_conv = {
        1: ["assistant"] * 7,
        2: ["user", "assistant"] * 3,
        None: ["user", "<|\\", "<|\\", None, None],
        3: ["user"],
    }
    rows = [
        (conv_id, n, role, "é" * n)
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]

    unsegmented, segmented = (
        parse_conversations(
            format_conversations(turns(spark, rows), segment_turns=size)
        )
        .sort("segment")
        .collect()
        for size in (100, 2)
    )

    assert len(unsegmented) == len(roles_by_conv) and len(segmented) == 11
    for expected in unsegmented:
        segments = [row for row in segmented if row.conv_id == expected.conv_id]
        assert "".join(row.formatted for row in segments) == expected.formatted
        assert "".join(row.loss_text for row in segments) == expected.loss_text
        assert sum(row.n_messages for row in segments) == expected.n_messages
        assert [turn for row in segments for turn in row.turns] == expected.turns


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 300_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
        (1, 2, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    conflicting_columns_df = turns(spark, rows).withColumns(
        {name: lit(0) for name in ("segment", "entry", "formatted")}
    )

    null_id_conv, first_conv = (
        parse_conversations(format_conversations(conflicting_columns_df))
        .sort("conv_id")
        .collect()
    )

    assert first_conv.turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert (first_conv.loss_text, null_id_conv.loss_text) == ("", long_text)


def test_digests_cover_all_conversation_segments(spark):
    conversations = {
        size: [("assistant" if n % 3 else "user", f"é{n}</s>") for n in range(size)]
        for size in (1, 2_500)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, conv_turns in conversations.items()
        for index, turn in enumerate(conv_turns)
    ]

    def build_expected_row(conv_id, conv_turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        messages = [
            (role, "<|next|>".join(text for _, text in group))
            for role, group in groupby(conv_turns, lambda turn: turn[0])
        ]
        formatted = "".join(
            f"<|start|>{role}<|message|>{text}<|end|>\n" for role, text in messages
        ).replace("</", "<\\/")
        return (
            conv_id,
            len(conv_turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(formatted),
        )

    result_df = conversation_digests(turns(spark, rows))

    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*conversation) for conversation in conversations.items()
    )


def test_empty_table(spark):
    assert parse_conversations(format_conversations(turns(spark, []))).collect() == []


@pytest.mark.parametrize(
    "markers",
    [{"next": "\n"}, {"next": "<|end|>"}, {"end": "###"}, {"reserved": ("a\\b",)}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
