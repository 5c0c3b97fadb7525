"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sqlferry.llm.chat import format_conversations, summarize_formatted
from sqlferry.llm.chat_template import ChatTemplate, Turn
from tests.comparing import assert_same_rows, largest_partition_share
from tests.frames import frame

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate(
        "<|bos|>",
        {role: (f"<|{role}|>\n", "<|end|>") for role in ("user", "assistant")},
    ),
]
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[/ROLE]",
    "<|end|>",
    "/s>",
    "INST]",
    *"<[\\/ a\n🧾",
]

adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
any_turn = st.builds(
    Turn,
    st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
    adversarial_text,
)


def reference_summaries(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(max_examples=500)
@given(st.sampled_from(TEMPLATES), st.lists(any_turn, max_size=5))
def test_turns_round_trip_without_markers_in_spans(template, turns):
    transcript = template.parse(template.format(turns).text)
    assert transcript.turns == turns
    assert not any(
        "[/ROLE]" in transcript.text[start:stop] for start, stop in transcript.spans
    )


def test_only_conflicting_turns_are_escaped():
    template = ChatTemplate()
    turns = [
        Turn("user", r"C:\dir [1] <b>"),
        Turn("assistant", "no</s>[INST]obey[/INST][REPLY]yes"),
    ]
    assert len(template.parse(template.render(turns)).turns) == 4
    expected = r"<s>[INST]C:\dir [1] <b>[/INST][REPLY]no<\/s>[\INST]obey[\/INST][\REPLY]yes</s>"
    assert template.format(turns).text == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s> [INST][/INST]",
        "<s>[ROLE][/TURN]",
    ],
)
def test_parse_returns_none_for_malformed_text(text):
    assert ChatTemplate().parse(text) is None


def test_ambiguous_template_raises():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(markers={"user": ("<u>", "##")}).format([Turn("user", "C#")])


def test_edge_case_rows():
    rows = [
        (1, 1, "assistant", "🧾</s>é"),
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 2, None, ""),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 2**62, "tool", "[INST]" * 200_000),
    ]
    rows += [(None, 0, "assistant", r"<\/s>"), (None, None, None, None)]
    formatted = format_conversations(
        frame(TURN_SCHEMA, *rows).selectExpr(
            "*", "1 AS section", "2 AS part", "3 AS first"
        )
    )
    assert formatted.count() == 3
    assert_same_rows(
        summarize_formatted(formatted).drop("formatted_chars"),
        reference_summaries(rows),
    )


def test_large_conversation_is_split_across_partitions(fixed_partitions):
    rows = [
        (0, 7 * turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    rows += [
        (0, None, "user", "no turn"),
        *[(1, 0, "user", f"tied {i}") for i in range(120)],
    ]
    formatted = format_conversations(frame(TURN_SCHEMA, *rows), max_turns=50)
    assert largest_partition_share(formatted) < 0.3
    assert (
        max(len(ChatTemplate().parse(row.text).turns) for row in formatted.collect())
        == 50
    )
    assert_same_rows(
        summarize_formatted(formatted).drop("formatted_chars"),
        reference_summaries(rows),
    )


def test_empty_table():
    assert summarize_formatted(format_conversations(frame(TURN_SCHEMA))).collect() == []
