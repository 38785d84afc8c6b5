"""Tests for conversation formatting. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from reelfold.llm.chat import (
    SPECIAL_TOKENS,
    Escaper,
    digest_conversations,
    format_conversations,
    build_instruct_template,
    parse_instruct_turns,
)
from reelfold.llm.template_compiler import Template
from tests.llm.corpora import add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*SPECIAL_TOKENS, "\\", "[", "<", "/s>", "INST]", "\n", "é", "user"]
    )
).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_turns_round_trip_through_render_and_parse(turns):
    text = build_instruct_template().render(
        {"role": role, "content": content} for role, content in turns
    )
    assert list(parse_instruct_turns(text)) == turns


@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escaped_text_contains_no_special_tokens(text):
    assert not any(
        token in Escaper(SPECIAL_TOKENS).escape(text) for token in SPECIAL_TOKENS
    )


def test_loss_spans_cover_assistant_replies(spark):
    rows = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "Hi"),
    ]
    [row] = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), build_instruct_template(True)
    ).collect()
    assert (
        row.text
        == "<s>[ROLE]system[/ROLE]Be kind</s>[INST]Hi[/INST][REPLY]😀 <\\/s></s>[REPLY]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 <\\/s>"]


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    conversations = {
        None: [(0, "user", "lost")],
        1: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
            (None, "assistant", "z"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"[INST]{turn}")
            for turn in range(3000)
        ],
        3: [(0, "assistant", "long " * 100_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part loss_spans content"
    )
    formatted_df = format_conversations(
        turns_df, build_instruct_template(), part_chars=1000
    )
    lengths = [len(row.text) for row in formatted_df.filter("conv_id = 2").collect()]
    assert len(lengths) > 50 and max(lengths) < 1100

    digests = {
        row.conv_id: row[1:5] for row in digest_conversations(formatted_df).collect()
    }
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in turns
        ).encode()
        replies = "".join(text for _, role, text in turns if role == "assistant")
        expected = (
            len(turns),
            sha256(transcript).hexdigest(),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )
        assert digests.pop(conv_id) == expected
    assert not digests


def test_chunked_rendering_matches_single_pass_rendering(spark):
    template = Template(
        "{% set gap = ' ' %}<{% for m in messages %}{{ loop.index }}{{ loop.previtem.content }}{{ m.content }}"
        "{{ loop.nextitem.content }}{{ '!' if loop.first or loop.last else gap }}{% endfor %}>"
    )
    texts = {
        conv_id: [f"t{i // 3:03}" for i in range(size)]
        for conv_id, size in ((None, 21), (1, 10), (2, 300))
    }
    rows = [
        (conv_id, i // 30, "user", text)
        for conv_id, messages in texts.items()
        for i, text in enumerate(messages)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), template, stretch_turns=10
    )
    parts = formatted_df.orderBy("part").collect()
    assert len(parts) == 3 + 1 + 30
    for conv_id, messages in texts.items():
        expected = template.render({"content": text} for text in messages)
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id) == expected
        )


def test_handles_empty_input(spark):
    assert digest_conversations(
        format_conversations(
            spark.createDataFrame([], TURNS_SCHEMA), build_instruct_template()
        )
    ).isEmpty()
