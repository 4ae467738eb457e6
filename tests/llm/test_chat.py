"""Tests for formatting and parsing conversations. All turns in this file are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm.chat import (
    BODY,
    END,
    CONTENT_PARTS_SCHEMA,
    TURN,
    ChatFormat,
    ConversationFormatter,
    format_conversations,
    parse_turns,
    make_text_parts,
    unescape,
)
from farelake.llm.jobs import load_corpus_rank_file
from farelake.llm.text import create_local_dataframe
from tests.llm.corpus import generate_text, with_clashing_columns

CONTROL_TOKENS = [TURN, BODY, END, "<|image|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"]
FRAGMENTS = st.sampled_from([*CONTROL_TOKENS, *"<|\\[\n😀", "/s>", "end|>"])
ADVERSARIAL_TEXT = st.lists(FRAGMENTS, max_size=6).map("".join)
ADVERSARIAL_TURN = st.tuples(
    st.just("assistant") | ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_rank_file()


def make_turns_df(spark, rows):
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(turns_df).withColumn(
        "parts", make_text_parts(F.col("text"))
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(ADVERSARIAL_TURN, max_size=4))
def test_escaping_prevents_control_token_injection(turns):
    formatter = ConversationFormatter(ChatFormat(), len)
    for role, texts in turns:
        formatter.visit_turn(role, [{"text": text} for text in texts])
    formatted = formatter.result()[0]
    assert parse_turns(formatted) == [(role, "".join(texts)) for role, texts in turns]
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0
    ] * 5
    loss_text = "".join(
        unescape(formatted[start:end]) for start, end in formatter.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_placeholders_with_expanded_token_counts(spark, vocabulary):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 900, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "document", "uri": "d.txt", "text": "two words"},
        {"type": "hologram", "seconds": float("nan")},
    ]
    answer = [{"text": "See"}, {"type": "image", "uri": "e.png"}, {"text": "here"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    turns_df = create_local_dataframe(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts {CONTENT_PARTS_SCHEMA}",
    )
    (row,) = format_conversations(turns_df, vocabulary).collect()
    assert row.formatted == (
        "<|turn|>user<|body|>Compare <|image|><|audio|>"
        "<|document|><|document|><|document|><|end|>\n"
        "<|turn|>assistant<|body|>See<|image|>here<|end|>\n"
    )
    token_counts = {
        "a.png": 768,
        "b.wav": 51,
        "c.pdf": 1536,
        "d.txt": 2,
        None: 512,
        "e.png": 256,
    }
    assert [(item.uri, item.n_tokens) for item in row.attachments] == list(
        token_counts.items()
    )
    assert all(
        row.formatted.startswith(f"<|{item.kind}|>", item.start)
        for item in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "See",
        "here",
    ]
    text_tokens = sum(
        map(vocabulary.counter(), ["user", "Compare ", "assistant", "See", "here"])
    )
    assert row.n_tokens == 6 + text_tokens + sum(token_counts.values())


def test_edge_case_turns_are_ordered_deterministically(spark, vocabulary):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, 0, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
    ]
    rows += [
        (1, 5, "assistant", long_text),
        (1, None, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    result_df = format_conversations(make_turns_df(spark, rows[::-1]), vocabulary)
    sorted_rows = result_df.orderBy(
        F.asc_nulls_last("conv_id"), "block", "segment"
    ).collect()
    assert [
        (row.conv_id, *turn)
        for row in sorted_rows
        for turn in parse_turns(row.formatted)
    ] == [(conv_id, role or "", text or "") for conv_id, _, role, text in rows]
    assert format_conversations(make_turns_df(spark, []), vocabulary).collect() == []


def test_segmenting_long_conversation_preserves_text_and_token_count(spark, vocabulary):
    turns_df = make_turns_df(
        spark,
        [(1, i, ("user", "assistant")[i % 2], generate_text(i)) for i in range(100)],
    )
    (unsegmented,) = format_conversations(turns_df, vocabulary).collect()
    segmented_df = format_conversations(
        turns_df, vocabulary, ChatFormat(block_turns=16, segment_chars=1000)
    )
    segments = segmented_df.orderBy("block", "segment").collect()
    assert max(len(segment.formatted) for segment in segments) < 1500
    assert "".join(segment.formatted for segment in segments) == unsegmented.formatted
    assert sum(segment.n_tokens for segment in segments) == unsegmented.n_tokens
