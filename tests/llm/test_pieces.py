"""Tests for the tokenizer's automaton and Viterbi search against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from farelake.llm.jobs import (
    document_piece_ids,
    load_corpus_piece_model,
    read_corpus_table,
)
from farelake.llm.pieces import (
    PieceEncoder,
    load_piece_model,
    with_decoded_text,
    with_piece_ids,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "aa",
    " ",
    "   ",
    "\n",
    "-",
    "==",
    "'s",
    "é",
    "ка",
    "7",
    "😀",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return load_corpus_piece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=TEXTS)
def test_encode_and_decode_match_sentencepiece(model, encoder, library, text):
    ids = encoder.encode(text).tolist()
    assert ids == library.encode(text)
    assert model.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "▁", "\n "])
def test_tie_breaking_on_repeated_text_matches_sentencepiece(encoder, library, unit):
    for length in [*range(1, 40), 5000]:
        assert encoder.encode(unit * length).tolist() == library.encode(unit * length)


def test_unigram_viterbi_path_matches_sentencepiece(model, tmp_path):
    proto = ModelProto.FromString(model.serialized)
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        # Assign synthetic scores for this test.
        piece.score = -rng.uniform(3, 14)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram_model = load_piece_model(str(tmp_path / "unigram.model"))
    text = generate_text(1, 500) + " unbelievable\ninternationalisation, 😀!"
    expected = SentencePieceProcessor(model_proto=unigram_model.serialized).encode(text)
    assert PieceEncoder(unigram_model).encode(text).tolist() == expected


def test_rejects_unsupported_model_type(model, tmp_path):
    proto = ModelProto.FromString(model.serialized)
    proto.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "word.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="unigram or BPE"):
        load_piece_model(str(tmp_path / "word.model"))


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = with_piece_ids(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), model
    )
    assert_same_rows(
        with_decoded_text(encoded_df, model).select("doc_id", "decoded", "piece_ids"),
        [
            (i, t, None if t is None else library.encode(t))
            for i, t, *_ in EDGE_CASE_DOCUMENTS
        ],
    )
    assert with_piece_ids(documents(spark, []), model).collect() == []


def test_decodes_control_byte_and_invalid_ids(spark, model, library):
    word_id, space_id, invalid_byte_id = library.encode("cab")[0], *(
        model.byte_ids[b] for b in (0x20, 0xFF)
    )
    id_sequences = [
        [1, word_id, 2],
        [space_id, word_id],
        [invalid_byte_id],
        [word_id, None, -1, 10**6],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_sequences], "piece_ids array<int>")
    decoded = [row.decoded for row in with_decoded_text(df, model).collect()]
    assert decoded == library.decode([*id_sequences[:3], [word_id, 0, 0, 0]])


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_dir, library):
    texts = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(i, ids := library.encode(text), len(ids), True) for i, text in texts]
    assert_same_rows(document_piece_ids(spark, sample_dir), expected)
