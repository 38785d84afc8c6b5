"""Tests for offset-preserving tokenisation against the reference sentencepiece implementation."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reelfold.llm.pieces import PieceModel, decode_pieces, encode_pieces
from reelfold.llm.queries import SENTENCEPIECE_MODEL_FILE, sentencepiece_encodings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns

EDGE_CASE_FRAGMENTS = [" ", "  ", "▁", "\n", "\t", "the", "ing", "\0", "<s>"]
EDGE_CASE_FRAGMENTS += [
    "ﬁ",
    "①",
    "㍿",
    "ｶﾞ",
    "e\u0301",
    "¨",
    "\u200b",
    "\u3000",
    "ＱＱ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protocol buffer field."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_varint, 0]) + payload


@pytest.fixture(scope="module")
def model_path():
    return f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL_FILE}"


@pytest.fixture(
    scope="module",
    params=["plain", "squeezing", "nfkc", "nfkc and squeezing", "user symbols"],
)
def models(request, model_path, tmp_path_factory):
    """Return a ``PieceModel`` and a reference processor with the same vocabulary for each normaliser variant."""
    nfkc = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"\x18\x01\x28\x01"
    )
    user_symbols = b"".join(
        field(1, field(1, symbol.encode()) + b"\x18\x04")
        for symbol in ("ＱＱ", "the▁ing")
    )
    overrides = {
        "plain": b"",
        "squeezing": field(3, b"\x18\x00\x20\x01"),
        "nfkc": field(3, nfkc + b"\x20\x00"),
        "nfkc and squeezing": field(3, nfkc + b"\x20\x01"),
        "user symbols": user_symbols + field(3, nfkc + b"\x20\x01"),
    }
    path = tmp_path_factory.mktemp("model") / "changed.model"
    path.write_bytes(Path(model_path).read_bytes() + overrides[request.param])
    return PieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_ids_spans_and_decoded_text_match_reference(models, texts):
    model, reference = models
    ids, starts, ends = model.encode(pa.array(texts))
    assert model.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) or "" for text in texts
    ]
    for i, text in enumerate(texts):
        expected = reference.encode(
            text, return_type="offset_mapping", return_bytes=True
        )
        actual_ids, *actual_spans = (
            column.take(np.array([i])).values.tolist() for column in (ids, starts, ends)
        )
        assert actual_ids == list(expected["ids"])
        assert list(zip(*actual_spans, strict=True)) == [
            tuple(span) for span in expected["offsets"]
        ]


def test_sample_corpus_matches_reference(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = set()
    for row in table(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_eos=True)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.add((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert (
        set(map(tuple, sentencepiece_encodings(spark, sample_dir).collect()))
        == expected
    )


def test_edge_case_rows_round_trip(spark, model_path):
    model = PieceModel(model_path)
    reference = SentencePieceProcessor(model_file=model_path)
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "ids ends decoded"
    )
    rows = decode_pieces(encode_pieces(docs_df, model, add_bos=True), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.ids == reference.encode(
            text_bytes.decode(), add_bos=True, add_eos=True
        )
        assert (
            b"".join(
                text_bytes[start:end]
                for start, end in zip(row.starts, row.ends, strict=True)
            )
            == text_bytes
        )
        assert row.decoded == text_bytes.decode().replace("▁", " ")


def test_handles_invalid_token_ids_and_empty_input(spark, model_path):
    model = PieceModel(model_path)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None],), ([-1],), ([99_999],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "",
        *[" ⁇ "] * 3,
    ]
    assert encode_pieces(documents(spark, []), model).isEmpty()
