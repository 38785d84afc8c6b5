"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Texts are normalized here to track their alignment. The ``sentencepiece`` package only segments the normalized words,
deduplicated per batch, and the pieces' byte widths are then mapped back to source offsets through the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelfold.llm.batches import RaggedArray, to_numpy, with_computed_columns
from reelfold.llm.piece_normalizer import SPACE_SYMBOL, Normalizer
from reelfold.operators.skew import ensure_parallelism

_WORDS_PER_CALL = 64

# Protobuf field numbers in a SentencePiece model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
# Later protobuf fields override earlier ones, so appending this to a model clears its character map and disables the
# dummy prefix and whitespace collapsing.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece model, loaded from a file on the driver and serialized with each task."""

    def __init__(self, path: str):
        proto = Path(path).read_bytes()
        fields = dict(_iter_proto_fields(proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_proto_fields(fields.get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "Only models that mark a space at the start of the following piece are supported"
            )
        self._library = SentencePieceProcessor(model_proto=proto)
        self._segmenter = SentencePieceProcessor(model_proto=proto + _NO_NORMALISATION)
        self.normalizer = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            _parse_user_symbols(proto),
        )
        pieces = [
            piece.replace(SPACE_SYMBOL, " ")
            for piece in self._library.id_to_piece([*range(len(self._library))])
        ]
        widths = [
            1 if self._library.is_byte(i) else len(piece.encode())
            for i, piece in enumerate(pieces)
        ]
        self._widths = np.array(widths, np.int32)
        # BPE merges cannot cross word boundaries if no piece does, and byte fallback gives every id a known width.
        is_byte_fallback_bpe = trainer_spec.get(
            _MODEL_TYPE
        ) == _BPE_MODEL_TYPE and trainer_spec.get(_BYTE_FALLBACK)
        self._by_word = is_byte_fallback_bpe and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return the piece ids of each text, with their start and end UTF-8 byte offsets."""
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data, alignments = zip(*map(self.normalizer.normalize, raw_texts), strict=True)
        normalized = RaggedArray.from_sizes(np.concatenate(data), [*map(len, data)])
        ids, widths = (
            self._segment_words(normalized)
            if self._by_word
            else self._segment_texts(normalized)
        )
        for enabled, special_id, shift in (
            (add_bos, self._library.bos_id(), 0),
            (add_eos, self._library.eos_id(), 1),
        ):
            if enabled:
                positions = ids.offsets[shift : len(texts) + shift]
                ids = RaggedArray.from_sizes(
                    np.insert(ids.values, positions, special_id), ids.sizes + 1
                )
                widths = np.insert(widths, positions, 0)
        # Each alignment has one extra entry for the end offset, so shift positions by the row index.
        alignment = np.concatenate(alignments)
        ends = np.cumsum(widths) + ids.owners()
        return (
            ids,
            RaggedArray(alignment[ends - widths], ids.offsets),
            RaggedArray(alignment[ends], ids.offsets),
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text. Out-of-range ids are treated as the unknown piece."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self._widths)),
            ids.values,
            self._library.unk_id(),
        )
        rows = np.split(valid_ids.astype(np.int32), ids.offsets[1:-1])
        return pa.array(
            [self._library.decode(row.tolist()) if len(row) else "" for row in rows],
            pa.string(),
        )

    def _segment_texts(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        pieces = self._segmenter.encode(
            _to_string_array(texts).to_pylist(), out_type=str, num_threads=1
        )
        flat_pieces = [*chain.from_iterable(pieces)]
        ids = np.array(self._segmenter.piece_to_id(flat_pieces), np.int32)
        widths = self._widths[ids]
        unk_indices = np.flatnonzero(ids == self._segmenter.unk_id())
        widths[unk_indices] = [
            len(flat_pieces[i].replace(SPACE_SYMBOL, " ").encode()) for i in unk_indices
        ]
        return RaggedArray.from_sizes(ids, [*map(len, pieces)]), widths

    def _segment_words(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        is_space = texts.values == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(
            RaggedArray(texts.values, word_offsets)
        ).dictionary_encode()
        pieces = self._segment_distinct(RaggedArray.from_texts(words.dictionary)).take(
            to_numpy(words.indices)
        )
        return (
            RaggedArray(
                pieces.values,
                pieces.offsets[np.searchsorted(word_offsets, texts.offsets)],
            ),
            self._widths[pieces.values],
        )

    def _segment_distinct(self, words: RaggedArray) -> RaggedArray:
        """Segment words in batches, concatenating them only where the word boundary is preserved."""
        boundaries = words.offsets[1:-1]
        can_concat = (words.values[boundaries] == ord(" ")) & (
            words.values[boundaries - 1] != ord(" ")
        )
        can_concat[::_WORDS_PER_CALL] = False
        data = words.values.tobytes()
        chunks = [
            data[start:stop].decode()
            for start, stop in pairwise([0, *boundaries[~can_concat], len(data)])
        ]
        ids = np.fromiter(
            chain.from_iterable(self._segmenter.encode(chunks, num_threads=1)), np.int32
        )
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self._widths[ids]), words.offsets, "right")
        )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Add ``ids, starts, ends`` to ``documents``. If ``decode`` is set, also add the round-tripped text as ``decoded``.

    Piece ``i`` covers the byte range ``[starts[i], ends[i])`` of the full ``text``. BOS and EOS have empty spans. When
    one character produces several pieces, all but the last have empty spans too. Null text is treated as empty.
    Rows are encoded independently, so duplicate rows get identical results.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = model.encode(texts, add_bos, add_eos)
        return [column.to_lists() for column in encoded] + (
            [model.decode(encoded[0])] if decode else []
        )

    sanitized_df = ensure_parallelism(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * decode
    )
    return with_computed_columns(sanitized_df, ["text"], encode_batch, schema)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column. Null lists are treated as empty, and null ids as unknown."""
    return with_computed_columns(
        df, ["ids"], partial(_decode, model=model), "decoded string"
    )


def _decode(ids: pa.Array, model: PieceModel) -> list[pa.Array]:
    return [model.decode(RaggedArray.from_lists(ids))]


def _to_string_array(rows: RaggedArray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_string(), len(rows.offsets) - 1, buffers)


def _parse_user_symbols(proto: bytes) -> list[str]:
    """Return the model's user-defined symbols.

    Pieces are field 1 of the model. Within a piece, field 1 is the text and field 3 the type (4 means user-defined).
    """
    pieces = (
        dict(_iter_proto_fields(piece))
        for number, piece in _iter_proto_fields(proto)
        if number == 1
    )
    return [piece[1].decode() for piece in pieces if piece.get(3) == 4]


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value (integer or bytes) of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += length
            yield number, message[pos - length : pos]
