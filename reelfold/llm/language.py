"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample passages. A text compresses best with the dictionary
that already contains its words and syllables, and the margin over the second best is the confidence score.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.llm.batches import RaggedArray, to_numpy, with_computed_columns
from reelfold.llm.frames import stratified_distinct_sample, sanitize_text
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import ensure_parallelism

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# A long text would soon act as its own dictionary, so compress it in windows and sum their sizes.
WINDOW_BYTES = 2048
_COMPRESSION_LEVEL = 6
# Zstandard stores a window uncompressed unless compression saves several bytes. This padding guarantees that
# saving, so even a one-byte difference on a very short text is measurable.
_PADDING = b" " + bytes(32)
_SYMBOLS = (string.digits + string.punctuation).replace("'", "").encode()
_LINE_BREAKS = bytes.maketrans(b"\t\n\r", b"   ")


def learn_dictionaries(
    labelled: DataFrame, sample_documents: int = 900, passages: int = 900
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` that has a text containing a letter, most frequent first.

    Each holds at most ``passages`` distinct passages, from anywhere in at most ``sample_documents`` distinct texts.
    """
    valid = labelled.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select(
        "lang", sanitize_text()
    )
    candidates = stratified_distinct_sample(valid, "lang", sample_documents).selectExpr(
        "lang",
        "population",
        f"explode(regexp_extract_all(text, '(?s).{{1,{PASSAGE_CHARS}}}', 0)) AS passage",
    )
    sample = top_k(
        candidates.distinct(), ["lang"], [F.xxhash64("passage")], passages
    ).toArrow()
    sample = sample.sort_by(
        [("population", "descending"), ("lang", "ascending"), ("rank", "ascending")]
    )
    by_language: dict[str, list[bytes]] = {}
    for language, passage in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["passage"]), strict=True
    ):
        by_language.setdefault(language, []).append(passage)
    return {language: b" ".join(parts) for language, parts in by_language.items()}


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred, score, rejected`` to ``documents``, based only on the full ``text``.

    ``score``, from 0 to 1, is the best dictionary's relative size reduction over the second best, and a document is
    ``rejected`` if it scores below ``min_margin``. Ties go to the language listed first, and a single language is
    compared against an empty dictionary. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected, as is every text if there are no dictionaries. Rows are classified independently, so duplicate rows get
    identical results.
    """
    sanitized = ensure_parallelism(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    classify_fn = partial(
        _classify, judge=_CompressionScorer(dictionaries), min_margin=min_margin
    )
    return with_computed_columns(
        sanitized,
        ["text"],
        classify_fn,
        "lang_pred string, score double, rejected boolean",
    )


class _CompressionScorer:
    """Compresses texts with every dictionary. Compressors cannot be pickled, so each task builds its own."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = list(dictionaries)
        self._contents = [*dictionaries.values(), b"", b""][: max(2, len(dictionaries))]
        self._compressors: list[zstandard.ZstdCompressor] = []

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return the compressed size in bytes per text and dictionary, excluding the common framing overhead."""
        self._compressors = self._compressors or [
            _build_compressor(content) for content in self._contents
        ]
        offsets = [range(0, len(text), WINDOW_BYTES) for text in texts]
        windows = [
            b" " + text[i : i + WINDOW_BYTES] + _PADDING
            for text, starts in zip(texts, offsets)
            for i in starts
        ]
        sizes = np.array(
            [
                [*map(len, map(compressor.compress, windows))]
                for compressor in self._compressors
            ],
            np.int64,
        )
        overhead = len(self._compressors[0].compress(_PADDING))
        return RaggedArray.from_sizes(sizes.T, [*map(len, offsets)]).sums(
            np.maximum(sizes.T - overhead, 1)
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=WINDOW_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case texts and strip digits and symbols, which would favour any dictionary that happens to contain them."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        text.translate(_LINE_BREAKS, _SYMBOLS).replace(b"  ", b" ")
        for text in lowercased
    ]


def _classify(texts: pa.Array, judge: _CompressionScorer, min_margin: float) -> list:
    sizes = judge.sizes(_normalize_texts(texts))
    rows = np.arange(len(texts))
    best = sizes[:, : max(1, len(judge.languages))].argmin(axis=1)
    best_sizes = sizes[rows, best]
    sizes[rows, best] = np.iinfo(np.int64).max
    margin = np.clip(1 - best_sizes / np.maximum(sizes.min(axis=1), 1), 0, 1)

    is_classifiable = to_numpy(
        pc.match_substring_regex(texts.fill_null(""), r"\pL")
    ) & bool(judge.languages)
    predictions = pa.array([*judge.languages, UNDETERMINED]).take(
        np.where(is_classifiable, best, len(judge.languages))
    )
    return [
        predictions,
        margin * is_classifiable,
        ~is_classifiable | (margin < min_margin),
    ]
