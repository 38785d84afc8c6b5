"""Text analysis that converts both documents and queries to search terms.

Tokenisation runs in the JVM. Stop word removal and stemming run in a single Arrow UDF that processes each
distinct token once per batch. There is no shuffle, so frequent words cannot cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.functions import stemming
from reelfold.functions.sql_text import is_in
from reelfold.functions.text import tokens

# The default English stop word list used by search servers. Spark's built-in list is five times as long.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these they "
    "this to was will with"
).split()

MAX_STOP_WORDS = 100_000
_TOKEN_CACHE_SIZE = 500_000

# Limit worker memory: a worker holds several copies of a batch, plus about a dozen token-length arrays per slice.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_TOKENS_PER_SLICE = 200_000


@dataclass(frozen=True)
class Analyzer:
    """Lowercases and tokenises text, removes ``stop_words`` and applies ``stem`` to the remaining tokens."""

    stop_words: frozenset[str] = frozenset()
    stem: Callable[[str], str] = stemming.stem

    @classmethod
    def standard(cls) -> Analyzer:
        """Create an analyser with the default English and Russian stop words. Requires an active Spark session."""
        return cls(
            frozenset(
                [*ENGLISH_STOP_WORDS, *StopWordsRemover.loadDefaultStopWords("russian")]
            )
        )

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> Analyzer:
        """Load stop words from the ``word`` column. The list is sent to every task, so its size is validated."""
        rows = stop_words.select("word").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words")
        return cls(frozenset(row.word for row in rows))

    def is_stop(self, token_col: str) -> Column:
        """Return a boolean column that is true where ``token_col`` is a stop word."""
        return F.expr(is_in(token_col, self.stop_words))

    def terms(self, text: Column | str) -> Column:
        """Return an array of the term at each token position, with nulls in place of stop words."""
        return self.terms_of_tokens(tokens(text))

    def terms_of_tokens(self, token_lists: Column) -> Column:
        """Return the same result as ``terms`` for text that is already tokenised."""
        stop_words, stem = self.stop_words, self.stem

        @F.arrow_udf("array<string>")
        def analyze_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lengths, term_indices, terms in _dictionary_encode(
                batches, stop_words, stem
            ):
                yield pa.ListArray.from_arrays(
                    _lengths_to_offsets(lengths), terms.take(term_indices)
                )

        _limit_arrow_batch_size()
        return analyze_tokens(token_lists)

    def term_counts(self, text: Column | str) -> Column:
        """Return a struct of ``dl`` (the text's length in terms) and ``terms`` (its distinct ``(term, tf)`` pairs)."""
        stop_words, stem = self.stop_words, self.stem

        @F.arrow_udf("struct<dl:int, terms:array<struct<term:string, tf:int>>>")
        def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lengths, term_indices, terms in _dictionary_encode(
                batches, stop_words, stem
            ):
                num_rows = len(lengths)
                num_terms = max(len(terms), 1)
                row_indices = np.repeat(np.arange(num_rows), lengths)[
                    term_indices.is_valid().to_numpy(zero_copy_only=False)
                ]
                flat_indices, tf = np.unique(
                    row_indices * num_terms + term_indices.drop_null().to_numpy(),
                    return_counts=True,
                )
                pairs = pa.StructArray.from_arrays(
                    [terms.take(flat_indices % num_terms), tf.astype(np.int32)],
                    ["term", "tf"],
                )
                pairs_by_row = pa.ListArray.from_arrays(
                    _lengths_to_offsets(
                        np.bincount(flat_indices // num_terms, minlength=num_rows)
                    ),
                    pairs,
                )
                dl = np.bincount(row_indices, minlength=num_rows).astype(np.int32)
                yield pa.StructArray.from_arrays([dl, pairs_by_row], ["dl", "terms"])

        _limit_arrow_batch_size()
        return count_terms(tokens(text))

    def explode_terms(self, rows: DataFrame, text: Column | str) -> DataFrame:
        """Explode each row into one row per distinct ``term`` in its text, with the term frequency ``tf``."""
        return rows.select("*", F.inline(self.term_counts(text).terms))


def _limit_arrow_batch_size() -> None:
    """Cap Arrow batch bytes unless already configured, since a 10,000-row batch of long texts can be very large."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield slices of about ``_TOKENS_PER_SLICE`` tokens, preserving order and never splitting a token list."""
    for token_lists in batches:
        end_offsets = np.cumsum(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // _TOKENS_PER_SLICE)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(token_lists)]):
            yield token_lists[start:end]
    pa.default_memory_pool().release_unused()


def _dictionary_encode(
    batches: Iterator[pa.Array], stop_words: frozenset[str], stem: Callable[[str], str]
) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
    """For each slice, yield the token list lengths, each token's dictionary index and the term dictionary."""
    token_to_term = lru_cache(_TOKEN_CACHE_SIZE)(
        lambda token: None if token in stop_words else stem(token)
    )
    for token_lists in _slice_batches(batches):
        encoded_tokens = token_lists.flatten().dictionary_encode()
        encoded_terms = pa.array(
            map(token_to_term, encoded_tokens.dictionary.to_pylist()), pa.string()
        ).dictionary_encode()
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        yield lengths, encoded_terms.indices.take(
            encoded_tokens.indices
        ), encoded_terms.dictionary


def _lengths_to_offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
