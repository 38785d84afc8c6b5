"""Score documents with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. The vocabulary
is open and includes every training word. A word's probability is factored as ``P(symbol | previous two symbols) *
P(word | symbol)``. The first factor is the log-bilinear model, in which each frequent word has its own symbol and other
words are bucketed by suffix. The second uses add-one smoothed counts over the whole corpus, reserving one count for an
unseen word in every bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.llm.batches import (
    BATCH_BYTES,
    RaggedArray,
    map_batches,
    slice_batches,
    to_numpy,
    with_computed_columns,
)
from reelfold.llm.frames import sanitize_text
from reelfold.llm.log_bilinear import LogBilinear, train_and_average
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.workspace import materialize

# Maximum number of common words whose counts are serialized with each task. Other counts are looked up with a join.
CARRIED_WORDS = 1 << 18
_MAX_VOCAB_WORD_BYTES = 32
_SUFFIX_CHARS = 2
_SLICE_BYTES = 4 << 20
# Training runs for one epoch. Per-partition models are averaged at these cumulative fractions of the documents.
_AVERAGING_SCHEDULE = (0.1, 0.4, 1.0)


class Vocabulary(NamedTuple):
    """The in-memory vocabulary that is serialized with each task.

    ``words`` and ``counts`` are sorted by descending count, and the first ``frequent`` words have their own symbols.
    These are followed by one symbol per suffix in ``endings`` and a fallback symbol for all other words. ``mass`` is
    the sum of add-one smoothed counts for each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    frequent: int
    endings: pa.Array
    mass: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens that are not in ``words``."""
        encoded = tokens.dictionary_encode()
        rank = to_numpy(
            pc.index_in(encoded.dictionary, self.words).fill_null(len(self.words))
        )
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(encoded.dictionary, -_SUFFIX_CHARS), self.endings
        )
        symbols = np.where(
            rank < self.frequent,
            rank,
            self.frequent + to_numpy(suffix_ids.fill_null(len(self.endings))),
        )
        indices = to_numpy(encoded.indices)
        return symbols[indices], np.append(self.counts, 0)[rank][indices]


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` holds ``token, count`` for all ``distinct`` tokens, and sums to ``total``."""

    counts: DataFrame
    total: int
    distinct: int
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    documents: DataFrame,
    frequent_words: int = 768,
    max_suffixes: int = 255,
    dimensions: int = 16,
    lr: float = 0.2,
) -> LanguageModel:
    """Count and train on all tokens in ``text``. Null text is treated as empty, and the input may have no rows."""
    texts = documents.select(sanitize_text())
    partial_counts = map_batches(
        ensure_parallelism(texts), _count_tokens, "token string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.expr("sum(count) AS count"))
    )

    bin_expr = "floor(8 * log2(count))"
    bins = sorted(
        counts.groupBy(F.expr(bin_expr)).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    distinct = sum(row[1] for row in bins)
    total = sum(row[2] for row in bins)
    top_bins = [
        row[0]
        for row, n_words in zip(bins, accumulate(row[1] for row in bins))
        if n_words <= CARRIED_WORDS
    ]
    top_counts = counts.filter(
        F.expr(bin_expr).isin(top_bins)
        & (F.octet_length("token") <= _MAX_VOCAB_WORD_BYTES)
    )
    vocabulary = _vocabulary(
        counts, top_counts.toArrow(), total + distinct, frequent_words, max_suffixes
    )

    network = LogBilinear(vocabulary.mass / vocabulary.mass.sum(), dimensions)
    train_vocab = vocabulary._replace(
        words=vocabulary.words.take(np.arange(vocabulary.frequent)),
        counts=vocabulary.counts[: vocabulary.frequent],
    )
    split_key = F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000
    for step, (start, stop) in enumerate(pairwise([0, *_AVERAGING_SCHEDULE])):
        split_df = texts.filter((start <= split_key) & (split_key < stop))
        network = train_and_average(
            network,
            split_df,
            partial(_encode_symbols, vocabulary=train_vocab),
            lr / 2**step,
        )
    return LanguageModel(counts, total, distinct, vocabulary, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id, n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the model's log10 probability, and ``base_score`` is that of an add-one smoothed unigram baseline.
    ``n_known`` counts the tokens seen in training. Null or empty text is scored as a single EOS token. Rows are scored
    independently, even if their ids are null or duplicated.
    """
    texts = ensure_parallelism(documents.select("doc_id", sanitize_text()))
    schema = "n_tokens bigint, n_known bigint, log_counts double, log_symbols double, others array<string>"
    scored = with_computed_columns(
        texts, ["text"], _Scorer(model.vocabulary, model.network), schema, _SLICE_BYTES
    )
    scored = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    tail_counts = skew_join(
        scored.selectExpr("row", "explode(others) AS token"), model.counts, "token"
    ).groupBy("row")
    tail_counts = tail_counts.agg(
        F.expr("count(*) AS more_known"), F.expr("sum(log10(count + 1)) AS more_counts")
    )
    log_counts = F.expr("log_counts + ifnull(more_counts, 0)")
    score = log_counts + F.col("log_symbols")
    return scored.join(tail_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + ifnull(more_known, 0) AS n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.total + model.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on whitespace. The empty string left after trailing whitespace serves as the EOS token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        yield pa.record_batch(
            _tokens(batch["text"]).flatten().value_counts().flatten(),
            names=["token", "count"],
        )


def _vocabulary(
    counts: DataFrame,
    top_counts: pa.Table,
    total_mass: int,
    frequent_words: int,
    max_suffixes: int,
) -> Vocabulary:
    top_counts = top_counts.sort_by([("count", "descending"), ("token", "ascending")])
    words = top_counts["token"].combine_chunks().cast(pa.string())
    word_counts = to_numpy(top_counts["count"])
    frequent_df = counts.sparkSession.createDataFrame(
        top_counts.slice(0, frequent_words).select(["token"])
    )
    suffix_df = counts.join(F.broadcast(frequent_df), "token", "left_anti")
    suffix_df = suffix_df.groupBy(
        F.expr(f"right(token, {_SUFFIX_CHARS}) AS ending")
    ).agg(F.expr("sum(count + 1) AS mass"))
    top_suffixes = (
        suffix_df.orderBy(F.desc("mass"), "ending").limit(max_suffixes).collect()
    )

    word_mass = word_counts[:frequent_words] + 1
    suffix_mass = [row.mass for row in top_suffixes]
    suffix_mass.append(total_mass - word_mass.sum() - sum(suffix_mass))
    mass = np.concatenate([word_mass, np.array(suffix_mass) + 1])
    return Vocabulary(
        words,
        word_counts,
        len(word_mass),
        pa.array([row.ending for row in top_suffixes], pa.string()),
        mass,
    )


def _encode_symbols(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[RaggedArray]:
    for batch in slice_batches(batches, "text"):
        tokens = _tokens(batch["text"])
        yield RaggedArray(
            vocabulary.look_up(tokens.flatten())[0], to_numpy(tokens.offsets)
        )


class _Scorer:
    """Computes partial scores from the in-memory vocabulary and lists the tokens whose counts require a join."""

    def __init__(self, vocabulary: Vocabulary, network: LogBilinear):
        self._vocabulary = vocabulary
        self._network = network
        self._log_probabilities = None

    def __call__(self, texts: pa.Array) -> list:
        self._log_probabilities = self._log_probabilities or self._network.scorer()
        tokens = _tokens(texts)
        symbols, counts = self._vocabulary.look_up(tokens.flatten())
        rows = RaggedArray(symbols, to_numpy(tokens.offsets).astype(np.int64))
        log_symbols = (
            self._log_probabilities(rows) / math.log(10)
            - np.log10(self._vocabulary.mass)[symbols]
        )
        n_known = rows.sums(counts > 0)
        tail_tokens = RaggedArray.from_sizes(
            tokens.flatten().filter(counts == 0), rows.sizes - n_known
        )
        return [
            rows.sizes,
            n_known,
            rows.sums(np.log10(counts + 1)),
            rows.sums(log_symbols),
            tail_tokens.to_lists(),
        ]
