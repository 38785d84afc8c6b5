"""Document quality scoring with a factorisation machine.

Features are hashed words, structural statistics and caller-supplied metadata columns. The model also learns pairwise
feature interactions, so it can capture features that indicate low quality only in combination.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfold.llm.batches import (
    RaggedArray,
    concat_ranges,
    to_numpy,
    with_computed_columns,
)
from reelfold.llm.factorization import Examples, FactorizationMachine
from reelfold.llm.frames import sanitize_text
from reelfold.llm.shingles import splitmix64, hash_words
from reelfold.operators.skew import ensure_parallelism
from reelfold.workspace import materialize

WORD_BUCKETS = 1 << 16
# The first non-word buckets hold the raw statistics; binned statistics and metadata are hashed into the rest.
_OTHER_BUCKETS = 1 << 13
_LEVELS = 12

_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
    " ",
)
_KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, members in enumerate(_CHARACTER_KINDS, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)


class QualityModel(NamedTuple):
    machine: FactorizationMachine
    metadata: Sequence[Column]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    rank: int = 8,
    max_examples: int = 20_000,
    max_feature_values: int = 4_000_000,
) -> QualityModel:
    """Train a quality model on the ``doc_id, label`` rows of ``labels``, where 1 is good and 0 is bad.

    Each ``metadata`` expression is a categorical feature. The training sample is capped at ``max_examples`` labelled
    documents and ``max_feature_values`` feature values in total. Null ids and labels are ignored, and labels for
    duplicate ids are averaged. With no training examples, every document scores 0.5.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("avg(label) AS label"))
    )
    mean_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(mean_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    inputs = _select_inputs(ensure_parallelism(documents), metadata).join(
        F.broadcast(sample), "doc_id"
    )
    featurized = with_computed_columns(
        inputs,
        ["text", "metadata"],
        _extract_feature_lists,
        "features array<int>, values array<float>",
    )
    featurized = materialize(
        featurized.selectExpr(
            "xxhash64(doc_id, text) AS lot", "label", "features", "values"
        )
    )

    sizes = featurized.groupBy("lot").agg(F.expr("max(size(features)) AS size"))
    sizes = sizes.orderBy("lot").limit(max_examples).toArrow()
    selected_hashes = to_numpy(sizes["lot"])[
        np.cumsum(to_numpy(sizes["size"])) <= max_feature_values
    ]
    machine = FactorizationMachine(WORD_BUCKETS + _OTHER_BUCKETS, rank)
    if len(selected_hashes):
        rows = (
            featurized.filter(F.col("lot") <= int(selected_hashes[-1]))
            .dropDuplicates(["lot"])
            .toArrow()
            .sort_by("lot")
        )
        examples = Examples(
            RaggedArray.from_lists(rows["features"]),
            RaggedArray.from_lists(rows["values"]).values,
        )
        machine.fit(examples, to_numpy(rows["label"]))
    return QualityModel(machine, metadata)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` per row, where ``score`` is the probability of label 1 given the full text and metadata.

    Null text is treated as empty and still scored on its structural features. Null metadata is its own category. Rows
    are scored independently, so duplicate rows get the same score.
    """
    score_batch = partial(_score, machine=model.machine)
    inputs = _select_inputs(ensure_parallelism(documents), model.metadata)
    return with_computed_columns(
        inputs, ["text", "metadata"], score_batch, "score double"
    ).select("doc_id", "score")


def extract_features(texts: pa.Array, metadata: pa.Array) -> Examples:
    """Extract sparse features per text. Word weights are sqrt(relative term frequency), so they have unit L2 norm."""
    words = hash_words(texts)
    row_bucket_keys = np.sort(
        words.owners() * WORD_BUCKETS
        + (words.values % np.uint64(WORD_BUCKETS)).astype(np.int64)
    )
    starts = np.flatnonzero(np.diff(row_bucket_keys, prepend=-1))
    rows, buckets = np.divmod(row_bucket_keys[starts], WORD_BUCKETS)
    bag_of_words = RaggedArray.from_sizes(
        buckets, np.bincount(rows, minlength=len(texts))
    )
    term_freqs = np.diff(starts, append=len(row_bucket_keys)) / words.sizes[rows]

    statistics = _compute_structural_features(
        RaggedArray.from_texts(texts), words, bag_of_words, term_freqs
    )
    num_stats = statistics.shape[1]
    bin_ids = (statistics * _LEVELS).astype(np.int64) * num_stats + np.arange(num_stats)
    categories = np.hstack(
        [bin_ids, to_numpy(metadata.flatten()).reshape(len(texts), -1)]
    )
    hashed = num_stats + (
        splitmix64(categories) % np.uint64(_OTHER_BUCKETS - num_stats)
    ).astype(np.int64)
    other_ids = WORD_BUCKETS + np.hstack(
        [np.broadcast_to(np.arange(num_stats), statistics.shape), hashed]
    )
    other_values = np.hstack([statistics, np.full(hashed.shape, 0.3)])

    features = RaggedArray.from_sizes(
        np.empty(len(buckets) + other_ids.size, np.int32),
        bag_of_words.sizes + other_ids.shape[1],
    )
    values = np.empty(len(features.values), np.float32)
    word_positions = concat_ranges(features.offsets[:-1], bag_of_words.sizes)
    other_positions = features.offsets[1:, None] + np.arange(-other_ids.shape[1], 0)
    features.values[word_positions], values[word_positions] = buckets, np.sqrt(
        term_freqs
    )
    features.values[other_positions], values[other_positions] = other_ids, other_values
    return Examples(features, values)


def _compute_structural_features(
    text_bytes: RaggedArray,
    words: RaggedArray,
    bag_of_words: RaggedArray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Return one column per structural statistic, scaled from 0 to about 1. Square roots spread out small ratios."""
    kinds = np.frombuffer(
        text_bytes.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    positions = np.flatnonzero(kinds)
    row_indices = RaggedArray(
        positions, np.searchsorted(positions, text_bytes.offsets)
    ).owners()
    shape = (len(text_bytes.sizes), len(_CHARACTER_KINDS))
    char_counts = np.bincount(
        row_indices * shape[1] + kinds[positions] - 1, minlength=np.prod(shape)
    ).reshape(shape)

    repeats_previous = np.append(False, words.values[1:] == words.values[:-1])[
        : len(words.values)
    ]
    repeats_previous[words.offsets[:-1][words.sizes > 0]] = False
    length = np.maximum(text_bytes.sizes, 1)
    word_count = np.maximum(words.sizes, 1)
    return np.column_stack(
        [
            np.ones(len(length)),
            np.log2(length) / 20,
            np.log2(length / word_count) / 6,
            bag_of_words.sizes / word_count,
            np.sqrt(bag_of_words.sums(term_freqs * term_freqs)),
            np.sqrt(words.sums(repeats_previous) / word_count),
            np.sqrt(char_counts / length[:, None]),
        ]
    )


def _select_inputs(documents: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    hashes = F.array(
        *(F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    )
    return documents.select(
        "doc_id", sanitize_text(), hashes.cast("array<bigint>").alias("metadata")
    )


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> list[pa.Array]:
    features, values = extract_features(texts, metadata)
    return [features.to_lists(), RaggedArray(values, features.offsets).to_lists()]


def _score(
    texts: pa.Array, metadata: pa.Array, machine: FactorizationMachine
) -> list[np.ndarray]:
    return [machine.probabilities(extract_features(texts, metadata))]
