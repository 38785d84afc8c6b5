"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

Based on Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016). MinHash estimates Jaccard similarity, which says little
about containment unless both set sizes are known. Items are therefore partitioned by size, and for each partition a
document is split into windows the size of the partition's largest item. If a document contains a fraction ``t`` of an
item's ``q`` shingles, some window of ``w`` shingles matches the item's MinHash value with probability at least
``t * q / (q + w - 1)``, regardless of document length or shingle positions. This bound determines the number of hash
functions for each partition. Every candidate is verified against the exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.llm.batches import (
    RaggedArray,
    map_batches,
    concat_ranges,
    slice_batches,
    to_numpy,
)
from reelfold.llm.frames import document_key, filter_documents_by_key, sanitize_text
from reelfold.llm.shingles import (
    to_sorted_sets,
    compute_minhashes,
    generate_permutation_multipliers,
    hash_shingles,
    hash_words,
)
from reelfold.operators.merging import union_all
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.workspace import materialize

THRESHOLD = 0.5
SHINGLE_WORDS = 5
RECALL = 0.9999
BLOCK_BYTES = 8 << 20
_BYTES_PER_SIGNATURE = 256
_FILTER_BITS = 22
_MATCHES_SCHEMA = "item_id array<bigint>, containment array<double>"


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` wherever a document contains at least ``threshold`` of an item's shingles.

    Case and punctuation are ignored. ``recall`` is the minimum probability of finding a pair exactly at the
    threshold. Items are sent to the executors in blocks of about ``BLOCK_BYTES``, so matching needs no text shuffle.

    Items with fewer than ``shingle_words`` words are too short to indicate a leak and never match; nor do null texts or
    items with a null id. Documents are searched regardless of their id. Duplicate rows produce duplicate pairs.
    """
    block_results = _search_blocks(documents, items, threshold, shingle_words, recall)
    return _explode_leaks(block_results).select("key.doc_id", "item_id", "containment")


def flag_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, containment`` for every row of ``documents``.

    ``item_id`` is the item with the highest containment, with ties broken by lowest id. Clean documents have a null
    ``item_id`` and a ``containment`` of 0. Each row's text is checked independently. See ``find_leaks`` for the options.
    """
    block_results = _search_blocks(documents, items, **options)
    leaks = (
        _explode_leaks(block_results)
        .groupBy("key")
        .agg(
            F.expr("count(DISTINCT item_id) AS n_items"),
            F.expr("min_by(item_id, struct(-containment, item_id)) AS item_id"),
            F.expr("max(containment) AS containment"),
        )
    )
    return skew_join(block_results[0].select("key"), leaks, "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "item_id",
        "ifnull(containment, 0) AS containment",
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item. A clean row is kept even if it shares an id with a contaminated one."""
    leaks = _explode_leaks(_search_blocks(documents, items, **options))
    return filter_documents_by_key(
        documents, leaks.select("key").distinct(), "left_anti"
    )


def required_hash_count(
    item_sizes: np.ndarray, window_size: int, threshold: float, recall: float
) -> int:
    """Return the number of MinHash functions needed to reach ``recall``, given item and window sizes in shingles."""
    collision_prob = (threshold * item_sizes / (item_sizes + window_size - 1)).min()
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


class ContainmentIndex:
    """Index over one block of items, storing their shingle sets and size-partitioned MinHash values."""

    def __init__(self, items: pa.Table, threshold: float, width: int, recall: float):
        words = hash_words(items["text"].combine_chunks(), split_at_punctuation=True)
        eligible_indices = np.flatnonzero(words.sizes >= width)
        self.threshold, self.width = threshold, width
        self.ids = to_numpy(items["item_id"])[eligible_indices]
        self.sets = to_sorted_sets(hash_shingles(words.take(eligible_indices), width))
        size_buckets = np.ceil(np.log2(self.sets.sizes))
        indices_by_bucket = [
            np.flatnonzero(size_buckets == bucket) for bucket in np.unique(size_buckets)
        ]
        self.partitions = [
            _SizePartition(indices, self.sets.take(indices), threshold, recall)
            for indices in indices_by_bucket
        ]

    def contained(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, matching item ids and containment scores for each text that has candidates."""
        shingles = hash_shingles(
            hash_words(texts, split_at_punctuation=True), self.width
        )
        partition_hits = [
            partition.collisions(shingles) for partition in self.partitions
        ]
        for row in np.flatnonzero(sum(hits.sizes for hits in partition_hits)):
            row_indices = np.array([row])
            postings = [
                partition.items.take(hits.take(row_indices).values).values
                for partition, hits in zip(self.partitions, partition_hits)
            ]
            candidates = np.unique(np.concatenate(postings))
            doc_shingles = np.sort(shingles.take(row_indices).values)
            item_shingles = self.sets.take(candidates)
            is_in_doc = (
                doc_shingles[
                    np.searchsorted(doc_shingles, item_shingles.values)
                    % len(doc_shingles)
                ]
                == item_shingles.values
            )
            containment = item_shingles.sums(is_in_doc) / item_shingles.sizes
            meets_threshold = containment >= self.threshold
            yield row, self.ids[candidates[meets_threshold]], containment[
                meets_threshold
            ]


class _SizePartition:
    """Inverted index from MinHash values to items whose sizes are within a factor of two of each other."""

    def __init__(
        self,
        item_indices: np.ndarray,
        shingle_sets: RaggedArray,
        threshold: float,
        recall: float,
    ):
        self.window = int(shingle_sets.sizes.max())
        self.hashes = required_hash_count(
            shingle_sets.sizes, self.window, threshold, recall
        )
        keys = (
            compute_minhashes(shingle_sets, self.hashes)
            + (np.arange(self.hashes) << 32)
        ).ravel()
        self.keys, counts = np.unique(keys, return_counts=True)
        self.items = RaggedArray.from_sizes(
            item_indices[np.argsort(keys) // self.hashes].astype(np.int32), counts
        )
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys % len(self.filter)] = True

    def collisions(self, shingles: RaggedArray) -> RaggedArray:
        """For each text, return the indices of the ``keys`` that match a MinHash value of any of its windows."""
        window_counts = -(-shingles.sizes // self.window)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = shingles.offsets[text_indices] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        # One column per window. Each text's last window is padded with its last shingle.
        positions = np.minimum(
            starts + np.arange(self.window)[:, None],
            shingles.offsets[text_indices + 1] - 1,
        )
        values = shingles.values.astype(np.uint32)[positions]
        pairs = []
        for hash_index, multiplier in enumerate(
            generate_permutation_multipliers(self.hashes)
        ):
            minhashes = (values * multiplier).min(axis=0)
            candidate_windows = np.flatnonzero(
                self.filter[minhashes & (len(self.filter) - 1)]
            )
            keys = minhashes[candidate_windows].astype(np.int64) + (hash_index << 32)
            key_indices = np.searchsorted(self.keys, keys) % len(self.keys)
            pairs.append(
                (text_indices[candidate_windows] * len(self.keys) + key_indices)[
                    self.keys[key_indices] == keys
                ]
            )
        rows, key_indices = np.divmod(np.unique(np.concatenate(pairs)), len(self.keys))
        return RaggedArray.from_sizes(
            key_indices, np.bincount(rows, minlength=len(window_counts))
        )


def _search_blocks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> list[DataFrame]:
    """Return one DataFrame per item block, with each document's ``key`` and its matches as ``item_id, containment`` arrays."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    texts = ensure_parallelism(
        documents.select(document_key().alias("key"), sanitize_text())
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_MATCHES_SCHEMA)])
    items = items.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("bigint"), sanitize_text()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_SIGNATURE)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    block_results = []
    for block in range(num_blocks):
        block_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        index = ContainmentIndex(block_items, threshold, shingle_words, recall)
        block_results.append(
            materialize(map_batches(texts, partial(_search, index=index), schema))
        )
    return block_results


def _explode_leaks(block_results: list[DataFrame]) -> DataFrame:
    return union_all(block_results).selectExpr(
        "key", "inline(arrays_zip(item_id, containment))"
    )


def _search(
    batches: Iterator[pa.RecordBatch], index: ContainmentIndex
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        item_ids = [None] * len(batch)
        containments = [None] * len(batch)
        for row, *matches in index.contained(batch["text"]):
            item_ids[row], containments[row] = matches
        match_columns = [
            pa.array(item_ids, pa.list_(pa.int64())),
            pa.array(containments, pa.list_(pa.float64())),
        ]
        yield pa.record_batch(
            [batch["key"], *match_columns], names=["key", "item_id", "containment"]
        )
