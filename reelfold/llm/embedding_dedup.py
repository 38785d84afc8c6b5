"""Near-duplicate detection for embeddings using a pivot-permutation index.

Based on Amato, Gennaro and Savino, "MI-File" (2014), and Tellez, Chávez and Navarro, "Succinct nearest neighbor
search" (2013). Similar vectors rank a set of pivots in nearly the same order, so each vector is indexed by its nearest
pivots. Two vectors are a candidate pair if they have ``shared`` of those pivots in common. Each combination of that
many pivots has its own posting list, equal to the intersection of the single-pivot lists, so lists stay short as the
table grows. A pair is verified only in the posting list of its lowest-numbered shared pivots.

Any near-duplicate cluster large enough to matter appears in the sample and gets a pivot at its centroid. Vectors
within half the threshold angle of a well-separated pivot form a clique, and have no links to another pivot's clique.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfold.llm.batches import RaggedArray, to_numpy, with_computed_columns
from reelfold.llm.frames import stratified_distinct_sample, fingerprint
from reelfold.llm.linking import (
    HOST,
    IN_CLIQUE,
    assign_duplicate_classes,
    assign_tiles,
    link_cliques,
    link_tiles,
    collapse_exact_duplicates,
)
from reelfold.workspace import materialize

BLOCK_VECTORS = 1024
QUERY_COMPONENTS = 1 << 22
_SLICE_COMPONENTS = 1 << 17
_SIGN_BITS = 128
_VALID_VECTOR_SQL = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


class PivotIndex(NamedTuple):
    """Index parameters. Raising ``pivots`` or ``shared`` shortens posting lists; raising ``nearest`` improves recall."""

    pivots: int = 1024
    nearest: int = 7
    shared: int = 3
    sample_size: int = 4096


class Pivots(NamedTuple):
    """Unit pivot ``vectors``. ``apart`` flags those more than twice the threshold angle from every other pivot."""

    vectors: np.ndarray
    apart: np.ndarray


def find_embedding_near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding, label`` row of ``vectors``.

    Rows with the same label and dimension are linked if the index pairs them and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and that row
    is marked ``kept``. Pivots come from at most ``index.sample_size`` vectors per dimension; every row is indexed.

    Rows with a null id or label, and vectors that are null, empty, all zero or contain a null or non-finite value,
    have no links and are kept. Repeated rows count as exact duplicates. Empty input produces empty output.
    """
    items = _fingerprint_vectors(vectors)
    nodes = collapse_exact_duplicates(items)
    sample = stratified_distinct_sample(
        nodes.select("length", "embedding"), "length", index.sample_size
    )
    sample = (
        sample.select("embedding", F.xxhash64("embedding").alias("lot"))
        .toArrow()
        .sort_by("lot")
    )
    pivots = {
        unit_vectors.shape[1]: choose_pivots(unit_vectors, index.pivots, threshold)
        for _, unit_vectors in _group_by_dimension(sample["embedding"])
    }
    index_fn = partial(
        _compute_index_entries, pivots=pivots, count=index.nearest, threshold=threshold
    )
    index_schema = "pivots array<int>, central boolean, signs bigint, more_signs bigint"
    indexed = materialize(
        with_computed_columns(
            nodes, ["embedding"], index_fn, index_schema, _SLICE_COMPONENTS
        )
    )

    bucket_keys = [
        "label",
        "length",
        *(f"pivot_{slot}" for slot in range(index.shared)),
    ]
    subsets = [
        ", ".join(
            f"pivots[{position}] AS pivot_{slot}"
            for slot, position in enumerate(subset)
        )
        for subset in combinations(range(index.nearest), index.shared)
    ]
    postings = indexed.withColumn("pivots", F.sort_array("pivots")).selectExpr(
        "label",
        "length",
        f"inline(array({', '.join(f'struct({subset})' for subset in subsets)}))",
        "node",
        f"1 / {BLOCK_VECTORS} AS load",
        f"if(central, {IN_CLIQUE}, {HOST}) AS standing",
    )
    payload = indexed.select("node", "id", "copies", "embedding", "pivots")
    assignments = assign_tiles(postings, bucket_keys).join(
        indexed.select("node", "signs", "more_signs"), "node"
    )
    tiled_nodes = _prefilter_candidates(
        assignments, [*bucket_keys, "tile"], threshold
    ).join(payload, "node")
    verify_fn = partial(
        _verify_pairs,
        threshold=threshold,
        shared=index.shared,
        last_pivot=bucket_keys[-1],
    )
    cliques = indexed.filter("central").withColumn("pivot", F.col("pivots")[0])
    links = link_tiles(tiled_nodes, bucket_keys, verify_fn).union(
        link_cliques(cliques, ["label", "length", "pivot"])
    )
    return assign_duplicate_classes(items, nodes, links).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )


def measure_recall(
    vectors: DataFrame, results: DataFrame, threshold: float = 0.98, every: int = 50
) -> float:
    """Return the fraction of true links found in ``results`` for vectors whose id is divisible by ``every``.

    Ground truth is computed by brute force, comparing these query vectors with all rows in blocks of about
    ``QUERY_COMPONENTS`` values. Recall is 1 if there are no true links.
    """
    valid = _fingerprint_vectors(vectors).filter("fingerprint IS NOT NULL")
    valid = valid.select(
        "id", "length", "embedding", F.xxhash64("label").alias("label")
    )
    queries = materialize(valid.filter(f"id % {every} = 0"))
    num_queries, num_components = queries.selectExpr(
        "count(*)", "ifnull(sum(length), 0)"
    ).first()
    num_blocks = math.ceil(num_components / QUERY_COMPONENTS)
    true_links = -num_queries
    for block in range(num_blocks):
        batch = queries.filter(
            F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block
        ).toArrow()
        labels = to_numpy(batch["label"])
        by_dim = {
            group.shape[1]: (group, labels[rows])
            for rows, group in _group_by_dimension(batch["embedding"])
        }
        count_fn = partial(_count_similar_queries, queries=by_dim, threshold=threshold)
        link_counts = with_computed_columns(
            valid, ["embedding", "label"], count_fn, "links bigint", _SLICE_COMPONENTS
        )
        true_links += link_counts.agg(F.sum("links")).first()[0]
    query_results = results.join(
        queries.selectExpr("id AS vec_id"), "vec_id", "left_semi"
    )
    return (
        query_results.agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def choose_pivots(sample: np.ndarray, count: int, threshold: float) -> Pivots:
    """Choose ``count`` pivots: well-separated cluster centroids from ``sample``, padded with random vectors.

    If one near-duplicate cluster held many pivots, its members would rank them randomly and have few in common.
    """
    cos_double_angle = math.cos(min(2 * math.acos(threshold), math.pi))
    pivots = _l2_normalize(
        np.random.default_rng(0).standard_normal((count, sample.shape[1]))
    )
    num_chosen = 0
    for vector in sample:
        if (
            num_chosen < count
            and not (pivots[:num_chosen] @ vector >= max(cos_double_angle, 0.5)).any()
        ):
            pivots[num_chosen] = _l2_normalize(
                vector + sample[sample @ vector >= threshold].sum(axis=0, keepdims=True)
            )
            num_chosen += 1
    return Pivots(pivots, (pivots @ pivots.T >= cos_double_angle).sum(axis=1) == 1)


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(F.expr(_VALID_VECTOR_SQL), fingerprint("label", "embedding")).alias(
            "fingerprint"
        ),
        "label",
        F.size("embedding").alias("length"),
        "embedding",
    )


def _count_similar_queries(
    embeddings: pa.Array,
    labels: pa.Array,
    queries: dict[int, tuple[np.ndarray, np.ndarray]],
    threshold: float,
) -> list[np.ndarray]:
    counts = np.zeros(len(embeddings), np.int64)
    for rows, unit_vectors in _group_by_dimension(embeddings):
        query_vectors, query_labels = queries.get(unit_vectors.shape[1], ((), ()))
        for start in range(0, len(query_vectors), BLOCK_VECTORS):
            block = slice(start, start + BLOCK_VECTORS)
            same_label = to_numpy(labels)[rows, None] == query_labels[block]
            counts[rows] += (
                same_label & (unit_vectors @ query_vectors[block].T >= threshold)
            ).sum(axis=1)
    return [counts]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Rescaling by a power of two first prevents overflow on extreme values."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _group_by_dimension(embeddings: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each embedding dimension."""
    vectors = RaggedArray.from_lists(embeddings)
    groups = [np.flatnonzero(vectors.sizes == dim) for dim in np.unique(vectors.sizes)]
    return [
        (rows, _l2_normalize(vectors.take(rows).values.reshape(len(rows), -1)))
        for rows in groups
    ]


def _compute_index_entries(
    embeddings: pa.Array, pivots: dict[int, Pivots], count: int, threshold: float
) -> list:
    """Return each vector's ``count`` nearest pivots in order, whether it is in the first's clique, and its SimHash."""
    cos_half_angle = math.cos(math.acos(threshold) / 2) + 1e-9
    nearest = np.empty((len(embeddings), count), np.int32)
    in_clique = np.empty(len(embeddings), bool)
    sign_bits = np.empty((len(embeddings), 2), np.int64)
    for rows, unit_vectors in _group_by_dimension(embeddings):
        hyperplanes = np.random.default_rng(1).standard_normal(
            (unit_vectors.shape[1], _SIGN_BITS)
        )
        sign_bits[rows] = np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(
            np.int64
        )
        pivot_vectors, is_separated = pivots[unit_vectors.shape[1]]
        cosines = unit_vectors @ pivot_vectors.T
        in_clique[rows] = (cosines.max(axis=1) > cos_half_angle) & is_separated[
            cosines.argmax(axis=1)
        ]
        for rank in range(count):
            nearest[rows, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(rows)), best] = -np.inf
    return [
        RaggedArray(nearest.ravel(), count * np.arange(len(nearest) + 1)).to_lists(),
        in_clique,
        *sign_bits.T,
    ]


def _prefilter_candidates(
    assignments: DataFrame, tile_keys: list[str], threshold: float
) -> DataFrame:
    """Filter tile assignments by SimHash Hamming distance before the embeddings are joined in.

    In a large table, most candidates share pivots by chance. A random hyperplane separates two vectors with
    probability angle / pi. A pair at the threshold exceeds the distance limit less than once in 100,000 times.
    """
    flip_prob = math.acos(threshold) / math.pi
    max_distance = (
        math.ceil(
            _SIGN_BITS * flip_prob
            + 5 * math.sqrt(_SIGN_BITS * flip_prob * (1 - flip_prob))
        )
        + 1
    )
    distance_sql = (
        "bit_count(other.signs ^ signs) + bit_count(other.more_signs ^ more_signs)"
    )
    tile_members = F.collect_list(F.struct("node", "signs", "more_signs")).over(
        Window.partitionBy(*tile_keys)
    )
    has_candidate_sql = f"exists(others, other -> other.node != node AND {distance_sql} <= {max_distance})"
    return (
        assignments.withColumn("others", tile_members)
        .filter(has_candidate_sql)
        .select(*tile_keys, "side", "node")
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return to_numpy(lists.flatten()).reshape(len(lists), -1)


def _verify_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    threshold: float,
    shared: int,
    last_pivot: str,
) -> np.ndarray:
    """Return a mask of the similar pairs whose lowest-numbered shared pivots are exactly this posting list's key."""
    unit_vectors = _l2_normalize(_to_matrix(left["embedding"]))
    is_similar = (
        unit_vectors
        @ (
            unit_vectors
            if right is left
            else _l2_normalize(_to_matrix(right["embedding"]))
        ).T
        >= threshold
    )
    if right is left:
        np.fill_diagonal(is_similar, False)
    if not is_similar.any():
        return is_similar
    side_pivots = [_to_matrix(side["pivots"]) for side in (left, right)]
    prefix = np.unique(side_pivots[0][side_pivots[0] <= left[last_pivot][0].as_py()])
    left_mask, right_mask = (
        (pivots[:, :, None] == prefix).any(axis=1).astype(np.float32)
        for pivots in side_pivots
    )
    return is_similar & (left_mask @ right_mask.T == shared)
