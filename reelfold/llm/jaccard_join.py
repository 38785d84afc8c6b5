"""Self-join of documents on the Jaccard similarity of their word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each distinct text gets a
signature of MinHash tokens. A *run* partitions all signatures on a sampled token, then recursively partitions each
bucket on a token sampled for that bucket, so two texts stay together as long as their sampled tokens match. Once a
bucket is small, recursion stops and it is searched by brute force. Runs are repeated until a pair at the threshold is
found with the target probability. Every link is then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.llm.batches import (
    RaggedArray,
    map_batches,
    concat_ranges,
    slice_batches,
    to_numpy,
    with_computed_columns,
)
from reelfold.llm.frames import (
    document_key,
    fingerprint,
    filter_documents_by_key,
    sanitize_text,
)
from reelfold.llm.linking import (
    GUEST,
    HOST,
    IN_CLIQUE,
    assign_duplicate_classes,
    assign_tiles,
    min_per_component,
    link_cliques,
    link_tiles,
    map_groups,
    collapse_exact_duplicates,
)
from reelfold.llm.shingles import (
    to_sorted_sets,
    compute_minhashes,
    splitmix64,
    hash_shingles,
    hash_words,
)
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.workspace import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.99
SIGNATURE_TOKENS = 128
# Recursion depths at which bucket sizes are checked. Nearly all buckets are still large before the first.
DEPTHS = (4, 6, 8)
SMALL_BUCKET = 64
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20
_LARGE_BUCKET_BLOCKS = 0.25
_CENTRE_SAMPLE_SIZE = 9
_RARE_SHINGLE_THRESHOLD = 4
_COLUMNS_PER_PRODUCT = 2048


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, kept`` for every row of ``documents``.

    Two rows are linked if their shingle sets (n-grams of ``shingle_words`` lower-cased words) have a Jaccard
    similarity of at least ``threshold``. ``class_id`` is the minimum id in the connected component, and that row is
    marked ``kept``. ``recall`` is the probability of finding the worst-case pair: one exactly at the threshold in
    the largest bucket.

    A text shorter than a shingle counts as one shingle. Rows with a null id, or a text that is null or has no words,
    have no links and are kept. Repeated rows count as exact duplicates. Empty input produces empty output.
    """
    return _cluster_documents(documents, threshold, shingle_words, recall).select(
        "key.doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return the rows that ``jaccard_join`` keeps, deduplicating rows with the same non-null id and text.

    Different texts that share an id are evaluated independently.
    """
    clustered = _cluster_documents(documents, threshold, shingle_words, recall).filter(
        "key.doc_id IS NOT NULL"
    )
    duplicates = materialize(
        clustered.groupBy("key", "kept").count().filter("count > 1 OR NOT kept")
    )
    unique = filter_documents_by_key(documents, duplicates, "left_anti")
    repeated = duplicates.filter("kept")
    if repeated.isEmpty():
        return unique
    return unique.union(
        filter_documents_by_key(documents, repeated, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _cluster_documents(
    documents: DataFrame, threshold: float, shingle_words: int, recall: float
) -> DataFrame:
    """Return ``key, n_links, class_id, kept`` for every row, where ``key`` is its ``document_key``."""
    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    texts = texts.withColumn("fingerprint", fingerprint("text"))
    minhash_fn = partial(_compute_signatures, width=shingle_words)
    keyed = ensure_parallelism(texts).withColumn("key", document_key())
    signatures = with_computed_columns(
        keyed, ["text"], minhash_fn, "size bigint, tokens binary"
    )
    fingerprint_sql = (
        "if(size > 0 AND doc_id IS NOT NULL, fingerprint, NULL) AS fingerprint"
    )
    items = materialize(
        signatures.selectExpr("doc_id AS id", "key", fingerprint_sql, "size", "tokens")
    )
    nodes = collapse_exact_duplicates(items)

    cells = _find_candidate_cells(
        nodes, threshold, required_run_count(threshold, recall)
    )
    load = F.expr(f"least(1, greatest(1 / {BLOCK_TEXTS}, size / {BLOCK_SHINGLES}))")
    candidates = cells.join(nodes.drop("tokens"), "node").withColumns(
        {"home": F.array_min("cells"), "load": load}
    )
    canonical_cols = {
        "doc_id": F.col("id"),
        "key": F.col("key").withField("doc_id", F.col("id")),
    }
    candidates = materialize(candidates.withColumns(canonical_cols))
    node_texts = skew_join(
        filter_documents_by_key(texts, candidates, "left_semi"),
        candidates,
        ["doc_id", "fingerprint"],
    )
    node_texts = materialize(
        node_texts.select(
            "node", "id", "copies", "home", "load", "text"
        ).dropDuplicates(["node"])
    )

    cliques = materialize(_find_cliques(node_texts, threshold, shingle_words))
    tiled_nodes = assign_tiles(
        _assign_comparison_buckets(candidates, cliques), ["home"]
    ).join(node_texts.drop("home", "load"), "node")
    links = link_tiles(
        tiled_nodes,
        ["home"],
        partial(_verify_pairs, threshold=threshold, width=shingle_words),
    )
    links = links.union(link_cliques(cliques, ["home"]))
    return assign_duplicate_classes(items, nodes, links, named_by="key")


def required_run_count(threshold: float, recall: float) -> int:
    """Return the minimum runs for a pair at ``threshold`` to share a full-depth path with probability ``recall``."""
    if not (0.5 <= threshold <= 1 and 0 < recall <= 0.999):
        raise ValueError(
            "threshold must be from 0.5 to 1, and recall above 0 and at most 0.999"
        )
    shared_counts = np.arange(_min_shared_tokens(threshold), SIGNATURE_TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_TOKENS, count) for count in shared_counts], float
    )
    pmf = (
        binomial_coeffs
        * threshold**shared_counts
        * (1 - threshold) ** (SIGNATURE_TOKENS - shared_counts)
    )
    miss_probs = 1 - (shared_counts / SIGNATURE_TOKENS) ** DEPTHS[-1]
    runs = 1
    while pmf @ (1 - miss_probs**runs) < recall:
        runs += 1
    return runs


def _min_shared_tokens(threshold: float) -> int:
    """Return the expected shared token count for a pair at the threshold, minus four standard deviations."""
    return int(
        SIGNATURE_TOKENS * threshold
        - 4 * math.sqrt(SIGNATURE_TOKENS * threshold * (1 - threshold))
    )


def _compute_signatures(texts: pa.Array, width: int) -> list:
    shingles = hash_shingles(hash_words(texts), width)
    tokens = np.ascontiguousarray(compute_minhashes(shingles, SIGNATURE_TOKENS), "<u2")
    return [shingles.sizes, pa.array(map(bytes, tokens), pa.binary())]


def _tokens(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["tokens"].to_pylist()), "<u2").reshape(
        -1, SIGNATURE_TOKENS
    )


def _compute_path_buckets(
    batches: Iterator[pa.RecordBatch], runs: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's bucket at each of ``DEPTHS``, per run. A bucket's hash selects the token that splits it."""
    for batch in slice_batches(batches, "tokens"):
        tokens = _tokens(batch)
        path = np.tile(splitmix64(np.arange(runs)), (len(batch), 1))
        columns = {"node": np.repeat(to_numpy(batch["node"]), runs)}
        for depth in range(1, DEPTHS[-1] + 1):
            path = splitmix64(
                path
                ^ np.take_along_axis(
                    tokens, (path % np.uint64(SIGNATURE_TOKENS)).astype(np.intp), axis=1
                )
            )
            if depth in DEPTHS:
                columns[f"path_{depth}"] = path.ravel().view(np.int64)
        yield pa.record_batch(columns)


def _find_candidate_cells(nodes: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Return ``node, cells`` for candidate nodes. A cell is a connected group of them, keyed by its minimum node."""
    signatures = nodes.select("node", "tokens")
    path_cols = [f"path_{depth}" for depth in DEPTHS]
    remaining = map_batches(
        signatures,
        partial(_compute_path_buckets, runs=runs),
        ", ".join(f"{name} bigint" for name in ["node", *path_cols]),
    )
    small_buckets = []
    for level, path_col in enumerate(path_cols):
        remaining = remaining.select("node", *path_cols[level:])
        bucket_stats = remaining.groupBy(path_col).agg(
            F.expr("count(*) AS members"),
            F.expr("min(node) AS cell"),
            F.expr("bit_xor(xxhash64(node)) AS content"),
        )
        bucketed = materialize(
            skew_join(remaining, bucket_stats.filter("members > 1"), path_col).drop(
                path_col
            )
        )
        small_buckets.append(
            bucketed.filter(f"members <= {SMALL_BUCKET}").select("content", "node")
        )
        remaining = bucketed.filter(f"members > {SMALL_BUCKET}")

    # Many runs produce identical buckets, so deduplicate them before searching. A bucket that is still large at
    # full depth has uniformly similar members and becomes a cell without being searched.
    cluster_fn = partial(
        _cluster_bucket_brute_force, least_shared=_min_shared_tokens(threshold)
    )
    members = union_all(small_buckets).distinct().join(signatures, "node")
    cells = map_groups(members, ["content"], "node", cluster_fn, ["node", "cell"])
    return (
        cells.union(remaining.select("node", "cell"))
        .groupBy("node")
        .agg(F.expr("collect_set(cell) AS cells"))
    )


def _cluster_bucket_brute_force(
    bucket: pa.RecordBatch, least_shared: int
) -> np.ndarray:
    tokens = _tokens(bucket)
    nodes = to_numpy(bucket["node"])
    is_similar = (tokens[:, None] == tokens).sum(axis=2) >= least_shared
    cells = min_per_component(nodes, *np.nonzero(np.triu(is_similar, 1)))
    return np.column_stack([nodes, cells])[is_similar.sum(axis=1) > 1]


def _assign_comparison_buckets(candidates: DataFrame, cliques: DataFrame) -> DataFrame:
    """Bucket the nodes so that any two that share a cell are paired exactly once across all runs.

    Returns ``home, node, load, standing``. A node's home bucket is its minimum cell. It is also replicated as a
    ``GUEST`` to the home bucket of any node it shares a cell with, if that bucket has a lower id.
    """
    members = candidates.selectExpr("home", "node", "load", "explode(cells) AS cell")
    cell_buckets = members.selectExpr("cell", "home AS host").distinct()
    replicas = (
        skew_join(members, cell_buckets, "cell")
        .filter("host < home")
        .select("host", "node", "load")
        .distinct()
    )
    primaries = candidates.join(
        cliques.selectExpr("node", f"{IN_CLIQUE} AS standing"), "node", "left"
    )
    primaries = primaries.selectExpr(
        "home", "node", "load", f"ifnull(standing, {HOST}) AS standing"
    )
    return primaries.union(replicas.withColumn("standing", F.lit(GUEST)))


def _find_cliques(node_texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return ``home, node, id, copies`` for texts in large buckets that are guaranteed to be pairwise linked.

    A bucket's centre is the ``n`` shingles found in the majority of a small sample of its members. Two texts that
    together lack ``m`` of these and add ``a`` others have a similarity of at least ``(n - m) / (n + a)``. Texts that
    each use less than half the slack in this bound therefore form a clique. The centre affects only performance.
    """

    def compute_centres(sampled_texts: pa.Array) -> list[pa.Array]:
        centres = []
        for texts in sampled_texts:
            shingles, counts = np.unique(
                _build_shingle_sets(texts.values, width).values, return_counts=True
            )
            centres.append(shingles[2 * counts > len(texts)].tobytes())
        return [pa.array(centres, pa.binary())]

    def is_near(texts: pa.Array, centres: pa.Array) -> list[pa.Array]:
        sets = _build_shingle_sets(texts, width)
        flags = []
        for shingles, centre_bytes in zip(
            np.split(sets.values, sets.offsets[1:-1]), centres, strict=True
        ):
            centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            slack_used = len(centre) - overlap + threshold * (len(shingles) - overlap)
            flags.append(slack_used < 0.4999 * (1 - threshold) * len(centre))
        return [pa.array(flags)]

    large_buckets = (
        node_texts.groupBy("home")
        .agg(F.expr("sum(load) AS blocks"))
        .filter(f"blocks > {_LARGE_BUCKET_BLOCKS}")
    )
    members = skew_join(node_texts, materialize(large_buckets), "home", "left_semi")
    sample = top_k(members, ["home"], [F.xxhash64("id"), "node"], _CENTRE_SAMPLE_SIZE)
    sample = sample.groupBy("home").agg(F.expr("collect_list(text) AS texts"))
    centres = materialize(
        with_computed_columns(sample, ["texts"], compute_centres, "centre binary").drop(
            "texts"
        )
    )
    flagged = with_computed_columns(
        skew_join(members, centres, "home"), ["text", "centre"], is_near, "near boolean"
    )
    return flagged.filter("near").select("home", "node", "id", "copies")


def _verify_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float, width: int
) -> np.ndarray:
    left_sets = _build_shingle_sets(left["text"], width)
    right_sets = (
        left_sets if right is left else _build_shingle_sets(right["text"], width)
    )
    overlaps = intersection_sizes(left_sets, right_sets)
    return (
        overlaps / (left_sets.sizes[:, None] + right_sets.sizes - overlaps) >= threshold
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return to_sorted_sets(hash_shingles(hash_words(texts), width))


def intersection_sizes(rows: RaggedArray, columns: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in ``rows`` and each set in ``columns``.

    Rare values are counted individually, and frequent values by multiplying incidence matrices.
    """
    postings = (
        [_build_postings(rows)] * 2
        if columns is rows
        else [_build_postings(rows), _build_postings(columns)]
    )
    (row_values, row_ids), (col_values, col_ids) = postings
    starts = np.searchsorted(col_values, row_values)
    counts = np.searchsorted(col_values, row_values, "right") - starts
    rare = counts <= _RARE_SHINGLE_THRESHOLD
    shape = (len(rows.sizes), len(columns.sizes))
    flat_idx = (
        np.repeat(row_ids[rare] * shape[1], counts[rare])
        + col_ids[concat_ranges(starts[rare], counts[rare])]
    )
    overlaps = np.bincount(flat_idx, minlength=math.prod(shape)).reshape(shape)

    frequent_values = np.unique(row_values[~rare])
    for offset in range(0, len(frequent_values), _COLUMNS_PER_PRODUCT):
        chunk = frequent_values[offset : offset + _COLUMNS_PER_PRODUCT]
        left, right = (
            _build_incidence_matrix(*side, chunk, count)
            for side, count in zip(postings, shape, strict=True)
        )
        overlaps += (left.T @ right).astype(np.int64)
    return overlaps


def _build_postings(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(sets.values)
    return sets.values[order], sets.owners()[order]


def _build_incidence_matrix(
    values: np.ndarray, set_ids: np.ndarray, vocabulary: np.ndarray, count: int
) -> np.ndarray:
    starts = np.searchsorted(values, vocabulary)
    frequencies = np.searchsorted(values, vocabulary, "right") - starts
    matrix = np.zeros((len(vocabulary), count), np.float32)
    matrix[
        np.repeat(np.arange(len(vocabulary)), frequencies),
        set_ids[concat_ranges(starts, frequencies)],
    ] = 1
    return matrix
