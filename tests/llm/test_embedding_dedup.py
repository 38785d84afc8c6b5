"""Tests for the pivot-permutation index against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np

from reelfold.llm import embedding_dedup
from reelfold.llm.embedding_dedup import (
    choose_pivots,
    find_embedding_near_duplicates,
    measure_recall,
)
from tests.llm.corpora import (
    brute_force_components,
    collect_by_id,
    spy_on_compared_row_counts,
    add_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector so that its cosine similarity to the original is exactly ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors, labels):
    return spark.createDataFrame(
        [*zip(range(len(labels)), vectors.tolist(), labels, strict=True)],
        EMBEDDINGS_SCHEMA,
    )


def test_high_recall_at_threshold_and_no_links_below_it(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "QUERY_COMPONENTS", 130_000)
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:1000], 0.9801, rng),
            rotate_to_cosine(base[1000:], 0.9799, rng),
        ]
    )
    embeddings_df = create_embeddings_df(spark, vectors, [0] * 4000)
    result_df = find_embedding_near_duplicates(embeddings_df)
    rows = collect_by_id(result_df)
    recall = sum(rows[2000 + i][1:] == (1, i, False) for i in range(1000)) / 1000
    assert measure_recall(embeddings_df, result_df, every=1) == recall >= 0.97
    assert all(rows[i][1:] == (0, i, True) for i in range(3000, 4000))


def test_dense_cluster_duplicates_and_chain_match_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((200, 64)))
    chain = [base[2:3]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.995, rng))
    cluster = rotate_to_cosine(
        np.repeat(base[:1], 150, axis=0),
        np.resize([0.998, 0.998, 0.994], (150, 1)),
        rng,
    )
    vectors = np.vstack(
        [base, cluster, np.repeat(base[1:2], 40, axis=0), 3 * base[1:2], *chain]
    ).astype(np.float32)
    labels = [int(i % 10 == 9) for i in range(len(vectors))]

    items = [*zip(normalize_vectors(vectors.astype(float)), labels, strict=True)]
    expected = brute_force_components(
        items, lambda left, right: left[1] == right[1] and left[0] @ right[0] >= 0.98
    )
    rows = find_embedding_near_duplicates(
        create_embeddings_df(spark, vectors, labels)
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = spy_on_compared_row_counts(monkeypatch, embedding_dedup)
    noisy_embedding_expr = "transform(sequence(1, 64), at -> float(sin(at) + hash(id, at) / 3e10)) AS embedding"
    result_df = find_embedding_near_duplicates(
        spark.range(20_000).selectExpr(
            "id AS vec_id", noisy_embedding_expr, "int(id % 2) AS label"
        )
    )
    assert set(result_df.groupBy("n_links", "component_id").count().collect()) == {
        (9999, 0, 10_000),
        (9999, 1, 10_000),
    }
    assert compared_row_counts == [0]


def test_near_duplicate_cluster_contains_only_one_pivot():
    rng = np.random.default_rng(3)
    cluster = rotate_to_cosine(
        np.repeat(normalize_vectors(rng.standard_normal((1, 64))), 500, axis=0),
        0.995,
        rng,
    )
    assert (choose_pivots(cluster, 64, 0.98).vectors @ cluster[0] > 0.9).sum() == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (32, [1e-40, 2e-40], 1),
    ]
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "id node length kept pivots fingerprint",
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 20, 21, None, 22]
    ]
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert Counter(
        map(tuple, find_embedding_near_duplicates(embeddings_df).collect())
    ) == Counter(expected_singletons + expected_linked)


def test_handles_empty_input(spark):
    assert find_embedding_near_duplicates(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    ).isEmpty()
