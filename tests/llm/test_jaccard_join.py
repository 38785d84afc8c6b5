"""Tests for the Chosen Path similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelfold.llm import frames, jaccard_join, linking
from reelfold.llm.jaccard_join import (
    drop_near_duplicates,
    intersection_sizes,
    required_run_count,
)
from reelfold.llm.queries import near_duplicate_clusters
from reelfold.llm.shingles import to_sorted_sets, hash_shingles, hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    edited,
    generate_text,
    create_documents_df,
    table,
    spy_on_compared_row_counts,
    add_conflicting_columns,
)


def shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def alike(one, other):
    overlap = len(one & other)
    return overlap and overlap / (len(one) + len(other) - overlap) >= 0.8


def assert_matches_brute_force(result_df, texts):
    rows = result_df.collect()
    expected = brute_force_components([*map(shingles, texts)], alike)
    assert {row.doc_id: (row.n_links, row.class_id) for row in rows} == expected
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.class_id) for row in rows
    )


WORD_STRATEGY = st.sampled_from(
    ["a ", "É ", "é\n", "  ", "abcdefgh ", "abcdefghabcdefgh", "abcdefghi\t"]
)


@given(st.lists(st.lists(WORD_STRATEGY).map("".join), min_size=1, max_size=12))
def test_hashed_shingle_intersection_sizes_match_python_sets(texts):
    sets = to_sorted_sets(hash_shingles(hash_words(pa.array(texts)), 2))
    expected = [
        [len(shingles(left, 2) & shingles(right, 2)) for right in texts]
        for left in texts
    ]
    assert intersection_sizes(sets, sets).tolist() == expected
    assert intersection_sizes(sets.take(np.arange(1)), sets).tolist() == expected[:1]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    assert_matches_brute_force(near_duplicate_clusters(spark, sample_dir), texts)


@pytest.mark.parametrize("cramped", [False, True])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
        monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 8)
        monkeypatch.setattr(linking, "EDGES_PER_TASK", 0)
        monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    texts = [edited(generate_text(0, 200), seed, seed % 5) for seed in range(200)]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 10 + seed % 30)}"
        for seed in range(100, 200)
    ]
    texts.append(generate_text(2, 150))
    for seed in range(40):
        texts.append(edited(texts[-1], seed, 2))
    assert_matches_brute_force(
        jaccard_join.jaccard_join(documents(spark, texts)), texts
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = spy_on_compared_row_counts(monkeypatch, jaccard_join)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        f"'{generate_text(1, 60)} ' || id || ' {generate_text(2, 60)}' AS text",
    )
    result_df = jaccard_join.jaccard_join(docs_df)
    assert result_df.groupBy("n_links", "class_id").count().collect() == [
        (19_999, 0, 20_000)
    ]
    assert compared_row_counts == [0]


def test_links_pairs_at_threshold_but_not_below(spark):
    originals = [generate_text(seed, 104) for seed in range(600)]
    truncated = [
        text.rsplit(" ", 20 + seed % 2)[0] for seed, text in enumerate(originals)
    ]
    rows = (
        jaccard_join.jaccard_join(documents(spark, originals + truncated))
        .filter("NOT kept")
        .collect()
    )
    assert {(row.class_id, row.doc_id) for row in rows} == {
        (seed, 600 + seed) for seed in range(0, 600, 2)
    }


def test_handles_empty_blocks_caused_by_oversized_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    texts = [edited(generate_text(seed % 3, 200), seed, seed % 5) for seed in range(45)]
    assert_matches_brute_force(
        jaccard_join.jaccard_join(documents(spark, texts)), texts
    )


@pytest.mark.parametrize("edges_per_task", [0, 100])
def test_merge_tiles_traverses_only_cross_tile_edges(
    spark, monkeypatch, edges_per_task
):
    traversed_edges = []
    original_least_reachable = linking._least_reachable
    monkeypatch.setattr(linking, "EDGES_PER_TASK", edges_per_task)
    monkeypatch.setattr(
        linking,
        "_least_reachable",
        lambda edges_df: traversed_edges.extend(edges_df.collect())
        or original_least_reachable(edges_df),
    )
    tiles = [range(100, 1100), [7, 8, 9], [5, 9], [1, 5]]
    rows = [(-member, 1, member, min(tile)) for tile in tiles for member in tile]
    merged_df = linking.merge_tiles(
        spark.createDataFrame(rows, "node bigint, links bigint, id bigint, root bigint")
    )
    expected_chain = [(-1, 1, 1), (-5, 2, 1), (-7, 1, 1), (-8, 1, 1), (-9, 2, 1)]
    assert sorted(merged_df.collect(), reverse=True) == [
        *expected_chain,
        *((-member, 1, 100) for member in tiles[0]),
    ]
    assert sorted(traversed_edges) == [(1, 5), (5, 7)]


def test_higher_recall_or_lower_threshold_requires_more_runs():
    assert (
        required_run_count(1, 0.99)
        == 1
        < required_run_count(0.8, 0.9)
        < required_run_count(0.8, 0.99)
        < required_run_count(0.7, 0.99)
    )
    with pytest.raises(ValueError, match="recall"):
        required_run_count(0.8, 1)


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "two  WORDS",
        "two words more",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "id node size tokens kept class_id fingerprint"
    )
    assert_matches_brute_force(jaccard_join.jaccard_join(docs_df), texts)


def test_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 99)
    text_b = generate_text(2, 99)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, edited(text_a, 0, 1)),
        (3, text_b),
        (3, "same id"),
        (4, None),
        (None, text_b),
    ]
    deduplicated_rows = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, rows), "kept times")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        (*row, "clash", "clash") for row in [rows[0], *rows[3:]]
    )


def test_drops_duplicate_that_shares_id_with_retained_row(spark):
    text_a = generate_text(1, 99)
    text_b = generate_text(2, 99)
    expected = [(1, text_a), (2, text_b), (3, None), (None, text_a), (None, text_a)]
    docs_df = create_documents_df(
        spark, [*expected, (2, edited(text_a, 0, 1)), (3, text_a), (3, None)]
    )
    assert Counter(
        row[:2]
        for row in drop_near_duplicates(
            add_conflicting_columns(docs_df, "key")
        ).collect()
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
