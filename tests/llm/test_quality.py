"""Tests for the factorisation machine and document quality scoring."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfold.llm.batches import RaggedArray
from reelfold.llm.factorization import Examples, FactorizationMachine
from reelfold.llm.quality import score_quality, train_quality_model
from reelfold.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, label int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(20, rank=4)
    model.table[:] = rng.standard_normal(model.table.shape)
    features = rng.permutation(20)[:9]
    values = rng.standard_normal(9).astype(np.float32)
    terms = model.table[features] * values[:, None]
    expected = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    scores = model.log_odds(
        Examples(RaggedArray.from_sizes(features, [0, 9, 0]), values)
    )
    assert scores == pytest.approx([0, expected, 0], rel=1e-4)


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (i, ("left", "right")[i % 2], i // 2 % 2, int(i % 2 == i // 2 % 2))
        for i in range(400)
    ]
    labelled_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, site int, label int"
    )
    model = train_quality_model(
        labelled_df, labelled_df, metadata=[F.col("site")], max_examples=200
    )
    assert all(
        round(row.score) == rows[row.doc_id][3]
        for row in score_quality(labelled_df, model).collect()
    )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(table(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2),
        "label score metadata features values lot",
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (None, 1),
        (7, 0),
        (7, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = train_quality_model(
        docs_df.union(docs_df), labels_df, metadata=[F.lit(None).cast("string")]
    )
    scores = [
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert 0 <= scores[0] == scores[1] < 0.5 < scores[4] <= 1


def test_handles_empty_labels_and_empty_input(spark):
    model = train_quality_model(
        documents(spark, ["a"]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_TEXTS), model).collect()
    } == {0.5}
    assert score_quality(documents(spark, []), model).isEmpty()
