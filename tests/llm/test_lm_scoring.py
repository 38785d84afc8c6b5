"""Tests for the log-bilinear language model and document scoring."""

from __future__ import annotations

import math
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelfold.llm import lm_scoring
from reelfold.llm.batches import RaggedArray
from reelfold.llm.lm_scoring import score_documents, train_language_model
from reelfold.llm.log_bilinear import LogBilinear
from reelfold.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def build_random_model():
    model = LogBilinear(np.array([0.4, 0.3, 0.2, 0.1]), dimensions=3)
    model.weights = np.random.default_rng(0).normal(0, 0.7, len(model.weights))
    return model


def test_probabilities_sum_to_one_in_every_context():
    for context in ([], [2], [3, 0], [1, 1, 2]):
        sequences = RaggedArray.from_sizes(
            np.concatenate([[*context, token] for token in range(4)]),
            [len(context) + 1] * 4,
        )
        assert np.exp(
            build_random_model().scorer()(sequences)[sequences.offsets[1:] - 1]
        ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_contrastive_objective():
    model = build_random_model()
    rng = np.random.default_rng(1)
    contexts = rng.integers(5, size=(2, 6))
    target_ids = rng.integers(4, size=6)
    noise_ids = rng.integers(4, size=(2, 5))

    def compute_objective(weights):
        context, mixing, target, bias = model._views(weights)
        logits = (
            (context[contexts[0]] @ mixing[0] + context[contexts[1]] @ mixing[1])
            @ target.T
            + bias
            - math.log(5)
        )
        losses = [
            np.logaddexp(0, [-row[target_ids[i]], *row[noise_ids[i // 3]]])
            for i, row in enumerate(logits)
        ]
        return -np.sum(losses)

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (
            compute_objective(model.weights + step)
            - compute_objective(model.weights - step)
        )
        / 2e-6
        for step in steps
    ]
    assert model.gradient(contexts, target_ids, noise_ids) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def assert_counts_match_sql(rows, data_dir):
    docs = table(data_dir, "documents")
    docs_with_folds = [
        {**row, "held_out": zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2}
        for row in docs
    ]
    connection = duckdb.connect().register(
        "documents_with_folds", pa.Table.from_pylist(docs_with_folds)
    )
    expected = sorted(connection.sql(UNIGRAM_SCORES_SQL).fetchall())
    assert [
        (*row[:5], pytest.approx(row.base_score)) for row in sorted(rows)
    ] == expected


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert_counts_match_sql(rows, sample_dir)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


@pytest.mark.parametrize("carried", [0, 20])
def test_edge_case_rows_and_joined_word_counts_match_sql(
    spark, tmp_path, monkeypatch, carried
):
    monkeypatch.setattr(lm_scoring, "CARRIED_WORDS", carried)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "É é A a\x0b\x0cb \x1c",
        *(generate_text(seed % 9, 50) for seed in range(30)),
    ]
    ids = [i % 50 for i in range(len(texts))]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    rows = language_model_scores(spark, str(tmp_path)).collect()
    assert_counts_match_sql(rows, tmp_path)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_shuffling_words_increases_perplexity(spark):
    cycle = [f"w{i}" for i in range(30)] * 10
    model = train_language_model(
        documents(spark, [" ".join(cycle[start:]) for start in range(200)])
    )
    docs_df = documents(
        spark, [" ".join(cycle), " ".join(random.Random(0).sample(cycle, len(cycle)))]
    )
    rows = collect_by_id(
        score_documents(
            add_conflicting_columns(docs_df, "row token count score others"), model
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].perplexity < 2 and rows[1].perplexity > 30


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, ["a b"]), model).first()[1:5] == (
        3,
        0,
        0,
        0,
    )
    assert score_documents(documents(spark, []), model).isEmpty()
