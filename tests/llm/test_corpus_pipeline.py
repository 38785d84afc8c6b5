"""End-to-end tests of the five pipeline stages on a corpus with injected test cases. All PII is synthetic."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelfold.llm.queries import SENTENCEPIECE_MODEL_FILE
from reelfold.workspace import materialize
from tests.llm.corpora import edited, generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(999, 30)
CARD_NUMBER = "4111111111111111"


def write_corpus(spark, data_dir, rows):
    docs_df = spark.createDataFrame(
        [(doc_id, text, "made-up", None, text and len(text)) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )
    add_conflicting_columns(
        docs_df, "score rejected kept pii_kinds ids _row"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    clean_rows = [(seed, generate_text(seed, 200)) for seed in range(30)]
    injected_rows = [
        (40, None),
        (41, "12 34"),
        (50, clean_rows[0][1]),
        (51, edited(clean_rows[1][1], 0, 2)),
        clean_rows[2],
    ]
    injected_rows += [
        (60, f"{generate_text(60, 900)} {BENCHMARK_TEXT}"),
        (70, f"{generate_text(70, 200)} {CARD_NUMBER}"),
    ]
    docs_df = write_corpus(spark, tmp_path, clean_rows + injected_rows)
    schema = docs_df.schema
    retained_ids_by_stage = [[2, 50, 51, 60, 70], [60, 70], [70], [70]]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], retained_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.schema == schema
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*range(30), *expected]
        )

    texts = {
        row.doc_id: row.text
        for row in docs_df.filter(
            "length(text) = n_chars AND score = 'clash'"
        ).collect()
    }
    assert CARD_NUMBER not in texts[70] and all(
        texts[doc_id] == text for doc_id, text in clean_rows
    )
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL_FILE}"
    )
    assert {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == texts


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
