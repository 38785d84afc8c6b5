"""Tests for compression-based language identification."""

from __future__ import annotations

import pytest

from reelfold.llm.language import PASSAGE_CHARS, identify_language, learn_dictionaries
from reelfold.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {
    "north": "kri stal gorn vek thur".split(),
    "south": "ama lio sú bella nie".split(),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (language, generate_text(seed, 200, syllables=syllables))
        for language, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [("south", "ama ama")] * 300 + [
        (None, "unlabelled"),
        ("mute", None),
        ("mute", "123"),
    ]
    return learn_dictionaries(
        spark.createDataFrame(rows, "lang string, text string"), passages=100
    )


def test_dictionaries_are_bounded_and_not_dominated_by_duplicates(dictionaries):
    assert list(dictionaries) == ["south", "north"]
    assert all(
        50 * PASSAGE_CHARS < len(dictionary.decode()) < 101 * PASSAGE_CHARS
        for dictionary in dictionaries.values()
    )


def test_learns_dictionary_when_all_texts_are_duplicates(spark):
    duplicates_df = spark.range(50_000).selectExpr(
        "'echo' AS lang", "'the same words' AS text"
    )
    assert learn_dictionaries(duplicates_df, sample_documents=10) == {
        "echo": b"the same words"
    }


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = language_predictions(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_predicts_dominant_language_and_rejects_unknown_script(spark, dictionaries):
    mostly_north = (
        generate_text(90, 600, syllables=SYLLABLES["south"])
        + " "
        + generate_text(91, 6000, syllables=SYLLABLES["north"])
    )
    rows = collect_by_id(
        identify_language(
            documents(spark, [mostly_north, "совсем другой язык " * 9]), dictionaries
        )
    )
    assert (rows[0].lang_pred, rows[0].rejected) == ("north", False)
    assert (rows[1].lang_pred, rows[1].score, rows[1].rejected) == ("south", 0, True)


def test_handles_edge_case_rows(spark, dictionaries):
    result_df = identify_language(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS * 2), "Score rejected a.b"
        ),
        dictionaries,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "lang_pred",
        "score",
        "rejected",
    ]
    rows = [row[1:] for row in result_df.orderBy("doc_id").collect()]
    assert rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :]
    for text, _, language, score, rejected in rows:
        assert ((language, score, rejected) == ("und", 0, True)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [generate_text(92, 50, syllables=SYLLABLES["north"])])
    assert identify_language(docs_df, {"north": dictionaries["north"]}).first()[
        2::2
    ] == ("north", False)
    empty_dictionaries = learn_dictionaries(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_language(docs_df, empty_dictionaries).first()[2:] == (
        "und",
        0,
        True,
    )
    assert identify_language(documents(spark, []), dictionaries).isEmpty()
