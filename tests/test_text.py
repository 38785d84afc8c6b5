"""Tests for tokenization, stemming and text analysis for the search index."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest

from reelfold.functions.stemming import stem
from reelfold.functions.text import tokens
from reelfold.plans.genres import GENRES
from reelfold.search import analysis
from reelfold.search.analysis import Analyzer
from tests.support import collect_sorted_tuples

ENGLISH_STEM_CASES = (
    "caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor "
    "sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss fizzed:fizz "
    "failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration "
    "vietnamization:vietnam hopefulness:hope electrical:electr replacement:replac adoption:adopt probate:probat "
    "rate:rate cease:ceas controlling:control roll:roll generalizations:gener oscillators:oscil possibly:possibl "
    "apology:apolog as:as camping:camp vemb's:vemb' 3.14:3.14"
)
RUSSIAN_STEM_CASES = (
    "войны:войн фильмов:фильм важнейшими:важн важности:важност вагоне:вагон валялась:валя павловна:павловн "
    "прочитавши:прочита читающая:чита длинный:длин возможность:возможн звёздные:звёздны ёж:ёж"
)


@pytest.mark.parametrize(
    "pairs", [ENGLISH_STEM_CASES, RUSSIAN_STEM_CASES], ids=["english", "russian"]
)
def test_known_stems(pairs):
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Vemb's sci-fi N/A 3.14 Q.V.T.",
            ["vemb's", "sci", "fi", "n", "a", "3.14", "q.v.t"],
        ),
        (
            "Звёздные ВОЙНЫ unit_3 o’neil a..b 'x'",
            ["звёздные", "войны", "unit_3", "o’neil", "a", "b", "x"],
        ),
        ("cafés 😀 ΟΔΟΣ İz ½", ["cafe", "s", "οδος", "i", "z", "½"]),
        ("a." * 50_000, ["a." * 49_999 + "a"]),
        (None, None),
    ],
    ids=["english", "russian", "unicode", "endless", "null"],
)
def test_tokens(spark, text, expected):
    assert (
        spark.createDataFrame([(text,)], "text string")
        .select(tokens("text"))
        .collect()[0][0]
        == expected
    )


def test_stop_words_leave_position_gaps_and_are_excluded_from_counts(spark):
    analyzer = Analyzer(frozenset({"the"}))
    texts_df = spark.createDataFrame(
        [(None,), ("Camps, the camping",), ("the",), ("",)], "text string"
    ).coalesce(1)
    actual = texts_df.select(
        analyzer.terms("text"), analyzer.term_counts("text")
    ).collect()
    empty_counts = (0, [])
    assert actual == [
        ([], empty_counts),
        (["camp", None, "camp"], (2, [("camp", 2)])),
        ([None], empty_counts),
        ([], empty_counts),
    ]


def test_stop_words_support_special_characters(spark):
    stop_words = ["it's", "back\\slash", "${spark.app.name}", "%_", "😀"]
    words_df = spark.createDataFrame(
        [(word,) for word in [*stop_words, "reelfold"]], "word string"
    )
    assert [
        row.word
        for row in words_df.filter(
            Analyzer(frozenset(stop_words)).is_stop("word")
        ).collect()
    ] == stop_words


def test_rejects_oversized_stop_word_list(spark, monkeypatch):
    monkeypatch.setattr(analysis, "MAX_STOP_WORDS", 5)
    with pytest.raises(ValueError, match="stop list"):
        Analyzer.from_table(spark.range(6).selectExpr("string(id) AS word"))


def test_batch_of_long_texts_is_analyzed_in_bounded_chunks(spark):
    batch = pa.array([["lamps", "lamp"] * 25_000, None, []] * 12)
    lengths_by_chunk = [
        lengths
        for lengths, _, _ in analysis._dictionary_encode(
            iter([batch]), frozenset(), stem
        )
    ]
    assert max(map(sum, lengths_by_chunk)) <= 250_000
    assert [length for lengths in lengths_by_chunk for length in lengths] == [
        50_000,
        0,
        0,
    ] * 12

    texts_df = spark.range(12, numPartitions=1).selectExpr(
        "id", "repeat('lamps ', 50000 + id) AS text"
    )
    term_counts_df = Analyzer().explode_terms(texts_df, "text").drop("text")
    assert sorted(collect_sorted_tuples(term_counts_df)) == [
        (n, "lamp", 50_000 + n) for n in range(12)
    ]
