"""Tests for fuzzy matching against a brute-force pairwise reference. All misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from reelfold.functions.distance import edit_distance
from reelfold.jobs import searching
from reelfold.jobs.sql import load_job_statements
from reelfold.operators.fuzzy import MAX_SHORT_WORD_LENGTH, find_fuzzy_matches
from tests import brute_force
from tests.catalogues import OLD, film
from tests.support import (
    assert_same_rows,
    read_table,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def add_typo(word: str, rng: random.Random) -> str:
    position = rng.randrange(len(word))
    letter = rng.choice("abя😀")
    prefix, suffix = word[:position], word[position:]
    return (
        prefix
        + rng.choice(
            [
                letter + suffix,
                suffix[1:],
                letter + suffix[1:],
                suffix[1:2] + suffix[:1] + suffix[2:],
            ]
        )
        or letter
    )


def test_edit_distance_is_exact_up_to_two_for_all_short_words(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("aя😀", repeat=length)
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in words for b in words if a < b or len(a) < 3],
        "a string, b string",
    )
    for a, b, actual in pairs_df.withColumn("found", edit_distance("a", "b")).collect():
        expected = brute_force.edit_distance(a, b)
        assert actual == (expected if expected <= 2 else None), (a, b)


@pytest.mark.parametrize(("max_edits", "broadcast_bytes"), [(1, 1 << 20), (2, 0)])
def test_finds_all_fuzzy_matches_for_short_and_long_words(
    spark, monkeypatch, max_edits, broadcast_bytes
):
    monkeypatch.setattr("reelfold.operators.fuzzy.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, variant_sets = random.Random(0), []
    for length in [
        1,
        2,
        3,
        6,
        *range(MAX_SHORT_WORD_LENGTH - 2, MAX_SHORT_WORD_LENGTH + 5),
        60,
    ]:
        base_word = "".join(rng.choices("abcdefя😀", k=length))
        variant_sets.append(
            {
                base_word,
                *(add_typo(base_word, rng) for _ in range(8)),
                *(add_typo(add_typo(base_word, rng), rng) for _ in range(8)),
            }
        )
    words = sorted(set().union(*variant_sets))
    words_df = spark.createDataFrame(
        [(word, max_edits) for word in words], "word string, allowed int"
    )
    candidate_pairs = [
        (a, b) for a in words for b in words if abs(len(a) - len(b)) <= max_edits
    ]
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]
    assert collect_sorted_tuples(
        find_fuzzy_matches(words_df, words_df.selectExpr("word AS match"), max_edits)
    ) == sorted(expected, key=repr)


def test_matches_long_token_without_truncation(spark, tmp_path):
    word = "".join(random.Random(0).choices("bcdfg", k=20_000))
    tables = {
        "film_work": [(film(1), "", f"{word}xq", 1.0, OLD)],
        "search_queries": [(1, f"z{word}qx", None, None)],
    }
    expansions_df = searching.fuzzy_term_expansion(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_tuples(expansions_df.select("term", "edits")) == [
        (f"{word}xq", 2)
    ]


def test_keeps_top_fifty_expansions_by_weight(spark, tmp_path):
    vocabulary = [f"qq{a}{b}zz" for a in "0123456789" for b in "0123456789"]
    tables = {
        "film_work": [(film(1), "", " ".join(vocabulary), 1.0, OLD)],
        "search_queries": [(1, "qq99zz", None, None)],
    }
    actual = collect_dicts(
        searching.fuzzy_term_expansion(spark, write_tables(tmp_path, tables))
    )
    assert_same_rows(actual, brute_force.expand_fuzzy_term("qq99zz", vocabulary))


def test_term_expansion(spark, data_dir):
    analyze = brute_force.make_analyzer(data_dir)
    vocabulary = {
        term
        for row in read_table(data_dir, "film_work")
        for term in analyze(row["description"])
    }
    query_terms = {
        term
        for row in read_table(data_dir, "search_queries")
        for term in analyze(row["query_text"])
    }
    expected = [
        row
        for term in query_terms
        for row in brute_force.expand_fuzzy_term(term, vocabulary)
    ]
    assert_same_rows(
        collect_dicts(searching.fuzzy_term_expansion(spark, data_dir)), expected
    )


def get_expected_fuzzy_hits(
    source_dir: str, load_job: str, fields: list[str]
) -> list[dict]:
    """Return the top 10 documents from a full load for each saved query, ranked by their highest field score."""
    analyze = brute_force.make_analyzer(source_dir)
    documents = run_sql(source_dir, load_job_statements()[load_job])

    def to_text(value: str | list[str] | None) -> str | None:
        return " ".join(value) if isinstance(value, list) else value

    indexes = [
        brute_force.bm25({row["id"]: analyze(to_text(row[field])) for row in documents})
        for field in fields
    ]
    expected = []
    for query in read_table(source_dir, "search_queries"):
        best_scores = Counter()
        for index in indexes:
            field_scores = Counter()
            for expansion in (
                row
                for term in analyze(query["query_text"])
                for row in brute_force.expand_fuzzy_term(term, index)
            ):
                field_scores.update(
                    {
                        doc_id: expansion["weight"] * score
                        for doc_id, score in index[expansion["term"]].items()
                    }
                )
            best_scores |= field_scores
        query_metadata = {"query_id": query["query_id"], "total": len(best_scores)}
        top_hits = sorted(
            best_scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0])
        )[:10]
        expected += [
            {**query_metadata, "rank": rank, "id": doc_id, "score": score}
            for rank, (doc_id, score) in enumerate(top_hits, 1)
        ]
    return expected


def test_fuzzy_search_uses_best_field_score_and_ignores_unknown_fields(spark, data_dir):
    fields = ["actors_names", "writers_names", "title", "description"]
    hits_df = searching.movie_fuzzy_search(
        spark, data_dir, [*searching.SEARCH_BOX_FIELDS, "genre"]
    )
    assert_same_rows(
        collect_dicts(hits_df),
        get_expected_fuzzy_hits(data_dir, "movies_full_load", fields),
    )


def test_person_search_matches_misspelt_names(spark, data_dir):
    hits_df = searching.person_name_search(spark, data_dir)
    assert_same_rows(
        collect_dicts(hits_df),
        get_expected_fuzzy_hits(data_dir, "persons_full_load", ["full_name"]),
    )


def test_spelling_suggestions(spark, data_dir):
    tokenize = brute_force.make_tokenizer(data_dir)
    doc_freqs = Counter(
        word
        for row in read_table(data_dir, "film_work")
        for word in set(tokenize(row["title"]))
    )
    query_texts = {
        row["request_id"]: row["query_text"]
        for row in read_table(data_dir, "search_log")
    }
    expected = []
    for word, request_count in Counter(
        word
        for text in query_texts.values()
        for word in set(tokenize(text)) - doc_freqs.keys()
    ).items():
        distances = brute_force.find_within_edit_distance(word, doc_freqs)
        suggestion = min(
            distances,
            key=lambda term, distances=distances: (
                distances[term],
                -doc_freqs[term],
                term,
            ),
            default=None,
        )
        expected.append(
            {
                "word": word,
                "requests": request_count,
                "suggestion": suggestion,
                "edits": distances.get(suggestion),
                "films": doc_freqs.get(suggestion),
            }
        )
    assert_same_rows(
        collect_dicts(searching.spelling_suggestions(spark, data_dir)), expected
    )
