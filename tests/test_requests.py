"""Tests for JSON search requests, using a catalogue with hand-computed expected results."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from reelfold.jobs import searching
from reelfold.jobs.searching import replay_requests
from reelfold.sources.tables import open_source
from tests.catalogues import film, genre, person
from tests.support import read_table, collect_dicts


def nested(path: str, query: dict) -> dict:
    return {"nested": {"path": path, "query": query}}


def must(*queries: dict) -> dict:
    return {"bool": {"must": list(queries)}}


def actor(name: str) -> dict:
    return {"match": {"actors.full_name": name}}


CAMP_QUERY = {"match": {"title": "camp"}}
COMEDY_QUERY = nested("genres", {"term": {"genres.id": genre(2)}})
GENRE_TERMS_AGG = {"kinds": {"terms": {"field": "genres.id", "size": 2}}}
NESTED_GENRE_AGG = {"genres": {"nested": {"path": "genres"}, "aggs": GENRE_TERMS_AGG}}

# Test case name -> (query, expected film numbers in rank order).
QUERIES = {
    "everything": ({"match_all": {}}, [1, 2, 3, 5]),
    "no clauses": ({"bool": {}}, [1, 2, 3, 5]),
    "stemmed": (CAMP_QUERY, [1, 2]),
    "russian": ({"match": {"title": {"query": "ВОЙНА"}}}, [3]),
    "stop word": ({"match": {"title": "the"}}, []),
    "fuzzy": ({"match": {"title": {"query": "camp", "fuzziness": "AUTO"}}}, [5, 1, 2]),
    "swapped": ({"match": {"title": {"query": "cmap", "fuzziness": "auto"}}}, [1, 2]),
    "unknown field": (
        {"multi_match": {"query": "lakes", "fields": ["description", "genre"]}},
        [1],
    ),
    "all fields": ({"query_string": {"query": "N//A"}}, [3]),
    "id as text": ({"query_string": {"query": film(5)}}, [5]),
    "by id": ({"term": {"id": {"value": film(2)}}}, [2]),
    "rejected id": ({"term": {"id": film(4)}}, []),
    "exact title": ({"term": {"title.raw": "Summer Camp"}}, [1]),
    "wrong case": ({"term": {"title.raw": "summer camp"}}, []),
    "indexed term": ({"term": {"title": "trip"}}, [2]),
    "term is not analysed": ({"term": {"title": "Trips"}}, []),
    "any actor": (nested("actors", must(actor("Greg Lee"))), [1]),
    "one actor": (nested("actors", must(actor("Greg"), actor("Lee"))), []),
    "two actors": (
        must(nested("actors", actor("Greg")), nested("actors", actor("Lee"))),
        [1],
    ),
    "actor by id": (
        nested("actors", must(actor("Ann"), {"term": {"actors.id": person(3)}})),
        [1],
    ),
    "has a director": (nested("directors", {"match_all": {}}), [2]),
    "without its path": (actor("Greg"), []),
    "wrong path": (nested("writers", actor("Greg")), []),
    "filtered": ({"bool": {"must": CAMP_QUERY, "filter": [COMEDY_QUERY]}}, [2]),
    "all but filtered": (
        {"bool": {"must": {"match_all": {}}, "filter": COMEDY_QUERY}},
        [2],
    ),
    "required": (must(CAMP_QUERY, COMEDY_QUERY), [2]),
}
OTHER_BODIES = {
    "no body": None,
    "page": json.dumps({"from": 1, "size": 2}),
    "facet": json.dumps(
        {
            "size": 0,
            "aggs": NESTED_GENRE_AGG | {"unmapped": {"terms": {"field": "genre"}}},
        }
    ),
    "off its path": json.dumps(
        {
            "aggs": GENRE_TERMS_AGG
            | {"crew": {"nested": {"path": "crew"}, "aggs": GENRE_TERMS_AGG}}
        }
    ),
    "titles": json.dumps(
        {"query": CAMP_QUERY, "aggs": {"titles": {"terms": {"field": "title.raw"}}}}
    ),
    "facet of hits": json.dumps(
        {"query": CAMP_QUERY, "aggregations": NESTED_GENRE_AGG}
    ),
}
# Synthetic invalid or unsupported requests, mapped to their expected error codes.
ERRORS = {
    '{"query": ': "unreadable",
    '{"sort": ["title"]}': "unsupported_option",
    '{"size": "many"}': "bad_page",
    '{"from": 9999, "size": 2}': "bad_page",
    '{"aggs": {"x": {"avg": {"field": "imdb_rating"}}}}': "unsupported_aggregation",
    '{"aggs": {"x": {"terms": {"field": "imdb_rating"}}}}': "unsupported_aggregation",
    '{"query": {"regexp": {"title": "c.*"}}}': "unsupported_query",
    '{"query": {"bool": {"should": [{"match_all": {}}]}}}': "unsupported_query",
    '{"query": {"match": {"title": {"query": "a b", "operator": "and"}}}}': "unsupported_query",
    '{"query": {"match": {"query": "a", "fuzziness": "auto"}}}': "unsupported_query",
    '{"query": {"multi_match": {"query": "a", "fields": ["title^2"]}}}': "unsupported_query",
    '{"query": {"term": {"imdb_rating": 7.5}}}': "unsupported_query",
    '{"query": {"match": {"title": null}}}': "unsupported_query",
    '{"aggs": {"x": {"terms": {"field": "description"}}}}': "aggregation_on_text",
    '{"aggs": {"x": {"terms": {"field": "genres.name"}}}}': "aggregation_on_text",
    '{"aggs": {"x": {"nested": {}}}}': "unsupported_aggregation",
    json.dumps({"query": nested("crew", {"match_all": {}})}): "unknown_path",
    json.dumps(
        {"query": must(nested("crew", CAMP_QUERY), {"regexp": {}})}
    ): "unknown_path",
}
OPERATOR_QUERIES = [
    "a NOT b",
    "a -b",
    "+a",
    "a AND b",
    "a || b",
    '"a b"',
    "title:a",
    "ca*",
    "ca?",
    "a~",
    "(a)",
    "/a/",
    "N/A",
]
ERRORS |= {
    json.dumps({"query": {"query_string": {"query": text}}}): "query_syntax"
    for text in OPERATOR_QUERIES
}


@pytest.fixture(scope="module")
def answer(spark, tiny_dir):
    """Replay all requests in one batch and return a lookup of rank-ordered rows by request ID and optional section."""
    bodies = {
        name: json.dumps({"query": query}) for name, (query, _) in QUERIES.items()
    }
    bodies |= OTHER_BODIES | {body: body for body in ERRORS}
    requests_df = spark.createDataFrame(
        list(bodies.items()), "request_id string, body string"
    )
    rows = sorted(
        collect_dicts(replay_requests(open_source(spark, tiny_dir), requests_df)),
        key=lambda row: row["rank"] or 0,
    )
    return lambda request_id, section=None: [
        row
        for row in rows
        if row["request_id"] == request_id and section in (None, row["section"])
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_hits_and_totals(answer, name):
    expected = [film(number) for number in QUERIES[name][1]]
    assert [row["key"] for row in answer(name, "hit")] == expected
    assert [row["count"] for row in answer(name, "total")] == [len(expected)]


def test_relevance_scores(answer):
    def get_top_score(name: str) -> float:
        return answer(name, "hit")[0]["score"]

    assert get_top_score("everything") == get_top_score("all but filtered") == 1
    assert (
        get_top_score("stemmed")
        == get_top_score("filtered")
        == pytest.approx(0.654875, abs=1e-6)
    )
    assert get_top_score("swapped") == pytest.approx(0.75 * get_top_score("stemmed"))
    assert get_top_score("by id") == pytest.approx(math.log(1 + 3.5 / 1.5))
    assert get_top_score("required") == pytest.approx(
        get_top_score("stemmed") + math.log(1 + 4.5 / 1.5)
    )


def test_pagination(answer):
    assert len(answer("no body", "hit")) == 4
    assert [(row["rank"], row["key"]) for row in answer("page", "hit")] == [
        (2, film(2)),
        (3, film(3)),
    ]


def test_buckets_count_all_matches_regardless_of_pagination(answer):
    def get_buckets(name: str) -> list[tuple]:
        return [
            (row["name"], row["key"], row["count"]) for row in answer(name, "bucket")
        ]

    assert answer("facet", "hit") == get_buckets("off its path") == []
    assert get_buckets("facet") == [
        ("genres>kinds", genre(1), 2),
        ("genres>kinds", genre(3), 2),
    ]
    assert get_buckets("facet of hits") == [
        ("genres>kinds", genre(1), 2),
        ("genres>kinds", genre(2), 1),
    ]
    assert get_buckets("titles") == [
        ("titles", "Camping Trips", 1),
        ("titles", "Summer Camp", 1),
    ]
    assert [
        row["count"]
        for name in ("facet", "off its path")
        for row in answer(name, "nested")
    ] == [5, 0]


@pytest.mark.parametrize("body", ERRORS)
def test_invalid_or_unsupported_request_returns_only_an_error(answer, body):
    assert [(row["section"], row["key"]) for row in answer(body)] == [
        ("error", ERRORS[body])
    ]


def test_each_recorded_request_returns_one_total_or_one_error(spark, sample_dir):
    results = collect_dicts(searching.search_request_replay(spark, sample_dir))
    completed_ids = [
        row["request_id"] for row in results if row["section"] in ("total", "error")
    ]
    assert sorted(completed_ids) == sorted(
        row["request_id"] for row in read_table(sample_dir, "search_requests")
    )
    section_counts = Counter(row["section"] for row in results)
    assert (
        section_counts["hit"]
        and section_counts["bucket"]
        and section_counts["nested"]
        and section_counts["error"] < 0.03 * len(completed_ids)
    )
