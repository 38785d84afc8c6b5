"""Tests that models outperform their baselines on held-out data without label leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from reelfold.jobs import models
from reelfold.sources.store import load
from tests import brute_force
from tests.catalogues import NEW, OLD, STOP_WORDS, awkward, film, genre
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_table,
    collect_dicts,
    write_tables,
)


def is_before_train_cutoff(modified) -> bool:
    return modified is not None and modified < models.TRAIN_FILMS_BEFORE


def get_genres_by_film(source_dir: str) -> dict[str, set[str]]:
    valid_genre_ids = {row["id"] for row in read_table(source_dir, "genre")}
    genres_by_film = defaultdict(set)
    for link in read_table(source_dir, "genre_film_work"):
        genres_by_film[link["film_work_id"]] |= {link["genre_id"]} & valid_genre_ids
    return genres_by_film


def test_reranking_improves_mrr_over_logged_order(spark, sample_dir, tmp_path):
    ranked_rows = collect_dicts(
        models.learned_search_ranking(spark, sample_dir, str(tmp_path))
    )
    model_ranks = {(row["request_id"], row["id"]): row["rank"] for row in ranked_rows}
    held_out_requests = [
        row
        for row in read_table(sample_dir, "search_log")
        if row["requested_at"] >= models.TRAIN_REQUESTS_BEFORE
    ]
    logged_ranks = {
        (row["request_id"], film_id): rank
        for row in held_out_requests
        for rank, film_id in enumerate(
            dict.fromkeys(filter(None, row["shown_ids"] or [])), 1
        )
    }
    clicks = {
        (row["request_id"], row["opened_id"]) for row in held_out_requests
    } & logged_ranks.keys()
    assert model_ranks.keys() == logged_ranks.keys()
    model_mrr = fmean(1 / model_ranks[key] for key in clicks)
    assert model_mrr > fmean(1 / logged_ranks[key] for key in clicks) + 0.1
    assert load(spark, f"{tmp_path}/quality").first().mrr == pytest.approx(model_mrr)

    analyze = brute_force.make_analyzer(sample_dir)
    title_terms = {
        row["id"]: terms
        for row in read_table(sample_dir, "film_work")
        if (terms := analyze(row["title"]))
    }
    doc_freqs = Counter(term for terms in title_terms.values() for term in set(terms))
    avg_length = fmean(map(len, title_terms.values()))

    def compute_bm25(query_text: str, title: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(title) / avg_length)
        term_stats = [
            (title.count(term), brute_force.idf(len(title_terms), doc_freqs[term]))
            for term in analyze(query_text)
        ]
        return round(
            sum(idf * tf * 2.2 / (tf + length_norm) for tf, idf in term_stats), 6
        )

    def get_bm25_click_rank(request: dict) -> int:
        shown_ids = set(filter(None, request["shown_ids"]))
        ranked_ids = sorted(
            shown_ids,
            key=lambda film_id: (
                -compute_bm25(request["query_text"], title_terms.get(film_id, [])),
                film_id,
            ),
        )
        return ranked_ids.index(request["opened_id"]) + 1

    requests_by_id = {row["request_id"]: row for row in held_out_requests}
    assert model_mrr >= fmean(
        1 / get_bm25_click_rank(requests_by_id[request_id]) for request_id, _ in clicks
    )


def test_predicted_ratings_outperform_mean_baseline(spark, sample_dir, tmp_path):
    predictions = collect_by_key(
        models.predict_missing_ratings(spark, sample_dir, str(tmp_path))
    )
    films = read_table(sample_dir, "film_work")
    valid_ratings = {
        row["id"]: row["rating"]
        for row in films
        if row["rating"] is not None and 0 <= row["rating"] <= 10
    }
    train_ids = {
        row["id"] for row in films if is_before_train_cutoff(row["modified"])
    } & valid_ratings.keys()
    assert predictions.keys() == {row["id"] for row in films} - train_ids
    assert all(
        0 <= row["predicted_rating"] <= 10
        and row["needs_rating"] != (film_id in valid_ratings)
        for film_id, row in predictions.items()
    )

    train_mean = fmean(valid_ratings[film_id] for film_id in train_ids)
    held_out_ids = valid_ratings.keys() - train_ids
    rmse = math.sqrt(
        fmean(
            (predictions[film_id]["predicted_rating"] - valid_ratings[film_id]) ** 2
            for film_id in held_out_ids
        )
    )
    assert rmse <= 0.85 * math.sqrt(
        fmean((train_mean - valid_ratings[film_id]) ** 2 for film_id in held_out_ids)
    )
    assert load(spark, f"{tmp_path}/quality").first().rmse == pytest.approx(rmse)


def test_suggested_genres_outperform_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    suggestions = collect_dicts(
        models.suggest_film_genres(spark, sample_dir, str(tmp_path))
    )
    genres_by_film = get_genres_by_film(sample_dir)
    films = read_table(sample_dir, "film_work")
    train_ids = {
        row["id"]
        for row in films
        if is_before_train_cutoff(row["modified"]) and genres_by_film[row["id"]]
    }
    assert Counter(
        film_id for film_id, _ in {(row["id"], row["genre_id"]) for row in suggestions}
    ) == {row["id"]: 3 for row in films if row["id"] not in train_ids}

    [(majority_genre, _)] = Counter(
        genre_id for film_id in train_ids for genre_id in genres_by_film[film_id]
    ).most_common(1)
    eval_rows = [
        row for row in suggestions if row["rank"] == 1 and genres_by_film[row["id"]]
    ]
    accuracy = fmean(row["genre_id"] in genres_by_film[row["id"]] for row in eval_rows)
    assert (
        accuracy
        > fmean(majority_genre in genres_by_film[row["id"]] for row in eval_rows) + 0.2
    )
    assert load(spark, f"{tmp_path}/quality").first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    "job",
    [
        models.learned_search_ranking,
        models.predict_missing_ratings,
        models.suggest_film_genres,
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job
):
    tables = awkward()
    pre_cutoff_ids = {
        row[0] for row in tables["film_work"] if is_before_train_cutoff(row[4])
    }
    overrides_by_job = {
        models.learned_search_ranking: {
            "search_log": [
                row if row[1] < models.TRAIN_REQUESTS_BEFORE else (*row[:4], film(0))
                for row in tables["search_log"]
            ]
        },
        models.predict_missing_ratings: {
            "film_work": [
                (
                    (*row[:3], 1.0, row[4])
                    if row[0] not in pre_cutoff_ids and row[3] == 7.1
                    else row
                )
                for row in tables["film_work"]
            ]
        },
        models.suggest_film_genres: {
            "genre_film_work": [
                row if row[0] in pre_cutoff_ids else (row[0], genre(1))
                for row in tables["genre_film_work"]
            ]
        },
    }
    assert_same_rows(
        collect_dicts(
            job(spark, write_tables(tmp_path, tables | overrides_by_job[job]))
        ),
        collect_dicts(job(spark, awkward_dir)),
    )


def test_topic_purity_by_genre_exceeds_random_baseline(spark, sample_dir):
    topics = collect_by_key(models.cluster_film_topics(spark, sample_dir))
    genres_by_film = get_genres_by_film(sample_dir)

    def compute_purity(assignments: list[int]) -> float:
        genre_counts_by_topic = defaultdict(Counter)
        for film_id, topic in zip(topics, assignments):
            genre_counts_by_topic[topic].update(genres_by_film[film_id])
        return sum(
            max(counts.values(), default=0) for counts in genre_counts_by_topic.values()
        ) / len(assignments)

    topic_ids = [row["topic"] for row in topics.values()]
    assert len(topics) == len(read_table(sample_dir, "film_work"))
    assert (
        compute_purity(topic_ids)
        > compute_purity(random.Random(0).sample(topic_ids, len(topic_ids))) + 0.03
    )


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write synthetic films on three themes, with a log of users searching "cosmos" and clicking "Space" films."""
    rng = random.Random(0)
    themes = [
        "rocket orbit planet comet alien",
        "horse ranch saddle cattle sheriff",
        "корабль капитан остров парус шторм",
    ]
    films = [
        (
            film(n),
            ["Space", "Horse", "Остров"][n % 3],
            " the ".join(rng.sample(themes[n % 3].split(), 4)),
            5.0,
            OLD,
        )
        for n in range(240)
    ]
    films += [
        (film(900), "Ranch Sheriff", None, 5.0, OLD),
        (film(901), None, "N/A", 5.0, OLD),
    ]
    search_log = [
        (n, NEW, ["cosmos", "pony", "берег"][n % 3], [film(n)], film(n))
        for n in range(30)
    ]
    tables = {
        "film_work": films,
        "search_log": search_log,
        "stop_words": STOP_WORDS,
        "search_queries": [(1, "cosmos", None, None), (2, "horses", None, None)],
    }
    return write_tables(tmp_path_factory.mktemp("themed"), tables)


def test_clustering_separates_themes_and_assigns_every_film(spark, themed_dir):
    topics = collect_by_key(models.cluster_film_topics(spark, themed_dir))
    topics_by_theme = [
        {topics[film(n)]["topic"] for n in range(theme, 240, 3)} for theme in range(3)
    ]
    assert sum(map(len, topics_by_theme)) == len(set().union(*topics_by_theme))
    assert topics[film(900)]["topic"] in topics_by_theme[1]
    assert topics[film(901)] == {"id": film(901), "topic": -1, "label": "other"}
    assert set(topics[film(0)]["label"].split()) <= {
        "rocket",
        "orbit",
        "planet",
        "comet",
        "alien",
    }


def test_clustering_uses_full_training_vocabulary_and_requested_topic_count(
    spark, tmp_path
):
    terms_by_film = [
        [f"w{n}x{position}" for position in range(100)] for n in range(100)
    ]
    films = [
        (film(n), None, " ".join(terms), 5.0, OLD)
        for n, terms in enumerate(terms_by_film)
    ]
    films += [
        (film(1000 + n), terms[-1], None, 5.0, OLD)
        for n, terms in enumerate(terms_by_film)
    ]
    topics = collect_by_key(
        models.cluster_film_topics(
            spark, write_tables(tmp_path, {"film_work": films}), topics=12
        )
    )
    assert {row["topic"] for row in topics.values()} == set(range(12))
    assert all(
        topics[film(1000 + n)]["topic"] == topics[film(n)]["topic"] for n in range(100)
    )


def test_synonym_expansion_returns_hits_for_zero_result_query(spark, themed_dir):
    synonyms_df = models.learned_query_synonyms(spark, themed_dir)
    assert set(
        collect_by_key(synonyms_df.filter("term = 'rocket'"), "related_term")
    ) == {"orbit", "planet", "comet", "alien"}

    hits = collect_dicts(models.widened_title_search(spark, themed_dir))
    assert {(row["query_id"], row["id"], row["total"]) for row in hits} == {
        (1, film(n), 80) for n in range(0, 30, 3)
    }


def test_topics_and_synonyms_are_consistent_on_edge_case_rows(spark, awkward_dir):
    topics = collect_by_key(models.cluster_film_topics(spark, awkward_dir))
    assert topics.keys() == {row["id"] for row in read_table(awkward_dir, "film_work")}
    labels = {row["topic"]: row["label"] for row in topics.values()}
    assert all(
        row["label"] and row["label"] == labels[row["topic"]] for row in topics.values()
    )

    analyze = brute_force.make_analyzer(awkward_dir)
    cooccurrence_counts = Counter()
    for terms in (
        analyze(row["description"]) for row in read_table(awkward_dir, "film_work")
    ):
        cooccurrence_counts.update(
            {
                frozenset(pair)
                for offset in (1, 2, 3)
                for pair in zip(terms, terms[offset:])
            }
        )
    synonyms = collect_dicts(models.learned_query_synonyms(spark, awkward_dir))
    description_synonyms = [
        row for row in synonyms if row["evidence"] == ["descriptions"]
    ]
    assert all(
        row["term"] != row["related_term"] and 0 < row["score"] < 2 for row in synonyms
    )
    assert description_synonyms
    assert all(
        row["films"]
        == cooccurrence_counts[frozenset([row["term"], row["related_term"]])]
        for row in description_synonyms
    )
