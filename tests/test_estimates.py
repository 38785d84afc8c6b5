"""Tests that approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import math
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from reelfold.jobs import estimates
from reelfold.operators import sketches
from tests import brute_force
from tests.catalogues import OLD, film
from tests.support import (
    collect_by_key,
    read_table,
    collect_dicts,
    run_sql,
    write_tables,
)


def test_distinct_people_per_genre(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT coalesce(genre_id, 'all') AS genre_id, role, count(DISTINCT person_id) AS people
        FROM person_film_work JOIN (FROM genre_film_work WHERE genre_id IS NOT NULL) USING (film_work_id)
        WHERE person_id IS NOT NULL AND role IN ('actor', 'writer', 'director') GROUP BY role, ROLLUP (genre_id)""",
    )
    actual = {
        (row["genre_id"], row["role"]): row["people"]
        for row in collect_dicts(estimates.approx_genre_people(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for row in expected:
        assert abs(actual[row["genre_id"], row["role"]] - row["people"]) <= max(
            2, 0.05 * row["people"]
        )


def test_lag_percentiles(spark, data_dir):
    lags_by_table = defaultdict(dict)
    for edit in read_table(data_dir, "catalog_edits"):
        if edit["modified"] and not edit["deleted"]:
            lag = edit["committed_at"] - edit["modified"]
            lags_by_table[edit["source_table"]][edit["edit_id"]] = lag // timedelta(
                microseconds=1
            )
    actual = collect_dicts(estimates.approx_edit_lag_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(lags_by_table)
    for row in actual:
        sorted_lags = sorted(lags_by_table[row["source_table"]].values())
        ranks = range(
            bisect_left(sorted_lags, row["lag_micros"]) + 1,
            bisect_right(sorted_lags, row["lag_micros"]) + 1,
        )
        assert row["edits"] == len(sorted_lags)
        assert any(
            abs(rank - len(sorted_lags) * row["percentile"] / 100)
            <= 0.002 * len(sorted_lags) + 1
            for rank in ranks
        )


def test_frequent_terms(spark, data_dir):
    tokenize = brute_force.make_tokenizer(data_dir)
    exact_counts = Counter(
        token
        for row in read_table(data_dir, "film_work")
        for token in tokenize(row["title"]) + tokenize(row["description"])
    )
    actual = collect_by_key(estimates.approx_frequent_terms(spark, data_dir), "token")
    total = exact_counts.total()
    assert {
        token for token, count in exact_counts.items() if count >= 0.001 * total
    } <= actual.keys()
    for token, row in actual.items():
        assert row["total"] == total
        assert (
            exact_counts[token]
            >= 0.0005 * total
            >= abs(row["estimate"] - exact_counts[token])
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "if(id % 1000 = 0, 'at the share', if(id % 2010 = 1, 'under half', string(id))) AS value"
    [heavy_hitter] = collect_dicts(
        sketches.find_frequent_values(
            spark.range(1_000_000).selectExpr(value_expr), "value", 0.001
        )
    )
    assert heavy_hitter["value"] == "at the share"
    assert abs(heavy_hitter["estimate"] - 1000) <= 250


def test_ledger_membership(spark, data_dir):
    synced_keys = {
        (row["entity"], row["id"])
        for row in read_table(data_dir, "sync_ledger")
        if row["ledger"] == "success"
    }
    actual = {
        (row["entity"], row["id"]): row["maybe_known"]
        for row in collect_dicts(estimates.approx_ledger_membership(spark, data_dir))
    }
    false_positive_flags = [actual[key] for key in actual.keys() - synced_keys]
    assert len(actual) == sum(
        len(read_table(data_dir, name)) for name in ("film_work", "person", "genre")
    )
    assert all(actual[key] for key in actual.keys() & synced_keys)
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 10


def test_bloom_filter_is_compact_with_low_false_positive_rate_on_large_input(spark):
    bloom_filter_df = sketches.build_bloom_filter(spark.range(200_000), ["id"])
    positives_df = sketches.might_contain(
        bloom_filter_df, spark.range(400_000), ["id"], "found"
    ).filter("found")
    assert bloom_filter_df.count() <= 200_000 // 16 + 1
    assert positives_df.filter("id < 200000").count() == 200_000
    assert positives_df.filter("id >= 200000").count() < 0.003 * 200_000


def test_similar_films(spark, data_dir):
    analyze = brute_force.make_analyzer(data_dir)
    term_freqs_by_film = {
        row["id"]: Counter(analyze(row["title"]) + analyze(row["description"]))
        for row in read_table(data_dir, "film_work")
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_film.values() for term in term_freqs
    )
    num_docs = sum(map(bool, term_freqs_by_film.values()))
    weights = defaultdict(dict)
    for film_id, term_freqs in term_freqs_by_film.items():
        vector = {
            term: tf * brute_force.idf(num_docs, doc_freqs[term])
            for term, tf in term_freqs.items()
        }
        norm = math.hypot(*vector.values())
        for term, weight in vector.items():
            weights[term][film_id] = weight / norm

    neighbours_by_film = defaultdict(list)
    for row in sorted(
        collect_dicts(estimates.approx_similar_films(spark, data_dir)),
        key=lambda row: row["rank"],
    ):
        neighbours_by_film[row["id"]].append(row)
    exact_top_k_sum = 0
    for film_id, term_freqs in term_freqs_by_film.items():
        similarities = Counter()
        for term in term_freqs:
            similarities.update(
                {
                    other_id: weight * weights[term][film_id]
                    for other_id, weight in weights[term].items()
                    if other_id != film_id
                }
            )
        exact_top_k_sum += sum(
            similarity for _, similarity in similarities.most_common(5)
        )
        neighbours = neighbours_by_film[film_id]
        assert [row["rank"] for row in neighbours] == list(range(1, 6))[
            : len(neighbours)
        ]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-round(row["similarity"], 6), row["other_id"])
        )
        assert all(
            math.isclose(row["similarity"], similarities[row["other_id"]])
            for row in neighbours
        )
    assert (
        sum(
            row["similarity"]
            for neighbours in neighbours_by_film.values()
            for row in neighbours
        )
        >= 0.8 * exact_top_k_sum
    )


def test_computes_exact_cosine_similarity_for_long_texts_in_linear_time(
    spark, tmp_path
):
    shared_text = " ".join(f"w{number}" for number in range(8000))
    source_dir = write_tables(
        tmp_path,
        {"film_work": [(film(n), f"own{n}", shared_text, 5.0, OLD) for n in range(24)]},
    )
    start_time = time.monotonic()
    actual = collect_dicts(estimates.approx_similar_films(spark, source_dir))
    shared_norm_sq = 8000 * brute_force.idf(24, 24) ** 2
    unique_norm_sq = brute_force.idf(24, 1) ** 2
    assert len(actual) == 24 * 5 and all(
        math.isclose(
            row["similarity"], shared_norm_sq / (shared_norm_sq + unique_norm_sq)
        )
        for row in actual
    )
    assert time.monotonic() - start_time < 90


def test_matches_duplicate_texts_containing_only_frequent_terms(spark, tmp_path):
    words = ["lake", "camp", "lamp", "trip", "storm"]
    titles = words * 20 + [" ".join(words)] * 50
    films = [
        (film(number), title, None, 5.0, OLD) for number, title in enumerate(titles)
    ]
    actual = collect_dicts(
        estimates.approx_similar_films(
            spark, write_tables(tmp_path, {"film_work": films})
        )
    )
    assert [round(row["similarity"], 9) for row in actual] == [1] * 5 * len(films)
