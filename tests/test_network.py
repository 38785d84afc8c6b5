"""Tests for the credit graph, compared with pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from reelfold.jobs import network
from reelfold.operators.graph import NEIGHBOURS_PER_ROW, connected_components, pagerank
from reelfold.operators.partners import find_top_partners
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_sorted_tuples,
)

EDGES_SCHEMA = "member bigint, team bigint"


def get_first_shared_films(
    cast_by_film: dict[str, set[str]],
) -> dict[str, dict[str, str]]:
    """Return, for each person, the smallest film ID shared with each of their neighbours."""
    shared_films = defaultdict(dict)
    for film_id in sorted(cast_by_film):
        for person_id, neighbour_id in permutations(cast_by_film[film_id], 2):
            shared_films[person_id].setdefault(neighbour_id, film_id)
    return shared_films


def breadth_first_search(
    start: str, neighbours: dict[str, dict[str, str]]
) -> dict[str, dict]:
    visited, frontier = {start: {"distance": 0, "via_id": None, "via_film": None}}, [
        start
    ]
    while frontier:
        edges = sorted(
            (src, film_id, dst)
            for src in frontier
            for dst, film_id in neighbours[src].items()
            if dst not in visited
        )
        for src, film_id, dst in edges:
            visited.setdefault(
                dst,
                {
                    "distance": visited[src]["distance"] + 1,
                    "via_id": src,
                    "via_film": film_id,
                },
            )
        frontier = {dst for _, _, dst in edges}
    return visited


def test_connected_components(spark, data_dir):
    names, cast_by_film = brute_force.load_names_and_casts(data_dir)
    neighbours = get_first_shared_films(cast_by_film)
    expected = {}
    for start in sorted(names):
        if start not in expected:
            component = breadth_first_search(start, neighbours)
            expected |= {
                member: {"id": member, "component": start, "size": len(component)}
                for member in component
            }
    assert collect_by_key(network.credit_graph_components(spark, data_dir)) == expected


def test_degrees_of_separation(spark, data_dir):
    _, cast_by_film = brute_force.load_names_and_casts(data_dir)
    film_counts = Counter(member for cast in cast_by_film.values() for member in cast)
    visited = breadth_first_search(
        min(film_counts, key=lambda member: (-film_counts[member], member)),
        get_first_shared_films(cast_by_film),
    )
    assert collect_by_key(network.degrees_of_separation(spark, data_dir)) == {
        person_id: {"id": person_id, **path_info}
        for person_id, path_info in visited.items()
    }


def test_duplicate_person_candidates(spark, data_dir):
    names, cast_by_film = brute_force.load_names_and_casts(data_dir)
    normalised = {
        member: " ".join(brute_force.tokens(name)) for member, name in names.items()
    }
    pair_counts = Counter(
        pair
        for cast in cast_by_film.values()
        for pair in combinations(sorted(filter(normalised.get, cast)), 2)
    )
    expected = [
        {"id_a": a, "id_b": b, "edits": edits, "shared_films": film_count}
        for (a, b), film_count in pair_counts.items()
        if len(set(normalised[a]) ^ set(normalised[b])) <= 2
        and (edits := brute_force.edit_distance(normalised[a], normalised[b])) <= 1
    ]
    assert_same_rows(
        collect_dicts(network.duplicate_person_candidates(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("small_team", "largest"), [(1, 40), (4, 40), (1, 88), (50, 40)]
)
def test_top_partners_are_exact_for_any_team_size_threshold(spark, small_team, largest):
    rng = random.Random(small_team + largest)
    teams = {
        1000 + team: rng.sample(range(90), rng.choice([1, 2, 3, 5, 9, largest]))
        for team in range(40)
    }
    shared_counts = defaultdict(Counter)
    for member, partner in (
        pair for members in teams.values() for pair in permutations(members, 2)
    ):
        shared_counts[member][partner] += 1
    expected = [
        {
            "member": member,
            "rank": rank,
            "other": partner,
            "shared": count,
            "partners": len(partners),
        }
        for member, partners in shared_counts.items()
        for rank, (partner, count) in enumerate(
            sorted(partners.items(), key=lambda item: (-item[1], item[0]))[:3], 1
        )
    ]
    edges_df = spark.createDataFrame(
        [(member, team) for team, members in teams.items() for member in members],
        EDGES_SCHEMA,
    )
    assert_same_rows(
        collect_dicts(find_top_partners(edges_df, 3, small_team)), expected
    )


def test_large_overlapping_teams_avoid_pairwise_join(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id AS member", "explode(if(id < 100000, array(-1L), array(-1L, -2L))) AS team"
    )
    counts_df = (
        find_top_partners(edges_df, 1).groupBy("other", "shared", "partners").count()
    )
    assert set(collect_sorted_tuples(counts_df)) == {
        (0, 1, 199_999, 99_999),
        (1, 1, 199_999, 1),
        (100_000, 2, 199_999, 99_999),
        (100_001, 2, 199_999, 1),
    }


def test_eight_large_overlapping_teams_avoid_pairwise_join(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id AS member", "explode(sequence(-1L, -1 - id DIV 25000)) AS team"
    )
    counts_df = (
        find_top_partners(edges_df, 1).groupBy("other", "shared", "partners").count()
    )
    group_starts = [
        (25_000 * (team_count - 1), team_count) for team_count in range(1, 9)
    ]
    assert set(collect_sorted_tuples(counts_df)) == {
        (first_id + offset, team_count, 199_999, 1 if offset else 24_999)
        for first_id, team_count in group_starts
        for offset in (0, 1)
    }


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(1, 400).selectExpr(
        "explode(array(id, id + 1)) AS member", "-id AS team"
    )
    components_df = connected_components(
        chain_df.union(spark.createDataFrame([(5000, -5000)], EDGES_SCHEMA))
    )
    assert collect_sorted_tuples(
        components_df.groupBy("component").count().select("count")
    ) == [(2,), (799,)]


def test_pagerank_preserves_score_of_hub_split_across_rows(spark):
    num_spokes = 3 * NEIGHBOURS_PER_ROW
    scores = collect_by_key(
        pagerank(
            spark.range(num_spokes).selectExpr("id AS member", "-1L AS team"),
            iterations=3,
        ),
        "node",
    )
    hub_score = spoke_score = uniform_score = 1 / (num_spokes + 1)
    for _ in range(3):
        hub_score, spoke_score = (
            0.15 * uniform_score + 0.85 * num_spokes * spoke_score,
            0.15 * uniform_score + 0.85 * hub_score / num_spokes,
        )
    assert scores[-1]["score"] == pytest.approx(hub_score)
    assert sum(row["score"] for row in scores.values()) == pytest.approx(1)
