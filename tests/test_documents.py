"""Tests for building and validating documents, using a catalogue with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelfold.jobs import syncing
from reelfold.operators.validation import FieldRule, check_documents
from reelfold.plans.genres import GENRES
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSON_FILMS, PERSON_SCHEMA, PERSONS
from reelfold.schema import get_indexed_fields
from reelfold.sources.tables import NAME_COLUMNS, open_source
from tests.catalogues import MARK, NEW, OLD, film, genre, person
from tests.support import collect_by_key, collect_sorted_tuples

WATERMARKS = dict.fromkeys(NAME_COLUMNS, MARK)


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return open_source(spark, tiny_dir)


@pytest.fixture(scope="module")
def movies(tables):
    return collect_by_key(MOVIES.extract(tables))


@pytest.fixture(scope="module")
def persons(tables):
    return collect_by_key(PERSONS.extract(tables))


def ids(records: list[dict]) -> list[str]:
    return [record["id"] for record in records]


def test_deduplicates_names_without_merging_distinct_people(movies):
    assert ids(movies[film(1)]["actors"]) == [person(1), person(2), person(3)]
    assert movies[film(1)]["actors_names"] == ["Ann Lee", "Greg Camp"]


def test_arrays_are_empty_without_links_and_unknown_roles_are_ignored(movies):
    for field in (
        "actors",
        "writers",
        "directors",
        "actors_names",
        "writers_names",
        "directors_names",
    ):
        assert movies[film(3)][field] == movies[film(5)][field] == []
    assert movies[film(3)]["genres"] == []


def test_rating_is_required_and_description_is_optional(movies):
    assert movies[film(4)]["errors"] == [{"path": "imdb_rating", "code": "missing"}]
    assert (movies[film(2)]["outcome"], movies[film(2)]["age_limit"]) == ("loaded", 18)


def test_films_are_keyed_by_role_and_empty_roles_are_omitted(persons):
    film_ids_by_role = {role: ids(films) for role, films in persons[person(2)]["films"]}
    assert film_ids_by_role == {
        "actor": [film(1)],
        "director": [film(2)],
        "writer": [film(1)],
    }
    assert [role for role, _ in persons[person(1)]["films"]] == ["actor"]
    assert persons[person(5)]["films"] == []


def test_invalid_person_reports_failure_reason_and_skips_aggregation(persons):
    unrated = persons[person(4)]
    producer = persons[person(6)]
    assert (unrated["outcome"], unrated["errors"]) == (
        "rejected",
        [{"path": "films", "code": "unrated"}],
    )
    assert (producer["outcome"], producer["undeclared"]) == (
        "refused",
        ["films.producer"],
    )
    assert unrated["films"] is producer["films"] is None


def test_incremental_load_fully_rebuilds_affected_movies_and_skips_rows_at_watermark(
    tables, movies
):
    assert collect_by_key(MOVIES.extract(tables, WATERMARKS)) == {
        film(n): movies[film(n)] for n in (1, 2, 3)
    }
    assert collect_by_key(PERSONS.extract(tables, WATERMARKS)).keys() == {
        person(1),
        person(5),
    }
    assert collect_by_key(GENRES.extract(tables, WATERMARKS)).keys() == {genre(2)}


def test_polled_link_propagates_film_changes_to_people(tables):
    polled_entity = replace(PERSONS, links=(replace(PERSON_FILMS, polled=True),))
    watermarks = {"person": NEW, "film_work": OLD}
    assert (
        collect_by_key(PERSONS.extract(tables, watermarks)),
        collect_by_key(polled_entity.extract(tables, watermarks)).keys(),
    ) == ({}, {person(6)})


def test_filtering_before_grouping_truncates_documents(spark, tiny_dir):
    actual = collect_by_key(syncing.movies_row_filter(spark, tiny_dir))
    assert {key: movie["truncated"] for key, movie in actual.items()} == {
        film(1): True,
        film(2): True,
        film(3): False,
    }
    assert (ids(actual[film(1)]["actors"]), ids(actual[film(1)]["genres"])) == (
        [person(1)],
        [genre(1), genre(3)],
    )
    assert (ids(actual[film(2)]["actors"]), ids(actual[film(2)]["genres"])) == (
        [person(4)],
        [genre(2)],
    )


@pytest.mark.parametrize("entity", [MOVIES, PERSONS], ids=lambda entity: entity.name)
def test_flat_rows_and_nested_documents_produce_same_outcomes_and_indexed_values(
    spark, awkward_dir, entity
):
    tables = open_source(spark, awkward_dir)
    nested_entity = replace(entity, screen=None, elements=None)
    assert collect_sorted_tuples(entity.outcomes(tables)) == collect_sorted_tuples(
        nested_entity.outcomes(tables)
    )
    flat_df, nested_df = (
        variant.collection(tables).units(get_indexed_fields(entity.schema))
        for variant in (entity, nested_entity)
    )
    exploded_columns = {"values": F.explode("values")}
    assert collect_sorted_tuples(
        flat_df.withColumns(exploded_columns)
    ) == collect_sorted_tuples(nested_df.withColumns(exploded_columns))


def test_rule_on_collection_field_checks_aggregated_value(tables):
    credited_persons = replace(
        PERSONS, rules=(FieldRule("films", check=lambda films: F.size(films) > 0),)
    )
    assert collect_by_key(credited_persons.documents(tables)).keys() == {
        person(1),
        person(2),
        person(3),
    }


def test_rewrite_rules_run_before_validation(tables):
    rules = (
        FieldRule("name", check=lambda name: name != "DRAMA", code="banned"),
        FieldRule("name", rewrite=F.upper),
    )
    validated = collect_by_key(replace(GENRES, rules=rules).extract(tables))
    assert validated[genre(1)]["errors"] == [{"path": "name", "code": "banned"}]
    assert (validated[genre(2)]["name"], validated[genre(2)]["outcome"]) == (
        "COMEDY",
        "loaded",
    )


def test_validation_reports_path_of_invalid_map_element(spark):
    films = {
        "actor": [(film(1), "Fine", 1.0), (film(2), None, float("nan")), None],
        "grip": [],
    }
    input_df = spark.createDataFrame(
        [(person(1), "Ann", films)], PERSON_SCHEMA.simpleString()
    )
    validated = check_documents(input_df, PERSON_SCHEMA).first()
    assert dict(validated.errors) == {
        "films.actor.1.title": "missing",
        "films.actor.1.imdb_rating": "not_finite",
        "films.actor.2": "missing",
    }
    assert (validated.undeclared, validated.outcome) == (["films.grip"], "rejected")


def test_default_does_not_replace_explicit_null(tables):
    entity_with_null = replace(
        MOVIES,
        query=lambda source: MOVIES.query(source).selectExpr(
            "*", "int(NULL) AS age_limit"
        ),
    )
    assert {
        movie["age_limit"]
        for movie in collect_by_key(entity_with_null.build(tables)).values()
    } == {None}


@pytest.mark.parametrize(
    ("column", "value", "path"),
    [
        ("poster", "'x'", "poster"),
        (
            "genres",
            "array(named_struct('id', id, 'name', title, 'rank', 1))",
            "genres.rank",
        ),
    ],
)
def test_build_raises_when_query_returns_fields_not_in_schema(
    tables, column, value, path
):
    with pytest.raises(ValueError, match=path):
        replace(
            MOVIES,
            query=lambda source: MOVIES.query(source).withColumn(column, F.expr(value)),
        ).build(tables)
