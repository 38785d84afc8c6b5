"""Person documents: a person with their full filmography by role.

A placeholder person can account for a large share of all credits, and one invalid film excludes a person from
the index. Credits are therefore validated as flat rows, and only loadable filmographies are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold import schema
from reelfold.functions.ids import pack_ids, unpack_ids, unpacked_sql
from reelfold.functions.sql_text import quote
from reelfold.functions.values import is_finite
from reelfold.operators.changes import filter_changed_since
from reelfold.operators.links import Link, Tables, join_children
from reelfold.operators.merging import union_all
from reelfold.operators.nesting import (
    collect_distinct_structs,
    nest_children,
    regroup_by_key,
)
from reelfold.operators.sieve import sparse_join
from reelfold.operators.skew import skew_join
from reelfold.operators.validation import NO_ERRORS, error_sql
from reelfold.plans.entity import Entity
from reelfold.plans.movies import HAS_KNOWN_ROLE, ROLES

# Polling only detects changes to the person row; film updates propagate to people through the edit stream.
PERSON_FILMS = Link(
    "person_film_work",
    "person_id",
    "film_work",
    "film_work_id",
    polled=False,
    unused=("description",),
)

FILM_FIELDS = [
    schema.uuid(),
    schema.text("title", raw=True),
    schema.number("imdb_rating"),
]
PERSON_SCHEMA = StructType(
    [
        schema.uuid(),
        schema.text("full_name", raw=True),
        schema.grouped_objects("films", ROLES, FILM_FIELDS),
    ]
)

# Map keys cannot be null, so a null role becomes the string 'null', matching its JSON representation.
_ROLE_KEY = "ifnull(role, 'null')"


def join_credited_films(tables: Tables, root: str | None = None) -> DataFrame:
    """Join credits to existing films, returning ``root_id`` (the person), ``role`` and the film's fields."""
    credits = join_children(tables, root, PERSON_FILMS)
    return credits.selectExpr(
        "root_id", f"{_ROLE_KEY} AS role", "id", "title", "rating AS imdb_rating"
    )


def person_documents(tables: Tables) -> DataFrame:
    """Build one unvalidated document per person, with ``films`` keyed by role and empty roles omitted."""
    fields = {field.name: field.name for field in FILM_FIELDS}
    films_agg = collect_distinct_structs(
        [
            "role",
            *(
                f"{unpacked_sql(name)} AS id" if name == "id" else name
                for name in fields
            ),
        ]
    )
    people = unpack_ids(
        nest_children(
            pack_ids(tables["person"], "id"),
            join_credited_films(tables),
            {"films": films_agg},
        ),
        "id",
    )
    return people.select(
        "id", "full_name", regroup_by_key("films", "role", fields).alias("films")
    )


def person_elements(tables: Tables) -> DataFrame:
    """Return the nested objects of the person documents as flat rows."""
    credits = unpack_ids(
        join_credited_films(tables, "person").distinct(), "root_id", "id"
    )
    return credits.selectExpr("*", "'films.' || role AS list")


def person_faults(tables: Tables) -> DataFrame:
    """Return one row per violation: a person's null name, or an invalid field in one of their distinct credits.

    Invalid films and unknown roles are both rare, so both filters are applied before the joins.
    """
    credits = tables["person_film_work"].selectExpr(
        "person_id AS id", "film_work_id AS child_id", "role"
    )
    films = tables["film_work"].withColumnRenamed("id", "child_id")
    error_codes = F.create_map(
        F.lit("title"),
        F.expr("if(title IS NULL, 'missing', NULL)"),
        F.lit("imdb_rating"),
        F.when(F.col("rating").isNull(), "missing").when(
            ~is_finite("rating"), "not_finite"
        ),
    )
    invalid_fields = films.select(
        "child_id", F.explode(error_codes).alias("field", "code")
    ).filter("code IS NOT NULL")
    unknown_roles = credits.filter(f"NOT {HAS_KNOWN_ROLE}").selectExpr(
        "*", "'role' AS field", "'undeclared' AS code"
    )
    violations = [
        sparse_join(credits, invalid_fields, "child_id"),
        skew_join(unknown_roles, films, "child_id", "left_semi"),
    ]
    name_violations = (
        tables["person"]
        .filter("full_name IS NULL")
        .selectExpr("id", "'full_name' AS field", "'missing' AS code")
    )
    violations = pack_ids(union_all(violations), "id", "child_id").distinct()
    people = pack_ids(tables["person"], "id")
    credit_violations = unpack_ids(
        skew_join(violations, people, "id", "left_semi"), "id", "child_id"
    )
    return union_all([credit_violations, name_violations]).select(
        "id", "child_id", "role", "field", "code"
    )


def count_credit_violations(tables: Tables) -> DataFrame:
    """Count the distinct films per violation type for each person with an invalid credit.

    ``first_film`` is the minimum id of those films and ``odd_role`` is the minimum undeclared role, if any.
    """
    violations = (
        tables["faults"] if "faults" in tables else person_faults(tables)
    ).filter("child_id IS NOT NULL")
    per_film = violations.groupBy("id", "child_id").agg(
        F.expr("any(field = 'title') AS untitled"),
        F.expr("any(field = 'imdb_rating') AS unrated"),
        F.expr(f"min({_ROLE_KEY}) FILTER (WHERE field = 'role') AS odd_role"),
    )
    return per_film.groupBy("id").agg(
        F.expr("count_if(untitled) AS untitled_films"),
        F.expr("count_if(unrated) AS unrated_films"),
        F.expr("count(odd_role) AS odd_role_films"),
        F.expr("min(child_id) AS first_film"),
        F.expr("min(odd_role) AS odd_role"),
    )


def screen_credits(tables: Tables) -> DataFrame:
    """Return people with invalid credits, with one error per violation type however many films are affected."""
    untitled_sql, unrated_sql = (
        f"if({code}_films > 0, {error_sql(quote('films'), code)}, {NO_ERRORS})"
        for code in ("untitled", "unrated")
    )
    return count_credit_violations(tables).selectExpr(
        "id",
        f"concat({untitled_sql}, {unrated_sql}) AS errors",
        "array_compact(array(concat('films.', odd_role))) AS undeclared",
    )


PERSONS = Entity(
    name="persons",
    root="person",
    schema=PERSON_SCHEMA,
    query=person_documents,
    links=(PERSON_FILMS,),
    screen=screen_credits,
    faults=person_faults,
    folds=("loaded",),
    elements=person_elements,
)


def explain_unloaded_people(tables: Tables) -> DataFrame:
    """Report which people a full load would reject or refuse and why, without building any documents."""
    people = (
        filter_changed_since(tables["person"], None)
        .join(count_credit_violations(tables), "id", "left")
        .fillna(0)
    )
    return people.filter("full_name IS NULL OR first_film IS NOT NULL").selectExpr(
        "id",
        "if(full_name IS NULL OR untitled_films + unrated_films > 0, 'rejected', 'refused') AS outcome",
        "full_name IS NULL AS name_missing",
        "untitled_films",
        "unrated_films",
        "odd_role_films",
        "first_film",
    )


def flatten_films_map(documents: DataFrame) -> DataFrame:
    """Replace the ``films`` map with one ``<role>_films`` array per role, for consumers without map support."""
    role_exprs = [
        f"ifnull(try_element_at(films, '{role}'), array()) AS {role}_films"
        for role in ROLES
    ]
    extra_columns = [
        name for name in documents.columns if name not in PERSON_SCHEMA.names
    ]
    return documents.selectExpr("id", "full_name", *role_exprs, *extra_columns)
