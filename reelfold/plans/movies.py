"""Movie documents: a film with its genres and its people by role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold import schema
from reelfold.functions.ids import pack_ids, unpack_ids, unpacked_sql
from reelfold.operators.changes import (
    Watermarks,
    get_change_reasons,
    filter_changed_since,
)
from reelfold.operators.links import (
    Link,
    Tables,
    join_children,
    filter_links_by_children,
)
from reelfold.operators.merging import union_all
from reelfold.operators.nesting import (
    collect_distinct_structs,
    distinct_values,
    nest_children,
)
from reelfold.operators.ranking import number_rows
from reelfold.operators.skew import skew_join
from reelfold.plans.entity import Entity
from reelfold.workspace import materialize, materialize_all

ROLES = ("actor", "writer", "director")
HAS_KNOWN_ROLE = f"ifnull(role IN {ROLES}, false)"

FILM_PEOPLE = Link("person_film_work", "film_work_id", "person", "person_id")
FILM_GENRES = Link("genre_film_work", "film_work_id", "genre", "genre_id")

MOVIE_SCHEMA = StructType(
    [
        schema.uuid(),
        schema.number("imdb_rating"),
        schema.integer("age_limit", optional=True, default=18),
        schema.objects("genres", [schema.uuid(), schema.text("name")]),
        schema.text("title", raw=True),
        schema.text("description", optional=True),
        schema.texts("directors_names", of="directors.full_name", null_items=True),
        schema.texts("actors_names", of="actors.full_name"),
        schema.texts("writers_names", of="writers.full_name"),
        *(
            schema.objects(f"{role}s", [schema.uuid(), schema.text("full_name")])
            for role in ROLES
        ),
    ]
)


def join_genres_and_people(
    tables: Tables, root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the genres and people linked to each film, in the format of ``join_children``.

    A credit that references a missing person becomes a row of nulls, which validation then reports. Links to
    missing genres and credits with unknown roles are dropped.
    """
    people = join_children(tables, root, FILM_PEOPLE, keep_dangling=True)
    return join_children(tables, root, FILM_GENRES), people.filter(HAS_KNOWN_ROLE)


def movie_documents(tables: Tables) -> DataFrame:
    """Denormalize the five source tables into one unvalidated document per film."""
    genres, people = join_genres_and_people(tables)
    child_id = f"{unpacked_sql('id')} AS id"
    role_aggs = {
        f"{role}s": collect_distinct_structs(
            [child_id, "full_name"], f"role = '{role}'"
        )
        for role in ROLES
    }

    movies = pack_ids(
        tables["film_work"].selectExpr(
            "id", "rating AS imdb_rating", "title", "description"
        ),
        "id",
    )
    movies = nest_children(
        movies, genres, {"genres": collect_distinct_structs([child_id, "name"])}
    )
    movies = unpack_ids(nest_children(movies, people, role_aggs), "id")
    return movies.withColumns(
        {f"{name}_names": distinct_values(name, "full_name") for name in role_aggs}
    )


def movie_elements(tables: Tables) -> DataFrame:
    """Return the nested objects of the movie documents as flat rows."""
    genres, people = join_genres_and_people(tables, "film_work")
    elements = [
        genres.selectExpr("root_id", "'genres' AS list", "id", "name"),
        people.selectExpr("root_id", "role || 's' AS list", "id", "full_name"),
    ]
    return unpack_ids(union_all(elements).distinct(), "root_id", "id")


def screen_links(tables: Tables) -> DataFrame:
    """Return validation errors for films linked to a genre or person with a null name, or to a missing person."""
    named_people = pack_ids(
        tables["person"].filter("full_name IS NOT NULL"), "id"
    ).selectExpr("id AS person_id")
    credits = pack_ids(
        tables["person_film_work"].filter(HAS_KNOWN_ROLE), "film_work_id", "person_id"
    )
    invalid_credits = unpack_ids(
        skew_join(credits, named_people, "person_id", "left_anti"), "film_work_id"
    )
    invalid_genre_links = filter_links_by_children(
        tables["genre_film_work"], FILM_GENRES, tables["genre"].filter("name IS NULL")
    )
    violations = [
        invalid_credits.selectExpr("film_work_id AS id", "role || 's' AS path"),
        invalid_genre_links.selectExpr("id", "'genres' AS path"),
    ]
    return (
        union_all(violations)
        .groupBy("id")
        .agg(collect_distinct_structs(["path", "'missing' AS code"]).alias("errors"))
    )


def locate_faults(tables: Tables) -> DataFrame:
    """Return the errors that ``screen_links`` detects, with each invalid element's array index in the path.

    Elements are numbered as flat rows so that even a very large cast is distributed across all tasks.
    """
    numbered = number_rows(movie_elements(tables), ["root_id", "list"], ["id"])
    paths_sql = """array_compact(array(
        concat_ws('.', list, position - 1, if(list = 'genres', 'name', 'full_name')),
        if(id IS NULL, concat_ws('.', list, position - 1, 'id'), NULL),
        if(list IN ('actors', 'writers'), list || '_names.0', NULL)))"""
    violations = numbered.filter("ifnull(name, full_name) IS NULL").selectExpr(
        "root_id AS id", f"explode({paths_sql}) AS path"
    )
    return violations.groupBy("id").agg(
        collect_distinct_structs(["path", "'missing' AS code"]).alias("errors")
    )


MOVIES = Entity(
    name="movies",
    root="film_work",
    schema=MOVIE_SCHEMA,
    query=movie_documents,
    links=(FILM_PEOPLE, FILM_GENRES),
    batch_size=50,
    screen=screen_links,
    locate=locate_faults,
    elements=movie_elements,
)


def build_row_filtered_movies(tables: Tables, watermarks: Watermarks) -> DataFrame:
    """Build the valid documents of an extract that filters the joined credit-by-genre rows before grouping them.

    Such an extract drops links, and ``truncated`` flags the affected documents. The credit-by-genre join is
    never computed here: a link is retained if and only if its film changed, its own child changed, or any of
    the film's children of the other type changed.
    """
    changed_films = materialize(
        get_change_reasons(tables, "film_work", MOVIES.links, watermarks)
    )

    def flag_retained_links(link: Link, other_link: Link) -> DataFrame:
        film_flags = changed_films.selectExpr(
            f"id AS {link.root_key}",
            f"self_changed OR changed_{other_link.child} > 0 AS whole",
        )
        changed_children = filter_changed_since(
            tables[link.child], watermarks.get(link.child)
        )
        df = skew_join(tables[link.table], film_flags, link.root_key)
        df = skew_join(
            df,
            changed_children.selectExpr(f"id AS {link.child_key}", "true AS own"),
            link.child_key,
            "left",
        )
        return df.withColumn("kept", F.expr("whole OR own IS NOT NULL")).drop(
            "whole", "own"
        )

    credits, genre_links = materialize_all(
        flag_retained_links(FILM_PEOPLE, FILM_GENRES),
        flag_retained_links(FILM_GENRES, FILM_PEOPLE),
    )
    filtered_tables = {
        "film_work": tables["film_work"].join(changed_films, "id", "left_semi"),
        "person": tables["person"],
        "genre": tables["genre"],
        "person_film_work": credits.filter("kept"),
        "genre_film_work": genre_links.filter("kept"),
    }
    dropped_links = union_all([credits, genre_links]).filter("NOT kept")
    truncated = dropped_links.selectExpr(
        "film_work_id AS id", "true AS truncated"
    ).distinct()
    return (
        MOVIES.loadable(MOVIES.build(filtered_tables))
        .join(truncated, "id", "left")
        .fillna({"truncated": False})
    )
