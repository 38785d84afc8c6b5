"""Genre documents and genre profiles, an additional document type that uses the same sync pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelfold import schema
from reelfold.functions.values import is_finite
from reelfold.operators.links import Link, Tables
from reelfold.operators.nesting import nest_children
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.plans.entity import Entity
from reelfold.plans.persons import FILM_FIELDS

NUM_TOP_FILMS = 10

GENRE_FILMS = Link(
    "genre_film_work", "genre_id", "film_work", "film_work_id", polled=False
)

GENRE_SCHEMA = StructType(
    [schema.uuid(), schema.keyword("name"), schema.text("description", optional=True)]
)
GENRE_PROFILE_SCHEMA = StructType(
    [
        schema.uuid(),
        schema.keyword("name"),
        StructField("film_count", LongType(), False),
        schema.number("mean_rating", optional=True),
        schema.objects("top_films", FILM_FIELDS),
    ]
)


def genre_documents(tables: Tables) -> DataFrame:
    """Return one flat, unvalidated document per genre."""
    return tables["genre"].select("id", "name", "description")


def genre_profile_documents(tables: Tables) -> DataFrame:
    """Return one document per genre with its film count, mean rating and top-rated films."""
    links = (
        tables["genre_film_work"]
        .selectExpr("genre_id AS root_id", "film_work_id AS id")
        .distinct()
    )
    rating = F.when(is_finite("rating"), F.col("rating")).alias("imdb_rating")
    films = skew_join(links, tables["film_work"].select("id", "title", rating), "id")

    genre_stats = films.groupBy(F.col("root_id").alias("id")).agg(
        F.expr("count(*) AS film_count"), F.expr("avg(imdb_rating) AS mean_rating")
    )
    top_films = top_k(
        films.dropna(subset=["title", "imdb_rating"]),
        ["root_id"],
        [F.desc("imdb_rating"), "id"],
        NUM_TOP_FILMS,
    )
    ranked_films_expr = F.expr(
        "sort_array(collect_list(struct(rank, struct(id, title, imdb_rating) AS film))).film"
    )
    genres = (
        tables["genre"]
        .select("id", "name")
        .join(genre_stats, "id", "left")
        .fillna({"film_count": 0})
    )
    return nest_children(genres, top_films, {"top_films": ranked_films_expr})


GENRES = Entity("genres", "genre", GENRE_SCHEMA, genre_documents)
GENRE_PROFILES = Entity(
    "genre_profiles",
    "genre",
    GENRE_PROFILE_SCHEMA,
    genre_profile_documents,
    (GENRE_FILMS,),
)
