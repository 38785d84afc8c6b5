"""Browsing tables: facets, paginated lists and autocomplete suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.text import plain_text
from reelfold.functions.values import is_finite
from reelfold.operators.ranking import number_rows, top_k_with_total
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize


def terms_facet(values: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent ``values`` (field, value, id) per field, with exact document counts."""
    counts = materialize(
        values.groupBy("field", "value").agg(F.expr("count(*) AS doc_count"))
    )
    top_values = top_k_with_total(
        counts, ["field"], [F.desc("doc_count"), "value"], size
    )
    return top_values.selectExpr(
        "field", "rank", "value", "doc_count", "total AS distinct_values"
    )


def aggregate_hits_by_genre(hits: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the hit count and mean rating per query and genre name, across all hits."""
    genres = movies.selectExpr(
        "id", "imdb_rating", "array_distinct(genres.name) AS names"
    )
    return (
        skew_join(hits, genres, "id")
        .selectExpr("query_id", "imdb_rating", "explode(names) AS genre_name")
        .groupBy("query_id", "genre_name")
        .agg(F.expr("count(*) AS doc_count"), F.expr("avg(imdb_rating) AS mean_rating"))
    )


def paginate_movie_lists(movies: DataFrame, page_size: int = 50) -> DataFrame:
    """Assign each movie a page and slot, by descending rating, in the ``all`` list and each of its genre lists."""
    list_entries = movies.selectExpr(
        "explode(concat(array('all'), genres.id)) AS list_name",
        "id",
        "title",
        "imdb_rating",
    )
    ranked_entries = number_rows(
        list_entries, ["list_name"], [F.desc("imdb_rating"), "id"]
    )
    page_counts = ranked_entries.groupBy("list_name").agg(
        F.expr(f"(count(*) - 1) DIV {page_size} + 1 AS total_pages")
    )
    return skew_join(ranked_entries, page_counts, "list_name").selectExpr(
        "list_name",
        "id",
        f"(position - 1) DIV {page_size} + 1 AS page",
        f"int((position - 1) % {page_size} + 1) AS slot",
        "total_pages",
        "title",
        "imdb_rating",
    )


def build_title_suggestions(
    films: DataFrame, size: int = 5, min_prefix_len: int = 2, max_prefix_len: int = 12
) -> DataFrame:
    """Return the top-rated films for each title prefix within the given length range."""
    rated_films = films.filter(is_finite("rating")).select(
        "id", "title", "rating", plain_text("title").alias("plain")
    )
    prefix_lengths = f"filter(sequence({min_prefix_len}, {max_prefix_len}), typed -> typed <= length(plain))"
    prefixes = rated_films.selectExpr(
        "id",
        "title",
        "rating",
        f"explode(transform({prefix_lengths}, typed -> left(plain, typed))) AS prefix",
    )
    suggestions = top_k_with_total(prefixes, ["prefix"], [F.desc("rating"), "id"], size)
    return suggestions.select("prefix", "rank", "id", "title", "total")
