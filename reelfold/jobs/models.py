"""Jobs that train a model, save it, and run inference with the saved model.

Supervised jobs also log their holdout metrics and write them to ``<output>/quality``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.functions.values import timestamp_ntz_literal
from reelfold.jobs.common import build_analyzer, build_film_index, concat_film_texts
from reelfold.learning import genres, ratings, reranking
from reelfold.learning.common import report_metrics
from reelfold.learning.synonyms import find_related_terms, expand_query_terms
from reelfold.learning.topics import NUM_TOPICS, assign_topics
from reelfold.operators.links import filter_links_by_children
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.plans.movies import FILM_GENRES
from reelfold.search.matching import (
    PAGE_SIZE,
    extract_clause_terms,
    build_clauses,
    match_terms,
    get_top_hits,
)
from reelfold.sources.tables import PLACEHOLDER, open_source
from reelfold.workspace import materialize, materialize_all, create_scratch_folder

TRAIN_FILMS_BEFORE = datetime(2024, 1, 1)
TRAIN_REQUESTS_BEFORE = datetime(2024, 3, 6)


def learned_search_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAIN_REQUESTS_BEFORE,
) -> DataFrame:
    """Train a click model on search requests before ``cutoff``, and rerank the results of later requests."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    examples = materialize(
        reranking.examples(
            tables["search_log"], tables["film_work"], build_film_index(tables, "title")
        )
    )
    is_train = F.col("requested_at") < timestamp_ntz_literal(cutoff)
    reranking.train(examples.filter(is_train), output_dir)
    reranked = reranking.rerank(examples.filter(~is_train), output_dir)
    report_metrics(reranking.quality(reranked), output_dir)
    return reranked.select("request_id", "id", "score", "rank")


def predict_missing_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAIN_FILMS_BEFORE,
) -> DataFrame:
    """Predict ratings for unrated and recent films, since a missing rating blocks loading a film and its people."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    has_valid_rating = (
        F.col("rating").between(ratings.LOWEST, ratings.HIGHEST).eqNullSafe(True)
    )
    is_train = has_valid_rating & (
        F.col("modified") < timestamp_ntz_literal(cutoff)
    ).eqNullSafe(True)

    ratings.train(tables["film_work"].filter(is_train), tables, output_dir)
    predictions = materialize(
        ratings.predict_ratings(
            tables["film_work"].filter(~is_train), tables, output_dir
        )
    )
    report_metrics(ratings.errors(predictions), output_dir)
    return predictions.select(
        "id", "predicted_rating", (~has_valid_rating).alias("needs_rating")
    )


def suggest_film_genres(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAIN_FILMS_BEFORE,
) -> DataFrame:
    """Suggest three genres based on title and description for recent films and films without a genre."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    links = filter_links_by_children(
        tables["genre_film_work"], FILM_GENRES, tables["genre"]
    )
    labels, terms = materialize_all(
        links.selectExpr("id", "child_id AS genre_id").distinct(),
        build_analyzer(tables)
        .explode_terms(ensure_parallelism(concat_film_texts(tables)), "text")
        .select("id", "term"),
    )
    films_before_cutoff = tables["film_work"].filter(
        F.col("modified") < timestamp_ntz_literal(cutoff)
    )
    train_labels = skew_join(labels, films_before_cutoff, "id", "left_semi")

    genres.train(train_labels, terms, output_dir)
    films_to_score = (
        tables["film_work"]
        .select("id")
        .join(train_labels.select("id").distinct(), "id", "left_anti")
    )
    suggestions = materialize(genres.suggest_genres(films_to_score, terms, output_dir))
    report_metrics(genres.accuracy(suggestions, labels, output_dir), output_dir)
    return suggestions


def cluster_film_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: int = NUM_TOPICS,
) -> DataFrame:
    """Learn topics from descriptions and assign one to each film, using the title if the description is missing."""
    tables = open_source(spark, data_dir)
    has_description = f"ifnull(trim(description) NOT IN ('', '{PLACEHOLDER}'), false)"
    terms = (
        build_analyzer(tables)
        .term_counts(F.expr(f"if({has_description}, description, title)"))
        .terms.term
    )
    film_terms = ensure_parallelism(tables["film_work"]).select(
        "id", terms.alias("terms"), F.expr(has_description).alias("learn_from")
    )
    return assign_topics(
        materialize(film_terms), output or create_scratch_folder(spark), topics
    )


def learned_query_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn related terms from descriptions and clicked search results, for expanding low-recall queries."""
    tables = open_source(spark, data_dir)
    return find_related_terms(
        tables["film_work"], tables["search_log"], build_analyzer(tables)
    )


def widened_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun saved title searches that return less than a full page, expanding them with learned related terms."""
    tables = open_source(spark, data_dir)
    index = build_film_index(tables, "title")
    terms = materialize(
        extract_clause_terms(
            index, build_clauses(tables["search_queries"], "query_text", ["title"])
        )
    )
    full_page_queries = (
        match_terms(index, terms)
        .groupBy("query_id")
        .count()
        .filter(f"count >= {PAGE_SIZE}")
    )
    related_terms = find_related_terms(
        tables["film_work"], tables["search_log"], index.analyzer
    )
    return get_top_hits(
        match_terms(
            index,
            expand_query_terms(
                terms.join(full_page_queries, "query_id", "left_anti"), related_terms
            ),
        )
    )
