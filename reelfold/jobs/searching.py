"""Jobs that run saved searches, build browsing tables and analyse the search log.

Document searches accept ``index``, the directory written by ``search_index_build``, and read only the postings
for their query terms. Without it, they first index the fields they need. Duplicate queries are scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.jobs.common import (
    FILM_TEXT_COLUMNS,
    build_analyzer,
    build_film_index,
    indexed,
    load_or_build_text_index,
)
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.skew import skew_join
from reelfold.plans.entity import Entity
from reelfold.plans.movies import MOVIES, ROLES
from reelfold.plans.persons import PERSONS
from reelfold.schema import get_keyword_fields, get_text_fields
from reelfold.search import browsing, log_analysis
from reelfold.search.answering import execute_requests
from reelfold.search.matching import (
    score_best_field,
    bool_must,
    extract_clause_terms,
    build_clauses,
    expand_fuzzy_terms,
    lookup_exact,
    match,
    match_exact,
    aggregate_nested_hits,
    run_deduplicated_queries,
    get_top_hits,
)
from reelfold.search.phrases import find_phrase_occurrences
from reelfold.search.stored_index import StoredIndex
from reelfold.sources.store import store
from reelfold.sources.tables import open_source
from reelfold.workspace import materialize, create_scratch_folder

SEARCH_BOX_FIELDS = ("actors_names", "writers_names", "title", "description")
FACET_FIELDS = ("genres.name", "actors.id", "writers.id", "directors.id", "title.raw")
FACET_SIZE = 100


def replay_requests(
    tables: Tables,
    requests: DataFrame,
    entity: Entity = MOVIES,
    index: str | None = None,
) -> DataFrame:
    """Execute ``requests`` (request_id, body), written in a JSON query DSL, against an entity's documents."""
    return execute_requests(requests, *indexed(tables, entity, None, index))


def search_request_replay(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Replay the JSON requests against the movies index, and return their totals, hits, scores and buckets.

    Requests run against a stored index, as on a search server. Without ``index``, one is built and written first.
    """
    tables = open_source(spark, data_dir)
    index_dir = index or create_scratch_folder(spark)
    movies = MOVIES.collection(tables).with_stored_elements()
    stored_index = StoredIndex(
        spark, f"{index_dir}/{MOVIES.name}", build_analyzer(tables)
    )
    if not index:
        stored_index.rebuild(movies.text_units())
    return execute_requests(tables["search_requests"], movies, stored_index.read())


def match_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all films for each saved search by the BM25 relevance of their description."""
    tables = open_source(spark, data_dir)
    text_index = build_film_index(tables, "description")
    return _run_saved_searches(
        tables,
        lambda queries: get_top_hits(
            match(text_index, _build_first_clause(queries, ["description"]))
        ),
    )


def fuzzy_term_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved search term to its fuzzy matches in the description vocabulary."""
    tables = open_source(spark, data_dir)
    text_index = build_film_index(tables, "description").with_stored_terms()
    terms = extract_clause_terms(
        text_index, _build_first_clause(tables["search_queries"], ["description"])
    )
    return expand_fuzzy_terms(
        text_index, materialize(terms.withColumnRenamed("term", "query_term"))
    ).drop("field")


def movie_fuzzy_search(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = SEARCH_BOX_FIELDS,
    index: str | None = None,
) -> DataFrame:
    """Run a fuzzy search across movie fields, scoring by the best-matching field. Unknown fields are ignored."""
    tables = open_source(spark, data_dir)
    text_index = load_or_build_text_index(tables, MOVIES, fields, index)

    def run_queries(queries: DataFrame) -> DataFrame:
        return get_top_hits(
            score_best_field(
                match(text_index, _build_first_clause(queries, fields), fuzzy=True)
            )
        )

    return _run_saved_searches(tables, run_queries)


def search_all_fields(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Search all top-level text and keyword fields of the movies, scoring by the best-matching field."""
    tables = open_source(spark, data_dir)
    text_fields = [
        leaf.path for leaf in get_text_fields(MOVIES.schema) if not leaf.parent
    ]
    keyword_fields = [
        leaf.path for leaf in get_keyword_fields(MOVIES.schema) if not leaf.parent
    ]
    movies, text_index = indexed(tables, MOVIES, text_fields, index)

    def run_queries(queries: DataFrame) -> DataFrame:
        matches = [
            match(text_index, _build_first_clause(queries, text_fields)),
            match_exact(
                movies.keyword_units(keyword_fields),
                _build_first_clause(queries, keyword_fields),
            ),
        ]
        return get_top_hits(score_best_field(union_all(matches)))

    return _run_saved_searches(tables, run_queries)


def bool_must_search(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Find movies whose title matches a query's first clause and whose cast matches its second clause, if any."""
    tables = open_source(spark, data_dir)
    text_index = load_or_build_text_index(
        tables, MOVIES, ["title", "actors_names"], index
    )

    def run_queries(queries: DataFrame) -> DataFrame:
        clauses = _build_both_clauses(queries, "title", "actors_names")
        return get_top_hits(bool_must(match(text_index, clauses), clauses))

    return _run_saved_searches(tables, run_queries, "second_text")


def nested_actor_search(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Find movies by actor, requiring all clauses to match the same actor's name."""
    tables = open_source(spark, data_dir)
    text_index = load_or_build_text_index(tables, MOVIES, ["actors.full_name"], index)

    def run_queries(queries: DataFrame) -> DataFrame:
        clauses = _build_both_clauses(queries, "actors.full_name", "actors.full_name")
        return get_top_hits(
            aggregate_nested_hits(bool_must(match(text_index, clauses), clauses))
        )

    return _run_saved_searches(tables, run_queries, "second_text").withColumnRenamed(
        "matched", "matched_actors"
    )


def person_name_search(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Run a fuzzy name search against the persons index."""
    tables = open_source(spark, data_dir)
    text_index = load_or_build_text_index(tables, PERSONS, ["full_name"], index)

    def run_queries(queries: DataFrame) -> DataFrame:
        return get_top_hits(
            match(text_index, _build_first_clause(queries, ["full_name"]), fuzzy=True)
        )

    return _run_saved_searches(tables, run_queries)


def person_search_by_film(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Search people by the titles of their films, and return the top hits per query and role."""
    tables = open_source(spark, data_dir)
    fields = [f"films.{role}.title" for role in ROLES]
    text_index = load_or_build_text_index(tables, PERSONS, fields, index)
    role = F.expr("split_part(field, '.', 2)")
    group_keys = ["query_id", "role"]

    def run_queries(queries: DataFrame) -> DataFrame:
        matches = match(text_index, _build_first_clause(queries, fields)).withColumn(
            "role", role
        )
        return get_top_hits(
            aggregate_nested_hits(matches, group_keys), group=group_keys
        )

    return _run_saved_searches(tables, run_queries).withColumnRenamed(
        "matched", "matched_films"
    )


def genre_filtered_search(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Search titles, filtering by the query's genre if it has one. The filter does not affect scores."""
    tables = open_source(spark, data_dir)
    movies, text_index = indexed(tables, MOVIES, ["title"], index)
    films = movies.documents.selectExpr(
        "id", "title", "imdb_rating", "genres.id AS genre_ids"
    )

    def run_queries(queries: DataFrame) -> DataFrame:
        hits = skew_join(
            match(text_index, _build_first_clause(queries, ["title"])),
            queries,
            "query_id",
        )
        filtered_hits = skew_join(hits, films, "id").filter(
            "genre_id IS NULL OR array_contains(genre_ids, genre_id)"
        )
        return get_top_hits(
            filtered_hits.select("query_id", "id", "score", "title", "imdb_rating")
        )

    return _run_saved_searches(tables, run_queries, "genre_id")


def search_result_facets(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Aggregate each query's full result set by genre, with counts and mean rating."""
    tables = open_source(spark, data_dir)
    movies, text_index = indexed(tables, MOVIES, FILM_TEXT_COLUMNS, index)

    def run_queries(queries: DataFrame) -> DataFrame:
        return browsing.aggregate_hits_by_genre(
            score_best_field(
                match(text_index, _build_first_clause(queries, FILM_TEXT_COLUMNS))
            ),
            movies.documents,
        )

    return _run_saved_searches(tables, run_queries)


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full movie documents whose id or title exactly matches the text of a saved search."""
    tables = open_source(spark, data_dir)
    keywords = MOVIES.collection(tables).keyword_units(["id", "title.raw"])
    matches = materialize(lookup_exact(keywords, _select_query_texts(tables)))
    movies = MOVIES.rebuild(tables, matches.select("id").distinct())
    return skew_join(matches, movies, "id").select(
        "query_id", "field", *MOVIES.schema.names
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search as a phrase query against the film descriptions."""
    tables = open_source(spark, data_dir)
    descriptions = tables["film_work"].selectExpr("id", "description AS text")
    return find_phrase_occurrences(
        descriptions, _select_query_texts(tables), build_analyzer(tables)
    )


def terms_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top genres, actors, writers, directors and titles by movie count."""
    movies = MOVIES.collection(open_source(spark, data_dir))
    return browsing.terms_facet(movies.exact_values(FACET_FIELDS), FACET_SIZE)


def title_autocomplete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the autocomplete suggestions: the top-rated films for each title prefix."""
    suggestions = browsing.build_title_suggestions(
        open_source(spark, data_dir)["film_work"]
    )
    return store(
        suggestions.sortWithinPartitions("prefix", "rank"),
        output or create_scratch_folder(spark),
    )


def film_list_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write paginated movie lists, overall and per genre, in descending rating order."""
    pages = browsing.paginate_movie_lists(
        MOVIES.documents(open_source(spark, data_dir))
    )
    return store(
        pages.sortWithinPartitions("list_name", "page", "slot"),
        output or create_scratch_folder(spark),
    )


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report searches with no results, and whether a matching film exists but was excluded from the index."""
    tables = open_source(spark, data_dir)
    loaded_movies = MOVIES.documents(tables)
    return log_analysis.find_zero_result_searches(
        tables["search_log"], tables["film_work"], loaded_movies, build_analyzer(tables)
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest title word for each out-of-vocabulary word in the search log."""
    tables = open_source(spark, data_dir)
    return log_analysis.suggest_spelling_corrections(
        tables["search_log"], tables["film_work"], build_analyzer(tables)
    )


def search_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean reciprocal rank (MRR) of clicked films when ranking by title relevance."""
    tables = open_source(spark, data_dir)
    return log_analysis.compute_daily_mrr(
        tables["search_log"], build_film_index(tables, "title")
    )


def _select_query_texts(tables: Tables) -> DataFrame:
    return tables["search_queries"].selectExpr("query_id", "query_text AS text")


def _run_saved_searches(
    tables: Tables, run_queries: Callable[[DataFrame], DataFrame], *extra_columns: str
) -> DataFrame:
    return run_deduplicated_queries(
        tables["search_queries"], ["query_text", *extra_columns], run_queries
    )


def _build_first_clause(queries: DataFrame, fields: Sequence[str]) -> DataFrame:
    return build_clauses(queries, "query_text", fields)


def _build_both_clauses(
    queries: DataFrame, first_field: str, second_field: str
) -> DataFrame:
    two_clause_queries = queries.filter("second_text IS NOT NULL")
    return union_all(
        [
            _build_first_clause(queries, [first_field]),
            build_clauses(two_clause_queries, "second_text", [second_field], 1),
        ]
    )
