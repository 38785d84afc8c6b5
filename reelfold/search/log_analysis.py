"""Search log analysis for evaluating index coverage and ranking quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfold.functions.distance import allowed_edits
from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.functions.relevance import ranking_order, tf_saturation
from reelfold.functions.text import plain_text, tokens
from reelfold.operators.fuzzy import find_fuzzy_matches
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.search.analysis import Analyzer
from reelfold.search.index import TextIndex
from reelfold.search.matching import (
    extract_clause_terms,
    build_clauses,
    compute_term_weights,
)
from reelfold.workspace import materialize_all


def find_zero_result_searches(
    search_log: DataFrame, films: DataFrame, loaded_films: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Find searches that share no term with any loaded film's title, and flag those that match an unloaded title."""
    requests = search_log.select("request_id", "requested_at", "query_text").distinct()
    searches = requests.groupBy(plain_text("query_text").alias("plain_text")).agg(
        F.expr("count(*) AS requests"), F.expr("max(requested_at) AS last_requested")
    )
    titles = films.select("id", "title").join(
        loaded_films.selectExpr("id", "true AS loaded"), "id", "left"
    )
    title_terms = (
        analyzer.explode_terms(titles, "title")
        .groupBy("term")
        .agg(F.expr("count(loaded) > 0 AS loaded"))
    )
    return (
        skew_join(
            analyzer.explode_terms(searches, "plain_text"), title_terms, "term", "left"
        )
        .groupBy(*searches.columns)
        .agg(F.expr("max(loaded) AS loaded"))
        .filter("loaded IS NOT TRUE")
        .selectExpr(*searches.columns, "loaded IS NOT NULL AS in_unloaded")
    )


def suggest_spelling_corrections(
    search_log: DataFrame, films: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Suggest the closest title word for each query word not found in any title, breaking ties by frequency."""

    def count_rows_per_word(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
        words = df.select(F.explode(F.array_distinct(tokens(text_col))).alias("word"))
        return (
            words.groupBy("word")
            .agg(F.count("*").alias(count_col))
            .filter(~analyzer.is_stop("word"))
        )

    title_words, query_words = materialize_all(
        count_rows_per_word(films, "title", "films"),
        count_rows_per_word(
            search_log.select("request_id", "query_text").distinct(),
            "query_text",
            "requests",
        ),
    )
    unmatched_words = query_words.join(title_words, "word", "left_anti")
    title_words = title_words.withColumnRenamed("word", "match")
    candidates = find_fuzzy_matches(
        unmatched_words.withColumn("allowed", allowed_edits("word")), title_words
    ).join(title_words, "match")
    suggestions = top_k(candidates, ["word"], ["edits", F.desc("films"), "match"], 1)
    return unmatched_words.join(suggestions, "word", "left").selectExpr(
        "word", "requests", "match AS suggestion", "edits", "films"
    )


def explode_impressions(search_log: DataFrame) -> DataFrame:
    """Return one row per request and distinct film shown, with its ``id``, 1-based ``place`` and ``opened`` flag."""
    impressions = search_log.distinct().selectExpr(
        "*", "posexplode(array_distinct(array_compact(shown_ids))) AS (pos, id)"
    )
    return impressions.selectExpr(
        "request_id",
        "requested_at",
        "query_text",
        "id",
        "pos + 1 AS place",
        "id <=> opened_id AS opened",
    )


def pair_scores(
    index: TextIndex, pairs: DataFrame, field: str, fuzzy: bool = False
) -> DataFrame:
    """Return ``query_text, id, score`` for the given query-film pairs that match in ``field``.

    Each distinct query text is analysed once, and only postings of the paired films are scored. Pairs fan out by
    film terms rather than query terms, because the number of fuzzy expansions grows with the vocabulary.
    """
    clauses = build_clauses(
        pairs.selectExpr("query_text AS query_id").distinct(), "query_id", [field]
    )
    weighted_terms = compute_term_weights(
        index, extract_clause_terms(index, clauses, fuzzy)
    )
    pairs = pack_ids(pairs.selectExpr("query_text AS query_id", "id"), "id").distinct()
    postings = pack_ids(index.postings.filter(F.col("field") == field), "id")
    matched_postings = skew_join(
        skew_join(pairs, postings, "id"), weighted_terms, ["query_id", "field", "term"]
    )
    score = F.sum(F.col("weight") * tf_saturation("tf", "dl", "mean_length"))
    return unpack_ids(
        matched_postings.groupBy(F.col("query_id").alias("query_text"), "id").agg(
            score.alias("score")
        ),
        "id",
    )


def rerank_position(order_by: list[Column]) -> Column:
    """Return an impression's 1-based position within its request (one log row) when sorted by ``order_by``."""
    return F.row_number().over(Window.partitionBy("request_id").orderBy(*order_by))


def compute_daily_mrr(search_log: DataFrame, title_index: TextIndex) -> DataFrame:
    """Compute the daily mean reciprocal rank of the clicked film, both as displayed and reranked by title score."""
    impressions = explode_impressions(
        search_log.filter("array_contains(shown_ids, opened_id)")
    )
    scored_impressions = skew_join(
        impressions,
        pair_scores(title_index, impressions, "title"),
        ["query_text", "id"],
        "left",
    ).fillna({"score": 0})
    return (
        scored_impressions.withColumn(
            "title_place", rerank_position(ranking_order("score", "id"))
        )
        .filter("opened")
        .groupBy(F.expr("date(requested_at) AS day"))
        .agg(
            F.expr("count(*) AS judged"),
            F.expr("avg(1 / place) AS mrr_shown"),
            F.expr("avg(1 / title_place) AS mrr_title"),
        )
    )
