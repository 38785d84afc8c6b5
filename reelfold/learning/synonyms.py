"""Mine related terms from co-occurrences in film descriptions and from search clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.relevance import ranking_order
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.search.analysis import Analyzer
from reelfold.workspace import materialize

# Maximum distance between co-occurring terms. This bounds the number of pairs generated per term.
WINDOW = 3
# A single co-occurrence is mostly noise, so scores are smoothed: DISCOUNT is subtracted from a pair's count, and
# SHRINKAGE is a pseudo-count of films in which the terms are unrelated. There is no minimum-frequency cutoff.
DISCOUNT = 0.9
SHRINKAGE = 3


def find_related_terms(
    films: DataFrame, search_log: DataFrame, analyzer: Analyzer, k: int = 5
) -> DataFrame:
    """Return the top ``k`` related terms for each term, as ``term, rank, related_term, score, films, evidence``.

    Each evidence source scores a pair by its normalised pointwise mutual information (Bouma, 2009), and the
    scores are summed. Pairs are counted once per film, so a single popular query cannot create a synonym.
    """
    pairs_by_source = {
        "descriptions": _extract_cooccurrences(films, analyzer),
        "searches": _extract_substitutions(films, search_log, analyzer),
    }
    scored = union_all(
        _score_associations(pairs).withColumn("source", F.lit(source))
        for source, pairs in pairs_by_source.items()
    )
    merged = scored.groupBy("term", "related_term").agg(
        F.expr("sum(score) AS score"),
        F.expr("sum(films) AS films"),
        F.expr("sort_array(collect_set(source)) AS evidence"),
    )
    ranked = top_k(merged, ["term"], ranking_order("score", "related_term"), k)
    return ranked.select("term", "rank", "related_term", "score", "films", "evidence")


def expand_query_terms(query_terms: DataFrame, related_terms: DataFrame) -> DataFrame:
    """Expand the terms of search clauses with related terms, each weighted lower than the original term."""
    expansions = skew_join(query_terms, related_terms, "term").withColumns(
        {"term": F.col("related_term"), "tf": F.expr("tf * score / 2")}
    )
    return union_all([query_terms, expansions.select(query_terms.columns)])


def _extract_cooccurrences(films: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each description's distinct term pairs within ``WINDOW`` positions, in both directions."""
    tokens = ensure_parallelism(films.select("description")).select(
        F.array_compact(analyzer.terms("description")).alias("words")
    )
    pair_sql = "concat(least(word, next), ' ', greatest(word, next))"
    window_pairs_sql = f"transform(words, (word, place) -> transform(slice(words, place + 2, {WINDOW}), next -> {pair_sql}))"
    pairs = materialize(tokens).selectExpr(
        f"explode(array_distinct(flatten({window_pairs_sql}))) AS pair"
    )
    split_pairs = pairs.selectExpr(
        "substring_index(pair, ' ', 1) AS low", "substring_index(pair, ' ', -1) AS high"
    )
    return split_pairs.filter("low != high").selectExpr(
        "stack(2, low, high, high, low) AS (term, related_term)"
    )


def _extract_substitutions(
    films: DataFrame, search_log: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """For each clicked film, pair terms found only in the query with terms found only in the title.

    Their positions among the unmatched terms may differ by at most ``WINDOW``, which avoids a cross product on long texts.
    """
    clicks = skew_join(
        search_log.selectExpr("query_text", "opened_id AS id").distinct(),
        films.select("id", "title"),
        "id",
    )
    query_terms, title_terms = (
        F.array_compact(analyzer.terms(column)) for column in ("query_text", "title")
    )
    window_terms_sql = f"slice(untyped, greatest(place - {WINDOW}, 0) + 1, least(place, {WINDOW}) + {WINDOW} + 1)"
    return (
        clicks.withColumns(
            {
                "unmet": F.array_except(query_terms, title_terms),
                "untyped": F.array_except(title_terms, query_terms),
            }
        )
        .selectExpr("*", "posexplode(unmet) AS (place, term)")
        .selectExpr("id", "term", f"explode({window_terms_sql}) AS related_term")
        .distinct()
    )


def _score_associations(occurrences: DataFrame) -> DataFrame:
    """Score term pairs by smoothed NPMI, keeping those that occur more often than expected by chance."""
    counts = materialize(
        occurrences.groupBy("term", "related_term").agg(F.expr("count(*) AS films"))
    )
    total = (counts.agg(F.sum("films")).first()[0] or 0) + 1
    pairs = counts
    for join_key in ("term", "related_term"):
        pairs = skew_join(
            pairs,
            counts.groupBy(join_key).agg(F.sum("films").alias(f"with_{join_key}")),
            join_key,
        )
    npmi_sql = (
        f"ln(films / with_term / with_related_term * {total}) / ln({total} / films)"
    )
    smoothing_sql = f"(films - {DISCOUNT}D) / (films + {SHRINKAGE})"
    return pairs.selectExpr("*", f"{npmi_sql} * {smoothing_sql} AS score").filter(
        "score > 0"
    )
