"""Phrase search: match terms at the same relative positions as in the query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.search.analysis import Analyzer
from reelfold.workspace import materialize


def find_phrase_occurrences(
    documents: DataFrame, phrases: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return ``query_id, id, occurrences, first_pos`` for ``phrases`` (query_id, text) in ``documents`` (id, text).

    Each occurrence of a query term gives a candidate start position: its position minus its offset in the phrase.
    The phrase matches where all its terms give the same start. A stop word in the phrase matches any single token.
    """
    term_positions_expr = "filter(transform(terms, (term, pos) -> struct(term, pos)), placed -> placed.term IS NOT NULL)"
    phrase_terms = (
        materialize(phrases.select("query_id", analyzer.terms("text").alias("terms")))
        .selectExpr("query_id", f"{term_positions_expr} AS placed")
        .selectExpr(
            "query_id",
            "size(placed) AS needed",
            "get(placed, 0).pos AS first",
            "inline(placed)",
        )
        .selectExpr("query_id", "needed", "term", "pos - first AS distance")
    )
    document_terms = ensure_parallelism(documents).select(
        "id", F.posexplode(analyzer.terms("text")).alias("pos", "term")
    )
    candidate_starts = skew_join(document_terms, phrase_terms, "term").selectExpr(
        "query_id", "id", "pos - distance AS start", "needed"
    )
    matched_starts = (
        candidate_starts.repartition("query_id", "id")
        .groupBy(*candidate_starts.columns)
        .count()
        .filter("count = needed")
    )
    return matched_starts.groupBy("query_id", "id").agg(
        F.expr("int(count(*)) AS occurrences"), F.expr("min(start) AS first_pos")
    )
