"""Match a DataFrame of queries against an index and rank the hits.

A query consists of *clauses*: rows of ``query_id, clause, field, text``, with one row per field that the
clause searches. Scoring them produces *matches*: ``query_id, clause, field, id, element_id, score``. The
functions in this module aggregate matches into *hits*: ``query_id, id, score``.

Neither side of the join is assumed to be small. Query terms are materialised first, so Spark can broadcast
them when they are small enough and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.distance import allowed_edits
from reelfold.functions.relevance import ranking_order, idf, tf_saturation
from reelfold.operators.fuzzy import find_fuzzy_matches
from reelfold.operators.ranking import top_k
from reelfold.operators.sieve import sparse_join
from reelfold.operators.skew import skew_join
from reelfold.search.index import TextIndex
from reelfold.workspace import materialize

PAGE_SIZE = 10
MAX_EXPANSIONS = 50

MATCH_KEY = ["query_id", "clause", "field", "id", "element_id"]


def run_deduplicated_queries(
    queries: DataFrame,
    key_cols: Sequence[str],
    search_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate ``queries`` on ``key_cols`` and run ``search_fn`` on the distinct queries.

    Results are joined back to every original query, so a repeated search is evaluated once. Nulls compare as equal.
    """
    keyed_queries = queries.select(
        F.col("query_id").alias("_asker"), F.struct(*key_cols).alias("_search")
    )
    distinct_queries = keyed_queries.groupBy("_search").agg(
        F.expr("min(_asker) AS query_id")
    )
    results = search_fn(distinct_queries.select("query_id", "_search.*"))
    id_mapping = skew_join(keyed_queries, distinct_queries, "_search").drop("_search")
    return (
        skew_join(id_mapping, results, "query_id")
        .withColumn("query_id", F.col("_asker"))
        .select(results.columns)
    )


def build_clauses(
    queries: DataFrame, text_col: str, fields: Sequence[str], clause_id: int = 0
) -> DataFrame:
    """Build one clause per query that searches each of ``fields`` for the text in ``text_col``."""
    exploded_fields = F.explode(F.lit(list(fields))).alias("field")
    return queries.select(
        "query_id",
        F.lit(clause_id).alias("clause"),
        exploded_fields,
        F.col(text_col).alias("text"),
    )


def match(index: TextIndex, clauses: DataFrame, fuzzy: bool = False) -> DataFrame:
    """Compute the BM25 score of every unit containing a clause term. Unindexed fields produce no matches."""
    index = index.with_stored_terms() if fuzzy else index
    return match_terms(index, extract_clause_terms(index, clauses, fuzzy))


def extract_clause_terms(
    index: TextIndex, clauses: DataFrame, fuzzy: bool = False
) -> DataFrame:
    """Explode each clause's text into rows of ``term`` and ``tf`` (the term's frequency in the clause).

    If ``fuzzy`` is true, replace each term with its ``expand_fuzzy_terms`` expansions and scale ``tf`` by their weight.
    """
    terms = index.analyzer.explode_terms(clauses, "text").drop("text")
    if not fuzzy:
        return terms
    terms = materialize(terms.withColumnRenamed("term", "query_term"))
    return skew_join(
        terms, expand_fuzzy_terms(index, terms), ["field", "query_term"]
    ).withColumn("tf", F.expr("tf * weight"))


def compute_term_weights(index: TextIndex, terms: DataFrame) -> DataFrame:
    """Return the clause terms found in the index, with their TF-IDF ``weight`` and the field's mean length."""
    indexed_terms = index.with_field_statistics(
        skew_join(terms, index.terms, ["field", "term"])
    )
    weight = (F.col("tf") * idf("units", "doc_freq")).alias("weight")
    return materialize(
        indexed_terms.select(
            "query_id", "clause", "field", "term", weight, "mean_length"
        )
    )


def match_terms(index: TextIndex, terms: DataFrame) -> DataFrame:
    """Compute the same scores as ``match`` for clauses that are already split into terms."""
    weighted_terms = compute_term_weights(index, terms)
    term_matches = sparse_join(
        index.postings_for(weighted_terms), weighted_terms, ["field", "term"]
    )
    term_matches = term_matches.select(
        *MATCH_KEY,
        (F.col("weight") * tf_saturation("tf", "dl", "mean_length")).alias("score"),
    )
    # This aggregation and the downstream field and clause aggregations group by these columns, so they share a shuffle.
    return (
        term_matches.repartition("query_id", "id", "element_id")
        .groupBy(*MATCH_KEY)
        .agg(F.sum("score").alias("score"))
    )


def expand_fuzzy_terms(
    index: TextIndex, query_terms: DataFrame, max_expansions: int = MAX_EXPANSIONS
) -> DataFrame:
    """Expand each ``field, query_term`` to the field's closest terms within the edit distance allowed for its length.

    Keeps the top ``max_expansions`` terms by ``weight``, defined as 1 - edits / length of the shorter term.
    """
    words = (
        query_terms.selectExpr("query_term AS word")
        .distinct()
        .withColumn("allowed", allowed_edits("word"))
    )
    candidates = find_fuzzy_matches(
        words, index.terms.selectExpr("term AS match").distinct()
    )
    field_candidates = (
        candidates.withColumnsRenamed({"word": "query_term", "match": "term"})
        .join(query_terms.select("field", "query_term").distinct(), "query_term")
        .join(index.terms, ["field", "term"], "left_semi")
    )
    weighted_candidates = field_candidates.selectExpr(
        "field",
        "query_term",
        "term",
        "edits",
        "1 - edits / least(length(query_term), length(term)) AS weight",
    )
    return top_k(
        weighted_candidates,
        ["field", "query_term"],
        [F.desc("weight"), "term"],
        max_expansions,
    ).drop("rank")


def match_exact(units: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return the keyword units that exactly match a clause's text, scored by the IDF of that text."""
    join_keys = ["field", "text"]
    matched_units = materialize(
        skew_join(units, clauses.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    doc_freqs = matched_units.groupBy(*join_keys).agg(F.expr("count(*) AS doc_freq"))
    field_stats = F.broadcast(units.groupBy("field").agg(F.expr("count(*) AS units")))
    scores = doc_freqs.join(field_stats, "field").select(
        *join_keys, idf("units", "doc_freq").alias("score")
    )
    return skew_join(
        matched_units, skew_join(clauses, scores, join_keys), join_keys
    ).select(*MATCH_KEY, "score")


def lookup_exact(units: DataFrame, queries: DataFrame) -> DataFrame:
    """Return unscored ``query_id, id, field`` rows for documents with a keyword unit equal to a query's ``text``.

    Each document appears once per query, with the first matching field in alphabetical order.
    """
    return (
        skew_join(units, queries, "text")
        .groupBy("query_id", "id")
        .agg(F.expr("min(field) AS field"))
    )


def score_best_field(matches: DataFrame) -> DataFrame:
    """Score each clause by its maximum score across the fields it searches."""
    return matches.groupBy("query_id", "clause", "id", "element_id").agg(
        F.max("score").alias("score")
    )


def bool_must(matches: DataFrame, clauses: DataFrame) -> DataFrame:
    """Keep the documents or nested objects that match every clause of their query, and sum their scores.

    ``matches`` must have one row per clause, as is the case for a single field or after ``score_best_field``.
    """
    required_counts = clauses.groupBy("query_id").agg(
        F.expr("count(DISTINCT clause) AS clauses")
    )
    candidates = matches.groupBy("query_id", "id", "element_id").agg(
        F.expr("sum(score) AS score"), F.expr("count(*) AS clauses")
    )
    return skew_join(
        candidates, required_counts, ["query_id", "clauses"], "left_semi"
    ).drop("clauses")


def aggregate_nested_hits(
    matches: DataFrame, group: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Aggregate matching nested objects by parent document, returning their mean ``score`` and ``matched`` count."""
    return matches.groupBy(*group, "id").agg(
        F.expr("avg(score) AS score"), F.expr("int(count(*)) AS matched")
    )


def get_top_hits(
    hits: DataFrame, size: int = PAGE_SIZE, group: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return the top ``size`` hits per query, with their 1-based ``rank`` and the query's ``total`` hit count."""
    # Use count(score) so that both branches read the same columns and reuse a single shuffle of the matches.
    totals = hits.groupBy(*group).agg(F.expr("count(score) AS total"))
    top_hits = top_k(
        hits.drop("clause", "field", "element_id"),
        group,
        ranking_order("score", "id"),
        size,
    )
    leading_cols = [*group, "rank", "id", "score", "total"]
    return top_hits.join(totals, list(group)).select(
        *leading_cols, *(name for name in top_hits.columns if name not in leading_cols)
    )
