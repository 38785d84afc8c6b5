"""Batch execution of search requests.

Each distinct query is evaluated once, even if several requests repeat it or ask for different pages.
All queries are processed together by the same small set of joins.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.functions.relevance import ranking_order
from reelfold.functions.sql_text import string_array
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.operators.unfolding import Collection
from reelfold.schema import get_indexed_fields, get_keyword_fields
from reelfold.search.index import TextIndex
from reelfold.search.matching import (
    score_best_field,
    bool_must,
    match,
    match_exact,
    match_terms,
    aggregate_nested_hits,
)
from reelfold.search.requests import parse_leaf_queries, parse_requests
from reelfold.workspace import run_concurrently, materialize

_FACET_KEY = ["query_key", "path", "field"]


def execute_requests(
    requests: DataFrame, collection: Collection, index: TextIndex
) -> DataFrame:
    """Execute ``requests`` (request_id, body) and return ``request_id, section, name, rank, key, score, count``.

    ``total``   one row, where ``count`` is the number of matching documents
    ``hit``     the requested page: ``key`` is the document id, with its ``rank`` and ``score``
    ``bucket``  for aggregation ``name``: ``key`` is a keyword value and ``count`` is its document count,
                or its nested object count for a sub-aggregation ``outer>inner`` of a nested aggregation
    ``nested``  for nested aggregation ``name``: ``count`` is the number of objects at its path across all hits
    ``error``   the only row returned for an invalid request; ``key`` is the reason
    """
    requests = materialize(parse_requests(requests, collection.schema))
    queries = requests.filter("fault IS NULL").select("query_key", "query").distinct()
    leaf_queries = materialize(parse_leaf_queries(queries, collection.schema))
    query_errors = (
        leaf_queries.filter("fault IS NOT NULL")
        .groupBy("query_key")
        .agg(F.expr("min(fault) AS query_fault"))
    )
    requests = skew_join(requests, query_errors, "query_key", "left").withColumn(
        "fault", F.coalesce("fault", "query_fault")
    )
    valid_requests = materialize(
        requests.filter("fault IS NULL").select(
            "request_id", "query_key", "skip", "size", "facets"
        )
    )

    hits = materialize(
        _find_hits(
            leaf_queries.join(query_errors, "query_key", "left_anti"), collection, index
        )
    )
    totals = skew_join(
        valid_requests, hits.groupBy("query_key").count(), "query_key", "left"
    ).fillna({"count": 0})
    facets = materialize(
        valid_requests.selectExpr("request_id", "query_key", "inline(facets)")
    )
    facet_counts = materialize(_count_facet_values(facets, hits, collection))
    sections = {
        "total": totals.select("request_id", "count"),
        "hit": _paginate_hits(valid_requests, hits),
        "bucket": _get_top_buckets(facets, facet_counts),
        "nested": _count_nested_objects(facets, facet_counts),
        "error": requests.filter("fault IS NOT NULL").selectExpr(
            "request_id", "fault AS key"
        ),
    }
    responses = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return responses.select(
        "request_id", "section", "name", "rank", "key", "score", "count"
    )


def _find_hits(
    leaf_queries: DataFrame, collection: Collection, index: TextIndex
) -> DataFrame:
    """Return ``query_key, id, score`` for every document that matches all parts of a query."""
    # A top-level match_all adds 1 to every score. A full document scan is needed only if the query has no other part.
    is_top_level_match_all = F.expr("kind = 'match_all' AND path IS NULL")
    match_all_leaves = leaf_queries.filter(is_top_level_match_all)
    selective_leaves = leaf_queries.filter(~is_top_level_match_all)
    constant_scores = match_all_leaves.groupBy("query_key").agg(
        F.expr("count_if(scoring) AS bonus")
    )
    full_scan_leaves = match_all_leaves.join(
        selective_leaves, "query_key", "left_anti"
    ).withColumn("scoring", F.lit(False))
    leaf_queries = union_all([selective_leaves, full_scan_leaves]).withColumn(
        "query_id", F.struct("query_key", "part")
    )
    leaf_queries = materialize(
        leaf_queries.withColumn("clause", F.struct("clause", "scoring"))
    )

    matches = pack_ids(
        _match_clauses(
            _expand_clauses(leaf_queries, collection.schema), collection, index
        ),
        "id",
        "element_id",
    )
    # The field and clause aggregations both group by these columns, so they share a single shuffle.
    matches = score_best_field(matches.repartition("query_id", "id", "element_id"))
    part_hits = aggregate_nested_hits(
        bool_must(
            matches.withColumn("score", F.expr("if(clause.scoring, score, 0)")),
            leaf_queries,
        )
    )
    part_hits = part_hits.selectExpr(
        "query_id.query_key AS query_id", "id", "'' AS element_id", "score"
    )
    query_hits = bool_must(
        part_hits, leaf_queries.selectExpr("query_key AS query_id", "part AS clause")
    )
    query_hits = skew_join(
        query_hits.withColumnRenamed("query_id", "query_key"),
        constant_scores,
        "query_key",
        "left",
    )
    return unpack_ids(
        query_hits.selectExpr("query_key", "id", "score + ifnull(bonus, 0) AS score"),
        "id",
    )


def _expand_clauses(leaf_queries: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per leaf query and indexed field that it searches, with the match ``method`` to use."""
    top_level_fields = string_array(
        leaf.path for leaf in get_indexed_fields(schema) if not leaf.parent
    )
    nested_fields = string_array(
        leaf.path for leaf in get_indexed_fields(schema) if leaf.parent
    )
    keyword_fields = string_array(leaf.path for leaf in get_keyword_fields(schema))

    # match_all uses the id field to match every document or, given a path, every nested object at that path.
    requested_fields = (
        "if(kind = 'match_all', array(concat_ws('.', path, 'id')), fields)"
    )
    # As on the search server, nested fields are searchable only via their path, which excludes all other fields.
    searchable_fields = f"if(path IS NULL, {top_level_fields}, filter({nested_fields}, name -> startswith(name, path || '.')))"
    method_expr = f"""CASE WHEN kind = 'match_all' THEN 'all' WHEN array_contains({keyword_fields}, field) THEN 'exact'
        WHEN kind = 'term' THEN 'term' WHEN fuzzy THEN 'fuzzy' ELSE 'analysed' END AS method"""
    clauses = leaf_queries.selectExpr(
        "*",
        f"explode(array_intersect({requested_fields}, {searchable_fields})) AS field",
    )
    return clauses.selectExpr("query_id", "clause", "field", "text", method_expr)


def _match_clauses(
    clauses: DataFrame, collection: Collection, index: TextIndex
) -> DataFrame:
    """Match clauses by method and union the results. The collect is bounded by five methods times the field count."""
    fields_by_method = {"analysed": []} | dict(
        clauses.groupBy("method").agg(F.collect_set("field")).collect()
    )

    def match_by_method(method: str) -> DataFrame:
        method_clauses = clauses.filter(F.col("method") == method)
        if method in ("analysed", "fuzzy"):
            return match(index, method_clauses, fuzzy=method == "fuzzy")
        if method == "term":
            return match_terms(
                index, method_clauses.selectExpr("*", "text AS term", "1 AS tf")
            )
        units = collection.keyword_units(fields_by_method[method])
        if method == "exact":
            return match_exact(units, method_clauses)
        return skew_join(units.drop("text"), method_clauses, "field").withColumn(
            "score", F.lit(1.0)
        )

    return union_all(
        run_concurrently(
            clauses.sparkSession,
            [partial(match_by_method, method) for method in fields_by_method],
        )
    )


def _paginate_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    max_rank = requests.selectExpr("ifnull(max(skip + size), 0)").first()[0]
    ranked_hits = top_k(hits, ["query_key"], ranking_order("score", "id"), max_rank)
    requested_ranks = requests.filter("size > 0").selectExpr(
        "*", "explode(sequence(int(skip + 1), int(skip + size))) AS rank"
    )
    return skew_join(requested_ranks, ranked_hits, ["query_key", "rank"]).selectExpr(
        "request_id", "rank", "id AS key", "score"
    )


def _count_facet_values(
    facets: DataFrame, hits: DataFrame, collection: Collection
) -> DataFrame:
    """Count each ``key`` across a query's hits. As on the search server, a field is visible only from its own path."""
    valid_field_paths = [
        f"{leaf.parent or ''}>{leaf.path}"
        for leaf in get_keyword_fields(collection.schema)
    ]
    valid_facets = (
        facets.filter(F.concat_ws(">", "path", "field").isin(valid_field_paths))
        .select(_FACET_KEY)
        .distinct()
    )
    [fields] = valid_facets.selectExpr("collect_set(field)").first()
    keyword_values = pack_ids(collection.keyword_units(fields or None), "id")
    hit_values = skew_join(
        skew_join(pack_ids(hits, "id"), valid_facets, "query_key"),
        keyword_values,
        ["field", "id"],
    )
    return hit_values.groupBy(*_FACET_KEY, F.col("text").alias("key")).count()


def _get_top_buckets(facets: DataFrame, facet_counts: DataFrame) -> DataFrame:
    [max_size] = facets.selectExpr("ifnull(max(size), 0)").first()
    ranked_buckets = skew_join(
        facets,
        top_k(facet_counts, _FACET_KEY, [F.desc("count"), "key"], max_size),
        _FACET_KEY,
    )
    return ranked_buckets.filter("rank <= size").select(
        "request_id", "name", "rank", "key", "count"
    )


def _count_nested_objects(facets: DataFrame, facet_counts: DataFrame) -> DataFrame:
    totals = facet_counts.groupBy(*_FACET_KEY).agg(F.expr("sum(count) AS count"))
    nested_counts = skew_join(facets.filter("size = 0"), totals, _FACET_KEY, "left")
    return nested_counts.selectExpr("request_id", "name", "ifnull(count, 0) AS count")
