"""Parse a table of search server JSON requests into flat rows using Spark's JSON functions.

Supported features:

* ``match_all``, ``term``, ``match``, ``multi_match`` (best field) and ``query_string`` (plain words only),
  with ``"fuzziness": "auto"`` in ``match`` and ``multi_match``;
* ``bool`` with ``must`` and ``filter``, and ``nested``, alone or inside such a ``bool``;
* ``from``, ``size``, and ``terms`` aggregations on keyword fields, alone or inside a ``nested`` aggregation.

Unsupported requests, and requests that the server itself would reject, get an error code in ``fault`` rather
than potentially incorrect results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelfold.functions.sql_text import quote, string_array
from reelfold.schema import get_indexed_fields, get_text_fields
from reelfold.search.matching import PAGE_SIZE

# The search server's limit on from + size, and on the number of buckets in an aggregation.
MAX_RESULT_WINDOW = 10_000

# Allowed options for a request and for each leaf query type.
_REQUEST_OPTIONS = ["query", "from", "size", "aggs", "aggregations"]
_LEAF_OPTIONS = {
    "match_all": [],
    "term": ["value"],
    "match": ["query", "fuzziness"],
    "multi_match": ["query", "fields", "fuzziness"],
    "query_string": ["query", "fields"],
}
_MATCH_ALL = quote('{"match_all":{}}')
_IS_SINGLE_FIELD_QUERY = "kind IN ('match', 'term')"
# Matches reserved query string syntax. Excludes +, -, < and > inside a word, and //, which is an empty regex.
_QUERY_SYNTAX_PATTERN = quote(
    r"""(?<!\S)([-+<>]|(AND|OR|NOT|&&|\|\|)(?!\S))|[!(){}\[\]^"~*?:\\]|(?<!/)/(//)*(?!/)"""
)


def parse_requests(requests: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``request_id, body`` rows into ``query`` (JSON), pagination (``skip``, ``size``), ``facets`` and ``fault``.

    Requests with the same query share a ``query_key``. An empty body matches all documents. Each facet has a ``name``,
    a nested ``path`` ('' at the top level), a ``field`` and a ``size``. A facet of size 0 counts nested objects.
    """
    parsed = requests.selectExpr(
        "request_id", "if(trim(body) != '', body, '{}') AS body"
    ).selectExpr(
        "*",
        f"ifnull({_json_field_sql('body', 'query')}, {_MATCH_ALL}) AS query",
        f"{_json_int_sql('body', 'from', 0)} AS skip",
        f"{_json_int_sql('body', 'size', PAGE_SIZE)} AS size",
        f"flatten(transform({_aggregations_sql('body')}, entry -> {_facets_sql('entry')})) AS facets",
    )
    is_valid_facet = f"facet.known AND {_is_supported_field_sql('facet.field', schema)} AND facet.size <= {MAX_RESULT_WINDOW}"
    text_fields = string_array(field.path for field in get_text_fields(schema))
    error_code_sql = f"""CASE
        WHEN json_object_keys(body) IS NULL THEN 'unreadable'
        WHEN NOT {_has_only_keys_sql("body", _REQUEST_OPTIONS)} THEN 'unsupported_option'
        WHEN (skip >= 0 AND size >= 0 AND skip + size <= {MAX_RESULT_WINDOW}) IS NOT TRUE THEN 'bad_page'
        WHEN forall(facets, facet -> {is_valid_facet}) IS NOT TRUE THEN 'unsupported_aggregation'
        WHEN arrays_overlap(facets.field, {text_fields}) THEN 'aggregation_on_text' END AS fault"""
    return parsed.selectExpr(
        "*", "unhex(sha1(query)) AS query_key", error_code_sql
    ).drop("body")


def parse_leaf_queries(queries: DataFrame, schema: StructType) -> DataFrame:
    """Explode ``query_key, query`` rows into one row per leaf query.

    A ``part`` is one required top-level clause. A nested part has a ``path`` and may have more than one
    ``clause``. Each leaf has ``kind``, ``fields``, ``text``, ``fuzzy``, ``scoring`` and ``fault`` columns.
    """
    nested = _json_field_sql("query", "nested")
    is_nested = f"{_has_only_keys_sql('query', ['nested'])} AND {_has_only_keys_sql(nested, ['path', 'query'])}"
    leaves = (
        queries.selectExpr(
            "query_key",
            f"inline({_must_clauses_sql('query')}) AS (part, query, part_scores)",
        )
        .selectExpr(
            "*", f"if({is_nested}, {_json_field_sql(nested, 'path')}, NULL) AS path"
        )
        .selectExpr(
            "*",
            f"if(path IS NULL, query, {_json_field_sql(nested, 'query')}) AS inside",
        )
        .selectExpr(
            "*", f"inline({_must_clauses_sql('inside')}) AS (clause, leaf, leaf_scores)"
        )
        .selectExpr(
            "*", f"inline(array({_json_single_entry_sql('leaf')})) AS (kind, content)"
        )
        # In match and term queries, the only key is the field name. Its value is an options object or the query text.
        .selectExpr(
            "*",
            f"inline(array({_json_single_entry_sql('content')})) AS (named_field, under_field)",
        )
        .selectExpr(
            "*", f"if({_IS_SINGLE_FIELD_QUERY}, under_field, content) AS options"
        )
        .selectExpr(
            "*",
            f"{_IS_SINGLE_FIELD_QUERY} AND json_object_keys(options) IS NULL AS bare",
        )
    )

    top_level_fields = string_array(
        field.path for field in get_indexed_fields(schema) if not field.parent
    )
    requested_fields = (
        f"from_json({_json_field_sql('options', 'fields')}, 'array<string>')"
    )
    option_checks = " ".join(
        f"WHEN '{kind}' THEN {_has_only_keys_sql('options', keys)}"
        for kind, keys in _LEAF_OPTIONS.items()
    )
    leaves = leaves.selectExpr(
        "query_key",
        "part",
        "clause",
        "path",
        "kind",
        "part_scores AND leaf_scores AS scoring",
        f"if({_IS_SINGLE_FIELD_QUERY}, array(named_field), ifnull({requested_fields}, {top_level_fields})) AS fields",
        f"if(bare, options, ifnull({_json_field_sql('options', 'query')}, {_json_field_sql('options', 'value')})) AS text",
        f"lower({_json_field_sql('options', 'fuzziness')}) AS fuzziness",
        f"bare OR CASE kind {option_checks} END AS known",
    )
    is_supported = f"""known AND forall(fields, name -> {_is_supported_field_sql("name", schema)})
        AND ifnull(fuzziness, 'auto') = 'auto' AND (text IS NOT NULL OR kind = 'match_all')"""
    nested_paths = string_array(
        sorted({field.parent for field in get_indexed_fields(schema) if field.parent})
    )
    error_code_sql = f"""CASE
        WHEN ({is_supported}) IS NOT TRUE THEN 'unsupported_query'
        WHEN kind = 'query_string' AND text RLIKE {_QUERY_SYNTAX_PATTERN} THEN 'query_syntax'
        WHEN NOT array_contains({nested_paths}, path) THEN 'unknown_path' END AS fault"""
    return leaves.selectExpr(
        "*", "fuzziness IS NOT NULL AS fuzzy", error_code_sql
    ).drop("fuzziness", "known")


def _aggregations_sql(json_object: str) -> str:
    return _json_entries_sql(
        f"coalesce({_json_field_sql(json_object, 'aggs')}, {_json_field_sql(json_object, 'aggregations')}, '{{}}')"
    )


def _facets_sql(entry: str) -> str:
    """Build SQL for a named aggregation's facets: one terms facet or, if nested, a count plus its sub-aggregations."""

    def facet_sql(
        name: str, path: str, field: str, size: str, is_supported: str
    ) -> str:
        return f"named_struct('name', {name}, 'path', {path}, 'field', {field}, 'size', {size}, 'known', {is_supported})"

    def terms_facet_sql(name: str, path: str, body: str) -> str:
        terms = _json_field_sql(body, "terms")
        size = _json_int_sql(terms, "size", PAGE_SIZE)
        is_supported = f"{_has_only_keys_sql(body, ['terms'])} AND {_has_only_keys_sql(terms, ['field', 'size'])} AND {size} > 0"
        return facet_sql(
            name, path, _json_field_sql(terms, "field"), size, is_supported
        )

    name, body = f"{entry}.key", f"{entry}.value"
    nested = _json_field_sql(body, "nested")
    path = _json_field_sql(nested, "path")
    is_supported = f"{_has_only_keys_sql(body, ['nested', 'aggs', 'aggregations'])} AND {_has_only_keys_sql(nested, ['path'])} AND {path} != ''"
    count_facet = facet_sql(name, path, f"{path} || '.id'", "0L", is_supported)
    child_facet = terms_facet_sql(f"{name} || '>' || child.key", path, "child.value")
    nested_facets = f"concat(array({count_facet}), transform({_aggregations_sql(body)}, child -> {child_facet}))"
    return f"if({nested} IS NULL, array({terms_facet_sql(name, quote(''), body)}), {nested_facets})"


def _must_clauses_sql(query: str) -> str:
    """Build SQL for a numbered array of required clauses: those of a ``bool`` query, or else the query itself."""
    body = _json_field_sql(query, "bool")

    def clause_array_sql(occurrence: str) -> str:
        clauses_json = f"ifnull({_json_field_sql(body, occurrence)}, '[]')"
        return f"from_json(if(startswith({clauses_json}, '['), {clauses_json}, concat('[', {clauses_json}, ']')), 'array<string>')"

    def with_scoring_flag(queries: str, scoring: bool) -> str:
        return f"transform({queries}, item -> named_struct('query', item, 'scoring', {scoring}))"

    is_bool = f"{_has_only_keys_sql(query, ['bool'])} AND {_has_only_keys_sql(body, ['must', 'filter'])}"
    bool_clauses = f"if({is_bool}, concat({with_scoring_flag(clause_array_sql('must'), True)}, {with_scoring_flag(clause_array_sql('filter'), False)}), NULL)"
    clauses = f"ifnull({bool_clauses}, {with_scoring_flag(f'array({query})', True)})"
    clauses = f"ifnull(nullif({clauses}, array()), {with_scoring_flag(f'array({_MATCH_ALL})', True)})"
    return f"transform({clauses}, (item, number) -> struct(number, item.query, item.scoring))"


def _is_supported_field_sql(field: str, schema: StructType) -> str:
    """Build a SQL predicate that rejects wildcards, boosts and non-string schema fields. Unknown fields are allowed."""
    unindexed_fields = string_array(
        schema_field.name
        for schema_field in schema
        if "index" not in schema_field.metadata
    )
    return f"NOT ({field} RLIKE '[*^]' OR array_contains({unindexed_fields}, {field}))"


def _json_entries_sql(json_object: str) -> str:
    return f"map_entries(from_json({json_object}, 'map<string,string>'))"


def _json_single_entry_sql(json_object: str) -> str:
    return f"if(size(json_object_keys({json_object})) = 1, get({_json_entries_sql(json_object)}, 0), NULL)"


def _json_field_sql(json_object: str, name: str) -> str:
    return f"get_json_object({json_object}, '$.{name}')"


def _json_int_sql(json_object: str, name: str, default: int) -> str:
    return f"bigint(try_cast(ifnull({_json_field_sql(json_object, name)}, '{default}') AS int))"


def _has_only_keys_sql(json_object: str, allowed_keys: Iterable[str]) -> str:
    return f"array_size(array_except(json_object_keys({json_object}), {string_array(allowed_keys)})) <=> 0"
