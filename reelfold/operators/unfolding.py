"""Flatten documents into field values for indexing, faceting and auditing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelfold.functions.ids import with_packed_ids
from reelfold.functions.sql_text import is_in
from reelfold.operators.merging import union_all
from reelfold.schema import (
    LeafField,
    get_indexed_fields,
    get_keyword_fields,
    get_text_fields,
)
from reelfold.workspace import materialize


@dataclass(frozen=True)
class Collection:
    """A DataFrame of documents and their schema.

    The optional ``elements`` DataFrame holds the nested objects as flat rows: ``root_id``, the name of the
    containing ``list``, and the object's fields. When provided, nested fields are read from it. This distributes
    even very large documents across tasks and avoids building nested arrays only to explode them again.
    """

    documents: DataFrame
    schema: StructType
    elements: DataFrame | None = None

    def with_stored_elements(self) -> Collection:
        """Return the collection with ``elements`` materialized, so repeated reads do not recompute its joins."""
        return (
            self
            if self.elements is None
            else replace(self, elements=materialize(self.elements))
        )

    def units(self, leaves: Sequence[LeafField]) -> DataFrame:
        """Return ``id, field, element_id, values`` with one row per unit of the given fields.

        A unit is a top-level field (``element_id`` is empty) or a field of one nested object. A string array
        is also a single unit, but produces one row per value when read from the flat elements.
        """
        if self.elements is None:
            return _explode_document_units(self.documents, leaves)
        nested_fields = [leaf for leaf in leaves if leaf.parent]
        list_fields = self._flat_lists(leaves)
        root_fields = [
            leaf for leaf in leaves if leaf not in nested_fields + list_fields
        ]
        sources = [
            (_explode_element_units, self.elements, nested_fields),
            (_build_list_units, self.elements, list_fields),
            (_explode_document_units, self.documents, root_fields),
        ]
        return union_all(
            build_units(df, fields) for build_units, df, fields in sources if fields
        )

    def text_units(self, fields: Container[str] | None = None) -> DataFrame:
        """Return ``id, field, element_id, text`` for the analysed fields, optionally limited to those in ``fields``.

        If any unit can span multiple rows, an additional ``partial`` column flags those rows.
        """
        leaves = _select_leaf_fields(get_text_fields(self.schema), fields)
        list_paths = [leaf.path for leaf in self._flat_lists(leaves)]
        partial_exprs = (
            [f"{is_in('field', list_paths)} AS partial"] if list_paths else []
        )
        return self.units(leaves).selectExpr(
            "id",
            "field",
            "element_id",
            "array_join(values, ' ') AS text",
            *partial_exprs,
        )

    def keyword_units(self, fields: Container[str] | None = None) -> DataFrame:
        """Return ``id, field, element_id, text`` for the keyword fields, optionally limited to those in ``fields``."""
        units = self.units(_select_leaf_fields(get_keyword_fields(self.schema), fields))
        return units.selectExpr(
            "id", "field", "element_id", "explode(values) AS text"
        ).filter("text IS NOT NULL")

    def exact_values(self, fields: Container[str] | None = None) -> DataFrame:
        """Return ``field, value, id`` for each distinct, unanalysed value in a document.

        Defaults to the schema's keyword fields; ``fields`` may also include analysed fields.
        """
        leaves = (
            get_keyword_fields(self.schema)
            if fields is None
            else _select_leaf_fields(get_indexed_fields(self.schema), fields)
        )
        values = self.units(leaves).selectExpr(
            "field", "explode(values) AS value", "id"
        )
        return with_packed_ids(
            values.filter("value IS NOT NULL"),
            ["value", "id"],
            lambda df: df.distinct(),
        )

    def _flat_lists(self, leaves: Sequence[LeafField]) -> list[LeafField]:
        return [
            leaf
            for leaf in leaves
            if self.elements is not None and "of" in leaf.field.metadata
        ]


def _explode_document_units(
    documents: DataFrame, leaves: Sequence[LeafField]
) -> DataFrame:
    def build_units_sql(leaf: LeafField) -> str:
        if not leaf.parent:
            return f"array({_unit_sql(leaf)})"
        column, _, map_key = leaf.parent.partition(".")
        array_sql = (
            f"try_element_at(`{column}`, '{map_key}')" if map_key else f"`{column}`"
        )
        return f"ifnull(transform({array_sql}, item -> {_unit_sql(leaf)}), array())"

    return documents.selectExpr(
        "id", f"inline(concat({', '.join(map(build_units_sql, leaves))}))"
    )


def _explode_element_units(
    elements: DataFrame, leaves: Sequence[LeafField]
) -> DataFrame:
    exprs_by_list = defaultdict(list)
    for leaf in leaves:
        exprs_by_list[leaf.parent].append(_unit_sql(leaf))
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({', '.join(exprs)})"
        for name, exprs in exprs_by_list.items()
    )
    items = elements.filter(is_in("list", exprs_by_list)).selectExpr(
        "root_id AS id", "list", "struct(*) AS item"
    )
    return items.selectExpr("id", f"inline(CASE list {when_clauses} END)")


def _build_list_units(elements: DataFrame, leaves: Sequence[LeafField]) -> DataFrame:
    source_fields = {
        leaf.path: leaf.field.metadata["of"].rsplit(".", 1) for leaf in leaves
    }
    when_clauses = " ".join(
        f"WHEN '{list_name}' THEN named_struct('field', '{path}', 'value', `{field_name}`)"
        for path, (list_name, field_name) in source_fields.items()
    )
    items = elements.filter(
        is_in("list", [list_name for list_name, _ in source_fields.values()])
    )
    values = items.selectExpr(
        "root_id AS id", f"inline(array(CASE list {when_clauses} END))"
    ).distinct()
    return values.selectExpr(
        "id", "field", "'' AS element_id", "array(value) AS values"
    )


def _unit_sql(leaf: LeafField) -> str:
    """Build the SQL expression for one unit. Nested fields are read from a struct named ``item``."""
    element_id, value = (
        ("item.id", f"item.`{leaf.field.name}`")
        if leaf.parent
        else ("''", f"`{leaf.field.name}`")
    )
    values = value if leaf.is_list else f"array({value})"
    return f"named_struct('field', '{leaf.path}', 'element_id', {element_id}, 'values', {values})"


def _select_leaf_fields(
    available: Sequence[LeafField], fields: Container[str] | None
) -> list[LeafField]:
    selected = [leaf for leaf in available if fields is None or leaf.path in fields]
    if not selected:
        raise ValueError(
            f"None of the fields is indexed; choose from {[leaf.path for leaf in available]}"
        )
    return selected
