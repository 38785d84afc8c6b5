"""Aggregation of flat rows into nested documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.schema import field_paths


def collect_distinct_structs(fields: Sequence[str], condition: str = "true") -> Column:
    """Aggregate the rows matching ``condition`` into an ascending array of distinct structs of ``fields``."""
    return F.expr(
        f"sort_array(collect_set(struct({', '.join(fields)})) FILTER (WHERE {condition}))"
    )


def distinct_values(array_col: str, field: str) -> Column:
    """Return the distinct values of one field in an array of structs, sorted ascending with null first."""
    return F.expr(f"sort_array(array_distinct({array_col}.{field}))")


def nest_children(
    roots: DataFrame, children: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add one array column per aggregation of a root's ``children`` (keyed by ``root_id``), empty if it has none.

    Each child type is aggregated separately to avoid join fan-out between types. Orphaned children are
    dropped before aggregation, in the same shuffle that groups the others.
    """
    matched_children = children.join(
        roots.selectExpr("id AS root_id").distinct(), "root_id"
    )
    aggregated = matched_children.groupBy(F.col("root_id").alias("id")).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return roots.join(aggregated, "id", "left").withColumns(
        {name: F.expr(f"ifnull({name}, array())") for name in aggregations}
    )


def regroup_by_key(
    array_col: str, key_field: str, field_mapping: Mapping[str, str]
) -> Column:
    """Group an array of structs into a map from ``key_field`` to arrays, preserving element order.

    ``field_mapping`` maps output field names to input field names. The key must not be null.
    """
    keys = f"array_distinct({array_col}.{key_field})"
    renamed_fields = ", ".join(
        f"'{new_name}', item.{old_name}" for new_name, old_name in field_mapping.items()
    )
    group = f"transform(filter({array_col}, item -> item.{key_field} = wanted), item -> named_struct({renamed_fields}))"
    return F.expr(f"map_from_arrays({keys}, transform({keys}, wanted -> {group}))")


def project_document(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's fields in their declared order and types, followed by any columns named in ``keep``.

    A missing field takes its default. An undeclared field, at any depth, indicates a bug in the query and
    raises ``ValueError``: a strict schema never drops a field silently.
    """
    input_schema = df.schema
    undeclared = set(
        field_paths(
            StructType([field for field in input_schema if field.name not in keep])
        )
    )
    undeclared -= set(field_paths(schema))
    if undeclared:
        raise ValueError(f"The schema does not declare {', '.join(sorted(undeclared))}")
    missing_fields = [field for field in schema if field.name not in input_schema.names]
    defaults = {
        field.name: F.lit(field.metadata.get("default")).cast(field.dataType)
        for field in missing_fields
    }
    output_schema = StructType(
        [*schema, *(field for field in input_schema if field.name in keep)]
    )
    return df.withColumns(defaults).to(StructType.fromDDL(output_schema.simpleString()))
