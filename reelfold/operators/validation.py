"""Validate typed documents against their schema and caller-supplied rules.

Validation never drops a row or raises on invalid data. It adds two columns: ``errors``, an array of
``(path, code)``, and ``undeclared``, an array of paths. If these columns already exist, results are appended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from reelfold.functions.sql_text import quote, string_array
from reelfold.operators.nesting import project_document

OUTCOMES = ("loaded", "refused", "rejected")

ERRORS_TYPE = "array<struct<path:string,code:string>>"
NO_ERRORS = f"cast(array() AS {ERRORS_TYPE})"
NO_PATHS = string_array([])


@dataclass(frozen=True)
class FieldRule:
    """A rule for one field. ``rewrite`` transforms its value; the row is invalid unless ``check`` is then true."""

    field: str
    rewrite: Callable[[Column], Column] | None = None
    check: Callable[[Column], Column] | None = None
    code: str = "rule"


def error_sql(path_sql: str, code: str) -> str:
    """Build SQL for a single-element error array from a path expression and an error code."""
    return f"array(named_struct('path', {path_sql}, 'code', {quote(code)}))"


def apply_rules(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Apply all rewrites in order, then run all checks. A check that evaluates to null counts as a failure."""
    for rule in rules:
        if rule.rewrite:
            df = df.withColumn(rule.field, rule.rewrite(F.col(rule.field)))
    error_exprs = [
        F.when(rule.check(F.col(rule.field)), F.array()).otherwise(
            F.array(
                F.struct(
                    F.lit(rule.field).alias("path"), F.lit(rule.code).alias("code")
                )
            )
        )
        for rule in rules
        if rule.check
    ]
    return _append_findings(df, "errors", F.concat(F.expr(NO_ERRORS), *error_exprs))


def validate(documents: DataFrame, schema: StructType) -> DataFrame:
    """Report required values that are ``missing`` and numbers that are ``not_finite``, at any depth.

    Paths identify the invalid element, e.g. ``actors.2.full_name``. Arrays are validated without exploding them.
    """
    checks = [
        _errors_sql(
            f"`{field.name}`", field.dataType, field.nullable, [quote(field.name)]
        )
        for field in schema
    ]
    return _append_findings(documents, "errors", F.expr(f"concat({', '.join(checks)})"))


def enforce_strict(documents: DataFrame, schema: StructType) -> DataFrame:
    """Report the map keys that the schema does not declare, such as ``films.producer``."""
    path_exprs = [NO_PATHS]
    for field in schema:
        if "keys" in field.metadata:
            declared_keys = string_array(field.metadata["keys"])
            undeclared_keys = f"ifnull(array_except(map_keys(`{field.name}`), {declared_keys}), array())"
            path_exprs.append(
                f"transform({undeclared_keys}, key -> concat('{field.name}.', key))"
            )
    return _append_findings(
        documents, "undeclared", F.expr(f"concat({', '.join(path_exprs)})")
    )


def check_documents(
    documents: DataFrame, schema: StructType, rules: Sequence[FieldRule] = ()
) -> DataFrame:
    """Run every check and add the ``outcome`` column: rejected (invalid), refused (undeclared field) or loaded."""
    projected = project_document(documents, schema, keep=["errors", "undeclared"])
    validated = enforce_strict(validate(apply_rules(projected, rules), schema), schema)
    outcome = "CASE WHEN size(errors) > 0 THEN 'rejected' WHEN size(undeclared) > 0 THEN 'refused' ELSE 'loaded' END"
    return validated.withColumn("outcome", F.expr(outcome))


def _append_findings(df: DataFrame, column_name: str, findings: Column) -> DataFrame:
    existing = F.expr(
        f"ifnull({column_name}, array())" if column_name in df.columns else "array()"
    )
    return df.withColumn(column_name, F.concat(existing, findings))


def _errors_sql(
    value: str, data_type: DataType, nullable: bool, path_parts: list[str]
) -> str:
    """Build SQL that recursively collects the errors in ``value``. ``path_parts`` are SQL expressions for its path."""
    path = f"concat_ws('.', {', '.join(path_parts)})"
    item = f"item{len(path_parts)}"
    index = f"index{len(path_parts)}"
    if isinstance(data_type, StructType):
        field_errors = [
            _errors_sql(
                f"{value}.`{field.name}`",
                field.dataType,
                field.nullable,
                [*path_parts, quote(field.name)],
            )
            for field in data_type
        ]
        value_errors = f"concat({', '.join(field_errors)})"
    elif isinstance(data_type, ArrayType):
        item_errors = _errors_sql(
            item,
            data_type.elementType,
            data_type.containsNull,
            [*path_parts, f"string({index})"],
        )
        value_errors = (
            f"flatten(transform({value}, ({item}, {index}) -> {item_errors}))"
        )
    elif isinstance(data_type, MapType):
        item_errors = _errors_sql(
            f"{item}.value",
            data_type.valueType,
            data_type.valueContainsNull,
            [*path_parts, f"{item}.key"],
        )
        value_errors = (
            f"flatten(transform(map_entries({value}), {item} -> {item_errors}))"
        )
    elif isinstance(data_type, DoubleType):
        value_errors = f"if(abs({value}) < double('inf'), {NO_ERRORS}, {error_sql(path, 'not_finite')})"
    else:
        value_errors = NO_ERRORS
    return f"if({value} IS NULL, {NO_ERRORS if nullable else error_sql(path, 'missing')}, {value_errors})"
