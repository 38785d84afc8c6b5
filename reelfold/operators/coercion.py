"""Coercion of JSON text to a declared schema, with an error for every value that does not conform.

``from_json`` with the target schema is not sufficient: it silently drops undeclared fields, accepts any value
as a string, and cannot distinguish a missing field from a null one. Every object is therefore parsed as a map
of raw values. Spark strips the quotes from those values, so each JSON string is first prefixed with ``=`` to
distinguish the string ``"7"`` from the number ``7``. Everything runs in the JVM, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reelfold.functions.sql_text import let, quote, string_array
from reelfold.operators.validation import NO_ERRORS, NO_PATHS, error_sql

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

_UUID_DIGITS_PATTERN = r"-*+(?:[0-9a-fA-F]-*+){32}"
_UNQUOTED_SQL = "if(startswith(raw, '='), substr(raw, 2), raw)"

# Maps a format or type to (regex of accepted raw values, conversion SQL).
_SCALAR_CONVERSIONS = {
    "uuid": (
        rf"^=(?:urn:uuid:)?(?:{_UUID_DIGITS_PATTERN}|\{{{_UUID_DIGITS_PATTERN}\}})\z",
        "regexp_replace(lower(regexp_replace(raw, 'urn:uuid:|[-={}]', '')), "
        "'^(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
    ),
    "quoted": ("^=", _UNQUOTED_SQL),
    "string": (r"^(?:=|-?[0-9]+\z)", _UNQUOTED_SQL),
    "int": (r"^=?-?[0-9]+\z", f"try_cast({_UNQUOTED_SQL} AS int)"),
    "bigint": (r"^=?-?[0-9]+\z", f"try_cast({_UNQUOTED_SQL} AS bigint)"),
    "double": (
        r"^(?:-?[0-9]|=-?[0-9]+(?:\.[0-9]+)?\z)",
        f"try_cast({_UNQUOTED_SQL} AS double)",
    ),
}


def coerce_json(json_col: str, schema: StructType) -> Column:
    """Parse the column ``json_col`` into a struct of ``value``, ``errors`` and ``undeclared``.

    ``value`` has the schema's type, with null wherever coercion failed. ``errors`` lists the failing paths, with
    the code ``missing`` or ``invalid``. ``undeclared`` lists the paths of fields that are not in the schema.
    If the text is not exactly one complete JSON object, ``value`` is null and the only error has the path ``body``.
    """
    prefixed_json = (
        f"""regexp_replace(`{json_col}`, r'{_JSON_STRING_PATTERN}', '"=$1')"""
    )
    # The parser stops after the first value, so append a sentinel object that is reached only if the input
    # is exactly one value. Its key has no prefix, so the input cannot spoof it.
    parsed_values = f"""from_json(concat('[', {prefixed_json}, ',{{"end":0}}]'), 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"""
    is_single_object = "size(parsed) = 2 AND get(parsed, 0) IS NOT NULL AND array_contains(map_keys(get(parsed, 1)), 'end')"
    unreadable_result = _result_struct_sql(
        "NULL", error_sql(quote("body"), "unreadable")
    )
    return F.expr(
        let(
            "parsed",
            parsed_values,
            f"if({is_single_object}, {_coerce_object_sql('parsed[0]', schema, [])}, {unreadable_result})",
        )
    )


def _coerce_value_sql(
    raw_value: str,
    data_type: DataType,
    nullable: bool,
    metadata: Mapping[str, object],
    path_parts: list[str],
) -> str:
    """Build the SQL that coerces one raw value. ``path_parts`` holds the SQL expressions that form its path."""
    if isinstance(data_type, StructType):
        field_map = f"from_json(raw, 'map<string,string>', {_STRICT_JSON_OPTIONS})"
        coerced = f"if(startswith(raw, '{{'), {_coerce_object_sql(field_map, data_type, path_parts)}, NULL)"
    elif isinstance(data_type, ArrayType):
        coerced = f"if(startswith(raw, '['), {_coerce_array_sql(data_type, metadata, path_parts)}, NULL)"
    else:
        pattern, conversion = _SCALAR_CONVERSIONS[
            metadata.get("format", data_type.simpleString())
        ]
        scalar = f"if(raw RLIKE r'{pattern}', {conversion}, NULL)"
        coerced = let(
            "scalar",
            scalar,
            f"if(scalar IS NULL, NULL, {_result_struct_sql('scalar')})",
        )
    missing_result = _result_struct_sql(
        "NULL", NO_ERRORS if nullable else error_sql(_path_sql(path_parts), "missing")
    )
    invalid_result = _result_struct_sql(
        "NULL", error_sql(_path_sql(path_parts), "invalid")
    )
    return let(
        "raw",
        raw_value,
        f"if(raw IS NULL, {missing_result}, coalesce({coerced}, {invalid_result}))",
    )


def _coerce_object_sql(
    field_map: str, schema: StructType, path_parts: list[str]
) -> str:
    conversions = []
    for field in schema:
        # For duplicate keys the last value wins. The default is prepended, so any explicit value overrides it.
        candidates = f"filter(entries, entry -> entry.key = '={field.name}').value"
        if "default" in field.metadata:
            candidates = f"concat(array({_raw_literal(field.metadata['default'])}), {candidates})"
        raw_value = f"try_element_at({candidates}, -1)"
        field_path = [*path_parts, quote(field.name)]
        conversions.append(
            f"'{field.name}', {_coerce_value_sql(raw_value, field.dataType, field.nullable, field.metadata, field_path)}"
        )

    declared_keys = string_array(f"={name}" for name in schema.names)
    extra_paths = f"transform(array_except(entries.key, {declared_keys}), key -> {_path_sql([*path_parts, 'substr(key, 2)'])})"
    values = ", ".join(f"'{name}', parts.`{name}`.value" for name in schema.names)
    errors = ", ".join(f"parts.`{name}`.errors" for name in schema.names)
    undeclared = ", ".join(
        [extra_paths, *(f"parts.`{name}`.undeclared" for name in schema.names)]
    )
    result = _result_struct_sql(
        f"named_struct({values})", f"concat({errors})", f"concat({undeclared})"
    )
    return let(
        "entries",
        f"map_entries({field_map})",
        let("parts", f"named_struct({', '.join(conversions)})", result),
    )


def _coerce_array_sql(
    array_type: ArrayType, metadata: Mapping[str, object], path_parts: list[str]
) -> str:
    index_var = f"index{len(path_parts)}"
    coerced_element = _coerce_value_sql(
        "item",
        array_type.elementType,
        array_type.containsNull,
        metadata,
        [*path_parts, f"string({index_var})"],
    )
    element_results = f"transform(from_json(raw, 'array<string>', {_STRICT_JSON_OPTIONS}), (item, {index_var}) -> {coerced_element})"
    return let(
        "parts",
        element_results,
        _result_struct_sql(
            "parts.value", "flatten(parts.errors)", "flatten(parts.undeclared)"
        ),
    )


def _result_struct_sql(
    value: str, errors: str = NO_ERRORS, undeclared: str = NO_PATHS
) -> str:
    return f"named_struct('value', {value}, 'errors', {errors}, 'undeclared', {undeclared})"


def _path_sql(path_parts: list[str]) -> str:
    return f"concat_ws('.', {', '.join(path_parts)})"


def _raw_literal(value: object) -> str:
    return quote(f"={value}" if isinstance(value, str) else json.dumps(value))
