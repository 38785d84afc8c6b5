"""Document schemas, declared once as a ``StructType``.

Validation, JSON conversion, the strict-schema check and both indexes are derived from the declaration.
Non-nullable fields are required. All other settings are stored in field metadata:

``index``    ``"text"`` (analysed) or ``"keyword"`` (exact match)
``raw``      whether a text field also has a keyword subfield, named ``<field>.raw``
``format``   ``"uuid"``, or ``"quoted"`` for a string that cannot be coerced from another JSON type
``default``  the value used when the field is absent; it does not replace an explicit null
``keys``     the allowed keys of a map
``of``       the nested field, such as ``actors.full_name``, whose distinct values populate a string array
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def uuid(name: str = "id") -> StructField:
    return StructField(
        name, StringType(), False, {"index": "keyword", "format": "uuid"}
    )


def keyword(name: str, **metadata: object) -> StructField:
    return StructField(name, StringType(), False, {"index": "keyword", **metadata})


def text(name: str, optional: bool = False, raw: bool = False) -> StructField:
    return StructField(name, StringType(), optional, {"index": "text", "raw": raw})


def texts(name: str, null_items: bool = False, **metadata: object) -> StructField:
    return StructField(
        name, ArrayType(StringType(), null_items), False, {"index": "text", **metadata}
    )


def number(name: str, optional: bool = False) -> StructField:
    return StructField(name, DoubleType(), optional)


def integer(name: str, optional: bool = False, **metadata: object) -> StructField:
    return StructField(name, IntegerType(), optional, metadata)


def objects(
    name: str, fields: Sequence[StructField], **metadata: object
) -> StructField:
    """Declare an array of nested objects, each of which is searched independently."""
    return StructField(
        name, ArrayType(StructType(list(fields)), False), False, metadata
    )


def grouped_objects(
    name: str, keys: Sequence[str], fields: Sequence[StructField]
) -> StructField:
    """Declare a map from a fixed set of optional keys to arrays of nested objects."""
    map_type = MapType(StringType(), objects(name, fields).dataType, False)
    return StructField(name, map_type, False, {"keys": list(keys)})


def field_paths(data_type: DataType) -> Iterator[str]:
    """Yield the dotted path of every field in a data type, recursing into arrays and maps."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from (f"{field.name}.{path}" for path in field_paths(field.dataType))
    elif isinstance(data_type, ArrayType | MapType):
        yield from field_paths(
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )


@dataclass(frozen=True)
class LeafField:
    """An indexed field of a document. For a nested field, ``parent`` is the path of the enclosing array."""

    path: str
    field: StructField
    parent: str | None = None

    @property
    def is_list(self) -> bool:
        return isinstance(self.field.dataType, ArrayType)


def iter_leaf_fields(
    schema: StructType, parent: str | None = None
) -> Iterator[LeafField]:
    """The indexed fields of a schema, under dotted paths such as ``films.actor.title``."""
    for field in schema:
        data_type = field.dataType
        path = f"{parent}.{field.name}" if parent else field.name
        if "index" in field.metadata:
            yield LeafField(path, field, parent)
        elif parent is None and isinstance(data_type, MapType):
            for key in field.metadata["keys"]:
                yield from iter_leaf_fields(
                    data_type.valueType.elementType, f"{path}.{key}"
                )
        elif (
            parent is None
            and isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, StructType)
        ):
            yield from iter_leaf_fields(data_type.elementType, path)


def get_text_fields(schema: StructType) -> list[LeafField]:
    """Return the analysed text fields."""
    return [
        leaf
        for leaf in iter_leaf_fields(schema)
        if leaf.field.metadata["index"] == "text"
    ]


def get_keyword_fields(schema: StructType) -> list[LeafField]:
    """Return the keyword fields, including the ``.raw`` subfields of text fields."""
    keyword_fields = [
        leaf
        for leaf in iter_leaf_fields(schema)
        if leaf.field.metadata["index"] == "keyword"
    ]
    fields_with_raw = [
        leaf for leaf in iter_leaf_fields(schema) if leaf.field.metadata.get("raw")
    ]
    return keyword_fields + [
        replace(leaf, path=f"{leaf.path}.raw") for leaf in fields_with_raw
    ]


def get_indexed_fields(schema: StructType) -> list[LeafField]:
    """Return all searchable fields, both text and keyword."""
    return get_text_fields(schema) + get_keyword_fields(schema)
