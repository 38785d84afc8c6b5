"""Document sinks: a search server's bulk API, or a folder for dry runs."""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Mapping, Sequence
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlparse
from urllib.request import Request, urlopen

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from reelfold.operators.ledgers import STRICT_MAPPING
from reelfold.operators.merging import get_latest_records
from reelfold.sources.bulk import is_transient

ANALYZER_NAME = "ru_en"

# The server's built-in token filters, in the order the analyzer applies them after lowercasing.
_TOKEN_FILTERS = [
    {"type": "stop", "stopwords": "_english_"},
    {"type": "stemmer", "language": "english"},
    {"type": "stemmer", "language": "possessive_english"},
    {"type": "stop", "stopwords": "_russian_"},
    {"type": "stemmer", "language": "russian"},
]
_SERVER_TYPES = {
    "double": "float",
    "int": "integer",
    "bigint": "long",
    "string": "keyword",
}


class FolderReceiver:
    """Stores documents by index and id in a shared folder, rejecting undeclared map keys as a strict mapping would."""

    def __init__(self, folder: str, schemas: Mapping[str, StructType]):
        self.folder = folder if urlparse(folder).scheme else os.path.abspath(folder)
        self.declared_keys = {
            index: {
                field.name: set(field.metadata["keys"])
                for field in schema
                if "keys" in field.metadata
            }
            for index, schema in schemas.items()
        }

    def __call__(
        self, index: str, documents: Sequence[tuple[str, str | None]]
    ) -> list[str | None]:
        errors = [self._refusal(index, source) for _, source in documents]
        accepted = [
            document for document, error in zip(documents, errors) if error is None
        ]
        metadata = {"entity": index, "received": time.time_ns()}
        lines = [
            json.dumps({**metadata, "id": document_id, "document": source})
            for document_id, source in accepted
        ]

        # Write one file per request, named by content hash so that a retry overwrites the same file. Stage it
        # under a hidden temporary name, which Spark ignores.
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(f"{root}/{index}")
        temp_path = f"{root}/{index}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write("\n".join(lines).encode())
        filesystem.move(
            temp_path,
            f"{root}/{index}/{hashlib.sha256(repr(accepted).encode()).hexdigest()}.json",
        )
        return errors

    def _refusal(self, index: str, source: str | None) -> str | None:
        allowed_keys = self.declared_keys[index] if source else {}
        document = json.loads(source) if allowed_keys else {}
        return (
            None
            if all(
                keys.issuperset(document[name] or ())
                for name, keys in allowed_keys.items()
            )
            else STRICT_MAPPING
        )


def read_received_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``entity, id, document`` for the latest version of each non-deleted document in a ``FolderReceiver``."""
    schema = "entity string, id string, document string, received bigint"
    records = spark.read.schema(schema).json(folder, recursiveFileLookup=True)
    return (
        get_latest_records(records, ["entity", "id"], ["received"])
        .filter("document IS NOT NULL")
        .drop("received")
    )


class SearchServerReceiver:
    """Indexes and deletes documents by id through a search server's ``_bulk`` HTTP API."""

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = 60,
    ):
        self.url = url.rstrip("/")
        self.headers = dict(headers or {})
        self.timeout_seconds = timeout_seconds

    def __call__(
        self, index: str, documents: Sequence[tuple[str, str | None]]
    ) -> list[str | None]:
        lines = []
        for document_id, source in documents:
            metadata = {"_id": document_id}
            lines += (
                [json.dumps({"delete": metadata})]
                if source is None
                else [json.dumps({"index": metadata}), source]
            )
        items = self.request("POST", f"{index}/_bulk", "\n".join([*lines, ""]))["items"]
        results = [result for item in items for result in item.values()]
        for status in (result["status"] for result in results):
            if is_transient(status):
                raise ConnectionError(
                    f"The server could not take a document of {index}: status {status}"
                )
        errors = [result.get("error", {}).get("type") for result in results]
        return [
            STRICT_MAPPING if error == "strict_dynamic_mapping_exception" else error
            for error in errors
        ]

    def ensure_index(self, index: str, schema: StructType) -> None:
        """Create the index from ``schema`` if it does not exist. An existing index is never modified."""
        try:
            self.request("GET", index)
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            self.request("PUT", index, json.dumps(build_index_definition(schema)))

    def request(self, method: str, path: str, body: str | None = None) -> dict:
        """Send an HTTP request and return the parsed JSON response."""
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(
            f"{self.url}/{path}",
            body.encode() if body else None,
            headers,
            method=method,
        )
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def build_index_definition(schema: StructType) -> dict:
    """Build the search index settings and strict mapping for documents with this schema."""
    filters = {
        f"{ANALYZER_NAME}_{position}": settings
        for position, settings in enumerate(_TOKEN_FILTERS, 1)
    }
    analyzer = {"tokenizer": "standard", "filter": ["lowercase", *filters]}
    return {
        "settings": {
            "analysis": {"filter": filters, "analyzer": {ANALYZER_NAME: analyzer}}
        },
        "mappings": _strict_mapping(
            {field.name: _field_mapping(field) for field in schema}
        ),
    }


def _field_mapping(field: StructField) -> dict:
    data_type = (
        field.dataType.elementType
        if isinstance(field.dataType, ArrayType)
        else field.dataType
    )
    if isinstance(data_type, MapType):
        data_type = StructType(
            [StructField(key, data_type.valueType) for key in field.metadata["keys"]]
        )
    if isinstance(data_type, StructType):
        return {
            "type": "nested",
            **_strict_mapping(
                {child.name: _field_mapping(child) for child in data_type}
            ),
        }
    if field.metadata.get("index") == "text":
        keyword_subfield = (
            {"fields": {"raw": {"type": "keyword"}}}
            if field.metadata.get("raw")
            else {}
        )
        return {"type": "text", "analyzer": ANALYZER_NAME, **keyword_subfield}
    return {"type": _SERVER_TYPES[data_type.simpleString()]}


def _strict_mapping(properties: dict) -> dict:
    return {"dynamic": "strict", "properties": properties}
