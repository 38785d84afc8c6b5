"""Source table schemas and the Parquet and JDBC readers that load them."""

from __future__ import annotations

from abc import abstractmethod
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.operators.changes import Watermarks
from reelfold.operators.links import Link, Tables
from reelfold.workspace import materialize

JDBC_CONF_PREFIX = "spark.reelfold.jdbc."

SCHEMAS = {
    "film_work": "id string, title string, description string, rating double, modified timestamp_ntz",
    "person": "id string, full_name string, modified timestamp_ntz",
    "genre": "id string, name string, description string, modified timestamp_ntz",
    "person_film_work": "film_work_id string, person_id string, role string",
    "genre_film_work": "film_work_id string, genre_id string",
    "catalog_edits": (
        "edit_id bigint, source_table string, id string, name string, description string, rating double, "
        "modified timestamp_ntz, deleted boolean, committed_at timestamp_ntz"
    ),
    "credit_edits": (
        "edit_id bigint, film_work_id string, person_id string, role string, removed boolean, "
        "committed_at timestamp_ntz"
    ),
    "raw_documents": "line_id bigint, entity string, body string, received_at timestamp_ntz",
    "sync_ledger": "id string, entity string, ledger string, error string",
    "stop_words": "word string, lang string",
    "search_queries": "query_id bigint, query_text string, second_text string, genre_id string",
    "search_log": (
        "request_id bigint, requested_at timestamp_ntz, query_text string, shown_ids array<string>, "
        "opened_id string"
    ),
    "search_requests": "request_id bigint, body string",
    "documents": "doc_id bigint, text string",
}

# The display name column of each table that has id and modified columns.
NAME_COLUMNS = {"film_work": "title", "person": "full_name", "genre": "name"}
CATALOGUE_TABLES = (*NAME_COLUMNS, "person_film_work", "genre_film_work")

# Sentinel that editors enter for an unknown value.
PLACEHOLDER = "N/A"


class Source(Mapping[str, DataFrame]):
    """Maps source table names to DataFrames, opening each table lazily on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Read one table with its declared schema."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.scan(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class ParquetSource(Source):
    """Reads each table from the file or directory ``<name>.parquet`` under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark)
        self.folder = base_path

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


class JdbcSource(Source):
    """Reads tables over JDBC. Catalogue tables are read in parallel as ``chunks`` ID range partitions."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str = "content",
        chunks: int = 16,
        properties: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.url = url
        self.namespace = namespace
        self.chunks = chunks
        self.properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }

    def changed(
        self, root: str, links: Sequence[Link], watermarks: Watermarks
    ) -> Tables:
        """Read the roots affected by changes since the watermarks, along with their links and children.

        A root is affected if it or one of its polled children was modified. Filters are pushed down to the
        database, so only matching rows are transferred. Roots are read first and children last: a concurrent
        update can add rows to the later reads, but cannot leave a root without its links.
        """

        def build_changed_ids_query(name: str) -> str:
            condition = (
                f"> '{watermarks[name].isoformat(' ')}'"
                if watermarks.get(name)
                else "IS NOT NULL"
            )
            return f"SELECT id FROM {self.namespace}.{name} WHERE modified {condition}"

        def build_link_query(
            link: Link, select_key: str, filter_key: str, ids_query: str
        ) -> str:
            return f"SELECT {select_key} FROM {self.namespace}.{link.table} WHERE {filter_key} IN ({ids_query})"

        polled_links = [link for link in links if link.polled]
        linked_root_queries = [
            build_link_query(
                link, link.root_key, link.child_key, build_changed_ids_query(link.child)
            )
            for link in polled_links
        ]
        roots_query = " UNION ".join(
            [build_changed_ids_query(root), *linked_root_queries]
        )
        predicates = {root: f"id IN ({roots_query})"}
        predicates |= {
            link.table: f"{link.root_key} IN ({roots_query})" for link in links
        }
        predicates |= {
            link.child: f"id IN ({build_link_query(link, link.child_key, link.root_key, roots_query)})"
            for link in links
        }
        return ChainMap(
            {
                name: materialize(self.scan(name, predicate))
                for name, predicate in predicates.items()
            },
            self,
        )

    def scan(self, name: str, predicate: str = "1 = 1") -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        id_ranges = build_uuid_range_predicates(
            schema.names[0], self.chunks if name in CATALOGUE_TABLES else 1
        )
        predicates = [f"{id_range} AND {predicate}" for id_range in id_ranges]
        table = f"{self.namespace}.{name}"
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )
        return df.select(
            [
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            ]
        )


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates for equal UUID ranges. Every value, including null, matches exactly one."""
    bounds = [UUID(int=(i << 128) // num_partitions) for i in range(1, num_partitions)]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= '{low}' AND {column} < '{high}'"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"({column} < '{bounds[0]}' OR {column} IS NULL)",
        *inner_ranges,
        f"{column} >= '{bounds[-1]}'",
    ]


def open_source(spark: SparkSession, location: str) -> Source:
    """Create the source for ``location``, which is either a Parquet directory or a JDBC URL.

    JDBC options come from the session config keys prefixed with ``JDBC_CONF_PREFIX``: ``namespace``, ``chunks``,
    and any connection property, such as ``user`` and ``password``.
    """
    if not location.startswith("jdbc:"):
        return ParquetSource(spark, location)
    conf_items = spark.conf.getAll.items()
    options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in conf_items
        if key.startswith(JDBC_CONF_PREFIX)
    }
    source_kwargs = {
        key: cast(options.pop(key))
        for key, cast in (("namespace", str), ("chunks", int))
        if key in options
    }
    return JdbcSource(spark, location, properties=options, **source_kwargs)
