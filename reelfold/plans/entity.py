"""The definition of a document type, used by the sync to build, validate and load its documents."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from reelfold.operators.changes import (
    ChangeSet,
    ForeignKey,
    Watermarks,
    find_affected_ids,
    filter_changed_since,
    materialize_changes,
    find_ids_without_timestamp,
)
from reelfold.operators.links import Link, Tables, filter_links_by_roots, prune_tables
from reelfold.operators.sieve import sparse_join
from reelfold.operators.unfolding import Collection
from reelfold.operators.validation import OUTCOMES, FieldRule, check_documents
from reelfold.sources.tables import JdbcSource
from reelfold.workspace import is_broadcastable, materialize, materialize_all

# A violation on the root row itself has no child_id or role.
VIOLATIONS_SCHEMA = "id string, child_id string, role string, field string, code string"


@dataclass(frozen=True)
class Entity:
    """A document type, with one document per row of the ``root`` table.

    ``query``       builds a document for every root row in the input tables
    ``links``       relationships from the root to other tables, which are pruned for incremental loads
    ``rules``       rewrites and checks applied in addition to ``schema`` validation
    ``batch_size``  maximum number of documents per sink request
    ``screen``      optional: pre-validates flat rows, so outcomes are known before nesting; returns the ``id``
                    and ``errors`` or ``undeclared`` of every root that will fail because of its linked rows
    ``locate``      optional: a more expensive ``screen`` that reports element-level paths for the few rejects
    ``faults``      optional: returns one ``VIOLATIONS_SCHEMA`` row per violation; a sync stores these with its
                    quarantine and passes them to ``screen`` as the ``faults`` table
    ``folds``       with ``screen``, the outcomes for which nested fields are built; they are null for the rest
    ``elements``    optional: returns the nested objects as flat rows, so they can be indexed without nesting
    """

    name: str
    root: str
    schema: StructType
    query: Callable[[Tables], DataFrame]
    links: tuple[Link, ...] = ()
    rules: tuple[FieldRule, ...] = ()
    batch_size: int = 100
    screen: Callable[[Tables], DataFrame] | None = None
    locate: Callable[[Tables], DataFrame] | None = None
    faults: Callable[[Tables], DataFrame] | None = None
    folds: tuple[str, ...] = OUTCOMES
    elements: Callable[[Tables], DataFrame] | None = None

    @property
    def polled_links(self) -> list[Link]:
        return [link for link in self.links if link.polled]

    @property
    def polled_tables(self) -> list[str]:
        """The tables whose ``modified`` timestamps are polled for changes."""
        return [self.root, *(link.child for link in self.polled_links)]

    @property
    def polled_ends(self) -> list[ForeignKey]:
        """The foreign keys used to find links to changed rows: polled child keys, or root keys if there are none."""
        child_keys = [
            ForeignKey(link.table, link.child_key, link.child)
            for link in self.polled_links
        ]
        return child_keys or [
            ForeignKey(link.table, link.root_key, self.root) for link in self.links
        ]

    @property
    def embedded_tables(self) -> list[str]:
        """The tables that are denormalized into the documents."""
        return [self.root, *(link.child for link in self.links)]

    def build(self, tables: Tables) -> DataFrame:
        """Build and validate all documents, adding the ``errors``, ``undeclared`` and ``outcome`` columns."""
        if not self._can_screen or self.folds == OUTCOMES:
            return self._check(self.query(tables))
        validated = self._judge(tables)
        flat_documents = materialize(
            self._without_lists(validated.filter(~validated.outcome.isin(*self.folds)))
        )
        return self._fold_all_but(tables, flat_documents).unionByName(flat_documents)

    def rebuild(self, tables: Tables, ids: DataFrame) -> DataFrame:
        """Fully rebuild the documents with the given distinct ids."""
        return self.build(self.only(tables, ids))

    def extract(
        self, tables: Tables, watermarks: Watermarks | None = None
    ) -> DataFrame:
        """Build the documents changed since the watermarks, or run a full load if there are no watermarks."""
        return self.build(self.changed(tables, watermarks))

    def only(self, tables: Tables, ids: DataFrame) -> Tables:
        """Prune the tables to the rows needed to build the documents with the given distinct ids."""
        return prune_tables(tables, self.root, self.links, materialize(ids))

    def changed(
        self,
        tables: Tables,
        watermarks: Watermarks | None = None,
        changes: ChangeSet | None = None,
    ) -> Tables:
        """Prune the tables to documents changed since the watermarks or, without any, to all timestamped documents.

        ``changes`` may supply changes already read from the polled tables, since these or earlier watermarks.
        """
        watermarks = watermarks or {}
        if watermarks and self.links and isinstance(tables, JdbcSource):
            return tables.changed(self.root, self.links, watermarks)
        if watermarks and self.links:
            # Materialize the changed ids so Spark knows their size and can join without shuffling the link tables.
            changes = changes or materialize_changes(
                tables, {name: watermarks.get(name) for name in self.polled_tables}
            )
            return self._increment(tables, watermarks, changes)
        if not self.polled_links:
            return ChainMap(
                {
                    self.root: filter_changed_since(
                        tables[self.root], watermarks.get(self.root)
                    )
                },
                tables,
            )
        # A full load reads nearly every root, so it is cheaper to find the few to exclude.
        return self._without(tables, materialize(self._unread(self._undated(tables))))

    def with_stored(self, tables: Tables, names: Sequence[str]) -> Tables:
        """Return ``tables`` with the named tables materialized, to avoid recomputing them on repeated reads."""
        unused_columns = {link.child: link.unused for link in self.links}
        materialized = materialize_all(
            *(tables[name].drop(*unused_columns.get(name, ())) for name in names)
        )
        return ChainMap(dict(zip(names, materialized)), tables)

    def with_faults(self, tables: Tables) -> Tables:
        """Return ``tables`` with the roots' violations as the ``faults`` table, if this entity defines one."""
        if self.faults is None or "faults" in tables:
            return tables
        return ChainMap({"faults": materialize(self.faults(tables))}, tables)

    def loadable(self, validated: DataFrame) -> DataFrame:
        """Return the documents that passed validation, projected to the schema's fields."""
        return validated.filter("outcome = 'loaded'").select(self.schema.names)

    def outcomes(self, tables: Tables) -> DataFrame:
        """Return ``id, outcome`` for every document read by a full load."""
        return (
            self._judge(tables)
            .join(self._unread(tables), "id", "left_anti")
            .select("id", "outcome")
        )

    def rejects(self, tables: Tables) -> DataFrame:
        """Return the documents rejected by a full load. With pre-validation, their nested fields are left null."""
        rejected = (
            self._judge(tables)
            .filter("outcome = 'rejected'")
            .join(self._unread(tables), "id", "left_anti")
        )
        if not self._can_screen:
            return rejected
        if self.locate:
            rejected = self._judge(
                self.only(tables, rejected.select("id")), self.locate
            )
        return self._without_lists(rejected)

    def collection(self, tables: Tables) -> Collection:
        """Return the documents a full load would write, for jobs that have no stored table to read.

        With pre-validation, the result needs no further checks, so Spark builds only the nested fields that are used.
        """
        if not self._can_screen:
            return Collection(self.loadable(self.extract(tables)), self.schema)
        invalid_ids = self._judge(tables).filter("outcome != 'loaded'").select("id")
        excluded_ids = materialize(invalid_ids.union(self._unread(tables)))
        documents = self._fold_all_but(tables, excluded_ids).select(self.schema.names)
        elements = (
            self.elements(self._without(tables, excluded_ids))
            if self.elements
            else None
        )
        return Collection(documents, self.schema, elements)

    def documents(self, tables: Tables) -> DataFrame:
        """Return the documents DataFrame from ``collection``."""
        return self.collection(tables).documents

    @property
    def _can_screen(self) -> bool:
        """Whether pre-validation can be used. Rules on nested fields require the fully built document."""
        all_rules_scalar = all(
            isinstance(self.schema[rule.field].dataType, AtomicType)
            for rule in self.rules
        )
        return self.screen is not None and all_rules_scalar

    def _increment(
        self, tables: Tables, watermarks: Watermarks, changes: ChangeSet
    ) -> Tables:
        changed_rows = {
            name: filter_changed_since(changes.rows[name], watermarks.get(name))
            for name in self.polled_tables
        }
        affected_tables = ChainMap(
            {
                fk.table: changes.links[fk]
                for fk in self.polled_ends
                if fk in changes.links
            },
            tables,
        )
        ids = find_affected_ids(
            affected_tables, self.root, self.polled_links, changed_rows
        )
        # ``affected_tables`` has all links of a directly changed root, but not of a root affected through a child.
        pruned = self.only(tables if self.polled_links else affected_tables, ids)
        # Materialize the child tables, which are read once to find violations and again to build documents.
        return (
            self.with_stored(pruned, [link.child for link in self.links])
            if self.faults
            else pruned
        )

    def _check(self, documents: DataFrame) -> DataFrame:
        return check_documents(documents, self.schema, self.rules)

    def _judge(
        self, tables: Tables, prevalidate: Callable[[Tables], DataFrame] | None = None
    ) -> DataFrame:
        """Return validated documents with their outcomes. With pre-validation, nested fields are not populated."""
        if not self._can_screen:
            return self.build(tables)
        unlinked_tables = ChainMap(
            {link.table: tables[link.table].limit(0) for link in self.links}, tables
        )
        if prevalidate or is_broadcastable(tables[self.root]):
            return self._check(
                self.query(unlinked_tables).join(
                    (prevalidate or self.screen)(tables), "id", "left"
                )
            )
        # Few roots have violations, so use a sparse join to avoid shuffling the rest.
        return self._check(
            sparse_join(
                self.query(unlinked_tables),
                materialize(self.screen(tables)),
                "id",
                "left",
            )
        )

    def _without_lists(self, documents: DataFrame) -> DataFrame:
        """Set nested fields to null, to distinguish fields that were not built from empty ones."""
        nested_columns = [
            field.name
            for field in self.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        return documents.withColumns(
            {
                name: F.lit(None).cast(documents.schema[name].dataType)
                for name in nested_columns
            }
        )

    def _fold_all_but(self, tables: Tables, excluded_roots: DataFrame) -> DataFrame:
        """Build and validate all but ``excluded_roots``, dropping their links first to avoid aggregation skew."""
        filtered_links = {}
        for link in self.links:
            excluded_keys = excluded_roots.selectExpr(f"id AS {link.root_key}")
            filtered_links[link.table] = sparse_join(
                tables[link.table], excluded_keys, link.root_key, "left_anti"
            )
        return self._check(
            self.query(ChainMap(filtered_links, self._without(tables, excluded_roots)))
        )

    def _without(self, tables: Tables, excluded_roots: DataFrame) -> Tables:
        return ChainMap(
            {
                self.root: sparse_join(
                    tables[self.root], excluded_roots, "id", "left_anti"
                )
            },
            tables,
        )

    def _undated(self, tables: Tables) -> Tables:
        """Filter to roots with a null ``modified`` and their links, materializing both as ``_unread`` rereads them."""
        roots = materialize(
            tables[self.root].filter("modified IS NULL").select("id", "modified")
        )
        links = {
            link.table: filter_links_by_roots(tables, link, roots)
            for link in self.polled_links
        }
        return self.with_stored(
            ChainMap({self.root: roots}, links, tables), list(links)
        )

    def _unread(self, tables: Tables) -> DataFrame:
        return find_ids_without_timestamp(tables, self.root, self.polled_links)
