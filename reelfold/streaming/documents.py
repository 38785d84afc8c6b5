"""Streaming jobs that update documents from row edits, credit edits and raw JSON lines."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.operators.changes import find_affected_ids
from reelfold.operators.links import Tables, filter_links_by_roots, prune_tables
from reelfold.operators.merging import get_latest_records, union_all
from reelfold.operators.sieve import sparse_join
from reelfold.operators.skew import skew_join
from reelfold.plans.edits import CREDIT_KEY, EDIT_ORDER, ROW_KEY, overlay_edits
from reelfold.plans.entity import Entity
from reelfold.plans.movies import HAS_KNOWN_ROLE
from reelfold.plans.raw import RawLoader
from reelfold.plans.sync import Sync
from reelfold.sources.store import StoredTable
from reelfold.sources.tables import SCHEMAS
from reelfold.streaming.runner import StreamJob
from reelfold.workspace import (
    is_broadcastable,
    materialize,
    materialize_all,
    scratch_scope,
)

CAST_LIST_KEY = ["film_work_id", "role"]
_IS_VALID_CREDIT = (
    f"film_work_id IS NOT NULL AND person_id IS NOT NULL AND {HAS_KNOWN_ROLE}"
)


class DocumentStream(StreamJob):
    """Incrementally updates a sync's documents to match a full load of ``tables`` with all edits so far applied.

    Unlike polling, it processes every edit regardless of its ``modified`` timestamp, and removes documents that
    were deleted or have become invalid. The source tables are never rewritten.
    """

    def __init__(self, sync: Sync, tables: Tables):
        super().__init__(sync.spark, f"{sync.state}/stream")
        self.sync = sync
        self.tables = tables
        self.watched = sorted(
            {name for entity in sync.entities for name in entity.embedded_tables}
        )
        self.last_edits = StoredTable(
            self.spark, f"{self.folder}/last_edits", SCHEMAS["catalog_edits"], ROW_KEY
        )

    def seed(self) -> None:
        """Run the initial full load, unless the stream has already started."""
        if not self.last_edits.is_written():
            with scratch_scope(self.spark):
                self.sync.load(lambda entity: entity.changed(self.tables))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("source_table").isin(self.watched))

    def apply(self, batch_df: DataFrame) -> None:
        latest_edits = _upsert_latest_edits(self.last_edits, batch_df)
        edits_by_table = {
            name: latest_edits.filter(F.col("source_table") == name)
            for name in self.watched
        }
        entities = self.sync.entities
        link_tables = {
            entity.name: self._touched(entity, edits_by_table) for entity in entities
        }
        id_dfs = materialize_all(
            *(
                find_affected_ids(
                    link_tables[entity.name], entity.root, entity.links, edits_by_table
                )
                for entity in entities
            )
        )
        affected_ids = {entity.name: ids for entity, ids in zip(entities, id_dfs)}

        def build_input_tables(entity: Entity) -> Tables:
            ids = affected_ids[entity.name]
            if entity.faults is None:
                return self._current(entity, ids, {})
            [link] = entity.links
            previous_violations = materialize(self.sync.faults(entity).read(keys=ids))
            unaffected_violations = materialize(
                _filter_unaffected_violations(
                    previous_violations,
                    edits_by_table[entity.root],
                    edits_by_table[link.child],
                )
            )
            # Documents with an unaffected violation are not rebuilt, so only their links to edited children are needed.
            invalid_ids = unaffected_violations.select("id").distinct()
            candidate_ids = materialize(ids.join(invalid_ids, "id", "left_anti"))
            links = union_all(
                [
                    filter_links_by_roots(self.tables, link, candidate_ids),
                    filter_links_by_roots(link_tables[entity.name], link, invalid_ids),
                ]
            )
            current_tables = self._current(entity, ids, {link.table: links})
            violations = materialize(
                union_all([entity.faults(current_tables), unaffected_violations])
            )
            return ChainMap(
                {"faults": violations, "old_faults": previous_violations},
                current_tables,
            )

        self.sync.load(build_input_tables, replaces=affected_ids)

    def _touched(self, entity: Entity, edits_by_table: Tables) -> Tables:
        """Return tables containing all links to edited children.

        If validation also needs those links, only they are materialized and returned.
        """
        if entity.faults is None:
            return self.tables
        [link] = entity.links
        child_ids = edits_by_table[link.child].selectExpr(f"id AS {link.child_key}")
        links_with_root = self.tables[link.table].filter(f"{link.root_key} IS NOT NULL")
        return {
            link.table: materialize(
                sparse_join(links_with_root, child_ids, link.child_key, "left_semi")
            )
        }

    def _current(self, entity: Entity, ids: DataFrame, links: Tables) -> Tables:
        """Return the current state of only the rows used by the documents in ``ids`` or referenced by ``links``."""
        pruned_tables = prune_tables(self.tables, entity.root, entity.links, ids, links)
        current_tables = overlay_edits(
            pruned_tables,
            materialize(self._edits_of(entity, ids, pruned_tables)),
            entity.embedded_tables,
        )
        return entity.changed(
            entity.with_stored(current_tables, entity.embedded_tables)
        )

    def _edits_of(self, entity: Entity, ids: DataFrame, tables: Tables) -> DataFrame:
        """Return the latest edits for the roots in ``ids`` and all children linked in ``tables``.

        The result may also include a few unrelated children.
        """
        key_dfs = [ids.selectExpr(f"'{entity.root}' AS source_table", "id")]
        for link in entity.links:
            key_dfs.append(
                tables[link.table].selectExpr(
                    f"'{link.child}' AS source_table", f"{link.child_key} AS id"
                )
            )
        edits = self.last_edits.read()
        if not is_broadcastable(edits):
            edits = self.last_edits.read_around(union_all(key_dfs))
        # Extra children are harmless as nothing references them, but an extra root would be rebuilt without its links.
        flagged_edits = edits.join(
            ids.selectExpr("id AS root_id", "true AS wanted"),
            F.expr("id <=> root_id"),
            "left",
        )
        return flagged_edits.filter(
            f"wanted OR source_table != '{entity.root}'"
        ).select(edits.columns)


class CastListStream(StreamJob):
    """Maintains the list of people for each film and role from a stream of added and removed credits."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.last_edits = StoredTable(
            spark, f"{base_path}/last_edits", SCHEMAS["credit_edits"], CREDIT_KEY
        )
        self.lists = StoredTable(
            spark,
            f"{base_path}/lists",
            "film_work_id string, role string, person_ids array<string>",
            CAST_LIST_KEY,
        )

    def seed(self, credits: DataFrame) -> None:
        """Write the initial cast lists, unless the table has already been written."""
        if not self.lists.is_written():
            person_ids_expr = F.expr("sort_array(collect_set(person_id)) AS person_ids")
            self.lists.replace(
                credits.filter(_IS_VALID_CREDIT)
                .groupBy(*CAST_LIST_KEY)
                .agg(person_ids_expr)
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(_IS_VALID_CREDIT)

    def apply(self, batch_df: DataFrame) -> None:
        latest_edits = _upsert_latest_edits(self.last_edits, batch_df)
        changes = latest_edits.groupBy(*CAST_LIST_KEY).agg(
            F.expr("collect_list(person_id) FILTER (WHERE NOT removed) AS joining"),
            F.expr("collect_list(person_id) FILTER (WHERE removed) AS leaving"),
        )
        person_ids_expr = "sort_array(array_union(array_except(ifnull(person_ids, array()), leaving), joining)) AS person_ids"
        cast_lists = materialize(
            changes.join(
                self.lists.read(keys=changes), CAST_LIST_KEY, "left"
            ).selectExpr(*CAST_LIST_KEY, person_ids_expr)
        )
        self.lists.upsert(
            cast_lists.filter("size(person_ids) > 0"),
            remove=cast_lists.filter("size(person_ids) = 0"),
        )


class RawDocumentStream(StreamJob):
    """Routes a stream of JSON lines to the typed tables and the quarantine of a ``RawLoader``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.loader = RawLoader(spark, base_path)

    def apply(self, batch_df: DataFrame) -> None:
        self.loader.load(batch_df)


def _filter_unaffected_violations(
    violations: DataFrame, edited_roots: DataFrame, edited_children: DataFrame
) -> DataFrame:
    """Return the link violations that still apply because neither the root nor the child was edited."""
    unedited_root_violations = skew_join(
        violations.filter("child_id IS NOT NULL"),
        edited_roots.select("id"),
        "id",
        "left_anti",
    )
    return skew_join(
        unedited_root_violations,
        edited_children.selectExpr("id AS child_id"),
        "child_id",
        "left_anti",
    )


def _upsert_latest_edits(edits_table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Upsert and return the batch's edits that are the latest for their key, taking stored edits into account.

    Deletes are kept as tombstones, so a late edit cannot restore a deleted row. An incoming edit takes precedence
    over its own stored copy, so a batch replayed after a failure is reapplied in full.
    """
    stored_edits = edits_table.read(keys=batch_df.select(edits_table.key).distinct())
    candidates = union_all(
        [
            batch_df.selectExpr("*", "true AS arrived"),
            stored_edits.selectExpr("*", "false AS arrived"),
        ]
    )
    latest_edits = materialize(
        get_latest_records(
            candidates, edits_table.key, [*EDIT_ORDER, "arrived"]
        ).filter("arrived")
    )
    edits_table.upsert(latest_edits)
    return latest_edits
