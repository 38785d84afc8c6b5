"""Incremental sync: extract changed rows, validate the documents, upsert them by id and record the outcomes.

A cycle commits its watermarks last and every other write is idempotent, so a cycle that fails at any point
can be rerun without losing or duplicating data.
"""

from __future__ import annotations

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.operators.changes import (
    ChangeSet,
    filter_changed_since,
    get_max_modified,
    materialize_changes,
)
from reelfold.operators.ledgers import (
    LEDGER_SCHEMA,
    deduplicate_entries,
    build_ledger_entries,
    find_new_entries,
)
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import sparse_join
from reelfold.operators.validation import ERRORS_TYPE
from reelfold.plans.entity import VIOLATIONS_SCHEMA, Entity
from reelfold.plans.genres import GENRES
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS
from reelfold.sources.store import StoredTable, create_small_dataframe
from reelfold.sources.tables import JdbcSource
from reelfold.workspace import run_concurrently, materialize, scratch_scope

logger = logging.getLogger(__name__)

CATALOGUE_ENTITIES = (MOVIES, PERSONS, GENRES)
POLL_SECONDS = 120

WATERMARKS_SCHEMA = (
    "entity string, source_table string, mark timestamp_ntz, cycle int, "
    "totals struct<stored: bigint, documents_version: bigint, validated_ever: bigint, ledger_version: bigint>"
)
RUN_LOG_SCHEMA = (
    "cycle int, entity string, extracted bigint, rejected bigint, refused bigint, loaded bigint, "
    "stored bigint, validated_ever bigint, mark timestamp_ntz"
)

# Watermarks are tracked per entity and source table, so a document type added later starts with a full load.
EntityWatermarks = dict[tuple[str, str], datetime | None]


class RunningTotals(NamedTuple):
    """An entity's running totals, each with the table version at which it was computed."""

    stored: int = 0
    documents_version: int = 0
    validated_ever: int = 0
    ledger_version: int = 0


class _ValidatedBatch(NamedTuple):
    """One entity's validated documents, ready to be written, with counts per outcome."""

    entity: Entity
    checked: DataFrame
    counts: Counter[str]
    faults: DataFrame | None
    old_faults: DataFrame | None
    replaced: DataFrame | None

    @property
    def ids(self) -> DataFrame:
        """The ids whose previous failures this batch supersedes."""
        return (self.checked if self.replaced is None else self.replaced).select("id")

    @property
    def outcomes(self) -> DataFrame:
        return self.checked.select(
            F.lit(self.entity.name).alias("entity"), "id", "outcome", "errors"
        )


def union_per_entity(
    spark: SparkSession,
    build_df: Callable[[Entity], DataFrame],
    entities: Sequence[Entity] = CATALOGUE_ENTITIES,
) -> DataFrame:
    """Call ``build_df`` concurrently for all entities, and union the results with a leading ``entity`` column."""
    results = run_concurrently(
        spark, [partial(build_df, entity) for entity in entities]
    )
    return union_all(
        df.selectExpr(f"'{entity.name}' AS entity", "*")
        for entity, df in zip(entities, results)
    )


def open_document_table(
    spark: SparkSession, target: str, entity: Entity
) -> StoredTable:
    """Return the table of the entity's loaded documents under a sync's target folder."""
    return StoredTable(
        spark, f"{target}/{entity.name}", entity.schema, ["id"], keep_removals=True
    )


class Sync:
    """Maintains one document table per entity under ``target``, and the sync state under ``state``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        state: str,
        entities: Sequence[Entity] = CATALOGUE_ENTITIES,
    ):
        self.spark = spark
        self.target = target
        self.state = state
        self.entities = list(entities)
        self.marks = StoredTable(spark, f"{state}/marks", WATERMARKS_SCHEMA)
        self.ledger = StoredTable(spark, f"{state}/ledger", LEDGER_SCHEMA)
        self.run_log = StoredTable(
            spark, f"{state}/run_log", RUN_LOG_SCHEMA, ["cycle", "entity"]
        )

    def documents(self, entity: Entity) -> StoredTable:
        """Return the table of the entity's loaded documents."""
        return open_document_table(self.spark, self.target, entity)

    def quarantine(self, entity: Entity) -> StoredTable:
        """Return the table of documents whose latest version was rejected or refused, as JSON with the reasons."""
        schema = f"id string, outcome string, errors {ERRORS_TYPE}, undeclared array<string>, document string"
        return StoredTable(
            self.spark, f"{self.state}/quarantine/{entity.name}", schema, ["id"]
        )

    def faults(self, entity: Entity) -> StoredTable:
        """Return the quarantine's violations table, keyed on all columns, for an entity that reports violations."""
        schema = StructType.fromDDL(VIOLATIONS_SCHEMA)
        return StoredTable(
            self.spark,
            f"{self.state}/quarantine/{entity.name}_faults",
            schema,
            schema.names,
        )

    def run_cycle(self, tables: Tables, look_back: timedelta = timedelta(0)) -> int:
        """Load all changes since the stored watermarks and return the cycle number.

        The new watermarks are captured before extraction, so a row that changes during the cycle is read by
        the next one. ``look_back`` extends the read window before the watermarks to catch late commits. An
        entity with no new changes only incurs the cost of the watermark check.
        """
        start_time = time.monotonic()
        stored_rows = (
            self.marks.read().collect() if self.marks.ensure().is_written() else []
        )
        cycle = max((row.cycle for row in stored_rows), default=0) + 1
        old_watermarks = {
            (row.entity, row.source_table): row.mark for row in stored_rows
        }
        totals = defaultdict(
            RunningTotals,
            {row.entity: RunningTotals(*row.totals) for row in stored_rows},
        )
        polled_keys = [
            (entity.name, table)
            for entity in self.entities
            for table in entity.polled_tables
        ]
        lower_bounds = {
            key: old_watermarks.get(key) and old_watermarks[key] - look_back
            for key in polled_keys
        }
        max_modified = _get_next_watermarks(tables, lower_bounds)
        # A watermark never moves backwards.
        new_watermarks = old_watermarks | {
            key: max(
                filter(None, [old_watermarks.get(key), max_modified.get(key)]),
                default=None,
            )
            for key in polled_keys
        }
        changed_entities = {name for name, _ in max_modified}

        def extract_changes(entity: Entity) -> Tables | None:
            watermarks = {
                table: bound
                for (name, table), bound in lower_bounds.items()
                if name == entity.name and bound
            }
            return (
                entity.changed(tables, watermarks, shared_changes)
                if entity.name in changed_entities
                else None
            )

        with scratch_scope(self.spark):
            shared_changes = _materialize_shared_changes(
                tables,
                [entity for entity in self.entities if entity.name in changed_entities],
                lower_bounds,
            )
            counts_by_entity = defaultdict(
                Counter,
                {
                    batch.entity.name: batch.counts
                    for batch in self._load(extract_changes, {})
                },
            )
        log_rows = []
        for entity, total in zip(self.entities, self._totals(totals)):
            totals[entity.name], counts = total, counts_by_entity[entity.name]
            metrics = (
                counts.total(),
                counts["rejected"],
                counts["refused"],
                counts["loaded"],
            )
            log_rows.append(
                (
                    cycle,
                    entity.name,
                    *metrics,
                    total.stored,
                    total.validated_ever,
                    new_watermarks[entity.name, entity.root],
                )
            )
        self.run_log.upsert(
            create_small_dataframe(self.spark, log_rows, self.run_log.schema)
        )
        watermark_rows = [
            (name, table, watermark, cycle, totals[name])
            for (name, table), watermark in new_watermarks.items()
        ]
        self.marks.replace(
            create_small_dataframe(self.spark, watermark_rows, self.marks.schema)
        )
        logger.info("Cycle %d finished in %.2f s", cycle, time.monotonic() - start_time)
        return cycle

    def load(
        self,
        get_tables: Callable[[Entity], Tables],
        replaces: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Build and load all documents from ``get_tables(entity)``; return ``entity, id, outcome, errors``.

        By default, a stored document is kept when its new version fails validation. The ids in ``replaces``
        (keyed by entity name) are instead either reloaded or deleted. If ``get_tables`` has already read the stored
        violations for these ids, it can return them as the ``old_faults`` table to avoid a second read.
        """
        return union_all(
            batch.outcomes for batch in self._load(get_tables, replaces or {})
        )

    def record(self, entries: DataFrame, entity_names: Sequence[str] = ()) -> None:
        """Merge deduplicated entries into the stored ledgers. Pass ``entity_names`` to skip reading other entities."""
        if self.ledger.is_written():
            existing = self.ledger.read()
            entries = find_new_entries(
                (
                    existing.filter(existing.entity.isin(entity_names))
                    if entity_names
                    else existing
                ),
                entries,
            )
        self.ledger.append(entries)

    def adopt_ledgers(self, entries: DataFrame) -> None:
        """Deduplicate and import ledger entries that earlier syncs wrote elsewhere."""
        self.record(deduplicate_entries(entries))

    def retry_rejected(self, tables: Tables) -> DataFrame:
        """Rebuild only the documents in the reject ledger and load those now valid. Watermarks are unchanged."""
        rejects = self.ledger.read().filter("ledger = 'reject'")
        return self.load(
            lambda entity: entity.only(
                tables, rejects.filter(rejects.entity == entity.name).select("id")
            )
        )

    def outcomes(self) -> DataFrame:
        """Return ``entity, id, outcome`` with the latest outcome of every document processed so far."""

        def get_latest_outcomes(entity: Entity) -> DataFrame:
            failed = self.quarantine(entity).read().select("id", "outcome")
            loaded = (
                self.documents(entity).read().selectExpr("id", "'loaded' AS outcome")
            )
            return sparse_join(loaded, failed, "id", "left_anti").unionByName(failed)

        return union_per_entity(self.spark, get_latest_outcomes, self.entities)

    def _load(
        self,
        get_tables: Callable[[Entity], Tables | None],
        replaces: Mapping[str, DataFrame],
    ) -> list[_ValidatedBatch]:
        def build_batch(entity: Entity) -> _ValidatedBatch | None:
            start_time = time.monotonic()
            self.documents(entity).ensure()
            if (tables := get_tables(entity)) is None:
                return None
            tables = entity.with_faults(tables)
            validated = materialize(entity.build(tables))
            counts = Counter(dict(validated.groupBy("outcome").count().collect()))
            logger.info(
                "%s: built and checked %s in %.2f s",
                entity.name,
                dict(counts),
                time.monotonic() - start_time,
            )
            violations = tables.get("faults")
            old_violations = tables.get("old_faults")
            return _ValidatedBatch(
                entity,
                validated,
                counts,
                violations,
                old_violations,
                replaces.get(entity.name),
            )

        batches = [
            *filter(
                None,
                run_concurrently(
                    self.spark,
                    [partial(build_batch, entity) for entity in self.entities],
                ),
            )
        ]
        writers = (self._write_documents, self._write_quarantine, self._write_faults)
        write_tasks = [
            partial(writer, batch) for batch in batches for writer in writers
        ]
        if outcomes := {
            batch.entity.name: batch.outcomes for batch in batches if batch.counts
        }:
            write_tasks.append(partial(self._write_ledgers, outcomes))
        run_concurrently(self.spark, write_tasks)
        return batches

    def _write_documents(self, batch: _ValidatedBatch) -> None:
        if batch.counts["loaded"] or batch.replaced is not None:
            start_time = time.monotonic()
            upserts = batch.entity.loadable(batch.checked)
            deletes = (
                None
                if batch.replaced is None
                else batch.replaced.join(upserts, "id", "left_anti")
            )
            self.documents(batch.entity).upsert(upserts, remove=deletes)
            elapsed = time.monotonic() - start_time
            logger.info(
                "%s: stored %d documents in %.2f s",
                batch.entity.name,
                batch.counts["loaded"],
                elapsed,
            )

    def _write_quarantine(self, batch: _ValidatedBatch) -> None:
        table = self.quarantine(batch.entity)
        document_json = F.to_json(
            F.struct(*batch.entity.schema.names), {"ignoreNullFields": "false"}
        )
        failed = batch.checked.filter("outcome != 'loaded'").withColumn(
            "document", document_json
        )
        resolved = (
            table.read(keys=batch.ids).join(failed, "id", "left_anti")
            if table.is_written()
            else None
        )
        if batch.counts.keys() - {"loaded"} or (
            resolved is not None and not resolved.isEmpty()
        ):
            table.upsert(failed, remove=resolved)

    def _write_faults(self, batch: _ValidatedBatch) -> None:
        """Insert new violations and delete resolved ones, without rewriting a document's unchanged violations."""
        if batch.faults is None:
            return
        table = self.faults(batch.entity)
        changes = batch.faults.withColumn("step", F.lit(1))
        if table.is_written():
            old_violations = (
                table.read(keys=batch.ids)
                if batch.old_faults is None
                else batch.old_faults
            )
            combined = union_all(
                [changes, old_violations.withColumn("step", F.lit(-1))]
            )
            changes = materialize(
                combined.groupBy(*table.key)
                .agg(F.expr("sum(step) AS step"))
                .filter("step != 0")
            )
        if not changes.isEmpty():
            table.upsert(changes.filter("step > 0"), remove=changes.filter("step < 0"))

    def _write_ledgers(self, outcomes: Mapping[str, DataFrame]) -> None:
        entries = build_ledger_entries(union_all(outcomes.values()))
        # Materialize the entries to avoid a separate join against the stored entries for each entity and ledger.
        self.record(
            materialize(entries) if self.ledger.is_written() else entries,
            list(outcomes),
        )

    def _totals(
        self, previous_totals: Mapping[str, RunningTotals]
    ) -> list[RunningTotals]:
        """Return each entity's totals, updated with all writes since ``previous_totals``, even from failed runs."""

        def get_document_total(entity: Entity) -> tuple[int, int]:
            table = self.documents(entity)
            previous = previous_totals[entity.name]
            return (
                table.count(previous.documents_version, previous.stored),
                table.folder.version(),
            )

        def count_validated_since(version: int) -> dict[str, int]:
            if version == ledger_version:
                return {}
            new_entries = self.ledger.changes_since(version).filter(
                "ledger = 'success'"
            )
            return dict(new_entries.groupBy("entity").count().collect())

        def get_validated_total(entity: Entity) -> tuple[int, int]:
            previous = previous_totals[entity.name]
            return (
                previous.validated_ever
                + counts_since_version[previous.ledger_version].get(entity.name, 0),
                ledger_version,
            )

        ledger_version = self.ledger.folder.version()
        versions = {
            previous_totals[entity.name].ledger_version for entity in self.entities
        }
        counts_since_version = {
            version: count_validated_since(version) for version in versions
        }
        document_totals = run_concurrently(
            self.spark,
            [partial(get_document_total, entity) for entity in self.entities],
        )
        return [
            RunningTotals(*total, *get_validated_total(entity))
            for entity, total in zip(self.entities, document_totals)
        ]


def _get_min_watermarks(watermarks: EntityWatermarks) -> dict[str, datetime | None]:
    """Return each table's earliest watermark across entities, treating ``None`` as the earliest."""
    min_watermarks: dict[str, datetime | None] = {}
    for (_, table), watermark in sorted(
        watermarks.items(), key=lambda item: item[1] or datetime.min
    ):
        min_watermarks.setdefault(table, watermark)
    return min_watermarks


def _materialize_shared_changes(
    tables: Tables, entities: Sequence[Entity], watermarks: EntityWatermarks
) -> ChangeSet | None:
    """Materialize the changed rows for the entities' incremental loads, plus the links needed by more than one.

    Initial loads and entities without links do not use them, and a JDBC source filters each load in the database.
    """
    watermarked_names = {
        name for (name, _), watermark in watermarks.items() if watermark
    }
    eligible_entities = [
        entity
        for entity in entities
        if entity.links and entity.name in watermarked_names
    ]
    if not eligible_entities or isinstance(tables, JdbcSource):
        return None
    eligible_watermarks = {
        (entity.name, table): watermarks[entity.name, table]
        for entity in eligible_entities
        for table in entity.polled_tables
    }
    endpoint_counts = Counter(
        endpoint for entity in eligible_entities for endpoint in entity.polled_ends
    )
    return materialize_changes(
        tables,
        _get_min_watermarks(eligible_watermarks),
        [endpoint for endpoint, count in endpoint_counts.items() if count > 1],
    )


def _get_next_watermarks(
    tables: Tables, watermarks: EntityWatermarks
) -> EntityWatermarks:
    """Return the max ``modified`` after each watermark, if any. Tables are only read from their earliest watermark."""
    min_watermarks = _get_min_watermarks(watermarks)
    max_modified = get_max_modified(
        {
            table: filter_changed_since(tables[table], watermark)
            for table, watermark in min_watermarks.items()
        },
        min_watermarks,
    )
    candidates = {
        key: max_modified[key[1]] for key in watermarks if key[1] in max_modified
    }
    return {
        key: modified
        for key, modified in candidates.items()
        if watermarks[key] is None or modified > watermarks[key]
    }
