"""Change detection and incremental syncs.

These syncs load the exported catalogue snapshot, merge the recorded edit feed into it, and then resume
from their stored state, as the service does between polls.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.functions.values import timestamp_ntz_literal
from reelfold.jobs.common import IncrementalSyncScenario, create_sync
from reelfold.operators.changes import get_change_reasons, filter_changed_since
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import number_rows
from reelfold.operators.sieve import sparse_join
from reelfold.plans import audits
from reelfold.plans.edits import (
    apply_credit_edits,
    build_film_history,
    write_edited_tables,
)
from reelfold.plans.genres import GENRES
from reelfold.plans.movies import MOVIES, build_row_filtered_movies
from reelfold.plans.persons import PERSONS, flatten_films_map
from reelfold.plans.sync import CATALOGUE_ENTITIES, Sync
from reelfold.sources.store import store
from reelfold.sources.tables import NAME_COLUMNS, open_source
from reelfold.workspace import run_concurrently, materialize, create_scratch_folder

DEFAULT_WATERMARK = datetime(2024, 2, 1)
DEFAULT_POLL_TIMES = (datetime(2024, 3, 3), datetime(2024, 3, 6))


class _CrashingSync(Sync):
    """A sync that simulates a crash after writing documents but before writing ledgers or watermarks."""

    def record(self, entries: DataFrame, entities: Sequence[str] = ()) -> None:
        raise InterruptedError("Stopped for a recovery drill")


def movies_incremental_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild only the movies whose source row, people or genres changed since the stored watermarks."""
    return (
        IncrementalSyncScenario(spark, data_dir, output, [MOVIES])
        .poll()
        .documents(MOVIES)
    )


def persons_incremental_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the full filmography of each person changed since the stored watermark."""
    return flatten_films_map(
        IncrementalSyncScenario(spark, data_dir, output, [PERSONS])
        .poll()
        .documents(PERSONS)
    )


def genres_incremental_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the genres that changed since the stored watermark."""
    return (
        IncrementalSyncScenario(spark, data_dir, output, [GENRES])
        .poll()
        .documents(GENRES)
    )


def catalog_sync_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a mid-cycle crash, restart from stored state, and list the documents stored after recovery."""
    scenario = IncrementalSyncScenario(spark, data_dir, output, CATALOGUE_ENTITIES)
    with suppress(InterruptedError):
        _CrashingSync(
            spark, scenario.sync.target, scenario.sync.state, [PERSONS, GENRES]
        ).run_cycle(scenario.edited)
    scenario.poll()

    documents = union_all(
        scenario.documents(entity).selectExpr(
            f"'{entity.name}' AS entity",
            "id",
            f"{NAME_COLUMNS[entity.root]} AS label",
            "rewritten",
        )
        for entity in CATALOGUE_ENTITIES
    )
    rejects = (
        scenario.sync.ledger.read()
        .filter("ledger = 'reject'")
        .selectExpr("entity", "id", "true AS ever_rejected")
    )
    return sparse_join(documents, rejects, ["entity", "id"], "left").fillna(
        {"ever_rejected": False}
    )


def catalog_poll_cycles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    polls: Sequence[datetime] = DEFAULT_POLL_TIMES,
) -> DataFrame:
    """Poll before any edit, at each of ``polls`` and after all edits; return each cycle's counts and watermarks."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    sync = create_sync(spark, output_dir)
    edits = tables["catalog_edits"]
    visible_edits = [
        *(
            edits.filter(F.col("committed_at") < timestamp_ntz_literal(poll_time))
            for poll_time in polls
        ),
        edits,
    ]
    merge_tasks = [
        partial(write_edited_tables, tables, feed, f"{output_dir}/edited/{poll_index}")
        for poll_index, feed in enumerate(visible_edits)
    ]
    _, *snapshots = run_concurrently(
        spark, [partial(sync.run_cycle, tables), *merge_tasks]
    )
    for snapshot in snapshots:
        sync.run_cycle(snapshot)
    return sync.run_log.read()


def movies_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the incrementally synced movies with a full rebuild, repair them, and return the discrepancies."""
    scenario = IncrementalSyncScenario(spark, data_dir, output, [MOVIES])
    credits = apply_credit_edits(
        scenario.edited["person_film_work"], scenario.edited["credit_edits"]
    )
    current_tables = ChainMap({"person_film_work": credits}, scenario.edited)
    _, rebuilt_movies = run_concurrently(
        spark, [scenario.poll, lambda: materialize(MOVIES.documents(current_tables))]
    )
    return audits.reconcile(scenario.sync.documents(MOVIES), rebuilt_movies)


def stale_person_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find film titles and ratings embedded in person documents that are stale after an incremental sync."""
    scenario = IncrementalSyncScenario(spark, data_dir, output, [PERSONS]).poll()
    return audits.find_stale_embedded_films(
        scenario.documents(PERSONS), scenario.edited["film_work"]
    )


def missed_edits_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edits missed by polling on modified time, and how far each lags behind the watermark."""
    tables = open_source(spark, data_dir)
    return audits.find_missed_edits(tables, tables["catalog_edits"])


def apply_catalog_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into films, people and genres, using each row's latest edit."""
    tables = open_source(spark, data_dir)
    edited_tables = write_edited_tables(
        tables, tables["catalog_edits"], output or create_scratch_folder(spark)
    )
    return _union_source_tables(edited_tables).select(
        "source_table", "id", "name", "description", "rating", "modified", "edit_id"
    )


def film_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each film's title and rating to support point-in-time queries."""
    tables = open_source(spark, data_dir)
    return store(
        build_film_history(tables["film_work"], tables["catalog_edits"]),
        output or create_scratch_folder(spark),
    )


def extract_changed_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mark: datetime | None = DEFAULT_WATERMARK,
) -> DataFrame:
    """Export each table's rows changed since the watermark, oldest first, or all timestamped rows if it is None."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)

    def export_table(name: str) -> DataFrame:
        changed_rows = filter_changed_since(tables[name], mark).withColumn(
            "source_table", F.lit(name)
        )
        return store(
            number_rows(changed_rows, ["source_table"], ["modified", "id"]).orderBy(
                "position"
            ),
            f"{output_dir}/{name}",
        )

    exports = dict(
        zip(
            NAME_COLUMNS,
            run_concurrently(
                spark, [partial(export_table, name) for name in NAME_COLUMNS]
            ),
        )
    )
    return _union_source_tables(exports).select(
        "source_table", "id", "name", "modified", "position"
    )


def affected_films(
    spark: SparkSession, data_dir: str, mark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the films that need a rebuild, showing whether the film, its people or its genres changed."""
    reasons = get_change_reasons(
        open_source(spark, data_dir),
        MOVIES.root,
        MOVIES.links,
        dict.fromkeys(NAME_COLUMNS, mark),
    )
    return reasons.withColumnsRenamed(
        {"changed_person": "changed_people", "changed_genre": "changed_genres"}
    )


def movies_row_filter(
    spark: SparkSession, data_dir: str, mark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Build movies by filtering joined rows before grouping, and flag the documents this truncates."""
    return build_row_filtered_movies(
        open_source(spark, data_dir), dict.fromkeys(NAME_COLUMNS, mark)
    )


def _union_source_tables(tables: Tables) -> DataFrame:
    """Union films, people and genres, with ``source_table`` and a common ``name`` column."""
    return union_all(
        tables[table]
        .withColumnRenamed(column, "name")
        .withColumn("source_table", F.lit(table))
        for table, column in NAME_COLUMNS.items()
    )
