"""Streaming jobs. Each replays its full recorded feed in several micro-batches, with restarts between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfold.jobs.common import build_analyzer, create_sync
from reelfold.plans.entity import Entity
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS, flatten_films_map
from reelfold.sources.tables import open_source
from reelfold.streaming.documents import (
    CastListStream,
    DocumentStream,
    RawDocumentStream,
)
from reelfold.streaming.monitors import EditBurstStream, EditWindowStream
from reelfold.streaming.runner import replay
from reelfold.streaming.searches import SavedSearchStream, TrendingSearchStream
from reelfold.workspace import create_scratch_folder


def movies_sync_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an initial movie load, then apply the stream of edits to films, people and genres."""
    return _run_streaming_sync(spark, data_dir, output, MOVIES)


def persons_sync_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an initial person load, then apply the stream of edits to people and their films."""
    return flatten_films_map(_run_streaming_sync(spark, data_dir, output, PERSONS))


def credit_edits_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each film's cast lists from the stream of added and removed credits."""
    tables = open_source(spark, data_dir)
    stream = CastListStream(spark, output or create_scratch_folder(spark))
    stream.seed(tables["person_film_work"])
    replay(stream, tables, "credit_edits")
    return stream.lists.read()


def raw_documents_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route a stream of raw JSON lines to their tables or to quarantine, and return each line's outcome."""
    stream = RawDocumentStream(spark, output or create_scratch_folder(spark))
    replay(stream, open_source(spark, data_dir), "raw_documents")
    return stream.loader.outcomes.read()


def edit_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor edit volume per source table and polling interval."""
    stream = EditWindowStream(
        spark, output or create_scratch_folder(spark), state_partitions=state_partitions
    )
    replay(stream, open_source(spark, data_dir), "catalog_edits")
    return stream.windows.read()


def edit_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Debounce edits to the same row, emitting one rebuild request per burst."""
    stream = EditBurstStream(
        spark, output or create_scratch_folder(spark), state_partitions=state_partitions
    )
    replay(stream, open_source(spark, data_dir), "catalog_edits")
    return stream.bursts.read()


def saved_search_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each new or edited film against all saved searches, keeping one alert per search and film."""
    tables = open_source(spark, data_dir)
    stream = SavedSearchStream(
        spark,
        output or create_scratch_folder(spark),
        tables["search_queries"],
        build_analyzer(tables),
    )
    replay(stream, tables, "catalog_edits")
    return stream.alerts.read()


def trending_searches_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the most frequent searches over a one-day sliding window."""
    stream = TrendingSearchStream(
        spark, output or create_scratch_folder(spark), state_partitions=state_partitions
    )
    replay(stream, open_source(spark, data_dir), "search_log")
    return stream.leaders()


def _run_streaming_sync(
    spark: SparkSession, data_dir: str, output: str | None, entity: Entity
) -> DataFrame:
    tables = open_source(spark, data_dir)
    sync = create_sync(spark, output, [entity])
    stream = DocumentStream(sync, tables)
    stream.seed()
    replay(stream, tables, "catalog_edits")
    return sync.documents(entity).read()
