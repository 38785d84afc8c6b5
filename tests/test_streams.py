"""Tests for streaming jobs with late-arriving data, failures and batch replays."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from reelfold.jobs.common import create_sync
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS
from reelfold.search.analysis import Analyzer
from reelfold.session import CLUSTER_SETTINGS
from reelfold.sources.store import create_small_dataframe
from reelfold.sources.tables import SCHEMAS, open_source
from reelfold.streaming.documents import (
    CastListStream,
    DocumentStream,
    RawDocumentStream,
)
from reelfold.streaming.monitors import EditBurstStream, EditWindowStream
from reelfold.streaming.runner import StreamJob, read_feed
from reelfold.streaming.searches import SavedSearchStream, TrendingSearchStream
from tests.catalogues import NEW, OLD, TINY_CATALOGUE, edit, film, person
from tests.support import collect_by_key, collect_sorted_tuples, write_tables


def at(seconds: float):
    return NEW + timedelta(seconds=seconds)


def write_to_inbox(job: StreamJob, feed_name: str, *rows: tuple):
    """Append rows to the job's inbox directory and return a streaming DataFrame that reads it."""
    inbox_path = f"{job.folder}/inbox"
    create_small_dataframe(
        job.spark, rows, StructType.fromDDL(SCHEMAS[feed_name])
    ).write.mode("append").parquet(inbox_path)
    return read_feed(job.spark, feed_name, inbox_path)


def process_batch(job: StreamJob, feed_name: str, *rows: tuple) -> None:
    job.drain(write_to_inbox(job, feed_name, *rows))


def process_batch_with_crash(job: StreamJob, feed_name: str, *rows: tuple) -> None:
    """Crash the stream after the batch is applied but before it is committed, then restart to replay it."""

    def apply_then_fail(batch_df):
        type(job).apply(job, batch_df)
        raise OSError("made-up crash")

    stream_df = write_to_inbox(job, feed_name, *rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "apply", apply_then_fail)
        job.drain(stream_df)
    job.drain(stream_df)


def test_document_stream_applies_fixes_and_deletes_and_ignores_stale_edits(
    spark, tiny_dir, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [MOVIES, PERSONS])
    job = DocumentStream(sync, open_source(spark, tiny_dir))
    job.seed()
    rating_fix = edit(1, "film_work", film(4), "Rated", 4.0, modified=OLD, seconds=50)
    process_batch_with_crash(
        job,
        "catalog_edits",
        rating_fix,
        edit(2, "film_work", film(1), deleted=True, seconds=50),
    )
    job.seed()
    process_batch(
        job,
        "catalog_edits",
        edit(3, "film_work", film(1), "Revived", 1.0),
        edit(4, "film_work", film(4), "Stale"),
    )

    movies = collect_by_key(sync.documents(MOVIES).read_versioned())
    persons = collect_by_key(sync.documents(PERSONS).read())
    assert movies.keys() == {film(n) for n in (2, 3, 4, 5)}
    assert (movies[film(4)]["title"], movies[film(2)]["_version"]) == ("Rated", 1)
    assert person(4) in persons and persons[person(1)]["films"] == []
    assert sync.quarantine(MOVIES).read().isEmpty()


def test_film_edit_updates_quarantined_person_faults_without_reprocessing_other_credits(
    spark, tiny_dir, tmp_path
):
    seen_credits = set()

    def spy_on(transform):
        def wrapper(tables):
            seen_credits.update(
                collect_sorted_tuples(
                    tables["person_film_work"].select("film_work_id", "person_id")
                )
            )
            return transform(tables)

        return wrapper

    persons_entity = replace(
        PERSONS, query=spy_on(PERSONS.query), faults=spy_on(PERSONS.faults)
    )
    sync = create_sync(spark, str(tmp_path), [persons_entity])
    job = DocumentStream(sync, open_source(spark, tiny_dir))
    job.seed()
    seen_credits.clear()
    process_batch_with_crash(
        job, "catalog_edits", edit(1, "film_work", film(2), None, 6.0)
    )
    assert (film(2), person(4)) in seen_credits and (
        film(4),
        person(4),
    ) not in seen_credits
    faults_df = (
        sync.faults(persons_entity)
        .read()
        .filter(f"id = '{person(4)}'")
        .select("child_id", "field")
    )
    assert collect_sorted_tuples(faults_df) == [
        (film(2), "title"),
        (film(4), "imdb_rating"),
    ]


@pytest.fixture
def odd_source(spark, tmp_path):
    """Return source tables in which every credit is duplicated and some have a null film or person ID."""
    credits = [
        *TINY_CATALOGUE["person_film_work"],
        (None, person(2), "actor"),
        (film(2), None, "producer"),
    ] * 2
    return open_source(
        spark,
        write_tables(
            tmp_path / "source", TINY_CATALOGUE | {"person_film_work": credits}
        ),
    )


def test_person_leaves_quarantine_with_all_films_after_last_fault_is_fixed(
    spark, odd_source, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [PERSONS])
    job = DocumentStream(sync, odd_source)
    job.seed()
    process_batch(
        job,
        "catalog_edits",
        edit(1, "film_work", film(2), None, 6.0),
        edit(2, "film_work", film(4), "Rated", 4.0),
    )
    faults_df = (
        sync.faults(PERSONS)
        .read()
        .filter("field != 'role'")
        .select("id", "child_id", "field")
    )
    assert collect_sorted_tuples(faults_df) == [
        (person(2), film(2), "title"),
        (person(4), film(2), "title"),
    ]
    process_batch(
        job,
        "catalog_edits",
        edit(3, "film_work", film(2), "Back", 6.0),
        edit(4, "person", None, None),
    )
    titles_by_person = collect_by_key(
        sync.documents(PERSONS).read().selectExpr("id", "films.actor.title AS titles")
    )
    assert [titles_by_person[person(n)]["titles"] for n in (2, 4)] == [
        ["Summer Camp"],
        ["Back", "Rated"],
    ]
    assert collect_by_key(sync.quarantine(PERSONS).read()).keys() == {person(6), None}


def test_batch_does_not_rewrite_films_edited_in_earlier_batches(
    spark, odd_source, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [MOVIES])
    job = DocumentStream(sync, odd_source)
    process_batch(
        job,
        "catalog_edits",
        edit(1, "film_work", film(2), "First", 1.0),
        edit(2, "film_work", None, "No id", 1.0),
    )
    process_batch(
        job, "catalog_edits", *[edit(3, "film_work", film(3), "Second", 1.0)] * 2
    )
    movies_df = (
        sync.documents(MOVIES)
        .read_versioned()
        .select("title", "directors_names", "_version")
    )
    assert collect_sorted_tuples(movies_df) == [
        ("First", ["Ann Lee"], 1),
        ("Second", [], 2),
    ]
    assert collect_sorted_tuples(
        sync.quarantine(MOVIES).read_versioned().select("id", "_version")
    ) == [(None, 1)]


def test_empty_cast_list_is_deleted_and_not_restored_by_stale_edit(
    spark, tiny_dir, tmp_path
):
    job = CastListStream(spark, str(tmp_path))
    job.seed(open_source(spark, tiny_dir)["person_film_work"])
    writer_credit = (film(1), person(2), "writer")
    actor_credit = (film(1), person(1), "actor")
    process_batch_with_crash(
        job,
        "credit_edits",
        (1, *writer_credit, True, at(9)),
        (2, *actor_credit, True, at(9)),
    )
    process_batch(
        job,
        "credit_edits",
        (3, *writer_credit, False, at(8)),
        (4, *actor_credit, False, at(9)),
    )
    cast_lists_df = job.lists.read().filter(f"film_work_id = '{film(1)}'")
    assert collect_sorted_tuples(cast_lists_df) == [
        (film(1), "actor", [person(1), person(2), person(3)])
    ]


def test_late_edit_merges_two_bursts_with_cluster_state_store(
    spark, configure, tmp_path
):
    configure(CLUSTER_SETTINGS)
    job = EditBurstStream(spark, str(tmp_path))
    first_edit, middle_edit, last_edit = (
        edit(n, "person", person(1), seconds=120 * n, deleted=n == 2) for n in range(3)
    )
    process_batch(
        job,
        "catalog_edits",
        first_edit,
        last_edit,
        edit(9, "person", person(1), seconds=360.000001),
    )
    assert job.bursts.read().count() == 3
    process_batch_with_crash(job, "catalog_edits", middle_edit, first_edit)
    assert set(collect_sorted_tuples(job.bursts.read().drop("source_table", "id"))) == {
        (at(0), at(240), 3, 2, True),
        (at(360.000001), at(360.000001), 1, 9, False),
    }


def test_window_counts_deduplicate_edits_across_batches(spark, tmp_path):
    job = EditWindowStream(spark, str(tmp_path), state_partitions=2)
    original_conf = spark.conf.getAll
    duplicate = edit(1, "person", person(1), modified=OLD, seconds=119.999999)
    process_batch(
        job,
        "catalog_edits",
        duplicate,
        duplicate,
        edit(2, "person", person(1), modified=None, seconds=86_400),
    )
    process_batch_with_crash(
        job,
        "catalog_edits",
        duplicate,
        edit(3, "person", person(1), modified=None, deleted=True),
    )
    assert set(collect_sorted_tuples(job.windows.read().drop("source_table"))) == {
        (at(0), 2, 1, 1, OLD),
        (at(86_400), 1, 0, 1, None),
    }
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == original_conf


def test_alert_requires_all_terms_and_keeps_earliest_edit(spark, tmp_path):
    searches_df = spark.createDataFrame(
        [(7, "camp LAKES"), (8, "...")], "query_id bigint, query_text string"
    )
    job = SavedSearchStream(spark, str(tmp_path), searches_df, Analyzer())
    matching_edit = edit(1, "film_work", film(1), "Lake camping", seconds=60)
    process_batch_with_crash(
        job, "catalog_edits", matching_edit, edit(2, "film_work", film(2), "Camp")
    )
    process_batch(
        job, "catalog_edits", matching_edit, edit(3, "film_work", film(1), "Camp lake")
    )
    assert collect_sorted_tuples(job.alerts.read()) == [(7, film(1), at(0), 2)]


def test_running_stream_counts_request_in_four_sliding_windows_and_ignores_duplicate(
    spark, tmp_path
):
    job = TrendingSearchStream(spark, str(tmp_path))
    duplicate = (1, at(0), "Big  LAKE", None, None)
    process_batch_with_crash(job, "search_log", duplicate)
    query = job.start(
        write_to_inbox(
            job, "search_log", duplicate, (2, at(1), "big lake!", None, None)
        ),
        poll_seconds=1,
    )
    query.processAllAvailable()
    query.stop()
    assert set(collect_sorted_tuples(job.leaders())) == {
        (at(-3600 * hours), 1, "big lake", 2) for hours in (0, 6, 12, 18)
    }


def test_batch_with_only_malformed_records_does_not_stop_stream(spark, tmp_path):
    job = RawDocumentStream(spark, str(tmp_path))
    # Synthetic payload with truncated JSON.
    process_batch_with_crash(job, "raw_documents", (1, "genres", '{"id": "', at(0)))
    process_batch(
        job, "raw_documents", (2, "genres", f'{{"id": "{film(1)}", "name": 5}}', at(0))
    )
    assert collect_sorted_tuples(job.loader.outcomes.read()) == [
        (1, "genres", "unreadable", None),
        (2, "genres", "accepted", film(1)),
    ]
