"""Tests for the polling sync: watermarks, ledgers and failure recovery."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from reelfold.jobs.common import create_sync
from reelfold.plans.genres import GENRE_PROFILES, GENRES
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS
from reelfold.plans.sync import CATALOGUE_ENTITIES, Sync
from reelfold.sources.store import StoredTable, create_small_dataframe
from reelfold.sources.tables import NAME_COLUMNS, open_source
from tests.catalogues import NEW, OLD, TINY_CATALOGUE, film, genre, person
from tests.support import collect_by_key, collect_sorted_tuples, write_tables

LATER = NEW + timedelta(days=1)
INITIAL_GENRES = [
    (genre(1), "Drama", "Kept", NEW),
    (genre(2), None, None, OLD),
    (genre(3), "Noir", "Old", OLD),
]
UPDATED_GENRES = [
    (genre(1), None, None, LATER),
    (genre(2), "Repaired", None, LATER),
    (genre(3), "Noir", None, LATER),
]


@pytest.fixture
def genres_source(spark, tmp_path_factory):
    return lambda rows: open_source(
        spark, write_tables(tmp_path_factory.mktemp("source"), {"genre": rows})
    )


def get_sync_state(sync: Sync) -> list[list[tuple]]:
    """Return the sync's persisted state, excluding write version numbers."""
    tables = [
        sync.documents(GENRES),
        sync.quarantine(GENRES),
        sync.ledger,
        sync.run_log,
    ]
    watermarks_df = (
        sync.marks.read()
        .select("*", "totals.stored", "totals.validated_ever")
        .drop("totals")
    )
    return [
        collect_sorted_tuples(watermarks_df),
        *(collect_sorted_tuples(table.read()) for table in tables),
    ]


def test_first_cycle_populates_tables_ledgers_and_watermarks_and_rerun_is_idempotent(
    spark, tiny_dir, tmp_path
):
    sync = create_sync(spark, str(tmp_path))
    expected_ids = (
        {film(n) for n in (1, 2, 3, 5)}
        | {person(n) for n in (1, 2, 3, 5)}
        | {genre(n) for n in (1, 2, 3)}
    )
    expected_ledger = {("success", key, None) for key in expected_ids | {person(6)}}
    expected_ledger |= {
        ("reject", film(4), "imdb_rating"),
        ("reject", person(4), "films"),
        ("load_error", person(6), "strict_mapping"),
    }
    for cycle in (1, 2):
        assert sync.run_cycle(open_source(spark, tiny_dir)) == cycle
        assert {
            key
            for entity in CATALOGUE_ENTITIES
            for key in collect_by_key(sync.documents(entity).read())
        } == expected_ids
        assert collect_sorted_tuples(sync.ledger.read().drop("entity")) == sorted(
            expected_ledger, key=repr
        )
        assert {row.mark for row in sync.marks.read().collect()} == {NEW}
    assert collect_sorted_tuples(
        sync.run_log.read().groupBy("cycle").sum("extracted")
    ) == [(1, 14), (2, 0)]
    assert (
        '"imdb_rating":null'
        in collect_by_key(sync.quarantine(MOVIES).read())[film(4)]["document"]
    )


def test_invalid_row_keeps_existing_document_and_fixed_row_leaves_quarantine(
    spark, genres_source, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [GENRES])
    sync.run_cycle(genres_source(INITIAL_GENRES))
    sync.run_cycle(genres_source(UPDATED_GENRES))
    assert collect_sorted_tuples(sync.documents(GENRES).read()) == [
        INITIAL_GENRES[0][:3],
        UPDATED_GENRES[1][:3],
        UPDATED_GENRES[2][:3],
    ]
    assert collect_by_key(sync.quarantine(GENRES).read()).keys() == {genre(1)}
    assert collect_by_key(sync.ledger.read().filter("ledger = 'reject'")).keys() == {
        genre(1),
        genre(2),
    }


def test_cycle_retried_after_each_write_failure_matches_clean_run(
    spark, genres_source, tmp_path, monkeypatch
):
    baseline_sync, flaky_sync = (
        create_sync(spark, f"{tmp_path}/{name}", [GENRES])
        for name in ("steady", "shaky")
    )
    for sync in (baseline_sync, flaky_sync):
        sync.run_cycle(genres_source(INITIAL_GENRES))
    initial_watermarks = collect_sorted_tuples(flaky_sync.marks.read())
    original_write = StoredTable._write

    for failing_path in (
        "documents/genres",
        "quarantine/genres",
        "ledger",
        "run_log",
        "marks",
    ):

        def write_or_fail(table, *args, failing_path=failing_path):
            if table.folder.path.endswith(failing_path):
                raise OSError("made-up outage")
            original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
            patch.setattr(StoredTable, "_write", write_or_fail)
            flaky_sync.run_cycle(genres_source(UPDATED_GENRES))
        assert collect_sorted_tuples(flaky_sync.marks.read()) == initial_watermarks

    for sync in (baseline_sync, flaky_sync):
        sync.run_cycle(genres_source(UPDATED_GENRES))
    assert get_sync_state(flaky_sync) == get_sync_state(baseline_sync)


def test_watermarks_are_monotonic_and_lookback_loads_late_rows(
    spark, genres_source, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [GENRES])
    sync.run_cycle(genres_source(INITIAL_GENRES[:1]))
    late_source = genres_source([(genre(9), "Late", None, NEW - timedelta(seconds=30))])
    sync.run_cycle(late_source)
    assert (
        collect_by_key(sync.documents(GENRES).read()).keys(),
        sync.marks.read().first().mark,
    ) == ({genre(1)}, NEW)
    sync.run_cycle(late_source, look_back=timedelta(minutes=1))
    assert collect_by_key(sync.documents(GENRES).read()).keys() == {genre(1), genre(9)}


def test_new_document_type_starts_with_full_load(spark, tiny_dir, tmp_path):
    create_sync(spark, str(tmp_path), [GENRES]).run_cycle(open_source(spark, tiny_dir))
    sync = create_sync(spark, str(tmp_path), [GENRES, GENRE_PROFILES])
    sync.run_cycle(open_source(spark, tiny_dir))
    loaded_counts = collect_sorted_tuples(
        sync.run_log.read().filter("cycle = 2").select("entity", "loaded")
    )
    assert loaded_counts == [
        ("genre_profiles", len(TINY_CATALOGUE["genre"])),
        ("genres", 0),
    ]


def test_retry_rejected_loads_fixes_missed_by_polling(spark, genres_source, tmp_path):
    sync = create_sync(spark, str(tmp_path), [GENRES])
    sync.run_cycle(genres_source(INITIAL_GENRES))
    state_before = collect_sorted_tuples(sync.marks.read()), collect_sorted_tuples(
        sync.ledger.read().filter("ledger = 'reject'")
    )
    sync.retry_rejected(
        genres_source(
            [(genre(1), "Not retried", None, LATER), (genre(2), "Repaired", None, None)]
        )
    )
    assert [row[1] for row in collect_sorted_tuples(sync.documents(GENRES).read())] == [
        "Drama",
        "Repaired",
        "Noir",
    ]
    assert (
        collect_sorted_tuples(sync.marks.read()),
        collect_sorted_tuples(sync.ledger.read().filter("ledger = 'reject'")),
    ) == state_before


def test_idle_cycle_accesses_only_watermarks_and_run_log(
    spark, tiny_dir, tmp_path, monkeypatch, caplog
):
    sync = create_sync(spark, str(tmp_path))
    tables = open_source(spark, tiny_dir)
    with caplog.at_level("INFO", "reelfold"):
        sync.run_cycle(tables)
    assert all(
        re.search(rf"{entity.name}: stored \d+ documents in [\d.]+ s", caplog.text)
        for entity in CATALOGUE_ENTITIES
    )

    existing_markers = set(tmp_path.rglob("_SUCCESS"))
    scanned_paths = set()
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, *args: scanned_paths.add(table.folder.path)
        or original_scan(table, *args),
    )
    sync.run_cycle({name: tables[name] for name in NAME_COLUMNS})
    assert scanned_paths == {sync.marks.folder.path}
    assert sorted(
        path.parts[-3] for path in set(tmp_path.rglob("_SUCCESS")) - existing_markers
    ) == ["marks", "run_log"]
    totals_df = (
        sync.run_log.read()
        .filter("cycle = 2")
        .select("entity", "stored", "validated_ever")
    )
    assert collect_sorted_tuples(totals_df) == [
        ("genres", 3, 3),
        ("movies", 4, 4),
        ("persons", 4, 5),
    ]


def test_quarantined_person_faults_reference_invalid_film_until_fixed(
    spark, tiny_dir, tmp_path
):
    sync = create_sync(spark, f"{tmp_path}/sync", [PERSONS])
    sync.run_cycle(open_source(spark, tiny_dir))
    producer_fault = (person(6), film(5), "producer", "role", "undeclared")
    assert collect_sorted_tuples(sync.faults(PERSONS).read()) == [
        (person(4), film(4), "actor", "imdb_rating", "missing"),
        producer_fault,
    ]
    assert all(
        '"films":null' in row.document
        for row in sync.quarantine(PERSONS).read().collect()
    )

    fixed_tables = {
        "film_work": [(film(4), "Rated", None, 1.0, OLD)],
        "person": [(person(4), "Touched", LATER)],
    }
    sync.run_cycle(
        open_source(
            spark, write_tables(tmp_path / "repaired", TINY_CATALOGUE | fixed_tables)
        )
    )
    assert collect_sorted_tuples(sync.faults(PERSONS).read()) == [producer_fault]


def test_polling_handles_per_entity_watermarks_with_null_keys_and_duplicate_ids(
    spark, tmp_path
):
    dirty_tables = {
        "film_work": [
            (film(1), "One", None, 1.0, OLD),
            (film(2), "Two", None, 2.0, OLD),
        ],
        "person": [
            (person(1), "Ann", OLD),
            (person(1), "Ann", LATER),
            (person(2), "Bo", NEW),
            (None, "No id", LATER),
        ],
        "person_film_work": [
            *[(film(1), person(1), "actor")] * 2,
            (film(2), person(2), "actor"),
            (None, person(2), "writer"),
            (film(2), None, None),
        ],
    }
    sync = create_sync(spark, str(tmp_path), [MOVIES, PERSONS])
    watermarks = {MOVIES: NEW, PERSONS: OLD}
    watermark_rows = [
        (entity.name, name, watermarks[entity], 1, (0, 0, 0, 0))
        for entity in watermarks
        for name in entity.polled_tables
    ]
    sync.marks.replace(create_small_dataframe(spark, watermark_rows, sync.marks.schema))
    sync.run_cycle(open_source(spark, write_tables(tmp_path / "source", dirty_tables)))
    assert collect_sorted_tuples(
        sync.documents(MOVIES).read().select("title", "actors_names")
    ) == [("One", ["Ann"])]
    persons_df = (
        sync.documents(PERSONS)
        .read()
        .selectExpr("full_name", "map_keys(films)", "films.actor.title")
    )
    assert collect_sorted_tuples(persons_df) == [("Ann", ["actor"], ["One"])] * 2 + [
        ("Bo", ["actor"], ["Two"])
    ]


def test_unwritable_state_directory_raises_before_loading(spark, tiny_dir, tmp_path):
    (tmp_path / "state").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        create_sync(spark, str(tmp_path)).run_cycle(open_source(spark, tiny_dir))
    assert not (tmp_path / "documents").exists()
