"""Tests for stored tables and scratch storage."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelfold.sources.store import StoredTable, create_small_dataframe, load, store
from reelfold.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        str(tmp_path),
        "id string, value int",
        ["id"],
        compact_after=4,
        keep_removals=True,
    )


def rows(table: StoredTable, *values: tuple):
    return create_small_dataframe(table.spark, values, table.schema)


def test_ensure_creates_empty_table_and_preserves_existing_data(table):
    assert (table.ensure().read().dtypes, collect_sorted_tuples(table.read())) == (
        [("id", "string"), ("value", "int")],
        [],
    )
    table.upsert(rows(table, ("a", 1)))
    assert collect_sorted_tuples(table.ensure().read()) == [("a", 1)]
    with pytest.raises(ValueError, match="another schema"):
        StoredTable(table.spark, table.folder.path, "id string, value double").ensure()


@pytest.mark.parametrize("keep_removals", [False, True])
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    table, keep_removals
):
    table.keep_removals = keep_removals
    rng, expected, version_counts = random.Random(0), {}, [(0, 0)]
    for step in range(10):
        upserted_key, null_value_key, deleted_key = rng.sample(
            ["a", "b", "c", "d", None], 3
        )
        changes = {upserted_key: step, null_value_key: None}
        table.upsert(
            rows(table, *changes.items()), remove=rows(table, (deleted_key, 0))
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if key != deleted_key
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items(), key=repr)
        assert len(table.folder.current()) <= 4
        assert {table.count(*baseline) for baseline in version_counts[-2:]} == {
            len(expected)
        }
        version_counts.append((table.folder.version(), len(expected)))


def test_upsert_writes_only_changed_rows_and_tracks_versions(table):
    table.replace(rows(table, ("a", 1), ("b", 1), ("c", 1)))
    table.upsert(rows(table, ("b", 2)), remove=rows(table, ("c", 0)))
    changes = [("b", 2, False), ("c", None, True)]
    assert (
        collect_sorted_tuples(table.changes_since(1)),
        table.written_whole_since(1),
    ) == (changes, False)
    assert collect_sorted_tuples(table.read(keys=rows(table, ("b", 0), ("c", 0)))) == [
        ("b", 2)
    ]
    table.compact()
    assert collect_sorted_tuples(table.read_versioned()) == [("a", 1, 1), ("b", 2, 2)]
    assert (
        collect_sorted_tuples(table.changes_since(1)),
        table.written_whole_since(1),
    ) == (changes, True)


def test_failed_write_is_not_visible_and_does_not_block_next_write(spark, table):
    table.replace(rows(table, ("a", 1)))
    with pytest.raises((Py4JJavaError, PySparkException), match="disk on fire"):
        table.replace(
            spark.range(4).selectExpr(
                "string(id) AS id",
                "if(id = 3, raise_error('disk on fire'), 0) AS value",
            )
        )
    assert (collect_sorted_tuples(table.read()), table.folder.version()) == (
        [("a", 1)],
        1,
    )
    table.append(rows(table, ("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_write_commits_when_success_markers_are_disabled(spark, table):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table.replace(rows(table, ("a", 1)))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_store_supersedes_previous_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "2024-notes.txt").write_text("not ours")
    first_version_df = store(spark.range(2), str(tmp_path))
    store(spark.range(5, 6), str(tmp_path))
    assert (
        collect_sorted_tuples(load(spark, str(tmp_path))),
        collect_sorted_tuples(first_version_df),
    ) == ([(5,)], [(0,), (1,)])
    assert (tmp_path / "2024-notes.txt").exists()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists(file_uri: str) -> bool:
        return Path(urlparse(file_uri).path).exists()

    unscoped_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        [scoped_file] = run_concurrently(
            spark, [lambda: materialize(spark.range(1)).inputFiles()[0]]
        )
        assert exists(scoped_file)
    assert exists(unscoped_file) and not exists(scoped_file)


def test_cluster_requires_shared_directory_without_local_fallback():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_root(cluster_session) == "hdfs:///shared"
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
