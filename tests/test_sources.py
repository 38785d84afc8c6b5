"""Tests for JDBC reads, backups, exports and document delivery."""

from __future__ import annotations

import io
import json
import subprocess
import sys
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelfold.jobs import loading
from reelfold.jobs.common import create_sync
from reelfold.jobs.sql import load_shared_statement, load_job_statements
from reelfold.operators.changes import filter_changed_since
from reelfold.plans.delivery import deliver_changes
from reelfold.plans.genres import GENRES
from reelfold.plans.movies import MOVIES, ROLES
from reelfold.plans.persons import PERSONS
from reelfold.sources import receivers
from reelfold.sources.backup import restore_backup, write_backup
from reelfold.sources.bulk import build_bulk_actions, export_actions, send_actions
from reelfold.sources.tables import (
    CATALOGUE_TABLES,
    JDBC_CONF_PREFIX,
    open_source,
    build_uuid_range_predicates,
)
from tests.catalogues import MARK, NEW, film, genre
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_table,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def build_expected_documents(data_dir: str) -> dict[tuple[str, str], dict]:
    documents = {
        (entity, row["id"]): row
        for entity in ("movies", "persons", "genres")
        for row in run_sql(data_dir, load_job_statements()[f"{entity}_full_load"])
    }
    for (entity, _), row in documents.items():
        if entity == "persons":
            row["films"] = {
                role: films for role in ROLES if (films := row.pop(f"{role}_films"))
            }
    return documents


@pytest.mark.parametrize("chunks", [1, 2, 7])
def test_uuid_range_predicates_match_each_row_exactly_once(spark, chunks):
    ids = [None, "", "not an id", *(str(UUID(int=(n << 128) // 14)) for n in range(14))]
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)"
        for predicate in build_uuid_range_predicates("id", chunks)
    )
    assert collect_sorted_tuples(
        spark.createDataFrame([(key,) for key in ids], "id string")
        .selectExpr(match_count_expr)
        .distinct()
    ) == [(1,)]


def test_jdbc_and_file_sources_produce_same_documents(
    spark, tiny_dir, configure, monkeypatch
):
    """Use Spark's bundled Derby as an in-process, in-memory database."""
    file_source = open_source(spark, tiny_dir)
    url = "jdbc:derby:memory:catalogue"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    sql_types = {
        "string": "VARCHAR(200)",
        "double": "DOUBLE",
        "timestamp_ntz": "TIMESTAMP",
    }
    for name in CATALOGUE_TABLES:
        columns = ", ".join(
            f"{column} {sql_types[dtype]}" for column, dtype in file_source[name].dtypes
        )
        connection.createStatement().execute(
            f"CREATE TABLE content.{name} ({columns}, unused INT)"
        )
        for row in read_table(tiny_dir, name):
            values = [
                "NULL" if v is None else str(v) if isinstance(v, float) else f"'{v}'"
                for v in row.values()
            ]
            connection.createStatement().execute(
                f"INSERT INTO content.{name} VALUES ({', '.join(values)}, 0)"
            )
    connection.close()

    configure({f"{JDBC_CONF_PREFIX}chunks": "3", f"{JDBC_CONF_PREFIX}fetchsize": "7"})
    jdbc_source = open_source(spark, url)
    assert jdbc_source.properties["fetchsize"] == "7"
    assert jdbc_source["film_work"].rdd.getNumPartitions() == 3
    assert collect_by_key(MOVIES.extract(jdbc_source)) == collect_by_key(
        MOVIES.extract(file_source)
    )
    assert collect_by_key(
        filter_changed_since(jdbc_source["film_work"], MARK)
    ).keys() == {film(3)}

    scanned_tables = {}
    original_scan = jdbc_source.scan
    monkeypatch.setattr(
        jdbc_source,
        "scan",
        lambda name, *predicates: scanned_tables.setdefault(
            name, original_scan(name, *predicates)
        ),
    )
    watermarks = {"film_work": NEW, "person": NEW, "genre": MARK}
    assert collect_by_key(MOVIES.extract(jdbc_source, watermarks)) == collect_by_key(
        MOVIES.extract(file_source, watermarks)
    )
    assert [scanned_tables[name].count() for name in CATALOGUE_TABLES] == [
        1,
        2,
        2,
        2,
        2,
    ]


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    modified = pa.array([MARK], pa.timestamp("us", "UTC"))
    pq.write_table(
        pa.table({"id": [film(1)], "modified": modified}),
        tmp_path / "film_work.parquet",
    )
    assert open_source(spark, str(tmp_path))["film_work"].first().modified == MARK


def test_restore_recovers_all_values_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    write_backup(open_source(spark, awkward_dir), f"{tmp_path}/backup")
    # Inject synthetic malformed lines.
    malformed_lines = [
        '{"table": "genre", "genre": {"id"',
        '{"table": "studio"}',
        '{"table": "genre"}',
        "[]",
    ]
    malformed_lines.append(
        '{"table": "film_work", "film_work": {"id": "x", "rating": "high"}}'
    )
    (tmp_path / "backup" / "more.txt").write_text("\n".join(malformed_lines))

    restored = restore_backup(spark, f"{tmp_path}/backup", f"{tmp_path}/restored")
    for name in CATALOGUE_TABLES:
        assert_same_rows(collect_dicts(restored[name]), read_table(awkward_dir, name))
    assert {
        row["line"] for row in read_table(f"{tmp_path}/restored", "unreadable")
    } == set(malformed_lines)


def test_export_matches_documents_and_overwrites_previous_export(
    spark, tiny_dir, awkward_dir, tmp_path
):
    loading.bulk_export_documents(spark, tiny_dir, str(tmp_path))
    exported = collect_dicts(
        loading.bulk_export_documents(spark, awkward_dir, str(tmp_path))
    )
    expected = build_expected_documents(awkward_dir)
    assert len(exported) == len(expected)
    for row in exported:
        document = expected[row["index_name"], row["id"]]
        assert json.loads(row["document"]) == document
        assert [row["label"]] == [
            document[name]
            for name in ("title", "full_name", "name")
            if name in document
        ]


def test_index_directory_retains_only_last_successful_export(spark, tmp_path):
    def export(id_expr: str) -> None:
        export_actions(
            build_bulk_actions(spark.range(2).selectExpr(f"{id_expr} AS id"), "things"),
            str(tmp_path),
            "things",
        )

    def read_exported_ids() -> list[str]:
        lines = (
            line
            for path in (tmp_path / "things").rglob("part-*")
            for line in path.read_text().splitlines()
        )
        return sorted(json.loads(line)["_id"] for line in lines)

    export("'old' || id")
    (tmp_path / "things" / "notes").write_text("not ours")
    with pytest.raises(Exception, match="made-up failure"):
        export("string(raise_error('made-up failure'))")
    assert read_exported_ids() == ["old0", "old1"]
    export("'new' || id")
    assert (
        read_exported_ids() == ["new0", "new1"]
        and (tmp_path / "things" / "notes").exists()
    )


def test_deletes_only_orphaned_documents_from_receiver(spark, data_dir, tmp_path):
    removed = collect_dicts(
        loading.bulk_remove_orphans(spark, data_dir, str(tmp_path)).drop("chunk")
    )
    assert_same_rows(removed, run_sql(data_dir, load_shared_statement("orphans")))
    remaining = build_expected_documents(data_dir)
    assert removed and all(remaining.pop((row["entity"], row["id"])) for row in removed)
    received = collect_dicts(
        receivers.read_received_documents(spark, f"{tmp_path}/received")
    )
    assert {
        (row["entity"], row["id"]): json.loads(row["document"]) for row in received
    } == remaining


def test_stored_table_delete_is_delivered_once_after_compaction(
    spark, tiny_dir, tmp_path
):
    sync = create_sync(spark, str(tmp_path), [GENRES])
    receiver = receivers.FolderReceiver(
        f"{tmp_path}/received", {GENRES.name: GENRES.schema}
    )
    sync.run_cycle(open_source(spark, tiny_dir))
    deliver_changes(sync, receiver)
    table = sync.documents(GENRES)
    table.upsert(
        table.read().limit(0), remove=table.read().filter(f"id = '{genre(1)}'")
    )
    table.compact()
    assert collect_sorted_tuples(
        deliver_changes(sync, receiver).select("id", "ok")
    ) == [(genre(1), True)]
    assert deliver_changes(sync, receiver).isEmpty() and receiver(
        GENRES.name, [(genre(1), None)]
    ) == [None]
    assert collect_by_key(
        receivers.read_received_documents(spark, receiver.folder)
    ).keys() == {genre(2), genre(3)}


@pytest.mark.parametrize(
    ("status", "attempts"), [(400, 1), (401, 1), (429, 3), (503, 3)]
)
def test_retries_only_transient_http_errors(spark, tmp_path, status, attempts):
    def failing_receiver(index, documents):
        (tmp_path / str(len(list(tmp_path.iterdir())))).touch()
        raise HTTPError("http://search.invalid", status, "made-up refusal", None, None)

    actions_df = build_bulk_actions(spark.sql("SELECT 'a' AS id"), "things")
    with pytest.raises(Exception, match="made-up refusal"):
        send_actions(
            actions_df, "things", failing_receiver, 10, retry_delays=[0, 0]
        ).collect()
    assert len(list(tmp_path.iterdir())) == attempts


def test_receiver_stores_only_accepted_documents_exactly_once(
    spark, data_dir, tmp_path
):
    def get_received_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "received").rglob("*.json")
        }

    outcomes_df = loading.bulk_load_outcomes(spark, data_dir, str(tmp_path))
    mtimes_after_send = get_received_mtimes()
    expected_sql = f"""SELECT entity, id, outcome = 'loaded' AS ok, if(ok, NULL, 'strict_mapping') AS error
        FROM ({load_job_statements()["catalog_first_sync"]}) WHERE outcome <> 'rejected'"""
    assert_same_rows(
        collect_dicts(outcomes_df.drop("chunk")), run_sql(data_dir, expected_sql)
    )

    chunk_sizes = Counter(
        (row["entity"], row["chunk"]) for row in collect_dicts(outcomes_df)
    )
    assert len({chunk for _, chunk in chunk_sizes}) == len(chunk_sizes)
    assert all(
        size <= (50 if entity == "movies" else 100)
        for (entity, _), size in chunk_sizes.items()
    )
    assert get_received_mtimes() == mtimes_after_send

    received = collect_dicts(
        receivers.read_received_documents(spark, f"{tmp_path}/received")
    )
    assert {
        (row["entity"], row["id"]): json.loads(row["document"]) for row in received
    } == build_expected_documents(data_dir)
    ledger_df = create_sync(spark, str(tmp_path)).ledger.read()
    assert collect_sorted_tuples(ledger_df) == collect_sorted_tuples(
        outcomes_df.filter("NOT ok").select(
            F.lit("load_error"), "entity", "id", "error"
        )
    )


@pytest.mark.parametrize(("outages", "survives"), [(2, True), (100, False)])
def test_connection_error_fails_run_only_after_retries_are_exhausted(
    spark, tmp_path, outages, survives
):
    attempts_file = tmp_path / "attempts"
    attempts_file.write_text("")

    def flaky_receiver(index, documents):
        attempts_file.write_text(attempts_file.read_text() + ".")
        if len(attempts_file.read_text()) <= outages:
            raise ConnectionError("made-up outage")
        return [None] * len(documents)

    outcomes_df = send_actions(
        build_bulk_actions(spark.sql("SELECT 'a' AS id"), "things"),
        "things",
        flaky_receiver,
        10,
        retry_delays=[0, 0],
    )
    if survives:
        assert outcomes_df.first().ok
    else:
        with pytest.raises(Exception, match="made-up outage"):
            outcomes_df.collect()


def test_receivers_unpickle_without_package_installed(tmp_path):
    instances = [
        receivers.FolderReceiver(str(tmp_path), {PERSONS.name: PERSONS.schema}),
        receivers.SearchServerReceiver("http://search.invalid"),
    ]
    script = "import pickle, sys; sys.modules['reelfold'] = None; pickle.load(sys.stdin.buffer)[0]('persons', [])"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(instances),
        check=True,
        timeout=60,
    )


def test_search_server_receiver_creates_index_and_sends_bulk_requests(monkeypatch):
    sent_requests = []
    # Mock search server responses; no connection is opened.
    items = [
        {"status": 201},
        {"status": 400, "error": {"type": "strict_dynamic_mapping_exception"}},
    ]

    def fake_urlopen(request, timeout):
        sent_requests.append((request.method, request.full_url, request.data))
        if request.method == "GET":
            raise HTTPError(request.full_url, 404, "Not Found", None, None)
        return io.StringIO(json.dumps({"items": [{"index": item} for item in items]}))

    monkeypatch.setattr(receivers, "urlopen", fake_urlopen)
    receiver = receivers.SearchServerReceiver("http://search.invalid/")
    receiver.ensure_index("persons", PERSONS.schema)
    assert receiver("persons", [("a", '{"n":"ё"}'), ("b", "{}")]) == [
        None,
        "strict_mapping",
    ]

    _, (_, _, index_definition), (method, url, body) = sent_requests
    assert (method, url) == ("POST", "http://search.invalid/persons/_bulk")
    assert (
        body.decode()
        == '{"index": {"_id": "a"}}\n{"n":"ё"}\n{"index": {"_id": "b"}}\n{}\n'
    )
    actor_mapping = json.loads(index_definition)["mappings"]["properties"]["films"][
        "properties"
    ]["actor"]
    assert (actor_mapping["type"], actor_mapping["dynamic"]) == ("nested", "strict")
    assert actor_mapping["properties"]["title"]["fields"] == {
        "raw": {"type": "keyword"}
    }

    items[1] = {"status": 404, "result": "not_found"}
    assert receiver("persons", [("a", None), ("b", None)]) == [None, None]
    assert (
        sent_requests[-1][2].decode()
        == '{"delete": {"_id": "a"}}\n{"delete": {"_id": "b"}}\n'
    )

    items[1] = {"status": 429}
    with pytest.raises(ConnectionError):
        receiver("persons", [("a", "{}"), ("b", "{}")])
