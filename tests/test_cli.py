"""End-to-end tests for the CLI."""

from __future__ import annotations

import json

from reelfold.cli import main
from reelfold.plans.movies import MOVIES
from reelfold.plans.sync import open_document_table
from reelfold.sources.tables import SCHEMAS
from tests.catalogues import edit, film
from tests.support import collect_by_key, collect_sorted_tuples


def run_cli(*args: str, **options: object) -> None:
    main(
        [
            *args,
            *(
                token
                for name, value in options.items()
                for token in (f"--{name}", str(value))
            ),
        ]
    )


def test_backup_restore_sync_index_and_search(spark, tiny_dir, tmp_path):
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    index_dir = tmp_path / "index"
    requests_path = tmp_path / "requests.json"
    requests_path.write_text(
        json.dumps(
            {"request_id": "r1", "body": {"query": {"match": {"title": "lamps"}}}}
        )
    )

    run_cli("backup", source=tiny_dir, backup=tmp_path / "backup")
    run_cli("restore", backup=tmp_path / "backup", source=source_dir)
    run_cli("sync", source=source_dir, target=target_dir, state=tmp_path / "state")
    run_cli("index", target=target_dir, index=index_dir)
    run_cli(
        "search",
        target=target_dir,
        index=index_dir,
        requests=requests_path,
        result=tmp_path / "result",
    )
    results_df = spark.read.parquet(f"{tmp_path}/result").select(
        "section", "key", "count"
    )
    assert collect_sorted_tuples(results_df) == [
        ("hit", film(5), None),
        ("total", None, 1),
    ]


def test_stream_once_applies_pending_edits(spark, tiny_dir, tmp_path):
    edits_df = spark.createDataFrame(
        [edit(1, "film_work", film(5), "Renamed", 5.0)], SCHEMAS["catalog_edits"]
    )
    edits_df.write.parquet(f"{tmp_path}/inbox")
    run_cli(
        "stream",
        "--once",
        source=tiny_dir,
        inbox=tmp_path / "inbox",
        target=tmp_path / "target",
        state=tmp_path / "state",
    )
    assert (
        collect_by_key(open_document_table(spark, f"{tmp_path}/target", MOVIES).read())[
            film(5)
        ]["title"]
        == "Renamed"
    )


def test_runs_job_by_name(spark, tiny_dir, tmp_path, capsys):
    run_cli("run", "movie_rejects", source=tiny_dir, output=tmp_path / "quarantine")
    assert "imdb_rating" in capsys.readouterr().out
    assert (tmp_path / "quarantine").exists()
