"""The command line: ``python -m reelfold --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelfold.jobs.listing import discover_jobs
from reelfold.operators.unfolding import Collection
from reelfold.plans.delivery import deliver_changes
from reelfold.plans.entity import Entity
from reelfold.plans.sync import (
    CATALOGUE_ENTITIES,
    POLL_SECONDS,
    Sync,
    open_document_table,
)
from reelfold.search.analysis import Analyzer
from reelfold.search.answering import execute_requests
from reelfold.search.stored_index import StoredIndex
from reelfold.session import build_session
from reelfold.sources.backup import restore_backup, write_backup
from reelfold.sources.receivers import SearchServerReceiver
from reelfold.sources.tables import JDBC_CONF_PREFIX, open_source
from reelfold.streaming.documents import DocumentStream
from reelfold.streaming.runner import read_feed

ENTITIES = {entity.name: entity for entity in CATALOGUE_ENTITIES}
PASSWORD_ENV_VAR = "REELFOLD_JDBC_PASSWORD"

_LOCATION_ARGS = {
    "source": "folder of source tables, or a JDBC URL",
    "target": "folder of the document tables",
    "state": "folder of the marks, ledgers, quarantine and run log",
    "inbox": "folder in which Parquet files of edits arrive",
    "index": "folder of the search indexes",
    "requests": "JSON lines with a request_id and a body",
    "backup": "folder of the backup",
}
_OPTIONAL_LOCATION_ARGS = {
    "stop-words": "Parquet table with the column word, in place of the standard lists; keep it fixed per index",
    "result": "new folder to write the result to; without it, the first rows are printed",
}


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one polling cycle and print its counts."""
    service = Sync(spark, args.target, args.state)
    cycle = service.run_cycle(
        open_source(spark, args.source), timedelta(seconds=args.look_back)
    )
    if args.server:
        server = SearchServerReceiver(args.server)
        for entity in service.entities:
            server.ensure_index(entity.name, entity.schema)
        deliver_changes(service, server)
    service.run_log.read().filter(f"cycle = {cycle}").orderBy("entity").show(
        truncate=False
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the documents current from a feed of edits."""
    job = DocumentStream(
        Sync(spark, args.target, args.state), open_source(spark, args.source)
    )
    job.seed()
    feed = read_feed(spark, "catalog_edits", args.inbox)
    if args.once:
        job.drain(feed)
    else:
        job.start(feed, args.poll_seconds).awaitTermination()


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the search indexes up to date with the stored documents."""
    for entity in CATALOGUE_ENTITIES:
        _open_stored_index(spark, args, entity).refresh(
            open_document_table(spark, args.target, entity)
        )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a file of search requests from the stored index."""
    entity = ENTITIES[args.entity]
    requests = spark.read.schema("request_id string, body string").json(
        args.requests, mode="FAILFAST"
    )
    collection = Collection(
        open_document_table(spark, args.target, entity).read(), entity.schema
    )
    _write_or_show(
        execute_requests(
            requests, collection, _open_stored_index(spark, args, entity).read()
        ),
        args.result,
    )


def backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back the five source tables up as JSON lines."""
    write_backup(open_source(spark, args.source), args.backup)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a backup into a new folder of source tables."""
    restore_backup(spark, args.backup, args.source)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    job = discover_jobs()[args.job]
    taken = inspect.signature(job).parameters.keys() & {
        "output",
        "index",
        "topics",
        "state_partitions",
    }
    options = {
        name: value
        for name, value in vars(args).items()
        if name in taken and value is not None
    }
    _write_or_show(job(spark, args.source, **options), args.result)


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="reelfold", description="Keeps a relational film catalogue searchable."
    )
    root.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    root.add_argument(
        "--jdbc",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=f"a database option such as user, namespace or chunks; the password is read from {PASSWORD_ENV_VAR}",
    )
    commands = root.add_subparsers(required=True)

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(action=action)
        for name in locations:
            options.add_argument(
                f"--{name}",
                required=name in _LOCATION_ARGS,
                help=(_LOCATION_ARGS | _OPTIONAL_LOCATION_ARGS)[name],
            )
        return options

    options = command(sync, "source", "target", "state")
    options.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="SECONDS",
        help="reread this far behind the marks",
    )
    options.add_argument(
        "--server",
        metavar="URL",
        help="also send new and changed documents to this search server",
    )
    options = command(stream, "source", "inbox", "target", "state")
    options.add_argument(
        "--poll-seconds",
        type=int,
        default=POLL_SECONDS,
        help="how often to look for new edits",
    )
    options.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    command(index, "target", "index", "stop-words")
    options = command(search, "target", "index", "stop-words", "requests", "result")
    options.add_argument("--entity", choices=ENTITIES, default="movies")
    command(backup, "source", "backup")
    command(restore, "backup", "source")
    options = command(run, "source", "result")
    options.add_argument("job", choices=discover_jobs(), metavar="JOB")
    options.add_argument(
        "--output", help="folder for the tables and models that the job stores"
    )
    options.add_argument(
        "--index",
        help="for searches: the output folder of search_index_build, to reuse",
    )
    options.add_argument(
        "--topics", type=int, help="for cluster_film_topics: how many themes to find"
    )
    options.add_argument(
        "--state-partitions",
        type=int,
        help="for streams with state; fixed by the first start",
    )
    summaries = (
        f"  {name:30}{job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    options.epilog = "\n".join(["jobs:", *summaries])
    return root


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    for name, value in [("password", os.environ.get(PASSWORD_ENV_VAR)), *args.jdbc]:
        if value is not None:
            spark.conf.set(JDBC_CONF_PREFIX + name, value)
    args.action(spark, args)


def _open_stored_index(
    spark: SparkSession, args: argparse.Namespace, entity: Entity
) -> StoredIndex:
    analyzer = (
        Analyzer.from_table(spark.read.parquet(args.stop_words))
        if args.stop_words
        else Analyzer.standard()
    )
    return StoredIndex(spark, f"{args.index}/{entity.name}", analyzer)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=40)
