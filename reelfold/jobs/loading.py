"""Jobs for full loads of the document tables, bulk export and bulk delivery."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.jobs.common import IncrementalSyncScenario, run_full_load, create_sync
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import prefilter
from reelfold.plans.delivery import deliver, deliver_changes
from reelfold.plans.edits import apply_credit_edits, write_edited_tables
from reelfold.plans.entity import Entity
from reelfold.plans.genres import GENRE_PROFILES, GENRES
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS, flatten_films_map
from reelfold.plans.sync import CATALOGUE_ENTITIES, union_per_entity
from reelfold.sources.bulk import (
    Receiver,
    build_bulk_actions,
    export_actions,
    read_export,
    build_delete_actions,
)
from reelfold.sources.receivers import FolderReceiver
from reelfold.sources.tables import NAME_COLUMNS, open_source
from reelfold.workspace import run_concurrently, materialize, create_scratch_folder


def movies_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize films, credits and genres into validated movie documents, and store them keyed by id."""
    return run_full_load(spark, open_source(spark, data_dir), MOVIES, output)


def persons_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every valid person with their full filmography grouped by role."""
    return flatten_films_map(
        run_full_load(spark, open_source(spark, data_dir), PERSONS, output)
    )


def genres_full_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one validated document per genre."""
    return run_full_load(spark, open_source(spark, data_dir), GENRES, output)


def custom_entity_genre_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load genre profiles, a custom document type that is defined declaratively."""
    return run_full_load(spark, open_source(spark, data_dir), GENRE_PROFILES, output)


def catalog_first_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one full sync cycle for movies, persons and genres, and return the outcome of every document read."""
    sync = create_sync(spark, output)
    sync.run_cycle(open_source(spark, data_dir))
    return sync.outcomes()


def bulk_export_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all loadable documents as JSON bulk actions, one directory per index, and read the files back."""
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)

    def export_entity(entity: Entity) -> DataFrame:
        export_actions(
            build_bulk_actions(entity.documents(tables), entity.name),
            output_dir,
            entity.name,
        )
        label_expr = f"from_json(_source, '{NAME_COLUMNS[entity.root]} string').{NAME_COLUMNS[entity.root]} AS label"
        exported = read_export(spark, f"{output_dir}/{entity.name}")
        return exported.selectExpr(
            "_index AS index_name", "_id AS id", "_source AS document", label_expr
        )

    return union_all(
        run_concurrently(
            spark, [partial(export_entity, entity) for entity in CATALOGUE_ENTITIES]
        )
    )


def bulk_load_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Send every valid document to a receiver (a directory by default) and return the per-document responses.

    The receiver enforces the strict schema here, so people with undeclared roles are also sent.
    """
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    entities = [
        replace(entity, folds=("loaded", "refused")) for entity in CATALOGUE_ENTITIES
    ]

    def build_index_actions(entity: Entity) -> DataFrame:
        valid_docs = materialize(entity.extract(tables)).filter("outcome != 'rejected'")
        return build_bulk_actions(valid_docs.select(entity.schema.names), entity.name)

    return deliver(
        create_sync(spark, output_dir, entities),
        build_index_actions,
        receiver or _create_folder_receiver(output_dir),
    )


def bulk_remove_orphans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Bulk load a receiver, apply both change feeds, and delete the orphaned documents from the receiver.

    ``source_deleted`` distinguishes deleted source rows from rows that still exist but are no longer loadable.
    """
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    receiver = receiver or _create_folder_receiver(output_dir)
    tasks = [
        partial(bulk_load_outcomes, spark, data_dir, output_dir, receiver),
        partial(
            write_edited_tables, tables, tables["catalog_edits"], f"{output_dir}/edited"
        ),
        partial(
            materialize,
            apply_credit_edits(tables["person_film_work"], tables["credit_edits"]),
        ),
    ]
    load_responses, edited_tables, credits = run_concurrently(spark, tasks)
    current_tables = ChainMap({"person_film_work": credits}, edited_tables)

    def build_orphan_deletes(entity: Entity) -> DataFrame:
        delivered = load_responses.filter(
            load_responses.ok & (load_responses.entity == entity.name)
        )
        loadable = entity.outcomes(current_tables).filter("outcome = 'loaded'")
        return build_delete_actions(
            materialize(delivered.join(loadable, "id", "left_anti")), entity.name
        )

    delete_responses = deliver(
        create_sync(spark, output_dir), build_orphan_deletes, receiver
    )
    source_keys = union_per_entity(
        spark,
        lambda entity: current_tables[entity.root].selectExpr("id", "true AS remains"),
    )
    delete_responses = delete_responses.join(
        prefilter(source_keys, delete_responses, ["entity", "id"]),
        ["entity", "id"],
        "left",
    )
    return delete_responses.selectExpr(
        "entity", "id", "remains IS NULL AS source_deleted", "ok", "chunk"
    )


def bulk_load_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Send the initial movie load to a receiver, run an incremental sync, and send only the rewritten documents."""
    scenario = IncrementalSyncScenario(spark, data_dir, output, [MOVIES])
    receiver = receiver or _create_folder_receiver(scenario.folder)
    deliver_changes(scenario.sync, receiver)
    return deliver_changes(scenario.poll().sync, receiver).drop("chunk")


def _create_folder_receiver(output_dir: str) -> FolderReceiver:
    return FolderReceiver(
        f"{output_dir}/received",
        {entity.name: entity.schema for entity in CATALOGUE_ENTITIES},
    )
