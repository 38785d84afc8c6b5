"""Setup helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators.links import Tables
from reelfold.operators.unfolding import Collection
from reelfold.plans.edits import write_edited_tables
from reelfold.plans.entity import Entity
from reelfold.plans.sync import CATALOGUE_ENTITIES, Sync
from reelfold.search.analysis import Analyzer
from reelfold.search.index import TextIndex, columns_to_units
from reelfold.search.stored_index import StoredIndex
from reelfold.sources.tables import open_source
from reelfold.workspace import run_concurrently, create_scratch_folder

FILM_TEXT_COLUMNS = ["title", "description"]


def create_sync(
    spark: SparkSession,
    output: str | None,
    entities: Sequence[Entity] = CATALOGUE_ENTITIES,
) -> Sync:
    """Create a ``Sync`` that stores its documents and state under a single output directory."""
    output_dir = output or create_scratch_folder(spark)
    return Sync(spark, f"{output_dir}/documents", f"{output_dir}/state", entities)


def run_full_load(
    spark: SparkSession, tables: Tables, entity: Entity, output: str | None
) -> DataFrame:
    """Run one sync cycle for a single entity and return its stored documents."""
    sync = create_sync(spark, output, [entity])
    sync.run_cycle(tables)
    return sync.documents(entity).read()


def build_analyzer(tables: Tables) -> Analyzer:
    """Build the English and Russian analyzer using the catalogue's stop words."""
    return Analyzer.from_table(tables["stop_words"])


def build_film_index(tables: Tables, *fields: str) -> TextIndex:
    """Build an index over the given text columns of all films, including invalid ones."""
    return TextIndex.build(
        columns_to_units(tables["film_work"], fields), build_analyzer(tables)
    )


def concat_film_texts(tables: Tables) -> DataFrame:
    """Concatenate each film's title and description, returning ``id, text``."""
    return tables["film_work"].selectExpr(
        "id", "concat_ws(' ', title, description) AS text"
    )


def load_or_build_text_index(
    tables: Tables, entity: Entity, fields: Sequence[str] | None, index_dir: str | None
) -> TextIndex:
    """Load the entity's index from ``index_dir`` if given, otherwise build one over ``fields`` (all if None)."""
    analyzer = build_analyzer(tables)
    if index_dir:
        return StoredIndex(
            tables[entity.root].sparkSession, f"{index_dir}/{entity.name}", analyzer
        ).read()
    return TextIndex.build(entity.collection(tables).text_units(fields), analyzer)


def indexed(
    tables: Tables, entity: Entity, fields: Sequence[str] | None, index_dir: str | None
) -> tuple[Collection, TextIndex]:
    """Return an entity's loadable documents and its text index (see ``load_or_build_text_index``)."""
    collection = entity.collection(tables)
    if index_dir:
        return collection, load_or_build_text_index(tables, entity, fields, index_dir)
    return collection, TextIndex.build(
        collection.text_units(fields), build_analyzer(tables)
    )


class IncrementalSyncScenario:
    """Incremental sync setup: ``sync`` has run its initial load; ``edited`` holds the tables with the change feed applied."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        entities: Sequence[Entity],
    ):
        self.folder = output or create_scratch_folder(spark)
        self.sync = create_sync(spark, self.folder, entities)
        tables = open_source(spark, data_dir)
        table_names = sorted(
            {name for entity in entities for name in entity.embedded_tables}
        )
        apply_edits = partial(
            write_edited_tables,
            tables,
            tables["catalog_edits"],
            f"{self.folder}/edited",
            table_names,
        )
        _, self.edited = run_concurrently(
            spark, [partial(self.sync.run_cycle, tables), apply_edits]
        )
        self._first_writes = {
            entity.name: self.sync.documents(entity).folder.version()
            for entity in entities
        }

    def poll(self) -> IncrementalSyncScenario:
        """Run the next sync cycle against the edited tables."""
        self.sync.run_cycle(self.edited)
        return self

    def documents(self, entity: Entity) -> DataFrame:
        """Return the stored documents, with a ``rewritten`` flag for those written after the initial load."""
        rewritten_expr = f"_version > {self._first_writes[entity.name]} AS rewritten"
        return (
            self.sync.documents(entity)
            .read_versioned()
            .selectExpr(*entity.schema.names, rewritten_expr)
        )
