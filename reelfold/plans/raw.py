"""Ingestion of documents that arrive as JSON lines instead of being built from the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold import schema
from reelfold.functions.sql_text import quote
from reelfold.operators.coercion import coerce_json
from reelfold.operators.merging import get_latest_records, union_all
from reelfold.operators.nesting import regroup_by_key
from reelfold.operators.validation import (
    ERRORS_TYPE,
    NO_PATHS,
    enforce_strict,
    error_sql,
)
from reelfold.plans.entity import Entity
from reelfold.plans.persons import PERSONS
from reelfold.plans.sync import CATALOGUE_ENTITIES
from reelfold.sources.store import StoredTable
from reelfold.sources.tables import SCHEMAS
from reelfold.workspace import run_concurrently, materialize, scratch_scope

LINE_ORDER = ["received_at", "line_id"]

# Raw person documents have a flat film array, where each item has a role and its id field is named "uuid".
RAW_PERSON_SCHEMA = StructType(
    [
        schema.uuid(),
        schema.text("full_name"),
        schema.objects(
            "films",
            [
                schema.uuid("uuid"),
                schema.text("title"),
                schema.keyword("role", format="quoted"),
                schema.number("imdb_rating"),
            ],
            default=[],
        ),
    ]
)

_OUTCOME_SQL = """CASE WHEN NOT readable THEN 'unreadable' WHEN size(errors) > 0 THEN 'rejected'
    WHEN size(undeclared) > 0 THEN 'refused' ELSE 'accepted' END AS outcome"""


def get_raw_schema(entity: Entity) -> StructType:
    """Return the schema of the entity's incoming documents."""
    return RAW_PERSON_SCHEMA if entity is PERSONS else entity.schema


def get_distinct_entity_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Select the entity's lines and deduplicate repeated deliveries."""
    return lines.filter(F.col("entity") == entity.name).distinct()


def parse_lines(lines: DataFrame, body_schema: StructType) -> DataFrame:
    """Parse each line's JSON body into typed columns, adding ``readable``, ``errors`` and ``undeclared``."""
    # Use a generator so the body is parsed once; a plain column would be re-evaluated in every downstream filter.
    parsed = lines.select("*", F.inline(F.array(coerce_json("body", body_schema))))
    return parsed.selectExpr(
        *lines.columns,
        "value.*",
        "value IS NOT NULL AS readable",
        "errors",
        "undeclared",
    )


def validate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse and validate the entity's lines, adding an ``outcome``: unreadable, rejected, refused or accepted."""
    parsed = parse_lines(
        get_distinct_entity_lines(lines, entity), get_raw_schema(entity)
    )
    if entity is PERSONS:
        films_by_role = regroup_by_key(
            "films",
            "role",
            {"id": "uuid", "title": "title", "imdb_rating": "imdb_rating"},
        )
        parsed = parsed.withColumn(
            "films", F.when(F.size("errors") == 0, films_by_role)
        )
    return enforce_strict(parsed, entity.schema).selectExpr("*", _OUTCOME_SQL)


class RawLoader:
    """Routes JSON lines to one typed table per entity, or to quarantine, under ``folder``.

    Every write is an upsert, so duplicate and out-of-order lines are safe, within a load or across loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entities: Sequence[Entity] = CATALOGUE_ENTITIES,
    ):
        self.spark = spark
        self.folder = folder
        self.entities = list(entities)
        self.outcomes = StoredTable(
            spark,
            f"{folder}/outcomes",
            "line_id bigint, entity string, outcome string, id string",
            ["line_id"],
        )
        validation_ddl = (
            f"outcome string, errors {ERRORS_TYPE}, undeclared array<string>"
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['raw_documents']}, {validation_ddl}",
            ["line_id"],
        )

    def documents(self, entity: Entity) -> StoredTable:
        """Return the table of each document's latest accepted version and its source line metadata."""
        table_schema = (
            StructType(entity.schema.fields.copy())
            .add("line_id", "long")
            .add("received_at", "timestamp_ntz")
        )
        return StoredTable(
            self.spark, f"{self.folder}/documents/{entity.name}", table_schema, ["id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Validate and store a batch of lines. Lines with an unknown entity are quarantined as unreadable."""
        with scratch_scope(self.spark):
            is_known_entity = F.col("entity").isin(
                *(entity.name for entity in self.entities)
            )
            unknown_entity_lines = (
                lines.filter(~is_known_entity.eqNullSafe(True))
                .distinct()
                .selectExpr(
                    "*",
                    "'unreadable' AS outcome",
                    f"{error_sql(quote('entity'), 'unknown')} AS errors",
                    f"{NO_PATHS} AS undeclared",
                )
            )
            load_tasks = [
                partial(self._load_entity, lines, entity) for entity in self.entities
            ]
            validated = union_all(
                [unknown_entity_lines, *run_concurrently(self.spark, load_tasks)]
            )
            outcomes = validated.withColumn(
                "id", F.expr("if(outcome IN ('accepted', 'refused'), id, NULL)")
            )
            failed = validated.filter("outcome != 'accepted'")
            run_concurrently(
                self.spark,
                [
                    partial(self.outcomes.upsert, outcomes),
                    partial(self.quarantine.upsert, failed),
                ],
            )

    def _load_entity(self, lines: DataFrame, entity: Entity) -> DataFrame:
        body_if_failed = F.expr("if(outcome = 'accepted', NULL, body)")
        validated = materialize(
            validate_lines(lines, entity).withColumn("body", body_if_failed)
        )
        table = self.documents(entity).ensure()
        accepted = validated.filter("outcome = 'accepted'").select(table.schema.names)
        existing = table.read(keys=accepted.select("id").distinct())
        table.upsert(
            get_latest_records(existing.unionByName(accepted), ["id"], LINE_ORDER)
        )
        return validated.select(*self.quarantine.schema.names, "id")
