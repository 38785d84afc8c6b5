"""Ingestion jobs for documents that arrive as raw JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelfold.plans.entity import Entity
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS
from reelfold.plans.raw import (
    RawLoader,
    validate_lines,
    parse_lines,
    get_distinct_entity_lines,
    get_raw_schema,
)
from reelfold.plans.sync import union_per_entity
from reelfold.sources.store import store
from reelfold.sources.tables import open_source
from reelfold.workspace import materialize, create_scratch_folder


def raw_movies_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate raw movie lines, and write the latest valid version of each movie."""
    loader = RawLoader(spark, output or create_scratch_folder(spark), [MOVIES])
    loader.load(
        open_source(spark, data_dir)["raw_documents"].filter(
            F.col("entity") == MOVIES.name
        )
    )
    return loader.documents(MOVIES).read().drop("received_at")


def coerce_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the scalar fields of each raw movie line to their declared types, and list the fields that fail."""
    scalar_schema = StructType(
        [field for field in MOVIES.schema if not isinstance(field.dataType, ArrayType)]
    )
    parsed = parse_lines(
        get_distinct_entity_lines(
            open_source(spark, data_dir)["raw_documents"], MOVIES
        ),
        scalar_schema,
    )
    return parsed.selectExpr(
        "line_id", *scalar_schema.names, "sort_array(errors.path) AS errors"
    )


def strict_field_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine entire raw lines that have undeclared fields at any depth, and return those fields' paths."""
    lines = open_source(spark, data_dir)["raw_documents"]

    def find_rejected_lines(entity: Entity) -> DataFrame:
        parsed = parse_lines(
            get_distinct_entity_lines(lines, entity), get_raw_schema(entity)
        )
        return parsed.filter("size(undeclared) > 0").select(
            "line_id", "body", "received_at", "undeclared"
        )

    quarantined = store(
        union_per_entity(spark, find_rejected_lines),
        output or create_scratch_folder(spark),
    )
    return quarantined.selectExpr(
        "line_id", "explode(array_distinct(undeclared)) AS path", "entity"
    )


def regroup_raw_filmographies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each valid raw person's flat film list into one row per role, and quarantine invalid lines."""
    validated = materialize(
        validate_lines(open_source(spark, data_dir)["raw_documents"], PERSONS)
    )
    store(
        validated.filter("size(errors) > 0").select("line_id", "body", "errors"),
        output or create_scratch_folder(spark),
    )
    films_by_role = validated.filter("size(errors) = 0").selectExpr(
        "line_id", "id", "full_name", "explode(films) AS (role, items)"
    )
    return films_by_role.selectExpr(
        "line_id", "role", "id", "full_name", "items AS films"
    )
