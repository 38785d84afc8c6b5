"""Back up the whole catalogue to a single folder of JSON Lines files, and restore it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.sources.tables import CATALOGUE_TABLES, SCHEMAS, ParquetSource
from reelfold.workspace import run_concurrently, materialize, scratch_scope

# Spark's default JSON timestamp format truncates to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def write_backup(
    tables: Tables, folder: str, table_names: Sequence[str] = CATALOGUE_TABLES
) -> None:
    """Write each row as ``{"table": <name>, <name>: {<columns>}}`` to ``folder``, which must not already exist."""
    json_columns = [
        F.to_json(
            F.expr(f"named_struct('table', '{name}', '{name}', struct(*))"),
            _JSON_OPTIONS,
        )
        for name in table_names
    ]
    union_all(
        tables[name].select(column.alias("line"))
        for name, column in zip(table_names, json_columns)
    ).write.text(folder)


def restore_backup(
    spark: SparkSession,
    backup_path: str,
    output_path: str,
    table_names: Sequence[str] = CATALOGUE_TABLES,
) -> Tables:
    """Parse a backup once, write its tables as typed Parquet under ``output_path``, and return them as a new source.

    Lines with malformed JSON, type mismatches or an unknown table are written unchanged to ``unreadable.parquet``.
    """
    schema = StructType().add("table", "string").add("damaged", "string")
    for name in table_names:
        schema.add(name, StructType.fromDDL(SCHEMAS[name]))
    record = F.from_json(
        "value", schema, {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    )
    has_payload = " OR ".join(
        f"(record.table <=> '{name}' AND record.{name} IS NOT NULL)"
        for name in table_names
    )

    with scratch_scope(spark):
        parsed = spark.read.text(backup_path).select("value", record.alias("record"))
        records = materialize(
            parsed.selectExpr(
                "record.*",
                f"if(record.damaged IS NULL AND ({has_payload}), NULL, value) AS line",
            )
        )
        tables = {
            name: records.filter(f"line IS NULL AND `table` = '{name}'").select(
                f"{name}.*"
            )
            for name in table_names
        }
        tables["unreadable"] = records.filter("line IS NOT NULL").select("line")
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{output_path}/{name}.parquet")
                for name, df in tables.items()
            ],
        )
    return ParquetSource(spark, output_path)
