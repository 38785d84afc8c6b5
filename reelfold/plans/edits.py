"""Apply change data capture (CDC) feeds to the source tables and derive version history from them."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.links import Tables
from reelfold.operators.merging import get_latest_records, union_all, upsert
from reelfold.operators.ranking import number_rows
from reelfold.sources.store import store
from reelfold.sources.tables import NAME_COLUMNS
from reelfold.workspace import run_concurrently, materialize

# Order edits by commit time, when they became visible. Their modified timestamps do not affect the order.
EDIT_ORDER = ["committed_at", "edit_id"]
ROW_KEY = ["source_table", "id"]
CREDIT_KEY = ["film_work_id", "person_id", "role"]


def get_latest_edits(
    edits: DataFrame, names: Iterable[str] = tuple(NAME_COLUMNS)
) -> DataFrame:
    """Return the latest edit for each edited row of the named tables, including deletes."""
    return get_latest_records(
        edits.filter(F.col("source_table").isin(*names)), ROW_KEY, EDIT_ORDER
    )


def overlay_edits(
    tables: Tables, latest_edits: DataFrame, names: Iterable[str] = tuple(NAME_COLUMNS)
) -> Tables:
    """Return a view of ``tables`` with ``latest_edits`` (at most one per row) merged into the named tables.

    The merged tables gain an ``edit_id`` column, which is null for unedited rows.
    """

    def merge_table(name: str) -> DataFrame:
        changes = latest_edits.filter(F.col("source_table") == name).withColumnRenamed(
            "name", NAME_COLUMNS[name]
        )
        target = tables[name]
        if "edit_id" not in target.columns:
            target = target.selectExpr("*", "bigint(NULL) AS edit_id")
        return upsert(target, changes, ["id"], "deleted")

    return ChainMap({name: merge_table(name) for name in names}, tables)


def write_edited_tables(
    tables: Tables,
    edits: DataFrame,
    folder: str,
    names: Iterable[str] = tuple(NAME_COLUMNS),
) -> Tables:
    """Merge a change feed into the named tables and write them under ``folder``, without modifying the inputs."""
    names = list(names)
    merged = overlay_edits(tables, get_latest_edits(edits, names), names)
    write_tasks = [partial(store, merged[name], f"{folder}/{name}") for name in names]
    return ChainMap(
        dict(zip(names, run_concurrently(edits.sparkSession, write_tasks))), tables
    )


def apply_credit_edits(credits: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a change feed of inserts and deletes to ``credits``, using the latest edit for each credit."""
    return upsert(
        credits,
        get_latest_records(edits, CREDIT_KEY, EDIT_ORDER),
        CREDIT_KEY,
        "removed",
    )


def build_film_history(films: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's title and rating, with a validity interval per version.

    Edits can be heavily skewed towards one film, so this avoids a window partitioned by film. Instead, row numbers
    are computed in slices, and each state is matched to its predecessor by a self-join on the row number.
    """
    initial_states = films.selectExpr("id", "title", "rating", "false AS absent")
    edited_states = edits.filter("source_table = 'film_work'").selectExpr(
        "id",
        "if(deleted, NULL, name) AS title",
        "if(deleted, NULL, rating) AS rating",
        "deleted AS absent",
        *EDIT_ORDER,
    )
    edited_ids = edited_states.select("id").distinct()
    unedited = initial_states.join(edited_ids, "id", "left_anti").selectExpr(
        "id", "1 AS version", "title", "rating"
    )

    # The initial state has a null commit time, so it sorts first.
    states = union_all(
        [initial_states.join(edited_ids, "id", "left_semi"), edited_states.distinct()]
    )
    states = number_rows(states, ["id"], EDIT_ORDER, "step").withColumn(
        "state", F.struct("absent", "title", "rating")
    )
    previous_states = states.selectExpr("id", "step + 1 AS step", "state AS previous")
    changes = materialize(
        states.join(previous_states, ["id", "step"], "left").filter(
            "NOT state <=> previous"
        )
    )

    # Each change opens a version, closes one, or both. A film's nth close event ends its nth version.
    events = changes.selectExpr(
        "id",
        "step",
        "title",
        "rating",
        "committed_at",
        "explode(array_compact(array(if(absent, NULL, 'opens'), if(NOT previous.absent, 'closes', NULL)))) AS event",
    )
    events = number_rows(events, ["id", "event"], ["step"], "version")
    close_events = events.filter("event = 'closes'").selectExpr(
        "id", "version", "committed_at AS valid_to"
    )
    versions = (
        events.filter("event = 'opens'")
        .join(close_events, ["id", "version"], "left")
        .selectExpr(
            "id",
            "int(version) AS version",
            "title",
            "rating",
            "committed_at AS valid_from",
            "valid_to",
        )
    )
    return union_all([versions, unedited])
