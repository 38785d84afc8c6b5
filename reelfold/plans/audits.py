"""Audits for source data quality issues and for stale data caused by polling."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfold.functions.values import is_finite, micros_between, period_start
from reelfold.operators.links import (
    Link,
    Tables,
    filter_links_by_roots,
    filter_links_by_children,
)
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import split_by_candidate_keys, sparse_join
from reelfold.operators.skew import skew_join
from reelfold.operators.unfolding import Collection
from reelfold.plans.movies import FILM_GENRES, FILM_PEOPLE, HAS_KNOWN_ROLE, MOVIE_SCHEMA
from reelfold.plans.persons import PERSON_FILMS
from reelfold.plans.sync import POLL_SECONDS
from reelfold.schema import iter_leaf_fields
from reelfold.sources.store import StoredTable
from reelfold.sources.tables import NAME_COLUMNS, PLACEHOLDER
from reelfold.workspace import materialize


def find_placeholders(
    collection: Collection, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return ``id, field, matches``: the number of values containing the placeholder in each field, at any depth."""
    fields = [
        leaf
        for leaf in iter_leaf_fields(collection.schema)
        if leaf.field.metadata.get("format") != "uuid"
    ]
    if collection.elements is not None:
        # Filter on the element columns directly so the predicate is pushed down to the source table scans.
        source_columns = {
            leaf.field.metadata.get("of", leaf.field.name).rpartition(".")[2]
            for leaf in fields
        }
        combined_text = F.concat_ws(
            " ",
            *(name for name in collection.elements.columns if name in source_columns),
        )
        collection = replace(
            collection,
            elements=collection.elements.filter(combined_text.contains(placeholder)),
        )
    values = collection.units(fields).selectExpr(
        "id", "field", "explode(values) AS value"
    )
    return (
        values.filter(F.col("value").contains(placeholder))
        .groupBy("id", "field")
        .agg(F.expr("int(count(*)) AS matches"))
    )


def compute_acceptance_counts(movies: DataFrame, films: DataFrame) -> DataFrame:
    """Return a single row of acceptance test counts for a newly loaded movies table."""
    rows_by_metric = {
        "total": movies,
        "not_loaded": films.join(movies, "id", "left_anti"),
        "with_placeholder": find_placeholders(Collection(movies, MOVIE_SCHEMA))
        .select("id")
        .distinct(),
        "one_writer": movies.filter("size(writers_names) = 1"),
        "no_director": movies.filter("size(directors_names) = 0"),
        "genre_buckets": movies.selectExpr("explode(genres.name)").distinct(),
    }
    metric_labels = union_all(
        df.select(F.lit(name).alias("finding")) for name, df in rows_by_metric.items()
    )
    return metric_labels.selectExpr(
        *(f"count_if(finding = '{name}') AS {name}" for name in rows_by_metric)
    )


def count_link_violations(tables: Tables, link: Link) -> DataFrame:
    """Count the affected rows and distinct films per violation type in a film link table."""
    table = tables[link.table]
    link_counts = table.groupBy(*table.columns).agg(F.expr("count(*) AS copies"))
    violation_exprs = {"repeated": "copies - 1"}
    for side, key, parent in (
        ("film", link.root_key, "film_work"),
        ("target", link.child_key, link.child),
    ):
        link_counts = skew_join(
            link_counts,
            tables[parent].selectExpr(f"id AS {key}", f"true AS has_{side}"),
            key,
            "left",
        )
        violation_exprs[f"null_{side}"] = f"if({key} IS NULL, copies, 0)"
        violation_exprs[f"missing_{side}"] = (
            f"if({key} IS NOT NULL AND has_{side} IS NULL, copies, 0)"
        )
    if "role" in table.columns:
        violation_exprs["unknown_role"] = f"if({HAS_KNOWN_ROLE}, 0, copies)"

    stack_args = ", ".join(
        f"'{violation}', {count_sql}"
        for violation, count_sql in violation_exprs.items()
    )
    return (
        link_counts.selectExpr(
            link.root_key,
            f"stack({len(violation_exprs)}, {stack_args}) AS (fault, links)",
        )
        .filter("links > 0")
        .groupBy(F.lit(link.table).alias("link_table"), "fault")
        .agg(
            F.expr("sum(links) AS links"),
            F.count_distinct(link.root_key).alias("films"),
        )
    )


def find_root_causes(tables: Tables) -> DataFrame:
    """For each invalid source row, count the documents it blocks and those for which it is the only blocker."""
    films = tables["film_work"]
    people = tables["person"]
    invalid_films = films.filter(F.col("title").isNull() | ~is_finite("rating"))
    invalid_genres = tables["genre"].filter("name IS NULL")

    def select_blockers(
        df: DataFrame,
        kind_sql: str,
        cause_sql: str,
        root_table: str,
        id_column: str = "id",
    ) -> DataFrame:
        return df.selectExpr(
            f"{kind_sql} AS kind",
            f"{cause_sql} AS cause",
            f"'{root_table}' AS root",
            f"{id_column} AS document",
        )

    def find_affected_links(
        link: Link, invalid_children: DataFrame, roots: DataFrame
    ) -> DataFrame:
        return skew_join(
            filter_links_by_children(tables[link.table], link, invalid_children),
            roots,
            "id",
            "left_semi",
        )

    names = people.selectExpr("id AS person_id", "full_name", "'person' AS kind")
    credits = skew_join(
        filter_links_by_roots(tables, FILM_PEOPLE, films).filter(HAS_KNOWN_ROLE),
        names,
        "person_id",
        "left",
    )
    unnamed_credits = credits.filter("full_name IS NULL")
    blockers = union_all(
        [
            select_blockers(invalid_films, "'film'", "id", "film_work"),
            select_blockers(
                find_affected_links(PERSON_FILMS, invalid_films, people),
                "'film'",
                "child_id",
                "person",
            ),
            select_blockers(invalid_genres, "'genre'", "id", "genre"),
            select_blockers(
                find_affected_links(FILM_GENRES, invalid_genres, films),
                "'genre'",
                "child_id",
                "film_work",
            ),
            select_blockers(
                people.filter("full_name IS NULL"), "'person'", "id", "person"
            ),
            select_blockers(
                unnamed_credits,
                "ifnull(kind, 'missing_person')",
                "ifnull(person_id, '')",
                "film_work",
                "film_work_id",
            ),
        ]
    )
    blockers = materialize(blockers.distinct())
    cause_counts = blockers.groupBy("root", "document").agg(
        F.expr("count(*) AS causes")
    )
    return (
        skew_join(blockers, cause_counts, ["root", "document"])
        .groupBy("kind", F.col("cause").alias("id"))
        .agg(
            F.expr("count(*) AS blocked"),
            F.expr("count_if(causes = 1) AS blocked_alone"),
        )
    )


def diff_documents(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return ``id, problem, fields`` for each document that is missing, orphaned or stale in ``stored``."""
    diff_sql = ", ".join(
        f"if(old.`{name}` <=> new.`{name}`, NULL, '{name}')"
        for name in sorted(rebuilt.columns)
    )
    joined = stored.selectExpr("id", "struct(*) AS old").join(
        rebuilt.selectExpr("id", "struct(*) AS new"), "id", "full"
    )
    return joined.filter("NOT old <=> new").selectExpr(
        "id",
        "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'orphan' ELSE 'stale' END AS problem",
        f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_sql}))) AS fields",
    )


def reconcile(table: StoredTable, rebuilt: DataFrame) -> DataFrame:
    """Update a document table to match a full rebuild, writing only the differences, and return them.

    Row hashes are compared first to avoid shuffling most of the unchanged documents.
    """
    snapshots = table.read(), rebuilt
    digest_sql = "struct(unhex(sha2(to_json(struct(*)), 256)) AS of_json, xxhash64(*) AS of_bytes) AS digest"
    candidate_ids = materialize(
        diff_documents(*(df.selectExpr("id", digest_sql) for df in snapshots)).select(
            "id"
        )
    )
    diffs = materialize(
        diff_documents(
            *(split_by_candidate_keys(df, candidate_ids, ["id"])[0] for df in snapshots)
        )
    )
    table.upsert(
        sparse_join(rebuilt, diffs, "id", "left_semi"),
        remove=diffs.filter("problem = 'orphan'"),
    )
    return diffs


def find_stale_embedded_films(persons: DataFrame, films: DataFrame) -> DataFrame:
    """Find films embedded in person documents that are missing from ``films`` or whose title or rating changed."""
    embedded = persons.selectExpr(
        "id",
        "inline(flatten(map_values(films))) AS (film_id, stored_title, stored_rating)",
    )
    current = films.selectExpr(
        "id AS film_id",
        "title AS current_title",
        "rating AS current_rating",
        "true AS found",
    )
    return (
        skew_join(embedded, current, "film_id", "left")
        .filter(
            "NOT (stored_title <=> current_title AND stored_rating <=> current_rating)"
        )
        .withColumn("film_deleted", F.col("found").isNull())
        .select(
            "id",
            "film_id",
            "stored_title",
            "current_title",
            "stored_rating",
            "current_rating",
            "film_deleted",
        )
        .distinct()
    )


def find_missed_edits(
    tables: Tables, edits: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Return the edits missed by polling every ``poll_seconds``, with the watermark in effect for each.

    Edits are first aggregated to one row per table and poll. The running watermark is then computed within each
    day and across days, so window partition sizes do not grow with the number of edits.
    """
    edits = edits.filter(F.col("source_table").isin(*NAME_COLUMNS)).select(
        "edit_id",
        "source_table",
        "id",
        "modified",
        "deleted",
        period_start("committed_at", poll_seconds).alias("poll"),
    )

    def get_preceding_max(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(window)

    initial_watermarks = union_all(
        tables[name].selectExpr(f"'{name}' AS source_table", "max(modified) AS given")
        for name in NAME_COLUMNS
    )
    polls = edits.groupBy("source_table", F.expr("date(poll) AS day"), "poll").agg(
        F.expr("max(modified) FILTER (WHERE NOT deleted) AS newest")
    )
    daily_watermarks = (
        polls.groupBy("source_table", "day")
        .agg(F.expr("max(newest) AS newest"))
        .join(initial_watermarks, "source_table")
        .select(
            "source_table",
            "day",
            F.greatest("given", get_preceding_max("day", "source_table")).alias(
                "overnight"
            ),
        )
    )
    watermarks = polls.join(daily_watermarks, ["source_table", "day"]).select(
        "source_table",
        "poll",
        F.greatest("overnight", get_preceding_max("poll", "source_table", "day")).alias(
            "mark"
        ),
    )

    reason_sql = """CASE WHEN deleted THEN 'deleted' WHEN modified IS NULL THEN 'undated'
        WHEN modified <= mark THEN 'behind_mark' END AS reason"""
    lag_micros = F.when(
        F.col("reason") == "behind_mark", micros_between("modified", "mark")
    )
    return (
        skew_join(edits, watermarks, ["source_table", "poll"])
        .selectExpr("*", reason_sql)
        .filter("reason IS NOT NULL")
        .select(
            "edit_id",
            "source_table",
            "id",
            "reason",
            "mark",
            lag_micros.alias("behind_micros"),
        )
        .distinct()
    )
