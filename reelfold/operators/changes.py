"""Change detection by ``modified`` timestamp, and propagation of changes through link tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfold.functions.values import timestamp_ntz_literal
from reelfold.operators.links import (
    Link,
    Tables,
    filter_links_by_roots,
    filter_links_by_children,
)
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import prefilter
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize_all

Watermarks = Mapping[str, datetime]


class ForeignKey(NamedTuple):
    """A column ``key`` in the link table ``table`` that references the ``id`` of the table ``target``."""

    table: str
    key: str
    target: str


class ChangeSet(NamedTuple):
    """Changes in a source, materialized so that several document types can share the same scans.

    ``rows``   per table, the ``id`` and ``modified`` of its changed rows
    ``links``  per foreign key, a superset of the link rows that reference a changed row
    """

    rows: Tables
    links: Mapping[ForeignKey, DataFrame]


def is_changed(watermark: datetime | None) -> Column:
    """Test whether ``modified`` is strictly after the watermark, or non-null if there is none. Never null."""
    has_timestamp = F.col("modified").isNotNull()
    return (
        has_timestamp
        if watermark is None
        else has_timestamp & (F.col("modified") > timestamp_ntz_literal(watermark))
    )


def filter_changed_since(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows changed since the watermark. The predicate is pushed down to Parquet and JDBC scans."""
    return df.filter(is_changed(watermark))


def get_max_modified(tables: Tables, table_names: Iterable[str]) -> dict[str, datetime]:
    """Return the maximum ``modified`` of each named table, omitting tables that have none."""
    max_modified = union_all(
        tables[name].selectExpr(f"'{name}' AS name", "max(modified) AS mark")
        for name in table_names
    )
    return {
        name: watermark
        for name, watermark in max_modified.collect()
        if watermark is not None
    }


def materialize_changes(
    tables: Tables,
    watermarks: Mapping[str, datetime | None],
    foreign_keys: Sequence[ForeignKey] = (),
) -> ChangeSet:
    """Build the ``ChangeSet`` for the tables in ``watermarks`` and the given foreign keys, with one scan each."""
    changed_dfs = (
        filter_changed_since(tables[name], watermark).select("id", "modified")
        for name, watermark in watermarks.items()
    )
    changed_rows = dict(zip(watermarks, materialize_all(*changed_dfs)))
    link_dfs = (
        prefilter(tables[table], changed_rows[target].selectExpr(f"id AS {key}"), [key])
        for table, key, target in foreign_keys
    )
    return ChangeSet(changed_rows, dict(zip(foreign_keys, materialize_all(*link_dfs))))


def find_affected_ids(
    tables: Tables, root: str, links: Sequence[Link], changed_rows: Tables
) -> DataFrame:
    """Return the distinct ids of the roots that changed or that link to a changed child.

    ``changed_rows`` holds each table's changed rows. A union of semi joins allows predicate pushdown to every
    table's scan, which an OR across the joined tables would not.
    """
    affected_links = [
        filter_links_by_children(tables[link.table], link, changed_rows[link.child])
        for link in links
    ]
    return union_all(
        df.select("id") for df in [changed_rows[root], *affected_links]
    ).distinct()


def find_ids_without_timestamp(
    tables: Tables, root: str, links: Sequence[Link]
) -> DataFrame:
    """Return the ids of roots that polling misses because neither they nor any child has a ``modified`` value."""
    null_modified_ids = undetectable_ids = (
        tables[root].filter("modified IS NULL").select("id")
    )
    for link in links:
        pairs = filter_links_by_roots(tables, link, null_modified_ids).selectExpr(
            f"{link.root_key} AS root_id", f"{link.child_key} AS id"
        )
        timestamped_pairs = skew_join(
            pairs,
            prefilter(filter_changed_since(tables[link.child], None), pairs, ["id"]),
            "id",
            "left_semi",
        )
        undetectable_ids = undetectable_ids.join(
            timestamped_pairs.selectExpr("root_id AS id").distinct(), "id", "left_anti"
        )
    return undetectable_ids


def get_change_reasons(
    tables: Tables, root: str, links: Sequence[Link], watermarks: Watermarks
) -> DataFrame:
    """Return each affected root with ``self_changed`` and a distinct ``changed_<child>`` count per link."""
    reasons = tables[root].select(
        "id", is_changed(watermarks.get(root)).alias("self_changed")
    )
    count_cols = [f"changed_{link.child}" for link in links]
    for link, count_col in zip(links, count_cols):
        pairs = filter_links_by_children(
            tables[link.table],
            link,
            filter_changed_since(tables[link.child], watermarks.get(link.child)),
        )
        reasons = reasons.join(
            pairs.groupBy("id").agg(F.count_distinct("child_id").alias(count_col)),
            "id",
            "left",
        )
    return reasons.fillna(0, count_cols).filter(
        " OR ".join(["self_changed", *(f"{count_col} > 0" for count_col in count_cols)])
    )
