"""Many-to-many links between a root table and its children."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelfold.functions.ids import pack_ids
from reelfold.operators.sieve import prefilter, sparse_join
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Link:
    """A link table whose foreign keys ``root_key`` and ``child_key`` reference the ``id`` of a root and a child.

    ``polled`` controls whether a polling sync rebuilds a root when one of these children changes. ``unused`` lists
    child columns that no document needs, so that an incremental run does not copy them.
    """

    table: str
    root_key: str
    child: str
    child_key: str
    polled: bool = True
    unused: tuple[str, ...] = ()


def filter_links_by_roots(tables: Tables, link: Link, roots: DataFrame) -> DataFrame:
    """Return the link rows that reference one of ``roots``."""
    return sparse_join(
        tables[link.table],
        roots.selectExpr(f"id AS {link.root_key}"),
        link.root_key,
        "left_semi",
    )


def filter_links_by_children(
    link_rows: DataFrame, link: Link, children: DataFrame
) -> DataFrame:
    """Return the root ``id`` and ``child_id`` of each link row that references one of ``children``."""
    pairs = link_rows.selectExpr(
        f"{link.root_key} AS id", f"{link.child_key} AS child_id"
    )
    return sparse_join(
        pairs.filter("id IS NOT NULL"),
        children.selectExpr("id AS child_id"),
        "child_id",
        "left_semi",
    )


def join_children(
    tables: Tables, root: str | None, link: Link, keep_dangling: bool = False
) -> DataFrame:
    """Return ``root_id``, link columns and child columns for each link of an existing root. Both ids are packed.

    Without ``root``, links to missing roots are kept too, for callers that join to the roots anyway.
    With ``keep_dangling``, links to missing children are kept, with nulls in the child columns.
    """
    link_rows = pack_ids(
        tables[link.table].filter(f"{link.root_key} IS NOT NULL"),
        link.root_key,
        link.child_key,
    )
    if root:
        roots = pack_ids(tables[root], "id").selectExpr(f"id AS {link.root_key}")
        link_rows = skew_join(link_rows, roots, link.root_key, "left_semi")
    children = pack_ids(tables[link.child], "id").selectExpr(
        "*", f"id AS {link.child_key}"
    )
    joined = skew_join(
        link_rows, children, link.child_key, "left" if keep_dangling else "inner"
    )
    return joined.withColumnRenamed(link.root_key, "root_id").drop(link.child_key)


def prune_tables(
    tables: Tables,
    root: str,
    links: Sequence[Link],
    root_ids: DataFrame,
    link_overrides: Tables | None = None,
) -> Tables:
    """Filter the tables to the roots in ``root_ids``, all of their links, and a superset of their children.

    Pass distinct, materialized ``root_ids``. The large tables are then scanned but never shuffled in full.
    ``link_overrides`` may map a table name to a subset of these roots' links to use instead of all of them.
    """
    link_overrides = link_overrides or {}
    roots, *pruned_links = materialize_all(
        sparse_join(tables[root], root_ids, "id", "left_semi"),
        *(
            (
                link_overrides[link.table]
                if link.table in link_overrides
                else filter_links_by_roots(tables, link, root_ids)
            )
            for link in links
        ),
    )
    pruned_tables = {root: roots}
    for link, link_rows in zip(links, pruned_links):
        pruned_tables[link.table] = link_rows
        pruned_tables[link.child] = prefilter(
            tables[link.child], link_rows.selectExpr(f"{link.child_key} AS id"), ["id"]
        )
    return ChainMap(pruned_tables, tables)
