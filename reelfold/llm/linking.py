"""Resolve buckets of candidate duplicates into one row per item, with its duplicate class and link count.

Exact duplicates are first collapsed into *nodes*. Each bucket of nodes is then split into bounded *tiles*, and each
tile is compared in one matrix multiplication. A tile emits only per-node link counts and a spanning forest, so output
grows with the number of nodes in each tile rather than the number of pairs. Large groups of near duplicates skip
comparison: members close enough to the centre provably form a *clique*, so their links are counted directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.llm.batches import map_batches, iter_sorted_groups, to_numpy
from reelfold.operators.graph import connected_components
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize

EDGES_PER_TASK = 1_000_000
_ROWS_PER_BATCH = 10_000

# Roles in the ``standing`` column. A HOST is compared with every bucket member; other roles skip same-role pairs.
MEMBER_ROLES = HOST, GUEST, IN_CLIQUE = 0, 1, 2

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Deduplicate on non-null ``fingerprint``, keeping the minimum ``id`` and adding ``copies`` and a unique ``node``."""
    passthrough_aggs = [
        F.first(name).alias(name)
        for name in items.columns
        if name not in ("id", "fingerprint")
    ]
    nodes = items.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = nodes.agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS copies"), *passthrough_aggs
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def assign_tiles(members: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Assign each bucket's ``node, load, standing`` rows to tiles, returning the bucket keys and ``tile, side, node``.

    The members of each role are hashed into blocks with a total ``load`` of about 1. A tile pairs two blocks
    (sides -1 and 1) or a block with itself (side 0). Each pair that needs comparing is covered by exactly one tile.
    """
    block_counts_sql = ", ".join(
        f"ceil(sum(if(standing = {role}, load, 0)))" for role in MEMBER_ROLES
    )
    sizes = members.groupBy(*bucket).agg(
        F.expr(f"array({block_counts_sql}) AS blocks"), F.expr("count(*) AS members")
    )
    # Block n of a role has the id 3 * n + role.
    paired_sql = f"""flatten(transform(blocks, (count, theirs) ->
        if(count > 0 AND (theirs != standing OR theirs = {HOST}), sequence(theirs, 3 * count - 1, 3), array())))"""
    assignments = skew_join(members, sizes.filter("members > 1"), bucket).selectExpr(
        *bucket,
        "node",
        "3 * pmod(xxhash64(node), blocks[standing]) + standing AS block",
        f"explode({paired_sql}) AS other",
    )
    tile_sql = "shiftleft(least(block, other), 32) + greatest(block, other) AS tile"
    return assignments.selectExpr(
        *bucket, tile_sql, "int(sign(block - other)) AS side", "node"
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    func: Callable[[pa.RecordBatch], np.ndarray],
    names: list[str],
) -> DataFrame:
    """Map each bounded-size group, sorted by ``sort_col``, to an integer matrix with the columns ``names``.

    Most groups have only two or three rows, so they are streamed to Python in batches rather than individually.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for group in iter_sorted_groups(batches, keys):
            buffer.append(func(group))
            count += len(buffer[-1]) + 1
            if count >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.concatenate(buffer).T), names=names)
                buffer, count = [], 0
        if buffer:
            yield pa.record_batch(list(np.concatenate(buffer).T), names=names)

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to compare.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, sort_col
    )
    return map_batches(
        sorted_rows, process_partition, ", ".join(f"{name} bigint" for name in names)
    )


def link_tiles(
    tiled_nodes: DataFrame, bucket: Sequence[str], compare: Comparison
) -> DataFrame:
    """Return ``node, links, id, root`` for each node that has links within a tile.

    ``tiled_nodes`` is the output of ``assign_tiles`` joined to the nodes, and ``compare`` returns the boolean
    adjacency matrix between two sides. ``links`` counts every exact duplicate of each neighbour, and ``root`` is the
    minimum id reachable within the tile. A tile with an empty side has no links.
    """
    no_links = np.empty((0, 4), np.int64)

    def link_tile(tile: pa.RecordBatch) -> np.ndarray:
        sides = to_numpy(tile["side"])
        if sides[0] == sides[-1] != 0:
            return no_links
        split = int((sides < 0).sum())
        adjacency = (
            compare(tile.slice(0, split), tile.slice(split))
            if split
            else np.triu(compare(tile, tile), 1)
        )
        if not adjacency.any():
            return no_links
        nodes, ids, copies = (to_numpy(tile[name]) for name in ("node", "id", "copies"))
        left, right = (
            endpoints.astype(np.int32) for endpoints in np.nonzero(adjacency)
        )
        right += split
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        return np.column_stack(
            [nodes, link_counts, ids, min_per_component(ids, left, right)]
        )[link_counts > 0]

    return materialize(
        map_groups(
            tiled_nodes,
            [*bucket, "tile"],
            "side",
            link_tile,
            ["node", "links", "id", "root"],
        )
    )


def link_cliques(members: DataFrame, clique_keys: Sequence[str]) -> DataFrame:
    """Return rows in the ``link_tiles`` schema for clique members (``node, id, copies``), without comparing them."""
    totals = members.groupBy(*clique_keys).agg(
        F.expr("sum(copies) AS total"), F.expr("min(id) AS root")
    )
    return skew_join(members, totals, clique_keys).selectExpr(
        "node", "total - copies AS links", "id", "root"
    )


def min_per_component(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each index's connected component, given edges from ``left`` to ``right``."""
    parent = np.arange(len(values), dtype=left.dtype)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    min_values = values.copy()
    np.minimum.at(min_values, parent, values)
    return min_values[parent]


def assign_duplicate_classes(
    items: DataFrame, nodes: DataFrame, links: DataFrame, named_by: str = "id"
) -> DataFrame:
    """Return each item's ``named_by`` column and ``n_links, class_id, kept``. Null fingerprints are singletons."""
    nodes = nodes.select("fingerprint", "node", "id", "copies").join(
        merge_tiles(links), "node", "left"
    )
    nodes = nodes.selectExpr(
        "fingerprint",
        "copies - 1 + ifnull(links, 0) AS n_links",
        "ifnull(root, id) AS root",
    )
    return skew_join(items, nodes, "fingerprint", "left").selectExpr(
        named_by,
        "ifnull(n_links, 0) AS n_links",
        "ifnull(root, id) AS class_id",
        "ifnull(root = id, true) AS kept",
    )


def merge_tiles(links: DataFrame) -> DataFrame:
    """Merge per-tile results into ``node, links, root``: each linked node's total links and minimum reachable id.

    Each tile has already resolved its nodes to local roots, so only cross-tile edges remain: those between the
    different roots of one node. A class contained in a single tile or clique has none.
    """
    merged = materialize(
        links.groupBy("node").agg(
            F.expr("sum(links) AS links"), F.expr("min(root) AS id")
        )
    )
    cross_tile_edges = (
        links.select("node", "root")
        .join(merged, "node")
        .filter("id != root")
        .select("id", "root")
    )
    roots = _least_reachable(materialize(cross_tile_edges.distinct()))
    return skew_join(merged, roots, "id", "left").selectExpr(
        "node", "links", "ifnull(root, id) AS root"
    )


def _least_reachable(edges: DataFrame) -> DataFrame:
    """Return ``id, root`` for every edge endpoint, where ``root`` is the minimum id in its connected component.

    Up to ``EDGES_PER_TASK`` edges are processed in a single task to avoid a shuffle. Both paths return the same rows.
    """
    if edges.count() > EDGES_PER_TASK:
        components = materialize(connected_components(edges.toDF("member", "team")))
        roots = components.groupBy("component").agg(F.expr("min(node) AS root"))
        return skew_join(components, roots, "component").selectExpr(
            "node AS id", "root"
        )

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.column_stack([to_numpy(column) for column in batch.columns])
            for batch in batches
        ]:
            ids, indices = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            yield pa.record_batch(
                [ids, min_per_component(ids, indices[::2], indices[1::2])],
                names=["id", "root"],
            )

    return map_batches(edges.coalesce(1), find_roots, "id bigint, root bigint")
