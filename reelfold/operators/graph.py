"""Algorithms on a bipartite graph, given as distinct rows of ``member`` and ``team``.

Both columns hold 64-bit node ids from one shared id space. Teams are never expanded into member pairs, so
the cost is linear in team size. Every loop materializes its result, which truncates the lineage and lets the
job survive the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.merging import union_all
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize

NEIGHBOURS_PER_ROW = 1024
CHECKPOINT_INTERVAL = 5


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge; ``component`` is an arbitrary label.

    Each iteration labels every node with the minimum hash of itself and its neighbours, then contracts nodes
    with the same label (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor, so even a long chain needs only O(log n) iterations. On a single
    64-bit integer xxhash64 is a permutation, so there are no hash collisions.
    """
    edges = memberships.selectExpr("member AS low", "team AS high")
    label_history = []
    while not label_history or not edges.isEmpty():
        directed_edges = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        labels = materialize(
            directed_edges.groupBy("node").agg(
                F.expr("least(xxhash64(node), min(xxhash64(neighbour))) AS label")
            )
        )
        for endpoint in ("low", "high"):
            edges = skew_join(
                edges,
                labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
                endpoint,
            )
        edges = edges.selectExpr(
            "least(low_label, high_label) AS low",
            "greatest(low_label, high_label) AS high",
        )
        edges = materialize(edges.filter("low != high").distinct())
        label_history.append(labels)

    # A component is identified by the iteration in which it contracted to a single node, and that node's label.
    components = label_history.pop().selectExpr(
        "node", f"struct({len(label_history)} AS depth, label) AS component"
    )
    while label_history:
        previous_labels = skew_join(
            label_history.pop(),
            components.withColumnRenamed("node", "label"),
            "label",
            "left",
        )
        components = previous_labels.selectExpr(
            "node",
            f"ifnull(component, struct({len(label_history)} AS depth, label)) AS component",
        )
    return components


def pagerank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, degree, score`` after a fixed number of PageRank iterations, treating edges as undirected.

    Adjacency lists are split into rows of about ``NEIGHBOURS_PER_ROW``, so a high-degree node is spread over
    many tasks, and its incoming contributions are partially aggregated in each task before the shuffle.
    """
    directed_edges = memberships.selectExpr(
        "stack(2, member, team, team, member) AS (node, neighbour)"
    )
    degrees = materialize(
        directed_edges.groupBy("node").agg(F.expr("count(*) AS degree"))
    )
    uniform_score = 1 / max(degrees.count(), 1)

    last_block = f"degree DIV {NEIGHBOURS_PER_ROW}"
    directed_edges = skew_join(
        directed_edges,
        degrees.selectExpr("node AS neighbour", "struct(node, degree) AS target"),
        "neighbour",
    )
    adjacency = materialize(
        skew_join(directed_edges, degrees, "node")
        .groupBy(
            "node", F.expr(f"pmod(xxhash64(neighbour), {last_block} + 1) AS block")
        )
        .agg(F.expr("collect_list(target) AS targets"))
    )

    scores = degrees.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr(
            "node",
            "score / degree AS share",
            f"explode(sequence(0, {last_block})) AS block",
        )
        incoming = adjacency.join(contributions, ["node", "block"]).selectExpr(
            "share", "inline(targets)"
        )
        scores = incoming.groupBy("node", "degree").agg(
            ((1 - damping) * uniform_score + damping * F.sum("share")).alias("score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member, distance, via_member, via_team`` for every member reachable from ``sources``.

    Runs a breadth-first search with no depth limit. Ties go to the smallest ``via_member``, then ``via_team``.
    """
    null_predecessor = ["bigint(NULL) AS via_member", "bigint(NULL) AS via_team"]
    levels = [
        materialize(sources.selectExpr("member", "0 AS distance", *null_predecessor))
    ]
    while not levels[-1].isEmpty():
        frontier_edges = skew_join(memberships, levels[-1], "member", "left_semi")
        teams = frontier_edges.groupBy("team").agg(
            F.expr("struct(min(member) AS via_member, team AS via_team) AS way")
        )
        neighbours = (
            skew_join(memberships, teams, "team")
            .groupBy("member")
            .agg(F.expr("min(way) AS way"))
        )
        # An already visited neighbour of the frontier can only be in the current level or the previous one.
        unvisited = neighbours.join(union_all(levels[-2:]), "member", "left_anti")
        levels.append(
            materialize(
                unvisited.selectExpr("member", f"{len(levels)} AS distance", "way.*")
            )
        )
    return union_all(levels)
