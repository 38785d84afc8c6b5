"""Exact top-k co-occurrence per member in a bipartite graph, without expanding large teams into pairs.

Members with the same largest teams have the same partners through those teams. A member's large teams, in
descending size order, therefore form a *path*, and partners are computed once per path prefix for all members
that share it. A team that holds a third of all rows is first on each of its members' paths and is read only once.
Paths have no fixed length. The nth step costs as much as joining n members to that team individually, so a path
is extended while at least n members share the prefix. The remaining memberships are joined directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize, materialize_all

MAX_SMALL_TEAM_SIZE = 32
MEMBERS_PER_BLOCK = 256


def find_top_partners(
    memberships: DataFrame, k: int, max_small_team_size: int = MAX_SMALL_TEAM_SIZE
) -> DataFrame:
    """Return ``member, rank, other, shared, partners`` from distinct rows of ``member`` and ``team``.

    Lists the ``k`` partners that share the most teams with each member, breaking ties by ascending ``other``.
    ``partners`` is the member's total number of distinct partners. ``max_small_team_size`` affects only performance.
    """
    team_sizes = memberships.groupBy("team").agg(F.expr("count(*) AS size"))
    sized_memberships = materialize(
        skew_join(memberships, team_sizes, "team").filter("size > 1")
    )
    prefixes = materialize(
        _build_path_prefixes(sized_memberships.filter(f"size > {max_small_team_size}"))
    )
    path_partners, direct_partners = materialize_all(
        _count_path_partners(prefixes, sized_memberships),
        _count_direct_partners(prefixes, sized_memberships),
    )

    # Count each partner once: at the first team on the path that contains them, or else as a direct partner.
    new_partner_counts = (
        path_partners.filter("shared = 1")
        .groupBy("path")
        .agg(F.expr("count(*) AS partners"))
    )
    partial_counts = [
        skew_join(prefixes, new_partner_counts, "path").selectExpr(
            "member", "partners - if(rank = 1, 1, 0) AS partners"
        ),
        direct_partners.filter("NOT on_path").selectExpr("member", "1 AS partners"),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("member")
        .agg(F.expr("sum(partners) AS partners"))
    )

    # A partner's count is exact at the last shared team and is never an overestimate. A member's top k are thus
    # among the top k + 1 of some prefix (which may include the member) or among the direct partners.
    order_by = [F.desc("shared"), "other"]
    candidates = [
        skew_join(
            prefixes.select("member", "path"),
            top_k(path_partners, ["path"], order_by, k + 1),
            "path",
        ),
        top_k(direct_partners, ["member"], order_by, k),
    ]
    pairs = (
        union_all(candidates)
        .groupBy("member", "other")
        .agg(F.expr("max(shared) AS shared"))
    )
    return top_k(pairs.filter("other != member"), ["member"], order_by, k).join(
        totals, "member"
    )


def _build_path_prefixes(large_team_memberships: DataFrame) -> DataFrame:
    """Return the memberships on a path, with their ``rank`` on it and the ``path`` prefix up to that rank."""
    largest_first = Window.partitionBy("member").orderBy(F.desc("size"), "team")
    cumulative_cols = {
        "rank": F.row_number().over(largest_first),
        "prefix": F.bit_xor(F.xxhash64("team")).over(largest_first),
    }
    ranked = materialize(large_team_memberships.withColumns(cumulative_cols))
    frequent_prefixes = ranked.groupBy("prefix", "rank").count().filter("count >= rank")
    path_memberships = skew_join(
        ranked, frequent_prefixes, ["prefix", "rank"], "left_semi"
    ).drop("prefix")
    return path_memberships.withColumn(
        "path", F.collect_list("team").over(largest_first)
    )


def _count_path_partners(
    prefixes: DataFrame, sized_memberships: DataFrame
) -> DataFrame:
    """Return ``path, other, shared``: each member of a path's last team, and how many of the path's teams they are in."""
    candidates = _join_team_members(
        prefixes.select("path", "team", "size").distinct(), sized_memberships
    )
    shared_teams = _filter_by_membership(
        candidates.selectExpr("path", "other", "explode(path) AS team"),
        sized_memberships,
    )
    return shared_teams.groupBy("path", "other").agg(F.expr("count(*) AS shared"))


def _count_direct_partners(
    prefixes: DataFrame, sized_memberships: DataFrame
) -> DataFrame:
    """Return ``member, other, shared, on_path`` for partners from teams that are not on the member's path."""
    pair_cols = ["member", "other"]
    off_path_pairs = _join_team_members(
        sized_memberships.join(prefixes, ["member", "team"], "left_anti"),
        sized_memberships,
    ).filter("other != member")
    off_path_counts = off_path_pairs.groupBy(*pair_cols).agg(
        F.expr("count(*) AS shared")
    )
    on_path_pairs = _filter_by_membership(
        skew_join(off_path_counts, prefixes.select("member", "team"), "member"),
        sized_memberships,
    )
    total_counts = on_path_pairs.groupBy(*pair_cols).agg(
        F.expr("max(shared) + count(*) AS in_all")
    )
    return off_path_counts.join(total_counts, pair_cols, "left").selectExpr(
        *pair_cols, "ifnull(in_all, shared) AS shared", "in_all IS NOT NULL AS on_path"
    )


def _join_team_members(df: DataFrame, sized_memberships: DataFrame) -> DataFrame:
    """Join each row to every member (``other``) of its team. Large teams are salted into blocks."""
    last_block = f"size DIV {MEMBERS_PER_BLOCK}"
    members = sized_memberships.selectExpr(
        "team", f"pmod(xxhash64(member), {last_block} + 1) AS block", "member AS other"
    )
    return skew_join(
        df.selectExpr("*", f"explode(sequence(0, {last_block})) AS block"),
        members,
        ["team", "block"],
    )


def _filter_by_membership(df: DataFrame, sized_memberships: DataFrame) -> DataFrame:
    """Return the rows where ``other`` is a member of ``team``."""
    return skew_join(
        df,
        sized_memberships.selectExpr("team", "member AS other"),
        ["team", "other"],
        "left_semi",
    )
