"""Graph analytics and duplicate detection on the bipartite graph of people and films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.distance import edit_distance
from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.functions.text import plain_text
from reelfold.operators.fuzzy import find_fuzzy_matches
from reelfold.operators.graph import connected_components, pagerank, shortest_paths
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.partners import find_top_partners
from reelfold.operators.sieve import sparse_join
from reelfold.operators.skew import skew_join
from reelfold.sources.tables import PLACEHOLDER
from reelfold.workspace import materialize

# Up to this cast size, comparing names pairwise is cheaper than shuffling one blocking key per character.
MAX_SMALL_CAST_SIZE = 1000


def exclude_placeholder_people(tables: Tables) -> DataFrame:
    """Return all people except placeholders. People with a null name are kept."""
    return tables["person"].filter(~F.col("full_name").eqNullSafe(PLACEHOLDER))


class CreditGraph:
    """Bipartite graph with one edge per non-placeholder person and existing film linked by a credit in any role.

    The algorithms run on 64-bit surrogate keys that preserve id order, which greatly reduces shuffle size.
    """

    def __init__(self, tables: Tables):
        nodes_by_kind = {
            "person": exclude_placeholder_people(tables),
            "film": tables["film_work"],
        }
        nodes = union_all(
            df.selectExpr(f"'{kind}' AS kind", "id")
            for kind, df in nodes_by_kind.items()
        )
        self.nodes = materialize(
            nodes.orderBy("id").withColumn("node", F.monotonically_increasing_id())
        )
        self.people = self.nodes.filter("kind = 'person'")

        films = self.nodes.filter("kind = 'film'").selectExpr(
            "id AS film_work_id", "node AS team"
        )
        people = self.people.selectExpr("id AS person_id", "node AS member")
        credits = skew_join(tables["person_film_work"], people, "person_id")
        self.edges = materialize(
            skew_join(credits, films, "film_work_id")
            .select("member", "team")
            .distinct()
        )

    def circles(self) -> DataFrame:
        """Return each person's connected ``component`` (its minimum person id) and its ``size`` in people."""
        labelled = self.people.join(connected_components(self.edges), "node", "left")
        labelled = materialize(
            labelled.selectExpr(
                "id", "ifnull(component, struct(-1 AS depth, node AS label)) AS circle"
            )
        )
        components = labelled.groupBy("circle").agg(
            F.expr("min(id) AS component"), F.expr("count(*) AS size")
        )
        return skew_join(labelled, components, "circle").drop("circle")

    def prominence(self, iterations: int = 20) -> DataFrame:
        """Return the PageRank ``score`` and ``degree`` of every film and person with at least one edge."""
        return self.nodes.join(pagerank(self.edges, iterations), "node").drop("node")

    def separation(self) -> DataFrame:
        """Return each person's ``distance`` from the most credited person, with the predecessor person and film."""
        source_node = (
            self.edges.groupBy("member")
            .count()
            .orderBy(F.desc("count"), "member")
            .limit(1)
        )
        paths = self._named(
            shortest_paths(self.edges, source_node),
            member="id",
            via_member="via_id",
            via_team="via_film",
        )
        return paths.select("id", "distance", "via_id", "via_film")

    def collaborators(self, top_n: int = 5) -> DataFrame:
        """Return each person's ``top_n`` collaborators by shared films, and their total collaborator count."""
        partners = self._named(
            find_top_partners(self.edges, top_n), member="id", other="other_id"
        )
        return partners.selectExpr(
            "id",
            "rank",
            "other_id",
            "shared AS shared_films",
            "partners AS collaborators",
        )

    def _named(self, df: DataFrame, **id_columns: str) -> DataFrame:
        """Look up the original ids of surrogate keys. ``id_columns`` maps each node column to its output column."""
        for node_col, id_col in id_columns.items():
            df = skew_join(
                df,
                self.nodes.selectExpr(f"node AS {node_col}", f"id AS {id_col}"),
                node_col,
                "left",
            )
        return df


def find_duplicate_people(
    tables: Tables, small_cast: int = MAX_SMALL_CAST_SIZE
) -> DataFrame:
    """Find pairs of people who share a film and whose normalized names are within edit distance 1.

    Names are only compared within a film, however many similar names the catalogue has. Casts of up to
    ``small_cast`` people are compared pairwise; larger casts are blocked on deletion keys instead.
    """
    people = exclude_placeholder_people(tables).select(
        F.col("id").alias("person_id"), plain_text("full_name").alias("word")
    )
    credits = tables["person_film_work"].select("film_work_id", "person_id").dropna()
    credits = pack_ids(credits, "film_work_id", "person_id").distinct()
    cast_df = materialize(
        skew_join(credits, pack_ids(people, "person_id"), "person_id")
    ).filter("word != ''")

    films = pack_ids(
        tables["film_work"].selectExpr("id AS film_work_id"), "film_work_id"
    )
    large_cast_keys = materialize(
        cast_df.groupBy("film_work_id")
        .count()
        .filter(f"count > {small_cast}")
        .drop("count")
    )
    large_cast_films = materialize(
        sparse_join(films, large_cast_keys, "film_work_id", "left_semi")
    )
    small_casts = sparse_join(
        cast_df, large_cast_keys, "film_work_id", "left_anti"
    ).join(films, "film_work_id", "left_semi")
    large_casts = sparse_join(cast_df, large_cast_films, "film_work_id", "left_semi")
    pairs = union_all(
        [_match_names_pairwise(small_casts), _match_names_by_blocking(large_casts)]
    )
    return (
        unpack_ids(
            pairs.filter("edits > 0 OR person_id < other_id"), "person_id", "other_id"
        )
        .groupBy(
            F.expr("least(person_id, other_id) AS id_a"),
            F.expr("greatest(person_id, other_id) AS id_b"),
            "edits",
        )
        .agg(F.expr("count(*) AS shared_films"))
    )


def _select_match_candidates(cast_df: DataFrame) -> DataFrame:
    return cast_df.selectExpr("film_work_id", "word AS match", "person_id AS other_id")


def _match_names_pairwise(cast_df: DataFrame) -> DataFrame:
    # Spark's levenshtein counts a transposition as two edits, so it is only used as a prefilter.
    prefilter = "word <= match AND abs(length(word) - length(match)) <= 1 AND levenshtein(word, match, 2) >= 0"
    candidates = (
        cast_df.join(_select_match_candidates(cast_df), "film_work_id")
        .filter("word != match OR person_id < other_id")
        .filter(prefilter)
    )
    return candidates.withColumn(
        "edits", F.explode(F.array(edit_distance("word", "match")))
    ).filter("edits <= 1")


def _match_names_by_blocking(cast_df: DataFrame) -> DataFrame:
    names = cast_df.select("film_work_id", "word").distinct()
    candidates = names.withColumnRenamed("word", "match")
    matches = find_fuzzy_matches(
        names.withColumn("allowed", F.lit(1)),
        candidates,
        max_edits=1,
        within=["film_work_id"],
    )
    matched_cast = skew_join(
        cast_df, matches.filter("word <= match"), ["film_work_id", "word"]
    )
    return skew_join(
        matched_cast, _select_match_candidates(cast_df), ["film_work_id", "match"]
    )
