"""Graph analytics jobs over the person-film credit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfold.plans.network import CreditGraph, find_duplicate_people
from reelfold.sources.tables import open_source


def credit_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people linked by shared films, to reveal isolated groups in the catalogue."""
    return CreditGraph(open_source(spark, data_dir)).circles()


def credit_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores for films and people, for boosting search results."""
    return CreditGraph(open_source(spark, data_dir)).prominence()


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance in shared films from the most credited person, and who connects them."""
    return CreditGraph(open_source(spark, data_dir)).separation()


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's five most frequent collaborators, for their profile page."""
    return CreditGraph(open_source(spark, data_dir)).collaborators()


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate person records: identical or near-identical names credited on the same film."""
    return find_duplicate_people(open_source(spark, data_dir))
