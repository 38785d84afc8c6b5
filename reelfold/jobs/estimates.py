"""Approximate jobs that trade a specified amount of accuracy for bounded memory or compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.functions.values import micros_between
from reelfold.jobs.common import FILM_TEXT_COLUMNS, build_analyzer, concat_film_texts
from reelfold.operators import sketches
from reelfold.operators.merging import union_all
from reelfold.operators.skew import skew_join
from reelfold.plans.movies import HAS_KNOWN_ROLE
from reelfold.plans.sync import union_per_entity
from reelfold.search.corpus import extract_token_positions
from reelfold.search.index import TextIndex, columns_to_units
from reelfold.search.similarity import find_similar_documents
from reelfold.sources.store import store
from reelfold.sources.tables import open_source
from reelfold.workspace import create_scratch_folder


def approx_genre_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct actors, writers and directors per genre, merging the HLL sketches for an ``all`` rollup."""
    tables = open_source(spark, data_dir)
    credits = tables["person_film_work"].dropna().filter(HAS_KNOWN_ROLE)
    # Pre-aggregate credits into one sketch per film and role to avoid a many-to-many join with genres.
    film_sketches = sketches.build_hll_sketches(
        credits, ["film_work_id", "role"], "person_id"
    )
    joined = skew_join(
        tables["genre_film_work"].dropna().distinct(), film_sketches, "film_work_id"
    )
    genre_sketches = store(
        sketches.merge_sketches(joined, ["genre_id", "role"]),
        output or create_scratch_folder(spark),
    )
    overall_sketches = sketches.merge_sketches(genre_sketches, ["role"]).withColumn(
        "genre_id", F.lit("all")
    )
    return union_all([genre_sketches, overall_sketches]).select(
        "genre_id", "role", F.hll_sketch_estimate("sketch").alias("people")
    )


def approx_edit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between modified and commit times, to size the sync's look-back window."""
    edits = open_source(spark, data_dir)["catalog_edits"].filter(
        "NOT deleted AND modified IS NOT NULL"
    )
    lags = edits.select(
        "edit_id",
        "source_table",
        micros_between("modified", "committed_at").alias("lag_micros"),
    )
    percentiles = sketches.approx_percentiles(
        lags.distinct(), ["source_table"], "lag_micros", [50, 90, 95, 99]
    )
    return percentiles.selectExpr(
        "source_table", "percentile", "count AS edits", "lag_micros"
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find candidate stop words: tokens with a relative frequency of at least ``share`` in the catalogue's text."""
    tables = open_source(spark, data_dir)
    tokens = extract_token_positions(
        tables["film_work"], FILM_TEXT_COLUMNS, build_analyzer(tables)
    ).filter("NOT is_stop")
    return sketches.find_frequent_values(tokens, "token", share)


def approx_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per film by title and description, for more-like-this lists."""
    tables = open_source(spark, data_dir)
    return find_similar_documents(
        TextIndex.build(
            columns_to_units(concat_film_texts(tables), ["text"]),
            build_analyzer(tables),
        )
    )


def approx_ledger_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the success ledger and use it to identify rows that were definitely never validated."""
    tables = open_source(spark, data_dir)
    key_columns = ["entity", "id"]
    validated = tables["sync_ledger"].filter("ledger = 'success'")
    bloom_filter = store(
        sketches.build_bloom_filter(validated, key_columns),
        output or create_scratch_folder(spark),
    )
    source_keys = union_per_entity(
        spark, lambda entity: tables[entity.root].select("id")
    )
    return sketches.might_contain(bloom_filter, source_keys, key_columns, "maybe_known")
