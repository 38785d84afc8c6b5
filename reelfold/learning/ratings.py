"""Film rating prediction from genres, credits and text.

Each trait (a categorical value such as a genre or a director) is target-encoded as the smoothed mean deviation
of its training films' ratings from the global mean. Encodings are kept in a table because their cardinality grows
with the number of people. A linear regression is fitted on each film's mean encoding per feature kind.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.functions.text import tokens
from reelfold.learning.common import fit_linear, load_linear_score
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import prefilter
from reelfold.operators.skew import skew_join, ensure_parallelism
from reelfold.plans.movies import HAS_KNOWN_ROLE, ROLES
from reelfold.sources.store import load, store
from reelfold.workspace import materialize

FEATURE_KINDS = ("genre", *ROLES, "word")
LOWEST, HIGHEST = 0.0, 10.0

# Smoothing strength: each trait is encoded as if it had this many extra films rated at the global mean.
SHRINKAGE = 3


def train(films: DataFrame, tables: Tables, model_dir: str) -> None:
    """Train on only the ratings in ``films``, and save the model under ``model_dir``."""
    global_mean = store(
        films.selectExpr(f"ifnull(avg(rating), {(LOWEST + HIGHEST) / 2}D) AS mean"),
        f"{model_dir}/mean",
    )
    films = pack_ids(
        films.withColumn("label", F.col("rating") - global_mean.first().mean), "id"
    )
    traits = materialize(
        _explode_traits(films, tables).select("id", "kind", "trait", "label")
    )
    trait_stats = traits.groupBy("trait").agg(
        F.expr("sum(label) AS total"), F.expr("count(*) AS films")
    )
    trait_stats = store(trait_stats, f"{model_dir}/effects")

    # Leave-one-out encoding: exclude each film's own rating to avoid target leakage and match how new films are scored.
    shared_traits = skew_join(traits, trait_stats.filter("films > 1"), "trait")
    leave_one_out_stats = shared_traits.selectExpr(
        "id", "kind", "total - label AS total", "films - 1 AS films"
    )
    training_data = materialize(
        _build_features(films.select("id", "label"), leave_one_out_stats)
    )
    fit_linear(
        LinearRegression(regParam=0.01),
        training_data,
        FEATURE_KINDS,
        f"{model_dir}/weights",
    )


def predict_ratings(films: DataFrame, tables: Tables, model_dir: str) -> DataFrame:
    """Score films with the saved model, returning ``id, rating, predicted_rating`` and ``baseline`` (training mean)."""
    spark = films.sparkSession
    films = pack_ids(films, "id")
    trait_stats = skew_join(
        _explode_traits(films, tables), load(spark, f"{model_dir}/effects"), "trait"
    )
    baseline = F.lit(load(spark, f"{model_dir}/mean").first().mean)
    prediction = baseline + load_linear_score(spark, f"{model_dir}/weights")
    clipped = F.least(F.greatest(prediction, F.lit(LOWEST)), F.lit(HIGHEST)).alias(
        "predicted_rating"
    )
    return unpack_ids(_build_features(films, trait_stats), "id").select(
        "id", "rating", clipped, baseline.alias("baseline")
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and the baseline over films with a valid rating."""
    return predictions.filter(F.col("rating").between(LOWEST, HIGHEST)).selectExpr(
        "count(*) AS films",
        "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
        "sqrt(avg(pow(baseline - rating, 2))) AS baseline_rmse",
    )


def _explode_traits(films: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per film and distinct trait, with its ``kind`` and ``trait`` hash. Film ids must be packed."""
    credits = tables["person_film_work"].filter(HAS_KNOWN_ROLE)
    links = [
        tables["genre_film_work"].selectExpr(
            "film_work_id AS id", "'genre' AS kind", "genre_id AS value"
        ),
        credits.selectExpr("film_work_id AS id", "role AS kind", "person_id AS value"),
    ]
    trait_hash = F.xxhash64("kind", "value")
    candidate_links = prefilter(
        pack_ids(union_all(links).dropna(), "id"), films, ["id"]
    )
    link_traits = skew_join(
        candidate_links.select("id", "kind", trait_hash.alias("trait")).distinct(),
        films,
        "id",
    )
    words = F.explode(
        F.array_distinct(tokens(F.concat_ws(" ", "title", "description")))
    )
    word_traits = ensure_parallelism(films).select(
        "*", F.lit("word").alias("kind"), words.alias("value")
    )
    return union_all(
        [link_traits, word_traits.withColumn("trait", trait_hash).drop("value")]
    )


def _build_features(films: DataFrame, trait_stats: DataFrame) -> DataFrame:
    mean_encodings = [
        F.expr(
            f"avg(total / (films + {SHRINKAGE})) FILTER (WHERE kind = '{kind}') AS {kind}"
        )
        for kind in FEATURE_KINDS
    ]
    return films.join(
        trait_stats.groupBy("id").agg(*mean_encodings), "id", "left"
    ).fillna(0.0, list(FEATURE_KINDS))
