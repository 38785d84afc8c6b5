"""Naive Bayes genre suggestions based on a film's terms.

Each genre's term distribution is interpolated with the overall distribution (Jelinek-Mercer smoothing). A term
unseen in a genre then contributes zero to its score, so the model is a sparse table and scoring is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.merging import union_all
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.sources.store import load, store
from reelfold.workspace import materialize

# Interpolation weight: the fraction of a film's terms attributed to its genre rather than the background distribution.
GENRE_SHARE = 0.2
# Added to each term's overall count to downweight rare terms, which reflect individual films more than genres.
PRIOR_PSEUDOCOUNT = 20


def train(labels: DataFrame, terms: DataFrame, model_dir: str) -> None:
    """Train on distinct ``labels`` (id, genre_id) and distinct film ``terms`` (id, term), and save the model."""
    store(
        labels.groupBy("genre_id").agg(F.expr("ln(count(*)) AS prior")),
        f"{model_dir}/priors",
    )

    counts = materialize(
        skew_join(terms, labels, "id")
        .groupBy("term", "genre_id")
        .agg(F.expr("count(*) AS together"))
    )
    term_totals = counts.groupBy("term").agg(
        F.expr(f"sum(together) + {PRIOR_PSEUDOCOUNT} AS of_term")
    )
    genre_totals = counts.groupBy("genre_id").agg(F.expr("sum(together) AS of_genre"))
    scale = (
        GENRE_SHARE
        / (1 - GENRE_SHARE)
        * (counts.agg(F.sum("together")).first()[0] or 0)
    )
    evidence = F.log1p(scale * F.expr("together / of_genre / of_term")).alias(
        "evidence"
    )
    weights = skew_join(
        skew_join(counts, term_totals, "term"), genre_totals, "genre_id"
    ).select("term", "genre_id", evidence)
    store(weights, f"{model_dir}/weights")


def suggest_genres(
    films: DataFrame, terms: DataFrame, model_dir: str, k: int = 3
) -> DataFrame:
    """Return each film's top ``k`` genres under the saved model as ``id, rank, genre_id, score``."""
    spark = films.sparkSession
    priors = load(spark, f"{model_dir}/priors")
    evidence = skew_join(
        skew_join(terms, films, "id", "left_semi"),
        load(spark, f"{model_dir}/weights"),
        "term",
    )
    # Genres sharing no term with a film are scored by prior alone, so only the most common can reach its top k.
    most_common_genres = F.lit(get_most_common_genres(priors, k)).cast("array<string>")
    fallback = films.select(
        "id",
        F.explode(most_common_genres).alias("genre_id"),
        F.lit(0.0).alias("evidence"),
    )
    total_evidence = (
        union_all([evidence, fallback])
        .groupBy("id", "genre_id")
        .agg(F.sum("evidence").alias("evidence"))
    )
    scored = skew_join(total_evidence, priors, "genre_id").selectExpr(
        "id", "genre_id", "round(prior + evidence, 9) AS score"
    )
    return top_k(scored, ["id"], [F.desc("score"), "genre_id"], k).select(
        "id", "rank", "genre_id", "score"
    )


def get_most_common_genres(priors: DataFrame, k: int) -> list[str]:
    """Return the ids of the ``k`` genres with the most training films."""
    return [row.genre_id for row in priors.orderBy(F.desc("prior"), "genre_id").take(k)]


def accuracy(suggestions: DataFrame, labels: DataFrame, model_dir: str) -> DataFrame:
    """Compute top-1 accuracy on labelled films, for both the model and a majority-class baseline."""
    most_common_genres = get_most_common_genres(
        load(suggestions.sparkSession, f"{model_dir}/priors"), 1
    )
    top_suggestions = suggestions.filter("rank = 1").selectExpr(
        "id", "genre_id AS suggested"
    )
    is_correct = F.expr("genre_id = suggested")
    is_baseline_correct = F.col("genre_id").isin(most_common_genres)
    per_film = (
        skew_join(labels, top_suggestions, "id")
        .groupBy("id")
        .agg(
            F.count_if(is_correct).alias("right"),
            F.count_if(is_baseline_correct).alias("usual"),
        )
    )
    return per_film.selectExpr(
        "count(*) AS films", "avg(right) AS accuracy", "avg(usual) AS baseline_accuracy"
    )
