"""Learning to rank: rerank the films shown for a search, using click data."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfold.learning.common import fit_linear, load_linear_score
from reelfold.operators.skew import skew_join
from reelfold.search.index import TextIndex
from reelfold.search.log_analysis import (
    pair_scores,
    rerank_position,
    explode_impressions,
)
from reelfold.workspace import run_concurrently, materialize

FEATURES = (
    "title_score",
    "title_share",
    "best_title",
    "fuzzy_score",
    "fuzzy_share",
    "best_fuzzy",
    "log_place",
    "rating",
    "unrated",
)


def examples(
    search_log: DataFrame, films: DataFrame, title_index: TextIndex
) -> DataFrame:
    """Build one row of ``FEATURES`` per impression (request and film shown). No feature uses click data.

    A user chooses among the films of a single request, so every feature is mean-centred per request.
    """
    impressions = materialize(explode_impressions(search_log))
    scorers = [
        partial(pair_scores, title_index, impressions, "title", fuzzy)
        for fuzzy in (False, True)
    ]
    ratings = films.selectExpr(
        "id", "if(rating BETWEEN 0 AND 10, rating, NULL) AS rating"
    )
    df = skew_join(impressions, ratings, "id", "left").selectExpr(
        "*", "ln(place) AS log_place", "double(rating IS NULL) AS unrated"
    )
    for match_type, scores in zip(
        ("title", "fuzzy"), run_concurrently(search_log.sparkSession, scorers)
    ):
        df = skew_join(
            df,
            scores.withColumnRenamed("score", f"{match_type}_score"),
            ["query_text", "id"],
            "left",
        )

    request_window = Window.partitionBy("request_id")
    for match_type in ("title", "fuzzy"):
        score = F.expr(f"round(ifnull({match_type}_score, 0), 6)")
        share = F.coalesce(
            F.try_divide(score, F.max(score).over(request_window)), F.lit(0.0)
        )
        df = df.withColumns(
            {
                f"{match_type}_score": score,
                f"{match_type}_share": share,
                f"best_{match_type}": (share == 1).cast("double"),
            }
        )
    centred_features = [
        (F.col(name) - F.avg(name).over(request_window)).alias(name)
        for name in FEATURES
    ]
    return df.select(
        "request_id", "requested_at", "id", "place", "opened", *centred_features
    ).fillna(0.0, list(FEATURES))


def train(examples_df: DataFrame, model_dir: str) -> None:
    """Fit and save a logistic regression on the ``examples`` of requests with a clicked result."""
    clicked_requests = examples_df.join(
        examples_df.filter("opened").select("request_id"), "request_id", "left_semi"
    )
    training_df = materialize(
        clicked_requests.selectExpr("double(opened) AS label", *FEATURES)
    )
    fit_linear(
        LogisticRegression(regParam=0.002, maxIter=30),
        training_df,
        FEATURES,
        f"{model_dir}/weights",
    )


def rerank(examples_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``score`` to ``examples``, and each film's resulting ``rank`` within its request."""
    scored = examples_df.withColumn(
        "score",
        F.round(load_linear_score(examples_df.sparkSession, f"{model_dir}/weights"), 9),
    )
    return scored.withColumn("rank", rerank_position([F.desc("score"), F.col("id")]))


def quality(reranked: DataFrame) -> DataFrame:
    """Compute the mean reciprocal rank (MRR) of clicked films, for both the model's order and the original order."""
    return reranked.filter("opened").selectExpr(
        "count(*) AS judged", "avg(1 / rank) AS mrr", "avg(1 / place) AS mrr_shown"
    )
