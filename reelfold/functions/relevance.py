"""BM25 scoring, based on Robertson and Zaragoza, "The Probabilistic Relevance Framework" (2009)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75

# Compare scores at this precision so that floating-point summation order cannot affect the ranking.
SCORE_DECIMALS = 6


def idf(doc_count: str, doc_freq: str) -> Column:
    """Return the inverse document frequency of a term found in ``doc_freq`` of ``doc_count`` text units."""
    return F.expr(f"ln(1 + ({doc_count} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))")


def tf_saturation(tf: str, length: str, mean_length: str) -> Column:
    """Return the saturated term frequency, normalized by the length of the text unit."""
    return F.expr(
        f"{K1 + 1}D * {tf} / ({tf} + {K1}D * ({1 - B}D + {B}D * {length} / {mean_length}))"
    )


def ranking_order(score: str, tiebreaker: str) -> list[Column]:
    """Return the sort keys for ranked results: rounded score descending, then ``tiebreaker``."""
    return [F.round(score, SCORE_DECIMALS).desc(), F.col(tiebreaker)]
