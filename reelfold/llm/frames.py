"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfold.operators.ranking import top_k
from reelfold.workspace import materialize

BROADCAST_IDS = 1_000_000
MAX_STRATA = 1_000
# Initial oversampling factor, and the multiplier for each retry when duplicates leave the sample too small.
_OVERDRAW, _REDRAW = 3, 16


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would have a few collisions at ten billion rows."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def apply_preserving_columns(
    rows: DataFrame, input_cols: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that may filter rows and modify ``input_cols``, but cannot add or replace any other column."""
    passthrough = F.struct("*", F.lit(0).alias("_never_empty")).dropFields(*input_cols)
    result = step(rows.select(*input_cols, passthrough.alias("_row")))
    return result.select(
        *(
            name if name in input_cols else F.col("_row")[name].alias(name)
            for name in rows.columns
        )
    )


def filter_documents_by_key(
    documents: DataFrame, key_source: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``document_key`` to ``key``. Broadcast up to ``BROADCAST_IDS`` keys to avoid shuffling text."""
    keys = materialize(key_source.select("key"))
    right_side = F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys
    return documents.join(right_side, document_key() == keys["key"], how)


def stratified_distinct_sample(
    rows: DataFrame, stratum_col: str, size: int
) -> DataFrame:
    """Sample at most ``size`` distinct rows per value of ``stratum_col``, adding its row count as ``population``.

    Rows are selected by content hash, so neither row order nor a large group of duplicates biases the sample,
    and only a bounded number of distinct rows is shuffled.
    """
    populations = materialize(
        rows.groupBy(stratum_col).agg(F.expr("count(*) AS population"))
    )
    strata = populations.take(MAX_STRATA + 1)
    if len(strata) > MAX_STRATA:
        raise ValueError(f"{stratum_col} has more than {MAX_STRATA} values")
    row_hash, num_draws = F.xxhash64(*rows.columns), _OVERDRAW * size
    while True:
        candidates = rows.join(F.broadcast(populations), stratum_col).filter(
            (row_hash / 2.0**64 + 0.5) * F.col("population") <= num_draws
        )
        sample = materialize(
            top_k(candidates.distinct(), [stratum_col], [row_hash], size)
        )
        num_subsampled = sum(population > num_draws for _, population in strata)
        if (
            not num_subsampled
            or sample.filter(f"rank = {size} AND population > {num_draws}").count()
            == num_subsampled
        ):
            return sample.drop("rank")
        num_draws *= _REDRAW
