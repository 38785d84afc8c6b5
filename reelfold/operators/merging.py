"""Unions, deduplication, null-safe key filters and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.ranking import top_k
from reelfold.operators.sieve import should_prefilter, split_by_candidate_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key. Each task deduplicates before the shuffle."""
    return top_k(df, key_cols, [F.desc(column) for column in version_cols], 1).drop(
        "rank"
    )


def semi_join_keys(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``keys``, using null-safe equality."""
    return _filter_by_key(df, keys, key_cols, "left_semi")


def anti_join_keys(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``keys``, using null-safe equality."""
    return _filter_by_key(df, keys, key_cols, "left_anti")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    delete_col: str | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key. Matching rows are replaced entirely; fields are never merged.

    ``changes`` holds one row per key. Where its boolean column ``delete_col`` is true, the key is deleted.
    """
    upserts = changes.filter(~F.col(delete_col)) if delete_col else changes
    return anti_join_keys(target, changes, key_cols).unionByName(
        upserts.select(target.columns)
    )


def _filter_by_key(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    aliased_keys = keys.selectExpr(
        *(f"`{column}` AS `_key_{column}`" for column in key_cols)
    )
    join_condition = F.expr(
        " AND ".join(f"`{column}` <=> `_key_{column}`" for column in key_cols)
    )
    if not should_prefilter(df, keys.select(*key_cols), key_cols):
        return df.join(aliased_keys, join_condition, how)
    candidates, unmatched = split_by_candidate_keys(df, keys, key_cols)
    joined = candidates.join(aliased_keys, join_condition, how)
    return joined.union(unmatched) if how == "left_anti" else joined
