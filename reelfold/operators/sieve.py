"""Bloom filter joins that match a minority of a table's keys without shuffling the rest of the table.

A key set that is too large to broadcast is summarised in a Bloom filter of bounded size, which is broadcast
instead. The filter has no false negatives, and the rows that pass it are then joined exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.skew import skew_join
from reelfold.workspace import is_broadcastable

# Maximum number of 64-bit words in a filter. The false positive rate climbs beyond about ten keys per word.
FILTER_WORDS = 1 << 19


def sparse_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``skew_join`` (inner, left, left_semi or left_anti) optimized for when most ``rows`` have no match.

    Either side may be read twice, so both should be materialized or cheap to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    other = other.select(join_keys) if how in ("left_semi", "left_anti") else other
    if not should_prefilter(rows, other, join_keys):
        return skew_join(rows, other, join_keys, how)
    candidates, unmatched = split_by_candidate_keys(rows, other, join_keys)
    joined = skew_join(candidates, other, join_keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def prefilter(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``keys``, without shuffling ``rows``."""
    return (
        split_by_candidate_keys(rows, keys, key)[0]
        if _key_types_match(rows, keys, key) and not is_broadcastable(rows)
        else rows
    )


def should_prefilter(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a join would shuffle a large ``rows`` and ``split_by_candidate_keys`` can avoid that."""
    return (
        _key_types_match(rows, other, key)
        and not is_broadcastable(rows)
        and not is_broadcastable(other)
    )


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches. Null-safe; key types must match."""
    key_hash = f"xxhash64(`{'`, `'.join(key)}`)"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(F.expr(f"{word_index} AS _place")).agg(
            F.expr(f"bit_or({bit_mask}) AS _word")
        )
    )
    might_match = F.expr(f"{word_index} = _place AND (({bit_mask}) | _word) = _word")
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def _key_types_match(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> bool:
    row_types = dict(rows.dtypes)
    key_types = dict(keys.dtypes)
    return all(row_types[name] == key_types[name] for name in key)
