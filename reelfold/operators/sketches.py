"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# A Bloom filter block is four 64-bit words, and a key sets two bits in each. At 16 keys per block, the
# false positive rate is about 1 in 700.
BLOOM_WORDS = 4
BLOOM_KEYS_PER_BLOCK = 16


def build_hll_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each group's distinct values."""
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_agg(value_col, HLL_PRECISION).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge HyperLogLog sketches by ``group_cols``. A value present in several sketches counts once."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Return the exact ``count`` and an approximate value per group and ``percentile``, within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    summary = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("count"), estimates.alias("found")
    )
    return summary.select(
        *group_cols,
        "count",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "found")).alias(
            "percentile", value_col
        ),
    )


def find_frequent_values(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return values with a relative frequency of at least ``min_support``, with an ``estimate`` and the exact ``total``.

    A single pass builds a sketch whose frequency error is under a quarter of ``min_support``. Every such value
    is therefore reported, and none with a frequency below half of ``min_support``.
    """
    max_tracked = math.ceil(16 / min_support)
    max_reported = math.ceil(2 / min_support)
    summary = df.selectExpr(
        f"approx_top_k({value_col}, {max_reported}, {max_tracked}) AS top",
        f"count({value_col}) AS total",
    )
    estimates = summary.selectExpr(f"inline(top) AS ({value_col}, estimate)", "total")
    return estimates.filter(F.col("estimate") >= 0.75 * min_support * F.col("total"))


def build_bloom_filter(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of about two bytes per key, as a DataFrame with one row per block.

    The filter is built by an aggregation and probed by a join, so it never has to fit on one machine.
    """
    num_blocks = df.count() // BLOOM_KEYS_PER_BLOCK + 1
    word_aggs = [
        F.expr(f"bit_or(mask{word}) AS word{word}") for word in range(BLOOM_WORDS)
    ]
    return (
        _with_bloom_masks(df, key_cols, num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
        .selectExpr("*", f"{num_blocks}L AS blocks")
    )


def might_contain(
    bloom_filter: DataFrame, df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column that is false only for rows whose key is definitely not in the Bloom filter."""
    first_block = bloom_filter.first()
    probes = _with_bloom_masks(
        df, key_cols, first_block.blocks if first_block else 1
    ).join(bloom_filter, "block", "left")
    all_bits_set = " AND ".join(
        f"(word{word} & mask{word}) <=> mask{word}" for word in range(BLOOM_WORDS)
    )
    return probes.select(*df.columns, F.expr(all_bits_set).alias(output_col))


def _with_bloom_masks(
    df: DataFrame, key_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add each key's block and bit masks. One hash selects the block; a second supplies six bits per bit position."""

    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * index}) & 63))"

    masks = [
        f"{bit_mask_sql(2 * word)} | {bit_mask_sql(2 * word + 1)} AS mask{word}"
        for word in range(BLOOM_WORDS)
    ]
    return df.withColumn("_hash", F.xxhash64(*key_cols)).selectExpr(
        "*", f"pmod(_hash, {num_blocks}) AS block", *masks
    )
