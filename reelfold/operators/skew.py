"""Skew handling: keeping tasks balanced when one key, or one file, holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.workspace import count_input_files


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that tolerates heavily skewed join keys in ``rows``.

    Adaptive query execution (AQE) splits a skewed partition over many tasks, but only in a join that reads two
    shuffles of its own and whose partitioning nothing else relies on. An aggregation or another join on the same
    key, upstream or downstream, silently disables this. Joining on the key and its hash gives the join a unique
    partitioning, so it can always be split. A side that is small enough is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # One bit is enough to make the partitioning unique, and unlike a full hash it compresses to almost nothing.
    hash_bit = F.hash(*join_keys).bitwiseAND(1)
    joined = rows.withColumn("_route", hash_bit).join(
        other.withColumn("_route", hash_bit), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition ahead of a fan-out, since AQE would otherwise coalesce the small input into few partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has fewer files than the cluster has cores.

    A large table already has enough files and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if 0 < count_input_files(rows) < num_cores else rows
    )
