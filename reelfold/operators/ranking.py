"""Ranking within groups, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfold.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in the lower bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For a small ``k`` Spark applies the limit in every task before the shuffle, so a skewed group shuffles only
    ``k`` rows per task. From the window group limit threshold upwards, this falls back to ``number_rows``.
    """
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(f"rank <= {k}")
    ranked = number_rows(df, group_cols, order_by, "rank").filter(f"rank <= {k}")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_k_with_total(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the ``top_k`` rows along with each group's ``total`` row count."""
    totals = df.groupBy(*group_cols).agg(F.expr("count(*) AS total"))
    return top_k(df, group_cols, order_by, k).join(totals, list(group_cols))


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "position",
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size. Group keys must not be null.

    A range-partitioned sort spreads the groups over evenly sized partitions. A row's number is its position within
    its group and partition plus the group's row count in earlier partitions, so the only window runs over counts.
    """
    ordered = materialize(
        df.orderBy(*group_cols, *order_by).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    with_partition_id = ordered.withColumn("_slice", F.shiftright("_row", _ROW_BITS))
    partition_sizes = with_partition_id.groupBy(*group_cols, "_slice").agg(
        F.expr("count(*) AS _size"), F.expr("max(_row) AS _last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_sizes.select(
        *group_cols, "_slice", (cumulative_count - F.col("_last")).alias("_shift")
    )
    return with_partition_id.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, F.expr("_row + _shift").alias(output_col)
    )
