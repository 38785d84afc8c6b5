"""Streaming jobs that compute monitoring metrics for the edit feed.

Edits are counted no matter how late they arrive, so there is no watermark and state grows without bound. Use
the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfold.functions.values import period_start
from reelfold.operators.merging import union_all, anti_join_keys
from reelfold.plans.edits import ROW_KEY
from reelfold.plans.sync import POLL_SECONDS
from reelfold.sources.store import StoredTable
from reelfold.streaming.runner import StreamJob, deduplicate_stream
from reelfold.workspace import materialize


class EditWindowStream(StreamJob):
    """Counts edits, deletes and distinct rows per source table in tumbling windows of ``seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        seconds: int = POLL_SECONDS,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, base_path, state_partitions)
        self.seconds = seconds
        schema = (
            "window_start timestamp_ntz, source_table string, edits bigint, deletes bigint, rows_touched bigint, "
            "max_modified timestamp_ntz"
        )
        self.windows = StoredTable(
            spark, f"{base_path}/windows", schema, ["window_start", "source_table"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_key = self.windows.key
        windowed = stream_df.withColumn(
            "window_start", period_start("committed_at", self.seconds)
        )
        # Streaming does not support distinct counts, so deduplicate edits and rows before counting them.
        distinct_edits = deduplicate_stream(
            windowed.select(*window_key, "edit_id", "deleted", "modified"), ["edit_id"]
        )
        distinct_rows = deduplicate_stream(
            windowed.select(*window_key, "id"), [*window_key, "id"]
        )
        return (
            union_all([distinct_edits, distinct_rows])
            .groupBy(*window_key)
            .agg(
                F.expr("count(edit_id) AS edits"),
                F.expr("count_if(deleted) AS deletes"),
                F.expr("count(id) AS rows_touched"),
                F.expr("max(modified) AS max_modified"),
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.windows.upsert(batch_df)


class EditBurstStream(StreamJob):
    """Sessionizes each row's edits into bursts in which consecutive edits are at most ``gap_seconds`` apart.

    Edits are pre-aggregated into tumbling windows (``cells``) as long as the gap, so a window never spans two
    bursts. The windows are then merged into bursts; even a hot key has only one window per gap interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        gap_seconds: int = POLL_SECONDS,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, base_path, state_partitions)
        self.gap_seconds = gap_seconds
        schema = (
            "source_table string, id string, first_at timestamp_ntz, last_at timestamp_ntz, edits bigint, "
            "last_edit_id bigint, ends_deleted boolean"
        )
        self.cells = StoredTable(
            spark,
            f"{base_path}/cells",
            f"{schema}, cell timestamp_ntz",
            [*ROW_KEY, "cell"],
        )
        self.bursts = StoredTable(
            spark, f"{base_path}/bursts", schema, [*ROW_KEY, "first_at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        edits = deduplicate_stream(
            stream_df.select(*ROW_KEY, "edit_id", "committed_at", "deleted"),
            ["edit_id"],
        )
        single_edit_runs = edits.selectExpr(
            *ROW_KEY,
            "committed_at AS first_at",
            "committed_at AS last_at",
            "1 AS edits",
            "edit_id AS last_edit_id",
            "deleted AS ends_deleted",
        )
        return _merge_edit_runs(
            single_edit_runs.withColumn(
                "cell", period_start("first_at", self.gap_seconds)
            ),
            "cell",
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.cells.upsert(batch_df)
        affected_keys = batch_df.select(ROW_KEY).distinct()
        window_spec = Window.partitionBy(*ROW_KEY).orderBy("cell")
        gap = F.col("first_at") - F.lag("last_at").over(window_spec)
        sessionized = (
            self.cells.read(keys=affected_keys)
            .withColumn("breaks", gap > F.expr(f"INTERVAL {self.gap_seconds} SECONDS"))
            .withColumn("burst", F.count_if("breaks").over(window_spec))
        )
        bursts = materialize(_merge_edit_runs(sessionized, "burst"))
        self.bursts.upsert(
            bursts,
            remove=anti_join_keys(
                self.bursts.read(keys=affected_keys), bursts, self.bursts.key
            ),
        )


def _merge_edit_runs(runs: DataFrame, group_col: str) -> DataFrame:
    """Aggregate runs of edits into one run per row key and ``group_col`` value."""
    last_edit_expr = "max(struct(last_at, last_edit_id, ends_deleted))"
    merged = runs.groupBy(*ROW_KEY, group_col).agg(
        F.expr("min(first_at) AS first_at"),
        F.expr("sum(edits) AS edits"),
        F.expr(f"{last_edit_expr} AS last"),
    )
    return merged.select(*ROW_KEY, group_col, "first_at", "edits", "last.*")
