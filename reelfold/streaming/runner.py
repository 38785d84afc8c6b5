"""Shared utilities for starting and draining streaming jobs and replaying recorded feeds."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelfold.operators.links import Tables
from reelfold.plans.sync import POLL_SECONDS
from reelfold.sources.tables import SCHEMAS
from reelfold.workspace import materialize, scratch_scope

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that update stored tables from a stream, with checkpoints and state under ``base_path``.

    Spark replays a micro-batch if the query stopped before finishing it, so ``apply`` must be idempotent, even
    after partial runs on the same batch.

    ``state_partitions`` is fixed on first start, and each partition costs one commit per batch. In local mode it
    defaults to the core count. A cluster may start with only a few of its cores, so there it defaults to the
    number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = base_path
        is_local = spark.sparkContext.master.startswith("local")
        default_partitions = (
            spark.sparkContext.defaultParallelism
            if is_local
            else spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        )
        self.state_partitions = state_partitions or int(default_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations. New and updated output rows are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(
        self, stream_df: DataFrame, poll_seconds: int = POLL_SECONDS
    ) -> StreamingQuery:
        """Resume from the checkpoint and poll for new rows every ``poll_seconds`` until stopped."""
        return self._start(stream_df, processingTime=f"{poll_seconds} seconds")

    def drain(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def _start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Materialize the batch so it can be read repeatedly, and in a session with adaptive execution enabled.
            with scratch_scope(self.spark):
                self.apply(materialize(batch_df, self.spark))

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the original value can be restored immediately.
        with _start_lock:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
            self.spark.conf.set(_SHUFFLE_PARTITIONS_CONF, self.state_partitions)
            try:
                return writer.start(checkpointLocation=f"{self.folder}/progress")
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def read_feed(
    spark: SparkSession,
    table_name: str,
    input_path: str,
    max_bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(input_path)
    )


def replay(
    job: StreamJob, tables: Tables, table_name: str, num_batches: int = 3
) -> None:
    """Replay a full recorded feed through ``job`` in several batches, restarting the query between them.

    Rows are assigned to batches at random, so many arrive late and duplicates can land in different batches.
    """
    input_path = f"{job.folder}/inbox"
    batch_expr = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_batches)
    batched_df = materialize(tables[table_name].withColumn("_delivery", batch_expr))
    for batch_index in range(num_batches):
        batched_df.filter(f"_delivery = {batch_index}").drop("_delivery").write.mode(
            "append"
        ).parquet(input_path)
        job.drain(read_feed(job.spark, table_name, input_path))


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated map-side first.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            yield batch.take(
                indexed_keys.group_by(key_cols, use_threads=False)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )
