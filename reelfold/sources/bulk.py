"""Deliver documents to an external store, as bulk action files or as requests sent from the executors."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from http import HTTPStatus
from itertools import islice
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.sources.store import SUCCESS_MARKER_OPTIONS, OutputFolder
from reelfold.workspace import get_file_system

# Takes an index name and (id, JSON document) pairs, and returns None (success) or a rejection reason for each.
# A None document is a delete, which succeeds whether or not the id exists.
# A receiver raises OSError when the store is unreachable, and must be idempotent.
Receiver = Callable[[str, Sequence[tuple[str, str | None]]], Sequence[str | None]]

RETRY_DELAYS = (0.1, 0.4, 1.6, 6.4, 10.0)


def is_transient(status: int) -> bool:
    """Return whether a request that failed with this HTTP status may succeed on retry."""
    retryable_client_errors = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        status in retryable_client_errors or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def build_bulk_actions(documents: DataFrame, index: str) -> DataFrame:
    """Build an ``_index, _id, _source`` action per document. ``_source`` is JSON with null fields preserved."""
    source = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return documents.select(
        F.lit(index).alias("_index"), F.col("id").alias("_id"), source.alias("_source")
    )


def build_delete_actions(ids: DataFrame, index: str) -> DataFrame:
    """Build a delete action for each ``id``, represented by a null ``_source``."""
    return build_bulk_actions(ids.select("id"), index).withColumn(
        "_source", F.lit(None).cast("string")
    )


def export_actions(actions: DataFrame, folder: str, index: str) -> None:
    """Write one JSON line per action under ``<folder>/<index>``, replacing the previous export.

    The previous export is archived to ``<folder>/_superseded/<index>`` only after the new one completes, and stays
    readable there. A failed export therefore has no effect, and no files are ever deleted.
    """
    spark = actions.sparkSession
    export_folder = OutputFolder(spark, f"{folder}/{index}")
    lines = actions.selectExpr(
        """concat(rtrim('}', to_json(struct(_index, _id))), ',"_source":', _source, '}')"""
    )
    lines.write.options(**SUCCESS_MARKER_OPTIONS).text(export_folder.next_path())
    for old_path in export_folder.superseded():
        fs, archive_path = get_file_system(
            spark, OutputFolder(spark, f"{folder}/_superseded/{index}").next_path()
        )
        if not (
            fs.mkdirs(archive_path.getParent())
            and fs.rename(get_file_system(spark, old_path)[1], archive_path)
        ):
            raise OSError(f"The earlier export {old_path} could not be archived")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the actions from the latest committed export in ``folder``."""
    return spark.read.schema("_index string, _id string, _source string").json(
        OutputFolder(spark, folder).current()
    )


def send_actions(
    actions: DataFrame,
    index: str,
    receiver: Receiver,
    chunk_size: int,
    retry_delays: Sequence[float] = RETRY_DELAYS,
) -> DataFrame:
    """Send one index's actions in chunks from the executors, and return one result row per document.

    Every Spark action on the result resends the documents, so write it once and read the results back. A rejected
    document does not affect the others. Transport errors are retried after each of ``retry_delays`` (in seconds)
    before failing the job. A non-retryable HTTP status, such as 401, fails the job immediately.
    """

    def send_with_retries(chunk: list[tuple[str, str | None]]) -> Sequence[str | None]:
        for delay in retry_delays:
            try:
                return receiver(index, chunk)
            except OSError as error:
                if isinstance(error, HTTPError) and not is_transient(error.code):
                    raise
                time.sleep(delay)
        return receiver(index, chunk)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            pair
            for batch in batches
            for pair in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        while chunk := list(islice(documents, chunk_size)):
            yield pa.record_batch(
                {
                    "id": [document_id for document_id, _ in chunk],
                    "error": pa.array(send_with_retries(chunk), pa.string()),
                    "chunk": [f"{index}-{uuid.uuid4().hex}"] * len(chunk),
                }
            )

    results = actions.select("_id", "_source").mapInArrow(
        send_partition, "id string, error string, chunk string"
    )
    return results.select(
        F.lit(index).alias("entity"),
        "id",
        F.col("error").isNull().alias("ok"),
        "error",
        "chunk",
    )
