"""Scratch storage for intermediate results and helpers for running independent Spark actions concurrently.

Intermediate results are written as Parquet under the shared directory set by ``spark.checkpoint.dir``.
They survive executor loss and give Spark accurate size statistics for broadcast decisions.
Cleanup only deletes the uniquely named directories created by this module.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a Java class by its fully qualified name, avoiding a Py4J round trip per name segment."""
    return JavaClass(class_name, spark.sparkContext._gateway._gateway_client)


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files. ``DataFrame.inputFiles`` would fetch their names from the JVM one by one."""
    return len(rows._jdf.inputFiles())


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size fits the broadcast threshold, with headroom for an extra column."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold // 2
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelfold-")
    fs, hadoop_path = get_file_system(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new directory path, deleted when the enclosing ``scratch_scope`` ends or otherwise when Spark exits."""
    scope_path = _current_scope.get()
    path = f"{scope_path or get_shared_root(spark)}/reelfold-{uuid.uuid4().hex}"
    if scope_path is None:
        fs, hadoop_path = get_file_system(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so long-running services do not leak storage."""
    path = f"{get_shared_root(spark)}/reelfold-{uuid.uuid4().hex}"
    token = _current_scope.set(path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = get_file_system(spark, path)
        fs.delete(hadoop_path, True)


def compression(rows: DataFrame) -> dict[str, str]:
    """Return Parquet write options. Data with string IDs uses Zstandard, as Snappy cannot compress random digits."""
    has_string_ids = any(
        dtype == "string" and name.rpartition("_")[2] == "id"
        for name, dtype in rows.dtypes
    )
    return {"compression": "zstd"} if has_string_ids else {}


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back (in ``spark``, if given), truncating their lineage."""
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**compression(rows)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return (
        run_concurrently(dfs[0].sparkSession, [partial(materialize, df) for df in dfs])
        if dfs
        else []
    )
