"""Versioned output directories that a failed or retried job cannot corrupt.

Nothing is overwritten or deleted. Every write goes to a new versioned subdirectory and is committed only once
Spark has written its ``_SUCCESS`` marker there. Each directory supports a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfold.operators.merging import (
    get_latest_records,
    union_all,
    upsert,
    semi_join_keys,
)
from reelfold.operators.sieve import should_prefilter, split_by_candidate_keys
from reelfold.workspace import compression, get_file_system, get_java_class

# Compact a table after this many incremental writes: once a day when it is written every two minutes.
COMPACTION_THRESHOLD = 720

# Required for every write to an output directory, because some clusters disable the _SUCCESS marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_DIGITS = 9
_WRITE_DIR_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"


class OutputFolder:
    """A directory of writes named ``<version>-<kind>``. A ``full`` write supersedes all earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> list[str]:
        """Return the paths of the latest committed full write and all committed writes after it."""
        dir_names = self._names()
        for index in reversed(range(len(dir_names))):
            if dir_names[index].endswith("-full"):
                committed = self._names(f"{{{','.join(dir_names[index:])}}}/_SUCCESS")
                if dir_names[index] in committed:
                    return [f"{self.path}/{name}" for name in committed]
        return []

    def superseded(self) -> list[str]:
        """Return the paths of all writes, committed or not, that precede the latest committed full write."""
        base_version = min(map(_parse_version, self.current()), default=0)
        return [
            f"{self.path}/{name}"
            for name in self._names()
            if _parse_version(name) < base_version
        ]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(map(_parse_version, self.current()), default=0)

    def next_version(self) -> int:
        """Return the version for the next write. Versions of failed writes are not reused."""
        return max(map(_parse_version, self._names()), default=0) + 1

    def next_path(self, kind: str = "full") -> str:
        """Return the output path for the next write."""
        return f"{self.path}/{self.next_version():0{_VERSION_DIGITS}d}-{kind}"

    def _names(self, pattern: str = _WRITE_DIR_GLOB) -> list[str]:
        """List the write directory names matching a glob. All matches are fetched from the JVM as a single string."""
        fs, glob_path = get_file_system(self.spark, f"{self.path}/{pattern}")
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(glob_path)
        )
        listing = get_java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            re.findall(
                rf"/(\d{{{_VERSION_DIGITS}}}-(?:full|append|upsert))(?:/_SUCCESS)?[,}}]",
                listing,
            )
        )


class StoredTable:
    """A merge-on-read Parquet table with a declared schema. Upserts write only the changed rows.

    With ``keep_removals``, compaction retains tombstones for incremental readers that use ``changes_since``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
        keep_removals: bool = False,
    ):
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.compact_after = compact_after
        self.keep_removals = keep_removals
        self._types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        self._types |= {"_version": "bigint", "_removed": "boolean"}

    def ensure(self) -> StoredTable:
        """Create the table with its declared schema if it does not exist. An existing table is never altered.

        Raise ``ValueError`` on a schema mismatch, because the table's files could no longer be read together.
        """
        fs, schema_path = get_file_system(self.spark, f"{self.folder.path}/_schema.txt")
        declared_schema = self.schema.simpleString().encode()
        if fs.exists(schema_path) and fs.getFileStatus(schema_path).getLen():
            with closing(fs.open(schema_path)) as stream:
                if stream.readAllBytes() != declared_schema:
                    raise ValueError(
                        f"The table at {self.folder.path} was created with another schema"
                    )
        else:
            with closing(fs.create(schema_path)) as stream:
                stream.write(declared_schema)
        return self

    def is_written(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self.folder.current())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose key is in ``keys``."""
        return self.read_versioned(keys).select(self.schema.names)

    def read_versioned(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the same rows as ``read``, plus a ``_version`` column with the version that wrote each row.

        ``keys`` may contain a subset of the key columns. The filter is applied before the writes are merged.
        """
        return (
            self._merge(self.folder.current(), keys)
            .where("NOT _removed")
            .drop("_removed")
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Return ``read(keys)``, possibly with a few extra current rows, to avoid a shuffle for large key sets."""
        write_paths = self.folder.current()
        if not should_prefilter(self._scan(write_paths), keys, keys.columns):
            return self.read(keys)
        merged_df = self._overlay(
            write_paths,
            lambda paths: split_by_candidate_keys(
                self._scan(paths), keys, keys.columns
            )[0],
        )
        return merged_df.where("NOT _removed").select(self.schema.names)

    def changes_since(self, version: int) -> DataFrame:
        """Return the latest state of each row written after ``version``. Tombstones (``_removed``) hold only the key.

        Only later writes are read. Row versions are preserved by compaction, but ``replace`` writes no tombstones
        for the keys it drops.
        """
        newer_paths = [
            path for path in self.folder.current() if _parse_version(path) > version
        ]
        return self._merge(newer_paths).where(f"_version > {version}").drop("_version")

    def written_whole_since(self, version: int) -> bool:
        """Return whether the table was replaced or compacted after ``version``."""
        return any(_parse_version(path) > version for path in self.folder.current()[:1])

    def count(self, version: int = 0, previous_count: int = 0) -> int:
        """Return the row count. Given the count at an earlier ``version``, only keys written since are looked up."""
        write_paths = self.folder.current()
        older_paths = [path for path in write_paths if _parse_version(path) <= version]
        if older_paths == write_paths:
            return previous_count
        if not older_paths:
            return self.read().count()
        changes_df = self.changes_since(version)
        replaced_df = (
            self._merge(older_paths, changes_df)
            .where("NOT _removed")
            .selectExpr("-1 AS step")
        )
        count_deltas_df = (
            changes_df.where("NOT _removed").selectExpr("1 AS step").union(replaced_df)
        )
        return previous_count + (count_deltas_df.agg(F.sum("step")).first()[0] or 0)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(self._stamp(rows), "full")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, which must not already exist in the table."""
        self._write_part(self._stamp(rows), "append")

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``remove``. Keys must be unique across both."""
        changes_df = rows.select(*self.schema.names, F.lit(False).alias("_removed"))
        if remove is not None:
            changes_df = union_all(
                [changes_df, remove.select(*self.key, F.lit(True).alias("_removed"))]
            )
        self._write_part(
            changes_df.withColumn("_version", F.lit(self.folder.next_version())),
            "upsert",
        )

    def compact(self) -> None:
        """Rewrite the table as one full write, after which the earlier subdirectories are no longer read."""
        merged_df = self._merge(self.folder.current())
        self._write(
            merged_df if self.keep_removals else merged_df.where("NOT _removed"), "full"
        )

    def _stamp(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"_version": F.lit(self.folder.next_version()), "_removed": F.lit(False)}
        )

    def _write_part(self, changes_df: DataFrame, kind: str) -> None:
        write_paths = self.folder.current()
        if not write_paths:
            self._write(changes_df.where("NOT _removed"), "full")
            return
        self._write(changes_df, kind)
        if len(write_paths) >= self.compact_after:
            self.compact()

    def _write(self, rows: DataFrame, kind: str) -> None:
        cast_exprs = [
            f"cast(`{name}` AS {type_name}) AS `{name}`"
            for name, type_name in self._types.items()
        ]
        rows.selectExpr(*cast_exprs).write.options(
            **SUCCESS_MARKER_OPTIONS, **compression(rows)
        ).parquet(self.folder.next_path(kind))

    def _merge(
        self, write_paths: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record for each key in the given writes, including tombstones."""
        return self._overlay(write_paths, lambda paths: self._scan(paths, keys))

    def _overlay(
        self, write_paths: Sequence[str], scan: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        if not any(path.endswith("-upsert") for path in write_paths[1:]):
            return scan(write_paths)
        changes_df = scan(write_paths[1:])
        if len(write_paths) > 2:
            changes_df = get_latest_records(changes_df, self.key, ["_version"])
        return upsert(scan(write_paths[:1]), changes_df, self.key)

    def _scan(self, paths: Sequence[str], keys: DataFrame | None = None) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {type_name}" for name, type_name in self._types.items()
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if keys is None
            else semi_join_keys(
                df, keys, [name for name in self.key if name in keys.columns]
            )
        )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as plain Parquet, superseding any earlier write to ``path``, and read them back."""
    output_path = OutputFolder(rows.sparkSession, path).next_path()
    rows.write.options(**SUCCESS_MARKER_OPTIONS, **compression(rows)).parquet(
        output_path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest data that ``store`` committed to ``path``."""
    write_paths = OutputFolder(spark, path).current()
    if not write_paths:
        raise FileNotFoundError(f"Nothing is stored at {path}")
    return spark.read.parquet(*write_paths)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, using Arrow so no Python worker is needed."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def _parse_version(write: str) -> int:
    return int(write.rpartition("/")[2].partition("-")[0])
