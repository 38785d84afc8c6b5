"""Utilities for processing Arrow batches in bounded-size slices within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array. Null lists become empty rows."""
        return cls.from_sizes(
            to_numpy(pc.list_flatten(lists)),
            to_numpy(pc.list_value_length(lists).fill_null(0)),
        )

    @classmethod
    def from_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of each text. Null texts become empty rows."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``values``, which must be aligned with ``self.values``. Booleans are summed as integers."""
        dtype = np.int64 if values.dtype == bool else values.dtype
        non_empty = self.sizes > 0
        totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], axis=0, dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.from_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_size`` bytes (or list elements) of ``column``."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(to_numpy(lengths.fill_null(0)), dtype=np.int64) // slice_size
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The partition must be sorted by ``keys``, and the keys must be non-null."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        is_group_start = np.zeros(len(batch), bool)
        for key in keys:
            is_group_start[0] |= bool(pending) and pending[0][key][0] != batch[key][0]
            is_group_start[1:] |= to_numpy(
                pc.not_equal(batch[key][1:], batch[key][:-1])
            )
        offset = 0
        for start in np.flatnonzero(is_group_start).tolist():
            group_tail = batch.slice(offset, start - offset)
            yield pa.concat_batches([*pending, group_tail]) if pending else group_tail
            pending, offset = [], start
        pending.append(batch.slice(offset))
    if pending:
        yield pa.concat_batches(pending)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, setting the session's Arrow batch size to ``BATCH_BYTES`` if it is unset.

    Several copies of each batch are held outside the JVM heap, and Spark's default batches reach tens of megabytes on long texts.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` to ``df`` by applying ``compute`` to slices of ``input_cols``.

    Slices are sized by the first input column. Existing columns with the same name as a new column are replaced.
    """
    added_schema = StructType.fromDDL(schema)
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(column_names))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_indices[0], slice_size):
            yield pa.record_batch(
                [
                    *map(batch.column, passthrough_indices),
                    *compute(*map(batch.column, input_indices)),
                ],
                names=output_schema.names,
            )

    return map_batches(positional_df, append_columns, output_schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )
