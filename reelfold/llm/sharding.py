"""Range-partition a table into sorted, byte-balanced shards using histogram sort.

Based on Kalé and Krishnan, "A comparison based parallel sorting algorithm" (1993). Instead of sampling, each pass
counts the exact bytes and rows below a set of probe keys, and the next pass refines the probes around split points
that are still out of tolerance. Full rows are shuffled only once. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfold.workspace import materialize

PROBES_PER_PASS = 1 << 14
_ID_BITS = 24


class Probe(NamedTuple):
    """Exact cumulative byte and row counts for all rows whose key is less than ``key``."""

    key: int
    bytes: int
    rows: int


def text_sort_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Build a pseudorandom sort key that keeps identical texts adjacent, salted by id so large groups can be split."""
    return F.shiftleft(F.xxhash64(text), _ID_BITS) + F.pmod(
        F.xxhash64(doc_id), F.lit(1 << _ID_BITS)
    )


def shard_by_bytes(
    rows: DataFrame, key: Column, size: Column, shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in shard) columns to ``rows``, ordered by the integer ``key``.

    Each shard boundary deviates from its target by at most ``tolerance`` times the mean shard ``size`` or half the
    largest row, whichever is greater. Rows with the same key always share a shard, regardless of size, and are ordered
    by a hash of their columns. Too few keys leave some shards empty, and empty input gives empty output. A null key
    or size is treated as 0. Both expressions must be deterministic.

    Shards are subdivided into ranges, about one per shuffle partition overall. The histogram gives each range's row
    offset, so slots are contiguous without requiring a single task to sort a whole shard.
    """
    key, size = (F.coalesce(column.cast("bigint"), F.lit(0)) for column in (key, size))
    partitions_per_shard = -(
        -int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards
    )
    num_partitions = shards * partitions_per_shard
    tolerances = [
        0.1 / num_partitions if i % partitions_per_shard else tolerance / shards
        for i in range(1, num_partitions)
    ]
    split_points = find_split_points(
        materialize(rows.select(key.alias("key"), size.alias("size"))), tolerances
    )
    row_offsets = [0, *(point.rows for point in split_points)]
    first_slots = [
        row_offsets[part] - row_offsets[part - part % partitions_per_shard]
        for part in range(num_partitions)
    ]

    keyed = rows.select(
        F.struct("*").dropFields("shard", "slot").alias("row"), key.alias("key")
    )
    steps = _bigint_array_sql(
        1 << bit for bit in reversed(range(num_partitions.bit_length()))
    )
    last_keys = _bigint_array_sql(point.key - 1 for point in split_points if point.rows)
    num_leading_empty = sum(not point.rows for point in split_points)
    binary_search_sql = f"aggregate({steps}, 0L, (at, step) -> if(get({last_keys}, int(at + step - 1)) < key, at + step, at))"
    partitioned = keyed.withColumn(
        "part", F.expr(f"int({num_leading_empty} + {binary_search_sql})")
    ).repartitionById(num_partitions, "part")
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(
            "key", F.xxhash64(F.col("row").cast("string"))
        )
    )
    slot = F.expr(f"{_bigint_array_sql(first_slots)}[part]") + row_number - 1
    return partitioned.select(
        "row.*",
        F.expr(f"int(part DIV {partitions_per_shard}) AS shard"),
        slot.alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to ``path``, which must not exist. Files sort in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_split_points(weights: DataFrame, tolerances: list[float]) -> list[Probe]:
    """Find the probes that split the ``key, size`` rows into ``len(tolerances) + 1`` ranges of equal size.

    Split ``i`` may deviate from its target by ``tolerances[i]`` times the total size, or by half the largest row.
    """
    summary = weights.selectExpr(
        "min(key)", "max(key)", "max(size)", "sum(size)", "count(*)"
    )
    min_key, max_key, max_size, total_size, row_count = summary.first()
    if not row_count:
        return [Probe(0, 0, 0)] * len(tolerances)
    targets = [
        total_size * (i + 1) / (len(tolerances) + 1) for i in range(len(tolerances))
    ]
    max_errors = [max(tolerance * total_size, max_size / 2) for tolerance in tolerances]

    # A bucket is an aligned range of 2**bits keys, represented by its start and end probes.
    bits = ((max_key - min_key) // PROBES_PER_PASS).bit_length()
    probes = [Probe(min_key, 0, 0), Probe(max_key + 1, total_size, row_count)]
    buckets = _build_histogram(weights, bits, Probe(min_key, 0, 0))
    while True:
        probes = sorted({*probes, *(probe for bucket in buckets for probe in bucket)})
        cumulative_bytes = [probe.bytes for probe in probes]
        nearest = [
            _find_nearest_probe(probes, cumulative_bytes, target) for target in targets
        ]
        unmet_targets = [
            target
            for target, probe, max_error in zip(targets, nearest, max_errors)
            if abs(probe.bytes - target) > max_error
        ]
        starts = [start.bytes for start, _ in buckets]
        target_buckets = {
            buckets[bisect_right(starts, target) - 1] for target in unmet_targets
        }
        to_refine = [
            start for start, end in sorted(target_buckets) if end.key - start.key > 1
        ]
        if not to_refine:
            return nearest
        next_bits = max(
            0, bits - max(1, (PROBES_PER_PASS // len(to_refine)).bit_length() - 1)
        )
        bucket_rows = weights.filter(
            f"shiftright(key, {bits}) IN ({', '.join(f'{start.key >> bits}L' for start in to_refine)})"
        )
        buckets = _build_histogram(bucket_rows, next_bits, *to_refine)
        bits = next_bits


def _build_histogram(
    weights: DataFrame, bits: int, *known_probes: Probe
) -> list[tuple[Probe, Probe]]:
    """Return each non-empty bucket's start and exclusive end probes, accumulating totals from ``known_probes``."""
    aggregates = [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]
    bucket_stats = weights.groupBy(F.shiftright("key", bits)).agg(*aggregates).collect()
    probes_by_key = {probe.key: probe for probe in known_probes}
    buckets: list[tuple[Probe, Probe]] = []
    for _, min_key, max_key, size, count in sorted(bucket_stats):
        start = probes_by_key.get(min_key) or buckets[-1][1]._replace(key=min_key)
        buckets.append(
            (start, Probe(max_key + 1, start.bytes + size, start.rows + count))
        )
    return buckets


def _find_nearest_probe(
    probes: list[Probe], cumulative_bytes: list[int], target: float
) -> Probe:
    index = bisect_right(cumulative_bytes, target)
    return min(
        probes[index - 1 : index + 1], key=lambda probe: abs(probe.bytes - target)
    )


def _bigint_array_sql(values: Iterable[int]) -> str:
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
