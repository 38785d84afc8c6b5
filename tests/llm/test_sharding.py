"""Tests for byte-balanced sharding using histogram sort."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelfold.llm import sharding
from reelfold.llm.queries import byte_balanced_shards
from reelfold.llm.sharding import shard_by_bytes, text_sort_key, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    table,
    add_conflicting_columns,
)


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    sizes = {}
    for shard, shard_rows in groupby(
        sorted(rows, key=lambda row: (row.shard, row.slot)), lambda row: row.shard
    ):
        shard_rows = list(shard_rows)
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        sizes[shard] = sum(row.size or 0 for row in shard_rows)
    return sizes


def assert_sorted(rows):
    keys = [row.key or 0 for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "key", ["id", "xxhash64(id)", "if(id % 3 = 0, id, -id * id * id * id)"]
)
def test_shard_sizes_are_within_tolerance_across_key_distributions(
    spark, monkeypatch, configure, key
):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 256)
    configure({"spark.sql.shuffle.partitions": "12"})
    source_df = spark.range(20_000).selectExpr(
        f"{key} AS key", "1 + pmod(hash(id), 100) AS size"
    )
    rows = shard_by_bytes(source_df, F.col("key"), F.col("size"), shards=5).collect()
    sizes = get_shard_sizes(rows)
    assert_sorted(rows)
    assert len(rows) == 20_000 and list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 5] * 5, rel=0.002
    )


def test_splits_hot_key_across_shards_with_single_shuffle(spark, tmp_path):
    texts_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) AS text", "10 AS size"
    )
    sharded_df = shard_by_bytes(texts_df, text_sort_key(), F.col("size"), shards=6)
    assert get_physical_plan(sharded_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(sharded_df)
    )
    rows = sharded_df.collect()
    assert list(get_shard_sizes(rows).values()) == pytest.approx(
        [15_000] * 6, rel=0.002
    )
    assert len({row.shard for row in rows if row.text == "same"}) <= 3

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row.shard == 2 for row in rows)))


def test_shards_sample_corpus_evenly(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in table(sample_dir, "documents")
    }
    rows = byte_balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = get_shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 24] * 24, abs=max_row_size
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [(7, 1)] * 9,
        [(1, 0), (2, 0)],
        [(None, None), (0, 5), (-(2**63), 1), (2**63 - 1, 1), (3, 10**12), (3, 1)],
    ],
)
def test_handles_edge_case_keys_and_sizes(spark, pairs):
    source_df = add_conflicting_columns(
        spark.createDataFrame(pairs, "key bigint, size bigint"),
        "shard slot part row tie a.b",
    )
    rows = shard_by_bytes(source_df, F.col("key"), F.col("size"), shards=3).collect()
    assert Counter(row[:2] for row in rows) == Counter(pairs) and get_shard_sizes(
        rows
    ).keys() <= {0, 1, 2}
    assert_sorted(rows)


def test_handles_edge_case_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS * 2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = byte_balanced_shards(spark, str(tmp_path)).collect()
    assert sum(get_shard_sizes(rows).values()) == 2 * sum(
        len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS
    )
