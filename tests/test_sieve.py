"""ID packing and join pre-filtering change the shuffled data but must not change results. All IDs are synthetic."""

from __future__ import annotations

import pytest

from reelfold.functions.ids import pack_ids, unpack_ids
from reelfold.operators import sieve
from tests.support import collect_sorted_tuples


def test_id_packing_round_trips_without_collisions(spark):
    uuid = "61626364-6566-6768-696a-6b6c6d6e6f70"
    ids = [
        uuid,
        uuid.upper(),
        uuid + "\n",
        uuid.replace("-", ""),
        "abcdefghijklmnop",
        "\0" * 15,
        "я" * 8,
        "",
        None,
    ]
    packed_df = pack_ids(
        spark.createDataFrame(
            [(raw_id, raw_id) for raw_id in ids], "id string, given string"
        ),
        "id",
    )
    assert packed_df.select("id").distinct().count() == len(ids)
    assert collect_sorted_tuples(
        packed_df.filter("length(id) = 16").select("given")
    ) == [(uuid,)]
    assert collect_sorted_tuples(unpack_ids(packed_df, "id")) == sorted(
        zip(ids, ids), key=repr
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    spark, configure, monkeypatch, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieve, "FILTER_WORDS", 2)
    large_df = spark.range(900).selectExpr(
        "string(nullif(id % 300, 0)) AS key", "id AS own"
    )
    small_df = spark.range(0, 400, 5).selectExpr(
        "string(nullif(id % 350, 0)) AS key", "id AS other"
    )
    assert collect_sorted_tuples(
        sieve.sparse_join(large_df, small_df, "key", how)
    ) == collect_sorted_tuples(large_df.join(small_df, "key", how))
