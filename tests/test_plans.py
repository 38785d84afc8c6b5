"""Scalability checks on Spark physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.changes import filter_changed_since
from reelfold.operators.ranking import number_rows, top_k
from reelfold.operators.skew import skew_join
from reelfold.plans.audits import find_placeholders
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS
from reelfold.plans.raw import validate_lines
from reelfold.plans.sync import CATALOGUE_ENTITIES
from reelfold.search.matching import match, run_deduplicated_queries
from reelfold.sources.tables import open_source
from tests.catalogues import MARK
from tests.support import collect_sorted_tuples

# Simulate a large table: disable broadcast joins and lower the AQE thresholds so skewed partitions are split.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    return spark.range(0, 90_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("entity", CATALOGUE_ENTITIES, ids=lambda entity: entity.name)
def test_extraction_and_validation_run_in_jvm_with_equi_joins(
    spark, tiny_dir, plan_of, entity
):
    tables = open_source(spark, tiny_dir)
    for plan in (
        plan_of(entity.extract(tables)),
        plan_of(validate_lines(tables["raw_documents"], entity)),
    ):
        assert not any(
            operator in plan
            for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
        )


def test_skips_collect_set_when_full_array_is_not_needed(spark, tiny_dir, plan_of):
    movies, persons = (
        entity.collection(open_source(spark, tiny_dir)) for entity in (MOVIES, PERSONS)
    )
    for df in (
        movies.exact_values(),
        movies.text_units(),
        persons.text_units(),
        find_placeholders(movies),
    ):
        assert "collect_set" not in plan_of(df)


def test_rejected_movies_aggregate_errors_but_not_cast(spark, awkward_dir, plan_of):
    plan = plan_of(MOVIES.rejects(open_source(spark, awkward_dir)))
    assert plan.count("collect_set(") == plan.count("collect_set(struct(path") > 0


@pytest.mark.parametrize("entity", [MOVIES, PERSONS], ids=lambda entity: entity.name)
def test_incremental_extract_aggregates_only_affected_links(spark, tiny_dir, entity):
    incremental_df = entity.extract(
        open_source(spark, tiny_dir), dict.fromkeys(entity.polled_tables, MARK)
    )
    assert not any(
        path.endswith("_film_work.parquet") for path in incremental_df.inputFiles()
    )


def test_watermark_filter_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    plan = plan_of(
        filter_changed_since(open_source(spark, tiny_dir)["film_work"], MARK).select(
            "id"
        )
    )
    assert "GreaterThan(modified,2024-02-01" in plan
    assert "ReadSchema: struct<id:string,modified:timestamp_ntz>" in plan


def test_duplicate_queries_run_once_and_share_results(spark):
    searches = [
        ("lamp", None),
        ("lamp", None),
        ("lamp", "ann"),
        (None, None),
        (None, None),
        ("nothing", None),
    ]
    rows = [(query_id, *search) for query_id, search in enumerate(searches)]
    queries_df = spark.createDataFrame(
        rows, "query_id bigint, text string, second string"
    )
    query_counts = []

    def run_queries(df: DataFrame) -> DataFrame:
        query_counts.append(df.count())
        return df.filter("NOT text <=> 'nothing'").selectExpr(
            "query_id", "explode(array(1, 2))", "text", "second"
        )

    assert sorted(
        run_deduplicated_queries(queries_df, ["text", "second"], run_queries).collect()
    ) == sorted(run_queries(queries_df).collect())
    assert query_counts == [4, 6]


def test_outcome_filter_does_not_parse_body_twice(spark, tiny_dir, plan_of):
    validated_df = validate_lines(open_source(spark, tiny_dir)["raw_documents"], MOVIES)
    assert (
        plan_of(validated_df.filter("outcome = 'accepted'")).count(
            "regexp_replace(body"
        )
        == 1
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    configure, plan_of, lopsided
):
    configure(LARGE_DATA_CONF)

    def run_join(join_fn) -> tuple[list[tuple], bool]:
        counts_df = lopsided.groupBy("key").count()
        aggregated_df = (
            join_fn(lopsided, counts_df, "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        return collect_sorted_tuples(aggregated_df), "skew=true" in plan_of(
            aggregated_df
        )

    (baseline_rows, baseline_was_split), (rows, was_split) = run_join(
        DataFrame.join
    ), run_join(skew_join)
    assert rows == baseline_rows
    assert was_split and not baseline_was_split


def test_top_k_applies_partial_limit_before_shuffle(plan_of, lopsided):
    assert "row_number(), 3, Partial" in plan_of(top_k(lopsided, ["key"], ["value"], 3))


def test_row_numbers_are_contiguous_when_group_spans_partitions(configure, lopsided):
    configure(LARGE_DATA_CONF)
    expected_df = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC) AS position"
    )
    numbered_df = number_rows(lopsided, ["key"], [F.desc("value")])
    assert len(numbered_df.inputFiles()) >= 16
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(
        top_k(lopsided, ["key"], [F.desc("value")], 2000)
    ) == collect_sorted_tuples(expected_df.filter("position <= 2000"))
