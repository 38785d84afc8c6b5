"""Tests for shuffle and I/O volume with automatic broadcast joins disabled. All IDs, names and texts are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter, defaultdict

import pytest

from reelfold.jobs.common import create_sync
from reelfold.learning import ratings, topics
from reelfold.operators.changes import find_ids_without_timestamp
from reelfold.operators.ledgers import find_new_entries
from reelfold.operators.skew import skew_join
from reelfold.operators.unfolding import Collection
from reelfold.plans.audits import find_placeholders, reconcile
from reelfold.plans.edits import apply_credit_edits
from reelfold.plans.genres import GENRES
from reelfold.plans.movies import MOVIES
from reelfold.plans.network import find_duplicate_people
from reelfold.plans.persons import PERSONS
from reelfold.search import similarity
from reelfold.search.analysis import Analyzer
from reelfold.search.index import TextIndex, columns_to_units
from reelfold.search.log_analysis import pair_scores
from reelfold.search.matching import build_clauses, match
from reelfold.sources.store import StoredTable, create_small_dataframe, store
from reelfold.sources.tables import open_source
from reelfold.streaming.documents import DocumentStream
from reelfold.workspace import materialize
from tests.catalogues import MARK, NEW, OLD, TINY_CATALOGUE, edit, film, person
from tests.support import collect_by_key, collect_sorted_tuples, write_tables

FILMS, PEOPLE, CREDITS = 1000, 3000, 20_000
LONG_TEXT_EXPR = (
    "array_join(transform(sequence(1, 30), part -> sha2(id || ' ' || part, 256)), '')"
)
LONG_TEXT_BYTES = 30 * 64
# Pad one table with enough unrelated rows that its scan count can be inferred from the number of records read.
FILLER_ROW_COUNT = 10_000
FILLER_CREDITS = [
    (film(n), person(n), "actor") for n in range(100, 100 + FILLER_ROW_COUNT)
]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def traffic(spark, tmp_path_factory):
    """Return a helper that runs a callable, evaluates any DataFrame it returns and sums event log task metrics."""

    def collect_metrics(operation) -> Counter:
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            if (result_df := operation()) is not None:
                result_df.write.format("noop").mode("append").save()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        metrics_by_stage = defaultdict(Counter)
        for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                shuffle_metrics, stage_metrics = (
                    task_metrics["Shuffle Write Metrics"],
                    metrics_by_stage[event["Stage ID"]],
                )
                stage_metrics.update(
                    rows=shuffle_metrics["Shuffle Records Written"],
                    bytes=shuffle_metrics["Shuffle Bytes Written"],
                )
                stage_metrics.update(
                    written=task_metrics["Output Metrics"]["Bytes Written"], tasks=1
                )
                stage_metrics.update(read=task_metrics["Input Metrics"]["Records Read"])
        return sum(
            metrics_by_stage.values(),
            Counter(
                widest=max(
                    stage_metrics["tasks"]
                    for stage_metrics in metrics_by_stage.values()
                )
            ),
        )

    return collect_metrics


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(0)
    film_ids, person_ids = (
        [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(count)]
        for count in (FILMS, PEOPLE)
    )
    rows_by_table = {
        "film_work": [
            (key, f"Film {n}", None, 5.0 if n else None, OLD if n else None)
            for n, key in enumerate(film_ids)
        ],
        "person": [
            (key, "Al " + "".join(rng.choices("abcdefgh", k=rng.randint(4, 5))), OLD)
            for key in person_ids
        ],
        "person_film_work": [
            (rng.choice(film_ids), rng.choice(person_ids), "actor")
            for _ in range(CREDITS)
        ],
    }
    return open_source(
        spark, write_tables(tmp_path_factory.mktemp("random_ids"), rows_by_table)
    )


def test_names_in_small_casts_are_not_shuffled_once_per_character(tables, traffic):
    assert traffic(lambda: find_duplicate_people(tables))["rows"] < 6 * CREDITS


def test_duplicate_detection_is_independent_of_small_cast_threshold(tables):
    expected = collect_sorted_tuples(find_duplicate_people(tables))
    assert (
        expected
        and collect_sorted_tuples(find_duplicate_people(tables, small_cast=20))
        == expected
    )


@pytest.fixture
def texts(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(200)]
    rows = [(f"text {n}", rng.sample(vocabulary, 40), n % 10 > 0) for n in range(300)]
    return spark.createDataFrame(
        rows, "id string, terms array<string>, learn_from boolean"
    )


def test_clustering_does_not_shuffle_a_row_per_common_term(texts, traffic, tmp_path):
    assert (
        traffic(lambda: topics.assign_topics(texts, str(tmp_path), 4, iterations=2))[
            "rows"
        ]
        < 2 * 300 * 40
    )


def test_topic_assignments_are_independent_of_broadcast_limit(
    texts, monkeypatch, tmp_path
):
    expected = collect_sorted_tuples(
        topics.assign_topics(texts, str(tmp_path), 4, iterations=2)
    )
    monkeypatch.setattr(topics, "BROADCAST_COMPONENTS", 8 * topics.NUM_TOPICS)
    assert (
        collect_sorted_tuples(
            topics.assign_topics(texts, str(tmp_path), 4, iterations=2)
        )
        == expected
    )


def test_reading_upserted_table_does_not_shuffle_unchanged_rows(
    spark, traffic, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id bigint, edition int", ["id"])
    table.replace(spark.range(10_000).selectExpr("id", "1 AS edition"))
    table.upsert(
        spark.range(100).selectExpr("id", "2 AS edition"), remove=spark.range(100, 110)
    )
    assert traffic(table.read)["rows"] < 1000
    assert collect_sorted_tuples(table.read().groupBy("edition").count()) == [
        (1, 9890),
        (2, 100),
    ]


def test_search_shuffles_only_postings_for_query_terms(spark, traffic):
    units_df = columns_to_units(
        spark.range(10_000).selectExpr("id", "'w' || id % 100 AS title"), ["title"]
    )
    index = TextIndex.build(units_df, Analyzer())
    query_df = spark.sql("SELECT 1 AS query_id, 'w7' AS text")
    assert (
        traffic(lambda: match(index, build_clauses(query_df, "text", ["title"])))[
            "rows"
        ]
        < 9000
    )


def test_materialized_elements_are_not_rejoined(tables, traffic):
    movies = MOVIES.collection(tables).with_stored_elements()
    assert traffic(lambda: movies.keyword_units(["actors.id"]))["rows"] == 0


def test_incremental_load_does_not_shuffle_unrelated_credits(tables, traffic):
    ids_df = tables["person"].filter("id < '04'").select("id")
    assert (
        traffic(lambda: PERSONS.only(tables, ids_df)["film_work"])["rows"]
        < CREDITS / 10
    )


def test_nested_objects_are_joined_on_packed_ids(tables, traffic):
    assert traffic(lambda: MOVIES.elements(tables))["bytes"] < 125 * CREDITS
    assert traffic(lambda: MOVIES.query(tables))["bytes"] < 90 * CREDITS


def test_index_merges_partial_rows_for_short_and_long_units(spark, monkeypatch):
    monkeypatch.setattr("reelfold.search.index.SHORT_UNIT", 3)
    texts_df = spark.createDataFrame(
        [("short", "x y"), ("short", "x"), ("long", "x y"), ("long", "x y y")],
        ["id", "text"],
    )
    units_df = texts_df.selectExpr(
        "*", "'names' AS field", "'' AS element_id", "true AS partial"
    )
    postings_df = TextIndex.build(units_df, Analyzer()).postings.select(
        "id", "term", "tf", "dl"
    )
    assert collect_sorted_tuples(postings_df) == [
        ("long", "x", 2, 5),
        ("long", "y", 3, 5),
        ("short", "x", 2, 3),
        ("short", "y", 1, 3),
    ]


def test_stored_uuid_size_is_close_to_16_bytes(spark, tables, traffic, tmp_path):
    ids_df = tables["person"].select("id")
    table = StoredTable(spark, f"{tmp_path}/table", "id string")
    for write in (
        materialize,
        table.replace,
        lambda df: store(df, f"{tmp_path}/plain"),
    ):
        assert traffic(lambda write=write: write(ids_df))["written"] < 24 * PEOPLE


def test_reconcile_does_not_shuffle_unchanged_documents(spark, traffic, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, text string", ["id"])
    table.replace(spark.range(1000).selectExpr("id", f"{LONG_TEXT_EXPR} AS text"))
    rebuilt_df = materialize(
        spark.range(1, 1001).selectExpr(
            "id", f"if(id = 5, NULL, {LONG_TEXT_EXPR}) AS text"
        )
    )
    assert (
        traffic(lambda: reconcile(table, rebuilt_df))["bytes"]
        < 1000 * LONG_TEXT_BYTES / 4
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(rebuilt_df)


def test_finding_films_without_timestamp_avoids_full_shuffle_of_credits_and_people(
    tables, traffic
):
    assert (
        traffic(lambda: find_ids_without_timestamp(tables, MOVIES.root, MOVIES.links))[
            "rows"
        ]
        < PEOPLE / 10
    )


def test_pair_scores_does_not_duplicate_impressions_per_query_expansion(spark, traffic):
    films_df = spark.range(4000).selectExpr(
        "string(id) AS id", "'lantern' || id % 50 AS title"
    )
    index = TextIndex.build(columns_to_units(films_df, ["title"]), Analyzer())
    impressions_df = films_df.selectExpr("'lantern1' AS query_text", "id")
    assert (
        traffic(lambda: pair_scores(index, impressions_df, "title", fuzzy=True))["rows"]
        < 10 * 4000
    )


def test_find_new_entries_does_not_shuffle_entire_ledger(spark, traffic):
    entry_exprs = (
        "'success' AS ledger",
        "'movies' AS entity",
        "string(id) AS id",
        "string(NULL) AS error",
    )
    existing_df = spark.range(10_000).selectExpr(*entry_exprs)
    incoming_df = spark.range(9950, 10_001).selectExpr(*entry_exprs)
    assert traffic(lambda: find_new_entries(existing_df, incoming_df))["rows"] < 1000
    assert collect_sorted_tuples(
        find_new_entries(existing_df, incoming_df).select("id")
    ) == [("10000",)]


def test_apply_credit_edits_does_not_shuffle_unchanged_credits(tables, traffic):
    credits_df = tables["person_film_work"]
    edits_df = credits_df.filter("person_id < '04'").selectExpr(
        "*", "true AS removed", "1 AS committed_at", "1 AS edit_id"
    )
    assert (
        traffic(lambda: apply_credit_edits(credits_df, edits_df))["rows"] < CREDITS / 5
    )
    assert collect_sorted_tuples(
        apply_credit_edits(credits_df, edits_df)
    ) == collect_sorted_tuples(credits_df.filter("person_id >= '04'"))


def test_exact_values_are_deduplicated_on_packed_ids(tables, traffic):
    movies = Collection(
        tables["film_work"], MOVIES.schema, materialize(MOVIES.elements(tables))
    )
    assert traffic(lambda: movies.exact_values(["actors.id"]))["bytes"] < 42 * CREDITS


def test_skew_join_adds_minimal_shuffle_overhead(spark, traffic):
    left_df = spark.range(20_000)
    right_df = spark.range(10)
    baseline_bytes = traffic(lambda: left_df.join(right_df, "id"))["bytes"]
    assert (
        traffic(lambda: skew_join(left_df, right_df, "id"))["bytes"]
        < baseline_bytes + 3 * 20_000
    )


def test_validation_does_not_shuffle_valid_films(tables, traffic):
    films_df = materialize(
        tables["film_work"].selectExpr("* EXCEPT (title)", f"{LONG_TEXT_EXPR} AS title")
    )
    metrics = traffic(
        lambda: MOVIES.collection({**tables, "film_work": films_df}).documents.limit(0)
    )
    assert metrics["bytes"] < FILMS * LONG_TEXT_BYTES


def test_audit_shuffles_only_names_with_placeholders(tables, traffic):
    people_df = materialize(
        tables["person"].selectExpr("id", f"{LONG_TEXT_EXPR} AS full_name", "modified")
    )
    movies = MOVIES.collection({**tables, "person": people_df})
    assert (
        traffic(lambda: find_placeholders(movies))["bytes"]
        < PEOPLE * LONG_TEXT_BYTES / 2
    )


def test_predicting_a_few_ratings_does_not_shuffle_all_credits(
    tables, traffic, tmp_path
):
    films_df = tables["film_work"]
    ratings.train(films_df.filter("rating IS NOT NULL"), tables, str(tmp_path))
    assert (
        traffic(
            lambda: ratings.predict_ratings(
                films_df.filter("rating IS NULL"), tables, str(tmp_path)
            )
        )["rows"]
        < CREDITS / 2
    )


def test_similarity_search_parallelism_scales_with_corpus_size(
    spark, traffic, monkeypatch
):
    films_df = spark.range(400).selectExpr(
        "string(id) AS id", "concat('a', id % 7, ' b', id % 11) AS title"
    )
    index = TextIndex.build(columns_to_units(films_df, ["title"]), Analyzer())
    monkeypatch.setattr(similarity, "TERMS_PER_TASK", 40)
    assert traffic(lambda: similarity.find_similar_documents(index))["widest"] >= 20


def test_invalid_credits_are_shuffled_with_packed_ids(tables, traffic):
    unrated_df = tables["film_work"].selectExpr(
        "id", "title", "nullif(rating, 5) AS rating"
    )
    assert (
        traffic(lambda: PERSONS.faults({**tables, "film_work": unrated_df}))["bytes"]
        < 135 * CREDITS
    )


def test_listing_outcomes_does_not_shuffle_loaded_ids(spark, traffic, tmp_path):
    columns = (
        "string(id) AS id",
        "if(id < 10, NULL, 'Noir') AS name",
        "'' AS description",
    )
    sync = create_sync(spark, str(tmp_path), [GENRES])
    sync.load(lambda _: {"genre": spark.range(5000).selectExpr(*columns)})
    assert traffic(sync.outcomes)["rows"] < 500
    assert collect_sorted_tuples(sync.outcomes().groupBy("outcome").count()) == [
        ("loaded", 4990),
        ("rejected", 10),
    ]


def create_source_with_extra_rows(spark, source_dir, **extra_rows: list[tuple]):
    return open_source(
        spark,
        write_tables(
            source_dir,
            {
                name: rows + extra_rows.get(name, [])
                for name, rows in TINY_CATALOGUE.items()
            },
        ),
    )


def test_finding_films_without_timestamp_scans_credits_once(spark, traffic, tmp_path):
    source = create_source_with_extra_rows(
        spark,
        tmp_path,
        person_film_work=FILLER_CREDITS,
        film_work=[(film(6), "Lost", None, 1.0, None)],
    )
    assert (
        traffic(lambda: MOVIES.changed(source)["film_work"])["read"] // FILLER_ROW_COUNT
        == 1
    )


def test_movies_and_persons_share_one_credits_scan_for_changed_people(
    spark, traffic, tmp_path
):
    source = create_source_with_extra_rows(
        spark, tmp_path / "source", person_film_work=FILLER_CREDITS
    )
    sync = create_sync(spark, str(tmp_path), [MOVIES, PERSONS])
    watermark_rows = [
        (entity.name, name, MARK, 1, (0, 0, 0, 0))
        for entity in sync.entities
        for name in entity.polled_tables
    ]
    sync.marks.replace(create_small_dataframe(spark, watermark_rows, sync.marks.schema))
    assert (
        traffic(lambda: spark.range(sync.run_cycle(source)))["read"] // FILLER_ROW_COUNT
        == 2
    )
    run_log_df = sync.run_log.read().select(
        "entity", "loaded", "validated_ever", "mark"
    )
    assert collect_sorted_tuples(run_log_df) == [
        ("movies", 3, 3, NEW),
        ("persons", 2, 2, NEW),
    ]


def test_batch_scans_credits_once_to_find_people_and_once_to_rebuild_documents(
    spark, traffic, tmp_path
):
    source = create_source_with_extra_rows(
        spark, tmp_path / "source", person_film_work=FILLER_CREDITS
    )
    job = DocumentStream(create_sync(spark, str(tmp_path), [PERSONS]), source)
    edits = [
        edit(1, "film_work", film(1), "Retitled", 1.0),
        edit(2, "person", person(5), "Sam Busy"),
    ]
    assert (
        traffic(
            lambda: job.apply(
                create_small_dataframe(spark, edits, job.last_edits.schema)
            )
        )["read"]
        // FILLER_ROW_COUNT
        == 2
    )
    assert collect_by_key(job.sync.documents(PERSONS).read()).keys() == {
        person(n) for n in (1, 2, 3, 5)
    }


def test_batch_applies_edits_to_person_table_once(spark, traffic, tmp_path):
    source = create_source_with_extra_rows(
        spark,
        tmp_path / "source",
        person=[(person(n), "Al", OLD) for n in range(100, 100 + FILLER_ROW_COUNT)],
    )
    job = DocumentStream(create_sync(spark, str(tmp_path), [MOVIES]), source)
    edits = [
        edit(1, "film_work", film(2), "Undated", 1.0, modified=None),
        edit(2, "person", person(4), "Ivan"),
    ]
    assert (
        traffic(
            lambda: job.apply(
                create_small_dataframe(spark, edits, job.last_edits.schema)
            )
        )["read"]
        // FILLER_ROW_COUNT
        <= 2
    )
    assert collect_sorted_tuples(
        job.sync.documents(MOVIES).read().select("title", "actors_names")
    ) == [("Undated", ["Ivan"])]
