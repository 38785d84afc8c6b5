"""Data quality jobs: validation, rejected records, ledgers and audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.jobs.common import run_full_load, create_sync
from reelfold.operators.ledgers import (
    load_error_entries,
    reject_entries,
    success_entries,
)
from reelfold.operators.links import Tables
from reelfold.operators.merging import union_all
from reelfold.operators.validation import FieldRule, apply_rules
from reelfold.plans import audits
from reelfold.plans.edits import overlay_edits, get_latest_edits
from reelfold.plans.entity import Entity
from reelfold.plans.movies import MOVIES
from reelfold.plans.persons import PERSONS, explain_unloaded_people
from reelfold.plans.sync import CATALOGUE_ENTITIES, union_per_entity
from reelfold.sources.store import store
from reelfold.sources.tables import NAME_COLUMNS, PLACEHOLDER, open_source
from reelfold.workspace import run_concurrently, materialize, create_scratch_folder

WHITE_SPACE = " \t\r\n"


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _has_content(text: Column) -> Column:
    return ~text.isin("", PLACEHOLDER)


FILM_RULES = (
    FieldRule(
        "title",
        rewrite=lambda title: F.regexp_replace(
            _trim_whitespace(title), f"[{WHITE_SPACE}]+", " "
        ),
        check=_has_content,
    ),
    FieldRule(
        "description",
        rewrite=lambda text: F.when(
            _has_content(_trim_whitespace(text)), _trim_whitespace(text)
        ),
    ),
    FieldRule("rating", check=lambda rating: rating.between(0, 10)),
)


def custom_film_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[FieldRule] = FILM_RULES,
) -> DataFrame:
    """Clean and validate films with per-field rules, and write valid and rejected rows separately."""
    output_dir = output or create_scratch_folder(spark)
    validated = apply_rules(
        open_source(spark, data_dir)["film_work"].drop("modified"), rules
    )
    validated = validated.withColumn(
        "errors", F.expr("sort_array(array_distinct(errors.path))")
    )
    splits = {
        "good": validated.filter("size(errors) = 0"),
        "rejected": validated.filter("size(errors) > 0"),
    }
    return union_all(
        run_concurrently(
            spark,
            [partial(store, df, f"{output_dir}/{name}") for name, df in splits.items()],
        )
    )


def movie_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid movies, and return each error with the path of its field or nested element.

    Genres and people are written to a flat ``elements`` table next to the movies, which avoids aggregating the cast.
    """
    tables = open_source(spark, data_dir)
    output_dir = output or create_scratch_folder(spark)
    rejected = store(MOVIES.rejects(tables), f"{output_dir}/documents")
    store(
        MOVIES.elements(MOVIES.only(tables, rejected.select("id"))),
        f"{output_dir}/elements",
    )
    return rejected.selectExpr("id", "inline(errors)")


def person_film_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load persons, and return the film, role and field of each error that caused a person to be rejected."""
    sync = create_sync(spark, output, [PERSONS])
    sync.run_cycle(open_source(spark, data_dir))
    return sync.faults(PERSONS).read().withColumnRenamed("child_id", "film_id")


def person_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reasons for each person that fails validation or the strict schema check."""
    return explain_unloaded_people(open_source(spark, data_dir))


def reject_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rejects back to invalid source rows, to show which fixes would unblock the most documents."""
    return audits.find_root_causes(open_source(spark, data_dir))


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken references, duplicates and mislabelled rows in both link tables."""
    tables = open_source(spark, data_dir)
    return union_all(
        audits.count_link_violations(tables, link) for link in MOVIES.links
    )


def audit_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder text left in any field of the loadable documents."""
    tables = open_source(spark, data_dir)
    return union_per_entity(
        spark, lambda entity: audits.find_placeholders(entity.collection(tables))
    )


def index_acceptance_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full movie load, then compute acceptance counts from the stored table."""
    tables = open_source(spark, data_dir)
    return audits.compute_acceptance_counts(
        run_full_load(spark, tables, MOVIES, output), tables["film_work"]
    )


def merge_success_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a run's valid ids into the success ledger, which holds every id that ever passed validation."""
    tables = open_source(spark, data_dir)
    entries = success_entries(
        union_per_entity(spark, lambda entity: entity.outcomes(tables))
    )
    return _merge_ledger(tables, "success", entries, output).drop("error")


def merge_reject_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a run's validation errors into the reject ledger, keeping the first error for each id."""
    tables = open_source(spark, data_dir)
    entries = reject_entries(
        union_per_entity(
            spark,
            lambda entity: entity.rejects(tables).select("id", "outcome", "errors"),
        )
    )
    return _merge_ledger(tables, "reject", entries, output)


def merge_load_error_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge persons that fail the strict schema check into the persistent load error ledger."""
    tables = open_source(spark, data_dir)
    entries = load_error_entries(
        PERSONS.outcomes(tables).withColumn("entity", F.lit(PERSONS.name))
    )
    return _merge_ledger(tables, "load_error", entries, output)


def retry_rejected_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every document in the reject ledger from the edited sources, and load those that are now valid."""
    tables = open_source(spark, data_dir)
    sync = create_sync(spark, output)
    edited_tables = overlay_edits(
        tables, materialize(get_latest_edits(tables["catalog_edits"]))
    )
    sync.adopt_ledgers(tables["sync_ledger"])
    outcomes = sync.retry_rejected(edited_tables)

    def get_current_labels(entity: Entity) -> DataFrame:
        return edited_tables[entity.root].selectExpr(
            "id", f"{NAME_COLUMNS[entity.root]} AS label"
        )

    is_known_entity = F.col("entity").isin(
        [entity.name for entity in CATALOGUE_ENTITIES]
    )
    rejects = sync.ledger.read().filter("ledger = 'reject'").filter(is_known_entity)
    labels = union_per_entity(spark, get_current_labels)
    retried = rejects.join(
        outcomes.join(labels, ["entity", "id"]), ["entity", "id"], "left"
    )
    return retried.selectExpr(
        "entity", "id", "ifnull(outcome, 'gone') AS outcome", "label"
    )


def _merge_ledger(
    tables: Tables, ledger_name: str, entries: DataFrame, output: str | None
) -> DataFrame:
    """Merge entries into a ledger from earlier syncs, flagging the inserted rows with ``is_new``."""
    sync = create_sync(entries.sparkSession, output)
    in_ledger = F.col("ledger") == ledger_name
    sync.adopt_ledgers(tables["sync_ledger"].filter(in_ledger))
    is_new = f"_version > {sync.ledger.folder.version()} AS is_new"
    sync.record(materialize(entries))
    return (
        sync.ledger.read_versioned()
        .filter(in_ledger)
        .selectExpr("entity", "id", "error", is_new)
    )
