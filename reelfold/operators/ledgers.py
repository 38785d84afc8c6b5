"""The three persistent ledgers of a sync, as rows of ``ledger, entity, id, error``.

``success``     every id that has ever passed validation, whether or not it was then loaded
``reject``      the first validation error recorded for an id
``load_error``  every distinct error with which the sink has refused an id

Entries never expire or change, so merging a run is append-only and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.operators.merging import union_all
from reelfold.operators.sieve import sparse_join

LEDGER_SCHEMA = "ledger string, entity string, id string, error string"
STRICT_MAPPING = "strict_mapping"

# The error is part of an entry's key only in the load-error ledger.
_REASON_SQL = "if(ledger = 'load_error', ifnull(error, ''), '') AS _reason"
_ENTRY_KEY = ["ledger", "entity", "id", "_reason"]


def success_entries(outcomes: DataFrame) -> DataFrame:
    """Build success entries from ``entity, id, outcome``. Validation precedes loading, so refused documents count."""
    validated = outcomes.filter("outcome != 'rejected'")
    return validated.selectExpr(
        "'success' AS ledger", "entity", "id", "string(NULL) AS error"
    )


def reject_entries(outcomes: DataFrame) -> DataFrame:
    """Build reject entries from ``entity, id, outcome, errors``. The error lists the distinct failing paths, sorted."""
    error_expr = "array_join(sort_array(array_distinct(errors.path)), ',') AS error"
    return outcomes.filter("outcome = 'rejected'").selectExpr(
        "'reject' AS ledger", "entity", "id", error_expr
    )


def load_error_entries(outcomes: DataFrame) -> DataFrame:
    """Build load-error entries from ``entity, id, outcome`` for the documents that the strict schema refused."""
    refused = outcomes.filter("outcome = 'refused'")
    return refused.selectExpr(
        "'load_error' AS ledger", "entity", "id", f"'{STRICT_MAPPING}' AS error"
    )


def build_ledger_entries(outcomes: DataFrame) -> DataFrame:
    """Build the entries for all three ledgers from document validation outcomes."""
    return union_all(
        build_entries(outcomes)
        for build_entries in (success_entries, reject_entries, load_error_entries)
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate an external ledger by entry key, keeping the minimum of an id's reject errors."""
    deduplicated = (
        entries.selectExpr("*", _REASON_SQL)
        .groupBy(*_ENTRY_KEY)
        .agg(F.min("error").alias("error"))
    )
    return deduplicated.selectExpr(
        "ledger", "entity", "id", "if(ledger = 'load_error', _reason, error) AS error"
    )


def find_new_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``entries`` that are not yet in the ledger.

    The ledger is first filtered to the run's ids, so it is scanned without being shuffled in full.
    """
    candidates = entries.selectExpr("*", _REASON_SQL)
    existing = sparse_join(
        ledger.selectExpr("*", _REASON_SQL), candidates, _ENTRY_KEY, "left_semi"
    )
    return candidates.join(existing, _ENTRY_KEY, "left_anti").select(entries.columns)
