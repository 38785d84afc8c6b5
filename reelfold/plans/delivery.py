"""Deliver a sync's documents to an external sink and record its responses."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reelfold.operators.merging import union_all
from reelfold.plans.entity import Entity
from reelfold.plans.sync import Sync
from reelfold.sources.bulk import (
    Receiver,
    build_bulk_actions,
    build_delete_actions,
    send_actions,
)
from reelfold.sources.store import StoredTable, create_small_dataframe, store
from reelfold.workspace import run_concurrently

logger = logging.getLogger(__name__)


def deliver(
    sync: Sync, build_actions: Callable[[Entity], DataFrame], receiver: Receiver
) -> DataFrame:
    """Send each entity's bulk actions in chunks of its batch size; return ``entity, id, ok, error, chunk``.

    Responses are persisted, so reading the result does not resend requests. Failed actions are recorded in the
    ``load_error`` ledger.
    """

    def send_entity(entity: Entity) -> DataFrame:
        start_time = time.monotonic()
        responses = send_actions(
            build_actions(entity), entity.name, receiver, entity.batch_size
        )
        responses = store(responses, f"{sync.state}/deliveries/{entity.name}")
        logger.info(
            "%s: sent %d actions in %.2f s",
            entity.name,
            responses.count(),
            time.monotonic() - start_time,
        )
        return responses

    responses = union_all(
        run_concurrently(
            sync.spark, [partial(send_entity, entity) for entity in sync.entities]
        )
    )
    sync.record(
        responses.filter("NOT ok").selectExpr(
            "'load_error' AS ledger", "entity", "id", "error"
        )
    )
    return responses


def deliver_changes(sync: Sync, receiver: Receiver) -> DataFrame:
    """Deliver the documents upserted or deleted since the last completed delivery."""
    checkpoints = StoredTable(
        sync.spark, f"{sync.state}/delivered", "entity string, version bigint"
    )
    delivered_versions = dict(checkpoints.read().collect())
    current_versions = {
        entity.name: sync.documents(entity).folder.version() for entity in sync.entities
    }

    def build_pending_actions(entity: Entity) -> DataFrame:
        changes = sync.documents(entity).changes_since(
            delivered_versions.get(entity.name, 0)
        )
        upsert_actions = build_bulk_actions(
            changes.filter("NOT _removed").drop("_removed"), entity.name
        )
        return upsert_actions.union(
            build_delete_actions(changes.filter("_removed"), entity.name)
        )

    responses = deliver(sync, build_pending_actions, receiver)
    checkpoints.replace(
        create_small_dataframe(
            sync.spark,
            list((delivered_versions | current_versions).items()),
            checkpoints.schema,
        )
    )
    return responses
