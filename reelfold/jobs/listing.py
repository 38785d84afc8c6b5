"""Job discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelfold.jobs import (
    estimates,
    indexing,
    loading,
    models,
    network,
    quality,
    raw,
    searching,
    streams,
    syncing,
)

_JOB_MODULES = (
    loading,
    syncing,
    quality,
    raw,
    indexing,
    searching,
    streams,
    network,
    estimates,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
