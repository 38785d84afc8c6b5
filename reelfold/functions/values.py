"""Numeric and ``timestamp_ntz`` expression helpers. All are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_finite(column: str) -> Column:
    """Return true for finite values and false for null, NaN and infinity."""
    return F.expr(f"coalesce(abs({column}) < double('inf'), false)")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the system time zone conversion that ``lit(datetime)`` applies."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def micros_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.expr(_micros_between_sql(start, end))


def period_start(column: str, seconds: int) -> Column:
    """Round a timestamp column down to a multiple of ``seconds`` since the Unix epoch."""
    offset_micros = (
        f"pmod({_micros_between_sql(_EPOCH, column)}, {seconds * 1_000_000})"
    )
    return F.expr(f"{column} - INTERVAL '0.000001' SECOND * {offset_micros}")


def _micros_between_sql(start: str, end: str) -> str:
    return f"bigint(cast(cast({end} - {start} AS INTERVAL SECOND) AS DECIMAL(19, 6)) * 1000000)"
