"""Ids in half their size, for the shuffles in which they are most of every row.

A UUID is random, so compression hardly shortens its 36 characters. Packed, it is 16 bytes. Any other text keeps
its own bytes, padded so as never to be 16, which makes packing lossless. It keeps equality, but not order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed_sql(name: str) -> str:
    """SQL for the packed form of a string column."""
    return f"""CASE WHEN `{name}` RLIKE r'{_UUID}' THEN unhex(replace(`{name}`, '-', ''))
        WHEN octet_length(`{name}`) < 16 THEN binary(`{name}`) ELSE concat(X'00', binary(`{name}`)) END"""


def unpacked_sql(name: str) -> str:
    """SQL for the text that a packed column stands for."""
    uuid = f"lower(hex(`{name}`))"
    for place in (9, 14, 19, 24):
        uuid = f"overlay({uuid} PLACING '-' FROM {place} FOR 0)"
    return f"if(length(`{name}`) = 16, {uuid}, string(substr(`{name}`, if(length(`{name}`) < 16, 1, 2))))"


def pack_ids(rows: DataFrame, *names: str) -> DataFrame:
    """Pack the named string columns."""
    return _convert_columns(rows, names, packed_sql)


def unpack_ids(rows: DataFrame, *names: str) -> DataFrame:
    """Turn the named packed columns back into text."""
    return _convert_columns(rows, names, unpacked_sql)


def with_packed_ids(
    rows: DataFrame, names: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``step(rows)``, during which those of the named columns that are strings are packed."""
    texts = [name for name, kind in rows.dtypes if name in names and kind == "string"]
    return unpack_ids(step(pack_ids(rows, *texts)), *texts)


def _convert_columns(
    rows: DataFrame, names: Sequence[str], sql: Callable[[str], str]
) -> DataFrame:
    """A generator pins each value: a plain column would be copied into filters, and joins would move ahead of it."""
    for name in names:
        rows = rows.withColumn(name, F.explode(F.array(F.expr(sql(name)))))
    return rows
