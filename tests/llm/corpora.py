"""Small synthetic corpora and helpers for the training-data tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelfold.llm.linking import link_tiles

_LONG_TEXTS = ["w" * 70_000, "ab " * 40_000]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "12 34 !?",
    "a\u0301 😀 \u00a0 中文 ▁ \x00 end ",
    *_LONG_TEXTS,
]


def words(
    seed: int,
    count: int,
    syllables: Sequence[str] = "ba de ki lo mu na pe ri so tu".split(),
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed: int, count: int, **options: Sequence[str]) -> str:
    return " ".join(words(seed, count, **options))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with those an operator uses."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in column_names.split())
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each item's degree and the lowest index in its connected component."""
    degrees, roots = [0] * len(items), list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if is_linked(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((roots[i], roots[j]))
            roots = (
                roots
                if low == high
                else [low if root == high else root for root in roots]
            )
    return dict(enumerate(zip(degrees, roots, strict=True)))


def spy_on_compared_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[int]:
    """Patch ``link_tiles`` in ``module`` and return a list that records each call's input row count."""
    row_counts: list[int] = []

    def link_tiles_spy(tiled_df: DataFrame, *args: object) -> DataFrame:
        row_counts.append(tiled_df.count())
        return link_tiles(tiled_df, *args)

    monkeypatch.setattr(module, "link_tiles", link_tiles_spy)
    return row_counts


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
