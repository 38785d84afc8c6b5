"""An inverted index backed by DataFrames.

The index is built from *units*: rows of ``id, field, element_id, text``. A unit is one top-level field of
a document (``element_id`` is empty) or one field of a nested object. A unit that may be too large for
one row, such as all cast names, can be split across rows flagged by the ``partial`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfold.functions.ids import with_packed_ids
from reelfold.functions.sql_text import is_in
from reelfold.operators.merging import union_all
from reelfold.operators.sieve import sparse_join
from reelfold.operators.skew import ensure_parallelism
from reelfold.search.analysis import Analyzer
from reelfold.workspace import materialize

UNIT_KEY = ["field", "id", "element_id"]
POSTING_KEY = ["field", "term", "id", "element_id"]

# Maximum number of query terms pushed down to a stored index scan so that it can skip irrelevant pages.
MAX_PUSHDOWN_TERMS = 2000

# Units with up to this many terms are merged in a single task. Longer units are distributed across all tasks.
SHORT_UNIT = 100_000


def columns_to_units(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot plain text columns into units."""
    stack_args = ", ".join(f"'{field}', `{field}`" for field in fields)
    return df.selectExpr(
        "id", "'' AS element_id", f"stack({len(fields)}, {stack_args}) AS (field, text)"
    )


@dataclass(frozen=True)
class TextIndex:
    """The inverted index tables and the analyser that must be applied to queries.

    ``postings``  field, term, id, element_id, tf (term frequency in the unit), dl (unit length)
    ``terms``     field, term, doc_freq (number of units containing the term)
    ``fields``    field, units (number of units with at least one term), total_length

    If ``stored`` is true, all three tables are on disk and the postings are globally sorted by field and term.
    """

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    analyzer: Analyzer
    stored: bool = False

    @classmethod
    def build(cls, units: DataFrame, analyzer: Analyzer) -> TextIndex:
        """Index ``units``, analysing each once. Terms are counted per row, so only ``partial`` rows need a shuffle."""
        analyzed_units = ensure_parallelism(units.filter("text != ''")).withColumn(
            "counts", analyzer.term_counts("text")
        )
        analyzed_units = materialize(
            analyzed_units.select("*", "counts.*").drop("text", "counts")
        ).filter("dl > 0")
        postings = analyzed_units.selectExpr("*", "inline(terms)")
        if "partial" in units.columns:
            parts = analyzed_units.filter("partial").select(*UNIT_KEY, "dl", "terms")
            unit_lengths = materialize(
                with_packed_ids(parts, ["id"], _compute_unit_lengths)
            )
            postings = union_all(
                [
                    postings.filter("NOT partial"),
                    materialize(_merge_postings(parts, unit_lengths)),
                ]
            )
            analyzed_units = union_all(
                [analyzed_units.filter("NOT partial"), unit_lengths]
            )
        postings = postings.select(*POSTING_KEY, "tf", "dl")
        terms = postings.groupBy("field", "term").agg(F.expr("count(*) AS doc_freq"))
        fields = analyzed_units.groupBy("field").agg(
            F.expr("count(*) AS units"), F.expr("sum(dl) AS total_length")
        )
        return cls(postings, terms, fields, analyzer)

    def with_field_statistics(self, df: DataFrame) -> DataFrame:
        """Join ``units`` and ``mean_length`` on ``field``. The statistics (one row per field) are broadcast."""
        field_stats = self.fields.selectExpr(
            "field", "units", "total_length / units AS mean_length"
        )
        return df.join(F.broadcast(field_stats), "field")

    def with_stored_terms(self) -> TextIndex:
        """Return the index with its vocabulary materialised to avoid recomputing it on repeated reads."""
        return self if self.stored else replace(self, terms=materialize(self.terms))

    def postings_for(self, query_terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for the ``field, term`` pairs in ``query_terms``."""
        if self.stored:
            pairs = (
                query_terms.select("field", "term")
                .distinct()
                .take(MAX_PUSHDOWN_TERMS + 1)
            )
            if len(pairs) <= MAX_PUSHDOWN_TERMS:
                fields, terms = (
                    {pair[name] for pair in pairs} for name in ("field", "term")
                )
                return self.postings.filter(is_in("field", fields)).filter(
                    is_in("term", terms)
                )
        return self.postings


def _compute_unit_lengths(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*UNIT_KEY).agg(F.expr("int(sum(dl)) AS dl"))


def _merge_postings(parts: DataFrame, unit_lengths: DataFrame) -> DataFrame:
    """Merge the postings of units that span multiple rows. Short units need only one shuffle."""

    def sum_term_frequencies(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", "inline(terms)")
            .groupBy(*POSTING_KEY, "dl")
            .agg(F.expr("int(sum(tf)) AS tf"))
        )

    def merge_short_units(df: DataFrame) -> DataFrame:
        return sum_term_frequencies(
            df.withColumn(
                "dl", F.sum("dl").over(Window.partitionBy(*UNIT_KEY)).cast("int")
            )
        )

    long_units = materialize(unit_lengths.filter(f"dl > {SHORT_UNIT}"))
    short_unit_postings = with_packed_ids(
        sparse_join(parts, long_units, UNIT_KEY, "left_anti"), ["id"], merge_short_units
    )
    return union_all(
        [
            short_unit_postings,
            sum_term_frequencies(sparse_join(parts.drop("dl"), long_units, UNIT_KEY)),
        ]
    )
