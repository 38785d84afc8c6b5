"""Token-level views of a corpus: token positions, vocabulary and term statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfold.functions.relevance import idf
from reelfold.functions.text import tokens
from reelfold.operators.skew import ensure_parallelism
from reelfold.search.analysis import Analyzer
from reelfold.search.index import TextIndex, columns_to_units


def extract_token_positions(
    df: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return ``id, field, pos, token, is_stop`` for every token in the given text columns."""
    token_positions = ensure_parallelism(columns_to_units(df, fields)).select(
        "id", "field", F.posexplode(tokens("text")).alias("pos", "token")
    )
    return token_positions.withColumn("is_stop", analyzer.is_stop("token"))


def vocabulary(df: DataFrame, fields: Sequence[str], analyzer: Analyzer) -> DataFrame:
    """Return ``token, term, occurrences`` per distinct token, excluding stop words. Each token is stemmed once."""
    filtered_tokens = extract_token_positions(df, fields, analyzer).filter(
        "NOT is_stop"
    )
    token_counts = filtered_tokens.groupBy("token").agg(
        F.expr("count(*) AS occurrences")
    )
    return token_counts.select(
        "token",
        analyzer.terms_of_tokens(F.array("token"))[0].alias("term"),
        "occurrences",
    )


def compute_term_statistics(index: TextIndex) -> DataFrame:
    """Compute document frequency (in units), total frequency, maximum term frequency and IDF per field and term."""
    term_stats = index.postings.groupBy("field", "term").agg(
        F.expr("count(*) AS doc_freq"),
        F.expr("sum(tf) AS total_freq"),
        F.expr("bigint(max(tf)) AS max_tf"),
    )
    return index.with_field_statistics(term_stats).select(
        *term_stats.columns, idf("units", "doc_freq").alias("idf")
    )
