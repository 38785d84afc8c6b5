"""Streaming jobs for saved search alerts and trending searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfold.functions.text import plain_text
from reelfold.operators.ranking import top_k
from reelfold.operators.skew import skew_join
from reelfold.search.analysis import Analyzer
from reelfold.sources.store import StoredTable
from reelfold.streaming.runner import StreamJob, deduplicate_stream
from reelfold.workspace import materialize

ALERT_KEY = ["query_id", "id"]

_MATCHES_SCHEMA = (
    "query_id bigint, id string, edit_id bigint, committed_at timestamp_ntz"
)
_ALERTS_SCHEMA = (
    "query_id bigint, id string, first_at timestamp_ntz, matching_edits bigint"
)


class SavedSearchStream(StreamJob):
    """Maintains one alert per saved search and film, created when a film edit contains all the search terms."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        searches: DataFrame,
        analyzer: Analyzer,
    ):
        super().__init__(spark, base_path)
        self.analyzer = analyzer
        analyzed_searches = materialize(
            searches.select(
                "query_id", analyzer.term_counts("query_text").terms.term.alias("terms")
            )
        )
        self.search_terms = analyzed_searches.selectExpr(
            "query_id", "size(terms) AS needed", "explode(terms) AS term"
        )
        self.matches = StoredTable(
            spark, f"{base_path}/matches", _MATCHES_SCHEMA, [*ALERT_KEY, "edit_id"]
        )
        self.alerts = StoredTable(
            spark, f"{base_path}/alerts", _ALERTS_SCHEMA, ALERT_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        film_edits = stream_df.filter("source_table = 'film_work' AND NOT deleted")
        return film_edits.selectExpr(
            "edit_id", "id", "committed_at", "concat_ws(' ', name, description) AS text"
        )

    def apply(self, batch_df: DataFrame) -> None:
        matched_terms = skew_join(
            self.analyzer.explode_terms(batch_df.distinct(), "text"),
            self.search_terms,
            "term",
        )
        matches = materialize(
            matched_terms.groupBy(*self.matches.schema.names, "needed")
            .count()
            .filter("count = needed")
        )
        self.matches.upsert(matches)
        all_matches = self.matches.read(keys=matches.select(ALERT_KEY).distinct())
        self.alerts.upsert(
            all_matches.groupBy(*ALERT_KEY).agg(
                F.expr("min(committed_at) AS first_at"),
                F.expr("count(*) AS matching_edits"),
            )
        )


class TrendingSearchStream(StreamJob):
    """Counts requests per search query in sliding windows. Windows never close, so late requests are counted."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        state_partitions: int | None = None,
    ):
        super().__init__(spark, base_path, state_partitions)
        self.length = length
        self.slide = slide
        schema = "window_start timestamp_ntz, plain_text string, requests bigint"
        self.counts = StoredTable(
            spark, f"{base_path}/counts", schema, ["window_start", "plain_text"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests = stream_df.select(
            "request_id", "requested_at", plain_text("query_text").alias("plain_text")
        )
        return (
            deduplicate_stream(requests.filter("plain_text != ''"), ["request_id"])
            .groupBy(F.window("requested_at", self.length, self.slide), "plain_text")
            .agg(F.expr("count(*) AS requests"))
            .selectExpr("window.start AS window_start", "plain_text", "requests")
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.counts.upsert(batch_df)

    def leaders(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` search queries in each window by request count."""
        ranked = top_k(
            self.counts.read(), ["window_start"], [F.desc("requests"), "plain_text"], k
        )
        return ranked.select("window_start", "rank", "plain_text", "requests")
