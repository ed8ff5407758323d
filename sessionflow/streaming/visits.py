"""Streaming visit jobs: deduplicated ingestion and hourly aggregation by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.clock import floor_time
from sessionflow.operators.cleaning import get_bad_timestamp_rows, clean_visits
from sessionflow.scratch import materialize
from sessionflow.sources.schemas import INPUT_SCHEMAS
from sessionflow.streaming.incremental import IncrementalJob
from sessionflow.streaming.state import deduplicate_stream

_GROUP_KEYS = ["hour_ts", "category"]


class VisitIngest(IncrementalJob):
    """Ingest cleaned, categorized visits, deduplicated by ``event_id``.

    Rows with invalid timestamps are written to ``quarantine``. The streaming state holds only
    the event IDs seen so far, so deduplication never rereads stored visits.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, domain_map: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self.domain_map = domain_map
        self.quarantine = self._table("quarantine", INPUT_SCHEMAS["visits"])
        self.output = self._table(
            "visits",
            "event_id bigint, user_id bigint, ts timestamp_ntz, url string, domain string, "
            "category string, visit_date date",
        )

    def result(self) -> DataFrame:
        """Return one row per visit with a valid timestamp."""
        return self.output.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        visits = clean_visits(stream, self.domain_map).select(self.output.columns)
        rejected = get_bad_timestamp_rows(stream).select(
            F.struct("*").alias("rejected")
        )
        return deduplicate_stream(visits, ["event_id"]).unionByName(
            rejected, allowMissingColumns=True
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        is_valid = F.col("rejected").isNull()
        self.quarantine.append(batch_id, changes.filter(~is_valid).select("rejected.*"))
        self.output.append(
            batch_id, changes.filter(is_valid).sortWithinPartitions("ts")
        )


class CategoryActivity(IncrementalJob):
    """Compute visit counts and exact distinct user counts per clock hour and category.

    State is keyed by hour, category and user, so the users of a hot category are never collected
    under a single key. Each micro-batch appends its incremental visit and new-user counts.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, domain_map: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self.domain_map = domain_map
        self.output = self._table(
            "activity",
            "hour_ts timestamp_ntz, category string, visit_count bigint, user_count bigint",
        )

    def result(self) -> DataFrame:
        """Return one row per hour and category with at least one visit."""
        return _sum_counts(self.output.read())

    def _changes(self, stream: DataFrame) -> DataFrame:
        visits = (
            clean_visits(stream, self.domain_map)
            .filter(F.col("category").isNotNull())
            .select(
                floor_time(F.col("ts"), 3600).alias("hour_ts"), "category", "user_id"
            )
        )
        user_deltas = deduplicate_stream(visits, [*_GROUP_KEYS, "user_id"]).select(
            *_GROUP_KEYS, F.lit(0), F.lit(1)
        )
        visit_deltas = visits.select(
            *_GROUP_KEYS, F.lit(1).alias("visit_count"), F.lit(0).alias("user_count")
        )
        return visit_deltas.union(user_deltas)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, _sum_counts(changes))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_GROUP_KEYS).agg(
        *(F.sum(col_name).alias(col_name) for col_name in ("visit_count", "user_count"))
    )
