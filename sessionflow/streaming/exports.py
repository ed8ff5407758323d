"""Merge overlapping exports of browser URL tables into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.streaming.incremental import IncrementalJob

_SCHEMA = (
    "user_id bigint, url string, row_id bigint, exported_at timestamp_ntz, "
    "last_visit_time bigint, title string, first_exported_at timestamp_ntz"
)
_KEY_COLUMNS = ["user_id", "url"]


class BrowserUrls(IncrementalJob):
    """Maintain the latest record and first export time for each user and URL.

    The latest export takes precedence regardless of arrival order, so batches may arrive out of
    order or be replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self._table("urls", _SCHEMA)

    def merge(self, export: DataFrame) -> None:
        """Upsert exported rows as the next batch."""
        self.apply(export)

    def result(self) -> DataFrame:
        """Return one row per user and URL."""
        return self.output.latest(_KEY_COLUMNS)

    def _changes(self, stream: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct("exported_at", "row_id", "last_visit_time", "title")
        )
        return (
            stream.filter(F.col("url").isNotNull())
            .groupBy(_KEY_COLUMNS)
            .agg(
                latest_record.alias("newest"),
                F.min("exported_at").alias("first_exported_at"),
            )
            .select(*_KEY_COLUMNS, "newest.*", "first_exported_at")
        )
