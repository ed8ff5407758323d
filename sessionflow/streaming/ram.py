"""Streaming ingestion and per-minute aggregation of memory readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.clock import floor_time
from sessionflow.functions.numbers import finite_or_null
from sessionflow.operators.cleaning import normalize_ram_readings
from sessionflow.sources.schemas import INPUT_SCHEMAS
from sessionflow.streaming.incremental import IncrementalJob
from sessionflow.streaming.plain_sink import append_stream
from sessionflow.streaming.runner import Schedule

_MINUTE_KEYS = ["user_id", "minute_ts"]


def append_readings(
    readings: DataFrame, log_dir: str, schedule: Schedule = Schedule()
) -> None:
    """Append a stream of raw readings to a memory log exactly once, even across restarts.

    The log is a plain Parquet directory with the ``ram_log`` schema, so batch and streaming jobs
    can read it directly, including any pre-existing files.
    """
    samples = (
        normalize_ram_readings(readings)
        .withColumnRenamed("reading_id", "sample_id")
        .withColumn("ts", F.col("ts").cast("string"))
    )
    append_stream(samples, log_dir, schedule)


def ingest_ram(
    readings: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Append raw readings to ``ram_log.parquet`` in ``folder``, and return all logged readings."""
    log_dir = f"{folder}/ram_log.parquet"
    append_readings(readings, log_dir, schedule)
    return (
        readings.sparkSession.read.schema(INPUT_SCHEMAS["ram_log"])
        .parquet(log_dir)
        .withColumnRenamed("sample_id", "reading_id")
        .withColumn("ts", F.col("ts").try_cast("timestamp_ntz"))
    )


class RamMinutes(IncrementalJob):
    """Aggregate raw readings into mean and peak memory usage per user and minute.

    The state holds sums and counts, so late readings are merged without rescanning earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self._table(
            "minutes",
            "user_id bigint, minute_ts timestamp_ntz, reading_count bigint, mean_used_mb double, "
            "peak_used_mb double, mean_usage_percent double, peak_usage_percent double",
        )

    def result(self) -> DataFrame:
        """Return the mean and peak of both metrics for each user and minute with a reading."""
        return self.output.latest(_MINUTE_KEYS)

    def _changes(self, stream: DataFrame) -> DataFrame:
        aggregations = [
            agg_func(finite_or_null(F.col(metric))).alias(f"{prefix}_{metric}")
            for metric in ("used_mb", "usage_percent")
            for prefix, agg_func in [("mean", F.avg), ("peak", F.max)]
        ]
        return (
            normalize_ram_readings(stream)
            .withColumn("minute_ts", floor_time(F.col("ts"), 60))
            .groupBy(_MINUTE_KEYS)
            .agg(F.count("*").alias("reading_count"), *aggregations)
        )
