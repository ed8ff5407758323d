"""Row-level cleaning of visits and memory samples, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionflow import frames
from sessionflow.functions.clock import (
    WALL_CLOCK_PATTERN,
    day_name,
    floor_time,
    parse_wall_clock,
)
from sessionflow.functions.numbers import finite_or_null, bytes_to_megabytes
from sessionflow.functions.urls import clean_url, extract_domain
from sessionflow.sources.schemas import RAM_METRICS

DEFAULT_CATEGORY = "Other"


def drop_bad_timestamps(df: DataFrame) -> DataFrame:
    """Parse ``ts`` and drop rows where it is not a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    ts = F.col("ts")
    if isinstance(df.schema["ts"].dataType, StringType):
        df = df.filter(ts.rlike(WALL_CLOCK_PATTERN))
    return df.withColumn("ts", ts.try_cast("timestamp_ntz")).filter(ts.isNotNull())


def parse_valid_timestamp(df: DataFrame) -> Column:
    """Parse ``ts`` as ``drop_bad_timestamps`` does, returning null for rows it would drop."""
    if isinstance(df.schema["ts"].dataType, StringType):
        return parse_wall_clock(F.col("ts"))
    return F.col("ts").try_cast("timestamp_ntz")


def get_bad_timestamp_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that ``drop_bad_timestamps`` would drop, unchanged."""
    return df.filter(parse_valid_timestamp(df).isNull())


def with_domain(visits: DataFrame) -> DataFrame:
    """Add a ``domain`` column extracted from ``url``."""
    return visits.withColumn("domain", extract_domain(F.col("url")))


def sanitize_urls(visits: DataFrame) -> DataFrame:
    """Add ``domain`` and strip the query string and fragment from ``url``."""
    return with_domain(visits).withColumn("url", clean_url(F.col("url")))


def categorize(df: DataFrame, domain_map: DataFrame) -> DataFrame:
    """Add ``category`` by joining to ``domain_map`` on an exact ``domain`` match.

    Unmatched domains get 'Other', even if a parent domain is mapped. A null domain yields null.
    """
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join from
    # any branch of the plan that does not use the category.
    mapping_df = domain_map.select(F.col("domain").alias("_domain"), "category")
    category_agg = F.min("category").alias("_category")
    if frames.estimate_input_bytes(domain_map) <= frames.MAX_BROADCAST_BYTES:
        lookup_df = F.broadcast(
            mapping_df.coalesce(1).groupBy("_domain").agg(category_agg)
        )
    else:
        # AQE can split a skewed domain only if both join sides come directly from a shuffle.
        lookup_df = mapping_df.groupBy("_domain").agg(category_agg).hint("rebalance")
    category = F.coalesce("_category", F.lit(DEFAULT_CATEGORY))
    return (
        df.join(lookup_df, F.col("domain") == F.col("_domain"), "left")
        .withColumn("category", F.when(F.col("domain").isNotNull(), category))
        .drop("_domain", "_category")
    )


def with_time_features(visits: DataFrame) -> DataFrame:
    """Add hour, date and weekday name columns in local wall-clock time."""
    return visits.withColumns(
        {
            "visit_hour": F.hour("ts"),
            "visit_date": F.to_date("ts"),
            "day_name": day_name(F.weekday("ts")),
        }
    )


def clean_visits(visits: DataFrame, domain_map: DataFrame) -> DataFrame:
    """Clean raw visits: parse timestamps, sanitize URLs, and add category and time features."""
    return with_time_features(
        categorize(sanitize_urls(drop_bad_timestamps(visits)), domain_map)
    )


def clean_ram_log(ram_log: DataFrame) -> DataFrame:
    """Parse sample timestamps and replace non-numeric or non-finite metric values with null."""
    metric_columns = [name for name in RAM_METRICS if name in ram_log.columns]
    return drop_bad_timestamps(ram_log).withColumns(
        {
            name: finite_or_null(F.col(name).try_cast("double"))
            for name in metric_columns
        }
    )


def normalize_ram_readings(readings: DataFrame) -> DataFrame:
    """Convert raw memory readings to the memory log's units: megabytes and whole seconds."""
    return readings.select(
        "reading_id",
        "user_id",
        floor_time(F.col("read_at"), 1).alias("ts"),
        bytes_to_megabytes(F.col("total_bytes")).alias("total_mb"),
        bytes_to_megabytes(F.col("used_bytes")).alias("used_mb"),
        bytes_to_megabytes(F.col("available_bytes")).alias("available_mb"),
        "usage_percent",
    )
