"""Queries that ingest, clean and validate the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import cleaning, local_time, quality
from sessionflow.scratch import create_folder
from sessionflow.sources import browser_history, domain_map
from sessionflow.sources.results import write_results
from sessionflow.sources.schemas import (
    BROWSER_URLS,
    DOMAIN_MAP,
    EVENT_TIMES,
    RAM_LOG,
    RAM_READINGS,
    USER_SETTINGS,
    VISITS,
)


def import_browser_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write exported browser URL tables as visit history files in each user's local time."""
    browser_urls = spark.read.schema(BROWSER_URLS).parquet(
        f"{data_dir}/browser_urls.parquet"
    )
    user_settings = spark.read.schema(USER_SETTINGS).parquet(
        f"{data_dir}/user_settings.parquet"
    )
    output_dir = output or create_folder(spark, "history")
    return browser_history.import_browser_history(
        browser_urls, user_settings, output_dir
    )


def publish_domain_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the domain map, write it flat and grouped, and return each category's domains."""
    mapping = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    return domain_map.publish_domain_map(
        mapping, output or create_folder(spark, "domains")
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each user's invalid, duplicate and incomplete rows, and quarantine the invalid ones."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    raw_tables = {"visits": raw_visits, "ram_log": ram_log}
    with write_results(
        spark, output or create_folder(spark, "quarantine")
    ) as quarantine:
        quarantine.save_all(
            {
                f"quarantined_{name}": cleaning.get_bad_timestamp_rows(df)
                for name, df in raw_tables.items()
            }
        )
    return quality.compute_input_quality(raw_visits, ram_log)


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse visit timestamps and drop the rows where they are invalid."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    return cleaning.drop_bad_timestamps(raw_visits)


def sanitize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the query string and fragment from each visited URL, and extract its domain."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = cleaning.sanitize_urls(raw_visits)
    return visits.select(
        "event_id", "user_id", visits["url"].alias("clean_url"), "domain"
    )


def categorize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid visit with its sanitized URL, domain, category, hour, date and weekday."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    mapping = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    return cleaning.clean_visits(raw_visits.drop("title", "received_at"), mapping)


def normalize_ram_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw memory readings to megabytes and whole seconds to backfill the RAM log."""
    ram_readings = spark.read.schema(RAM_READINGS).parquet(
        f"{data_dir}/ram_readings.parquet"
    )
    return cleaning.normalize_ram_readings(ram_readings)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert event times from ISO strings or epoch seconds to each user's local time."""
    event_times = spark.read.schema(EVENT_TIMES).parquet(
        f"{data_dir}/event_times.parquet"
    )
    user_settings = spark.read.schema(USER_SETTINGS).parquet(
        f"{data_dir}/user_settings.parquet"
    )
    return local_time.normalize_event_time(event_times, user_settings)


def busiest_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent timestamps in each user's history."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = cleaning.drop_bad_timestamps(raw_visits).select(
        "event_id", "user_id", "ts"
    )
    return quality.get_most_frequent_timestamps(visits)


def gap_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of time gaps between consecutive visits, across all users."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = cleaning.drop_bad_timestamps(raw_visits).select(
        "event_id", "user_id", "ts"
    )
    return quality.gap_diagnostics(visits)
