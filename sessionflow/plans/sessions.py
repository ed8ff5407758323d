"""Queries that sessionize visits and compute session-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import durations, sessions, summaries
from sessionflow.operators.cleaning import (
    categorize,
    clean_ram_log,
    drop_bad_timestamps,
    with_domain,
)
from sessionflow.operators.memory import sessionize_with_ram
from sessionflow.settings import OVERALL, Timeline
from sessionflow.sources.schemas import DOMAIN_MAP, RAM_LOG, VISITS


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its preceding gap and session ID, using a 15-minute timeout."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return sessions.sessionize(visits)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's span, pages, distinct counts, top category, switches and pace."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select(
        "event_id", "user_id", "ts", "url", "domain", "category"
    )
    return summaries.session_summary(visits)


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time and most visited category."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return summaries.primary_categories(visits)


def session_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domain and category switches per session."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "domain", "category")
    return summaries.session_switches(visits)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session summaries enriched with memory usage, start hour and day of week."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select(
        "event_id", "user_id", "ts", "url", "domain", "category"
    )
    raw_samples = ram_log.select(
        "sample_id", "user_id", "ts", "used_mb", "usage_percent"
    )
    samples = clean_ram_log(raw_samples)
    return summaries.session_features(visits, samples)


def single_timeline_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits and join memory samples on a single timeline across all users."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    visits_with_ram = sessionize_with_ram(
        visits.drop("user_id"), samples, Timeline(keys=OVERALL)
    )
    return visits_with_ram.select(
        "visit_no", "event_id", "ts", "time_diff", "session_id", "sample_id", "used_mb"
    )


def user_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit, session and category counts, time range and peak memory usage per user."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    visits_with_ram = sessionize_with_ram(visits, samples)
    return sessions.compute_run_metrics(visits_with_ram)


def category_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dwell time per user and category."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return sessions.category_dwell_time(visits)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all session durations with 40 equal-width bins."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return durations.duration_histogram(sessions.compute_session_spans(visits))


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of all session durations, scaled to overlay the histogram."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return durations.duration_density(sessions.compute_session_spans(visits))


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session metrics across gap thresholds of 5, 10, 15, 30 and 60 minutes."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return durations.session_gap_sweep(visits)
