"""Queries that relate memory usage to browsing activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import memory
from sessionflow.operators.cleaning import (
    categorize,
    clean_ram_log,
    drop_bad_timestamps,
    with_domain,
)
from sessionflow.plans.sessions import session_features
from sessionflow.sources.schemas import DOMAIN_MAP, RAM_METRICS, RAM_LOG, VISITS


def align_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each visit to the latest memory sample at or before it."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", *RAM_METRICS))
    return memory.align_ram(visits, samples)


def session_ram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and peak memory usage over each session's visits."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    raw_samples = ram_log.select(
        "sample_id", "user_id", "ts", "used_mb", "usage_percent"
    )
    samples = clean_ram_log(raw_samples)
    sessionized = memory.sessionize_with_ram(visits, samples)
    return memory.ram_stats(sessionized, ["user_id", "session_id"])


def _categories_with_ram(
    spark: SparkSession, data_dir: str, *metric_columns: str
) -> DataFrame:
    """Return valid visits with their category and the ``metric_columns`` of their as-of sample."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    samples = clean_ram_log(
        ram_log.select("sample_id", "user_id", "ts", *metric_columns)
    )
    return memory.align_ram(visits, samples)


def category_ram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and peak memory usage for each user and category."""
    aligned = _categories_with_ram(spark, data_dir, "used_mb", "usage_percent")
    return memory.category_ram_stats(aligned)


def category_ram_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the memory usage observed during their visits, across all users."""
    aligned = _categories_with_ram(spark, data_dir, "used_mb", "usage_percent")
    return memory.category_ram_ranking(aligned)


def category_ram_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of memory usage for each category."""
    return memory.category_ram_box(_categories_with_ram(spark, data_dir, "used_mb"))


def ram_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's matched sample staleness, and its memory usage from fresh samples."""
    return memory.ram_staleness_audit(_categories_with_ram(spark, data_dir, "used_mb"))


def ram_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's memory usage time series with row numbers, without resampling."""
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    return memory.ram_timeline(samples)


def approx_ram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of each user's memory usage."""
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    return memory.approx_ram_quantiles(samples)


def session_sample_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory usage statistics over all samples taken during each session."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    return memory.session_sample_ram_stats(visits, samples)


def domain_ram_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increase in memory usage across the visits to each domain."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    valid_visits = drop_bad_timestamps(raw_visits)
    visits = with_domain(valid_visits).select("event_id", "user_id", "ts", "domain")
    samples = clean_ram_log(ram_log.select("sample_id", "user_id", "ts", "used_mb"))
    return memory.domain_ram_growth(visits, samples)


def ram_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each session activity feature and each memory feature."""
    return memory.ram_activity_correlation(session_features(spark, data_dir))
