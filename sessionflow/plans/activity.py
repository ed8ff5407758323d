"""Queries on browsing activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import activity
from sessionflow.operators.cleaning import categorize, drop_bad_timestamps, with_domain
from sessionflow.sources.schemas import DOMAIN_MAP, USER_SETTINGS, VISITS


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count for every hour of every active day, with the hourly mean."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.hourly_activity(visits)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count per active date, arranged by weekday."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.daily_activity(visits)


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count per weekday, starting with Monday."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.weekday_activity(visits)


def hour_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap counts of all visits by hour of day and weekday."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.hour_weekday_activity(visits)


def category_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of visits by hour of day for each user and category."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return activity.category_by_hour(visits)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top eight hours of the day by visit count."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.peak_hours(visits)


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visit counts over each user's reporting period, including inactive days."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    user_settings = spark.read.schema(USER_SETTINGS).parquet(
        f"{data_dir}/user_settings.parquet"
    )
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    return activity.day_spine(visits, user_settings)
