"""Queries for traffic distribution and navigation flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import flows, traffic
from sessionflow.operators.cleaning import (
    categorize,
    drop_bad_timestamps,
    sanitize_urls,
    with_domain,
)
from sessionflow.sources.schemas import DOMAIN_MAP, VISITS


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's categories by visit count."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return traffic.category_distribution(visits)


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 15 most visited domains with their categories."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "domain", "category")
    return traffic.top_domains(visits)


def unmapped_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics for visited domains that are missing from the domain map."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    valid_visits = drop_bad_timestamps(raw_visits)
    visits = with_domain(valid_visits).select("event_id", "user_id", "ts", "domain")
    return traffic.unmapped_domains(visits, domain_map)


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and page counts per domain."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts", "url")
    return traffic.approx_domain_reach(sanitize_urls(visits))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that account for at least 0.1% of all visits, with approximate counts."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts", "url")
    return traffic.approx_top_pages(sanitize_urls(visits))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition probabilities per user."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return flows.category_transitions(visits)


def category_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the categories of each user's next 10 visits."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select("event_id", "user_id", "ts", "category")
    return flows.category_flow_forecast(visits)


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by inbound traffic flow from other domains."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    valid_visits = drop_bad_timestamps(raw_visits)
    visits = with_domain(valid_visits).select("event_id", "user_id", "ts", "domain")
    return flows.domain_flow_rank(visits)
