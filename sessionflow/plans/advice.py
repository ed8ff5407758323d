"""Recommendation queries: one per rule, reading only the inputs it needs, and one for all rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.models.predictor import Predictor
from sessionflow.operators import advice, memory
from sessionflow.operators.cleaning import (
    categorize,
    clean_ram_log,
    drop_bad_timestamps,
    with_domain,
)
from sessionflow.operators.summaries import summarize_sessions, select_summary_inputs
from sessionflow.plans.memory import category_ram_stats, session_ram_stats
from sessionflow.plans.prediction import latest_session_forecast
from sessionflow.plans.sessions import primary_category, session_switches
from sessionflow.scratch import materialize, create_folder, scope
from sessionflow.settings import AdviceSettings
from sessionflow.sources.results import write_results
from sessionflow.sources.schemas import DOMAIN_MAP, RAM_LOG, SAVED_MODEL, VISITS


def recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AdviceSettings = AdviceSettings(),
) -> DataFrame:
    """Evaluate all rules, write each user's recommendations as JSON records, and return them."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    domain_map = spark.read.schema(DOMAIN_MAP).parquet(f"{data_dir}/domain_map.parquet")
    ram_log = spark.read.schema(RAM_LOG).parquet(f"{data_dir}/ram_log.parquet")
    saved_model = spark.read.schema(SAVED_MODEL).parquet(
        f"{data_dir}/saved_model.parquet"
    )
    categorized = categorize(with_domain(drop_bad_timestamps(raw_visits)), domain_map)
    visits = categorized.select(
        "event_id", "user_id", "ts", "url", "domain", "category"
    )
    raw_samples = ram_log.select(
        "sample_id", "user_id", "ts", "used_mb", "usage_percent"
    )
    samples = clean_ram_log(raw_samples)
    predictor = Predictor.from_table(saved_model)
    output_dir = output or create_folder(spark, "advice")
    with scope(spark), write_results(spark, output_dir, "json") as results:
        enriched_visits = materialize(
            memory.enrich_visits(select_summary_inputs(visits), samples)
        )
        user_recommendations = advice.build_recommendations(
            enriched_visits,
            summarize_sessions(enriched_visits).select(
                "user_id", *advice.SESSION_INPUT_COLUMNS
            ),
            memory.category_ram_stats(enriched_visits),
            predictor.forecast_latest_sessions(enriched_visits),
            settings,
        )
        return results.save("recommendations", user_recommendations)


def late_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who start social media sessions late at night."""
    signals = advice.session_signals(primary_category(spark, data_dir))
    return advice.build_rules()["late_social"].flagged_users(signals)


def heavy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's categories with peak memory usage of at least 300 MB."""
    signals = advice.category_signals(category_ram_stats(spark, data_dir))
    return advice.build_rules()["heavy_categories"].flagged_users(signals)


def ram_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with sessions whose peak memory usage is unusually high for that user."""
    signals = advice.session_signals(session_ram_stats(spark, data_dir))
    return advice.build_rules()["ram_spikes"].flagged_users(signals)


def average_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average memory usage per session."""
    signals = advice.session_signals(session_ram_stats(spark, data_dir))
    return advice.build_rules()["average_ram"].flagged_users(signals)


def fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose sessions have frequent category switches."""
    signals = advice.session_signals(session_switches(spark, data_dir))
    return advice.build_rules()["fragmentation"].flagged_users(signals)


def late_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose peak browsing hour is late at night."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    visits = drop_bad_timestamps(raw_visits).select("event_id", "user_id", "ts")
    signals = advice.hour_signals(visits)
    return advice.build_rules()["late_peak"].flagged_users(signals)


def learning_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with few learning sessions and a notable share of entertainment sessions."""
    signals = advice.session_signals(primary_category(spark, data_dir))
    return advice.build_rules()["learning_balance"].flagged_users(signals)


def predicted_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users for whom the saved model predicts social media or entertainment next."""
    signals = latest_session_forecast(spark, data_dir)
    return advice.build_rules()["predicted_media"].flagged_users(signals)


def dominant_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users for whom a single domain accounts for over 30% of visits."""
    raw_visits = spark.read.schema(VISITS).parquet(f"{data_dir}/visits.parquet")
    valid_visits = drop_bad_timestamps(raw_visits)
    visits = with_domain(valid_visits).select("event_id", "user_id", "ts", "domain")
    signals = advice.domain_signals(visits)
    return advice.build_rules()["dominant_domain"].flagged_users(signals)
