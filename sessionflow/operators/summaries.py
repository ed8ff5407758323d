"""Session-level aggregations: summaries, and features that extend them with memory statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.clock import seconds_between
from sessionflow.operators.sessions import (
    UNKNOWN_CATEGORY,
    sessionize_spans,
    compute_slot_spans,
    with_switch_flags,
)
from sessionflow.operators.timeline import with_context
from sessionflow.settings import PER_USER, Timeline

SUMMARY_COLUMNS = (
    "session_start",
    "session_end",
    "page_count",
    "unique_domains",
    "unique_categories",
    "primary_category",
    "session_duration_minutes",
    "domain_switches",
    "category_switches",
    "avg_time_per_page_seconds",
)
RAM_STATISTICS = (
    "mean_used_mb",
    "peak_used_mb",
    "mean_usage_percent",
    "peak_usage_percent",
)
FEATURE_COLUMNS = (
    *SUMMARY_COLUMNS,
    *RAM_STATISTICS,
    "session_start_hour",
    "session_start_dayofweek",
)

# Maps each rollup metric to the function that re-aggregates it at a coarser grain.
_ROLLUP_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "visit_count": F.sum,
    "page_count": F.sum,
    "domain_switches": F.sum,
    "category_switches": F.sum,
    "sum_used_mb": F.sum,
    "count_used_mb": F.sum,
    "peak_used_mb": F.max,
    "sum_usage_percent": F.sum,
    "count_usage_percent": F.sum,
    "peak_usage_percent": F.max,
}


def _primary_category() -> Column:
    """Aggregate per-category counts to the most visited category, breaking ties alphabetically."""
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("visit_count"), "category")
    )
    return F.coalesce(F.min(sort_key)["category"], F.lit(UNKNOWN_CATEGORY)).alias(
        "primary_category"
    )


def session_summary(visits: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Aggregate categorized visits into one row of ``SUMMARY_COLUMNS`` per session."""
    context = with_context(
        select_summary_inputs(visits, timeline.keys), timeline=timeline
    )
    summary = summarize_sessions(with_switch_flags(context, timeline), timeline.keys)
    return summary.select(*timeline.keys, "session_id", *SUMMARY_COLUMNS)


def session_features(
    visits: DataFrame, samples: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Return ``session_summary`` plus memory usage at visit time, start hour and weekday."""
    context = with_context(
        select_summary_inputs(visits, timeline.keys),
        samples.select(*timeline.keys, "ts", "sample_id", "used_mb", "usage_percent"),
        timeline,
    ).select("*", "sample.used_mb", "sample.usage_percent")
    features = summarize_sessions(with_switch_flags(context, timeline), timeline.keys)
    return features.select(*timeline.keys, "session_id", *FEATURE_COLUMNS)


def primary_categories(visits: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Return each session's start and primary category without shuffling individual visits."""
    session_keys = [*timeline.keys, "session_id"]
    spans = sessionize_spans(
        compute_slot_spans(visits, timeline, by=["category"]), timeline
    )
    sessions = merge_rollups(
        merge_rollups(spans, [*session_keys, "category"]),
        session_keys,
        _primary_category(),
    )
    return sessions.select(*session_keys, "session_start", "primary_category")


def session_switches(visits: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Count the domain and category switches per session in a single aggregation."""
    projected = visits.select(*timeline.keys, "ts", "event_id", "domain", "category")
    flagged_visits = with_switch_flags(
        with_context(projected, timeline=timeline), timeline
    )
    return flagged_visits.groupBy(*timeline.keys, "session_id").agg(
        F.count_if("domain_switch").alias("domain_switches"),
        F.count_if("category_switch").alias("category_switches"),
    )


def select_summary_inputs(
    visits: DataFrame, keys: Sequence[str] = PER_USER
) -> DataFrame:
    """Select the columns needed for a summary, reducing ``url`` to true if present, else null."""
    has_url = F.when(F.col("url").isNotNull(), True)
    return visits.select(
        *keys, "ts", "event_id", "domain", "category", has_url.alias("url")
    )


def summarize_sessions(
    flagged_visits: DataFrame, keys: Sequence[str] = PER_USER
) -> DataFrame:
    """Compute all session metrics from visits with ``session_id`` and ``SWITCH_FLAG_COLUMNS``.

    A shared account may never go idle, so the data can be heavily skewed towards one session.
    Visits are therefore aggregated in stages: by domain, by category, then by session. Each stage
    partially aggregates before its shuffle, and distinct counts are just row counts of the
    previous stage.
    """
    session_keys = [*keys, "session_id"]
    return summarize_domain_rollups(
        roll_up_domains(flagged_visits, session_keys), session_keys
    )


def roll_up_domains(flagged_visits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate visits per ``by`` group and domain: the first stage of ``summarize_sessions``."""
    agg_exprs = [
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("visit_count"),
        F.count("url").alias("page_count"),
        F.count_if("domain_switch").alias("domain_switches"),
        F.count_if("category_switch").alias("category_switches"),
    ]
    if "used_mb" in flagged_visits.columns:
        for name in ("used_mb", "usage_percent"):
            agg_exprs += [
                F.sum(name).alias(f"sum_{name}"),
                F.count(name).alias(f"count_{name}"),
                F.max(name).alias(f"peak_{name}"),
            ]
    return flagged_visits.groupBy(*by, "category", "domain").agg(*agg_exprs)


def merge_rollups(
    rollups: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate rollup metrics at the coarser grain ``by``, and compute any ``extra_aggs``."""
    columns = rollups.columns
    agg_exprs = [
        agg(name).alias(name)
        for name, agg in _ROLLUP_AGGREGATES.items()
        if name in columns
    ]
    return rollups.groupBy(*by).agg(*agg_exprs, *extra_aggs)


def summarize_domain_rollups(
    by_domain: DataFrame, session_keys: Sequence[str]
) -> DataFrame:
    """Run the remaining stages of ``summarize_sessions`` on one row per session and domain."""
    sessions = merge_rollups(
        merge_rollups(
            by_domain, [*session_keys, "category"], F.count("domain").alias("domains")
        ),
        session_keys,
        F.sum("domains").alias("unique_domains"),
        F.count("category").alias("unique_categories"),
        _primary_category(),
    )
    duration_seconds = seconds_between(F.col("session_start"), F.col("session_end"))
    derived_columns = {
        "session_duration_minutes": duration_seconds / 60,
        "avg_time_per_page_seconds": F.try_divide(duration_seconds, "page_count"),
        "session_start_hour": F.hour("session_start"),
        "session_start_dayofweek": F.weekday("session_start"),
    }
    if "sum_used_mb" in by_domain.columns:
        for name in ("used_mb", "usage_percent"):
            derived_columns[f"mean_{name}"] = F.try_divide(
                f"sum_{name}", f"count_{name}"
            )
    return sessions.withColumns(derived_columns)
