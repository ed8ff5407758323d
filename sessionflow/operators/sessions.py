"""Sessionization: group consecutive visits separated by at most the timeline's inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.frames import quote_column_name
from sessionflow.functions.clock import seconds_between
from sessionflow.operators.timeline import (
    preceding_frame,
    cumulative_frame,
    slot_number,
    is_session_start,
    with_context,
)
from sessionflow.settings import PER_USER, Timeline

UNKNOWN_CATEGORY = "Unknown"

SESSION_COLUMNS = ("time_diff", "new_session", "session_id")
SWITCH_FLAG_COLUMNS = ("domain_switch", "category_switch")


def with_session_boundaries(
    context: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Add ``time_diff`` and ``new_session`` to the output of ``with_context``."""
    return context.withColumns(
        {
            "time_diff": seconds_between(F.col("previous.ts"), F.col("ts")),
            "new_session": is_session_start("previous.ts", "ts", timeline),
        }
    )


def with_switch_flags(context: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Flag domain and category changes within a session in the output of ``with_context``.

    A null on either side counts as a change, even if both values are null.
    """
    is_same_session = ~is_session_start("previous.ts", "ts", timeline)
    for name in ("domain", "category"):
        has_changed = F.coalesce(F.col(name) != F.col("previous")[name], F.lit(True))
        context = context.withColumn(f"{name}_switch", is_same_session & has_changed)
    return context


def sessionize(visits: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Add the seconds since the previous visit, a session start flag and a 1-based session ID."""
    sessionized = with_session_boundaries(
        with_context(visits, timeline=timeline), timeline
    )
    return sessionized.select(*map(quote_column_name, visits.columns), *SESSION_COLUMNS)


def compute_slot_spans(
    visits: DataFrame, timeline: Timeline = Timeline(), by: Sequence[str] = ()
) -> DataFrame:
    """Return partial sessions: start, end and visit count per timeline, slot and ``by`` group."""
    return (
        visits.groupBy(
            *timeline.keys, *by, slot_number("ts", timeline.gap_seconds).alias("slot")
        )
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count("*").alias("visit_count"),
        )
        .drop("slot")
    )


def sessionize_spans(spans: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Assign the same ``session_id`` to spans that overlap or are at most the session gap apart.

    The spans are slots or sessions, so a timeline has only a few rows per gap-length interval.
    """
    window = Window.partitionBy(*timeline.keys).orderBy("session_start", "session_end")
    is_new_session = is_session_start("_reached", "session_start", timeline)
    return (
        spans.withColumn("_reached", F.max("session_end").over(preceding_frame(window)))
        .withColumn(
            "session_id", F.count_if(is_new_session).over(cumulative_frame(window))
        )
        .drop("_reached")
    )


def compute_session_spans(
    visits: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Return each session's start, end and visit count without shuffling individual visits."""
    slot_spans = sessionize_spans(compute_slot_spans(visits, timeline), timeline)
    return slot_spans.groupBy(*timeline.keys, "session_id").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("visit_count").alias("visit_count"),
    )


def category_dwell_time(
    visits: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Return the visit count and dwell time in seconds per date and category.

    A visit's dwell time runs until the next visit in the same session. It is computed on that
    next visit's row and attributed to the date and category of the earlier visit.
    """
    projected = visits.select(*timeline.keys, "ts", "event_id", "category")
    previous_ts = F.when(~F.col("new_session"), F.col("previous.ts"))
    visit_row = "ts", "category", F.lit(1), F.lit(0.0)
    dwell_row = previous_ts, "previous.category", F.lit(0), "time_diff"
    stacked = F.stack(F.lit(2), *visit_row, *dwell_row)
    return (
        with_session_boundaries(with_context(projected, timeline=timeline), timeline)
        .select(*timeline.keys, stacked.alias("ts", "category", "visits", "seconds"))
        .filter(F.col("ts").isNotNull())
        .fillna({"category": UNKNOWN_CATEGORY})
        .groupBy(*timeline.keys, F.to_date("ts").alias("visit_date"), "category")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.sum("seconds").cast("bigint").alias("dwell_seconds"),
        )
    )


def compute_run_metrics(
    merged_visits: DataFrame, keys: Sequence[str] = PER_USER
) -> DataFrame:
    """Compute summary metrics from visits with ``category``, ``new_session`` and ``used_mb``."""
    by_category = merged_visits.groupBy(*keys, "category").agg(
        F.count("*").alias("events"),
        F.count_if("new_session").alias("sessions"),
        F.min("ts").alias("window_start"),
        F.max("ts").alias("window_end"),
        F.max("used_mb").alias("peak_ram_mb"),
    )
    return by_category.groupBy(*keys).agg(
        F.zeroifnull(F.sum("events")).alias("events"),
        F.zeroifnull(F.sum("sessions")).alias("sessions"),
        F.count("category").alias("categories"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.max(F.when(F.col("category").isNotNull(), F.col("peak_ram_mb"))).alias(
            "peak_ram_mb"
        ),
    )
