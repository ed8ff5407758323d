"""Data quality checks on the raw inputs and their timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.clock import parse_wall_clock
from sessionflow.functions.numbers import finite_or_null
from sessionflow.operators.ranking import describe_frequencies, with_rank
from sessionflow.operators.sessions import sessionize
from sessionflow.scratch import materialize
from sessionflow.settings import OVERALL, PER_USER, Timeline


def compute_input_quality(raw_visits: DataFrame, raw_ram_log: DataFrame) -> DataFrame:
    """Count duplicate rows, invalid timestamps and missing values per source and user."""
    visit_quality = _compute_source_quality(
        raw_visits, "visits", "event_id", F.col("url")
    )
    sample_quality = _compute_source_quality(
        raw_ram_log, "ram_log", "sample_id", finite_or_null(F.col("used_mb"))
    )
    return visit_quality.unionByName(sample_quality)


def _compute_source_quality(
    df: DataFrame, source: str, id_col: str, value: Column
) -> DataFrame:
    parsed_df = df.select(
        F.lit(source).alias("source"),
        "user_id",
        id_col,
        parse_wall_clock(F.col("ts")).alias("ts"),
        value.isNull().alias("lacks_value"),
    )
    return parsed_df.groupBy("source", "user_id").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(id_col)).alias("repeated_rows"),
        F.count_if(F.col("ts").isNull()).alias("bad_time_rows"),
        F.count_if(F.col("ts").isNotNull() & F.col("lacks_value")).alias(
            "missing_value_rows"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def get_most_frequent_timestamps(
    visits: DataFrame, keys: Sequence[str] = PER_USER, limit: int = 10
) -> DataFrame:
    """Return the most frequent timestamps, which can indicate stuck clocks or restored tabs."""
    counts = visits.groupBy(*keys, "ts").agg(F.count("*").alias("visit_count"))
    return with_rank(counts, keys, [F.desc("visit_count"), "ts"], limit).select(
        *keys, "rank_no", "ts", "visit_count"
    )


def gap_diagnostics(visits: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Summarize the gaps between visits in one row, to help validate the session gap threshold."""
    sessionized_visits = sessionize(
        visits.select(*timeline.keys, "ts", "event_id"), timeline
    )
    grouped_by_gap = sessionized_visits.groupBy(
        F.col("time_diff").alias("value"), "new_session"
    )
    gaps = materialize(grouped_by_gap.agg(F.count("*").alias("frequency")))
    value = F.col("value")
    frequency = F.col("frequency")
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    stats = describe_frequencies(
        gaps.filter(value.isNotNull()), OVERALL, quartiles
    ).first()
    stat_literals = {
        name: F.lit(stat).cast("double") for name, stat in stats.asDict().items()
    }
    sum_of_squares = F.sum(frequency * (value - stat_literals["mean"]) ** 2)
    return gaps.agg(
        F.lit(stats.value_count).cast("bigint").alias("gap_count"),
        stat_literals["mean"].alias("mean_seconds"),
        F.sqrt(F.try_divide(sum_of_squares, stat_literals["value_count"] - 1)).alias(
            "std_seconds"
        ),
        F.min(value).alias("min_seconds"),
        *(stat_literals[name].alias(f"{name}_seconds") for name in quartiles),
        F.max(value).alias("max_seconds"),
        F.zeroifnull(F.sum(F.when(value == 0, frequency))).alias("zero_gaps"),
        F.zeroifnull(F.sum(F.when(F.col("new_session"), frequency))).alias(
            "session_starts"
        ),
    )
