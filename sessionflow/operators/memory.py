"""As-of join of visits with RAM samples, and the derived memory usage statistics.

``aligned_visits`` refers to the output of ``align_ram``. Statistics over it weight every visit
equally, so a sample counts once for each visit it is joined to.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.frames import quote_column_name
from sessionflow.functions.clock import seconds_between
from sessionflow.functions.numbers import FLOAT_TOLERANCE
from sessionflow.operators.ranking import describe_frequencies, with_rank
from sessionflow.operators.sessions import (
    SESSION_COLUMNS,
    SWITCH_FLAG_COLUMNS,
    with_session_boundaries,
    with_switch_flags,
)
from sessionflow.operators.summaries import RAM_STATISTICS
from sessionflow.operators.timeline import with_row_number, slot_number, with_context
from sessionflow.scratch import materialize
from sessionflow.settings import OVERALL, PER_USER, Timeline
from sessionflow.sources.schemas import RAM_METRICS

# Columns that identify the source sample of a visit's RAM metrics.
SAMPLE_REF_COLUMNS = ("sample_id", "sample_ts")
ACTIVITY_FEATURES = (
    "session_duration_minutes",
    "page_count",
    "unique_domains",
    "unique_categories",
    "domain_switches",
    "category_switches",
    "avg_time_per_page_seconds",
)


def _get_metric_columns(samples: DataFrame) -> list[str]:
    return [name for name in RAM_METRICS if name in samples.columns]


def align_ram(
    visits: DataFrame,
    samples: DataFrame,
    timeline: Timeline = Timeline(),
    max_age_seconds: float | None = None,
) -> DataFrame:
    """Add the id, timestamp and metrics of the latest sample at or before each visit.

    All metrics come from the same sample; nulls are not forward-filled from older ones. They are
    all null if no sample matches, or if the match is older than ``max_age_seconds``.
    """
    return sessionize_with_ram(visits, samples, timeline, max_age_seconds).drop(
        "visit_no", *SESSION_COLUMNS
    )


def sessionize_with_ram(
    visits: DataFrame,
    samples: DataFrame,
    timeline: Timeline = Timeline(),
    max_age_seconds: float | None = None,
) -> DataFrame:
    """Combine ``sessionize`` and ``align_ram`` in one shared computation and add ``visit_no``."""
    metric_cols = _get_metric_columns(samples)
    projected_samples = samples.select(*timeline.keys, "ts", "sample_id", *metric_cols)
    context = with_session_boundaries(
        with_context(visits, projected_samples, timeline), timeline
    )
    if max_age_seconds is not None:
        is_fresh = seconds_between(F.col("sample.ts"), F.col("ts")) <= max_age_seconds
        context = context.withColumn("sample", F.when(is_fresh, F.col("sample")))
    return context.select(
        *map(quote_column_name, visits.columns),
        "visit_no",
        *SESSION_COLUMNS,
        "sample.sample_id",
        F.col("sample.ts").alias("sample_ts"),
        *(f"sample.{name}" for name in metric_cols),
    )


def enrich_visits(
    visits: DataFrame, samples: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Add session columns, switch flags and RAM metrics to categorized visits.

    Once the result is persisted, session features and memory statistics are simple aggregations.
    """
    metric_cols = _get_metric_columns(samples)
    visits = visits.drop(
        *SESSION_COLUMNS, *SWITCH_FLAG_COLUMNS, *SAMPLE_REF_COLUMNS, *metric_cols
    )
    projected_samples = samples.select(*timeline.keys, "ts", "sample_id", *metric_cols)
    context = with_session_boundaries(
        with_context(visits, projected_samples, timeline), timeline
    )
    return with_switch_flags(context, timeline).select(
        *map(quote_column_name, visits.columns),
        *SESSION_COLUMNS,
        *SWITCH_FLAG_COLUMNS,
        "sample.sample_id",
        F.col("sample.ts").alias("sample_ts"),
        *(f"sample.{name}" for name in metric_cols),
    )


def ram_stats(aligned_visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean and peak memory usage, in megabytes and percent, for each group of visits."""
    return aligned_visits.groupBy(*keys).agg(
        F.avg("used_mb").alias("mean_used_mb"),
        F.max("used_mb").alias("peak_used_mb"),
        F.avg("usage_percent").alias("mean_usage_percent"),
        F.max("usage_percent").alias("peak_usage_percent"),
    )


def category_ram_stats(
    aligned_visits: DataFrame, keys: Sequence[str] = PER_USER
) -> DataFrame:
    """Compute mean and peak memory usage for each category."""
    return ram_stats(
        aligned_visits.filter(F.col("category").isNotNull()), [*keys, "category"]
    )


def category_ram_ranking(
    aligned_visits: DataFrame, keys: Sequence[str] = OVERALL
) -> DataFrame:
    """Rank categories by peak memory usage, rounding statistics half-to-even to two decimals.

    Floating-point error in a mean depends on summation order. It is rounded off first, so that
    partitioning does not affect how halfway values are rounded.
    """
    order_by = [F.desc_nulls_last("peak_used_mb"), "category"]
    return with_rank(category_ram_stats(aligned_visits, keys), keys, order_by).select(
        *keys,
        "category",
        "rank_no",
        *(
            (F.rint(F.round(F.col(name) * 100, 7)) / 100).alias(name)
            for name in RAM_STATISTICS
        ),
    )


def category_ram_box(aligned_visits: DataFrame) -> DataFrame:
    """Compute memory usage quartiles, whiskers and outlier counts per category, ranked by median.

    Outliers lie more than 1.5 times the interquartile range below Q1 or above Q3.
    """
    frequencies = materialize(
        aligned_visits.filter(
            F.col("category").isNotNull() & F.col("used_mb").isNotNull()
        )
        .groupBy("category", F.col("used_mb").alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    quartiles = describe_frequencies(
        frequencies, ["category"], {"q1": 0.25, "median_mb": 0.5, "q3": 0.75}
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_margin = 1.5 * (q3 - q1) + FLOAT_TOLERANCE
    is_inlier = value.between(q1 - fence_margin, q3 + fence_margin)
    box_cols = ["value_count", "q1", "median_mb", "q3"]
    boxplot_stats = (
        frequencies.join(quartiles, "category")
        .groupBy("category", *box_cols)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )
    return with_rank(boxplot_stats, OVERALL, [F.desc("median_mb"), "category"]).select(
        "category", "rank_no", *box_cols, "whisker_low", "whisker_high", "outlier_count"
    )


def ram_staleness_audit(
    aligned_visits: DataFrame, max_age_seconds: float = 60
) -> DataFrame:
    """Report the age of matched samples per category, and memory usage from fresh samples only.

    Loggers are often offline, so the matched sample may be days old and unrelated to the visit.
    """
    is_fresh = F.col("age") <= max_age_seconds
    return (
        aligned_visits.filter(F.col("category").isNotNull())
        .withColumn("age", seconds_between(F.col("sample_ts"), F.col("ts")))
        .groupBy("category")
        .agg(
            F.count("*").alias("visit_count"),
            F.count("age").alias("matched_visits"),
            F.count_if(is_fresh).alias("fresh_visits"),
            F.avg("age").alias("mean_age_seconds"),
            F.max("age").alias("max_age_seconds"),
            F.avg(F.when(is_fresh, F.col("used_mb"))).alias("fresh_mean_used_mb"),
            F.max(F.when(is_fresh, F.col("used_mb"))).alias("fresh_peak_used_mb"),
        )
    )


def ram_timeline(samples: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Return each sample's memory usage, with ``point_no`` as its row number in the timeline."""
    projected_samples = samples.select(*timeline.keys, "ts", "sample_id", "used_mb")
    return with_row_number(projected_samples, timeline, "sample_id", "point_no").select(
        *timeline.keys, "point_no", "ts", "used_mb"
    )


def approx_ram_quantiles(
    samples: DataFrame, keys: Sequence[str] = PER_USER, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 memory usage with a mergeable sketch; the peak is exact.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "used_mb", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        samples.filter(F.col("used_mb").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sample_count"),
            estimates[0].alias("p50_mb"),
            estimates[1].alias("p90_mb"),
            estimates[2].alias("p99_mb"),
            F.max("used_mb").alias("peak_mb"),
        )
    )


def session_sample_ram_stats(
    visits: DataFrame, samples: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Aggregate memory usage over all samples taken during each session.

    ``hidden_spike`` flags sessions whose peak occurred between two visits and is missed by the
    as-of join.
    """
    keys = list(timeline.keys)
    slot_width = timeline.gap_seconds
    session_keys = [*keys, "session_id"]
    samples = samples.select(*keys, "ts", "sample_id", "used_mb")
    sessions = materialize(
        with_context(visits.select(*keys, "ts", "event_id"), samples, timeline)
        .groupBy(session_keys)
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.max("sample.used_mb").alias("visit_peak_mb"),
        )
    )
    # A slot overlaps at most one session, so the range join becomes a many-to-one equi-join.
    session_slots = F.sequence(
        slot_number("session_start", slot_width), slot_number("session_end", slot_width)
    )
    sample_stats = (
        samples.withColumn("slot", slot_number("ts", slot_width))
        .join(sessions.withColumn("slot", F.explode(session_slots)), [*keys, "slot"])
        .filter(F.col("ts").between(F.col("session_start"), F.col("session_end")))
        .groupBy(session_keys)
        .agg(
            F.count("used_mb").alias("sample_count"),
            F.avg("used_mb").alias("sample_mean_mb"),
            F.max("used_mb").alias("sample_peak_mb"),
        )
    )
    hidden_spike = F.coalesce(
        F.col("sample_peak_mb") > F.col("visit_peak_mb"), F.lit(False)
    )
    return sessions.join(sample_stats, session_keys, "left").select(
        *session_keys,
        F.zeroifnull("sample_count").alias("sample_count"),
        "sample_mean_mb",
        "sample_peak_mb",
        "visit_peak_mb",
        hidden_spike.alias("hidden_spike"),
    )


def domain_ram_growth(
    visits: DataFrame,
    samples: DataFrame,
    timeline: Timeline = Timeline(),
    tolerance_seconds: float = 60,
) -> DataFrame:
    """Aggregate, per domain, the memory growth between the samples before and after each visit.

    A visit is included only if both samples are within ``tolerance_seconds`` of it.
    """
    context = with_context(
        visits.select(*timeline.keys, "ts", "event_id", "domain"),
        samples.select(*timeline.keys, "ts", "sample_id", "used_mb"),
        timeline,
    )
    return (
        context.withColumn(
            "growth", F.col("next_sample.used_mb") - F.col("sample.used_mb")
        )
        .filter(F.col("domain").isNotNull() & F.col("growth").isNotNull())
        .filter(seconds_between(F.col("sample.ts"), F.col("ts")) <= tolerance_seconds)
        .filter(
            seconds_between(F.col("ts"), F.col("next_sample.ts")) <= tolerance_seconds
        )
        .groupBy("domain")
        .agg(
            F.count("*").alias("measured_visits"),
            F.avg("growth").alias("mean_growth_mb"),
            F.max("growth").alias("max_growth_mb"),
        )
    )


def ram_activity_correlation(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each activity feature with each RAM feature in one pass.

    Each pair uses the sessions where both are non-null, and yields null if either is constant there.
    """

    def unpivot(names: Sequence[str]) -> Column:
        values = F.array(*(F.col(name).cast("double") for name in names))
        return F.explode(F.map_from_arrays(F.lit(list(names)), values))

    def stddev_or_null(values: Column) -> Column:
        return F.when(
            F.stddev_pop(values) > FLOAT_TOLERANCE * F.abs(F.avg(values)),
            F.stddev_pop(values),
        )

    # A row of nulls keeps every pair in the result even if there are no sessions.
    null_row = features.sparkSession.range(1, numPartitions=1).drop("id")
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    # The unpivoted rows are partially aggregated within each task, so they are never shuffled.
    return (
        features.unionByName(null_row, allowMissingColumns=True)
        .select("*", unpivot(ACTIVITY_FEATURES).alias("activity_feature", "x"))
        .select(
            "activity_feature", "x", unpivot(RAM_STATISTICS).alias("ram_feature", "y")
        )
        .groupBy("activity_feature", "ram_feature")
        .agg(
            F.count(x).alias("session_count"),
            (F.covar_pop(x, y) / stddev_or_null(x) / stddev_or_null(y)).alias(
                "correlation"
            ),
        )
    )
