"""Skew-resistant window operations on timelines of any length.

A window partitioned by user would send all rows of a very active user through one task. Instead,
each timeline is bucketed into *slots* no wider than the session gap and processed in three steps:

1. Rows are shuffled once, by timeline and slot, and a window runs within each slot.
2. Each slot is aggregated to one row, and a window over those rows computes the state carried
   over from earlier slots. A timeline has at most 96 such rows per day at the default gap,
   regardless of traffic volume.
3. The carried-over state is joined back, reusing the partitioning and sort order from step 1.

A slot can itself be skewed by a shared account, a stuck clock or a heavily duplicated row.
Skewed slots are detected by sampling and split further into equal-sized range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessionflow.frames import quote_column_name
from sessionflow.functions.clock import MIN_TIMESTAMP
from sessionflow.operators.ranking import with_bucketed_row_number
from sessionflow.scratch import materialize
from sessionflow.settings import Timeline

SLOT = "_slot"

# Skew detection samples about this many rows from a slot of the maximum allowed size.
_SKEW_SAMPLE_ROWS = 200


def slot_number(ts_col: str, width_seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing the timestamp in ``ts_col``."""
    seconds = (F.col(ts_col) - F.lit(MIN_TIMESTAMP).cast("timestamp_ntz")).cast(
        "bigint"
    )
    # Keep this non-nullable so joins don't add a null check that would parse the timestamp again.
    return F.coalesce(F.floor(seconds / width_seconds), F.lit(0))


def is_session_start(previous_ts_col: str, ts_col: str, timeline: Timeline) -> Column:
    """Return whether the visit at ``ts_col`` starts a session, given the previous visit's time."""
    elapsed = F.col(ts_col) - F.col(previous_ts_col)
    return F.coalesce(
        elapsed > F.lit(timedelta(seconds=timeline.gap_seconds)), F.lit(True)
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_slots(
    df: DataFrame, timeline: Timeline, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``SLOT``, which is non-decreasing along a timeline ordered by ``ts`` and ``tiebreakers``.

    No slot spans more than the session gap, so all visits in a slot belong to the same session.
    """
    df = df.withColumn(SLOT, slot_number("ts", timeline.gap_seconds))
    skewed_slots = _find_skewed_slots(df, timeline)
    if skewed_slots is None:
        return df
    return _split_skewed_slots(
        df, materialize(skewed_slots), timeline.keys, tiebreakers
    )


def check_timeline_skew(timeline: Timeline, *tables: DataFrame) -> Timeline:
    """Check for skew once, for a job that scans these tables, or subsets of them, repeatedly.

    If their union has no skewed slots, return the timeline with skew detection disabled so that
    downstream operators skip the check. Otherwise return it unchanged.
    """
    timestamps = reduce(
        DataFrame.union, (table.select(*timeline.keys, "ts") for table in tables)
    )
    if _find_skewed_slots(timestamps, timeline) is None:
        return replace(timeline, max_slot_rows=None)
    return timeline


def _find_skewed_slots(df: DataFrame, timeline: Timeline) -> DataFrame | None:
    """Return the slots estimated by sampling to exceed ``max_slot_rows``; ``None`` if none do."""
    if timeline.max_slot_rows is None:
        return None
    slots = df.select(
        *timeline.keys, slot_number("ts", timeline.gap_seconds).alias(SLOT)
    )
    fraction = min(1.0, _SKEW_SAMPLE_ROWS / timeline.max_slot_rows)
    sampled_counts = slots.sample(fraction, seed=0).groupBy(slots.columns).count()
    skewed_slots = sampled_counts.filter(
        F.col("count") > timeline.max_slot_rows * fraction
    )
    return None if skewed_slots.isEmpty() else skewed_slots


def _split_skewed_slots(
    df: DataFrame,
    skewed_slots: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Renumber all slots, splitting the rows of ``skewed_slots`` into equal-sized ranges."""
    join_keys = [*keys, SLOT]
    sort_columns = [*keys, "ts", *tiebreakers]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Numbering each task's sorted rows lets even exact duplicates be split across partitions,
    # deterministically on task retry. Range boundaries vary between executions, so materialize
    # the partition assignment before anything depends on it.
    split_rows = materialize(
        df.join(skewed_slots, join_keys, "left_semi")
        .sortWithinPartitions(*sort_columns)
        .withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *sort_columns, "_copy")
        .withColumn(SLOT, F.col(SLOT) * num_partitions + F.spark_partition_id())
        .drop("_copy")
    )
    unskewed_rows = df.join(skewed_slots, join_keys, "left_anti").withColumn(
        SLOT, F.col(SLOT) * num_partitions
    )
    # A materialized column is treated as nullable. A null check in only one branch of the plan
    # would prevent the branches from reusing the same shuffle exchange.
    return unskewed_rows.unionByName(split_rows.fillna({SLOT: 0}))


def with_context(
    visits: DataFrame, samples: DataFrame | None = None, timeline: Timeline = Timeline()
) -> DataFrame:
    """Add each visit's timeline position and adjacent records, ordered by ``ts`` and ``event_id``.

    The added columns are:

    * ``visit_no`` and ``session_id``, both 1-based, and ``SLOT``;
    * ``previous``, the previous visit, as a struct of its non-key columns;
    * ``sample``, the latest of ``samples`` at or before the visit (an as-of join), also a struct;
    * ``next_sample``, the earliest sample after the visit. For both sample columns, ties are
      broken by the highest ``sample_id``.

    Added columns that the caller does not select are pruned. Input columns are not, because they
    are packed into structs so both branches of the plan reuse one shuffle: pass only those needed.
    """
    keys = list(timeline.keys)
    events = _pack_rows(visits, keys, "event_id", "_visit")
    struct_columns = ["_visit"]
    if samples is not None:
        events = events.unionByName(
            _pack_rows(samples, keys, "sample_id", "_sample"), True
        )
        struct_columns.append("_sample")
    events = with_slots(events, timeline, struct_columns).repartition(*keys, SLOT)

    # Sample rows have a null _visit and sort first, so a visit matches samples with the same ts.
    intra_slot = _with_intra_slot_context(events, keys, ["ts", *struct_columns])
    cross_slot = _compute_cross_slot_context(events, timeline)
    context_columns = [
        (F.col("_visits_before") + F.col("_visit_no")).alias("visit_no"),
        F.col("_session_id").alias("session_id"),
        SLOT,
        F.coalesce("_previous", "_inherited_visit").alias("previous"),
    ]
    if samples is not None:
        context_columns += [
            F.coalesce("_latest", "_inherited_sample").alias("sample"),
            F.least("_soonest", "_inherited_soonest")["_sample"].alias("next_sample"),
        ]
    visit_columns = [
        c if c in keys else f"_visit.{quote_column_name(c)}" for c in visits.columns
    ]
    return intra_slot.join(cross_slot.hint("merge"), [*keys, SLOT]).select(
        *visit_columns, *context_columns
    )


def _pack_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, struct_col: str
) -> DataFrame:
    """Select the keys, ``ts`` and a struct of all non-key columns that sorts by time, then ID."""
    payload_columns = [
        quote_column_name(c) for c in df.columns if c not in (*keys, "ts", id_col)
    ]
    return df.select(
        *keys, "ts", F.struct("ts", id_col, *payload_columns).alias(struct_col)
    )


def _earliest_sample() -> Column:
    """Return an aggregate that picks the earliest sample, breaking ties by the highest ID."""
    sort_key = F.struct(
        "ts", F.bitwise_not("_sample.sample_id").alias("rank"), "_sample"
    )
    return F.min(F.when(F.col("_sample").isNotNull(), sort_key))


def _with_intra_slot_context(
    events: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Return each visit with its row number and adjacent records within its own slot."""
    asc_window = Window.partitionBy(*keys, SLOT).orderBy(*sort_columns)
    if "_sample" in sort_columns:
        desc_window = asc_window.orderBy(*map(F.desc, sort_columns))
        events = events.withColumns(
            {
                "_latest": F.last("_sample", ignorenulls=True).over(
                    cumulative_frame(asc_window)
                ),
                "_soonest": _earliest_sample().over(cumulative_frame(desc_window)),
            }
        ).filter(F.col("_visit").isNotNull())
    return events.withColumns(
        {
            "_previous": F.lag("_visit").over(asc_window),
            "_visit_no": F.row_number().over(asc_window),
        }
    )


def _compute_cross_slot_context(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per slot that has visits, with the state carried over from other slots."""
    has_samples = "_sample" in events.columns
    asc_window = Window.partitionBy(*timeline.keys).orderBy(SLOT)
    agg_exprs = [
        F.min(F.when(F.col("_visit").isNotNull(), F.col("ts"))).alias("_first_ts"),
        F.max("_visit").alias("_last_visit"),
        F.count("_visit").alias("_visits"),
    ]
    if has_samples:
        agg_exprs += [
            F.max("_sample").alias("_last_sample"),
            _earliest_sample().alias("_first_sample"),
        ]
    slots = events.groupBy(*timeline.keys, SLOT).agg(*agg_exprs)
    if has_samples:
        desc_window = asc_window.orderBy(F.desc(SLOT))
        slots = slots.withColumns(
            {
                "_inherited_sample": F.last("_last_sample", True).over(
                    preceding_frame(asc_window)
                ),
                "_inherited_soonest": F.min("_first_sample").over(
                    preceding_frame(desc_window)
                ),
            }
        )
    slots = slots.filter(F.col("_first_ts").isNotNull())
    is_new_session = is_session_start("_inherited_visit.ts", "_first_ts", timeline)
    return slots.withColumns(
        {
            "_inherited_visit": F.lag("_last_visit").over(asc_window),
            "_visits_before": F.sum("_visits").over(cumulative_frame(asc_window))
            - F.col("_visits"),
        }
    ).withColumn(
        "_session_id", F.count_if(is_new_session).over(cumulative_frame(asc_window))
    )


def with_row_number(
    df: DataFrame, timeline: Timeline, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each timeline, ordered by time and ID."""
    slotted = with_slots(df, timeline, [id_col])
    return with_bucketed_row_number(
        slotted, timeline.keys, SLOT, ["ts", id_col], output_col
    ).drop(SLOT)
