"""Per-session category sequences used as input to the next-category predictor."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.frames import broadcast_if_small, create_small_dataframe
from sessionflow.operators.ranking import with_rank
from sessionflow.operators.sessions import sessionize_spans, compute_session_spans
from sessionflow.operators.timeline import (
    SLOT,
    preceding_frame,
    cumulative_frame,
    with_context,
    with_slots,
)
from sessionflow.scratch import materialize
from sessionflow.settings import OVERALL, Timeline

_ROWS_PER_SPLIT_BUCKET = 1_000_000


def build_category_vocabulary(visits: DataFrame) -> DataFrame:
    """Assign each visited category a 0-based id in order of first visit."""
    sort_key = F.when(F.col("category").isNotNull(), F.struct("ts", "event_id"))
    first_visits = (
        visits.groupBy("category")
        .agg(F.min(sort_key).alias("first_visit"))
        .filter(F.col("first_visit").isNotNull())
    )
    return with_rank(first_visits, OVERALL, ["first_visit", "category"]).select(
        "category",
        (F.col("rank_no") - 1).alias("category_id"),
        F.col("first_visit.ts").alias("first_ts"),
        F.col("first_visit.event_id").alias("first_event_id"),
    )


def collect_category_names(vocabulary: DataFrame) -> list[str]:
    """Collect the vocabulary's category names into a list indexed by category id.

    The names come from the domain map, so the list does not grow with the number of visits.
    """
    return [row.category for row in vocabulary.orderBy("category_id").collect()]


def with_category_ids(visits: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add the ``category_id`` of each visit's ``category``, or null if it is out of vocabulary."""
    schema = "category_id int, _category string"
    lookup_df = create_small_dataframe(
        visits.sparkSession, list(enumerate(categories)), schema
    )
    return (
        visits.drop("category_id")
        .join(
            broadcast_if_small(lookup_df),
            F.col("category") == F.col("_category"),
            "left",
        )
        .drop("_category")
    )


def build_category_array(categories: Sequence[str]) -> Column:
    """Build an array column of category names indexed by category id."""
    # A single literal keeps the query plan small regardless of vocabulary size.
    return F.from_json(F.lit(json.dumps(list(categories))), "array<string>")


def lookup_category_id(name: Column, categories: Sequence[str]) -> Column:
    """Look up a category id by exact name, returning null if it is out of vocabulary."""
    position = F.array_position(build_category_array(categories), name)
    return (F.nullifzero(position) - 1).cast("int")


def pad_window(ids_col: str, length: int) -> Column:
    """Return the last ``length`` elements of ``ids_col``, left-padded with its first element.

    An empty or null array yields an empty window.
    """
    padded = F.concat(F.array_repeat(F.get(ids_col, 0), length), ids_col)
    return F.when(F.size(ids_col) > 0, F.slice(padded, -length, length)).otherwise(
        F.array()
    )


def build_history_windows(
    histories: DataFrame, history_col: str, categories: Sequence[str], length: int
) -> DataFrame:
    """Replace ``history_col`` with ``window_ids``, the padded ids of its last in-vocabulary names."""
    ids = F.array_compact(
        F.transform(history_col, lambda name: lookup_category_id(name, categories))
    )
    return (
        histories.withColumn("window_ids", ids)
        .withColumn("window_ids", pad_window("window_ids", length))
        .drop(history_col)
    )


def build_session_sequences(
    visits: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Collect each session's categories into an array in visit order, including nulls.

    Arrays are sorted per slot and then concatenated. An entire session must still fit in one
    row, which is why no other operator depends on this one.
    """
    session_keys = [*timeline.keys, "session_id"]
    projected_visits = visits.select(*timeline.keys, "ts", "event_id", "category")
    sorted_visits = F.sort_array(F.collect_list(F.struct("ts", "event_id", "category")))
    sorted_chunks = F.sort_array(F.collect_list(F.struct(SLOT, "piece")))
    return (
        with_context(projected_visits, timeline=timeline)
        .groupBy(*session_keys, SLOT)
        .agg(sorted_visits["category"].alias("piece"))
        .groupBy(session_keys)
        .agg(F.flatten(sorted_chunks["piece"]).alias("categories"))
    )


def build_training_windows(
    visits: DataFrame,
    categories: Sequence[str],
    length: int = 5,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Build sliding windows of ``length`` category ids per session, with the next id as ``label``.

    Out-of-vocabulary visits count towards sessionization but are excluded from the windows.
    As in ``with_context``, windows are computed within each slot, and the session's trailing
    ids are carried over from the preceding slots.
    """
    keys = list(timeline.keys)
    slot_keys = [*keys, SLOT]
    labelled_visits = with_category_ids(visits, categories).select(
        *keys, "ts", "event_id", F.col("category_id").alias("label")
    )
    # Sort out-of-vocabulary visits first in each slot so the remaining visits are contiguous.
    slot_window = Window.partitionBy(*slot_keys).orderBy("known", "ts", "event_id")
    recent_ids = F.array(
        *(F.lag("label", offset).over(slot_window) for offset in range(length, 0, -1)),
        "label",
    )
    first_known_pos = F.greatest(length + 2 - F.col("seen"), F.lit(1)).cast("int")
    slotted_visits = (
        with_slots(labelled_visits, timeline, ["event_id"])
        .repartition(*slot_keys)
        .withColumn("known", F.col("label").isNotNull())
        .withColumns(
            {
                "recent": recent_ids,
                "seen": F.count("label").over(cumulative_frame(slot_window)),
            }
        )
        .withColumn("recent", F.slice("recent", first_known_pos, length + 1))
    )

    slot_summaries = slotted_visits.groupBy(slot_keys).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.max("seen").alias("size"),
        F.max_by("recent", "seen").alias("tail"),
    )
    session_window = Window.partitionBy(*keys, "session_id").orderBy(SLOT)
    preceding_tails = F.collect_list("tail").over(
        session_window.rowsBetween(-length, -1)
    )
    slot_carryover = (
        sessionize_spans(slot_summaries, timeline)
        .filter(F.col("size") > 0)
        .select(
            *slot_keys,
            "session_id",
            F.coalesce(
                F.sum("size").over(preceding_frame(session_window)), F.lit(0)
            ).alias("seen_before"),
            F.flatten(preceding_tails).alias("lead_in"),
        )
    )
    return (
        slotted_visits.join(slot_carryover.hint("merge"), slot_keys)
        .withColumn("window_no", F.col("seen_before") + F.col("seen") - length)
        .filter(F.col("known") & (F.col("window_no") > 0))
        .withColumn(
            "window_ids", F.slice(F.concat("lead_in", "recent"), -length - 1, length)
        )
        .select(*keys, "session_id", "window_no", "window_ids", "label")
    )


def get_latest_known_visits(
    visits: DataFrame, categories: Sequence[str], length: int, keys: Sequence[str]
) -> DataFrame:
    """Return each timeline's latest ``length`` visits with an in-vocabulary category."""
    known_visits = visits.select(*keys, "ts", "event_id", "category").filter(
        F.array_contains(build_category_array(categories), F.col("category"))
    )
    return with_rank(
        known_visits, keys, [F.desc("ts"), F.desc("event_id")], length
    ).drop("rank_no")


def get_latest_session_histories(
    visits: DataFrame,
    categories: Sequence[str],
    length: int,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Return each timeline's latest ``session_id`` with its in-vocabulary ``recent_categories``."""
    keys = list(timeline.keys)
    sessions = compute_session_spans(visits, timeline).select(
        *keys, "session_id", "session_start"
    )
    recent_visits = get_latest_known_visits(visits, categories, length, keys).select(
        *keys, F.struct("ts", "event_id", "category").alias("visit")
    )
    session_visits = F.filter(
        "recent", lambda visit: visit["ts"] >= F.col("session_start")
    )
    return (
        sessions.unionByName(recent_visits, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("session_id").alias("session_id"),
            F.max("session_start").alias("session_start"),
            F.sort_array(F.collect_list("visit")).alias("recent"),
        )
        .filter(F.col("session_id").isNotNull())
        .select(
            *keys, "session_id", session_visits["category"].alias("recent_categories")
        )
    )


def stratified_split(
    windows: DataFrame,
    id_cols: Sequence[str],
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_fraction`` of the windows, rounded up, else 'train'.

    The split is stratified by label. Windows are sampled in the order of a seeded hash of
    ``id_cols``, which must form a unique key, so the result is independent of row order and
    partitioning. Each window is compared with a cutoff computed for its label, so ``windows``
    is scanned more than once but never shuffled or copied.
    """
    label_counts = dict(windows.groupBy("label").count().collect())
    num_buckets = max(64, sum(label_counts.values()) // _ROWS_PER_SPLIT_BUCKET)
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    hashed_df = windows.withColumn("_bucket", F.pmod(row_hash, num_buckets)).withColumn(
        "_place", F.struct("_bucket", row_hash.alias("_draw"), *id_cols)
    )
    cutoffs = materialize(
        _find_split_cutoffs(
            hashed_df, _allocate_test_quotas(label_counts, test_fraction)
        )
    )
    split = F.when(F.col("_place") <= F.col("_last_place"), "test").otherwise("train")
    return hashed_df.join(broadcast_if_small(cutoffs), "label", "left").select(
        *windows.columns, split.alias("split")
    )


def _find_split_cutoffs(hashed_df: DataFrame, quotas: Mapping[int, int]) -> DataFrame:
    """Find each label's test cutoff, ``_last_place``, sorting only the bucket that contains it."""
    bucket_keys = ["label", "_bucket"]
    bucket_size = F.col("count")
    cutoff_rank = F.col("wanted")
    quota_array = F.lit(
        [quotas.get(label, 0) for label in range(max(quotas, default=0) + 1)]
    )
    offset = (
        F.sum(bucket_size).over(Window.partitionBy("label").orderBy("_bucket"))
        - bucket_size
    )
    # At most one row per label, so this is small enough to broadcast.
    cutoff_buckets = (
        hashed_df.groupBy(bucket_keys)
        .count()
        .withColumn("wanted", quota_array[F.col("label")] - offset)
        .filter(cutoff_rank.between(1, bucket_size))
    )
    candidates = hashed_df.select(*bucket_keys, "_place").join(
        F.broadcast(cutoff_buckets), bucket_keys
    )
    return (
        with_rank(candidates, ["label"], ["_place"])
        .filter(F.col("rank_no") == cutoff_rank)
        .select("label", F.col("_place").alias("_last_place"))
    )


def _allocate_test_quotas(
    label_counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate the number of test windows per label using the largest remainder method."""
    total = sum(label_counts.values())
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    quotas = {
        label: count * test_size // total for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * test_size % total), label),
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
