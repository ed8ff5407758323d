"""Streaming as-of join of visits with memory samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.clock import floor_time, from_seconds, to_seconds
from sessionflow.operators.cleaning import clean_ram_log, drop_bad_timestamps
from sessionflow.scratch import materialize
from sessionflow.streaming.incremental import IncrementalJob
from sessionflow.streaming.runner import Schedule
from sessionflow.streaming.state import (
    deduplicate_stream,
    deduplicate_arrow_batches,
    use_rocksdb_state_store,
)

_VISIT_COLUMNS = ("event_id", "user_id", "ts")
_METRIC_COLUMNS = ("used_mb", "usage_percent")
_METRICS_SCHEMA = "used_mb double, usage_percent double"
# Sentinel ID of the timeline that carries a user's samples across windows.
_ALL_WINDOWS = -1
# A state entry is either a visit time, or a sample and the time at which it takes effect.
_ENTRY_DTYPE = np.dtype(
    [(name, "<i8") for name in ("user_id", "moment", "second", "sample_id")]
    + [(name, "<f8") for name in _METRIC_COLUMNS]
    + [("is_sample", "?"), ("is_new", "?")]
)
_STATE_CODEC = "zstd"


def union_visits_and_samples(
    raw_visits: DataFrame, raw_ram_log: DataFrame
) -> DataFrame:
    """Clean both inputs and union them into one stream or batch for ``LiveAlignment``."""
    visits = drop_bad_timestamps(raw_visits.select(*_VISIT_COLUMNS))
    samples = clean_ram_log(
        raw_ram_log.select("user_id", "ts", "sample_id", *_METRIC_COLUMNS)
    )
    return visits.unionByName(samples, allowMissingColumns=True)


def _merge_entries(chunks: list[np.ndarray]) -> np.ndarray:
    """Deduplicate entries to the latest sample and one visit per user and ``moment``.

    The result is sorted by user and time, with samples before visits on ties. Existing entries take
    precedence over new duplicates.
    """
    entries = np.concatenate(chunks)
    dedup_keys = [~entries["is_sample"], entries["moment"], entries["user_id"]]
    order = np.lexsort(
        [~entries["is_new"], entries["sample_id"], entries["second"], *dedup_keys]
    )
    is_last = np.any([np.diff(column[order]) for column in dedup_keys], axis=0)
    return entries.take(order[np.append(is_last, True)])


def _update_alignment_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge samples and visit times into a user group's state and emit new or changed matches."""
    state_buffer = pa.decompress(*state.get, _STATE_CODEC) if state.exists else b""
    chunks = [np.frombuffer(state_buffer, _ENTRY_DTYPE)]
    pending_count = 0
    for pdf in arrivals:
        # Merge whenever the entry count doubles, to bound both memory use and sorting cost.
        if pending_count > len(chunks[0]):
            chunks = [_merge_entries(chunks)]
            pending_count = 0
        new_entries = np.ones(len(pdf), _ENTRY_DTYPE)
        for name in _ENTRY_DTYPE.names[:-1]:
            new_entries[name] = pdf[name].to_numpy()
        new_entries["second"] *= new_entries["is_sample"]
        chunks.append(new_entries)
        pending_count += len(new_entries)
    entries = _merge_entries(chunks)

    is_sample = entries["is_sample"]
    is_new = entries["is_new"]
    users = entries["user_id"]
    sample_idx = np.maximum.accumulate(np.arange(len(entries)) * is_sample)
    is_matched = ~is_sample & is_sample[sample_idx] & (users[sample_idx] == users)
    is_updated = is_matched & (is_new | is_new[sample_idx])
    updates = entries.take(sample_idx[is_updated])
    updates["moment"] = entries["moment"][is_updated]
    entries["is_new"] = False
    state.update(
        (pa.compress(entries.tobytes(), _STATE_CODEC, asbytes=True), entries.nbytes)
    )
    if len(updates):
        yield pd.DataFrame(
            {
                "timeline": key[0],
                **{name: updates[name] for name in _ENTRY_DTYPE.names[:-2]},
            }
        )


class LiveAlignment(IncrementalJob):
    """Join each distinct visit to the latest sample at or before it, including late samples.

    Time is split into tumbling windows. The state for a user's window holds the latest sample for
    each second and the seconds with a visit, so its size is bounded regardless of event volume. A
    matching sample can be arbitrarily old, so an extra timeline per user applies the same logic
    across windows, using the last sample of each.

    A state key costs far more than a row, so users are hash-bucketed into shared keys: each window
    has ``user_groups`` keys, and the cross-window timelines have that number squared. A key is
    rewritten whenever one of its users has new data, so use more groups for more concurrent users.

    ``visits`` stores deduplicated visits. ``matches`` stores the as-of sample for each second with
    a visit, and the sample ``carried`` into each window with a visit; late samples append
    corrections to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 6 * 3600,
        user_groups: int = 32,
    ) -> None:
        super().__init__(spark, folder)
        self._fix_settings(window_seconds=window_seconds, user_groups=user_groups)
        self.window_seconds = window_seconds
        self.user_groups = user_groups
        self.visits = self._table(
            "visits", "event_id bigint, user_id bigint, ts timestamp_ntz"
        )
        self.output = self._table(
            "matches",
            "user_id bigint, ts timestamp_ntz, carried boolean, sample_id bigint, "
            f"sample_ts timestamp_ntz, {_METRICS_SCHEMA}",
        )

    def result(self) -> DataFrame:
        """Return one row per visit. All four sample columns are null for unmatched visits."""
        committed_batches = self.output.finished_batches()
        sample = F.struct("sample_id", "sample_ts", *_METRIC_COLUMNS)
        matches = self.output.latest(["user_id", "ts", "carried"])
        in_window, carried = (
            matches.where(F.col("carried") == is_carried).select(
                "user_id", "ts", sample
            )
            for is_carried in (False, True)
        )
        # The hints let AQE split a skewed join when many visits share the same second.
        in_window = in_window.hint("rebalance")
        carried = carried.hint("rebalance")
        return (
            self.visits.history()
            .where(F.col("batch") < committed_batches)
            .withColumn("window", floor_time(F.col("ts"), self.window_seconds))
            .join(in_window.toDF("user_id", "ts", "own"), ["user_id", "ts"], "left")
            .join(
                carried.toDF("user_id", "window", "carried"),
                ["user_id", "window"],
                "left",
            )
            .withColumn("sample", F.coalesce("own", "carried"))
            .select(*_VISIT_COLUMNS, "sample.*")
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        def build_position(timeline: Column, moment: Column) -> Column:
            return F.struct(
                timeline.cast("bigint").alias("timeline"), moment.alias("moment")
            )

        ts_seconds = to_seconds(F.col("ts"))
        is_sample = F.col("sample_id").isNotNull()
        window_start = ts_seconds - ts_seconds % self.window_seconds
        effective_window = window_start + is_sample.cast("int") * self.window_seconds
        entries = stream.where(F.col("user_id").isNotNull()).select(
            "user_id",
            F.inline(
                F.array(
                    build_position(window_start, ts_seconds),
                    build_position(F.lit(_ALL_WINDOWS), effective_window),
                )
            ),
            is_sample.alias("is_sample"),
            ts_seconds.alias("second"),
            F.zeroifnull("sample_id").alias("sample_id"),
            *_METRIC_COLUMNS,
        )
        dedup_keys = ["user_id", "timeline", "moment", "is_sample"]
        is_cross_window = F.col("timeline") == _ALL_WINDOWS
        num_groups = F.when(is_cross_window, self.user_groups**2).otherwise(
            self.user_groups
        )
        matches = (
            deduplicate_arrow_batches(entries, dedup_keys, ["second", "sample_id"])
            .withColumn("user_group", F.pmod(F.xxhash64("user_id"), num_groups))
            .groupBy("timeline", "user_group")
            .applyInPandasWithState(
                _update_alignment_state,
                "user_id bigint, timeline bigint, moment bigint, second bigint, sample_id bigint, "
                + _METRICS_SCHEMA,
                "entries binary, size bigint",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        visits = deduplicate_stream(
            stream.where(~is_sample).select(*_VISIT_COLUMNS), ["event_id"]
        )
        return matches.unionByName(visits, allowMissingColumns=True)

    def _run(self, stream: DataFrame, progress_dir: str, schedule: Schedule) -> None:
        # The state holds every visit and sample, which is too large for the executor heaps.
        with use_rocksdb_state_store(stream.sparkSession):
            super()._run(stream, progress_dir, schedule)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        is_match = F.col("timeline").isNotNull()
        self.visits.append(batch_id, changes.where(~is_match))
        ts_columns = {
            "ts": from_seconds(F.col("moment")),
            "sample_ts": from_seconds(F.col("second")),
        }
        matches = changes.where(is_match).withColumn(
            "carried", F.col("timeline") == _ALL_WINDOWS
        )
        self.output.append(batch_id, matches.withColumns(ts_columns))
