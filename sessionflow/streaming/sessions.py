"""Incremental sessionization that handles late visits extending or merging sessions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.clock import from_seconds, to_seconds
from sessionflow.operators import cleaning, sessions, summaries
from sessionflow.operators.timeline import preceding_frame, slot_number, with_context
from sessionflow.parallel import run_concurrently
from sessionflow.scratch import materialize
from sessionflow.settings import Timeline
from sessionflow.streaming.incremental import IncrementalJob
from sessionflow.streaming.state import merge_spans, reduce_arrow_batches
from sessionflow.streaming.tables import Periods

_VISIT_SCHEMA = "user_id bigint, ts timestamp_ntz, event_id bigint, domain string, category string, url boolean"
_COUNTS_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, visit_count bigint, "
    "page_count bigint"
)
_ROLLUP_SCHEMA = (
    f"{_COUNTS_SCHEMA}, domain_switches bigint, category_switches bigint, part date, "
    "category string, domain string"
)
_SESSION_SCHEMA = (
    f"{_COUNTS_SCHEMA}, unique_domains bigint, unique_categories bigint, primary_category string, "
    "session_duration_minutes double, domain_switches bigint, category_switches bigint, "
    "avg_time_per_page_seconds double"
)
_CATEGORY_COLUMNS = ("unique_categories", "primary_category", "category_switches")
_SESSION_KEYS = ("user_id", "session_no")
# A part is a session's slice of one period. It is inner if the session extends past both ends.
_PART_KEYS = (*_SESSION_KEYS, "part", "is_inner")


def _find_affected_spans(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the time spans of new visits (flagged ``arrived``) and the sessions they affect.

    Each span has the ``session_no``, ``first_ts`` and ``last_ts`` of its merged session. A user's
    state holds the start and end of each of their sessions, in seconds.
    """
    ts_columns = ["session_start", "session_end", "first_ts", "last_ts"]

    def sessionize(spans: np.ndarray) -> np.ndarray:
        return merge_spans(spans, gap_seconds)[0]

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_spans = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, 3)
        new_spans = stored_spans[:0]
        for pdf in pdf_iter:
            new_spans = sessionize(np.vstack([new_spans, pdf.to_numpy()]))
        spans = np.vstack([new_spans, stored_spans])
        merged_spans, session_idx = merge_spans(spans, gap_seconds)
        state.update((merged_spans.tobytes(),))
        is_new = np.arange(len(spans)) < len(new_spans)
        rows = np.column_stack(
            [spans, merged_spans[session_idx, 1:], session_idx, is_new]
        )
        affected_rows = rows[np.isin(session_idx, session_idx[is_new])]
        yield pd.DataFrame(
            affected_rows, columns=["user_id", *ts_columns, "session_no", "arrived"]
        )

    user_id = F.col("user_id").cast("bigint")
    ts_seconds = to_seconds(F.col("ts"))
    visit_spans = visits.select(
        user_id, ts_seconds.alias("start"), ts_seconds.alias("end")
    )
    schema = ", ".join(
        f"{name} bigint" for name in ["user_id", *ts_columns, "session_no", "arrived"]
    )
    return (
        reduce_arrow_batches(visit_spans, sessionize)
        .groupBy("user_id")
        .applyInPandasWithState(
            update_state,
            schema,
            "sessions binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns({name: from_seconds(F.col(name)) for name in ts_columns})
        .withColumn("arrived", F.col("arrived") == 1)
    )


class LiveSessions(IncrementalJob):
    """Maintain each user's session summaries from raw visits arriving in any order.

    The state identifies the sessions that a batch affects, and only those are recomputed from the
    stored visits in their periods. A shared account may never go idle, so periods fully contained
    in a session are also stored as per-domain rollups: their visits are reread only when a visit is
    added. ``period_days`` is fixed when the folder is first used. Increase it when a batch spans
    weeks, as in a backfill, or when daily volume is low.

    Category columns are omitted if no ``domain_map`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        domain_map: DataFrame | None = None,
        gap_seconds: int = Timeline.gap_seconds,
        period_days: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.periods = Periods(**self._as_first_used("periods", {"days": period_days}))
        self._fix_settings(gap_seconds=gap_seconds, categorized=domain_map is not None)
        self.domain_map = domain_map
        self.timeline = Timeline(gap_seconds=gap_seconds)
        self.gap = F.lit(timedelta(seconds=gap_seconds))
        self.visits = self._table("visits", _VISIT_SCHEMA, "ts", self.periods)
        self.rollups = self._table("inner_parts", _ROLLUP_SCHEMA, "part", self.periods)
        self.output = self._table("sessions", _SESSION_SCHEMA)

    def result(self) -> DataFrame:
        """Return one row per user and session.

        Sessions only grow, so a stored row is superseded exactly when a later row covers its span.
        """
        user_window = Window.partitionBy("user_id").orderBy(
            "session_start", F.desc("batch")
        )
        is_covered = F.col("session_end") <= F.max("session_end").over(
            preceding_frame(user_window)
        )
        current = (
            self.output.history()
            .withColumn("is_covered", F.coalesce(is_covered, F.lit(False)))
            .where(~F.col("is_covered"))
            .select(self.output.columns)
        )
        return current.drop(*_CATEGORY_COLUMNS) if self.domain_map is None else current

    def _changes(self, stream: DataFrame) -> DataFrame:
        new_visits = cleaning.drop_bad_timestamps(stream)
        spans = _find_affected_spans(new_visits, self.timeline.gap_seconds)
        return spans.unionByName(self._prepare(new_visits), allowMissingColumns=True)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        changes, is_span = (
            materialize(changes, self.spark),
            F.col("session_no").isNotNull(),
        )
        parts = self._parts(changes.where(is_span))
        _, required_periods = run_concurrently(
            lambda: self.visits.append(batch_id, changes.where(~is_span)),
            lambda: self._periods_needed(parts),
        )
        domain_rollups = self._domains_of(parts, required_periods, batch_id)
        self.output.append(
            batch_id, summaries.summarize_domain_rollups(domain_rollups, _SESSION_KEYS)
        )

    def _prepare(self, new_visits: DataFrame) -> DataFrame:
        visits = cleaning.with_domain(new_visits)
        if self.domain_map is None:
            visits = visits.withColumn("category", F.lit(None).cast("string"))
        else:
            visits = cleaning.categorize(visits, self.domain_map)
        return summaries.select_summary_inputs(visits)

    def _spans_to_repair(self, new_visits: DataFrame) -> DataFrame:
        """Return the time spans of new visits and the stored sessions they affect.

        Each span has the ``session_no``, ``first_ts`` and ``last_ts`` of its merged session.
        """
        span_columns = ["user_id", "session_start", "session_end"]
        new_spans = materialize(sessions.compute_slot_spans(new_visits, self.timeline))
        lower_bounds = new_spans.groupBy("user_id").agg(
            (F.min("session_start") - self.gap).alias("since")
        )
        stored_spans = self.output.read_since(lower_bounds).select(
            *span_columns, F.lit(False)
        )
        spans = new_spans.select(*span_columns, F.lit(True).alias("arrived")).union(
            stored_spans
        )
        spans = sessions.sessionize_spans(spans, self.timeline)
        session_window = Window.partitionBy("user_id", "session_id")
        spans = spans.withColumns(
            {
                "changed": F.max("arrived").over(session_window),
                "first_ts": F.min("session_start").over(session_window),
                "last_ts": F.max("session_end").over(session_window),
            }
        )
        affected_spans = spans.where(F.col("changed"))
        return materialize(affected_spans.withColumnRenamed("session_id", "session_no"))

    def _parts(self, spans: DataFrame) -> DataFrame:
        """Split affected sessions into parts. A part ``is_settled`` if its rollup remains valid."""
        to_period = self.periods.of
        part = F.col("part").cast("string")

        def is_strictly_between(start: str, end: str) -> Column:
            return (to_period(start) < part) & (part < to_period(end))

        # A new visit can also change the switch flags of the next visit, up to a session gap later.
        is_new = F.col("arrived")
        end = F.col("session_end")
        affected_end = F.when(is_new, F.least(end + self.gap, "last_ts")).otherwise(end)
        days = F.sequence(F.to_date("session_start"), F.to_date(affected_end))
        span_days = (
            spans.withColumn("day", F.explode(days))
            .withColumn("part", to_period("day").cast("date"))
            .withColumn("is_inner", is_strictly_between("first_ts", "last_ts"))
            .withColumn(
                "was_inner", is_strictly_between("session_start", "session_end")
            )
        )
        part_start = F.col("part").cast("timestamp_ntz")
        part_end = F.date_add("part", self.periods.days).cast("timestamp_ntz")
        return span_days.groupBy(*_PART_KEYS).agg(
            F.bool_and(F.col("was_inner") & ~is_new).alias("is_settled"),
            F.greatest(F.min("first_ts"), part_start - self.gap).alias("read_from"),
            F.least(F.max("last_ts"), part_end).alias("read_to"),
        )

    def _periods_needed(self, parts: DataFrame) -> list[Row]:
        """Collect the periods to read for each part type. The date range bounds the result size."""
        days = F.sequence(F.to_date("read_from"), F.to_date("read_to"))
        return (
            parts.withColumn("day", F.explode(days))
            .select(self.periods.of("day").alias("period"), "is_settled", "is_inner")
            .distinct()
            .collect()
        )

    def _domains_of(
        self, parts: DataFrame, required_periods: list[Row], batch_id: int
    ) -> DataFrame:
        """Roll up the affected sessions by domain, and store the rollups of changed inner parts."""
        is_settled = F.col("is_settled")
        visits = self.visits.read(
            {row.period for row in required_periods if not row.is_settled}
        )
        flagged_visits = self._marked_visits(parts.where(~is_settled), visits)
        if not any(row.is_inner for row in required_periods):
            self.rollups.append(batch_id, None)
            return summaries.roll_up_domains(flagged_visits, _SESSION_KEYS)

        new_rollups = materialize(summaries.roll_up_domains(flagged_visits, _PART_KEYS))
        self.rollups.append(batch_id, new_rollups.where(F.col("is_inner")))
        keys = ["user_id", "part", "category", "domain"]
        stored_rollups = self.rollups.latest(
            keys, {row.period for row in required_periods if row.is_settled}
        )
        reused_rollups = stored_rollups.join(
            parts.where(is_settled).select(*_PART_KEYS), ["user_id", "part"]
        )
        return summaries.merge_rollups(
            new_rollups.unionByName(reused_rollups),
            [*_SESSION_KEYS, "category", "domain"],
        )

    def _marked_visits(self, parts: DataFrame, visits: DataFrame) -> DataFrame:
        """Compute switch flags for each part separately, using the preceding visits as context."""
        slot_seconds = self.timeline.gap_seconds
        slots = F.sequence(
            slot_number("read_from", slot_seconds), slot_number("read_to", slot_seconds)
        )
        part_visits = (
            visits.withColumn("slot", slot_number("ts", slot_seconds))
            .join(
                parts.select(*_PART_KEYS, F.explode(slots).alias("slot")),
                ["user_id", "slot"],
            )
            .drop("slot")
        )
        context = with_context(
            part_visits, timeline=replace(self.timeline, keys=_PART_KEYS)
        )
        flagged_visits = sessions.with_switch_flags(context, self.timeline)
        return flagged_visits.where(
            self.periods.of("ts") == F.col("part").cast("string")
        )
