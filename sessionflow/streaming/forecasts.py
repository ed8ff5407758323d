"""Update each user's predicted next category as visits arrive."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.clock import from_seconds, to_seconds
from sessionflow.models.predictor import Predictor
from sessionflow.operators.cleaning import clean_visits
from sessionflow.operators.sequences import lookup_category_id, build_category_array
from sessionflow.settings import Timeline
from sessionflow.streaming.incremental import IncrementalJob
from sessionflow.streaming.state import merge_spans, reduce_arrow_batches

_SCHEMA = (
    "user_id bigint, last_ts timestamp_ntz, next_category string, next_prob double"
)
# A trace row is a visit or a session span. Only visits to known categories have a category ID.
_USER, _START, _END, _EVENT, _CATEGORY = range(5)
_NO_CATEGORY = -1


def _essentials(length: int, gap_seconds: int, traces: np.ndarray) -> np.ndarray:
    """Prune traces to each user's last ``length`` known-category visits, then their session spans.

    Once a user has ``length`` such visits, sessions ending before the earliest of them are dropped.
    """
    known_visits = traces[traces[:, _CATEGORY] != _NO_CATEGORY]
    known_visits = known_visits[np.lexsort(known_visits[:, [_EVENT, _START, _USER]].T)]
    sessions, _ = merge_spans(traces[:, : _END + 1], gap_seconds)
    users = known_visits[:, _USER]
    first_idx = users.searchsorted(sessions[:, _USER], "right") - length
    is_full = first_idx >= users.searchsorted(sessions[:, _USER])
    session_mask = ~is_full
    session_mask[is_full] = (
        sessions[is_full, _END] >= known_visits[first_idx[is_full], _START]
    )
    recent_visits = known_visits[
        np.arange(len(known_visits)) >= users.searchsorted(users, "right") - length
    ]
    return np.vstack(
        [
            recent_visits,
            np.pad(sessions[session_mask], [(0, 0), (0, 2)], constant_values=-1),
        ]
    )


class LiveForecasts(IncrementalJob):
    """Forecast each user's next category from their latest session, given raw visits in any order.

    The full visit history is not stored. A user's state holds their last few known-category visits
    and the session spans from the earliest of those onward: a late visit can only enter that window
    or merge two of those sessions. The same pruning is applied map-side before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        domain_map: DataFrame,
        predictor: Predictor,
        gap_seconds: int = Timeline.gap_seconds,
    ) -> None:
        super().__init__(spark, folder)
        length = predictor.settings.sequence_length
        self._names = sorted(predictor.categories)
        self._fix_settings(
            gap_seconds=gap_seconds, sequence_length=length, categories=self._names
        )
        self._essentials = partial(_essentials, length, gap_seconds)
        self.domain_map = domain_map
        self.predictor = predictor
        self.output = self._table("forecasts", _SCHEMA)

    def result(self) -> DataFrame:
        """Return each user's last visit time and forecast."""
        return self.output.latest(["user_id"])

    def _changes(self, stream: DataFrame) -> DataFrame:
        prune_traces = self._essentials

        def update_state(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            traces = np.frombuffer(
                state.get[0] if state.exists else b"", np.int64
            ).reshape(-1, 5)
            for pdf in pdf_iter:
                traces = prune_traces(np.vstack([traces, pdf.to_numpy()]))
            state.update((traces.tobytes(),))
            last_session = traces[-1]
            visit_mask = (traces[:, _CATEGORY] != _NO_CATEGORY) & (
                traces[:, _START] >= last_session[_START]
            )
            category_ids = traces[visit_mask, _CATEGORY]
            yield pd.DataFrame(
                {"user_id": key, "last": last_session[_END], "ids": [category_ids]}
            )

        ts_seconds = to_seconds(F.col("ts"))
        category_id = F.coalesce(
            lookup_category_id(F.col("category"), self._names), F.lit(_NO_CATEGORY)
        )
        columns = {
            "user_id": F.col("user_id"),
            "start": ts_seconds,
            "end": ts_seconds,
            "event_id": F.col("event_id"),
            "category": category_id,
        }
        traces = clean_visits(stream, self.domain_map).select(
            *(column.cast("bigint").alias(name) for name, column in columns.items())
        )
        return (
            reduce_arrow_batches(traces, prune_traces)
            .groupBy("user_id")
            .applyInPandasWithState(
                update_state,
                "user_id bigint, last bigint, ids array<bigint>",
                "traces binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        categories = F.transform(
            "ids", lambda idx: build_category_array(self._names)[idx.cast("int")]
        )
        last_ts = from_seconds(F.col("last")).alias("last_ts")
        histories = changes.select(
            "user_id", last_ts, categories.alias("recent_categories")
        )
        self.output.append(batch_id, self.predictor.forecast(histories))
