"""Tests that pre-aggregation before stateful operators is lossless and reduces hot key load."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.streaming.forecasts import _essentials
from sessionflow.streaming.state import (
    deduplicate_arrow_batches,
    merge_spans,
    reduce_arrow_batches,
)

# Each row holds a user ID, the time in seconds (twice), an event ID and a category (-1 if unknown).
VISITS_STRATEGY = st.lists(
    st.tuples(st.integers(-1, 2), st.integers(0, 60), st.integers(-1, 9)),
    min_size=1,
    max_size=40,
).map(
    lambda rows: [
        (user_id, ts, ts, event_id, event_id % 4 - 1) for user_id, ts, event_id in rows
    ]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 2), st.integers(0, 60), st.integers(0, 9)), min_size=1
    )
)
def test_spans_within_session_gap_are_merged(rows):
    spans = [(user_id, start, start + duration) for user_id, start, duration in rows]
    expected = []
    for user_id, start, end in sorted(spans):
        if expected and expected[-1][0] == user_id and start - expected[-1][2] <= 5:
            expected[-1][2] = max(expected[-1][2], end)
        else:
            expected.append([user_id, start, end])
    sessions, indices = merge_spans(np.array(spans), 5)
    assert sessions.tolist() == expected
    for (user_id, start, end), (session_user_id, session_start, session_end) in zip(
        spans, sessions[indices]
    ):
        assert (
            user_id == session_user_id and session_start <= start <= end <= session_end
        )


@settings(deadline=None, database=None)
@given(VISITS_STRATEGY, VISITS_STRATEGY)
def test_forecast_state_is_independent_of_batching(batch_a, batch_b):
    partial_states = np.vstack(
        [_essentials(3, 5, np.array(visits)) for visits in (batch_b, batch_a)]
    )
    assert (
        _essentials(3, 5, partial_states).tolist()
        == _essentials(3, 5, np.array(batch_a + batch_b)).tolist()
    )


def test_hot_key_is_reduced_to_one_row_per_arrow_batch(spark):
    num_batches = 20_000 // int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    df = spark.range(20_000, numPartitions=4).select(
        F.lit(7).cast("long").alias("user_id"),
        F.col("id").alias("start"),
        F.col("id").alias("end"),
    )
    latest_rows = deduplicate_arrow_batches(df, ["user_id"], ["start"]).collect()
    assert len(latest_rows) == num_batches and max(latest_rows) == (7, 19_999, 19_999)
    spans = reduce_arrow_batches(df, lambda batch: merge_spans(batch, 1)[0]).collect()
    assert (
        len(spans) == num_batches
        and sum(row.end - row.start + 1 for row in spans) == 20_000
    )
