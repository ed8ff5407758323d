from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.frames import create_small_dataframe
from sessionflow.operators.memory import (
    ACTIVITY_FEATURES,
    category_ram_ranking,
    ram_activity_correlation,
)
from sessionflow.operators.ranking import describe_frequencies
from tests.support.compare import assert_same_rows

START = datetime(2025, 3, 3)


def make_sessions_with_durations(spark, durations_seconds):
    rows = [(START, START + timedelta(seconds=s)) for s in durations_seconds]
    return create_small_dataframe(
        spark, rows, "session_start timestamp_ntz, session_end timestamp_ntz"
    )


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "one": np.array([7.0]),
        "two": np.array([-1e9, 1e-9]),
        "tied": np.repeat([0.0, 1.0, 5.0], [500, 1, 499]),
        "narrow": 4000 + rng.random(777) / 100,
        "wide": rng.standard_cauchy(1001) * 100,
    }
    rows = [
        (name, float(value), int(count))
        for name, values in groups.items()
        for value, count in zip(*np.unique(values, return_counts=True))
    ]
    quantiles = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    df = create_small_dataframe(
        spark, rows, "name string, value double, frequency long"
    )
    assert_same_rows(
        describe_frequencies(df, ["name"], quantiles).select(
            "name", "value_count", "mean", *quantiles
        ),
        [
            (
                name,
                len(v),
                float(v.mean()),
                *np.quantile(v, [*quantiles.values()]).tolist(),
            )
            for name, v in groups.items()
        ],
    )


def test_correlations_skip_nulls_and_require_nonzero_variance(spark):
    sessions = create_small_dataframe(
        spark,
        [
            (1, 1.0, 8.0, 0.1, 50.0),
            (2, 3.0, 6.0, 0.1, None),
            (3, 2.0, 4.0, 0.1, None),
            (4, None, 2.0, 0.1, None),
        ],
        "page_count long, mean_used_mb double, peak_used_mb double, "
        "mean_usage_percent double, peak_usage_percent double",
    )
    constants = {name: F.lit(7) for name in ACTIVITY_FEATURES if name != "page_count"}
    pairs = ram_activity_correlation(sessions.withColumns(constants)).collect()
    assert_same_rows(
        [pair[1:] for pair in pairs if pair.activity_feature == "page_count"],
        [
            ("mean_used_mb", 3, 0.5),
            ("peak_used_mb", 4, -1.0),
            ("mean_usage_percent", 4, None),
            ("peak_usage_percent", 1, None),
        ],
    )
    assert [p.correlation for p in pairs if p.activity_feature in constants] == [
        None
    ] * 24


def test_mean_rounds_half_to_even_regardless_of_summation_order(spark):
    # The exact mean is 47.225. Floating-point error puts it slightly above or below that,
    # depending on the summation order.
    orders = permutations([67.9, 30.1, 50.7, 40.2])
    rows = [(str(order), value, value) for order in orders for value in order]
    aligned_df = spark.createDataFrame(
        rows, "category string, used_mb double, usage_percent double"
    )
    ranking = category_ram_ranking(aligned_df.coalesce(1))
    assert set(ranking.select("mean_used_mb", "mean_usage_percent").collect()) == {
        (47.22, 47.22)
    }
