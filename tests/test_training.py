import math
import threading
import tracemalloc
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from sessionflow.models.partial_sums import sum_over_partitions
from sessionflow.operators.sequences import stratified_split
from sessionflow.settings import PredictorSettings
from tests.support.tables import write_tables

SMALL_MODEL_SETTINGS = PredictorSettings(
    embedding_size=8, hidden_size=16, epochs=3, learning_rate=0.02, shards=3
)
START_TIME = datetime(2025, 3, 3, 9)


@pytest.mark.parametrize("size", [3, 300_001])
def test_small_and_large_vectors_are_summed_over_all_partitions(spark, size):
    def compute_partial_sum(batches):
        return np.arange(size) * sum(len(batch) for batch in batches)

    total = sum_over_partitions(spark.range(0, 3, 1, 5), 5, compute_partial_sum, size)
    np.testing.assert_array_equal(total, np.arange(size) * 3)


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    windows = spark.range(6000).selectExpr("id", "int(id % 7 = 0) AS label")

    def get_test_ids(df, seed):
        test_df = stratified_split(df, ["id"], seed=seed).filter("split = 'test'")
        return {row.id for row in test_df.collect()}

    test_ids = get_test_ids(windows, 42)
    assert test_ids == get_test_ids(windows.orderBy(F.desc("id")).repartition(5), 42)
    assert len(test_ids & get_test_ids(windows, 43)) < len(test_ids) / 3
    assert all(
        160 < count < 240
        for count in np.bincount([row_id // 1000 for row_id in test_ids])
    )


@pytest.mark.parametrize("share", [0.001, 0.2, 0.999])
def test_split_selects_test_rows_in_hash_order_per_label_without_shuffle(
    spark, capsys, share
):
    windows = spark.range(3000).selectExpr(
        "nullif(id, 5) AS id", "int(log2(id + 1)) AS label"
    )
    split_df = stratified_split(windows, ["id"], share)
    split_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    rows = split_df.withColumn("draw", F.xxhash64(F.lit(42), "id")).collect()
    assert sum(row.split == "test" for row in rows) == round(3000 * share)
    rows.sort(key=lambda row: (row.label, row.draw % 64, row.draw))
    assert rows == sorted(rows, key=lambda row: (row.label, row.split == "train"))
