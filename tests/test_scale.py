"""Tests for query plan and scratch storage properties that only matter on a cluster."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow import frames, scratch
from sessionflow.operators import sequences
from sessionflow.operators.cleaning import categorize, drop_bad_timestamps
from sessionflow.operators.local_time import with_time_zone
from sessionflow.operators.memory import align_ram
from sessionflow.operators.sessions import sessionize
from sessionflow.operators.timeline import check_timeline_skew
from sessionflow.plans import inputs, memory, sessions, traffic
from sessionflow.plans.sql import load_statement
from sessionflow.settings import OVERALL, PER_USER, Timeline
from tests.support.compare import assert_matches_sql


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def plain_session(spark):
    """Return a Spark session with AQE and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    "query, tables",
    [
        (sessions.sessionize, 1),
        (sessions.session_features, 3),
        (sessions.single_timeline_sessions, 2),
        (memory.align_ram, 2),
        (memory.domain_ram_growth, 2),
        (traffic.category_transitions, 2),
    ],
)
def test_timeline_queries_scan_each_table_once_and_stay_in_the_jvm(
    spark, awkward_dir, capsys, query, tables
):
    plan = get_final_plan(query(spark, awkward_dir), capsys)
    assert plan.count("FileScan parquet") == tables
    assert not re.search("title|Cartesian|NestedLoop|Python|Arrow", plan)


def make_distinct_category_visits(spark, num_visits):
    """Create visits for a single user, one second apart, each with a distinct category."""
    start = F.lit("2025-03-03 12:00:00").cast("timestamp_ntz")
    return spark.range(num_visits, numPartitions=2).select(
        F.col("id").alias("event_id"),
        F.lit(1).cast("long").alias("user_id"),
        F.timestamp_add("second", "id", start).alias("ts"),
        F.concat(F.lit('topic "é" '), "id").alias("category"),
    )


def with_read_counter(df):
    """Return the DataFrame and an accumulator that counts rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(
    "operator",
    [
        lambda visits, _: sessionize(visits),
        align_ram,
        lambda visits, _: sequences.build_training_windows(
            visits, ['topic "é" 1', 'topic "é" 2'], 1
        ),
    ],
)
def test_timeline_operator_reads_visits_twice_across_all_jobs(spark, operator):
    """Visits are read once for skew detection and once for the transformation itself."""
    visits = make_distinct_category_visits(spark, 100)
    samples = visits.select("user_id", "ts", F.col("event_id").alias("sample_id"))
    instrumented_visits, rows_read = with_read_counter(visits)
    assert operator(
        instrumented_visits, samples.withColumn("used_mb", F.lit(1.0))
    ).collect()
    assert rows_read.value == 200


def test_skew_check_is_reused_across_operators(spark):
    visits, rows_read = with_read_counter(make_distinct_category_visits(spark, 100))
    timeline = check_timeline_skew(Timeline(), visits)
    assert len(sessionize(visits, timeline).collect()) == 100
    assert sequences.build_training_windows(
        visits, ['topic "é" 1', 'topic "é" 2'], 1, timeline
    ).collect()
    assert rows_read.value == 300


def test_skew_detection_stays_enabled_when_combined_tables_exceed_slot_limit(spark):
    visits = make_distinct_category_visits(spark, 100)
    timeline = Timeline(max_slot_rows=150)
    assert check_timeline_skew(timeline, visits).max_slot_rows is None
    assert check_timeline_skew(timeline, visits, visits) == timeline


def test_vocabulary_supports_thousands_of_categories(spark):
    visits = make_distinct_category_visits(spark, 6000)
    categories = sequences.collect_category_names(
        sequences.build_category_vocabulary(visits)
    )
    windows = (
        sequences.build_training_windows(visits, categories, 2)
        .orderBy("window_no")
        .collect()
    )
    assert [(w.window_ids, w.label) for w in windows] == [
        ([n, n + 1], n + 2) for n in range(5998)
    ]
    (history,) = sequences.get_latest_session_histories(visits, categories, 2).collect()
    assert history.recent_categories == categories[-2:]


def test_shuffle_exchange_is_reused_with_skewed_slots(spark, awkward_dir, capsys):
    visits = drop_bad_timestamps(spark.read.parquet(f"{awkward_dir}/visits.parquet"))
    sessionized_df = sessionize(
        visits.select("event_id", "user_id", "ts"), Timeline(max_slot_rows=12)
    )
    plan = get_final_plan(sessionized_df, capsys)
    assert plan.count("LeftAnti") == 1
    assert re.search("ReusedExchange .* REPARTITION_BY_COL", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, capsys):
    plan = get_final_plan(traffic.top_domains(spark, awkward_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 15, Partial", plan)


@pytest.mark.parametrize("keys", [PER_USER, OVERALL])
def test_single_long_session_is_distributed_across_all_partitions(plain_session, keys):
    visits = plain_session.range(80_000).selectExpr(
        "id AS event_id",
        "id div 80000 AS user_id",
        f"timestampadd(SECOND, id * 10, TIMESTAMP_NTZ '{datetime(2025, 3, 1)}') AS ts",
    )
    partition_counts = (
        sessionize(visits, Timeline(keys))
        .groupBy(F.spark_partition_id(), "session_id")
        .count()
    )
    sizes = [(row.session_id, row["count"]) for row in partition_counts.collect()]
    assert len(sizes) == 8
    assert all(session_id == 1 and size < 13_000 for session_id, size in sizes)


def test_domain_map_over_broadcast_threshold_uses_shuffle_join(
    plain_session, awkward_dir, capsys, monkeypatch
):
    assert "Broadcast" in get_final_plan(
        inputs.categorize_visits(plain_session, awkward_dir), capsys
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
    visits = inputs.categorize_visits(plain_session, awkward_dir)
    assert "Broadcast" not in get_final_plan(visits, capsys)
    assert_matches_sql(visits, load_statement("categorize_visits"), awkward_dir)


@pytest.fixture
def splitting_session(spark):
    """Return a Spark session with no automatic broadcast joins and a low AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    return session


def test_hot_key_uses_skew_join_when_lookup_table_is_large(
    splitting_session, capsys, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
    join_key_expr = "if(id % 4 > 0, 0, id % 1000)"
    skewed_df = splitting_session.range(0, 40_000, 1, 8).selectExpr(
        "xxhash64(id) AS event_id",
        f"{join_key_expr} AS user_id",
        f"string({join_key_expr}) AS domain",
    )
    lookup_df = splitting_session.range(1000).selectExpr(
        "id AS user_id",
        "string(id) AS domain",
        "'News' AS category",
        "string(id) AS time_zone",
    )
    assert "skew=true" in get_final_plan(with_time_zone(skewed_df, lookup_df), capsys)
    assert "skew=true" in get_final_plan(categorize(skewed_df, lookup_df), capsys)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_file = Path(
            urlsplit(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(checkpoint_dir)
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "table"
        )
