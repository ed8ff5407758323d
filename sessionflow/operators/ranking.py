"""Ranks, row numbers and exact quantiles that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.scratch import materialize


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_no`` within ``keys`` and keep the top ``limit`` rows per group.

    With a limit, each task emits only its local top rows, so groups can be any size.
    Without one, groups must be small, such as a user's categories.
    """
    if limit is not None and not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    df = df.withColumn("rank_no", rank_no)
    return df if limit is None else df.filter(F.col("rank_no") <= limit)


def with_global_rank(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a 1-based global ``rank_no`` to a table of any size. ``order_by`` must have no ties.

    Spark samples the data to choose range partition bounds, so partitions are roughly balanced
    even for clustered values. Each partition is sorted and numbered independently, then offset by
    the preceding partitions' row counts. Partitions are materialized first, because resampling
    would change the bounds. Only the offsets, one row per shuffle partition, are broadcast.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    return (
        sorted_df.join(
            F.broadcast(partition_stats.select("_range", offset.alias("_shift"))),
            "_range",
        )
        .withColumn("rank_no", F.col("_place") + F.col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def with_bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within ``keys``, ordered by ``bucket_col``, then ``order_by``.

    Each bucket is numbered independently and offset by the row counts of the preceding buckets.
    """
    bucket_keys = [*keys, bucket_col]
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy(bucket_col))
    bucket_sizes = df.groupBy(bucket_keys).agg(F.count("*").alias("_size"))
    offsets = bucket_sizes.select(
        *bucket_keys, (running_count - F.col("_size")).alias("_offset")
    )
    return (
        df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)),
        )
        .join(offsets.hint("merge"), bucket_keys)
        .withColumn(output_col, F.col("_offset") + F.col(output_col))
        .drop("_offset")
    )


def describe_frequencies(
    frequencies: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count, mean, min, max and exact quantiles of each group's values.

    ``frequencies`` has one row per group and distinct finite ``value``, with its ``frequency``;
    it is read twice. Quantile p is linearly interpolated at position p * (n - 1).

    Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. To
    avoid that, values are first counted in narrow histogram bins (``band``), and only the bins
    containing a requested quantile position are sorted.
    """
    bin_keys, value = [*keys, "band"], F.col("value")
    binned_df = frequencies.withColumn(
        "band", F.floor(1024 * F.sign(value) * F.log1p(F.abs(value)))
    )
    group_window = Window.partitionBy(*keys)
    bin_stats = (
        binned_df.groupBy(bin_keys)
        .agg(
            F.sum("frequency").alias("size"),
            F.sum(value * F.col("frequency")).alias("total"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "band_end": F.sum("size").over(group_window.orderBy("band")),
                "value_count": F.sum("size").over(group_window),
                "total": F.sum("total").over(group_window),
                "low": F.min("low").over(group_window),
                "high": F.max("high").over(group_window),
            }
        )
    )

    positions = {
        name: float(p) * (F.col("value_count") - 1) for name, p in quantiles.items()
    }
    bin_start = F.col("band_end") - F.col("size")
    bin_end = F.col("band_end")
    bin_filters = (
        (F.floor(pos) < bin_end) & (F.ceil(pos) >= bin_start)
        for pos in positions.values()
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy(*bin_keys).orderBy("value")
    )
    candidates = binned_df.join(
        bin_stats.filter(reduce(or_, bin_filters)), bin_keys
    ).withColumn("value_end", bin_start + running_count)

    def interpolate_quantile(pos: Column) -> Column:
        lower = F.min(F.when(F.col("value_end") > F.floor(pos), value))
        upper = F.min(F.when(F.col("value_end") > F.ceil(pos), value))
        return lower + (upper - lower) * F.max(pos - F.floor(pos))

    return candidates.groupBy(*keys).agg(
        F.zeroifnull(F.max("value_count")).alias("value_count"),
        F.max(F.col("total") / F.col("value_count")).alias("mean"),
        F.max("low").alias("low"),
        F.max("high").alias("high"),
        *(interpolate_quantile(pos).alias(name) for name, pos in positions.items()),
    )
