"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 8 * 1024**2


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return Spark's total size estimate for the sources of ``rows``; very large if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source data is small; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if estimate_input_bytes(df) <= MAX_BROADCAST_BYTES else df


def limit_per_partition(rows: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each partition without scanning the rest.

    Spark plans ``limit`` as a LocalLimit followed by a GlobalLimit, but has no API for the
    LocalLimit alone.
    """
    spark = rows.sparkSession
    local_limit = rows.limit(count)._jdf.logicalPlan().child()
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset.ofRows(spark._jsparkSession, local_limit), spark)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as a fitted model's metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedMetrics:
    """Collects a row count and named sums of numeric or boolean columns using an ``Observation``.

    The first action on ``rows`` computes the metrics. Reading a metric blocks until it completes.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        sum_exprs = (
            F.sum(expr.cast("long")).alias(name) for name, expr in metrics.items()
        )
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.count("*").alias("rows"), *sum_exprs
        )

    def __getitem__(self, name: str) -> int:
        return self._observation.get.get(name) or 0


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
