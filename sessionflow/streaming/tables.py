"""Append-only Parquet tables with atomic, sequentially numbered batch commits.

Rows are stored in ``batch=<id>`` partitions. A batch is committed once its marker file exists;
until then readers ignore its rows, and a retry overwrites them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.frames import quote_column_name, create_small_dataframe
from sessionflow.functions.clock import MIN_TIMESTAMP
from sessionflow.operators.ranking import with_rank
from sessionflow.sources import files


@dataclass(frozen=True)
class Periods:
    """Fixed-length periods of ``days`` days, each identified by its start date as an ISO string."""

    days: int = 1

    def of(self, ts: Column | str) -> Column:
        """Return the period containing ``ts``."""
        day = F.to_date(ts)
        offset_days = F.pmod(
            F.datediff(day, F.lit(MIN_TIMESTAMP).cast("date")), self.days
        )
        return F.date_sub(day, offset_days).cast("string")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch, and first by period if ``time_column`` is set."""

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    periods: Periods = Periods()

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self.path}/_finished/{batch_id}")

    def finished_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return files.count_entries(self.spark, f"{self.path}/_finished")

    def append(self, batch_id: int, df: DataFrame | None) -> None:
        """Commit a batch's rows, if any, unless already committed. IDs are sequential from 0."""
        if self.has(batch_id):
            return
        if batch_id and not self.has(batch_id - 1):
            expected_id = self.finished_batches()
            raise ValueError(
                f"{self.path} needs batch {expected_id} before batch {batch_id}"
            )
        if df is not None:
            self._write(batch_id, df.select(*map(quote_column_name, self.columns)))
        files.write_json(self.spark, f"{self.path}/_finished/{batch_id}", {})

    def history(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read committed rows with their ``batch`` ID from the given periods (default: all)."""
        paths = (
            [self.path]
            if periods is None
            else [f"{self.path}/period={p}" for p in periods]
        )
        paths = [path for path in paths if files.exists(self.spark, path)]
        schema = f"{self.schema}, batch bigint"
        committed_batches = self.finished_batches()
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.filter(F.col("batch") < committed_batches).drop("period")

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read rows from the given periods (default: all) without listing other partitions."""
        return self.history(periods).drop("batch")

    def latest(
        self, keys: Sequence[str], periods: Collection[str] | None = None
    ) -> DataFrame:
        """Return the most recently appended row for each combination of ``keys``."""
        return with_rank(self.history(periods), keys, [F.desc("batch")], 1).drop(
            "batch", "rank_no"
        )

    def _write(self, batch_id: int, df: DataFrame) -> None:
        if not self.time_column:
            df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
            return
        # Rebalance to avoid small files while still splitting large periods across tasks.
        (
            df.withColumn("period", self.periods.of(self.time_column))
            .withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "period")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["period", "batch"])
        )
