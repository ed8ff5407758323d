"""Standardized session features, cached on the executors for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.frames import cached
from sessionflow.models.partial_sums import sum_over_partitions
from sessionflow.models.scaling import FeatureScaler
from sessionflow.settings import ClusterSettings

SESSION_KEY_COLUMNS = ("user_id", "session_id")

_MIN_POINTS_PER_TASK = 4096


def as_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a matrix with one row per point."""
    return np.column_stack([table.column(name).to_numpy() for name in columns])


def exponential_sampling_keys(
    row_hashes: np.ndarray, trial_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Generate deterministic exponential sampling keys from ``row_hashes`` and ``trial_ids``.

    Taking the smallest key in a trial selects a point with probability proportional to its weight.
    This gives a weighted sample over all points that is independent of partitioning.
    """
    mixed = row_hashes.view(np.uint64) + trial_ids.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(multiplier)
    keys = -np.log(((mixed >> np.uint64(12)) + 0.5) / 2.0**52)
    return np.divide(keys, weights, out=np.full(keys.shape, np.inf), where=weights > 0)


@dataclass(frozen=True)
class Points:
    """Session z-scores with a seeded row hash in ``draw``. See ``standardized_points``."""

    rows: DataFrame
    scaling: FeatureScaler
    identity: tuple[str, ...]
    partitions: int

    def __len__(self) -> int:
        return self.scaling.session_count

    @property
    def dimensions(self) -> int:
        """The number of features."""
        return len(self.scaling.features)

    def total(
        self, stats_fn: Callable[[np.ndarray], list[np.ndarray]]
    ) -> list[np.ndarray]:
        """Sum the arrays returned by ``stats_fn(block)`` over all blocks in a single pass."""
        columns = self.scaling.columns
        shapes = [array.shape for array in stats_fn(np.empty((0, self.dimensions)))]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        size = int(end_offsets[-1])

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(size)
            for batch in batches:
                sums += np.concatenate(stats_fn(as_matrix(batch, columns)), axis=None)
            return sums

        flat = sum_over_partitions(self.rows, self.partitions, sum_partition, size)
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, end_offsets[:-1]), shapes)
        ]

    def winners(
        self,
        sample_fn: Callable[
            [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
        ],
    ) -> dict[int, np.ndarray]:
        """Select the point with the smallest finite sampling key per trial in a single pass.

        ``sample_fn(block, row_hashes)`` returns the trial ids, along with the row index and
        sampling key of the block's best candidate for each trial.
        """
        columns = self.scaling.columns

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                block = as_matrix(batch, columns)
                trial_ids, indices, keys = sample_fn(block, batch["draw"].to_numpy())
                yield pa.record_batch(
                    {"race": trial_ids, "time": keys, "point": list(block[indices])}
                )

        sampled_df = (
            self.rows.mapInArrow(
                sample_partition, "race long, time double, point array<double>"
            )
            .filter(F.col("time") < math.inf)
            .groupBy("race")
            .agg(F.min(F.struct("time", "point"))["point"])
        )
        return {
            trial_id: np.array(point)
            for trial_id, point in sorted(sampled_df.collect())
        }


@contextmanager
def standardized_points(
    sessions: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    identity: Sequence[str] = SESSION_KEY_COLUMNS,
) -> Iterator[Points]:
    """Standardize ``sessions`` in two scans and cache the result within the ``with`` block."""
    scaler = FeatureScaler.fit(sessions, settings.features)
    row_hash = F.xxhash64(F.lit(settings.seed), *identity).alias("draw")
    scaled_df = scaler.apply(sessions).select(*identity, *scaler.columns, row_hash)
    num_partitions = scaled_df.rdd.getNumPartitions()
    # The workload is CPU-bound, so even a small table benefits from more partitions.
    parallelism = sessions.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(parallelism, scaler.session_count // _MIN_POINTS_PER_TASK)
    if num_partitions < target_partitions:
        scaled_df = scaled_df.repartition(target_partitions, *identity)
        num_partitions = target_partitions
    with cached(scaled_df):
        yield Points(scaled_df, scaler, tuple(identity), num_partitions)
