"""Per-user k-means models, fitted in parallel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.numbers import FLOAT_TOLERANCE
from sessionflow.models.kmeans import fit_block, nearest
from sessionflow.models.points import SESSION_KEY_COLUMNS, as_matrix
from sessionflow.models.scaling import feature_matrix, get_available_features
from sessionflow.settings import ClusterSettings

_SCHEMA = "user_id bigint, session_id bigint, cluster_id int, distance double"
_COLUMNS = ["user_id", "session_id", "cluster_id", "distance"]


def cluster_sessions_per_user(
    sessions: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Cluster sessions per user and return each session's cluster id and distance to its centroid.

    Each user's model is fitted the same way, on all of their sessions within one task. The session
    gap bounds the session count regardless of visit volume: the default gap allows at most 96
    sessions per day, or under 4 MB of features per user per year.
    """
    features = get_available_features(sessions, settings.features)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_user(batches):
            split_indices = _find_user_offsets(table)[1:]
            points = as_matrix(table, features)
            row_hashes = table["draw"].to_numpy()
            user_groups = zip(
                np.split(points, split_indices), np.split(row_hashes, split_indices)
            )
            labels, distances = zip(
                *(_fit_user(*group, settings) for group in user_groups)
            )
            assignments = np.concatenate(labels).astype(np.int32), np.concatenate(
                distances
            )
            yield from pa.table(
                [*table.select(_COLUMNS[:2]), *assignments], _COLUMNS
            ).to_batches()

    num_partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        feature_matrix(sessions, SESSION_KEY_COLUMNS, features)
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), *SESSION_KEY_COLUMNS))
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions(*SESSION_KEY_COLUMNS)
        .mapInArrow(fit_partition, _SCHEMA)
    )


def _find_user_offsets(table: pa.Table) -> np.ndarray:
    return np.unique(table["user_id"].to_numpy(), return_index=True)[1]


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by user so that no user's rows are split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_user_offset = _find_user_offsets(table)[-1]
        if last_user_offset:
            yield table.slice(0, last_user_offset)
        pending = table.slice(last_user_offset).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _fit_user(
    features: np.ndarray, row_hashes: np.ndarray, settings: ClusterSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster one user's sessions and return their cluster ids and distances to the centroids.

    Clusters are numbered by descending size, with ties broken by first session.
    """
    mean = features.mean(axis=0)
    stddev = features.std(axis=0)
    z_scores = (features - mean) / np.where(
        stddev > FLOAT_TOLERANCE * np.abs(mean), stddev, np.inf
    )
    run_centroids = fit_block(z_scores, row_hashes, settings.clusters, settings)
    labels, costs = nearest(run_centroids, z_scores)
    wcss = costs.sum(axis=1)
    labels = labels[
        np.argmax(wcss <= wcss.min() * (1 + FLOAT_TOLERANCE) + FLOAT_TOLERANCE)
    ]

    _, first_indices, labels, sizes = np.unique(
        labels, return_index=True, return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [z_scores[labels == cluster].mean(axis=0) for cluster in range(len(sizes))]
    )
    cluster_ids = np.argsort(np.lexsort((first_indices, -sizes)))
    return cluster_ids[labels], np.linalg.norm(z_scores - centroids[labels], axis=1)
