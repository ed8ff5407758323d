from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from sessionflow.frames import create_small_dataframe
from sessionflow.models.personal_clusters import cluster_sessions_per_user
from sessionflow.plans import clustering
from sessionflow.plans.sessions import session_features
from sessionflow.settings import ClusterSettings
from tests.support.brute_force import pairwise_distances, fetch_sql_records
from tests.support.compare import assert_same_rows
from tests.support.tables import make_visit_rows, write_tables


def fetch_sql_matrix(query_name, data_dir):
    """Return a SQL query's value columns as a matrix, one row per session, sorted by user and session."""
    rows = sorted(
        tuple(row.values()) for row in fetch_sql_records(query_name, data_dir)
    )
    return np.array([row[2:] for row in rows])


def to_sorted_pandas(df):
    return df.orderBy("user_id", "session_id").toPandas()


def make_cluster_inputs(spark, points):
    """Build one user's sessions with features x0, x1, ... and the matching cluster settings."""
    feature_names = tuple(f"x{i}" for i in range(len(points[0])))
    rows = [(1, index, *map(float, point)) for index, point in enumerate(points, 1)]
    schema = "user_id long, session_id long, " + ", ".join(
        f"{name} double" for name in feature_names
    )
    return create_small_dataframe(spark, rows, schema), ClusterSettings(
        features=feature_names
    )


def assert_converged(features, labels, reported_distances):
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    centroid_distances = pairwise_distances(features, centroids)
    assigned_distances = centroid_distances[np.arange(len(features)), labels]
    np.testing.assert_allclose(reported_distances, assigned_distances, atol=1e-9)
    assert (assigned_distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    sizes = np.bincount(labels)
    assert sizes[0] > sizes[-1] or (sizes[0] == sizes[-1] and labels[0] == 0)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_identical_sessions_form_single_cluster(spark, tmp_path):
    start = datetime(2025, 3, 3, 9)
    visits = [
        row
        for user in (1, 2, 3)
        for row in make_visit_rows(user, start, [(0, "search")])
    ]
    data_dir = write_tables(tmp_path, visits=visits)
    expected_assignments = [(user, 1, 0, 0.0) for user in (1, 2, 3)]
    assert_same_rows(clustering.cluster_sessions(spark, data_dir), expected_assignments)
    expected_cluster = (0, 3, [0.0] * 13, None, None)
    assert_same_rows(clustering.cluster_silhouette(spark, data_dir), [expected_cluster])
    assert_same_rows(
        clustering.elbow_sweep(spark, data_dir),
        [(k, 0.0, None, [[0.0] * 13]) for k in (1, 2)],
    )
    expected_unassigned = [(user, 1, True, None, None) for user in (1, 2, 3)]
    assert_same_rows(
        clustering.assign_new_sessions(spark, data_dir), expected_unassigned
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.cluster_silhouette,
        clustering.pca_projection,
        clustering.cluster_profiles,
        clustering.per_user_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
