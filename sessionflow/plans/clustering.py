"""Queries that cluster sessions by browsing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.models import clusters, personal_clusters, scaling
from sessionflow.models.points import SESSION_KEY_COLUMNS, standardized_points
from sessionflow.models.projection import with_principal_components
from sessionflow.plans.sessions import session_features
from sessionflow.scratch import materialize, create_folder


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's thirteen features as doubles, filling missing values with 0."""
    return scaling.feature_matrix(
        session_features(spark, data_dir), SESSION_KEY_COLUMNS
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's thirteen features as z-scores."""
    sessions = materialize(session_features(spark, data_dir))
    scaler = scaling.FeatureScaler.fit(sessions)
    return scaler.apply(sessions).select(*SESSION_KEY_COLUMNS, *scaler.columns)


def cluster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cluster and its distance from the cluster mean."""
    sessions = materialize(session_features(spark, data_dir))
    assignments = clusters.fit_clusters(sessions).assign(sessions, to_means=True)
    return assignments.select(*SESSION_KEY_COLUMNS, "cluster_id", "distance")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-cluster and overall silhouette scores."""
    return silhouette_intervals(spark, data_dir).select(
        "cluster_id", "session_count", "center", "silhouette", "overall_silhouette"
    )


def silhouette_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's silhouette score, with guaranteed bounds on the exact value."""
    sessions = materialize(session_features(spark, data_dir))
    with standardized_points(sessions) as points:
        model = clusters.ClusterModel.fit(points)
        return clusters.cluster_silhouette(points, model)


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the within-cluster dispersion and silhouette score for one to eight clusters."""
    sessions = materialize(session_features(spark, data_dir))
    with standardized_points(sessions) as points:
        return clusters.elbow_sweep(points).table


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cluster and its projection onto the first two principal components."""
    sessions = materialize(session_features(spark, data_dir))
    with standardized_points(sessions) as points:
        assignments = clusters.ClusterModel.fit(points).assign(sessions)
        projected = with_principal_components(assignments, points)
    return projected.select(*SESSION_KEY_COLUMNS, "pca1", "pca2", "cluster_id")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's feature means in their original units, with a readable label."""
    sessions = materialize(session_features(spark, data_dir))
    return clusters.cluster_centers(clusters.fit_clusters(sessions).assign(sessions))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clusters on four key features, each scaled to [0, 1]."""
    return clusters.cluster_profiles(cluster_centers(spark, data_dir))


def per_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to a cluster using a separate model for each user."""
    return personal_clusters.cluster_sessions_per_user(
        session_features(spark, data_dir)
    )


def assign_new_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on older sessions, then assign the last week's without refitting."""
    model_dir = output or create_folder(spark, "clusters")
    sessions = materialize(session_features(spark, data_dir))
    assignments = clusters.assign_new_sessions(sessions, model_dir)
    return assignments.select(*SESSION_KEY_COLUMNS, "is_new", "cluster_id", "distance")
