"""Z-score standardization of session features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.numbers import FLOAT_TOLERANCE
from sessionflow.settings import CLUSTER_FEATURES


def get_available_features(sessions: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the requested ``features`` that exist as columns in ``sessions``."""
    available = [name for name in features if name in sessions.columns]
    if not available:
        raise ValueError(
            f"the sessions have none of the features {', '.join(features)}"
        )
    return available


def fill_null_with_zero(feature: str) -> Column:
    """Cast a feature to double and fill nulls with 0, so missing memory data counts as 0 MB."""
    return F.coalesce(F.col(feature).cast("double"), F.lit(0.0))


def feature_matrix(
    sessions: DataFrame,
    key_columns: Sequence[str],
    features: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """Select ``key_columns`` and the available features as non-null doubles."""
    available = get_available_features(sessions, features)
    return sessions.select(
        *key_columns, *(fill_null_with_zero(name).alias(name) for name in available)
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and population standard deviation (0 for constant features).

    MLlib's scaler is not used because it divides by the sample standard deviation.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]
    session_count: int

    @classmethod
    def fit(
        cls, sessions: DataFrame, features: Sequence[str] = CLUSTER_FEATURES
    ) -> FeatureScaler:
        """Compute feature statistics over all ``sessions`` in a single aggregation."""
        available = get_available_features(sessions, features)
        feature_columns = list(map(fill_null_with_zero, available))
        means, raw_stddevs, count = sessions.agg(
            F.array([F.zeroifnull(F.avg(column)) for column in feature_columns]),
            F.array([F.zeroifnull(F.stddev_pop(column)) for column in feature_columns]),
            F.count("*"),
        ).first()
        stddevs = [
            s if s > FLOAT_TOLERANCE * abs(mean) else 0.0
            for mean, s in zip(means, raw_stddevs)
        ]
        return cls(available, means, stddevs, count)

    @property
    def columns(self) -> list[str]:
        """The names of the z-score columns."""
        return [f"z_{name}" for name in self.features]

    def apply(self, sessions: DataFrame) -> DataFrame:
        """Add the z-score columns. Features that were constant during fitting are set to 0."""
        z_scores = (
            (fill_null_with_zero(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return sessions.withColumns(dict(zip(self.columns, z_scores)))

    def squared_distances(self, points: Sequence[Sequence[float]]) -> Column:
        """Return an array of squared Euclidean distances from a row's z-scores to ``points``."""
        z_scores = list(map(F.col, self.columns))
        sq_distances = [
            sum((z - float(x)) ** 2 for z, x in zip(z_scores, point))
            for point in points
        ]
        return F.array(*sq_distances).cast("array<double>")
