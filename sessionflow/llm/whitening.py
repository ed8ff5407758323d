"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Embeddings vary mostly along a few directions, which then dominate every distance. Spark computes
the mean and the centred scatter matrix of all distinct vectors; only those are collected to the
driver, and their size depends only on the number of dimensions.

The scatter matrix is factored by a rank-revealing Cholesky decomposition with diagonal pivoting.
One-sided Jacobi rotations then orthogonalize the columns of the triangular factor: their squared
norms are the eigenvalues, and their directions are the components (Veselić and Hari). Unlike
tridiagonalization, this finds small eigenvalues to full relative accuracy when the dimensions
differ in scale (Demmel and Veselić). That matters because whitening divides by their square roots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import arrays
from sessionflow.llm.arrays import Batches
from sessionflow.models.partial_sums import sum_over_partitions
from sessionflow.scratch import materialize, workspace
from sessionflow.sources import files

_EPSILON = np.finfo(np.float64).eps
# The Jacobi method converges quadratically and typically needs about ten sweeps.
_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return a full-column-rank factor with ``factor @ factor.T == scatter``, and the pivots.

    The factor is lower triangular when its rows are permuted into pivot order. A dimension is
    excluded once its residual variance is within rounding error of zero, relative to its original
    variance. Its tolerance also accumulates the error of each pivot that explains it, because the
    dimension may be the difference of two much larger ones.
    """
    size = len(scatter)
    factor, pivots = np.zeros((size, size)), []
    residual = scatter.diagonal().copy()
    tolerance = 64 * size * _EPSILON * residual
    while (is_active := residual > tolerance).any():
        pivot = int(np.argmax(residual * is_active))
        rank = len(pivots)
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / residual[pivot] ** 0.5
        column[pivots] = 0
        factor[:, rank] = column
        tolerance += np.square(column) * (tolerance[pivot] / residual[pivot])
        residual -= np.square(column)
        residual[pivot] = 0
        pivots.append(pivot)
    return factor[:, : len(pivots)], pivots


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of ``count`` indices in round-robin order, with disjoint pairs per round."""
    indices = np.arange(count + count % 2)
    half = len(indices) // 2
    for _ in range(len(indices) - 1):
        first = indices[:half]
        second = indices[half:][::-1]
        in_bounds = np.maximum(first, second) < count
        yield first[in_bounds], second[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns of ``factor`` using pairwise Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 4 * math.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        rotations = 0
        for first, second in _round_robin_pairs(len(columns)):
            u, v = columns[first], columns[second]
            uu = np.vecdot(u, u)
            vv = np.vecdot(v, v)
            uv = np.vecdot(u, v)
            needs_rotation = np.abs(uv) > tolerance * np.sqrt(uu) * np.sqrt(vv)
            cotangent = (vv - uu)[needs_rotation, None] / (2 * uv[needs_rotation, None])
            tangent = np.copysign(1, cotangent) / (
                np.abs(cotangent) + np.hypot(1, cotangent)
            )
            u = u[needs_rotation]
            v = v[needs_rotation]
            cosine = 1 / np.hypot(1, tangent)
            columns[first[needs_rotation]] = cosine * (u - tangent * v)
            columns[second[needs_rotation]] = cosine * (v + tangent * u)
            rotations += len(u)
        if not rotations:
            return columns.T
    raise ArithmeticError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Signs are normalized so that each eigenvector's largest-magnitude element is positive.
    """
    columns = one_sided_jacobi(pivoted_cholesky(scatter)[0]).T
    eigenvalues = np.vecdot(columns, columns)
    order = np.argsort(-eigenvalues, kind="stable")
    axes = columns[order] / np.sqrt(eigenvalues[order, None])
    for axis in axes:
        axis *= np.sign(axis[np.abs(axis).argmax()])
    return eigenvalues[order], axes


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all of its elements are finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def quantize(vector: Column, steps: int) -> Column:
    """Quantize a vector's elements to integers in units of ``1 / steps``, rounding down.

    Vectors that differ only by noise usually become equal, and sums over them become exact.
    """
    return F.transform(vector, lambda x: F.floor(steps * x.cast("double")))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    num_rows = len(vectors) - vectors.null_count
    return vectors.flatten().to_numpy().astype(np.float64).reshape(num_rows, dimensions)


@dataclass(frozen=True)
class DistinctVectors:
    """A materialized table of distinct ``vector`` values, with exact per-dimension ``sums``.

    Deduplication prevents a frequently repeated vector from becoming the leading component.
    """

    rows: DataFrame
    count: int
    sums: list[int] | list[float]

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> DistinctVectors:
        """Deduplicate the valid vectors of the most common length, preferring longer on ties.

        Each task deduplicates before the shuffle, so repeated vectors cannot skew a partition.
        """
        vector = F.col("vector")
        valid_df = df.select(F.col(column).alias("vector")).filter(
            is_finite_vector(vector)
        )
        distinct_df = materialize(valid_df.distinct())
        length_counts = distinct_df.groupBy(F.size(vector).alias("length")).count()
        length, count = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (0, 0)
        vectors_df = distinct_df.filter(F.size(vector) == length)
        entries_df = vectors_df.select(F.posexplode(vector).alias("dimension", "entry"))
        is_integral = entries_df.dtypes[1][1].endswith("int")
        entry = F.col("entry").cast("decimal(38, 0)" if is_integral else "double")
        sums = sorted(entries_df.groupBy("dimension").agg(F.sum(entry)).collect())
        return cls(
            vectors_df,
            count,
            [int(total) if is_integral else total for _, total in sums],
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])

    def covariance(self, centre_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute the population covariance of the vectors after applying ``centre_fn``.

        The output of ``centre_fn`` must have a mean near 0. Any residual mean caused by rounding
        is measured and corrected for.
        """
        dimensions = len(self.sums)
        size = centre_fn(np.empty((0, dimensions))).shape[1]
        if not size:
            return np.empty((0, 0))

        def accumulate_moments(batches: Batches) -> np.ndarray:
            total = np.zeros((size + 1, size))
            for batch in batches:
                centred = centre_fn(_to_matrix(batch["vector"], dimensions))
                total[0] += centred.sum(axis=0)
                total[1:] += centred.T @ centred
            return total.ravel()

        num_partitions = self.rows.rdd.getNumPartitions()
        total = sum_over_partitions(
            self.rows, num_partitions, accumulate_moments, (size + 1) * size
        )
        moments = total.reshape(size + 1, size) / self.count
        return moments[1:] - np.outer(moments[0], moments[0])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. ``components`` are unit row vectors, by descending variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors: DistinctVectors, num_components: int | None = None
    ) -> Whitening:
        """Fit the top ``num_components`` (all by default), excluding zero-variance directions.

        As a result, n vectors yield at most n - 1 components, and an empty table yields none.
        The order of components with equal variance is arbitrary but consistent across rows.
        """
        if num_components is not None and num_components < 1:
            raise ValueError("components must be positive")
        mean = vectors.mean
        covariance = vectors.covariance(lambda matrix: matrix - mean)
        variances, axes = compute_principal_axes(covariance)
        return cls(
            mean,
            axes[:num_components],
            variances[:num_components],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, matrix: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of ``matrix``."""
        return (matrix - self.mean) @ self.components.T / np.sqrt(self.variances)

    def identity_error(self, vectors: DistinctVectors) -> float:
        """Return the maximum absolute error between the whitened covariance and the identity."""
        covariance = vectors.covariance(self.transform)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def apply(self, vector: Column) -> Column:
        """Whiten a vector column, returning null for invalid or wrong-length vectors."""

        def whiten(vectors: pa.Array) -> pa.Array:
            null_mask = vectors.is_null()
            coordinates = self.transform(_to_matrix(vectors, len(self.mean)))
            offsets = arrays.lengths_to_offsets(~arrays.to_numpy(null_mask)) * len(
                self.variances
            )
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=null_mask
            )

        is_valid = is_finite_vector(vector) & (F.size(vector) == len(self.mean))
        # Mark the UDF nondeterministic so a filter on the result does not evaluate it twice.
        return F.arrow_udf(whiten, "array<double>").asNondeterministic()(
            F.when(is_valid, vector)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON so the same transform can be applied to new vectors."""
        files.write_json(
            spark, path, {k: np.array(v).tolist() for k, v in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by ``save``."""
        params = files.read_json(spark, path)
        mean = np.array(params["mean"])
        variances = np.array(params["variances"])
        components = np.reshape(params["components"], (len(variances), len(mean)))
        return cls(mean, components, variances, params["total_variance"])


def whiten_embeddings(
    df: DataFrame, num_components: int | None = None, column: str = "embedding"
) -> DataFrame:
    """Fit a whitening model on the distinct vectors and add a ``whitened`` column.

    Vectors that are null, contain a null or non-finite element, or differ from the most common
    length are excluded from the fit and yield null. Duplicate vectors and rows count once in the
    fit, but all are transformed; ids are ignored. Other columns are preserved, except that an
    existing ``whitened`` column is overwritten. Empty input produces an empty result.
    """
    with workspace(df.sparkSession):
        whitening = Whitening.fit(DistinctVectors.of(df, column), num_components)
    return df.withColumn("whitened", whitening.apply(F.col(column)))


def _scaled_squared_deviation(vector: Column, vectors: DistinctVectors) -> Column:
    """Return the squared distance from the mean times count squared, or null on 64-bit overflow."""
    count = F.lit(vectors.count).cast("long")
    sums = F.from_json(F.lit(str(vectors.sums)), "array<long>")
    diffs = F.zip_with(
        vector, sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s)
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def build_whitening_report(
    df: DataFrame, num_components: int = 4, steps: int = 256
) -> DataFrame:
    """Quantize and whiten embeddings, returning one row per valid row and 1-based ``component``.

    Alongside ``vec_id`` and ``whitened``, the report includes diagnostics: the number ``n`` of
    distinct vectors, the row's ``deviation`` (exactly n squared times its squared distance from
    the mean, or null on 64-bit overflow), the component's ``explained`` variance ratio, and the
    ``identity_error`` of the whitened covariance.

    Rows for which ``whiten_embeddings`` returns null are excluded, as are zero-variance
    directions. Duplicate rows and rows with null or duplicate ids each produce their own output.
    """
    embedding = F.col("embedding")
    vector = F.col("vector")
    quantized_df = df.filter(is_finite_vector(embedding)).select(
        "vec_id", quantize(embedding, steps).alias("vector")
    )
    with workspace(df.sparkSession):
        vectors = DistinctVectors.of(quantized_df, "vector")
        whitening = Whitening.fit(vectors, num_components)
        error = whitening.identity_error(vectors)
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    whitened_df = quantized_df.withColumns(
        {
            "deviation": _scaled_squared_deviation(vector, vectors),
            "coordinates": whitening.apply(vector),
        }
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("coordinates")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(vectors.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top four principal components, scaled to unit variance."""
    return build_whitening_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
