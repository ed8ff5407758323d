import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionflow.llm.whitening import (
    DistinctVectors,
    Whitening,
    pivoted_cholesky,
    compute_principal_axes,
    whiten_embeddings,
    whitened_components,
    build_whitening_report,
)

INVALID_EMBEDDINGS = [
    None,
    [1, None, 0, 0, 0, 0],
    [math.nan] * 6,
    [0, 0, 0, 0, 0, -math.inf],
]


def make_embeddings_df(spark, rows):
    """Build a (vec_id, embedding) DataFrame with extra columns to test for name collisions."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    }
    for name in ("vector", "n", "pos", "col", "deviation", "a.b"):
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_correlated_vectors(count, dimensions=6, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def assert_report_matches_brute_force(report_df, rows):
    quantized_rows = [
        (vec_id, tuple(math.floor(256 * float(np.float32(entry))) for entry in vector))
        for vec_id, vector in rows
        if vector is not None and None not in vector and all(map(math.isfinite, vector))
    ]
    distinct_vectors = sorted({vector for _, vector in quantized_rows})
    n = len(distinct_vectors)
    sums = [sum(column) for column in zip(*distinct_vectors)]
    eigenvalues, axes = np.linalg.eigh(
        np.cov(np.array(distinct_vectors, float).T, bias=True)
    )
    report_rows = report_df.collect()
    assert len(report_rows) == 4 * len(quantized_rows)
    assert {row.n for row in report_rows} == {n} and max(
        row.identity_error for row in report_rows
    ) < 1e-10
    for component in range(1, 5):
        eigenvalue, axis = eigenvalues[-component], axes[:, -component]
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        expected = sorted(
            (
                repr(vec_id),
                sum(delta**2 for delta in deltas),
                np.dot(deltas, axis) / n / math.sqrt(eigenvalue),
            )
            for vec_id, vector in quantized_rows
            for deltas in [[n * entry - total for entry, total in zip(vector, sums)]]
        )
        component_rows = [row for row in report_rows if row.component == component]
        actual = sorted(
            (repr(row.vec_id), row.deviation, row.whitened) for row in component_rows
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert [row[2] for row in actual] == pytest.approx(
            [row[2] for row in expected], abs=1e-8
        )
        assert component_rows[0].explained == pytest.approx(
            eigenvalue / eigenvalues.sum(), rel=1e-10
        )


@pytest.mark.parametrize("rank", [0, 1, 4, 9])
def test_cholesky_factor_is_triangular_and_rank_revealing(rank):
    vectors = np.random.default_rng(rank).normal(size=(rank, 9))
    factor, pivots = pivoted_cholesky(vectors.T @ vectors)
    assert factor.shape == (9, rank)
    assert np.allclose(factor @ factor.T, vectors.T @ vectors, atol=1e-12)
    assert not np.triu(factor[pivots], 1).any()
    assert (np.diff(factor[pivots].diagonal()) <= 0).all()


@pytest.mark.parametrize("spread", [50, 5000, 500_000])
def test_cancellation_error_does_not_add_spurious_component(spread):
    for seed in range(50):
        rng = np.random.default_rng(seed)
        large = rng.integers(-spread, spread, 300)
        small = rng.integers(-3, 4, 300)
        assert (
            len(compute_principal_axes(np.cov([large, large + small, small]))[0]) == 2
        )


@pytest.mark.parametrize("count", [2, 5, 200, 384, 385, 2000])
def test_cholesky_recovers_exact_rank_in_high_dimensions(count):
    vectors = np.random.default_rng(count).integers(-40, 40, (384, count))
    assert len(pivoted_cholesky(np.cov(vectors))[1]) == min(count - 1, 384)


@pytest.mark.parametrize("dimensions", [1, 2, 7, 64])
def test_principal_axes_match_numpy_eigensolver(dimensions):
    vectors = make_correlated_vectors(200, dimensions)
    scatter = vectors.T @ vectors
    eigenvalues, axes = compute_principal_axes(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1], abs=1e-13 * eigenvalues[0]
    )
    assert np.allclose(axes @ axes.T, np.eye(dimensions), rtol=0, atol=1e-13)
    assert np.allclose(
        axes @ scatter, eigenvalues[:, None] * axes, rtol=0, atol=1e-13 * eigenvalues[0]
    )


def test_small_eigenvalues_retain_relative_accuracy():
    scales = np.array([1e-12, 1, 1e-6])
    scatter = np.array([[4, 1, 1], [1, 4, 1], [1, 1, 4]]) * np.outer(scales, scales)
    # With scales this far apart, the eigenvalues match the exact Gaussian elimination pivots.
    expected = [4, Fraction(15, 4) * 1e-12, Fraction(54, 15) * 1e-24]
    assert compute_principal_axes(scatter)[0] == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_equal_variances_give_orthogonal_axes():
    eigenvalues, axes = compute_principal_axes(3 * np.eye(4))
    assert eigenvalues == pytest.approx([3] * 4) and np.allclose(
        axes @ axes.T, np.eye(4)
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = list(enumerate((make_correlated_vectors(700) + 3000).tolist()))
    rows += [rows[0]] * 400 + [(None, rows[1][1]), (2, rows[3][1])]
    rows += list(enumerate(INVALID_EMBEDDINGS, 1000))
    assert_report_matches_brute_force(
        build_whitening_report(make_embeddings_df(spark, rows)), rows
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    report_df = whitened_components(spark, sample_dir)
    dtypes = " ".join(dtype for _, dtype in report_df.dtypes)
    assert dtypes == "bigint int bigint bigint double double double"
    assert_report_matches_brute_force(
        report_df, list(zip(embeddings["vec_id"], embeddings["embedding"]))
    )


def test_components_have_unit_variance_and_invalid_vectors_return_null(spark):
    vectors = make_correlated_vectors(300)
    vectors[:, 4], vectors[:, 5] = 7, vectors[:, 0]
    rows = list(enumerate([*vectors.tolist(), *INVALID_EMBEDDINGS, [], [1, 2]]))
    actual = sorted(whiten_embeddings(make_embeddings_df(spark, rows)).collect())
    assert [row.whitened for row in actual[300:]] == [None] * 6
    whitened = np.array([row.whitened for row in actual[:300]])
    assert np.allclose(whitened.T @ whitened / 300, np.eye(4), atol=1e-10)
    assert (actual[0].vector, actual[0]["a.b"]) == ("vector", "a.b")


def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path):
    fitted = Whitening.fit(
        DistinctVectors.of(
            make_embeddings_df(
                spark, [*enumerate(make_correlated_vectors(50).tolist())]
            )
        ),
        2,
    )
    fitted.save(spark, f"{tmp_path}/whitening.json")
    restored = Whitening.load(spark, f"{tmp_path}/whitening.json")
    whitened_df = make_embeddings_df(spark, [(1, [0.5] * 6)]).select(
        restored.apply(F.col("embedding"))
    )
    assert whitened_df.first()[0] == pytest.approx(fitted.transform(np.full(6, 0.5)))


def test_deviation_is_null_on_int64_overflow(spark):
    actual = build_whitening_report(
        make_embeddings_df(spark, [(1, [3e38, 0]), (2, [-3e38, 0])])
    ).collect()
    assert sorted(row[:5] for row in actual) == [
        (1, 1, 2, None, 1.0),
        (2, 1, 2, None, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS, [[1, 2]] * 3, [[]]])
def test_tables_without_variance_have_no_components(spark, vectors):
    assert (
        build_whitening_report(
            make_embeddings_df(spark, list(enumerate(vectors)))
        ).collect()
        == []
    )
