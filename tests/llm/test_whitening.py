"""Whitening against NumPy's own eigenvectors, and on odd vectors.  All vectors are made up for the tests."""

import numpy as np
import pytest

from stintwise.llm import jobs
from stintwise.llm.whitening import apply_whitening, fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky

SCHEMA = "vec_id long, embedding array<double>, whitened string, n int"


def table(spark, vectors):
    """Rows with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, vector, "old", 7) for i, vector in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (6, 6), (9, 4), (33, 33)])
def test_factorisation_gives_eigenvalues_and_vectors(size, rank):
    half = np.random.default_rng(size).normal(size=(size, rank))
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
    columns = orthogonal_columns(factor)
    values = (columns**2).sum(axis=0)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-12)
    assert np.allclose(matrix @ columns, columns * values)


def test_whitened_vectors_match_a_dense_computation(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5] @ rng.normal(size=(6, 6)) + 1000).tolist()
    good += [good[0]] * 40  # copies
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5, [1e300] * 6]
    vectors = table(spark, good + odd)
    model = fit_whitening(vectors, steps=64, components=4)
    steps = np.floor(np.array(good) * 64)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert np.allclose(model.eigenvalues, values[:4], rtol=1e-10) and np.allclose(model.explained, values[:4] / values.sum())
    rows = sorted(apply_whitening(vectors, model).collect(), key=lambda row: row.vec_id)
    assert [row.vec_id for row in rows] == list(range(len(good))) and {row.n for row in rows} == {7}
    want = (steps - steps.mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
    got = np.array([row.whitened for row in rows])
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-8)
    whole = steps.astype(int).astype(object)
    assert [int(row.deviation) for row in rows] == ((whole * len(whole) - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(vectors, model) < 1e-12


def test_sums_beyond_64_bits_stay_exact(spark):
    numbers = [[2.0**46], [2.0**46 - 3], [-(2.0**45)]]
    vectors = table(spark, numbers)
    rows = apply_whitening(vectors, fit_whitening(vectors, steps=1)).sort("vec_id").collect()
    whole = [int(x) for (x,) in numbers]
    assert [int(row.deviation) for row in rows] == [(3 * x - sum(whole)) ** 2 for x in whole]


def test_tables_without_spread_or_rows(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    model = fit_whitening(same)
    assert [row.whitened for row in apply_whitening(same, model).collect()] == [[], [], []] and identity_error(same, model) == 0
    empty = table(spark, [None])
    assert apply_whitening(empty, fit_whitening(empty)).count() == 0


def test_job_has_a_row_per_vector_and_component(spark, tmp_path):
    rng = np.random.default_rng(5)
    table(spark, rng.normal(size=(50, 3)).tolist() + [None]).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert len({(row.vec_id, row.component) for row in rows}) == len(rows) == 150
    assert {row.n for row in rows} == {50} and abs(sum({row.component: row.explained for row in rows}.values()) - 1) < 1e-12
