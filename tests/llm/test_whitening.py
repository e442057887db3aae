import os

import numpy as np
import pytest

from barflow.llm.queries import whiten_embeddings
from barflow.llm.whitening import components_of, fit_whitening, polar_factor


def symmetric(values, seed=1):
    """A symmetric matrix with these eigenvalues in random directions."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(np.array(values, float)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [[2], [0, 1, 2] * 3, [1] * 9, [0] * 8 + [1], [1, 1 + 1e-15, 0, 0], [-3, -2, -1, 0, 1, 2, 3], np.geomspace(1, 1e-9, 40)],
    ids=["one", "equal to the shift", "all equal", "one direction", "nearly equal", "negative", "steep"],
)
@pytest.mark.parametrize("most", [1, 5, 99])
def test_components_are_those_of_a_direct_solver(values, most):
    matrix = symmetric(values)
    found, vectors = components_of(matrix, most)
    assert len(found) == min(most, len(values))
    assert np.abs(found - np.sort(values)[::-1][:most]).max() < 1e-14 * max(np.abs(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(np.abs(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_polar_factor_keeps_directions_and_signs():
    factor = polar_factor(symmetric([5, 1e-6, -1e-6, -3]))
    assert np.abs(factor - symmetric([1, 1, -1, -1])).max() < 1e-9


def test_embeddings_are_whitened_like_by_a_direct_solver(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    given = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    given = {i: v for i, v in given.items() if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    ids = sorted(given)
    x = np.floor(64 * np.array([given[i] for i in ids], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T - sums[:, None] / n, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :32] / np.sqrt(values[:32])

    found = whiten_embeddings(spark, folder).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == np.repeat(ids, 32).tolist() and set(found["n"]) == {n}
    whitened = found["whitened"].to_numpy().reshape(n, 32)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened * signs - expected).max() < 1e-8
    assert np.allclose(found["explained"].to_numpy()[:32], values[:32] / values.sum(), rtol=1e-9)
    assert found["deviation"].to_numpy()[::32].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


# Made-up vectors: one that appears twice, a flat dimension, another length, an empty one.
ROWS = [([5, 1, 7],), ([5, 1, 7],), ([6, -2, 7],), ([9, 0, 7],), ([1, 2],), ([],)]


def test_vectors_of_other_lengths_and_flat_dimensions(spark):
    vectors = spark.createDataFrame(ROWS, "vector array<long>")
    whitening = fit_whitening(vectors, most=9)
    assert whitening.n == 4 and len(whitening.explained) == 2 and abs(sum(whitening.explained) - 1) < 1e-12
    found = [r[0] for r in vectors.select(whitening.apply(vectors["vector"])).collect()]
    x = np.array([row for (row,) in ROWS[:4]])
    assert [int(f.deviation) for f in found[:4]] == ((4 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist() and found[4:] == [None, None]
    assert np.abs(np.cov(np.array([f.whitened for f in found[:4]]).T, bias=True) - np.eye(2)).max() < 1e-12


def test_no_vectors_and_equal_vectors(spark, tmp_path):
    assert fit_whitening(spark.createDataFrame([([],)], "vector array<long>"), most=3) is None
    assert fit_whitening(spark.createDataFrame([([4, 4],)] * 3, "vector array<long>"), most=3).explained == []
    for number, rows in enumerate(([], [(1, None, 0)], [(1, [1.0, None], 0), (2, [float("nan")], None)], [(1, [0.5, 0.25], 0)])):
        folder = str(tmp_path / str(number))
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(f"{folder}/embeddings.parquet")
        found = whiten_embeddings(spark, folder)
        assert found.collect() == [] and dict(found.dtypes)["explained"] == "double"
