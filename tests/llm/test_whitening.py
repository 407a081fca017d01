import numpy as np
import pytest

from sift.llm import whitening


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "extra") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")


def random_symmetric(values, seed=1):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [range(1, 65), [5.0] * 20 + [1.0] * 20, [1e6, 1e-3, 1, 1, 0, 0], [3.0], np.linspace(1, 1.0001, 50), np.geomspace(1e-6, 1e3, 40)],
    ids=["even", "equal", "wide", "single", "crowded", "geometric"],
)
def test_leading_components_match_a_dense_solver(values):
    matrix = random_symmetric(np.array(list(values), float))
    found, vectors = whitening.leading_components(matrix, 32)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:32]
    expected = expected[expected > 1e-12 * expected.sum()]
    scale = expected.max()
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=1e-9, atol=1e-12 * scale)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    for seed in range(20):
        values = np.random.default_rng(seed).integers(-3, 4, 12).astype(float)
        matrix = random_symmetric(values, seed)
        for bound in (-2.5, -0.5, 0.5, 1.5):
            assert whitening.eigenvalues_below(matrix, bound) == (values < bound).sum()
    assert whitening.eigenvalues_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))).tolist()
    odd = [None, [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] + [0] * 5]
    rows = whitening.quantised(table(spark, [*vectors, *vectors[:50], *odd]))
    found = whitening.whiten(rows, 4).toPandas()
    x = np.floor(64 * np.array(vectors + vectors[:50])).astype(np.int64) + 1_000_000
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * len(x)
    first = found[found.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == exact.tolist()
    table_ = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(table_.T, bias=True) - np.eye(4)).max() < 1e-9
    assert found.identity_error.max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component").explained.first(), values[:4] / values.sum())


def test_deviations_stay_exact_when_they_outgrow_64_bits():
    model = whitening.Whitening(10**10, np.array([3, 5]) * 10**10 + 1, np.ones(1), np.ones((2, 1)), 1.0)
    assert model.deviations(np.array([[1003, 5]])) == [(10**13 - 1) ** 2 + 1]


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 5):
        assert whitening.whiten(whitening.quantised(table(spark, vectors))).collect() == []
