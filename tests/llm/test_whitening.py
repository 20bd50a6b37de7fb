import numpy as np
import pytest

from roadlens.llm.whitening import eigenvalues_below, leading_components, tridiagonal, whiten


def covariance_of(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return axes * values @ axes.T


def spectra():
    rng = np.random.default_rng(4)
    return [rng.uniform(0, 9, 40), 10.0 ** -np.arange(12.0), np.repeat([5.0, 3.0], 6), np.array([7.0, 7.0, 7.0, 7.0, 7.0, 1.0]),
            np.array([3.0]), np.array([4.0, 0.0, 0.0]), 1 + 1e-6 * np.arange(20.0)]


@pytest.mark.parametrize("values", spectra(), ids=range(7))
def test_components_equal_a_full_decomposition(values):
    matrix = covariance_of(values)
    want = np.sort(values[values > 1e-12 * values.sum()])[::-1][:4]
    found, axes = leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, want, rtol=1e-10, atol=1e-12 * values.max())
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-10 * values.max())


def test_inertia_counts_eigenvalues():
    values = np.array([-3.0, -1.0, 0.5, 2.0, 2.0, 8.0])
    shifts = np.array([-4.0, -2.0, 0.0, 1.0, 3.0, 9.0])
    assert eigenvalues_below(tridiagonal(covariance_of(values)), shifts).tolist() == [0, 1, 2, 3, 5, 6]
    assert eigenvalues_below(tridiagonal(np.array([[0.0, 1.0], [1.0, 0.0]])), np.zeros(1)).tolist() == [1]


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 8)) * np.arange(1, 9) / 8).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), 9) for i, v in enumerate(vectors)] + [
        (None, vectors[0].tolist(), 9), (5, vectors[5].tolist(), 9), (900, None, 9), (901, [], 9),
        (902, [None] * 8, 9), (903, [float("inf")] * 8, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)
    got = whiten(table).collect()
    assert len(got) == 4 * 302
    x = np.floor(vectors.astype(np.float64) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    signs = {}
    for r in got:
        if r.vec_id is None:
            continue
        own, k = x[r.vec_id], -r.component
        assert r.n == len(fit) and r.deviation == int(((len(fit) * own - fit.sum(axis=0)) ** 2).sum())
        want = (own - fit.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-9


def test_tables_without_variance_give_nothing(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted((r.component, round(abs(r.whitened), 9)) for r in whiten(line).collect()) == [(1, 1.0), (1, 1.0)]
    with pytest.raises(ValueError, match="entries"):
        whiten(line.unionByName(spark.createDataFrame([(4, [1.0])], line.schema)))


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [1e8, 0.0]), (2, [-1e8, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.deviation for r in whiten(table, 1).collect()} == {1: None, 2: None, 3: (3 * 256 - 256) ** 2}
