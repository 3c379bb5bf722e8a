import numpy as np
import pytest

from relworks.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def test_characteristic_polynomial_of_whole_numbers():
    rng = np.random.default_rng(2)
    for size, largest in ((1, 5), (2, 1), (5, 9), (9, 10**6)):
        for rank in (size, 1):
            b = rng.integers(-largest, largest + 1, (rank, size)).astype(object)
            a = b.T @ b
            # Newton's identities: coefficients from the traces of powers, without any division that leaves a rest.
            power, want = np.eye(size, dtype=int).astype(object), [1]
            traces = [int(np.trace(power := power @ a)) for _ in range(size)]
            for k in range(1, size + 1):
                want.append(-sum(want[k - i] * traces[i - 1] for i in range(1, k + 1)) // k)
            assert whitening.characteristic_polynomial(a) == want[::-1]


def test_roots_count_as_often_as_they_occur():
    poly = [1]
    for root in (0, 2, 2, 3, 10):
        poly = [a - root * b for a, b in zip([0, *poly], [*poly, 0])]
    assert [whitening.roots_beyond(poly, x) for x in (-1, 0, 1, 2, 3, 10)] == [5, 4, 4, 2, 1, 0]
    assert whitening.largest_roots(poly, 5, 17, 8) == [r << 8 for r in (10, 3, 2, 2, 0)]


@pytest.mark.parametrize("scale", [1.0, 2.0**30])
def test_whitening_equals_a_decomposition_in_double_precision(spark, scale):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(200, 7)) * [9, 7, 5, 3, 1, 1, 0] * scale
    values = np.vstack([values, np.repeat(values[:1], 90, axis=0)])
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(values)]
    odd = [(900, None, "x", 1), (901, [None] + [1.0] * 6, "x", 1), (902, [float("nan")] * 7, "x", 1), (903, [float("-inf")] * 7, "x", 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd + rows[:1], SCHEMA).repartition(5)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c) for i in [*range(290), 0] for c in (1, 2, 3, 4))
    x = np.floor(256 * values)
    unique = np.unique(x, axis=0)
    n, sums = len(unique), [sum(map(int, c)) for c in unique.T]
    variances, axes = np.linalg.eigh(np.cov(unique.T, bias=True))
    want = (x - unique.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(np.maximum(variances[::-1], 1e-300))
    sign = {r.component: np.sign(r.whitened * want[5, r.component - 1]) for r in got if r.vec_id == 5}
    for r in got:
        assert r.n == n and r.deviation == sum((n * int(c) - s)**2 for c, s in zip(x[r.vec_id], sums))
        assert r.whitened == pytest.approx(sign[r.component] * want[r.vec_id, r.component - 1], rel=1e-9, abs=1e-9)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum()) and r.identity_error < 1e-9


def test_equal_and_missing_variances(spark):
    cross = [(i, v, "x", 1) for i, v in enumerate([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]])]
    got = whitening.whiten(spark.createDataFrame(cross, SCHEMA)).collect()
    assert {r.component for r in got} == {1, 2} and all(r.identity_error < 1e-12 and r.explained == 0.5 for r in got)
    assert whitening.whiten(spark.createDataFrame(cross[:1] * 3, SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
