"""Whitened embeddings against plain NumPy on small vectors made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from offerlens.llm import whitening


def _vectors():
    pick = np.random.default_rng(5)
    mix = pick.standard_normal((6, 6))
    good = (pick.standard_normal((60, 6)) @ mix / 3).tolist()
    return [*good, *[good[0]] * 40, good[1]]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    good = _vectors()
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1e30] * 6, []]
    rows = [(i, v, i) for i, v in enumerate([*odd, *good])] + [(None, good[2], 0), (7, good[1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long").repartition(3)
    got = whitening.whiten(df, 3, weigh_copies).collect()

    x = {i: np.floor(np.array(v) * 256).astype(int) for i, (_, v, _) in enumerate(rows) if i >= len(odd)}
    fit = np.array(list(x.values()) if weigh_copies else sorted(set(map(tuple, x.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    assert Counter((r.vec_id, r.component, r.n, int(r.deviation)) for r in got) == Counter(
        (rows[i][0], c, n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)))
        for i, v in x.items() for c in (1, 2, 3))
    by_id = {(r.vec_id, r.component): r for r in got}
    for c in (1, 2, 3):
        expected = np.array([(v - sums / n) @ axes[:, -c] / np.sqrt(values[-c]) for i, v in x.items() if rows[i][0]])
        found = np.array([by_id[rows[i][0], c].whitened for i in x if rows[i][0]])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert by_id[7, c].explained == pytest.approx(values[-c] / values.sum())
    assert max(r.identity_error for r in got) < 1e-9


def test_flat_short_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    alone = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25])] * 2, schema)).collect()
    assert sorted((r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alone) == [
        (1, 1, 0, None, None, None)] * 2 + [(2, 1, 0, None, None, None)] * 2
    # Vectors of two lengths are fitted apart.
    mixed = whitening.whiten(spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [0.0, 1.0]), (4, [0.0, 3.0])], schema))
    assert sorted((r.vec_id, r.component, r.n, None if r.whitened is None else abs(round(r.whitened, 9)))
                  for r in mixed.collect()) == [
        (1, 1, 2, 1.0), (2, 1, 2, 1.0), (3, 1, 2, 1.0), (3, 2, 2, None), (4, 1, 2, 1.0), (4, 2, 2, None)]


def test_deviations_beyond_a_long_are_exact():
    fit = whitening.Fit(10**9, np.array([5, -7]), np.zeros((2, 1)), [1.0])
    x = np.array([[16_000_000, -3], [0, 0]])
    expected = [sum((fit.n * a - s) ** 2 for a, s in zip(row, [5, -7])) for row in x.tolist()]
    assert [int(d) for d in whitening._deviations(x, fit).to_pylist()] == expected
