"""Correlations over common rows against NumPy, and the filter built on them."""

import numpy as np
import pytest

from offerlens.operators import selection

NAMES = ["a", "b", "c", "flat", "rare"]


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(2)
    a = pick.normal(1000, 1, 80)
    table = np.column_stack([a, a + pick.normal(0, 0.1, 80), pick.normal(size=80), np.full(80, 0.1), pick.normal(size=80)])
    table[3, 0] = table[5, 1] = np.nan  # one missing value must not hide a correlation
    table[2:, 4] = np.nan
    return table


def test_pairwise_correlations(spark, rows):
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in rows],
                               ", ".join(f"{n} double" for n in NAMES)).repartition(3)
    got = {(r.col_a, r.col_b): (r.r, r.n_rows) for r in selection.pairwise_correlations(df, NAMES).collect()}
    assert len(got) == 10
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[i + 1:], i + 1):
            both = rows[~np.isnan(rows[:, [i, j]]).any(axis=1)][:, [i, j]]
            assert got[a, b][1] == len(both)
            if "flat" in (a, b):
                assert got[a, b][0] is None
            else:
                assert got[a, b][0] == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-6)
    matrix = selection.pairwise_correlations(df.drop("rare"), NAMES[:4])
    assert len(selection.correlation_filter(matrix, NAMES[:4])) == 1
    assert selection.pairwise_correlations(df.limit(0), NAMES).where("r is null and n_rows = 0").count() == 10
