"""Box-Cox powers and scaling against a direct computation, and model persistence."""

import math
import tempfile

import numpy as np
import pytest

from offerlens.operators.transforms import BoxCoxScaler, BoxCoxScalerModel, choose_lambdas


def _brute_lambda(x):
    x = np.asarray(x, dtype=float)
    if (x <= 0).any() or len(set(x)) < 3:
        return None
    best = None
    for k in range(-20, 21):
        lam = k / 10
        y = np.log(x) if k == 0 else (x ** lam - 1) / lam
        score = -len(x) / 2 * math.log(y.var()) + (lam - 1) * np.log(x).sum()
        if best is None or score > best[0] + 1e-12:
            best = (score, k)
    k = best[1]
    if abs(k) <= 2:
        k = 0
    elif abs(k - 10) <= 2:
        k = 10
    return k / 10


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    n = 500
    cols = {
        "skewed": rng.lognormal(1.0, 0.8, n),
        "square": rng.uniform(1, 10, n) ** 2,
        "flat": rng.uniform(5, 6, n),
        "with_zero": np.concatenate([[0.0], rng.uniform(1, 2, n - 1)]),
        "two_values": np.where(rng.random(n) < 0.5, 1.0, 2.0),
    }
    rows = [tuple(float(cols[c][i]) for c in cols) for i in range(n)]
    rows.append((None, None, None, None, None))
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)), cols


def test_lambdas_match_grid_search(table):
    df, cols = table
    got = {r.column_name: r["lambda"] for r in choose_lambdas(df, list(cols)).collect()}
    for c, x in cols.items():
        want = _brute_lambda(x)
        assert got[c] == want, (c, got[c], want)


def test_scaler_standardizes_and_persists(spark, table):
    df, cols = table
    model = BoxCoxScaler(inputCols=list(cols)).fit(df)
    out = model.transform(df).toPandas()
    for c in cols:
        v = out[c].dropna()
        assert abs(v.mean()) < 1e-9
        assert v.std(ddof=1) == pytest.approx(1.0) or v.std(ddof=1) == pytest.approx(0.0)
    assert out.iloc[-1].isna().all()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/scaler"
    model.write().overwrite().save(path)
    loaded = BoxCoxScalerModel.load(path)
    again = loaded.transform(df).toPandas()
    assert np.allclose(out.fillna(0).to_numpy(), again.fillna(0).to_numpy())


def test_abs_columns_made_positive_first(spark):
    df = spark.createDataFrame([(-float(v),) for v in (1, 2, 3, 5, 8, 13)], "d double")
    model = BoxCoxScaler(inputCols=["d"], absCols=["d"]).fit(df)
    lam = model.parameters()[0][1]
    assert not math.isnan(lam)
