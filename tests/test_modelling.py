"""Modelling jobs: screening and baseline evaluation against SQL, logistic fit against
a direct Newton solve, and model outputs against their stated shapes."""

import math

import numpy as np
import pytest

from offerlens.operators import models
from offerlens.plans import modelling
from tests.sql_check import assert_matches_sql

CASES = [
    (modelling.confusion_metrics_affinity_rule, modelling.CONFUSION_METRICS_AFFINITY_RULE_SQL),
    (modelling.confusion_statistics_affinity_rule,
     modelling.CONFUSION_STATISTICS_AFFINITY_RULE_SQL),
    (modelling.roc_curve_baseline, modelling.ROC_CURVE_BASELINE_SQL),
    (modelling.roc_auc_baseline, modelling.ROC_AUC_BASELINE_SQL),
    (modelling.near_zero_variance, modelling.NEAR_ZERO_VARIANCE_SQL),
    (modelling.correlation_matrix, modelling.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = modelling.roc_auc_baseline(spark, sf001).first()
    binned = modelling.roc_auc_binned(spark, sf001).first()
    assert (binned.n_pos, binned.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(binned.auc - exact.auc) <= 0.01


def _newton_logistic(x, y):
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        hess = x.T @ (x * w[:, None])
        step = np.linalg.solve(hess, x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def test_logistic_coefficients_match_newton(spark):
    rng = np.random.default_rng(4)
    n = 3000
    x = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.0, -0.7, 0.0]))))).astype(float)
    # Made-up rows: a constant column and a copy of a combination of two others.
    rows = [(float(a), float(b), float(c), 1.0, float(a + b), int(t))
            for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, ab double, "
                                     "redemption_status int")
    table = {r.term: r for r in models.logistic_coefficient_table(
        df, ["a", "b", "c", "k", "ab"]).collect()}
    assert table["k"].estimate is None and table["ab"].estimate is None
    beta, se = _newton_logistic(x, y)
    for i, t in enumerate(["a", "b", "c", "(Intercept)"]):
        assert table[t].estimate == pytest.approx(beta[i], rel=1e-5, abs=1e-7)
        assert table[t].std_error == pytest.approx(se[i], rel=1e-4)
        assert table[t].z_value == pytest.approx(beta[i] / se[i], rel=1e-4, abs=1e-6)
        assert table[t].p_value == pytest.approx(math.erfc(abs(beta[i] / se[i]) / math.sqrt(2)),
                                                 rel=1e-3, abs=1e-12)


def test_logistic_importance_ranks(spark, sf001):
    imp = modelling.feature_importance_logistic(spark, sf001).collect()
    assert max(r.importance for r in imp) == 100.0
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))


def test_score_shapes_and_signal(spark, sf001):
    scores = modelling.logistic_smote(spark, sf001)
    test = modelling.ModelData.of(spark, sf001).test()
    assert scores.count() == test.count()
    bad = scores.where("score < 0 OR score > 1 OR predicted NOT IN (0, 1)").count()
    assert bad == 0
    loaded = modelling.score_test_offers(spark, sf001)
    assert loaded.count() == test.count()


def test_cross_validation_folds(spark, sf001):
    folds = modelling.cross_validate_logistic(spark, sf001).collect()
    data = modelling.ModelData.of(spark, sf001)
    for name in modelling.TRAINING_SETS:
        part = [r for r in folds if r.training_set == name]
        assert sorted(r.fold for r in part) == [1, 2, 3, 4, 5]
        assert sum(r.n_rows for r in part) == data.training_set(name).count()
        pos = [r.n_positive for r in part]
        neg = [r.n_rows - r.n_positive for r in part]
        assert max(pos) - min(pos) <= 1 and max(neg) - min(neg) <= 1
    summary = {r.training_set: r for r in modelling.cv_summary(spark, sf001).collect()}
    for name in modelling.TRAINING_SETS:
        aucs = [r.auc for r in folds if r.training_set == name and r.auc is not None]
        if aucs:
            assert summary[name].mean_auc == pytest.approx(sum(aucs) / len(aucs))
    for r in modelling.compare_models(spark, sf001).collect():
        if r.min is not None:
            assert r.min <= r.q1 <= r.median <= r.q3 <= r.max


def test_rebalanced_sets(spark, sf001):
    smote = {r.redemption_status: r for r in modelling.smote_rebalance(spark, sf001).collect()}
    m = smote[1].n_rows // 3
    assert smote[1].n_rows == 3 * m and smote[1].n_synthetic == 2 * m
    assert smote[0].n_rows == 4 * m and smote[0].n_synthetic == 0
    rose = modelling.rose_rebalance(spark, sf001).collect()
    n = modelling.ModelData.of(spark, sf001).training_set("raw").count()
    assert sum(r.n_rows for r in rose) == n
    for r in rose:
        assert abs(r.n_rows - n / 2) <= 4 * math.sqrt(n) / 2


def test_correlation_filter_leaves_no_pair_above_cutoff(spark, sf001):
    dropped = [r.column_name for r in
               modelling.correlation_filter(spark, sf001).orderBy("drop_order").collect()]
    assert set(dropped) <= set(modelling.CORRELATED_COLUMNS)
    kept = set(modelling.CORRELATED_COLUMNS) - set(dropped)
    for r in modelling.correlation_matrix(spark, sf001).collect():
        if r.col_a in kept and r.col_b in kept and r.r is not None:
            assert abs(r.r) <= modelling.CORRELATION_CUTOFF
