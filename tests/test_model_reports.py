"""Reports on stored scores, coupon targets and the history audit."""

import pytest
from pyspark.sql import functions as F

from offerlens.functions.exprs import ratio
from offerlens.plans import features, modelling
from offerlens.sources.tables import Tables


@pytest.fixture(scope="module")
def quick_runs():
    """Three quick runs, one of which fails, in place of all nine."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "LEADERBOARD_RUNS", (("raw", "logistic"), ("smote", "logistic"), ("rose", "no_such_model")))
        yield


def test_reports_read_one_table_of_scores(spark, sf001, quick_runs):
    board = {(r.training_set, r.model): r for r in modelling.model_leaderboard(spark, sf001).collect()}
    curves = modelling.model_roc_curves(spark, sf001).cache()
    statistics = {(r.training_set, r.model): r for r in modelling.model_confusion_statistics(spark, sf001).collect()}
    assert set(board) == set(statistics) == set(modelling.LEADERBOARD_RUNS)
    failed = ("rose", "no_such_model")
    assert board[failed].auc is None and statistics[failed].tp is None
    assert statistics[failed].n_test == statistics["raw", "logistic"].n_test > 0
    assert statistics[failed].prevalence == statistics["raw", "logistic"].prevalence
    assert {(r.training_set, r.model) for r in curves.select("training_set", "model").distinct().collect()} == set(board) - {
        failed}
    for run in set(board) - {failed}:
        points = sorted((-r.threshold, r.fpr, r.tpr, r.n_at_score) for r in curves.collect()
                        if (r.training_set, r.model) == run)
        assert points[-1][1:3] == (1.0, 1.0)
        assert sum(p[3] for p in points) == board[run].n_test == statistics[run].n_test
        area, before = 0.0, (0.0, 0.0)
        for _, fpr, tpr, _ in points:
            area, before = area + (fpr - before[0]) * (tpr + before[1]) / 2, (fpr, tpr)
        assert area == pytest.approx(board[run].auc)
        r = statistics[run]
        assert r.tp + r.fp + r.fn + r.tn == r.n_test and r.accuracy_low < r.accuracy < r.accuracy_high
        assert r.balanced_accuracy == board[run].balanced_accuracy


def test_gains_of_test_offers(spark, sf001):
    table = modelling.redemption_gains(spark, sf001).orderBy("band").collect()
    assert [r.band for r in table] == list(range(1, 11)) and table[-1].captured_share == 1.0
    assert sum(r.n_offers for r in table) == modelling.score_test_offers(spark, sf001).where("probability is not null").count()
    assert all(a.mean_probability >= b.mean_probability for a, b in zip(table, table[1:]))


def test_targets_are_the_best_of_all_candidates(spark, sf0001):
    got = modelling.coupon_target_list(spark, sf0001, 3).collect()
    t = Tables(spark, sf0001)
    offered = {(r.customer_id, r.coupon_id) for r in t.offers.collect()}
    covers = t.coupon_items.join(t.transactions, "item_id").select("customer_id", "coupon_id").distinct().collect()
    candidates = {tuple(r) for r in covers} - offered
    table = features.build_candidate_features(t.campaigns, t.products, t.coupon_items, t.transactions, t.offers)
    assert {(r.customer_id, r.coupon_id) for r in table.collect()} == candidates
    assert table.select("campaign_id").distinct().count() == 1
    by_coupon = {}
    for r in sorted(got, key=lambda r: (r.coupon_id, r["rank"])):
        assert (r.customer_id, r.coupon_id) in candidates and 0 <= r.probability <= 1
        by_coupon.setdefault(r.coupon_id, []).append(r)
    complete = table.dropna(subset=modelling.PREDICTORS).groupBy("coupon_id").count().collect()
    assert {c: len(rows) for c, rows in by_coupon.items()} == {r.coupon_id: min(r["count"], 3) for r in complete}
    for rows in by_coupon.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.probability, r.customer_id))


def test_best_customers_break_ties_by_id(spark):
    rows = [(1, 9, 0.5), (1, 3, 0.5), (1, 4, 0.9), (1, 5, 0.1), (2, 3, 0.2)]
    scored = spark.createDataFrame(rows, "coupon_id long, customer_id long, probability double").repartition(4)
    best = modelling.best_customers(scored, 3)
    assert sorted(map(tuple, best.collect())) == [(1, 1, 4, 0.9), (1, 2, 3, 0.5), (1, 3, 9, 0.5), (2, 1, 3, 0.2)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan  # tasks cut their candidates before the shuffle


def test_history_audit_compares_the_same_offers(spark, sf001):
    both = {r.history: r for r in modelling.history_leakage_audit(spark, sf001).collect()}
    assert set(both) == {"all", "before_campaign"}
    assert tuple(both["all"])[1:5] == tuple(both["before_campaign"])[1:5]
    assert all(0 <= r.auc <= 1 and 0 <= r.balanced_accuracy <= 1 for r in both.values())


def test_effects_of_rebalanced_fits(spark, sf001):
    table = modelling.rebalanced_logistic_effects(spark, sf001)
    assert table.groupBy("training_set").count().collect() and table.count() == 2 * (len(modelling.PREDICTORS) + 1)
    off = table.where("z_value is not null").where(F.abs(ratio("estimate", "std_error") - F.col("z_value")) > 1e-6)
    assert off.count() == 0
    assert table.where("(importance is null) <> (z_value is null or term = '(Intercept)')").count() == 0
