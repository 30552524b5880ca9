"""Evaluation metrics on fixed scores, and against brute-force versions."""

import itertools
import random

import pytest

from offerlens.operators import evaluation

# Scores with a tie across the classes at 0.7.
SCORES = [(0.9, 1), (0.7, 1), (0.7, 0), (0.4, 0), (0.2, 1), (0.1, 0)]


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame(SCORES, "score double, label int")


def test_confusion_at_half(spark, scores):
    df = scores.withColumn("predicted", evaluation.at_least("score"))
    row = evaluation.confusion_metrics(df, "predicted", "label").first()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 1, 1, 2)
    assert row.balanced_accuracy == pytest.approx(2 / 3)
    assert row.accuracy == pytest.approx(4 / 6)
    assert row.kappa == pytest.approx(1 / 3)


def test_confusion_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "predicted int, label int")
    row = evaluation.confusion_metrics(df, "predicted", "label").first()
    assert row.sensitivity is None and row.precision is None
    assert row.specificity == 1.0


def test_auc_ties_half_credit(scores):
    row = evaluation.roc_auc(scores, "score", "label").first()
    assert (row.n_pos, row.n_neg) == (3, 3)
    assert row.auc == pytest.approx(6.5 / 9)


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert evaluation.roc_auc(df, "score", "label").first().auc is None


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return credit / (len(pos) * len(neg))


def test_auc_matches_brute_force_on_many_ties(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 30)), int(rng.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(7)
    got = evaluation.roc_auc(df, "score", "label").first().auc
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)
    binned = evaluation.roc_auc_binned(df, "score", "label").first().auc
    assert abs(binned - got) <= 0.01


def test_binned_auc_close_on_continuous_scores(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(y * 0.8, 1.0), y) for y in (int(rng.random() < 0.2) for _ in range(5000))]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = evaluation.roc_auc(df, "score", "label").first().auc
    assert exact == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert abs(evaluation.roc_auc_binned(df, "score", "label").first().auc - exact) <= 0.01


def test_roc_curve_points(scores):
    pts = {r.threshold: r for r in evaluation.roc_curve(scores, "score", "label").collect()}
    assert sorted(pts) == [0.1, 0.2, 0.4, 0.7, 0.9]
    assert pts[0.7].tpr == pytest.approx(2 / 3) and pts[0.7].fpr == pytest.approx(1 / 3)
    assert pts[0.7].n_at_score == 2
    assert pts[0.1].tpr == 1.0 and pts[0.1].fpr == 1.0


def test_quantile_summary_orders(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 10)], "g string, v double")
    row = evaluation.quantile_summary(df, ["g"], "v").first()
    assert (row.min, row.q1, row.median, row.q3, row.max) == (1.0, 2.0, 3.0, 4.0, 10.0)
    assert row.mean == pytest.approx(4.0)


def test_confusion_statistics_closed_forms(spark):
    import math
    # tp=30, fp=12, fn=4, tn=54
    rows = [(1, 1)] * 30 + [(1, 0)] * 12 + [(0, 1)] * 4 + [(0, 0)] * 54
    df = spark.createDataFrame(rows, "predicted int, label int")
    row = evaluation.confusion_statistics(df, "predicted", "label").first()
    n, acc, z = 100, 0.84, evaluation.Z_95
    centre = (acc + z * z / (2 * n)) / (1 + z * z / n)
    half = z * math.sqrt(acc * (1 - acc) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    assert row.n == n and row.accuracy == pytest.approx(acc)
    assert row.no_information_rate == pytest.approx(0.66)
    assert row.accuracy_lower == pytest.approx(centre - half)
    assert row.accuracy_upper == pytest.approx(centre + half)
    assert row.detection_rate == pytest.approx(0.30)
    assert row.detection_prevalence == pytest.approx(0.42)
    stat = (abs(12 - 4) - 1) ** 2 / 16
    assert row.mcnemar_statistic == pytest.approx(stat)
    assert row.mcnemar_p_value == pytest.approx(math.erfc(math.sqrt(stat / 2)), abs=2e-7)


def test_confusion_statistics_empty_is_null(spark):
    df = spark.createDataFrame([], "predicted int, label int")
    row = evaluation.confusion_statistics(df, "predicted", "label").first()
    assert row.n == 0
    assert row.accuracy is None and row.accuracy_lower is None and row.mcnemar_statistic is None


def test_curves_of_groups_are_those_of_each_alone(spark, scores):
    both = scores.selectExpr("'a' g", "*").unionByName(scores.selectExpr("'b' g", "score / 2 score", "1 - label label"))
    curves = evaluation.roc_curve(both, "score", "label", group_cols=["g"])
    for group in ("a", "b"):
        alone = evaluation.roc_curve(both.where(f"g = '{group}'"), "score", "label")
        assert sorted(curves.where(f"g = '{group}'").drop("g").collect()) == sorted(alone.collect())


@pytest.mark.parametrize("n", [0, 7, 10, 34])
def test_gains_equal_a_plain_count(spark, n):
    pick = random.Random(n)
    rows = [(i, pick.choice([0.1, 0.25, 0.5, 0.9]), pick.randint(0, 1)) for i in range(n)]
    df = spark.createDataFrame([*rows, (99, None, 1)], "id long, p double, label int").repartition(3)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    sizes = [n // 10 + (i < n % 10) for i in range(10)]
    expected, at = [], 0
    for band, size in enumerate(filter(None, sizes), 1):
        part, at = ranked[at:at + size], at + size
        hits = sum(r[2] for r in part)
        expected.append((band, size, hits, hits / size, pytest.approx(sum(r[1] for r in part) / size),
                         sum(r[2] for r in ranked[:at]) / sum(r[2] for r in ranked)))
    assert [tuple(r) for r in evaluation.gains(df, "p", "label").orderBy("band").collect()] == expected


def test_confusion_report():
    report = evaluation.confusion_report(30, 10, 4, 56)
    assert report[4] == 0.86 and report[5:7] == pytest.approx((0.7786, 0.9147), abs=1e-4)
    assert report[7:] == pytest.approx(((6 - 1) ** 2 / 14, 0.18144, 0.3, 0.4), abs=1e-5)
    assert evaluation.confusion_report(5, 3, 3, 5)[7:9] == (0.0, 1.0)  # equal errors do not differ
    assert evaluation.confusion_report(5, 0, 0, 5)[7:9] == (None, None)
    assert evaluation.confusion_report(None, None, None, None) == (None,) * 11
