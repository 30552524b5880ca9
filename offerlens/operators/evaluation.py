"""Evaluation of scores and class predictions against a 0/1 label.

Every metric is an aggregation: confusion counts are four conditional
counts; the ROC curve and the exact AUC come from per-score class counts and
their running totals over the score order (computed per range partition, see
:func:`offerlens.functions.ordered.running_totals`); the binned AUC reduces
scores to a bounded number of quantile bins first.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.exprs import ratio
from offerlens.functions.ordered import dense_index, running_totals


def confusion_metrics(df: DataFrame, predicted: str, actual: str, positive: int = 1,
                      group_cols: list[str] | None = None) -> DataFrame:
    """One row, or one per group: tp, fp, fn, tn and the rates derived from them.

    accuracy, sensitivity, specificity, balanced_accuracy (mean of the two),
    precision, npv, prevalence and Cohen's kappa; a ratio with a zero
    divisor is null.
    """
    p = F.col(predicted) == positive
    a = F.col(actual) == positive
    counts = df.groupBy(*(group_cols or [])).agg(
        F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"), F.count_if(~p & ~a).alias("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    sens = ratio("tp", F.col("tp") + F.col("fn"))
    spec = ratio("tn", F.col("tn") + F.col("fp"))
    acc = ratio(F.col("tp") + F.col("tn"), n)
    chance = ratio((F.col("tp") + F.col("fp")) * (F.col("tp") + F.col("fn"))
                   + (F.col("fn") + F.col("tn")) * (F.col("fp") + F.col("tn")), n * n)
    return counts.select(
        *(group_cols or []), "tp", "fp", "fn", "tn", acc.alias("accuracy"), sens.alias("sensitivity"),
        spec.alias("specificity"), ((sens + spec) / 2).alias("balanced_accuracy"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio("tn", F.col("tn") + F.col("fn")).alias("npv"),
        ratio(F.col("tp") + F.col("fn"), n).alias("prevalence"),
        ratio(acc - chance, F.lit(1.0) - chance).alias("kappa"))


# Two-sided 95% normal quantile of the accuracy interval.
Z_95 = 1.959963984540054
# Abramowitz and Stegun 7.1.26: erfc(x) ~ t (a1 + t (a2 + ...)) exp(-x^2), t = 1 / (1 + p x),
# absolute error below 1.5e-7 for x >= 0.  The constants are p, a1, ..., a5.
ERFC_P = 0.3275911
ERFC_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_nonneg(x: Column) -> Column:
    """Complementary error function of a non-negative column (closed form, error < 1.5e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERFC_P) * x)
    poly = F.lit(ERFC_A[-1])
    for a in reversed(ERFC_A[:-1]):
        poly = F.lit(a) + t * poly
    return t * poly * F.exp(-(x * x))


def confusion_statistics(df: DataFrame, predicted: str, actual: str,
                         positive: int = 1) -> DataFrame:
    """One row of the further statistics of a 2 x 2 confusion table.

    n; the no-information rate (share of the larger actual class);
    accuracy with its 95% Wilson score interval; detection rate tp / n and
    detection prevalence (tp + fp) / n; McNemar's statistic with continuity
    correction, (|fp - fn| - 1)^2 / (fp + fn), and its chi-square (1 degree
    of freedom) p-value erfc(sqrt(x / 2)).  A ratio with a zero divisor is null.
    """
    p = F.col(predicted) == positive
    a = F.col(actual) == positive
    counts = df.agg(F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"),
                    F.count_if(~p & a).alias("fn"), F.count_if(~p & ~a).alias("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    acc = ratio(F.col("tp") + F.col("tn"), n)
    z2 = F.lit(Z_95 * Z_95)
    shrink = 1 + ratio(z2, n)
    centre = ratio(acc + ratio(z2, 2 * n), shrink)
    half = ratio(F.lit(Z_95) * F.sqrt(ratio(acc * (1 - acc), n) + ratio(z2, 4 * n * n)), shrink)
    discordant = F.col("fp") + F.col("fn")
    mcnemar = ratio((F.abs(F.col("fp") - F.col("fn")) - 1) ** 2, discordant)
    positives = F.col("tp") + F.col("fn")
    return counts.select(
        n.alias("n"),
        ratio(F.greatest(positives, n - positives), n).alias("no_information_rate"),
        acc.alias("accuracy"), (centre - half).alias("accuracy_lower"),
        (centre + half).alias("accuracy_upper"),
        ratio("tp", n).alias("detection_rate"),
        ratio(F.col("tp") + F.col("fp"), n).alias("detection_prevalence"),
        mcnemar.alias("mcnemar_statistic"),
        erfc_nonneg(F.sqrt(mcnemar / 2)).alias("mcnemar_p_value"))


def confusion_report(tp: int | None, fp: int, fn: int, tn: int) -> tuple:
    """Further statistics of one confusion table; all null if ``tp`` is.

    The four counts, accuracy with its 95% Wilson interval, McNemar's statistic
    and p-value, detection rate and detection prevalence.  McNemar's statistic
    has a continuity correction, which must not make equal errors differ: these
    give 0, and none at all gives null.
    """
    if tp is None or not (n := tp + fp + fn + tn):
        return (tp, fp, fn, tn, *[None] * 7)
    accuracy, z2 = (tp + tn) / n, Z_95 * Z_95
    centre = (accuracy + z2 / (2 * n)) / (1 + z2 / n)
    half = Z_95 * math.sqrt(accuracy * (1 - accuracy) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    mcnemar = None if not fp + fn else 0.0 if fp == fn else (abs(fp - fn) - 1) ** 2 / (fp + fn)
    return (tp, fp, fn, tn, accuracy, centre - half, centre + half, mcnemar,
            None if mcnemar is None else math.erfc(math.sqrt(mcnemar / 2)), tp / n, (tp + fp) / n)


def _score_counts(df: DataFrame, score: str, actual: str, positive: int,
                  group_cols: list[str] | None = None) -> DataFrame:
    return (df.where(F.col(score).isNotNull())
            .groupBy(*(group_cols or []), F.col(score).cast("double").alias("s"))
            .agg(F.count_if(F.col(actual) == positive).alias("pos"),
                 F.count_if(F.col(actual) != positive).alias("neg")))


def roc_curve(df: DataFrame, score: str, actual: str, positive: int = 1,
              group_cols: list[str] | None = None) -> DataFrame:
    """One point per distinct score t: shares of each class scoring at least t.

    Columns: threshold, tpr, fpr, n_at_score, after those of ``group_cols``,
    which should be few-valued; each group has a curve of its own.  The share of
    a class without rows is null.
    """
    if not group_cols:
        return roc_curve(df.withColumn("_all", F.lit(0)), score, actual, positive, ["_all"]).drop("_all")
    groups = list(group_cols)
    counts = _score_counts(df, score, actual, positive, groups)
    # A few numbers per group.
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    cum = running_totals(counts, "s", ["pos", "neg"], groups, descending=True)
    return cum.join(F.broadcast(totals), groups).select(
        *groups, F.col("s").alias("threshold"), ratio("cum_pos", "n_pos").alias("tpr"),
        ratio("cum_neg", "n_neg").alias("fpr"), (F.col("pos") + F.col("neg")).alias("n_at_score"))


def gains(df: DataFrame, probability: str, actual: str, key: str = "id", bands: int = 10, positive: int = 1) -> DataFrame:
    """Redemptions reached band by band, from the best-scored rows down.

    Rows with a probability, highest first and ties by ``key``, are cut into
    ``bands`` whose sizes differ by at most one, larger ones first.  Returns
    band, n_offers, n_redeemed, redemption_rate, mean_probability and
    captured_share: the share of all positives in this and better bands, null
    if there are none.  Bands without rows are left out.
    """
    rows = df.where(F.col(probability).isNotNull()).select(
        (-F.col(probability).cast("double")).alias("order"), F.col(key).alias("key"),
        (F.col(actual) == positive).cast("long").alias("hit")).cache()
    small, larger = divmod(rows.count(), bands)
    at = dense_index(rows, ["order", "key"])
    edge = larger * (small + 1)
    band = (F.when(F.col("idx") < edge, F.floor(F.col("idx") / (small + 1)))
            .otherwise(larger + F.floor((F.col("idx") - edge) / max(small, 1))) + 1)
    table = at.groupBy(band.cast("int").alias("band")).agg(
        F.count("*").alias("n_offers"), F.sum("hit").alias("n_redeemed"), (-F.avg("order")).alias("mean_probability"))
    # One row per band from here on.
    upto = Window.orderBy("band")
    return table.select(
        "band", "n_offers", "n_redeemed", ratio("n_redeemed", "n_offers").alias("redemption_rate"), "mean_probability",
        ratio(F.sum("n_redeemed").over(upto), F.sum("n_redeemed").over(
            upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("captured_share"))


def _auc_from_counts(counts: DataFrame, order: str,
                     group_cols: list[str] | None = None) -> DataFrame:
    """AUC with ties half credit from per-score (or per-bin) class counts.

    Each positive earns the negatives ranked strictly below it plus half of
    those tied with it.  With ``group_cols``, one AUC per group.
    """
    group_cols = list(group_cols or [])
    cum = running_totals(counts, order, ["neg"], group_cols)
    credit = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = cum.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"), F.sum(credit).alias("credit"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *group_cols,
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when(both, F.col("credit") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def roc_auc(df: DataFrame, score: str, actual: str, positive: int = 1,
            group_cols: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve: (n_pos, n_neg, auc); null if a class is absent.

    With ``group_cols``, one row per group (for example per fold and setting),
    all computed in the same jobs.
    """
    return _auc_from_counts(_score_counts(df, score, actual, positive, group_cols), "s",
                            group_cols)


def roc_auc_binned(df: DataFrame, score: str, actual: str, positive: int = 1,
                   bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """AUC from at most ``bins`` quantile bins of the score.

    Bin edges are approximate quantiles, so each bin holds about 1/bins of
    the rows (or a single tied value), which bounds the error from pairs
    sharing a bin.  Only the per-bin counts are ordered.
    """
    scored = df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.col(actual).alias("a"))
    probs = [i / bins for i in range(1, bins)]
    edges = sorted(set(scored.approxQuantile("s", probs, relative_error)))
    splits = [float("-inf"), *edges, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="bin").transform(scored)
    counts = binned.groupBy("bin").agg(F.count_if(F.col("a") == positive).alias("pos"),
                                       F.count_if(F.col("a") != positive).alias("neg"))
    return _auc_from_counts(counts, "bin")


def quantile_summary(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """min, q1, median, mean, q3, max (interpolated quartiles) of a value per group.

    Meant for small tables such as per-fold metrics, where each group is a
    handful of rows.
    """
    v = F.col(value)
    return df.groupBy(*group_cols).agg(
        F.min(v).alias("min"), F.percentile(v, 0.25).alias("q1"),
        F.percentile(v, 0.5).alias("median"), F.avg(v).alias("mean"),
        F.percentile(v, 0.75).alias("q3"), F.max(v).alias("max"))


def at_least(score: str, threshold: float = 0.5) -> Column:
    """1 where the score reaches the threshold, 0 below it, null without a score."""
    return F.when(F.col(score).isNotNull(), (F.col(score) >= threshold).cast("int"))
