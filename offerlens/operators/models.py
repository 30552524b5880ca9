"""Classifiers for offer redemption, built from Spark ML stages.

Every model is a ``PipelineModel`` whose input is a DataFrame with the
predictor columns and whose output adds ``score`` (probability of the
positive class) and ``predicted`` (1 when the score is at least 0.5), so
all models are scored, compared, saved and loaded the same way.  Each fit is
itself distributed; fits of different folds or settings run as concurrent
Spark jobs from a few driver threads.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.ordered import dense_index, keyed_index
from offerlens.functions.random import uniform
from offerlens.operators.evaluation import at_least

LABEL = "redemption_status"
# Concurrent fits submitted from the driver (folds, settings).
FIT_THREADS = 4
# Rows per partition of a set that is fitted many times.
FIT_PARTITION_ROWS = 50_000


def _assembler(predictors: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=predictors, outputCol=out, handleInvalid="error")


def scored(model: PipelineModel, df: DataFrame, by_margin: bool = False) -> DataFrame:
    """Apply a fitted model: adds ``score`` and ``predicted`` to the input columns.

    ``by_margin`` predicts by the sign of an SVM's margin instead of its calibrated score.
    """
    out = model.transform(df)
    prob_col = "calibrated" if "calibrated" in out.columns else "probability"
    # The second element of the probability vector is P(label = 1).
    score = vector_to_array(F.col(prob_col))[1]
    if by_margin:
        margin = vector_to_array(F.col("svm_raw"))[1]
        return out.select(*df.columns, score.alias("score"), (margin >= 0).cast("int").alias("predicted"))
    return (out.select(*df.columns, score.alias("score"))
            .withColumn("predicted", at_least("score")))


def logistic(predictors: list[str], max_iter: int = 100) -> Pipeline:
    """Unpenalised logistic regression on the raw predictor values."""
    return Pipeline(stages=[_assembler(predictors), LogisticRegression(
        featuresCol="features", labelCol=LABEL, regParam=0.0, elasticNetParam=0.0,
        standardization=True, maxIter=max_iter, tol=1e-8)])


def _standardizing_sql(stats: dict[str, tuple[float, float]], out_cols: dict[str, str]) -> str:
    """A SELECT that adds standardized copies of columns: (x - mean) / sd."""
    parts = []
    for c, (mean, sd) in stats.items():
        scale = sd if sd and sd > 0 else 1.0
        parts.append(f"(CAST({c} AS DOUBLE) - ({float(mean)!r})) / ({float(scale)!r})"
                     f" AS {out_cols[c]}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def _column_stats(train: DataFrame, predictors: list[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[a for c in predictors for a in (
        F.avg(F.col(c).cast("double")).alias(f"{c}__m"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__s"))]).first()
    return {c: (row[f"{c}__m"] or 0.0, row[f"{c}__s"] or 0.0) for c in predictors}


def _platt(input_col: str) -> list:
    """Calibrate a margin into a probability with a one-feature logistic fit (Platt)."""
    return [VectorSlicer(inputCol=input_col, outputCol="margin", indices=[1]),
            LogisticRegression(featuresCol="margin", labelCol=LABEL, regParam=0.0,
                               probabilityCol="calibrated", rawPredictionCol="calibrated_raw",
                               predictionCol="calibrated_prediction")]


def fit_linear_svm(train: DataFrame, predictors: list[str], cost: float = 1.0) -> PipelineModel:
    """Linear SVM with cost C on standardized predictors, calibrated by Platt scaling.

    Spark minimises mean hinge loss + regParam/2 |w|^2; the cost form
    C sum hinge + 1/2 |w|^2 divided by C n gives regParam = 1 / (C n).
    """
    n = train.count()
    stats = _column_stats(train, predictors)
    z = {c: f"z_{c}" for c in predictors}
    stages = [SQLTransformer(statement=_standardizing_sql(stats, z)),
              _assembler(list(z.values())),
              LinearSVC(featuresCol="features", labelCol=LABEL, regParam=1.0 / (cost * max(n, 1)),
                        maxIter=100, tol=1e-6, standardization=False, rawPredictionCol="svm_raw",
                        predictionCol="svm_prediction"),
              *_platt("svm_raw")]
    return Pipeline(stages=stages).fit(train)


def kernel_width(train: DataFrame, predictors: list[str], seed: int = 50,
                 fraction: float = 0.5) -> float:
    """Width sigma of exp(-sigma |x - x'|^2) from distances of sampled row pairs.

    About ``fraction`` n rows are paired with a random partner; sigma is the
    mean of the inverses of the 10% and 90% quantiles of the squared
    distances between standardized rows.
    """
    stats = _column_stats(train, predictors)
    z = train.select(F.col("row_key"), *(
        ((F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0)).alias(c)
        for c, (m, s) in stats.items()))
    indexed = keyed_index(z, "row_key")
    n = indexed.count()
    if n < 2:
        return 1.0
    pairs = (indexed.where(uniform(F.lit(seed), "row_key", F.lit(7)) < fraction)
             .withColumn("partner", F.floor(uniform(F.lit(seed), "row_key", F.lit(8)) * n))
             .alias("a")
             .join(indexed.alias("b"), F.col("a.partner") == F.col("b.idx")))
    d2 = sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in predictors), F.lit(0.0))
    dists = pairs.select(d2.alias("d2")).where(F.col("d2") > 0)
    qs = dists.approxQuantile("d2", [0.1, 0.9], 1e-3)
    if len(qs) < 2 or not qs[0] or not qs[1]:
        return 1.0
    return (1.0 / qs[1] + 1.0 / qs[0]) / 2.0


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol,
                            DefaultParamsReadable, DefaultParamsWritable):
    """Map a feature vector x to sqrt(2/D) cos(W x + b), D = len(b).

    With rows of W drawn from N(0, 2 sigma I) and b from U(0, 2 pi), inner
    products of the mapped vectors approximate the kernel exp(-sigma |x - x'|^2)
    (Rahimi and Recht).  The map is a matrix product per Arrow batch.
    """

    weights = Param(Params._dummy(), "weights", "W, row-major",
                    typeConverter=TypeConverters.toListFloat)
    offsets = Param(Params._dummy(), "offsets", "b", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, weights=None, offsets=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        b = np.asarray(self.getOrDefault(self.offsets))
        w = np.asarray(self.getOrDefault(self.weights)).reshape(len(b), -1)
        norm = math.sqrt(2.0 / len(b))

        @F.pandas_udf("array<double>")
        def fourier(x: pd.Series) -> pd.Series:
            z = norm * np.cos(np.stack(x.to_numpy()) @ w.T + b)
            return pd.Series(list(z))

        mapped = array_to_vector(fourier(vector_to_array(F.col(self.getInputCol()))))
        return dataset.withColumn(self.getOutputCol(), mapped)


def rbf_feature_map(train: DataFrame, predictors: list[str], sigma: float | None = None,
                    n_features: int = 200, seed: int = 50) -> PipelineModel:
    """Standardize the predictors and map them to random Fourier features ``features``.

    Rows of W are drawn from N(0, 2 sigma I) and b from U(0, 2 pi), so that
    inner products of the mapped rows approximate exp(-sigma |x - x'|^2).
    """
    sigma = sigma or kernel_width(train, predictors, seed)
    stats = _column_stats(train, predictors)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * sigma), size=(n_features, len(predictors)))
    b = rng.uniform(0.0, 2 * math.pi, size=n_features)
    z = {c: f"z_{c}" for c in predictors}
    return PipelineModel(stages=[
        SQLTransformer(statement=_standardizing_sql(stats, z)),
        _assembler(list(z.values()), "z_features"),
        RandomFourierFeatures(inputCol="z_features", outputCol="features",
                              weights=[float(v) for v in w.ravel()],
                              offsets=[float(v) for v in b])])


def svm_head(cost: float, n_rows: int) -> Pipeline:
    """Linear SVM with cost C on ``features``, its margins calibrated by Platt scaling."""
    return Pipeline(stages=[
        LinearSVC(featuresCol="features", labelCol=LABEL, regParam=1.0 / (cost * max(n_rows, 1)),
                  maxIter=100, tol=1e-6, standardization=False, rawPredictionCol="svm_raw",
                  predictionCol="svm_prediction"),
        *_platt("svm_raw")])


def fit_rbf_svm(train: DataFrame, predictors: list[str], cost: float = 1.0,
                sigma: float | None = None, n_features: int = 200, seed: int = 50,
                feature_map: PipelineModel | None = None) -> PipelineModel:
    """Radial-kernel SVM approximated by random Fourier features and a linear SVM.

    The kernel's feature map (:func:`rbf_feature_map`) depends only on the
    training rows and sigma, not on the cost, so tuning maps the rows once
    and fits only :func:`svm_head` per cost.  The returned model holds both.
    """
    feature_map = feature_map or rbf_feature_map(train, predictors, sigma, n_features, seed)
    mapped = feature_map.transform(train).persist()
    head = svm_head(cost, mapped.count()).fit(mapped)
    mapped.unpersist()
    return PipelineModel(stages=[*feature_map.stages, *head.stages])


def decision_tree(predictors: list[str], max_depth: int = 5, min_info_gain: float = 0.0,
                  seed: int = 50) -> Pipeline:
    """Classification tree split by information gain with no minimum node size."""
    return Pipeline(stages=[_assembler(predictors), DecisionTreeClassifier(
        featuresCol="features", labelCol=LABEL, impurity="entropy", maxDepth=max_depth,
        minInstancesPerNode=1, minInfoGain=min_info_gain, maxBins=64, seed=seed,
        leafCol="leaf")])


def random_forest(predictors: list[str], features_per_split: int, n_trees: int = 500,
                  max_depth: int = 30, seed: int = 50) -> Pipeline:
    """Random forest of fully grown trees trying ``features_per_split`` predictors per split."""
    return Pipeline(stages=[_assembler(predictors), RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, numTrees=n_trees, maxDepth=max_depth,
        minInstancesPerNode=1, featureSubsetStrategy=str(features_per_split),
        impurity="gini", maxBins=32, bootstrap=True, seed=seed, subsamplingRate=1.0,
        cacheNodeIds=True)])


def boosted_trees(predictors: list[str], rounds: int = 50, depth: int = 3,
                  step: float = 0.1, row_sample: float = 0.8, col_sample: str = "all",
                  seed: int = 50) -> Pipeline:
    """Gradient-boosted trees with row and column sampling."""
    return Pipeline(stages=[_assembler(predictors), GBTClassifier(
        featuresCol="features", labelCol=LABEL, maxIter=rounds, maxDepth=depth, stepSize=step,
        subsamplingRate=row_sample, featureSubsetStrategy=col_sample, maxBins=64, seed=seed)])


def fold_column(df: DataFrame, folds: int = 5, seed: int = 199, key: str = "row_key",
                label: str = LABEL) -> DataFrame:
    """Add ``fold`` (1..folds), stratified by label: within a class, sizes differ by at most one.

    Rows are ordered within their class by a keyed hash and dealt round-robin.
    """
    keyed = df.withColumn("_u", uniform(F.lit(seed), F.col(key)))
    ranked = dense_index(keyed, ["_u", key], [label], name="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % folds + 1).cast("int")).drop("_u", "_pos")


def packed_for_fits(df: DataFrame, key: str = "row_key") -> DataFrame:
    """``df`` in as few partitions as its rows need, each ordered by ``key``.

    A fit runs hundreds of short jobs with a task per partition, so many small
    partitions cost far more than the arithmetic.  Placing rows by their key
    also keeps draws made per partition, such as bagging, alike in every run.
    """
    parts = max(1, math.ceil(df.count() / FIT_PARTITION_ROWS))
    return df.repartition(parts, key).sortWithinPartitions(key)


def run_parallel(tasks, threads: int = FIT_THREADS) -> list:
    """Run callables as concurrent Spark jobs from a few driver threads."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(lambda t: t(), tasks))


def cross_validated_scores(data: DataFrame, fit, folds: int = 5) -> DataFrame:
    """Held-out scores of every row, each fold scored by a model fitted on the others.

    ``data`` must carry ``fold``; ``fit`` maps a training DataFrame to a model.
    """
    def one(k):
        return lambda: scored(fit(data.where(F.col("fold") != k)), data.where(F.col("fold") == k))

    parts = run_parallel([one(k) for k in range(1, folds + 1)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_coefficient_table(train: DataFrame, predictors: list[str],
                               label: str = LABEL) -> DataFrame:
    """Logistic coefficients with standard errors, z and p values, one row per term.

    Fitted by iteratively reweighted least squares (Spark's binomial GLM): the
    weighted normal equations are aggregated across executors and solved on
    the driver, a p x p system.  Constant predictors and predictors that
    repeat a linear combination of earlier ones are left out of the fit and
    reported with nulls.  The estimates model P(label = 1).
    """
    usable = independent_columns(train, predictors)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol=label,
                                      featuresCol="features", maxIter=100, tol=1e-10)
    fitted = glm.fit(VectorAssembler(inputCols=usable, outputCol="features").transform(train))
    coef = list(fitted.coefficients) + [fitted.intercept]
    names = usable + ["(Intercept)"]
    try:
        s = fitted.summary
        se, z, p = s.coefficientStandardErrors, s.tValues, s.pValues
    except Exception:  # no standard errors when the information matrix is singular
        se = z = p = [None] * len(names)
    found = {n: (float(c), se[i], z[i], p[i]) for i, (n, c) in enumerate(zip(names, coef))}
    rows = [(t, *found.get(t, (None, None, None, None))) for t in ["(Intercept)", *predictors]]
    return train.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, z_value double, p_value double")


def independent_columns(df: DataFrame, columns: list[str], tol: float = 1e-9) -> list[str]:
    """Columns that are neither constant nor a linear combination of earlier ones.

    Uses the columns' covariance matrix (a p x p aggregate, one pass) and
    checks on the driver that each added column keeps the correlation matrix
    positive definite.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = df.agg(*(F.covar_samp(a, b).alias(f"{a}__{b}") for a, b in pairs)).first()
    p = len(columns)
    cov = np.zeros((p, p))
    for a, b in pairs:
        i, j = columns.index(a), columns.index(b)
        cov[i, j] = cov[j, i] = row[f"{a}__{b}"] or 0.0
    keep: list[int] = []
    for j in range(p):
        if cov[j, j] <= tol:
            continue
        idx = keep + [j]
        sub = cov[np.ix_(idx, idx)]
        scale = np.sqrt(np.diag(sub))
        if np.linalg.eigvalsh(sub / np.outer(scale, scale)).min() > 1e-10:
            keep.append(j)
    return [columns[j] for j in keep]
