"""Redemption models: preprocessing, rebalancing, training, tuning and evaluation.

The feature table is written once per data folder and read back, and the
rebalanced training sets are written too, so every fit and every report of a
session reads the same stored rows instead of recomputing the feature joins.
Fitted models and the AUC of each tuning fit are stored under a key of their
training rows and settings: a later application loads them instead of fitting
again, and a tuning run that was stopped goes on where it ended.
Training offers are those of campaigns below 14, test offers those above it.
"""

from __future__ import annotations

import hashlib
import logging
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.operators import evaluation, models, sampling, selection
from offerlens.functions.exprs import ratio
from offerlens.operators.cleaning import SPLIT_CAMPAIGN
from offerlens.operators.transforms import BoxCoxScaler, BoxCoxScalerModel, choose_lambdas
from offerlens.plans import features, jobs
from offerlens.session import workspace
from offerlens.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL = models.LABEL
# Skewed columns that get a Box-Cox power, centring and scaling.
BOX_COX_COLUMNS = ["coupon_n_items", "coupon_n_brands", "coupon_n_categories",
                   "bought_n_categories", "redeemed_n_items", "avg_quantity",
                   "avg_other_discount", "avg_brand_coupon_discount"]
# Discount averages are negative; they are made positive before the power transform.
ABS_COLUMNS = ["avg_other_discount", "avg_brand_coupon_discount"]
# The model inputs: every feature column except keys, campaign and label.
PREDICTORS = ["duration_days", "coupon_n_items", "coupon_n_brands", "coupon_n_categories",
              "bought_n_brands", "bought_n_categories", "redeemed_n_items",
              "redeemed_n_brand_types", "redeemed_n_categories", "bought_coupon_item",
              "avg_price", "avg_quantity", "avg_other_discount", "avg_brand_coupon_discount",
              "campaign_type_y"]
TRAINING_SETS = ("raw", "smote", "rose")
SMOTE_SEED = 50
CV_SEED = 199
FOLDS = 5
# Driver threads submitting cross-validation fits at once.
CV_THREADS = 8
# Candidate settings of the tuned models.
SVM_COSTS = (0.25, 0.5, 1.0)
TREE_DEPTHS = tuple(range(1, 11))
FOREST_TREES = 500
# (rounds, depth, step size, row sample, column sample) of the boosted trees.
BOOSTED_GRID = ((30, 2, 0.3, 0.8, "all"), (30, 3, 0.1, 0.8, "0.8"),
                (60, 3, 0.1, 1.0, "all"), (60, 4, 0.05, 0.7, "0.6"))

# Part of the key of stored fits: raise it when a change to the fitting code alters its models.
FIT_VERSION = 1


def forest_candidates(n_predictors: int = len(PREDICTORS), n: int = 9) -> list[int]:
    """Features tried per split: n values spread evenly from 2 to p, rounded down, deduplicated."""
    step = (n_predictors - 2) / (n - 1)
    return sorted({int(2 + i * step + 1e-9) for i in range(n)})


def _complete() -> Column:
    """Whether all predictors of a row are present."""
    return F.forall(F.array(*(F.col(c).isNotNull() for c in PREDICTORS)), lambda present: present)


class ModelData:
    """Stored inputs of the models for one data folder, built on first use."""

    _cache: dict[tuple[str, str], "ModelData"] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
        # One folder per application, so concurrent applications never share files.
        self.root = workspace(spark, "modelling", spark.sparkContext.applicationId, tag)
        self._built: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "ModelData":
        key = (spark.sparkContext.applicationId, data_dir)
        with cls._lock:
            if key not in cls._cache:
                cls._cache[key] = cls(spark, data_dir)
            return cls._cache[key]

    def once(self, name: str, build):
        """Build a named input on first use; concurrent callers of one name wait for it."""
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def features(self) -> DataFrame:
        """The feature table, written once and read back."""
        def build():
            path = self.path("features")
            features.write_features(jobs.offer_features_lazy(self.spark, self.data_dir), path)
            return features.read_features(self.spark, path)
        return self.once("features", build)

    def scaler(self) -> BoxCoxScalerModel:
        """Box-Cox powers, means and deviations fitted over all offers."""
        def build():
            model = BoxCoxScaler(inputCols=BOX_COX_COLUMNS, absCols=ABS_COLUMNS).fit(
                self.features())
            model.write().overwrite().save(self.path("preprocessing"))
            return BoxCoxScalerModel.load(self.path("preprocessing"))
        return self.once("scaler", build)

    def prepared(self) -> DataFrame:
        """Preprocessed offers with all predictors present, keyed by ``row_key``."""
        def build():
            df = self.scaler().transform(self.features())
            return (df.where(_complete())
                    .select(F.col("id").cast("string").alias("row_key"), "id", "campaign_id",
                            LABEL, *(F.col(c).cast("double").alias(c) for c in PREDICTORS)))
        return self.once("prepared", build)

    def train(self) -> DataFrame:
        return self.prepared().where(F.col("campaign_id") < SPLIT_CAMPAIGN)

    def test(self) -> DataFrame:
        return self.prepared().where(F.col("campaign_id") > SPLIT_CAMPAIGN)

    def training_set(self, name: str) -> DataFrame:
        """The raw training split or a rebalanced copy of it, written once and read back.

        Every fit on a set then reads the same stored rows, and its lineage
        stops at the written table.
        """
        def build():
            base = self.train().select("row_key", LABEL, *PREDICTORS)
            if name == "raw":
                data = base
            elif name == "smote":
                data = sampling.smote(base, PREDICTORS, seed=SMOTE_SEED)
            elif name == "rose":
                data = sampling.rose(base, PREDICTORS, seed=SMOTE_SEED)
            else:
                raise ValueError(name)
            path = self.path("training", name)
            data.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        return self.once(f"set:{name}", build)

    def folds(self, name: str) -> DataFrame:
        """The training set with a stratified ``fold`` column (seeded)."""
        return self.once(f"folds:{name}", lambda: models.packed_for_fits(
            models.fold_column(self.training_set(name), FOLDS, CV_SEED)).cache())

    def store(self, name: str) -> "FitStore":
        """Stored fits of a training set."""
        def build():
            # Equal rows give an equal key in any application; last digits of doubles may differ.
            # Folds follow from row keys and the seed.
            values = [F.round(F.col(c), 6) for c in PREDICTORS]
            rows = self.training_set(name).agg(
                F.count(F.lit(1)), F.bit_xor(F.xxhash64("row_key", LABEL, *values))).first()
            settings = (FIT_VERSION, tuple(rows), PREDICTORS, FOREST_TREES, SVM_COSTS, TREE_DEPTHS,
                        BOOSTED_GRID, FOLDS, CV_SEED)
            key = hashlib.sha1(repr(settings).encode()).hexdigest()[:16]
            return FitStore(self.spark, workspace(self.spark, "fits", key))
        return self.once(f"store:{name}", build)


class FitStore:
    """Fitted models and tuning results of one training set, shared by applications.

    Every entry is a folder of its own, listed only once it is complete, so
    concurrent or stopped applications cannot leave a broken entry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _add(self, kind: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.parquet(
            f"{self.root}/{kind}/{uuid.uuid4().hex}")

    def _all(self, kind: str, schema: str) -> list:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{kind}/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def save_model(self, name: str, model: PipelineModel) -> str:
        path = f"{self.root}/models/{name}-{uuid.uuid4().hex}"
        model.write().save(path)
        self._add("saved", (name, path), "name string, path string")
        return path

    def model_path(self, name: str) -> str | None:
        """Where a complete model of this name is stored, if one is."""
        return min((r.path for r in self._all("saved", "name string, path string") if r.name == name),
                   default=None)

    def add_auc(self, tuning: str, candidate: str, fold: int, auc: float | None) -> None:
        self._add(f"auc-{tuning}", (candidate, fold, auc), "candidate string, fold int, auc double")

    def aucs(self, tuning: str) -> dict[tuple[str, int], float | None]:
        """AUC by candidate setting and fold, of the fits that are done."""
        return {(r.candidate, r.fold): r.auc
                for r in self._all(f"auc-{tuning}", "candidate string, fold int, auc double")}


def fit_run(data: ModelData, training_set: str, model: str) -> PipelineModel:
    """Fit one model of the leaderboard, tuning it first where it has settings."""
    train = data.training_set(training_set)
    if model == "logistic":
        fitted = models.logistic(PREDICTORS).fit(train)
    elif model == "linear_svm":
        fitted = models.fit_linear_svm(train, PREDICTORS, cost=1.0)
    elif model == "rbf_svm":
        feature_map = models.rbf_feature_map(train, PREDICTORS)
        mapped = feature_map.transform(data.folds(training_set)).persist()
        n_fit = int(mapped.count() * (FOLDS - 1) / FOLDS)
        rows = _cv_table(data, training_set, "rbf_svm", list(SVM_COSTS),
                         lambda d, c: models.svm_head(c, n_fit).fit(d), folds=mapped)
        mapped.unpersist()
        best = [r[0] for r in rows if r[-1]][0]
        fitted = models.fit_rbf_svm(train, PREDICTORS, cost=best, feature_map=feature_map)
    elif model == "decision_tree":
        chosen = [r for r in tree_size_table(data, training_set).collect() if r.chosen][0]
        fitted = models.decision_tree(PREDICTORS, max_depth=chosen.max_depth).fit(train)
    elif model == "random_forest":
        chosen = [r for r in forest_table(data, training_set).collect() if r.chosen][0]
        fitted = models.random_forest(PREDICTORS, chosen.features_per_split,
                                      n_trees=FOREST_TREES).fit(train)
    elif model == "boosted_trees":
        grid = boosted_table(data, training_set)
        best = [r for r in grid.collect() if r.chosen][0]
        fitted = models.boosted_trees(PREDICTORS, best.rounds, best.depth, best.step,
                                      best.row_sample, best.col_sample).fit(train)
    else:
        raise ValueError(model)
    return fitted


def fitted_model(data: ModelData, training_set: str, model: str) -> PipelineModel:
    """A run's model, loaded from its saved form; it is fitted and saved if there is none yet."""
    def build():
        store = data.store(training_set)
        path = store.model_path(model) or store.save_model(model, fit_run(data, training_set, model))
        return PipelineModel.load(path)
    return data.once(f"model:{training_set}:{model}", build)


def test_scores(data: ModelData, training_set: str, model: str) -> DataFrame:
    """Every complete test offer scored by a run's model: id, score, predicted.

    The linear SVM predicts by the sign of its own margin, the others by a score of at least 0.5.
    """
    fitted = fitted_model(data, training_set, model)
    return models.scored(fitted, data.test(), by_margin=model == "linear_svm").select(
        "id", "score", "predicted", LABEL)


def cv_mean_auc(data: ModelData, training_set: str, tuning: str, candidates: list, fit,
                folds: DataFrame | None = None) -> list[float]:
    """Mean held-out AUC over the folds for each candidate setting.

    Every (candidate, fold) fit is an independent Spark job; they are
    submitted together from a pool of driver threads so that small fits
    overlap on the executors.  Each result is stored under the name ``tuning``
    as soon as it is known, and fits that have one are not repeated.
    ``folds`` defaults to the training set's folds.
    """
    folds = data.folds(training_set) if folds is None else folds
    store = data.store(training_set)
    aucs = store.aucs(tuning)

    def one(c, k):
        def run():
            model = fit(folds.where(F.col("fold") != k), c)
            held = models.scored(model, folds.where(F.col("fold") == k)).select("score", LABEL).cache()
            auc = evaluation.roc_auc(held, "score", LABEL).first().auc
            held.unpersist()
            store.add_auc(tuning, repr(c), k, auc)
            aucs[repr(c), k] = auc
        return run

    models.run_parallel([one(c, k) for c in candidates for k in range(1, FOLDS + 1)
                         if (repr(c), k) not in aucs], threads=CV_THREADS)
    nan = float("nan")
    return [sum(nan if aucs[repr(c), k] is None else aucs[repr(c), k]
                for k in range(1, FOLDS + 1)) / FOLDS for c in candidates]


def _cv_table(data: ModelData, training_set: str, tuning: str, candidates, fit, extra=None,
              folds: DataFrame | None = None) -> list[tuple]:
    """Rows of (candidate..., mean fold AUC, chosen); the best is chosen, ties to the first."""
    aucs = cv_mean_auc(data, training_set, tuning, list(candidates), fit, folds)
    best = max(range(len(candidates)), key=lambda i: (aucs[i], -i))
    return [(*(extra(c) if extra else (c,)), float(a), i == best)
            for i, (c, a) in enumerate(zip(candidates, aucs))]


def forest_table(data: ModelData, training_set: str = "smote") -> DataFrame:
    """Mean 5-fold AUC of a 500-tree forest per number of features tried per split."""
    def build():
        cands = forest_candidates()
        rows = _cv_table(data, training_set, "random_forest", cands, lambda d, k: models.random_forest(
            PREDICTORS, k, n_trees=FOREST_TREES).fit(d))
        return data.spark.createDataFrame(
            rows, "features_per_split int, mean_auc double, chosen boolean")
    return data.once(f"forest:{training_set}", build)


def boosted_table(data: ModelData, training_set: str = "rose") -> DataFrame:
    """Mean 5-fold AUC of each boosted-tree setting."""
    def build():
        rows = _cv_table(data, training_set, "boosted_trees", list(BOOSTED_GRID),
                         lambda d, g: models.boosted_trees(PREDICTORS, *g).fit(d),
                         extra=lambda g: g)
        return data.spark.createDataFrame(
            rows, "rounds int, depth int, step double, row_sample double, col_sample string, "
                  "mean_auc double, chosen boolean")
    return data.once(f"boosted:{training_set}", build)


def tree_size_table(data: ModelData, training_set: str = "smote") -> DataFrame:
    """Cross-validated misclassification rate per tree size (leaves), smallest error chosen.

    Candidate trees grow deeper one level at a time; depths that give the same
    number of leaves on the full set are one candidate, kept at the smallest
    depth.
    """
    def build():
        train = data.training_set(training_set)
        folds = data.folds(training_set)

        def size(depth):
            def run():
                fitted = models.decision_tree(PREDICTORS, max_depth=depth).fit(train)
                return (fitted.stages[-1].numNodes + 1) // 2
            return run

        def misses(depth, k):
            def run():
                model = models.decision_tree(PREDICTORS, max_depth=depth).fit(
                    folds.where(F.col("fold") != k))
                held = models.scored(model, folds.where(F.col("fold") == k))
                return held.agg(F.count_if(F.col("predicted") != F.col(LABEL)),
                                F.count(F.lit(1))).first()
            return run

        leaves = models.run_parallel([size(d) for d in TREE_DEPTHS], threads=CV_THREADS)
        first_depth = {}
        for depth, n in zip(TREE_DEPTHS, leaves):
            first_depth.setdefault(n, depth)
        depths = sorted(first_depth.values())
        counts = models.run_parallel([misses(d, k) for d in depths for k in range(1, FOLDS + 1)],
                                     threads=CV_THREADS)
        errors = []
        for i in range(len(depths)):
            part = counts[i * FOLDS:(i + 1) * FOLDS]
            errors.append(sum(c[0] for c in part) / max(1, sum(c[1] for c in part)))
        sizes = [[n for n, d in first_depth.items() if d == depth][0] for depth in depths]
        best = min(range(len(depths)), key=lambda i: (errors[i], sizes[i]))
        rows = [(int(sizes[i]), int(depths[i]), float(errors[i]), i == best)
                for i in range(len(depths))]
        return data.spark.createDataFrame(
            rows, "n_leaves bigint, max_depth int, cv_error double, chosen boolean")
    return data.once(f"tree:{training_set}", build)


# --- jobs -------------------------------------------------------------------

def box_cox_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox power per skewed feature column, chosen by likelihood over a grid."""
    feats = ModelData.of(spark, data_dir).features()
    prepared = feats.withColumns({c: F.abs(F.col(c)) for c in ABS_COLUMNS})
    return choose_lambdas(prepared, BOX_COX_COLUMNS)


def standardize_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each column after its Box-Cox power."""
    rows = [(c, None if mean != mean else mean, None if sd != sd else sd)
            for c, _, mean, sd in ModelData.of(spark, data_dir).scaler().parameters()]
    return spark.createDataFrame(rows, "column_name string, mean double, sd double")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer id and the eight transformed, centred and scaled columns."""
    data = ModelData.of(spark, data_dir)
    out = data.scaler().transform(data.features())
    return out.select("id", *(F.col(c).cast("double").alias(c) for c in BOX_COX_COLUMNS))


def smote_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and synthetic rows per label of the SMOTE training set."""
    data = ModelData.of(spark, data_dir).training_set("smote")
    return data.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_if("synthetic").alias("n_synthetic"))


def rose_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label of the ROSE training set and their mean of redeemed_n_items."""
    data = ModelData.of(spark, data_dir).training_set("rose")
    return data.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.avg("redeemed_n_items").alias("mean_redeemed_n_items"))


def _run_job(training_set: str, model: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return test_scores(ModelData.of(spark, data_dir), training_set, model).select(
            "id", "score", F.col("predicted").cast("int").alias("predicted"))
    job.__name__ = f"{model}_{training_set}"
    job.__doc__ = (f"Train {model.replace('_', ' ')} on the {training_set} training set, "
                   "save it, and score every complete test offer: id, score, predicted.")
    return job


logistic_raw = _run_job("raw", "logistic")
logistic_smote = _run_job("smote", "logistic")
logistic_rose = _run_job("rose", "logistic")
linear_svm_smote = _run_job("smote", "linear_svm")
linear_svm_rose = _run_job("rose", "linear_svm")
rbf_svm_smote = _run_job("smote", "rbf_svm")
decision_tree_smote = _run_job("smote", "decision_tree")
random_forest_smote = _run_job("smote", "random_forest")
boosted_trees_rose = _run_job("rose", "boosted_trees")

LEADERBOARD_RUNS = (("raw", "logistic"), ("smote", "logistic"), ("smote", "linear_svm"),
                    ("smote", "rbf_svm"), ("smote", "decision_tree"),
                    ("smote", "random_forest"), ("rose", "logistic"), ("rose", "linear_svm"),
                    ("rose", "boosted_trees"))


RUN_KEYS = ["training_set", "model"]


def run_scores(data: ModelData) -> DataFrame:
    """Scores of all leaderboard runs: training_set, model, id, score, predicted and the label.

    Each run scores the test offers once and writes them; every report reads
    what is written.  A run that fails has no rows.
    """
    return data.once("run_scores", lambda: _written_scores(data, LEADERBOARD_RUNS))


def _written_scores(data: ModelData, runs: tuple) -> DataFrame:
    """Scores of the given (training set, model) runs, written and read back."""
    root = data.path("run_scores")

    def one(training_set, model):
        def run():
            path = f"{root}/{training_set}-{model}"
            try:
                scores = test_scores(data, training_set, model)
                scores.select(F.lit(training_set).alias("training_set"), F.lit(model).alias("model"),
                              *scores.columns).write.mode("overwrite").parquet(path)
                return path
            except Exception:  # the other runs are still worth comparing
                log.exception("the %s run on the %s training set failed", model, training_set)
                return None
        return run

    data.features()
    paths = models.run_parallel([one(*r) for r in runs], threads=3)
    schema = f"training_set string, model string, id long, score double, predicted int, {LABEL} int"
    done = [p for p in paths if p]
    return data.spark.read.schema(schema).parquet(*done) if done else data.spark.createDataFrame([], schema)


def _all_runs(data: ModelData, metrics: DataFrame, runs: tuple) -> DataFrame:
    """``metrics`` with a row for every run, null for those that failed."""
    listed = data.spark.createDataFrame(runs, "training_set string, model string")
    return listed.join(metrics, RUN_KEYS, "left")


def _leaderboard(data: ModelData, scores: DataFrame, runs: tuple) -> DataFrame:
    counts = evaluation.confusion_metrics(scores, "predicted", LABEL, group_cols=RUN_KEYS)
    auc = evaluation.roc_auc(scores, "score", LABEL, group_cols=RUN_KEYS).select(*RUN_KEYS, "auc")
    return _all_runs(data, counts.join(auc, RUN_KEYS, "left"), runs).select(
        *RUN_KEYS, (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"), "auc", "sensitivity",
        "specificity", "balanced_accuracy")


def _run_metrics(data: ModelData, training_set: str, model: str) -> tuple:
    """The leaderboard row of a single run."""
    runs = ((training_set, model),)
    return tuple(_leaderboard(data, _written_scores(data, runs), runs).first())


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the nine training-set and model runs."""
    data = ModelData.of(spark, data_dir)
    return _leaderboard(data, run_scores(data), LEADERBOARD_RUNS)


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve on test offers of each leaderboard run, one point per distinct score."""
    return evaluation.roc_curve(run_scores(ModelData.of(spark, data_dir)), "score", LABEL, group_cols=RUN_KEYS)


def model_confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full confusion statistics on test offers of each leaderboard run.

    A failed run has nulls, except for what follows from the test offers alone.
    """
    data = ModelData.of(spark, data_dir)
    counts = evaluation.confusion_metrics(run_scores(data), "predicted", LABEL, group_cols=RUN_KEYS)
    test = data.test().agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("redeemed")).first()
    prevalence = test.redeemed / test.n if test.n else None
    # Nine rows: their statistics need functions that Spark lacks.
    rows = [(r.training_set, r.model, test.n, *(evaluation.confusion_report(r.tp, r.fp, r.fn, r.tn)),
             r.kappa, r.sensitivity, r.specificity, r.balanced_accuracy, r.precision, r.npv, prevalence,
             None if prevalence is None else max(prevalence, 1 - prevalence))
            for r in _all_runs(data, counts, LEADERBOARD_RUNS).collect()]
    table = spark.createDataFrame(
        rows, "training_set string, model string, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
              "accuracy double, accuracy_low double, accuracy_high double, mcnemar double, mcnemar_p double, "
              "detection_rate double, detection_prevalence double, kappa double, sensitivity double, specificity double, "
              "balanced_accuracy double, precision double, npv double, prevalence double, no_information_rate double")
    return table.select(
        *RUN_KEYS, "n_test", "tp", "fp", "fn", "tn", "accuracy", "accuracy_low", "accuracy_high", "no_information_rate",
        "kappa", "mcnemar", "mcnemar_p", "sensitivity", "specificity", "balanced_accuracy", "precision", "npv",
        "prevalence", "detection_rate", "detection_prevalence")


def score_test_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all test offers with the saved smote logistic model and write the scores by offer id.

    An offer with a missing predictor has a null probability and prediction.
    """
    data = ModelData.of(spark, data_dir)

    def build():
        scores = models.scored(fitted_model(data, "smote", "logistic"), data.test()).select(
            "id", F.col("score").alias("probability"), F.col("predicted").cast("int").alias("predicted"))
        offers = read_table(spark, data_dir, "offers").where(F.col("campaign_id") > SPLIT_CAMPAIGN)
        path = data.path("test_scores")
        offers.select("id").join(scores, "id", "left").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return data.once("test_scores", build)


def redemption_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of redemptions reached by sending coupons to the best-scored tenth of test offers, two tenths and so on."""
    offers = read_table(spark, data_dir, "offers").select("id", LABEL)
    return evaluation.gains(score_test_offers(spark, data_dir).join(offers, "id"), "probability", LABEL)


def coupon_target_list(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers most likely to redeem each coupon, of those who were never offered it.

    Candidates are scored with the saved smote logistic model, as offers of the
    latest campaign.  Those with a missing predictor are left out.  Every task
    keeps the best of its candidates per coupon before they are shuffled.
    """
    data = ModelData.of(spark, data_dir)
    tables = (read_table(spark, data_dir, t) for t in ("campaigns", "products", "coupon_items", "transactions", "offers"))
    prepared = data.scaler().transform(features.build_candidate_features(*tables)).where(_complete())
    rows = prepared.select("coupon_id", "customer_id", *(F.col(c).cast("double").alias(c) for c in PREDICTORS))
    scored = models.scored(fitted_model(data, "smote", "logistic"), rows)
    return best_customers(scored.select("coupon_id", "customer_id", F.col("score").alias("probability")), n)


def best_customers(scored: DataFrame, n: int) -> DataFrame:
    """(coupon_id, rank, customer_id, probability) of each coupon's ``n`` best, ties to the lower customer_id."""
    order = Window.partitionBy("coupon_id").orderBy(F.desc("probability"), "customer_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("coupon_id", "rank", "customer_id", "probability"))


def history_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality of one model on two histories: all purchases, and those before each campaign.

    Both rows use the same offers, those with all predictors in both feature
    tables.  Each table has its own preprocessing and rebalanced training set.
    """
    data = ModelData.of(spark, data_dir)
    history = jobs.offer_features_as_of_campaign(spark, data_dir).select("id", *features.HISTORY_COLUMNS)
    everything = data.features().where(_complete())
    before = everything.drop(*features.HISTORY_COLUMNS).join(history, "id").where(_complete())
    before = _written(before, data.path("audit", "before_campaign"))
    tables = {"all": _written(everything.join(before.select("id"), "id", "left_semi"), data.path("audit", "all")),
              "before_campaign": before}
    rows = models.run_parallel([lambda h=h, t=t: (h, *_logistic_quality(t, data.path("audit", f"{h}-smote")))
                                for h, t in tables.items()], threads=2)
    return spark.createDataFrame(rows, "history string, n_train bigint, n_train_redeemed bigint, n_test bigint, "
                                       "n_test_redeemed bigint, auc double, balanced_accuracy double")


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _logistic_quality(table: DataFrame, path: str) -> tuple:
    """Offers and redeemed ones in training and test, then AUC and balanced accuracy of a smote logistic fit.

    The rebalanced training set is written to ``path``.  Both measures are null
    if training or test offers lack a class.
    """
    scaler = BoxCoxScaler(inputCols=BOX_COX_COLUMNS, absCols=ABS_COLUMNS).fit(table)
    rows = scaler.transform(table).select(
        F.col("id").cast("string").alias("row_key"), "campaign_id", LABEL,
        *(F.col(c).cast("double").alias(c) for c in PREDICTORS))
    train, test = rows.where(F.col("campaign_id") < SPLIT_CAMPAIGN), rows.where(F.col("campaign_id") > SPLIT_CAMPAIGN)
    counts = [n for part in (train, test) for n in part.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()]
    if not (0 < counts[1] < counts[0] and 0 < counts[3] < counts[2]):
        return (*counts, None, None)
    rebalanced = _written(sampling.smote(train.drop("campaign_id"), PREDICTORS, seed=SMOTE_SEED), path)
    scores = models.scored(models.logistic(PREDICTORS).fit(rebalanced), test).select("score", "predicted", LABEL).cache()
    quality = (evaluation.roc_auc(scores, "score", LABEL).first().auc,
               evaluation.confusion_metrics(scores, "predicted", LABEL).first().balanced_accuracy)
    scores.unpersist()
    return (*counts, *quality)


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training set and fold: rows, positives, AUC, sensitivity and specificity.

    The fifteen fold fits run concurrently; the held-out scores of all of
    them are then evaluated together, grouped by training set and fold.
    """
    data = ModelData.of(spark, data_dir)
    return data.once("cv:logistic", lambda: _cross_validate_logistic(data))


def _cross_validate_logistic(data: ModelData) -> DataFrame:
    def one(name, k):
        def run():
            folds = data.folds(name)
            model = models.logistic(PREDICTORS).fit(folds.where(F.col("fold") != k))
            held = models.scored(model, folds.where(F.col("fold") == k))
            return held.select(F.lit(name).alias("training_set"), "fold", "score", "predicted",
                               LABEL)
        return run

    parts = models.run_parallel([one(n, k) for n in TRAINING_SETS for k in range(1, FOLDS + 1)],
                                threads=CV_THREADS)
    held = parts[0]
    for p in parts[1:]:
        held = held.unionByName(p)
    held = held.persist()
    keys = ["training_set", "fold"]
    pos = F.col(LABEL) == 1
    hit = F.col("predicted") == 1
    counts = held.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(pos).alias("n_positive"),
        F.count_if(pos & hit).alias("tp"), F.count_if(~pos & ~hit).alias("tn"))
    aucs = evaluation.roc_auc(held, "score", LABEL, group_cols=keys).select(*keys, "auc")
    table = counts.join(aucs, keys, "left").select(
        *keys, "n_rows", "n_positive", "auc",
        ratio("tp", "n_positive").alias("sensitivity"),
        ratio("tn", F.col("n_rows") - F.col("n_positive")).alias("specificity"))
    # Fifteen rows: kept as a small local table so the summaries reuse them.
    rows = table.collect()
    held.unpersist()
    return data.spark.createDataFrame(rows, table.schema)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC, sensitivity and specificity per training set."""
    folds = cross_validate_logistic(spark, data_dir)
    return folds.groupBy("training_set").agg(
        F.avg("auc").alias("mean_auc"), F.avg("sensitivity").alias("mean_sensitivity"),
        F.avg("specificity").alias("mean_specificity"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each fold metric per training set."""
    folds = cross_validate_logistic(spark, data_dir)
    long = folds.select("training_set", F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("auc", "sensitivity", "specificity")))))
    return evaluation.quantile_summary(long, ["training_set", "metric"], "value").select(
        "training_set", "metric", "min", "q1", "median", "mean", "q3", "max")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients with standard errors, z and p values,
    on the raw training split."""
    data = ModelData.of(spark, data_dir)
    return models.logistic_coefficient_table(data.training_set("raw"), PREDICTORS)


def _minmax_rank(rows: list[tuple[str, float]]) -> list[tuple[str, float, int]]:
    if not rows:
        return []
    lo = min(v for _, v in rows)
    hi = max(v for _, v in rows)
    scaled = [(t, 100.0 if hi == lo else 100.0 * ((v - lo) / (hi - lo))) for t, v in rows]
    ordered = sorted(scaled, key=lambda r: (-r[1], r[0]))
    return [(t, v, i + 1) for i, (t, v) in enumerate(ordered)]


def feature_importance_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors ranked 0-100 by the absolute z value of the raw-training logistic fit."""
    coefs = logistic_coefficients(spark, data_dir).collect()
    rows = [(r.term, abs(r.z_value)) for r in coefs
            if r.term != "(Intercept)" and r.z_value is not None]
    return spark.createDataFrame(_minmax_rank(rows), "term string, importance double, rank int")


def rebalanced_logistic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, significance and importance of each predictor on the smote and rose training sets."""
    data = ModelData.of(spark, data_dir)
    rows = []
    for name in ("smote", "rose"):
        table = models.logistic_coefficient_table(data.training_set(name), PREDICTORS).collect()
        ranked = {t: rest for t, *rest in _minmax_rank([
            (r.term, abs(r.z_value)) for r in table if r.term != "(Intercept)" and r.z_value is not None])}
        rows += [(name, *r, *ranked.get(r.term, (None, None))) for r in table]
    return spark.createDataFrame(rows, "training_set string, term string, estimate double, std_error double, "
                                       "z_value double, p_value double, importance double, rank int")


def feature_importance_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors ranked 0-100 by their share of the boosted trees' split gain."""
    model = fitted_model(ModelData.of(spark, data_dir), "rose", "boosted_trees")
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(t, float(imp[i])) for i, t in enumerate(PREDICTORS)]
    return spark.createDataFrame(_minmax_rank(rows), "term string, importance double, rank int")


def select_tree_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error by tree size on the smote set, with the chosen size."""
    return tree_size_table(ModelData.of(spark, data_dir), "smote").select(
        "n_leaves", "cv_error", "chosen")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold AUC per number of features tried per split, with the chosen value."""
    return forest_table(ModelData.of(spark, data_dir), "smote")


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf of the chosen tree: predicted class, test offers, redemption rate, share."""
    data = ModelData.of(spark, data_dir)
    model = fitted_model(data, "smote", "decision_tree")
    out = model.transform(data.test())
    per_leaf = out.groupBy(F.col("leaf").cast("long").alias("leaf")).agg(
        F.first(F.col("prediction").cast("int")).alias("predicted"),
        F.count(F.lit(1)).alias("n_offers"),
        F.avg(F.col(LABEL).cast("double")).alias("redemption_rate"))
    total = data.test().count()
    return per_leaf.select("leaf", "predicted", "n_offers", "redemption_rate",
                           (F.col("n_offers") / F.lit(float(max(total, 1)))).alias("share"))


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ModelData.of(spark, data_dir).features().where(F.col("campaign_id") > SPLIT_CAMPAIGN)


def confusion_metrics_affinity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of predicting redemption from customer-coupon affinity."""
    return evaluation.confusion_metrics(_test_features(spark, data_dir), "bought_coupon_item",
                                        LABEL)


def confusion_statistics_affinity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy interval, no-information rate, detection rates and McNemar's test of the rule."""
    return evaluation.confusion_statistics(_test_features(spark, data_dir), "bought_coupon_item",
                                           LABEL)


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table columns proposed for dropping so no kept pair has |r| above 0.7.

    Each pair is compared over the rows that have both; the choice runs on one
    row per pair.  Rows: drop_order (1 first), column_name.
    """
    matrix = selection.pairwise_correlations(ModelData.of(spark, data_dir).features(), CORRELATED_COLUMNS)
    dropped = selection.correlation_filter(matrix, CORRELATED_COLUMNS, cutoff=CORRELATION_CUTOFF)
    return spark.createDataFrame(list(enumerate(dropped, start=1)),
                                 "drop_order int, column_name string")


def roc_curve_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the baseline score redeemed_n_items on test offers."""
    return evaluation.roc_curve(_test_features(spark, data_dir), "redeemed_n_items", LABEL)


def roc_auc_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the baseline score on test offers."""
    return evaluation.roc_auc(_test_features(spark, data_dir), "redeemed_n_items", LABEL)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the baseline score from at most 1000 score bins."""
    return evaluation.roc_auc_binned(_test_features(spark, data_dir), "redeemed_n_items", LABEL)


# Feature-table columns screened for near-constant values and correlated pairs.
SCREENED_COLUMNS = [c for c in features.FEATURE_COLUMNS if c not in ("id", LABEL)]
CORRELATED_COLUMNS = [c for c in features.FEATURE_COLUMNS if c != LABEL]
# Pairs with |r| above this are broken up by the correlation filter.
CORRELATION_CUTOFF = 0.7


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feature-table columns that are constant or nearly constant."""
    feats = ModelData.of(spark, data_dir).features()
    return selection.near_zero_variance(feats, SCREENED_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature-table columns but the label."""
    feats = ModelData.of(spark, data_dir).features()
    return selection.correlation_matrix(feats, CORRELATED_COLUMNS)


_F = f"WITH f AS ({features.OFFER_FEATURES_SQL})"

CONFUSION_METRICS_AFFINITY_RULE_SQL = _F + """
, c AS (SELECT count(*) FILTER (WHERE bought_coupon_item = 1 AND redemption_status = 1) AS tp,
               count(*) FILTER (WHERE bought_coupon_item = 1 AND redemption_status <> 1) AS fp,
               count(*) FILTER (WHERE bought_coupon_item <> 1 AND redemption_status = 1) AS fn,
               count(*) FILTER (WHERE bought_coupon_item <> 1 AND redemption_status <> 1) AS tn
        FROM f WHERE campaign_id > 14),
r AS (SELECT *, tp + fp + fn + tn AS n,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sens,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS spec,
             CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS acc,
             CASE WHEN tp + fp + fn + tn > 0 THEN ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn))
                  / ((tp + fp + fn + tn) * (tp + fp + fn + tn)) END AS pe
      FROM c)
SELECT tp, fp, fn, tn, acc AS accuracy, sens AS sensitivity, spec AS specificity,
       (sens + spec) / 2 AS balanced_accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
       CASE WHEN n > 0 THEN (tp + fn) / n END AS prevalence,
       CASE WHEN 1 - pe <> 0 THEN (acc - pe) / (1 - pe) END AS kappa
FROM r
"""

CONFUSION_STATISTICS_AFFINITY_RULE_SQL = _F + """
, c AS (SELECT count(*) FILTER (WHERE bought_coupon_item = 1 AND redemption_status = 1) AS tp,
               count(*) FILTER (WHERE bought_coupon_item = 1 AND redemption_status <> 1) AS fp,
               count(*) FILTER (WHERE bought_coupon_item <> 1 AND redemption_status = 1) AS fn,
               count(*) FILTER (WHERE bought_coupon_item <> 1 AND redemption_status <> 1) AS tn
        FROM f WHERE campaign_id > 14),
r AS (SELECT *, tp + fp + fn + tn AS n, 1.959963984540054 ^ 2 AS z2,
             CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS acc,
             CASE WHEN fp + fn > 0 THEN (abs(fp - fn) - 1) ^ 2 / (fp + fn) END AS m
      FROM c),
w AS (SELECT *, CASE WHEN n > 0 THEN (acc + z2 / (2 * n)) / (1 + z2 / n) END AS centre,
             CASE WHEN n > 0 THEN 1.959963984540054 * sqrt(acc * (1 - acc) / n + z2 / (4 * n * n))
                                  / (1 + z2 / n) END AS half,
             1 / (1 + 0.3275911 * sqrt(m / 2)) AS t
      FROM r)
SELECT n, CASE WHEN n > 0 THEN greatest(tp + fn, n - (tp + fn)) / n END AS no_information_rate,
       acc AS accuracy, centre - half AS accuracy_lower, centre + half AS accuracy_upper,
       CASE WHEN n > 0 THEN tp / n END AS detection_rate,
       CASE WHEN n > 0 THEN (tp + fp) / n END AS detection_prevalence,
       m AS mcnemar_statistic,
       t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027
         + t * 1.061405429)))) * exp(-(m / 2)) AS mcnemar_p_value
FROM w
"""

ROC_CURVE_BASELINE_SQL = _F + """
, t AS (SELECT CAST(redeemed_n_items AS DOUBLE) AS s, redemption_status AS y
        FROM f WHERE campaign_id > 14 AND redeemed_n_items IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS q FROM t)
SELECT d.s AS threshold,
       (SELECT count(*) FROM t WHERE t.s >= d.s AND t.y = 1) / NULLIF(n.p, 0) AS tpr,
       (SELECT count(*) FROM t WHERE t.s >= d.s AND t.y <> 1) / NULLIF(n.q, 0) AS fpr,
       (SELECT count(*) FROM t WHERE t.s = d.s) AS n_at_score
FROM (SELECT DISTINCT s FROM t) d, n
"""

ROC_AUC_BASELINE_SQL = _F + """
, t AS (SELECT CAST(redeemed_n_items AS DOUBLE) AS s, redemption_status AS y
        FROM f WHERE campaign_id > 14 AND redeemed_n_items IS NOT NULL),
p AS (SELECT s FROM t WHERE y = 1), q AS (SELECT s FROM t WHERE y <> 1)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN
         (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END)
          FROM p, q) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) END AS auc
"""

NEAR_ZERO_VARIANCE_SQL = _F + """
, v AS (SELECT column_name, CAST(v AS DOUBLE) AS v FROM f
        UNPIVOT (v FOR column_name IN (""" + ", ".join(SCREENED_COLUMNS) + """))),
k AS (SELECT column_name, v, count(*) AS k FROM v WHERE v IS NOT NULL GROUP BY 1, 2),
r AS (SELECT column_name, k, row_number() OVER (PARTITION BY column_name ORDER BY k DESC) AS rn
      FROM k),
s AS (SELECT column_name, count(*) AS n_distinct, sum(k) AS n_present FROM k GROUP BY 1),
t AS (SELECT column_name, max(k) FILTER (WHERE rn = 1) AS k1, max(k) FILTER (WHERE rn = 2) AS k2
      FROM r GROUP BY 1),
o AS (SELECT s.column_name, s.n_distinct,
             CASE WHEN s.n_distinct >= 2 THEN t.k1 / t.k2 END AS freq_ratio,
             100.0 * s.n_distinct / s.n_present AS pct_unique
      FROM s JOIN t ON s.column_name = t.column_name)
SELECT c.column_name, coalesce(o.n_distinct, 0) AS n_distinct, o.freq_ratio, o.pct_unique,
       coalesce(o.n_distinct, 0) <= 1 AS zero_var,
       coalesce(coalesce(o.n_distinct, 0) <= 1 OR (o.freq_ratio > 19 AND o.pct_unique <= 10), false)
         AS near_zero
FROM (SELECT DISTINCT column_name FROM (SELECT unnest(['""" + "', '".join(SCREENED_COLUMNS) \
    + """']) AS column_name)) c LEFT JOIN o ON c.column_name = o.column_name
"""

CORRELATION_MATRIX_SQL = _F + " " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count({a}) = count(*) AND count({b}) = count(*)
                 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
            THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r,
       count(*) AS n_rows FROM f"""
    for i, a in enumerate(CORRELATED_COLUMNS) for b in CORRELATED_COLUMNS[i + 1:])
