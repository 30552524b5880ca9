"""Models learn a planted signal, and fits are stored once for every application."""

import numpy as np
import pytest

from offerlens.operators import evaluation, models
from offerlens.plans import modelling


@pytest.fixture(scope="module")
def rings(spark):
    """Made-up rows: the positive class lies inside a circle, which no line separates."""
    rng = np.random.default_rng(8)
    x = rng.uniform(-1, 1, size=(600, 2))
    rows = [(str(i), float(a), float(b), int(a * a + b * b < 0.5)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, f"row_key string, a double, b double, {models.LABEL} int").cache()


def _auc(model, rows):
    return evaluation.roc_auc(models.scored(model, rows), "score", models.LABEL).first().auc


def test_curved_models_beat_a_line(rings):
    train, test = rings.where("cast(row_key as int) < 400"), rings.where("cast(row_key as int) >= 400")
    line = _auc(models.fit_linear_svm(train, ["a", "b"]), test)
    fits = {"radial": models.fit_rbf_svm(train, ["a", "b"]),
            "tree": models.decision_tree(["a", "b"]).fit(train),
            "forest": models.random_forest(["a", "b"], 1, n_trees=20).fit(train),
            "boosted": models.boosted_trees(["a", "b"], rounds=10).fit(train)}
    for name, model in fits.items():
        assert _auc(model, test) > max(0.85, line + 0.1), name


def test_linear_svm_predicts_by_its_margin(rings):
    rows = rings.withColumn(models.LABEL, (rings.a > 0.8).cast("int"))
    model = models.fit_linear_svm(rows, ["a", "b"])
    out = model.transform(rows).select("row_key", "svm_prediction")
    both = models.scored(model, rows, by_margin=True).join(out, "row_key")
    assert both.where("predicted <> svm_prediction").count() == 0


def test_stored_fits_are_found_again(spark, tmp_path, rings):
    store = modelling.FitStore(spark, str(tmp_path))
    assert store.model_path("tree") is None and store.aucs("tree") == {}
    store.save_model("tree", models.decision_tree(["a", "b"], 2).fit(rings))
    store.add_auc("tree", "2", 1, 0.75)
    store.add_auc("tree", "2", 2, None)
    again = modelling.FitStore(spark, str(tmp_path))
    assert again.model_path("tree") and again.model_path("forest") is None
    assert again.aucs("tree") == {("2", 1): 0.75, ("2", 2): None}


def test_folds_of_a_small_set_are_one_partition_in_key_order(spark):
    data = modelling.ModelData(spark, "made-up rows")
    rows = spark.range(200).selectExpr("cast(id as string) row_key", f"cast(id % 4 = 0 as int) {models.LABEL}")
    data.once("set:raw", lambda: rows.repartition(16))
    folds = data.folds("raw")
    assert folds.rdd.getNumPartitions() == 1
    assert [r.row_key for r in folds.collect()] == sorted(str(i) for i in range(200))
    assert {r["count"] for r in folds.groupBy("fold", models.LABEL).count().collect()} == {10, 30}


def test_tree_sizes_and_segments(spark, sf001):
    sizes = modelling.select_tree_size(spark, sf001).collect()
    assert len({r.n_leaves for r in sizes}) == len(sizes) and sum(r.chosen for r in sizes) == 1
    segments = modelling.tree_segments(spark, sf001).collect()
    assert sum(r.share for r in segments) == pytest.approx(1)
    assert {r.predicted for r in segments} <= {0, 1}


def test_failed_run_has_null_metrics(spark, sf001):
    data = modelling.ModelData.of(spark, sf001)
    assert modelling._run_metrics(data, "raw", "no such model") == ("raw", "no such model", *[None] * 5)
