"""SMOTE and ROSE properties on small training sets built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import sampling

FEATURES = ["a", "b", "c"]


def _train(spark, n_pos=23, n_neg=300, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_pos):
        rows.append((f"p{i}", 1, *map(float, rng.normal(2.0, 1.0, 3))))
    for i in range(n_neg):
        rows.append((f"n{i}", 0, *map(float, rng.normal(0.0, 1.0, 3))))
    # Odd rows: a repeated point and a constant-looking column value.
    rows.append(("p_dup", 1, *rows[0][2:]))
    return spark.createDataFrame(rows, "row_key string, redemption_status int, a double, "
                                       "b double, c double")


def _counts(df):
    return {r.redemption_status: (r.n, r.s) for r in df.groupBy("redemption_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("synthetic").alias("s")).collect()}


def test_smote_sizes(spark):
    train = _train(spark)
    m = 24
    out = sampling.smote(train, FEATURES, seed=50)
    assert _counts(out) == {1: (3 * m, 2 * m), 0: (4 * m, 0)}
    assert out.select("row_key").distinct().count() == out.count()


def test_smote_points_lie_between_parents(spark):
    train = _train(spark)
    out = sampling.smote(train, FEATURES, seed=50).where("synthetic")
    src = {r.row_key: r for r in train.collect()}
    for r in out.collect():
        p, q = src[r.parent_key], src[r.partner_key]
        for f in FEATURES:
            lo, hi = sorted((p[f], q[f]))
            assert lo - 1e-9 <= r[f] <= hi + 1e-9
        # One gap for all features: the point is on the segment.
        d = np.array([q[f] - p[f] for f in FEATURES])
        v = np.array([r[f] - p[f] for f in FEATURES])
        if np.linalg.norm(d) > 0:
            t = v @ d / (d @ d)
            assert np.allclose(v, t * d, atol=1e-9)


def test_smote_partners_are_nearest_neighbours(spark):
    train = _train(spark)
    out = sampling.smote(train, FEATURES, seed=50, k=5).where("synthetic").collect()
    pos = {r.row_key: np.array([r[f] for f in FEATURES])
           for r in train.where("redemption_status = 1").collect()}
    keys = list(pos)
    pts = np.array([pos[k] for k in keys])
    scaled = (pts - pts.min(0)) / (pts.max(0) - pts.min(0))
    idx = {k: i for i, k in enumerate(keys)}
    for r in out:
        i = idx[r.parent_key]
        d = np.sqrt(((scaled - scaled[i]) ** 2).sum(1))
        d[i] = np.inf
        fifth = np.sort(d)[4]
        assert d[idx[r.partner_key]] <= fifth + 1e-12


def test_neighbours_are_exact_across_blocks(spark):
    rng = np.random.default_rng(3)
    at = np.round(rng.uniform(0, 1, (90, 2)), 1)  # many equal points and equal distances
    keys = [f"p{i}" for i in range(len(at))]
    points = spark.createDataFrame([(k, *map(float, p)) for k, p in zip(keys, at)], "key string, a double, b double")
    expected = set()
    for i, k in enumerate(keys):
        dist = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        near = sorted((dist[j], keys[j]) for j in range(len(at)) if j != i)[:5]
        expected |= {(k, other, rank) for rank, (_, other) in enumerate(near, 1)}
    for block_rows in (4096, 12, 1):  # one block, several, and some without rows
        found = sampling._nearest_neighbours(points, ["a", "b"], 5, block_rows)
        assert {(r.key, r.nb_key, r.nb_rank) for r in found.collect()} == expected


def test_smote_same_seed_same_rows_any_partitioning(spark):
    train = _train(spark)
    a = sampling.smote(train, FEATURES, seed=50).orderBy("row_key").collect()
    b = sampling.smote(train.repartition(7), FEATURES, seed=50).orderBy("row_key").collect()
    assert a == b
    c = sampling.smote(train, FEATURES, seed=51).orderBy("row_key").collect()
    assert a != c


def test_smote_single_minority_row(spark):
    train = _train(spark, n_pos=1).where("row_key != 'p_dup'")
    out = sampling.smote(train, FEATURES, seed=50)
    assert _counts(out) == {1: (3, 2), 0: (4, 0)}


def test_rose_size_balance_and_means(spark):
    train = _train(spark, n_pos=200, n_neg=800)
    n = train.count()
    out = sampling.rose(train, FEATURES, seed=50)
    rows = {r.redemption_status: r for r in out.groupBy("redemption_status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("a").alias("mean_a"),
        F.stddev("a").alias("sd_a")).collect()}
    assert rows[0].n + rows[1].n == n
    assert abs(rows[1].n - n / 2) <= 4 * np.sqrt(n) / 2
    src = {r.redemption_status: r for r in train.groupBy("redemption_status").agg(
        F.avg("a").alias("m"), F.stddev("a").alias("s")).collect()}
    for c in (0, 1):
        se = src[c].s * np.sqrt(1 + 0.5) / np.sqrt(rows[c].n)
        assert abs(rows[c].mean_a - src[c].m) <= 4 * se
    # Same draws whatever the partitioning; only the last bits of the class
    # deviations may differ with the order in which partial sums merge.
    again = sampling.rose(train.repartition(3), FEATURES, seed=50)
    a, b = sorted(out.collect()), sorted(again.collect())
    assert [(r.row_key, r.redemption_status) for r in a] == \
        [(r.row_key, r.redemption_status) for r in b]
    for x, y in zip(a, b):
        assert all(x[f] == pytest.approx(y[f], rel=1e-9, abs=1e-12) for f in FEATURES)
