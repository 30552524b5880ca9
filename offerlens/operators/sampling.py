"""Class rebalancing of a training set: SMOTE and ROSE.

Both draw their randomness from hashes of row keys and a seed, so the same
seed gives the same rebalanced set on any cluster layout.  Rows carry a
string ``row_key`` that stays unique after rebalancing (originals, synthetic
rows and repeated draws each get their own), for later fold assignment.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.ordered import keyed_index
from offerlens.functions.random import standard_normal, uniform

# Rows per block in the exact neighbour search: each task compares one block
# of query rows with one block of reference rows, some query rows at a time.
NEIGHBOUR_BLOCK_ROWS = 4096
NEIGHBOUR_SLICE_ROWS = 256


def _nearest_neighbours(points: DataFrame, features: list[str], k: int,
                        block_rows: int = NEIGHBOUR_BLOCK_ROWS) -> DataFrame:
    """Exact k nearest neighbours (Euclidean) of every point among the others.

    Points are hashed into B blocks of about ``block_rows``; every pair of
    blocks is one task that computes distances with NumPy and keeps each query
    row's k closest references, ties to the smaller key.  Every row thus
    travels to B tasks as a query and B tasks as a reference, no task holds
    more than two blocks, and equal points never add rows.  The k best over
    all blocks are kept per row.  Returns (key, nb_key, dist, nb_rank).
    """
    n = points.count()
    blocks = max(1, math.ceil(n / block_rows))
    # An int like the numbers in ``others``: the two sides only meet if their keys have one type.
    tagged = points.select("key", *features,
                           F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("blk"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = tagged.select("*", F.col("blk").alias("q_blk"), F.explode(others).alias("r_blk"))
    refs = tagged.select("*", F.explode(others).alias("q_blk"), F.col("blk").alias("r_blk"))

    def block_knn(q: pa.Table, r: pa.Table) -> pa.Table:
        r = r.sort_by("key")
        qx, rx = (np.column_stack([t[f].to_numpy() for f in features]) for t in (q, r))
        keys = pc.unique(r["key"])
        q_id, r_id = (pc.fill_null(pc.index_in(t["key"], keys), -1).to_numpy() for t in (q, r))
        take = min(k, len(rx))
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(0, len(qx) if take else 0, NEIGHBOUR_SLICE_ROWS):
            part = qx[start:start + NEIGHBOUR_SLICE_ROWS]
            d2 = (part ** 2).sum(1)[:, None] + (rx ** 2).sum(1)[None, :] - 2 * part @ rx.T
            d2 = np.maximum(d2, 0.0)
            d2[q_id[start:start + len(part), None] == r_id[None, :]] = np.inf
            kth = np.partition(d2, take - 1, axis=1)[:, take - 1]
            # Take every reference within the k-th distance (ties included, with a
            # margin for rounding), then recompute those distances term by term so
            # that they do not depend on how rows were grouped into blocks.
            near = (d2 <= kth[:, None] * (1 + 1e-9) + 1e-12) & np.isfinite(d2)
            rows, cols = np.nonzero(near)
            dist = np.sqrt(((part[rows] - rx[cols]) ** 2).sum(axis=1))
            order = np.lexsort((cols, dist, rows))  # references stand in the order of their keys
            first = np.concatenate([[0], np.cumsum(near.sum(axis=1))[:-1]])
            best = order[np.arange(len(order)) - first[rows] < k]
            found.append((start + rows[best], cols[best], dist[best]))
        rows, cols, dist = (np.concatenate(c) for c in zip(*found))
        return pa.table({"key": q["key"].take(pa.array(rows)), "nb_key": r["key"].take(pa.array(cols)), "dist": dist})

    cands = (queries.groupBy("q_blk", "r_blk")
             .cogroup(refs.groupBy("q_blk", "r_blk"))
             .applyInArrow(block_knn, "key string, nb_key string, dist double"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("dist", "nb_key"))
    return cands.withColumn("nb_rank", rank).where(F.col("nb_rank") <= k)


def smote(train: DataFrame, features: list[str], label: str = "redemption_status",
          minority: int = 1, k: int = 5, over: int = 2, under: int = 2, seed: int = 50,
          key: str = "row_key") -> DataFrame:
    """SMOTE: keep the m minority rows, add ``over`` synthetic rows per minority row
    and draw ``under`` majority rows per synthetic row with replacement.

    Each synthetic row lies on the segment between its parent and one of the
    parent's k nearest minority neighbours, at one uniform gap for all
    features; distances use features scaled by their minority range.  With
    the defaults the result is 3m minority to 4m majority rows.  Adds the
    boolean column ``synthetic`` and, for synthetic rows, the keys of the two
    rows it lies between (``parent_key``, ``partner_key``).
    """
    train = _as_double(train, key, label, features)
    minor = train.where(F.col(label) == minority)
    major = train.where(F.col(label) != minority)
    ranges = minor.agg(*[a for f in features for a in (
        F.min(F.col(f).cast("double")).alias(f"{f}__lo"),
        (F.max(F.col(f).cast("double")) - F.min(F.col(f).cast("double"))).alias(f"{f}__r"))]
    ).first()
    scaled = minor.select(F.col(key).alias("key"), *(
        ((F.col(f) - F.lit(ranges[f"{f}__lo"] or 0.0)) /
         F.lit(ranges[f"{f}__r"] if ranges[f"{f}__r"] else 1.0)).alias(f) for f in features))
    nbs = _nearest_neighbours(scaled, features, k)
    # One row per point with its k neighbours, nearest first.
    near = nbs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("nb_rank", "nb_key"))).alias("near"))
    place = F.floor(uniform(F.lit(seed), "key", "draw", F.lit(1)) * F.size("near")).cast("int")
    picked = (minor.select(F.col(key).alias("key"))
              .select("key", F.explode(F.sequence(F.lit(1), F.lit(over))).alias("draw"))
              .join(near, "key", "left")
              .withColumn("gap", uniform(F.lit(seed), "key", "draw", F.lit(2)))
              .withColumn("nb_key", F.coalesce(F.get("near.nb_key", place), "key")))
    parent = minor.select(F.col(key).alias("key"), *(F.col(f).alias(f"p_{f}") for f in features))
    partner = minor.select(F.col(key).alias("nb_key"),
                           *(F.col(f).alias(f"n_{f}") for f in features))
    synth = (picked.join(parent, "key").join(partner, "nb_key").select(
        F.concat(F.lit("s:"), F.col("key"), F.lit(":"), F.col("draw")).alias(key),
        F.lit(minority).cast(train.schema[label].dataType).alias(label),
        *((F.col(f"p_{f}") + F.col("gap") * (F.col(f"n_{f}") - F.col(f"p_{f}")))
          .alias(f) for f in features),
        F.col("key").alias("parent_key"), F.col("nb_key").alias("partner_key")))
    m = minor.count()
    n_major_draws = under * over * m
    indexed = keyed_index(major, key)
    n_major = major.count()
    spark = train.sparkSession
    if n_major and n_major_draws:
        picks = (spark.range(n_major_draws).select(
            F.col("id").alias("draw"),
            F.floor(uniform(F.lit(seed), F.col("id"), F.lit(3)) * F.lit(n_major)).alias("idx"))
            .join(indexed, "idx")
            .select(F.concat(F.lit("d:"), F.col("draw")).alias(key), label, *features))
    else:
        picks = major.limit(0)
    no_parent = {"parent_key": F.lit(None).cast("string"),
                 "partner_key": F.lit(None).cast("string")}
    return (minor.withColumns({"synthetic": F.lit(False), **no_parent})
            .unionByName(synth.withColumn("synthetic", F.lit(True)))
            .unionByName(picks.withColumns({"synthetic": F.lit(False), **no_parent})))


def rose(train: DataFrame, features: list[str], label: str = "redemption_status",
         minority: int = 1, p_minority: float = 0.5, seed: int = 50, n: int | None = None,
         key: str = "row_key") -> DataFrame:
    """ROSE: a smoothed bootstrap of n wholly synthetic rows (n defaults to the input size).

    Each row picks the minority class with probability ``p_minority``, then a
    row of that class uniformly, and adds Gaussian noise per feature with
    standard deviation (4/((d+2) n_c))^(1/(d+4)) times the class's sample
    standard deviation, for d features and class size n_c.
    """
    spark = train.sparkSession
    data = (_as_double(train, key, label, features)
            .withColumn("_cls", (F.col(label) == minority).cast("int")))
    d = len(features)
    stats = data.groupBy("_cls").agg(
        F.count(F.lit(1)).alias("n_c"),
        *(F.stddev_samp(F.col(f).cast("double")).alias(f"sd_{f}") for f in features))
    by_class = {r["_cls"]: r for r in stats.collect()}
    total = n if n is not None else sum(r["n_c"] for r in by_class.values())
    indexed = keyed_index(data, key, ["_cls"])
    sizes = spark.createDataFrame(
        [(c, int(r["n_c"]), *((r[f"sd_{f}"] or 0.0) *
                              (4.0 / ((d + 2) * r["n_c"])) ** (1.0 / (d + 4)) for f in features))
         for c, r in by_class.items()],
        ["_cls", "n_c", *(f"h_{f}" for f in features)])
    has = set(by_class)
    choose = uniform(F.lit(seed), F.col("id"), F.lit(1)) < F.lit(p_minority)
    if has == {0}:
        cls = F.lit(0)
    elif has == {1}:
        cls = F.lit(1)
    else:
        cls = choose.cast("int")
    draws = (spark.range(total).select(F.col("id").alias("draw"), cls.alias("_cls"))
             .join(F.broadcast(sizes), "_cls")
             .withColumn("idx", F.floor(uniform(F.lit(seed), F.col("draw"), F.lit(2))
                                        * F.col("n_c"))))
    joined = draws.join(indexed.drop(key, label), ["_cls", "idx"])
    return joined.select(
        F.concat(F.lit("r:"), F.col("draw")).alias(key),
        F.when(F.col("_cls") == 1, F.lit(minority)).otherwise(F.lit(1 - minority))
        .cast(train.schema[label].dataType).alias(label),
        *((F.col(f) + F.col(f"h_{f}") *
           standard_normal(F.lit(seed), F.col("draw"), F.lit(10 + j))).alias(f)
          for j, f in enumerate(features)))


def _as_double(df: DataFrame, key: str, label: str, features: list[str]) -> DataFrame:
    """The key, the label and the features as doubles (synthetic values are fractional)."""
    return df.select(F.col(key).cast("string").alias(key), label,
                     *(F.col(f).cast("double").alias(f) for f in features))
