"""Running totals over a global order without funnelling all rows into one task.

A window ordered over a whole table runs in a single task.  Here rows are
cut into buckets of consecutive values of the leading order column, with
bucket edges taken from approximate quantiles (a bounded list computed
once), so the bucket of a row depends on its value alone.  Each bucket
computes its own running totals, and a small table of bucket totals (one
row per bucket and group) supplies the offset each bucket starts from.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * n_buckets)))) if probs else []
    splits = [float("-inf"), *[e for e in edges if e not in (float("-inf"), float("inf"))],
              float("inf")]
    if len(splits) == 2:  # one bucket asked for, or no values: nothing to split
        return df.withColumn("_bucket", F.lit(0.0))
    out = df.withColumn("_bucket_in", F.col(column).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_in", outputCol="_bucket").transform(out)
    return out.drop("_bucket_in")


def running_totals(df: DataFrame, order_col: str | list[str], value_cols: list[str],
                   group_cols: list[str] | None = None, descending: bool = False,
                   n_buckets: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered by ``order_col`` (one column or several; the first must
    be numeric and non-null) within each group of ``group_cols``, which should
    be few-valued.  The order must be unique within a group (aggregate ties
    first).  ``n_buckets`` defaults to the session's shuffle partition count.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    bucketed = _bucketed(df, order_cols[0], n_buckets)
    totals = bucketed.groupBy("_bucket", *group_cols).agg(
        *(F.sum(v).alias(f"_tot_{v}") for v in value_cols))
    before = (Window.partitionBy(*group_cols).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_bucket", *group_cols, *(
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
        for v in value_cols))
    within = (Window.partitionBy("_bucket", *group_cols).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select("*", *(F.sum(v).over(within).alias(f"_loc_{v}")
                                   for v in value_cols))
    # One row per bucket and group: bounded by the bucket count times the groups.
    joined = local.join(F.broadcast(offsets), ["_bucket", *group_cols])
    return joined.select(
        *df.columns,
        *((F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in value_cols))


def dense_index(df: DataFrame, order: list[str], group_cols: list[str] | None = None,
                name: str = "idx") -> DataFrame:
    """Add a 0-based position of each row within its group, in the given order.

    The first order column must be numeric; the order must be unique within
    a group.
    """
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(counted, order, ["_one"], group_cols)
    return out.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")


def keyed_index(df: DataFrame, key: str, group_cols: list[str] | None = None,
                name: str = "idx") -> DataFrame:
    """Add a 0-based position of each row within its group, ordered by a hash of ``key``.

    The hash spreads rows evenly over buckets whatever the key's own
    distribution; the key must be unique within a group.
    """
    hashed = df.withColumn("_h", F.xxhash64(key))
    return dense_index(hashed, ["_h", key], group_cols, name).drop("_h")
