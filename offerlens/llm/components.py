"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-loops do not matter.  Returns (node, root).  Alternates two steps
    until nothing changes: link larger neighbours to a node's smallest
    neighbour, then smaller ones.  The number of rounds grows with the
    logarithm of the longest chain, each round is two aggregations and two
    joins, and no node's neighbours are ever gathered in one row, so a node
    with very many edges is safe.
    """
    linked = stored(edges.where("a <> b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(linked)
    for _ in range(max_rounds):
        both = linked.unionAll(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        floor = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(floor, "a")
                   .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("low").alias("b")).where("a <> b").distinct())
        linked = stored(smaller)
        before, state = state, _fingerprint(linked)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (linked.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root")
            .unionAll(linked.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
