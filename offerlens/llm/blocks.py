"""Compare the members of groups with one another, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.joins import broadcast_if_small


def in_blocks(members: DataFrame, group: list[str], sizes: DataFrame, block: int) -> DataFrame:
    """Deal members to tasks so that every two of a group meet in one.

    ``sizes`` has the ``group`` columns and ``n``, for groups of more than
    ``block`` members at least.  Such a group is split into blocks by the hash
    of ``node``, and each pair of its blocks is a task of its own, so no task
    holds more than two blocks.  Adds ``low`` and ``high``, the pair of blocks,
    and ``own``, the member's block.  The result is sorted for ``group_runs``.
    """
    large = broadcast_if_small(sizes.where(F.col("n") > block).select(*group, "n"), 100_000)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / block).cast("int")
    dealt = (members.join(large, group, "left").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("n", "blocks", "other"))
    keys = [*group, "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys)


def group_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of adjacent rows with equal integer ``keys``, across batch borders."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch[k].to_numpy().astype(np.int64) for k in keys])
        begins = np.concatenate(([0], np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1,
                                 [batch.num_rows]))
        table = pa.Table.from_batches([batch])
        for at, to in zip(begins[:-1].tolist(), begins[1:].tolist()):
            key = tuple(columns[:, at])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(at, to - at))
            last = key
    if held:
        yield pa.concat_tables(held)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of n members reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root
