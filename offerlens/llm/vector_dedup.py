"""Near-duplicate vectors by rotated binary codes.

A vector's code is the signs of its coordinates after a random rotation, kept
with a correction factor that makes inner products estimated from it unbiased.
The estimate's confidence bound decides which pairs are computed exactly.
Candidates share a bucket of random hyperplanes in one of several tables, and
a pair counts in the first table where it meets, so links need no pair rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.blocks import group_runs, in_blocks, local_roots
from offerlens.llm.components import connected_components
from offerlens.llm.tables import stored, table

COSINE = 0.95
RECALL = 0.998  # of pairs right at the threshold; closer ones meet more surely
BUCKET = 64
BLOCK = 1024
CONFIDENCE = 3.0  # standard errors of an estimate


def rotation(dim: int, seed: int = 3) -> np.ndarray:
    """A random rotation of ``dim`` dimensions."""
    return np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))[0]


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotated vectors, codes of -1 and 1 over sqrt(dim), correction factors) of unit vectors."""
    turned = units @ rotation(units.shape[1]).T
    codes = np.where(turned >= 0, 1.0, -1.0) / math.sqrt(units.shape[1])
    return turned, codes, np.einsum("ij,ij->i", turned, codes)


def estimated_cosines(turned: np.ndarray, codes: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates from the row vector's code and the column vector itself, with each row's error bound."""
    bound = CONFIDENCE * np.sqrt((1 - factor**2) / factor**2 / max(codes.shape[1] - 1, 1))
    return codes @ turned.T / factor[:, None], bound


def _tables(n: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes per table, for buckets of about ``BUCKET`` vectors, and tables for the recall."""
    bits = min(max(round(math.log2(max(n, 1) / BUCKET)), 1), 24)
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - meet))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Equal vectors are compared once, as a class with a number of copies; they
    link with one another.  Null or empty vectors, zero vectors, and those with
    null or non-finite components link with nothing.  Vectors of different
    lengths do not link.  Repeated rows count as vectors of their own.
    """
    good = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .withColumn("node", F.when(good, F.xxhash64("embedding"))))
    classes = stored(rows.where("node is not null").groupBy("node")
                     .agg(F.first("embedding").alias("vector"), F.min("vec_id").alias("first_id"),
                          F.count("*").alias("copies")))
    bits, tables = _tables(classes.count(), cosine)

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for dim in np.unique(lengths).tolist():
                some = np.flatnonzero(lengths == dim)
                part = batch.take(pa.array(some))
                units = part["vector"].flatten().to_numpy().reshape(-1, dim)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                planes = np.random.default_rng([5, dim]).standard_normal((dim, tables * bits))
                sides = (units @ planes >= 0).reshape(len(some), tables, bits)
                keys = (sides @ (1 << np.arange(bits))).astype(np.int64) + (dim << 32)
                flat = pa.array(keys.ravel())
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * tables, pa.int32()), flat)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), t, np.int32)), flat.take(pa.array(np.arange(len(some)) * tables + t)),
                         part["node"], part["copies"], keys, part["vector"]],
                        names=["place", "bucket", "node", "copies", "keys", "vector"])

    members = classes.select("node", "copies", "vector").mapInArrow(
        bucketed, "place int, bucket long, node long, copies long, keys array<long>, vector array<double>")
    sizes = members.groupBy("place", "bucket").agg(F.count("*").alias("n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_runs(batches, ["place", "bucket", "low", "high"]):
            m = group.num_rows
            if m < 2:
                continue
            group = group.combine_chunks()
            flat = group["vector"].combine_chunks().flatten().to_numpy().reshape(m, -1)
            flat = flat / np.abs(flat).max(axis=1, keepdims=True)
            units = flat / np.linalg.norm(flat, axis=1, keepdims=True)
            likely, bound = estimated_cosines(*binary_codes(units))
            a, b = np.nonzero(likely + bound[:, None] >= cosine)
            a, b = np.minimum(a, b), np.maximum(a, b)
            a, b = np.divmod(np.unique(a * m + b), m)
            own, low, high = (group[c].to_numpy() for c in ("own", "low", "high"))
            keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(m, -1)[:, :int(group["place"][0].as_py())]
            new = (a < b) & ((own[a] != own[b]) | (low[0] == high[0]))
            a, b = a[new], b[new]
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
            a, b = a[exact], b[exact]
            first = ~(keys[a] == keys[b]).any(axis=1)
            a, b = a[first], b[first]
            if not len(a):
                continue
            node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            links = np.bincount(a, copies[b], m) + np.bincount(b, copies[a], m)
            root = local_roots(m, a, b)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some].astype(np.int64))],
                names=["node", "root", "links"])

    found = stored(in_blocks(members, ["place", "bucket"], sizes, BLOCK)
                   .mapInArrow(compare, "node long, root long, links long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = stored(classes.drop("vector").join(links, "node", "left").join(components, "node", "left")
                      .withColumn("root", F.coalesce("root", "node")))
    lowest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = labelled.join(lowest, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (rows.select("vec_id", "node").join(result, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return link_vectors(table(spark, data_dir, "embeddings"))
