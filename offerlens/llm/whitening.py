"""Whitening of embeddings from their distinct quantised vectors.

Equal vectors are grouped first, with the number of their copies.  Sums, the
covariance and the whitened coordinates are then computed once per distinct
vector, which counts as often as its weight says, and the coordinates join
back to the rows.  Only sums over vectors reach the driver: their size depends
on the number of dimensions, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import stored, table

STEPS = 256  # quantisation steps per unit
LARGEST = 65536.0  # entries from here on count as not finite
COMPONENTS = 4
COMMON = 1000  # a vector with more than 1 / COMMON of all rows is joined by broadcast


@dataclass
class Fit:
    """Whitening of the vectors of one length."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # one column per component, divided by the root of its eigenvalue
    explained: list[float | None]


def quantised(embedding: Column | str) -> Column:
    """floor(256 * entry) of each entry; null for vectors that are null or hold null or non-finite entries."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS).cast("int")))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Batches whose column ``x`` has vectors of one length, as a matrix."""
    for batch in batches:
        lengths = np.diff(batch["x"].offsets.to_numpy())
        for dim in np.unique(lengths).tolist():
            part = batch.take(pa.array(np.flatnonzero(lengths == dim)))
            yield part, dim, part["x"].flatten().to_numpy().astype(np.int64).reshape(-1, dim)


def _sums(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By length: the weight of all vectors, then the weighted sum of each dimension; exact."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part, dim, x in _matrices(batches):
            weight = part["weight"].to_numpy()
            total[dim] = total.get(dim, 0) + np.concatenate(([weight.sum()], weight @ x))
        if total:
            yield pa.RecordBatch.from_pydict({"dim": pa.array(list(total), pa.int32()),
                                              "sums": pa.array([s.tolist() for s in total.values()],
                                                               pa.list_(pa.int64()))})

    rows = (vectors.select("x", "weight").mapInArrow(add, "dim int, sums array<long>")
            .select("dim", F.posexplode("sums").alias("at", "value"))
            .groupBy("dim", "at").agg(F.sum("value").alias("value")).collect())
    out = {dim: np.zeros(dim + 1, np.int64) for dim in {r.dim for r in rows}}
    for r in rows:
        out[r.dim][r["at"]] = r.value
    return out


def _covariances(vectors: DataFrame, sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """By length: the weighted covariance, from vectors centred before they are multiplied."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part, dim, x in _matrices(batches):
            centred = x - sums[dim][1:] / sums[dim][0]
            total[dim] = total.get(dim, 0) + (centred * part["weight"].to_numpy()[:, None]).T @ centred
        for dim, product in total.items():
            yield pa.RecordBatch.from_pydict({"dim": pa.array([dim] * dim, pa.int32()),
                                              "line": pa.array(range(dim), pa.int32()),
                                              "products": pa.array(list(product), pa.list_(pa.float64()))})

    def merge(lines: pa.Table) -> pa.Table:
        products = lines["products"].combine_chunks().flatten().to_numpy().reshape(lines.num_rows, -1)
        return lines.slice(0, 1).set_column(2, "products", pa.array([products.sum(axis=0)], pa.list_(pa.float64())))

    lines = "dim int, line int, products array<double>"
    rows = (vectors.select("x", "weight").mapInArrow(multiply, lines)
            .groupBy("dim", "line").applyInArrow(merge, lines).collect())
    out = {dim: np.zeros((dim, dim)) for dim in {r.dim for r in rows}}
    for r in rows:
        out[r.dim][r.line] = r.products
    return {dim: (v + v.T) / 2 / sums[dim][0] for dim, v in out.items()}


def _fit(sums: np.ndarray, covariance: np.ndarray, components: int) -> Fit:
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    spread = values > max(float(values[0]), 0.0) * len(covariance) * np.finfo(float).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = np.where(spread, axes / np.sqrt(values), np.nan)
    return Fit(int(sums[0]), sums[1:], axes, [float(v) / total if total > 0 else None for v in values])


def _deviations(x: np.ndarray, fit: Fit) -> pa.Array:
    """Sum over dimensions of (n * x - sum)**2, exact at any size."""
    apart = fit.n * x - fit.sums
    if not apart.size or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(d)) for d in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding) and leading principal component.

    Vectors are quantised to whole steps of 1/256.  The fit takes each distinct
    quantised vector once, or as often as it occurs with ``weigh_copies``.
    Returns vec_id, component (from 1, by falling eigenvalue), n (the weight of
    the fit), deviation (the exact sum of (n * x - sum)**2 over dimensions, a
    decimal), whitened (the centred vector on the component, over the root of
    its eigenvalue), explained (the eigenvalue's share of the trace) and
    identity_error (largest absolute entry of the whitened vectors' covariance
    minus the identity).

    Rows whose vector is null, or holds null or non-finite entries or ones of
    65,536 and more, are left out.  Vectors of each length are fitted by
    themselves, and have no more components than dimensions, so an empty vector
    has no row.  Along a component without spread ``whitened`` is null, and
    ``explained`` too if nothing spreads.  Repeated rows each get their rows,
    an empty table gives none, and other columns are ignored.
    """
    rows = vectors.select("vec_id", quantised("embedding").alias("x")).where("size(x) > 0")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies")))
    weighted = distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    sums = _sums(weighted)
    fits = {dim: _fit(sums[dim], v, components) for dim, v in _covariances(weighted, sums).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, dim, x in _matrices(batches):
            if dim not in fits:
                continue
            fit = fits[dim]
            white = (x - fit.sums / fit.n) @ fit.axes
            k = white.shape[1]
            flat = pa.array(white.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [part["x"], part["copies"], part["weight"], pa.array(np.full(len(x), dim, np.int32)),
                 pa.array(np.full(len(x), fit.n)), _deviations(x, fit),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), flat),
                 pa.array([fit.explained] * len(x), pa.list_(pa.float64()))],
                names=["x", "copies", "weight", "dim", "n", "deviation", "whitened", "explained"])

    white = stored(weighted.mapInArrow(
        project, "x array<int>, copies long, weight long, dim int, n long, deviation decimal(38,0), "
                 "whitened array<double>, explained array<double>"))
    # One row per length of vector, which is as many as there are fits on the driver.
    white = white.join(F.broadcast(_identity_errors(white, components)), "dim").drop("dim", "weight")
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") * COMMON > total  # true of fewer than COMMON vectors
    hot = F.broadcast(white.where(common))
    found = (rows.join(hot, "x")
             .unionByName(rows.join(hot.select("x"), "x", "left_anti").join(white.where(~common), "x")))
    return (found.select("vec_id", "n", "deviation", "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "values"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "values.whitened",
                    "values.explained", "identity_error"))


def _identity_errors(white: DataFrame, components: int) -> DataFrame:
    """(dim, identity_error): how far the covariance of the whitened vectors is from the identity."""
    def mean(value: Column) -> Column:
        return F.sum(value * F.col("weight")) / F.sum("weight")

    values = [F.get("whitened", F.lit(i)) for i in range(components)]
    means = white.groupBy("dim").agg(F.array(*map(mean, values)).alias("means"))
    centred = [v - F.col("means")[i] for i, v in enumerate(values)]
    errors = [F.abs(mean(centred[i] * centred[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return (white.join(F.broadcast(means), "dim").groupBy("dim")
            .agg(F.array_max(F.array(*errors)).alias("identity_error")))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding.

    ``deviation`` is null where it does not fit a long.
    """
    return (whiten(table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
