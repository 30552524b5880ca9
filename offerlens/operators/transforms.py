"""Box-Cox power transform followed by centring and scaling, as a Spark ML estimator.

Fitting takes two passes over the data whatever its size: one counts each
column's distinct values, from which every grid power is scored, and one more
gives the means and deviations.
The fitted powers, means and standard deviations are a few numbers per
column, stored as parameters, so the model saves and loads like any Spark ML
model and applies as plain column expressions.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid of candidate powers, in tenths: -2.0, -1.9, ..., 2.0.
GRID_TENTHS = tuple(range(-20, 21))
# A chosen power within this many tenths of 0 becomes the log, within this
# many tenths of 1 becomes no transform.
SNAP_TENTHS = 2


def power_transform(x: Column, lam: float | None) -> Column:
    """(x^lam - 1)/lam, ln x for lam 0, x unchanged for no power or lam 1."""
    if lam is None or (isinstance(lam, float) and math.isnan(lam)) or lam == 1:
        return x
    if lam == 0:
        return F.ln(x)
    return (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def choose_lambdas(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pick a Box-Cox power per column by profile likelihood over the grid.

    For each column's non-null values x (n of them): a column with a value
    <= 0 or fewer than three distinct values gets no power (null).  Otherwise
    each grid power L scores -n/2 ln var_pop(y_L) + (L - 1) sum ln x; the best
    wins, ties to the smaller L, then snaps to 0 or 1 when close.  Returns
    (column_name, lambda, n_used).
    """
    cells = df.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns))))
    # Each distinct value stands once, with its number of rows: everything below follows from these.
    values = cells.where("x is not null").groupBy("column_name", "x").agg(F.count("*").alias("w"))
    info = values.groupBy("column_name").agg(
        F.min("x").alias("min"), F.sum("w").alias("n"), F.count("*").alias("nd"),
        F.sum(F.when(F.col("x") > 0, F.col("w") * F.ln("x"))).alias("sumlog"))
    valid = (F.col("min") > 0) & (F.col("nd") >= 3)
    # One row per column.
    usable = F.broadcast(info.where(valid))

    def power(x: Column) -> Column:
        lam = F.col("k") / 10.0
        return F.when(F.col("k") == 0, F.ln(x)).otherwise((F.pow(x, lam) - 1) / lam)

    # Measured from the geometric mean's power, so that the squares stay small.
    apart = power(F.col("x")) - power(F.exp(F.col("sumlog") / F.col("n")))
    grid = F.array(*(F.lit(k) for k in GRID_TENTHS))
    moments = (values.join(usable, "column_name").select("*", F.explode(grid).alias("k"))
               .groupBy("column_name", "k", "n", "sumlog")
               .agg((F.sum(F.col("w") * apart) / F.first("n")).alias("mean"),
                    (F.sum(F.col("w") * apart * apart) / F.first("n")).alias("square")))
    scored = moments.withColumn("v", F.col("square") - F.col("mean") * F.col("mean")).where("v > 0").withColumn(
        "score", -F.col("n") / 2 * F.ln("v") + (F.col("k") / 10 - 1) * F.col("sumlog"))
    best = scored.groupBy("column_name").agg(F.max_by("k", F.struct(F.col("score"), -F.col("k"))).alias("k"))
    snapped = (F.when(F.abs(F.col("k")) <= SNAP_TENTHS, F.lit(0))
               .when(F.abs(F.col("k") - 10) <= SNAP_TENTHS, F.lit(10)).otherwise(F.col("k")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(info, "column_name", "left").join(best, "column_name", "left")
            .select("column_name", (snapped / 10.0).alias("lambda"),
                    F.coalesce("n", F.lit(0).cast("long")).alias("n_used")))


class _BoxCoxParams(HasInputCols):
    lambdas = Param(Params._dummy(), "lambdas", "fitted powers, NaN for none",
                    typeConverter=TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "means after the power transform",
                  typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "sample standard deviations, NaN for none",
                 typeConverter=TypeConverters.toListFloat)
    absCols = Param(Params._dummy(), "absCols", "columns made positive first",
                    typeConverter=TypeConverters.toListString)


class BoxCoxScaler(Estimator, _BoxCoxParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit per-column Box-Cox powers, then means and standard deviations.

    ``absCols`` are replaced by their absolute values before anything else.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, absCols=None):
        super().__init__()
        self._setDefault(absCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BoxCoxScalerModel":
        cols = self.getInputCols()
        prepared = _absolute(dataset, self.getOrDefault(self.absCols))
        lam_rows = {r.column_name: r["lambda"] for r in choose_lambdas(prepared, cols).collect()}
        lambdas = [float("nan") if lam_rows[c] is None else float(lam_rows[c]) for c in cols]
        moments = prepared.agg(*[a for c, lam in zip(cols, lambdas) for a in (
            F.avg(power_transform(F.col(c).cast("double"), lam)).alias(f"{c}__m"),
            F.stddev_samp(power_transform(F.col(c).cast("double"), lam)).alias(f"{c}__s"))])
        row = moments.first()
        nan = float("nan")
        means = [nan if row[f"{c}__m"] is None else float(row[f"{c}__m"]) for c in cols]
        stds = [nan if row[f"{c}__s"] is None else float(row[f"{c}__s"]) for c in cols]
        model = BoxCoxScalerModel(inputCols=cols, absCols=self.getOrDefault(self.absCols),
                                  lambdas=lambdas, means=means, stds=stds)
        return self._copyValues(model)


class BoxCoxScalerModel(Model, _BoxCoxParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted powers, then centres and scales; nulls stay null.

    A column with a zero or unknown standard deviation is only centred.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, absCols=None, lambdas=None, means=None, stds=None):
        super().__init__()
        self._setDefault(absCols=[])
        self._set(**self._input_kwargs)

    def parameters(self) -> list[tuple[str, float, float, float]]:
        """(column, lambda, mean, sd) per column, NaN meaning none."""
        return list(zip(self.getInputCols(), self.getOrDefault(self.lambdas),
                        self.getOrDefault(self.means), self.getOrDefault(self.stds)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = _absolute(dataset, self.getOrDefault(self.absCols))
        exprs = {}
        for c, lam, mean, sd in self.parameters():
            y = power_transform(F.col(c).cast("double"), None if math.isnan(lam) else lam)
            if not math.isnan(mean):
                y = y - F.lit(mean)
            if not math.isnan(sd) and sd > 0:
                y = y / F.lit(sd)
            exprs[c] = y
        return out.withColumns(exprs)


def _absolute(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.abs(F.col(c)) for c in cols}) if cols else df
