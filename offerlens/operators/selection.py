"""Feature screening: near-constant columns and pairwise correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the non-null cells of the given numeric columns."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns))
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def near_zero_variance(df: DataFrame, columns: list[str], freq_cut: float = 19.0,
                       unique_cut: float = 10.0) -> DataFrame:
    """Flag columns that are constant or nearly constant.

    Over non-null values: n_distinct; freq_ratio, the count of the most
    frequent value over that of the second (null with one value); pct_unique,
    100 n_distinct over the non-null count.  zero_var when at most one value;
    near_zero when zero_var, or freq_ratio > freq_cut and pct_unique <=
    unique_cut.  The two largest counts come from two aggregations over the
    per-value counts rather than a sort of them.
    """
    counts = _values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("k"))
    top = counts.groupBy("column_name").agg(
        F.max("k").alias("top"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum("k").alias("n_present"))
    second = counts.join(top, "column_name").groupBy("column_name").agg(
        F.first("top").alias("top"), F.first("n_distinct").alias("n_distinct"),
        F.first("n_present").alias("n_present"),
        F.count_if(F.col("k") == F.col("top")).alias("n_at_top"),
        F.max(F.when(F.col("k") < F.col("top"), F.col("k"))).alias("below_top"))
    second_count = F.when(F.col("n_at_top") >= 2, F.col("top")).otherwise(F.col("below_top"))
    stats = second.select(
        "column_name", "n_distinct",
        F.when(F.col("n_distinct") >= 2, F.col("top") / second_count).alias("freq_ratio"),
        (100.0 * F.col("n_distinct") / F.col("n_present")).alias("pct_unique"))
    all_cols = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = all_cols.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        "freq_ratio", "pct_unique")
    zero = F.col("n_distinct") <= 1
    near = zero | ((F.col("freq_ratio") > freq_cut) & (F.col("pct_unique") <= unique_cut))
    return out.select("*", zero.alias("zero_var"), F.coalesce(near, F.lit(False)).alias("near_zero"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of columns, in one pass.

    col_a is the column listed first.  r is null when either column has a
    missing value anywhere or is constant; n_rows is the row count.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__miss") for c in columns]
    aggs += [F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd") for c in columns]
    # A constant column has no correlation, and dividing by its deviation must not fail.
    aggs += [F.try_divide(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")),
                          F.stddev_pop(F.col(a).cast("double")) * F.stddev_pop(F.col(b).cast("double"))
                          ).alias(f"{a}__{b}") for a, b in pairs]
    one = df.agg(*aggs)

    def ok(c):
        return (F.col(f"{c}__miss") == 0) & (F.col(f"{c}__sd") > 0)

    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.when(ok(a) & ok(b), F.col(f"{a}__{b}")).alias("r"))
               for a, b in pairs]
    return one.select(F.inline(F.array(*entries)), F.col("__n").alias("n_rows"))


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of columns over the rows that have both: (col_a, col_b, r, n_rows).

    Rows are summed by which columns they miss, so one pass serves all pairs.
    r is null where a column does not vary over the common rows.
    """
    means = df.agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in columns)).first()
    centred = {c: F.coalesce(F.col(c).cast("double") - F.lit(means[c]), F.lit(0.0)) for c in columns}
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    place = {pair: at for at, pair in enumerate(pairs)}
    sums = df.groupBy(F.array(*(F.col(c).isNotNull() for c in columns)).alias("present")).agg(
        F.count("*").alias("n"), F.array(*(F.sum(centred[c]) for c in columns)).alias("s"),
        F.array(*(F.sum(centred[columns[i]] * centred[columns[j]]) for i, j in pairs)).alias("q"))
    parts = [F.struct(
        F.lit(place[i, j]).alias("pair"), (F.col("present")[i] & F.col("present")[j]).alias("both"),
        F.col("s")[i].alias("sa"), F.col("s")[j].alias("sb"), F.col("q")[place[i, i]].alias("qa"),
        F.col("q")[place[j, j]].alias("qb"), F.col("q")[place[i, j]].alias("qab")) for i, j in pairs if i < j]
    total = (sums.select("n", F.inline(F.array(*parts))).where("both").groupBy("pair")
             .agg(*(F.sum(c).alias(c) for c in ("n", "sa", "sb", "qa", "qb", "qab"))))
    names = df.sparkSession.createDataFrame(
        [(place[i, j], columns[i], columns[j], *(1e-18 * (1 + (means[columns[k]] or 0.0) ** 2) for k in (i, j)))
         for i, j in pairs if i < j], "pair int, col_a string, col_b string, flat_a double, flat_b double")
    var_a, var_b = (F.col(q) / F.col("n") - (F.col(s) / F.col("n")) ** 2 for q, s in (("qa", "sa"), ("qb", "sb")))
    joint = F.col("qab") / F.col("n") - F.col("sa") / F.col("n") * F.col("sb") / F.col("n")
    varies = (var_a > F.col("flat_a")) & (var_b > F.col("flat_b"))  # more than rounding
    return names.join(total, "pair", "left").select(
        "col_a", "col_b", F.when(varies, joint / F.sqrt(var_a * var_b)).alias("r"),
        F.coalesce("n", F.lit(0).cast("long")).alias("n_rows"))


def correlation_filter(matrix: DataFrame, columns: list[str], cutoff: float = 0.7,
                       keep: list[str] | None = None) -> list[str]:
    """Columns to drop so that no kept pair has |r| above the cutoff.

    Repeatedly, among pairs above the cutoff, the column with the larger mean
    absolute correlation is dropped, unless listed in ``keep``.  The matrix
    has one row per pair of columns, so it is small whatever the row count.
    """
    keep = set(keep or [])
    r = {}
    for row in matrix.collect():
        if row.r is not None:
            r[(row.col_a, row.col_b)] = r[(row.col_b, row.col_a)] = abs(row.r)
    alive = list(columns)
    dropped: list[str] = []
    while True:
        over = [(a, b) for i, a in enumerate(alive) for b in alive[i + 1:]
                if r.get((a, b), 0.0) > cutoff]
        if not over:
            return dropped

        def mean_abs(c):
            others = [r.get((c, o), 0.0) for o in alive if o != c]
            return sum(others) / len(others) if others else 0.0

        a, b = max(over, key=lambda p: r[p])
        choices = [c for c in (a, b) if c not in keep]
        if not choices:
            r[(a, b)] = r[(b, a)] = 0.0
            continue
        victim = max(choices, key=mean_abs)
        alive.remove(victim)
        dropped.append(victim)
