"""Profiling of the raw tables: shapes, missing values, levels, distinct counts, quantiles.

Each statistic over many columns is one aggregation pass per table, with one
expression per column, reshaped to long form afterwards; no job runs per
column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from offerlens.functions.exprs import n_distinct_with_null
from offerlens.functions.ordered import running_totals
from offerlens.sources.tables import RAW_SCHEMAS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long(one_row: DataFrame, fields: dict[str, list]) -> DataFrame:
    """One-row aggregate with columns ``<col>__<stat>`` to one row per column.

    ``fields`` maps each source column to the list of (output name, aggregate
    column name) pairs.
    """
    entries = [F.struct(F.lit(col).alias("column_name"),
                        *(F.col(src).alias(name) for name, src in pairs))
               for col, pairs in fields.items()]
    return one_row.select(F.inline(F.array(*entries)))


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): its position, stored type and the table's row count."""
    frames = []
    for name, df in tables.items():
        cols = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.lit(f.dataType.simpleString()).alias("data_type"))
                for i, f in enumerate(df.schema.fields)]
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.inline(F.array(*cols)),
                              "row_count"))
    return _union_all(frames).select("table_name", "column_name", "position", "data_type",
                                     "row_count")


def missing_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing count and percentage per column of every table, one pass per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__n")] + [
            F.count_if(F.col(c).isNull()).alias(f"{c}__miss") for c in df.columns]
        one = df.agg(*aggs)
        long = _long(one, {c: [("n_missing", f"{c}__miss"), ("n_rows", "__n")]
                           for c in df.columns})
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "n_missing",
            F.when(F.col("n_rows") > 0, 100.0 * F.col("n_missing") / F.col("n_rows"))
            .otherwise(F.lit(0.0)).alias("pct_missing")))
    return _union_all(frames)


def missing_total(tables: dict[str, DataFrame]) -> DataFrame:
    """Total missing cells, rows and columns per table, one pass per table."""
    frames = []
    for name, df in tables.items():
        cells = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("long"))
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows"), cells.alias("missing_cells"))
                      .select(F.lit(name).alias("table_name"), "n_rows",
                              F.lit(len(df.columns)).alias("n_columns"), "missing_cells"))
    return _union_all(frames)


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows per combination of missing columns (names in schema order, comma-joined)."""
    pattern = F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns))
    counts = df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("n_rows"))
    # At most 2^columns patterns exist, so the total over them is a small window.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("missing_columns", "n_rows", (F.col("n_rows") / total).alias("share"))


def category_level_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per stored value of every text column, null a level of its own."""
    frames, totals = [], []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        totals.append(df.agg(F.count(F.lit(1)).alias("n_total"))
                      .select(F.lit(name).alias("table_name"), "n_total"))
        if not text_cols:
            continue
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in text_cols))
        frames.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs))
                      .groupBy("table_name", "column_name", "value")
                      .agg(F.count(F.lit(1)).alias("n_rows")))
    # One row per table: a bounded side for the broadcast.
    sizes = F.broadcast(_union_all(totals))
    return (_union_all(frames).join(sizes, "table_name")
            .select("table_name", "column_name", "value", "n_rows",
                    (F.col("n_rows") / F.col("n_total")).alias("share")))


def distinct_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct values per column, null counting as one value if present."""
    frames = []
    for name, df in tables.items():
        one = df.agg(*(n_distinct_with_null(c).alias(f"{c}__nd") for c in df.columns))
        frames.append(_long(one, {c: [("n_distinct", f"{c}__nd")] for c in df.columns})
                      .select(F.lit(name).alias("table_name"), "column_name", "n_distinct"))
    return _union_all(frames)


# log2 of the number of buckets of the HyperLogLog sketches: a relative
# standard error of about 0.8%, so a 5% error bound sits beyond six sigma.
HLL_LG_K = 14


def approx_distinct(c: str, dtype=None):
    """Approximate distinct non-null values of a column with a mergeable HLL sketch.

    For small sets the sketch keeps exact hashed values, so counts up to a
    few hundred come out exact; beyond that it switches to a fixed-size
    register array.  Values other than integers and text are sketched by their
    text form, which is one-to-one for decimals of a fixed scale and dates.
    """
    col = F.col(c)
    if dtype is not None and not isinstance(dtype, (IntegralType, StringType)):
        col = col.cast("string")
    elif isinstance(dtype, IntegralType):
        col = col.cast("long")
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def distinct_value_counts_approx(tables: dict[str, DataFrame]) -> DataFrame:
    """Approximate distinct values per column from HLL sketches, null counting as one."""
    frames = []
    for name, df in tables.items():
        one = df.agg(*((approx_distinct(f.name, f.dataType)
                        + F.max(F.col(f.name).isNull().cast("long"))).alias(f"{f.name}__nd")
                       for f in df.schema.fields))
        frames.append(_long(one, {c: [("n_distinct", f"{c}__nd")] for c in df.columns})
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("n_distinct").cast("long")))
    return _union_all(frames)


QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def column_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact minimum, quartiles, mean, maximum and missing count per numeric column.

    Quartiles interpolate linearly between order statistics at position
    1 + p(n - 1).  Values are first counted per distinct value; running counts
    over the sorted distinct values (computed per range partition, see
    :func:`running_totals`) locate the order statistics, so no task holds a
    whole column.
    """
    columns = columns or numeric_columns(df)
    basic = df.agg(*[agg for c in columns for agg in (
        F.min(F.col(c).cast("double")).alias(f"{c}__min"),
        F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        (F.sum(c).cast("double") / F.count(c)).alias(f"{c}__mean"),
        F.count(c).alias(f"{c}__n"),
        F.count_if(F.col(c).isNull()).alias(f"{c}__miss"))])
    stats = _long(basic, {c: [(s, f"{c}__{s}") for s in ("min", "max", "mean", "n", "miss")]
                          for c in columns})
    values = df.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns)))).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    cum = running_totals(counts, "value", ["k"], group_cols=["column_name"])
    # Ranks needed per column: floor and ceiling of 1 + p(n - 1) for each quartile.
    targets = stats.select("column_name", "n", F.inline(F.array(*(
        F.struct(F.lit(p).alias("p"), (1 + p * (F.col("n") - 1)).alias("pos"))
        for p in QUARTILES)))).where(F.col("n") > 0)
    ranks = targets.select("column_name", "p", "pos", F.explode(F.array(
        F.floor("pos"), F.ceil("pos"))).alias("rank")).distinct()
    # Each target rank falls in the distinct value whose running count first reaches it.
    located = (cum.join(F.broadcast(ranks), "column_name")
               .where((F.col("cum_k") - F.col("k") < F.col("rank"))
                      & (F.col("rank") <= F.col("cum_k"))))
    quant = located.groupBy("column_name", "p", "pos").agg(
        F.min_by("value", "rank").alias("lo_v"), F.max_by("value", "rank").alias("hi_v"))
    quant = quant.select("column_name", "p", (
        F.col("lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("hi_v") - F.col("lo_v")))
        .alias("q"))
    wide = quant.groupBy("column_name").agg(*(
        F.max(F.when(F.col("p") == p, F.col("q"))).alias(name)
        for p, name in zip(QUARTILES, ("q1", "median", "q3"))))
    return (stats.join(wide, "column_name", "left")
            .select("column_name", "min", "q1", "median", "mean", "q3", "max",
                    F.col("miss").alias("n_missing")))


def column_summary_approx(df: DataFrame, columns: list[str] | None = None,
                          accuracy: int = 10_000) -> DataFrame:
    """As :func:`column_summary` with quartiles from a bounded-memory quantile sketch.

    ``percentile_approx`` with ``accuracy`` a returns values whose rank is
    within n/a of the exact rank; min, mean, max and missing counts are exact.
    """
    columns = columns or numeric_columns(df)
    one = df.agg(*[agg for c in columns for agg in (
        F.min(F.col(c).cast("double")).alias(f"{c}__min"),
        F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        (F.sum(c).cast("double") / F.count(c)).alias(f"{c}__mean"),
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy)
        .alias(f"{c}__q"),
        F.count_if(F.col(c).isNull()).alias(f"{c}__miss"))])
    long = _long(one, {c: [(s, f"{c}__{s}") for s in ("min", "max", "mean", "q", "miss")]
                       for c in columns})
    return long.select("column_name", "min", F.col("q")[0].alias("q1"),
                       F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"),
                       "max", F.col("miss").alias("n_missing"))


def histogram(values: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Equal-width, right-closed histogram; Sturges' rule ceil(log2 n + 1) by default.

    Bin i covers (lo + (i-1)w, lo + iw] with w = (hi - lo)/k, bin 1 also
    holding lo.  All values equal gives one bin.  Empty bins are kept.  The
    range and count come back to the driver as three numbers; the values stay
    on the executors.
    """
    x = F.col(column).cast("double")
    present = values.where(x.isNotNull()).select(x.alias("x"))
    lo, hi, n = present.agg(F.min("x"), F.max("x"), F.count(F.lit(1))).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, n_values long"
    if not n:
        return spark.createDataFrame([], schema)
    k = 1 if hi == lo else (bins or sturges_bins(n))
    w = (hi - lo) / k
    bin_expr = (F.lit(1) if w == 0 else
                F.least(F.greatest(F.ceil((F.col("x") - F.lit(lo)) / F.lit(w)), F.lit(1)),
                        F.lit(k)))
    counts = present.groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_values"))
    edges = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values")))


def sturges_bins(n: int) -> int:
    """Sturges' bin count for n values."""
    return max(1, math.ceil(math.log2(n) + 1)) if n > 0 else 0


def crosstab(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Two-way counts in long form; rows missing either value are left out.

    Every combination of a row level and a column level present among the
    remaining rows is reported, zero cells included.  The pivot collects the
    column levels, which is a small set for a categorical column.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    wide = kept.groupBy(row).pivot(col).count()
    levels = [c for c in wide.columns if c != row]
    if not levels:
        return kept.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    return wide.select(row, F.inline(F.array(*(
        F.struct(F.lit(level).alias(col),
                 F.coalesce(F.col(f"`{level}`"), F.lit(0)).cast("long").alias(count_name))
        for level in levels))))


# Statements of the same results for DuckDB over the six raw tables.
_RAW = tuple(RAW_SCHEMAS)
# Every column of a table as text, one row per (row, column), nulls kept.
_TEXT_CELLS = {t: (f"((SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS "
                   f"(v FOR column_name IN ({', '.join(RAW_SCHEMAS[t].fieldNames())})))")
               for t in _RAW}

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"""SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM {t}) AS row_count
FROM information_schema.columns WHERE table_name = '{t}'""" for t in _RAW)

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE v IS NULL)) / count(*) ELSE 0.0 END
         AS pct_missing
FROM {_TEXT_CELLS[t]} GROUP BY column_name""" for t in _RAW)

MISSING_TOTAL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER)
         AS n_columns,
       (SELECT count(*) FILTER (WHERE v IS NULL) FROM {_TEXT_CELLS[t]}) AS missing_cells"""
    for t in _RAW)

DISTINCT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM {_TEXT_CELLS[t]} GROUP BY column_name""" for t in _RAW)

CATEGORY_LEVEL_COUNTS_SQL = """
WITH v AS (
  SELECT 'campaigns' AS table_name, 'campaign_type' AS column_name, campaign_type AS value FROM campaigns
  UNION ALL SELECT 'campaigns', 'start_date', start_date FROM campaigns
  UNION ALL SELECT 'campaigns', 'end_date', end_date FROM campaigns
  UNION ALL SELECT 'products', 'brand_type', brand_type FROM products
  UNION ALL SELECT 'products', 'category', category FROM products
  UNION ALL SELECT 'demographics', 'age_range', age_range FROM demographics
  UNION ALL SELECT 'demographics', 'marital_status', marital_status FROM demographics
  UNION ALL SELECT 'demographics', 'family_size', family_size FROM demographics
  UNION ALL SELECT 'demographics', 'no_of_children', no_of_children FROM demographics
  UNION ALL SELECT 'transactions', 'date', date FROM transactions),
n AS (SELECT 'campaigns' AS table_name, count(*) AS total FROM campaigns
      UNION ALL SELECT 'products', count(*) FROM products
      UNION ALL SELECT 'demographics', count(*) FROM demographics
      UNION ALL SELECT 'transactions', count(*) FROM transactions)
SELECT v.table_name, column_name, value, count(*) AS n_rows, count(*) / any_value(n.total) AS share
FROM v JOIN n ON v.table_name = n.table_name
GROUP BY v.table_name, column_name, value
"""

MISSING_PATTERNS_SQL = """
WITH p AS (
  SELECT concat_ws(',',
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN age_range IS NULL THEN 'age_range' END,
    CASE WHEN marital_status IS NULL THEN 'marital_status' END,
    CASE WHEN rented IS NULL THEN 'rented' END,
    CASE WHEN family_size IS NULL THEN 'family_size' END,
    CASE WHEN no_of_children IS NULL THEN 'no_of_children' END,
    CASE WHEN income_bracket IS NULL THEN 'income_bracket' END) AS missing_columns
  FROM demographics)
SELECT missing_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY missing_columns
"""

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, min(CAST({c} AS DOUBLE)) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       CAST(sum({c}) AS DOUBLE) / count({c}) AS mean,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3,
       max(CAST({c} AS DOUBLE)) AS max, count(*) FILTER (WHERE {c} IS NULL) AS n_missing
FROM transactions""" for c in ("quantity", "selling_price", "other_discount", "coupon_discount"))

MARITAL_CHILDREN_CROSSTAB_SQL = """
WITH k AS (SELECT * FROM demographics WHERE marital_status IS NOT NULL AND no_of_children IS NOT NULL),
m AS (SELECT DISTINCT marital_status FROM k), c AS (SELECT DISTINCT no_of_children FROM k)
SELECT m.marital_status, c.no_of_children,
       (SELECT count(*) FROM k WHERE k.marital_status = m.marital_status
                                 AND k.no_of_children = c.no_of_children) AS n_customers
FROM m, c
"""
