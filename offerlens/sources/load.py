"""Typed loading of the raw tables with quarantine of unusable lines.

Each raw table is read with its declared schema.  Text dates are typed; a
line whose date cannot be typed goes to a quarantine table with the raw
line and the reason, and every other line goes to the typed table.  Both are
written with overwrite, so a rerun on the same input replaces them instead
of appending copies.  Repeated lines are kept as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_day_first, parse_iso_strict
from offerlens.sources.tables import RAW_TABLES, read_table


def _reason(raw: Column, typed: Column, name: str) -> Column:
    return (F.when(raw.isNull(), F.lit(f"missing {name}"))
            .when(typed.isNull(), F.lit(f"invalid {name}")))


def typed_with_reason(name: str, df: DataFrame) -> tuple[DataFrame, Column]:
    """The table with typed dates, and the quarantine reason (null for a usable line)."""
    if name == "transactions":
        typed = df.withColumn("_date", parse_iso_strict("date"))
        reason = _reason(F.col("date"), F.col("_date"), "date")
        return typed, reason
    if name == "campaigns":
        typed = df.withColumns({"_start_date": parse_day_first("start_date"),
                                "_end_date": parse_day_first("end_date")})
        reason = F.coalesce(_reason(F.col("start_date"), F.col("_start_date"), "start_date"),
                            _reason(F.col("end_date"), F.col("_end_date"), "end_date"))
        return typed, reason
    return df, F.lit(None).cast("string")


def _typed_columns(name: str, df: DataFrame) -> list[Column]:
    renamed = {"transactions": {"date": "_date"},
               "campaigns": {"start_date": "_start_date", "end_date": "_end_date"}}.get(name, {})
    return [F.col(renamed[c]).alias(c) if c in renamed else F.col(c) for c in df.columns]


def load_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> tuple[str, str]:
    """Write the typed table and its quarantine; returns their paths."""
    raw = read_table(spark, data_dir, name)
    typed, reason = typed_with_reason(name, raw)
    tagged = typed.withColumn("_reason", reason)
    typed_path = os.path.join(out_dir, name)
    quarantine_path = os.path.join(out_dir, "_quarantine", name)
    (tagged.where(F.col("_reason").isNull()).select(*_typed_columns(name, raw))
     .write.mode("overwrite").parquet(typed_path))
    (tagged.where(F.col("_reason").isNotNull())
     .select(*raw.columns, F.col("_reason").alias("reason"))
     .write.mode("overwrite").parquet(quarantine_path))
    return typed_path, quarantine_path


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load all six raw tables; one summary row per table.

    rows_read counts the source, rows_loaded the typed table and
    rows_quarantined the quarantine, as written.
    """
    summaries = []
    for name in RAW_TABLES:
        typed_path, quarantine_path = load_table(spark, data_dir, name, out_dir)
        summaries.append(
            read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows_read"))
            .select(F.lit(name).alias("table_name"), "rows_read",
                    F.lit(spark.read.parquet(typed_path).count()).cast("long").alias("rows_loaded"),
                    F.lit(spark.read.parquet(quarantine_path).count()).cast("long")
                    .alias("rows_quarantined")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


LOAD_RAW_TABLES_SQL = """
SELECT 'campaigns' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE s IS NOT NULL AND e IS NOT NULL) AS rows_loaded,
       count(*) FILTER (WHERE s IS NULL OR e IS NULL) AS rows_quarantined
FROM (SELECT
        CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
          try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                       || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                       || substr(start_date, 1, 2), '%Y-%m-%d') END AS s,
        CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
          try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                       || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                       || substr(end_date, 1, 2), '%Y-%m-%d') END AS e
      FROM campaigns)
UNION ALL SELECT 'products', count(*), count(*), 0 FROM products
UNION ALL SELECT 'coupon_items', count(*), count(*), 0 FROM coupon_items
UNION ALL SELECT 'demographics', count(*), count(*), 0 FROM demographics
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE d IS NOT NULL),
       count(*) FILTER (WHERE d IS NULL)
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(date, '%Y-%m-%d') END AS d FROM transactions)
UNION ALL SELECT 'offers', count(*), count(*), 0 FROM offers
"""
