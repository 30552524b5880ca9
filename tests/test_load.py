"""Typed loading with quarantine, and its rerun."""

import os
import tempfile

from offerlens.sources.load import LOAD_RAW_TABLES_SQL, load_raw_tables
from tests.sql_check import assert_matches_sql


def test_load_counts_match_sql_and_rerun_replaces(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = load_raw_tables(spark, odd_dir, out)
    assert_matches_sql(first, odd_dir, LOAD_RAW_TABLES_SQL)
    again = load_raw_tables(spark, odd_dir, out)
    assert sorted(first.collect()) == sorted(again.collect())
    typed = spark.read.parquet(os.path.join(out, "transactions"))
    assert dict(typed.dtypes)["date"] == "date"
    q = spark.read.parquet(os.path.join(out, "_quarantine", "transactions"))
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "missing date", "invalid date"}
