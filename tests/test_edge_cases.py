"""Edge cases of operators on hand-sized rows."""

import os
import shutil

from offerlens.functions.ordered import running_totals
from offerlens.operators.cleaning import clean_demographics
from offerlens.operators.evaluation import roc_auc, roc_curve
from offerlens.operators.coupons import coupon_covered_sales
from offerlens.operators.purchases import customer_breadth
from offerlens.operators.profiling import table_overview
from offerlens.operators.selection import correlation_matrix
from offerlens.sources.tables import RAW_TABLES, Tables, read_csv_table, read_stored_table, write_csv_table


def test_one_bucket_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 2), (2, 3)], "s long, v long")
    got = {r["s"]: r["cum_v"] for r in running_totals(rows, "s", ["v"], n_buckets=1).collect()}
    assert got == {1: 2, 2: 5}
    assert running_totals(rows.limit(0), "s", ["v"]).count() == 0


def test_roc_without_one_class(spark):
    rows = spark.createDataFrame([(0.5, 0), (0.7, 0)], "s double, y int")
    curve = {r["threshold"]: (r["tpr"], r["fpr"]) for r in roc_curve(rows, "s", "y").collect()}
    assert curve == {0.7: (None, 0.5), 0.5: (None, 1.0)}
    assert roc_auc(rows.limit(0), "s", "y").first()["auc"] is None


def test_correlation_with_a_constant_column(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert abs(got["a", "b"] - 1) < 1e-12 and got["a", "c"] is None and got["b", "c"] is None


def test_unreadable_child_counts_stay_unknown(spark):
    rows = spark.createDataFrame(
        [(1, "18-25", None, 0, "2", "n/a", 3), (2, "18-25", None, 0, "2", None, 3)],
        "customer_id long, age_range string, marital_status string, rented int, family_size string, "
        "no_of_children string, income_bracket int")
    got = {r["customer_id"]: (r["no_of_children"], r["marital_status"]) for r in clean_demographics(rows).collect()}
    assert got == {1: (None, None), 2: (0, "Married")}


def test_overview_reports_the_stored_columns(spark, tmp_path):
    spark.createDataFrame([(1, "x", 2.5)], "campaign_id int, extra string, score double").write.parquet(
        str(tmp_path / "campaigns.parquet"))
    stored = read_stored_table(spark, str(tmp_path), "campaigns")
    got = {r["column_name"]: (r["position"], r["data_type"], r["row_count"])
           for r in table_overview({"campaigns": stored}).collect()}
    assert got == {"campaign_id": (1, "int", 1), "extra": (2, "string", 1), "score": (3, "double", 1)}


def test_sales_of_a_coupon_without_lines(spark):
    covers = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 12)], "coupon_id long, item_id long")
    lines = spark.createDataFrame(
        [(10, 5, 2, 0), (10, 5, 2, -1), (11, 6, 3, 0), (13, 6, 9, 0)],
        "item_id long, customer_id long, selling_price int, coupon_discount int").selectExpr(
        "item_id", "customer_id", "cast(selling_price as decimal(18,2)) selling_price",
        "cast(coupon_discount as decimal(18,2)) coupon_discount")
    got = {r["coupon_id"]: (r["n_lines"], r["n_buyers"], int(r["revenue"]), r["n_coupon_lines"])
           for r in coupon_covered_sales(covers, lines).collect()}
    assert got == {1: (3, 2, 7, 1), 2: (0, 0, 0, 0)}


def test_buyers_of_widely_covered_items_count_once(spark):
    covers = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 9), (3, 7), (3, 8), (4, 9), (5, 8), (5, 7), (5, 9), (None, 7)],
                                   "coupon_id long, item_id long")
    lines = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 2), (8, 3), (9, 3), (9, 4), (9, None)], "item_id long, customer_id long")
    lines = lines.selectExpr("*", "cast(1.5 as decimal(18,2)) selling_price", "cast(0 as decimal(18,2)) coupon_discount")
    want = {1: (5, 3), 2: (6, 4), 3: (5, 3), 4: (3, 2), 5: (8, 4), None: (3, 2)}
    for widely in (0, 2, 3, 32):
        got = {r.coupon_id: (r.n_lines, r.n_buyers) for r in coupon_covered_sales(covers, lines, widely).collect()}
        assert got == want


def test_breadth_counts_do_not_repeat_rows(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = customer_breadth(t.transactions, t.products)._jdf.queryExecution().toString()
    assert "Expand" not in plan


def test_tables_survive_csv(spark, sf0001, tmp_path):
    assert "coupon_items" in RAW_TABLES
    table = read_stored_table(spark, sf0001, "coupon_items")
    write_csv_table(table, str(tmp_path / "coupon_items"))
    again = read_csv_table(spark, str(tmp_path / "coupon_items"), "coupon_items")
    assert again.count() == table.count() and again.exceptAll(table).count() == 0
