"""Profiling and report jobs agree with SQL statements of the same results."""

import math

import pytest

from offerlens.operators import profiling, reports
from offerlens.plans import jobs
from tests.sql_check import assert_matches_sql, duck_rows

CASES = [
    (jobs.table_overview, profiling.TABLE_OVERVIEW_SQL),
    (jobs.missing_total, profiling.MISSING_TOTAL_SQL),
    (jobs.missing_by_column, profiling.MISSING_BY_COLUMN_SQL),
    (jobs.missing_patterns, profiling.MISSING_PATTERNS_SQL),
    (jobs.category_level_counts, profiling.CATEGORY_LEVEL_COUNTS_SQL),
    (jobs.distinct_value_counts, profiling.DISTINCT_VALUE_COUNTS_SQL),
    (jobs.column_summary, profiling.COLUMN_SUMMARY_SQL),
    (jobs.marital_children_crosstab, profiling.MARITAL_CHILDREN_CROSSTAB_SQL),
    (jobs.label_balance, reports.LABEL_BALANCE_SQL),
    (jobs.label_entropy, reports.LABEL_ENTROPY_SQL),
    (jobs.repeated_offer_triples, reports.REPEATED_OFFER_TRIPLES_SQL),
    (jobs.duplicate_transaction_lines, reports.DUPLICATE_TRANSACTION_LINES_SQL),
    (jobs.customer_coupon_usage, reports.CUSTOMER_COUPON_USAGE_SQL),
    (jobs.coupon_discount_line_count, reports.COUPON_DISCOUNT_LINE_COUNT_SQL),
    (jobs.brand_coupon_discount_share, reports.BRAND_COUPON_DISCOUNT_SHARE_SQL),
    (jobs.top_items_by_lines, reports.TOP_ITEMS_BY_LINES_SQL),
    (jobs.unknown_item_references, reports.UNKNOWN_ITEM_REFERENCES_SQL),
    (jobs.campaign_window_sales, reports.CAMPAIGN_WINDOW_SALES_SQL),
    (jobs.redemption_rate_by_campaign, reports.REDEMPTION_RATE_BY_CAMPAIGN_SQL),
    (jobs.redemption_rate_by_segment, reports.REDEMPTION_RATE_BY_SEGMENT_SQL),
    (jobs.offers_without_demographics, reports.OFFERS_WITHOUT_DEMOGRAPHICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _within(approx, exact, rel):
    if exact <= 100:
        return approx == exact
    return abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_approx_close_to_exact(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {(r.table_name, r.column_name): r.n_distinct
             for r in jobs.distinct_value_counts(spark, d).collect()}
    approx = {(r.table_name, r.column_name): r.n_distinct
              for r in jobs.distinct_value_counts_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert _within(approx[key], n, 0.05), (key, approx[key], n)


def test_buyers_per_item_approx_close_to_exact(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT item_id, count(*), count(DISTINCT customer_id) "
                               "FROM transactions GROUP BY item_id")
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.item_id: (r.n_lines, r.n_buyers)
           for r in jobs.approx_distinct_buyers_per_item(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for item, (lines, buyers) in exact.items():
        assert got[item][0] == lines
        assert _within(got[item][1], buyers, 0.05)


def test_column_summary_approx_ranks(spark, sf001):
    exact = {r.column_name: r for r in jobs.column_summary(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.column_summary_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for col, e in exact.items():
        a = approx[col]
        for stat in ("min", "mean", "max", "n_missing"):
            assert math.isclose(getattr(a, stat), getattr(e, stat), rel_tol=1e-9)
        _, vals = duck_rows(sf001, f"SELECT CAST({col} AS DOUBLE) FROM transactions "
                                   f"WHERE {col} IS NOT NULL ORDER BY 1")
        values = [v[0] for v in vals]
        n = len(values)
        for p, stat in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = values[max(0, math.floor((p - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((p + 0.01) * n))]
            assert lo <= getattr(a, stat) <= hi


def test_histogram_bins(spark, sf001):
    rows = jobs.campaign_duration_histogram(spark, sf001).orderBy("bin").collect()
    durations = [r.duration_days for r in jobs.campaign_durations(spark, sf001).collect()
                 if r.duration_days is not None]
    assert len(rows) == profiling.sturges_bins(len(durations))
    assert sum(r.n_campaigns for r in rows) == len(durations)
    assert rows[0].lower == min(durations) and math.isclose(rows[-1].upper, max(durations))
    for r in rows:
        inside = [d for d in durations
                  if (r.lower < d <= r.upper) or (r.bin == 1 and d == r.lower)]
        assert len(inside) == r.n_campaigns
