"""Purchases behind redeemed offers, on hand-sized tables made up for the test."""

from datetime import date
from decimal import Decimal

from offerlens.operators.redemptions import redeemed_offer_purchases
from offerlens.sources.tables import RAW_SCHEMAS


def test_lines_within_the_campaign_count_for_every_offer_they_fit(spark):
    tables = {
        "campaigns": [(1, "X", "10/01/13", "20/01/13"), (2, "Y", "15/01/13", "31/01/13"), (3, "X", "x", "31/01/13"),
                      (4, "X", "20/01/13", "10/01/13")],
        "coupon_items": [(7, 100), (7, 100), (7, 101), (8, 100)],
        "transactions": [(d, c, i, 1, p and Decimal(p), None, k and Decimal(k)) for d, c, i, p, k in [
            ("2013-01-10", 5, 100, "3.10", "-1.00"), ("2013-01-10", 5, 100, "3.10", "-1.00"),  # a repeated line
            ("2013-01-20", 5, 101, None, "-0.50"), ("2013-01-21", 5, 100, "9.00", "-2.00"),
            ("2013-01-15", 5, 100, "1.00", "0.00"), ("2013-01-15", 5, 100, "1.00", None), ("2013-1-15", 5, 100, "1.00", "-1.00"),
            (None, 5, 100, "1.00", "-1.00"), ("2013-01-15", 5, 999, "1.00", "-1.00"), ("2013-01-15", 6, 100, "1.00", "-1.00")]],
        "offers": [(1, 1, 7, 5, 1), (2, 1, 7, 5, 1), (3, 2, 7, 5, 1), (4, 2, 8, 5, 1), (5, 3, 7, 5, 1), (6, 9, 7, 5, 1),
                   (7, 4, 7, 5, 1), (8, 1, 7, 5, 0), (9, 1, 9, 5, 1)]}
    got = redeemed_offer_purchases(**{n: spark.createDataFrame(r, RAW_SCHEMAS[n]) for n, r in tables.items()})
    assert {r.id: (r.n_lines, r.first_date, float(r.revenue), float(r.coupon_discount)) for r in got.collect()} == {
        1: (3, date(2013, 1, 10), 6.2, -2.5), 2: (3, date(2013, 1, 10), 6.2, -2.5),
        3: (2, date(2013, 1, 20), 9.0, -2.5), 4: (1, date(2013, 1, 21), 9.0, -2.0),
        **dict.fromkeys((5, 6, 7, 9), (0, None, 0.0, 0.0))}
