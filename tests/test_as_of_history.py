"""History features as of campaign start, checked against a brute-force recomputation.

The hand-made tables put purchases on a campaign's own start day (left out),
an unusable date, an item unknown to the product table, a null coupon
discount, a brand whose mean discount changes over time, a campaign with an
unusable start date and a customer with no history.
"""

import datetime as dt
import math
from decimal import Decimal

import pytest

from offerlens.plans.features import AS_OF_COLUMNS, build_offer_features_as_of_campaign
from offerlens.sources.tables import RAW_SCHEMAS

CAMPAIGNS = [(1, "X", "10/01/12", "20/01/12"), (2, "Y", "05/02/12", "01/03/12"),
             (3, "X", "31/02/12", "01/04/12"), (4, "Y", "01/01/12", "09/01/12")]
PRODUCTS = [(1, 10, "Established", "Grocery"), (2, 10, "Local", "Pharmacy"),
            (3, 20, "Local", "Grocery"), (4, None, None, "Bakery")]
COUPON_ITEMS = [(100, 1), (100, 2), (200, 3), (300, 4), (300, 9), (300, 9)]
TRANSACTIONS = [
    ("2012-01-02", 1, 1, 1, "10.00", "0.00", "-3.00"),
    ("2012-01-02", 1, 1, 1, "10.00", "0.00", "-3.00"),
    ("2012-01-05", 1, 2, 2, "20.00", "-2.00", "0.00"),
    ("2012-01-10", 1, 3, 1, "5.00", "0.00", "-1.00"),
    ("2012-01-20", 1, 2, 1, "7.00", "-1.00", "-5.00"),
    ("2012-02-04", 1, 9, 3, "4.00", "0.00", None),
    ("2012-13-01", 1, 4, 1, "9.00", "0.00", "-2.00"),
    ("2012-01-03", 2, 4, 1, "3.00", "0.00", "-1.00"),
    ("2012-01-11", 2, 4, 2, "6.00", None, "0.00"),
    ("2012-02-05", 2, 3, 1, "8.00", "0.00", "-2.00"),
]
OFFERS = [(1, 1, 100, 1, 0), (2, 2, 100, 1, 1), (3, 2, 200, 1, 0), (4, 3, 100, 1, 0),
          (5, 4, 300, 1, 0), (6, 1, 300, 2, 1), (7, 2, 200, 2, 0), (8, 2, 100, 3, 0),
          (9, 5, 100, 1, 0)]


def _day_first(text):
    d, m, y = text.split("/")
    try:
        return dt.date(2000 + int(y), int(m), int(d))
    except ValueError:
        return None


def _iso(text):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def brute_force():
    starts = {c: _day_first(s) for c, _, s, _ in CAMPAIGNS}
    attrs = {i: (b, bt, c) for i, b, bt, c in PRODUCTS}
    covered = {}
    for coupon, item in COUPON_ITEMS:
        covered.setdefault(coupon, set()).add(item)
    rows = {}
    for oid, camp, coupon, cust, label in OFFERS:
        start = starts.get(camp)
        lines = [t for t in TRANSACTIONS if start is not None and t[1] == cust
                 and _iso(t[0]) is not None and _iso(t[0]) < start]
        coupon_lines = [t for t in lines if t[6] is not None and Decimal(t[6]) != 0]

        def distinct(ls, k):
            return len({attrs.get(t[2], (None, None, None))[k] for t in ls})

        brands = {}
        for t in lines:
            brands.setdefault(attrs.get(t[2], (None,))[0], []).append(
                None if t[6] is None else float(t[6]))
        brand_means = [_mean(v) for v in brands.values()]
        bought = bool(lines)
        rows[oid] = (
            oid, camp, label,
            distinct(lines, 0) if bought else None,
            distinct(lines, 2) if bought else None,
            len({t[2] for t in coupon_lines}),
            distinct(coupon_lines, 1) if coupon_lines else 0,
            distinct(coupon_lines, 2) if coupon_lines else 0,
            int(any(t[2] in covered.get(coupon, set()) for t in lines)),
            _mean([float(t[4]) for t in lines]) if bought else None,
            _mean([float(t[3]) for t in lines]) if bought else None,
            _mean([None if t[5] is None else float(t[5]) for t in lines]) if bought else None,
            _mean(brand_means) if bought else None,
        )
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    def money(v):
        return None if v is None else Decimal(v)

    tx = [(d, c, i, q, money(p), money(o), money(k)) for d, c, i, q, p, o, k in TRANSACTIONS]
    data = {"campaigns": CAMPAIGNS, "products": PRODUCTS, "coupon_items": COUPON_ITEMS,
            "transactions": tx, "offers": OFFERS}
    return {k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in data.items()}


def test_matches_brute_force(tables):
    got = build_offer_features_as_of_campaign(
        tables["campaigns"], tables["products"], tables["coupon_items"],
        tables["transactions"], tables["offers"]).select(*AS_OF_COLUMNS).collect()
    want = brute_force()
    assert sorted(r.id for r in got) == sorted(want)
    for r in got:
        for name, a, b in zip(AS_OF_COLUMNS, tuple(r), want[r.id]):
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (
                    r.id, name, a, b)
            else:
                assert a == b, (r.id, name, a, b)
