"""Hand-sized tables with known answers: unknown items, a coupon nobody's purchases
match, a customer with no history, campaign 14 and a marital status that cannot be
imputed."""

import pytest

from offerlens.operators import cleaning, coupons, purchases
from offerlens.operators.affinity import coupon_affinity_pairs
from offerlens.plans.features import build_offer_features

CAMPAIGNS = [(1, "X", "01/02/13", "03/03/13"), (14, "Y", "12/12/12", "16/01/13"),
             (26, "Y", "15/02/12", "18/03/12")]
PRODUCTS = [(1, 10, "Established", "Grocery"), (2, 10, "Established", "Pharmacy"),
            (3, 20, "Local", "Grocery"), (4, 30, "Local", "Bakery")]
COUPON_ITEMS = [(100, 1), (100, 2), (200, 2), (200, 3), (300, 4)]
DEMOGRAPHICS = [(1, "18-35", None, 0, "1", None, 4), (2, "36-55", None, 1, "5+", "3+", 6),
                (4, "36-55", "Single", 0, "3", "1", 5), (5, "56+", None, 0, "4", "1", 2)]
TRANSACTIONS = [("2012-01-02", 1, 1, 1, "10.00", "0.00", "-3.00"),
                ("2012-01-03", 1, 2, 2, "20.00", "-2.00", "0.00"),
                ("2012-01-04", 1, 3, 3, "30.00", "-4.00", "-6.00"),
                ("2012-01-05", 2, 1, 1, "8.00", "0.00", "0.00"),
                ("2012-01-06", 2, 9, 1, "4.00", "-1.00", "0.00")]
OFFERS = [(1, 1, 100, 1, 1), (2, 1, 200, 2, 0), (3, 14, 100, 2, 0), (4, 26, 300, 3, 0)]


@pytest.fixture(scope="module")
def t(spark):
    from decimal import Decimal
    from offerlens.sources.tables import RAW_SCHEMAS
    tx = [(d, c, i, q, Decimal(p), Decimal(o), Decimal(k)) for d, c, i, q, p, o, k in TRANSACTIONS]
    data = {"campaigns": CAMPAIGNS, "products": PRODUCTS, "coupon_items": COUPON_ITEMS,
            "demographics": DEMOGRAPHICS, "transactions": tx, "offers": OFFERS}
    return {k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in data.items()}


def test_durations(t):
    got = {r.campaign_id: r.duration_days for r in cleaning.campaign_durations(t["campaigns"]).collect()}
    assert got == {1: 30, 14: 35, 26: 32}


def test_imputed_marital_status(t):
    got = {r.customer_id: r.marital_status
           for r in cleaning.clean_demographics(t["demographics"]).collect()}
    assert got == {1: "Single", 2: "Married", 4: "Single", 5: None}


def test_coupon_breadth(t):
    got = {r.coupon_id: tuple(r)[1:] for r in coupons.coupon_breadth(t["coupon_items"], t["products"]).collect()}
    assert got == {100: (2, 1, 1, 2), 200: (2, 2, 2, 2), 300: (1, 1, 1, 1)}


def test_customer_features(t):
    rev = {r.customer_id: float(r.revenue) for r in purchases.customer_revenue(t["transactions"]).collect()}
    assert rev == {1: 60.0, 2: 12.0}
    br = {r.customer_id: tuple(r)[1:] for r in purchases.customer_breadth(t["transactions"], t["products"]).collect()}
    assert br == {1: (3, 2, 2, 2), 2: (2, 2, 2, 2)}
    rb = {r.customer_id: tuple(r)[1:] for r in purchases.customer_redeemed_breadth(t["transactions"], t["products"]).collect()}
    assert rb == {1: (2, 2, 2, 1), 2: (0, 0, 0, 0)}
    av = {r.customer_id: tuple(r)[1:] for r in purchases.customer_averages(t["transactions"]).collect()}
    assert av[1] == pytest.approx((20.0, -3.0, 2.0, -2.0))
    assert av[2] == pytest.approx((6.0, 0.0, 1.0, -0.5))
    bm = {r.customer_id: r.avg_brand_coupon_discount
          for r in purchases.customer_brand_coupon_discount(t["transactions"], t["products"]).collect()}
    assert bm[1] == pytest.approx(-3.75) and bm[2] == pytest.approx(0.0)


def test_affinity_pairs(t):
    got = {(r.customer_id, r.coupon_id) for r in coupon_affinity_pairs(t["transactions"], t["coupon_items"]).collect()}
    assert got == {(1, 100), (1, 200), (2, 100)}


def test_offer_features(t):
    rows = {r.id: r for r in build_offer_features(t["campaigns"], t["products"], t["coupon_items"],
                                                  t["transactions"], t["offers"]).collect()}
    assert [rows[i].bought_coupon_item for i in (1, 2, 3, 4)] == [1, 0, 1, 0]
    assert rows[4].bought_n_brands is None and rows[4].avg_price is None
    assert rows[4].redeemed_n_items == 0
    assert rows[1].campaign_type_y == 0 and rows[3].campaign_type_y == 1
    assert rows[1].duration_days == 30
