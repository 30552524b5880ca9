"""Customer features of the offer feature table: equal to the single reports, and lines move few times."""

from datetime import date
from decimal import Decimal

from offerlens.operators import purchases
from offerlens.plans.features import build_offer_features
from offerlens.sources.tables import RAW_SCHEMAS


def _tables(spark):
    """Made-up tables: a missing attribute, an unknown item, repeated lines and a line without discount."""
    def line(customer, item, coupon):
        return (str(date(2013, 1, 2)), customer, item, 2, Decimal("10.10"), Decimal("-1.00"),
                None if coupon is None else Decimal(coupon))

    rows = {
        "campaigns": [(1, "Y", "01/02/13", "11/02/13")],
        "products": [(1, 7, "Local", "Bakery"), (2, 7, None, "Dairy"), (3, None, "Local", None)],
        "coupon_items": [(5, 1), (5, 1), (6, 9)],
        "transactions": [line(1, 1, "-2.00"), line(1, 1, "0.00"), line(1, 2, "-4.00"), line(1, 3, "0.00"),
                         line(1, 99, "-1.00"), line(2, 3, None), line(2, 3, None)],
        "offers": [(1, 1, 5, 1, 1), (2, 1, 6, 1, 0), (3, 1, 5, 2, 0), (4, 1, 5, 3, 0)]}
    return {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}


def test_profile_equals_the_single_reports(spark):
    t = _tables(spark)
    lines, products = t["transactions"], t["products"]
    profile = purchases.customer_profile(lines, products)
    for report in (purchases.customer_breadth(lines, products), purchases.customer_redeemed_breadth(lines, products),
                   purchases.customer_averages(lines), purchases.customer_revenue(lines),
                   purchases.customer_brand_coupon_discount(lines, products)):
        assert sorted(profile.select(*report.columns).collect()) == sorted(report.collect())


def test_affinity_flag_of_offers(spark):
    rows = build_offer_features(**_tables(spark)).select("id", "bought_coupon_item").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 0), (3, 0), (4, 0)]


def test_lines_move_to_the_products_once(spark):
    """Each shuffle by item moves every purchase line, so the feature table needs just one of them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_offer_features(**_tables(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = [p for p in plan.splitlines() if "Exchange hashpartitioning(item_id" in p]
    # The purchase lines, the products for them, the coupons' items and the products for those.
    assert len(moves) == 4, plan
