"""Feature and report jobs agree with their SQL statements of the same result."""

import pytest

from offerlens.operators import affinity, cleaning, coupons, purchases, redemptions
from offerlens.plans import features, jobs
from tests.sql_check import assert_matches_sql

CASES = [
    (jobs.campaign_durations, cleaning.CAMPAIGN_DURATIONS_SQL),
    (jobs.clean_demographics, cleaning.CLEAN_DEMOGRAPHICS_SQL),
    (jobs.household_rule_check, cleaning.HOUSEHOLD_RULE_CHECK_SQL),
    (jobs.redeemed_offer_purchases, redemptions.REDEEMED_OFFER_PURCHASES_SQL),
    (jobs.campaign_type_dummies, cleaning.CAMPAIGN_TYPE_DUMMIES_SQL),
    (jobs.train_test_split, cleaning.TRAIN_TEST_SPLIT_SQL),
    (jobs.coupon_item_attributes, coupons.COUPON_ITEM_ATTRIBUTES_SQL),
    (jobs.coupon_breadth, coupons.COUPON_BREADTH_SQL),
    (jobs.coupon_items_by_category, coupons.COUPON_ITEMS_BY_CATEGORY_SQL),
    (jobs.coupon_items_by_brand_type, coupons.COUPON_ITEMS_BY_BRAND_TYPE_SQL),
    (jobs.top_brands_by_coupon_items, coupons.TOP_BRANDS_BY_COUPON_ITEMS_SQL),
    (jobs.coupon_covered_sales, coupons.COUPON_COVERED_SALES_SQL),
    (jobs.customer_revenue, purchases.CUSTOMER_REVENUE_SQL),
    (jobs.customer_averages, purchases.CUSTOMER_AVERAGES_SQL),
    (jobs.customer_breadth, purchases.CUSTOMER_BREADTH_SQL),
    (jobs.customer_redeemed_breadth, purchases.CUSTOMER_REDEEMED_BREADTH_SQL),
    (jobs.customer_brand_coupon_discount, purchases.CUSTOMER_BRAND_COUPON_DISCOUNT_SQL),
    (jobs.coupon_affinity_pairs, affinity.COUPON_AFFINITY_PAIRS_SQL),
    (jobs.affinity_redemption_lift, affinity.AFFINITY_REDEMPTION_LIFT_SQL),
    (jobs.offer_features, features.OFFER_FEATURES_SQL),
    (jobs.offer_features_as_of_campaign, features.OFFER_FEATURES_AS_OF_CAMPAIGN_SQL),
    (jobs.customer_recency_features, features.CUSTOMER_RECENCY_SQL),
    (jobs.redemption_by_recency, features.REDEMPTION_BY_RECENCY_SQL),
    (jobs.coupon_category_mix, coupons.COUPON_CATEGORY_MIX_SQL),
    (jobs.campaign_uplift_by_affinity, affinity.CAMPAIGN_UPLIFT_BY_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    odd = odd_dir
    assert_matches_sql(job(spark, odd), odd, sql)
