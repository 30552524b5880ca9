"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the whole tables it needs and returns a lazy DataFrame, or
writes its outputs under the session's shared folder first and returns what
it wrote.  These are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import affinity, cleaning, coupons, profiling, purchases, redemptions, reports
from offerlens.plans import features
from offerlens.session import data_tag, workspace
from offerlens.sources import load
from offerlens.sources.tables import RAW_TABLES, Tables, read_stored_table

# The numeric purchase-line columns that the summaries describe.
TRANSACTION_MEASURES = ["quantity", "selling_price", "other_discount", "coupon_discount"]


def campaign_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed campaign dates and each campaign's length in days."""
    return cleaning.campaign_durations(Tables(spark, data_dir).campaigns)


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics with capped buckets, filled child counts and imputed marital status."""
    return cleaning.clean_demographics(Tables(spark, data_dir).demographics)


def household_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known marital status against family size, with what the imputation rule would have said."""
    return cleaning.household_rule_check(Tables(spark, data_dir).demographics)


def campaign_type_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign type as indicator columns, the first type alphabetically as baseline."""
    return cleaning.campaign_type_dummies(Tables(spark, data_dir).campaigns)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's split (train, test or none) and its named label."""
    return cleaning.train_test_split(Tables(spark, data_dir).offers)


def coupon_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon-item mapping rows with brand, brand type and category."""
    t = Tables(spark, data_dir)
    return coupons.coupon_item_attributes(t.coupon_items, t.products)


def coupon_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items, brands, brand types and categories per coupon."""
    t = Tables(spark, data_dir)
    return coupons.coupon_breadth(t.coupon_items, t.products)


def coupon_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon-item mapping rows per product category."""
    t = Tables(spark, data_dir)
    return coupons.mapping_rows_by(t.coupon_items, t.products, "category")


def coupon_items_by_brand_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon-item mapping rows per brand type."""
    t = Tables(spark, data_dir)
    return coupons.mapping_rows_by(t.coupon_items, t.products, "brand_type")


def top_brands_by_coupon_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten brands on the most coupon-item mapping rows."""
    t = Tables(spark, data_dir)
    return coupons.top_brands_by_coupon_items(t.coupon_items, t.products)


def coupon_covered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon, lines, buyers, revenue and coupon lines of the items it covers."""
    t = Tables(spark, data_dir)
    return coupons.coupon_covered_sales(t.coupon_items, t.transactions)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total selling price per customer."""
    return purchases.customer_revenue(Tables(spark, data_dir).transactions)


def customer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, coupon discount, quantity and other discount per customer."""
    return purchases.customer_averages(Tables(spark, data_dir).transactions)


def customer_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items, brands, brand types and categories each customer bought."""
    t = Tables(spark, data_dir)
    return purchases.customer_breadth(t.transactions, t.products)


def customer_redeemed_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items and attributes each customer bought with a coupon discount."""
    t = Tables(spark, data_dir)
    return purchases.customer_redeemed_breadth(t.transactions, t.products)


def customer_brand_coupon_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over brands of each customer's mean coupon discount per brand."""
    t = Tables(spark, data_dir)
    return purchases.customer_brand_coupon_discount(t.transactions, t.products)


def redeemed_offer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per redeemed offer, the discounted purchases behind it: lines, first day, revenue and discount."""
    t = Tables(spark, data_dir)
    return redemptions.redeemed_offer_purchases(t.campaigns, t.coupon_items, t.transactions, t.offers)


def coupon_affinity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer, coupon) pairs where the customer bought an item the coupon covers."""
    t = Tables(spark, data_dir)
    return affinity.coupon_affinity_pairs(t.transactions, t.coupon_items)


def affinity_redemption_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption rates of offers with and without customer-coupon affinity."""
    t = Tables(spark, data_dir)
    return affinity.affinity_redemption_lift(t.offers, t.transactions, t.coupon_items)


def offer_features_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan, without writing it."""
    t = Tables(spark, data_dir)
    return features.build_offer_features(t.campaigns, t.products, t.coupon_items,
                                         t.transactions, t.offers)


def offer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table, write it partitioned by campaign, and read it back.

    A rerun replaces the whole table.  ``out_dir`` defaults to a folder under
    the session's shared output folder.
    """
    path = out_dir or workspace(spark, "offer_features", data_tag(data_dir))
    features.write_features(offer_features_lazy(spark, data_dir), path)
    return features.read_features(spark, path)


def offer_features_as_of_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table from purchases dated before each offer's campaign start."""
    t = Tables(spark, data_dir)
    df = features.build_offer_features_as_of_campaign(
        t.campaigns, t.products, t.coupon_items, t.transactions, t.offers)
    return df.select(*features.AS_OF_COLUMNS)


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in RAW_TABLES}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column list with types for each raw table, as stored."""
    return profiling.table_overview({name: read_stored_table(spark, data_dir, name) for name in RAW_TABLES})


def missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total missing cells per raw table."""
    return profiling.missing_total(_raw(spark, data_dir))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column of every raw table."""
    return profiling.missing_by_column(_raw(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics rows per combination of missing columns."""
    return profiling.missing_patterns(Tables(spark, data_dir).demographics)


def category_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per level of every text column of the raw tables."""
    return profiling.category_level_counts(_raw(spark, data_dir))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of every column of the raw tables."""
    return profiling.distinct_value_counts(_raw(spark, data_dir))


def distinct_value_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct values of every column, for very large tables."""
    return profiling.distinct_value_counts_approx(_raw(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, quartiles, mean, maximum and missing count of purchase-line measures."""
    return profiling.column_summary(Tables(spark, data_dir).transactions, TRANSACTION_MEASURES)


def column_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As column_summary with sketch-based quartiles, for very large tables."""
    return profiling.column_summary_approx(Tables(spark, data_dir).transactions,
                                           TRANSACTION_MEASURES)


def campaign_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of campaign durations in days."""
    durations = cleaning.campaign_durations(Tables(spark, data_dir).campaigns)
    return (profiling.histogram(durations, "duration_days")
            .withColumnRenamed("n_values", "n_campaigns"))


def marital_children_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw marital status against raw number of children."""
    return profiling.crosstab(Tables(spark, data_dir).demographics, "marital_status",
                              "no_of_children", "n_customers")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label, overall and per split."""
    return reports.label_balance(Tables(spark, data_dir).offers)


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy in bits of the redemption label."""
    return reports.label_entropy(Tables(spark, data_dir).offers)


def repeated_offer_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(campaign, coupon, customer) combinations offered under several ids."""
    return reports.repeated_offer_triples(Tables(spark, data_dir).offers)


def duplicate_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines stored more than once, with their number of copies."""
    return reports.duplicate_lines(Tables(spark, data_dir).transactions)


def customer_coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, coupon lines, their share and the total coupon discount."""
    return reports.customer_coupon_usage(Tables(spark, data_dir).transactions)


def coupon_discount_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and customers, overall and with a coupon discount."""
    return reports.coupon_discount_line_count(Tables(spark, data_dir).transactions)


def brand_coupon_discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: lines, revenue, coupon discount and its share of revenue."""
    t = Tables(spark, data_dir)
    return reports.brand_coupon_discount_share(t.transactions, t.products)


def top_items_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items on the most purchase lines."""
    t = Tables(spark, data_dir)
    return reports.top_items_by_lines(t.transactions, t.products)


def unknown_item_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items named in purchases or coupon mappings but missing from the product table."""
    t = Tables(spark, data_dir)
    return reports.unknown_item_references(t.transactions, t.coupon_items, t.products)


def approx_distinct_buyers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and sketch-based distinct buyers per item."""
    return reports.approx_distinct_buyers_per_item(Tables(spark, data_dir).transactions)


def campaign_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, coupon lines and buyers inside each campaign's window."""
    t = Tables(spark, data_dir)
    return reports.campaign_window_sales(t.campaigns, t.transactions)


def redemption_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers, redemptions and rate per campaign."""
    t = Tables(spark, data_dir)
    return reports.redemption_rate_by_campaign(t.campaigns, t.offers)


def redemption_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption rate per age range and imputed marital status."""
    t = Tables(spark, data_dir)
    return reports.redemption_rate_by_segment(t.demographics, t.offers)


def offers_without_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers whose customer has no demographics row."""
    t = Tables(spark, data_dir)
    return reports.offers_without_demographics(t.demographics, t.offers)


def feature_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column of the feature table."""
    df = offer_features_lazy(spark, data_dir)
    report = profiling.missing_by_column({"offer_features": df})
    return report.select("column_name", "n_missing", "pct_missing")


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the six raw tables, quarantine unusable lines and write both; summary per table."""
    return load.load_raw_tables(spark, data_dir, out_dir or workspace(spark, "typed", data_tag(data_dir)))


def coupon_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coupon, the share of its distinct covered items in each category."""
    t = Tables(spark, data_dir)
    return coupons.coupon_category_mix(t.coupon_items, t.products)


def campaign_uplift_by_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign type, redemption-rate difference with and without affinity, with a 95% interval."""
    t = Tables(spark, data_dir)
    return affinity.campaign_uplift_by_affinity(t.campaigns, t.offers, t.transactions,
                                                t.coupon_items)


def customer_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer, days since the customer's last purchase and last coupon line before the campaign."""
    t = Tables(spark, data_dir)
    return features.build_customer_recency(t.campaigns, t.transactions, t.offers)


def redemption_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption rate by bands of days since the customer's last coupon line before the campaign."""
    t = Tables(spark, data_dir)
    recency = features.build_customer_recency(t.campaigns, t.transactions, t.offers)
    return features.redemption_by_recency(recency, t.offers)
