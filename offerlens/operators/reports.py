"""Reports over offers, purchase lines and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_iso_strict
from offerlens.functions.exprs import is_coupon_line, ratio
from offerlens.operators.cleaning import campaign_durations, clean_demographics, split_name
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.profiling import HLL_LG_K
from offerlens.operators.purchases import with_item_attributes

# Campaign-sized tables (one row per campaign or campaign day) are broadcast
# when a count shows they hold at most this many rows.
MAX_BROADCAST_ROWS = 1_000_000


def label_balance(offers: DataFrame) -> DataFrame:
    """Count and share of each label, over all offers and per split."""
    tagged = offers.select("redemption_status", F.explode(F.array(
        F.lit("all"), split_name("campaign_id"))).alias("split")).where(F.col("split") != "none")
    counts = tagged.groupBy("split", "redemption_status").agg(
        F.count(F.lit(1)).alias("n_offers"))
    # At most three splits times the label values: a small window.
    share = F.col("n_offers") / F.sum("n_offers").over(Window.partitionBy("split"))
    return counts.select("split", "redemption_status", "n_offers", share.alias("share"))


LABEL_BALANCE_SQL = """
WITH t AS (
  SELECT 'all' AS split, redemption_status FROM offers
  UNION ALL
  SELECT CASE WHEN campaign_id < 14 THEN 'train' ELSE 'test' END, redemption_status
  FROM offers WHERE campaign_id <> 14),
c AS (SELECT split, redemption_status, count(*) AS n_offers FROM t GROUP BY 1, 2)
SELECT split, redemption_status, n_offers,
       n_offers / sum(n_offers) OVER (PARTITION BY split) AS share
FROM c
"""


def label_entropy(offers: DataFrame, label: str = "redemption_status") -> DataFrame:
    """Entropy in bits of the label, -sum p log2 p over the classes present."""
    counts = offers.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select("n", (F.col("n") / total).alias("p"))
    return shares.agg(F.sum("n").alias("n_offers"),
                      (F.lit(0.0) - F.sum(F.col("p") * F.log2("p"))).alias("entropy_bits"))


LABEL_ENTROPY_SQL = """
WITH c AS (SELECT redemption_status, count(*) AS n FROM offers GROUP BY 1),
p AS (SELECT n, n / sum(n) OVER () AS p FROM c)
SELECT sum(n) AS n_offers, 0.0 - sum(p * log2(p)) AS entropy_bits FROM p
"""


def repeated_offer_triples(offers: DataFrame) -> DataFrame:
    """(campaign, coupon, customer) combinations offered under more than one offer id."""
    return (offers.groupBy("campaign_id", "coupon_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("redemption_status") == 1).alias("n_redeemed"),
        F.min("id").alias("min_id")).where(F.col("n_offers") >= 2))


REPEATED_OFFER_TRIPLES_SQL = """
SELECT campaign_id, coupon_id, customer_id, count(*) AS n_offers,
       count(*) FILTER (WHERE redemption_status = 1) AS n_redeemed, min(id) AS min_id
FROM offers GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def duplicate_lines(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Distinct rows stored more than once, with their number of copies (nulls equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= 2))


DUPLICATE_TRANSACTION_LINES_SQL = """
SELECT date, customer_id, item_id, quantity, selling_price, other_discount, coupon_discount,
       count(*) AS n_copies
FROM transactions GROUP BY ALL HAVING count(*) >= 2
"""


def customer_coupon_usage(transactions: DataFrame) -> DataFrame:
    """Per customer: lines, coupon-discounted lines, their share and the total discount."""
    return transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_coupon_line()).alias("n_coupon_lines"),
        F.sum("coupon_discount").cast("decimal(28,2)").alias("total_coupon_discount"),
    ).select("customer_id", "n_lines", "n_coupon_lines",
             ratio("n_coupon_lines", "n_lines").alias("coupon_share"), "total_coupon_discount")


CUSTOMER_COUPON_USAGE_SQL = """
SELECT customer_id, count(*) AS n_lines,
       count(*) FILTER (WHERE coupon_discount IS NOT NULL AND coupon_discount <> 0) AS n_coupon_lines,
       (count(*) FILTER (WHERE coupon_discount IS NOT NULL AND coupon_discount <> 0)) / count(*) AS coupon_share,
       CAST(sum(coupon_discount) AS DECIMAL(28,2)) AS total_coupon_discount
FROM transactions GROUP BY customer_id
"""


def coupon_discount_line_count(transactions: DataFrame) -> DataFrame:
    """Lines and customers overall, and those with a coupon discount.

    Distinct customers are counted from a per-customer roll-up, so the hot
    customer is one row before the final count.
    """
    per_customer = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_coupon_line()).alias("k"))
    return per_customer.agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("n_coupon_lines"),
        F.count("customer_id").alias("n_customers"),
        F.count_if(F.col("k") > 0).alias("n_coupon_customers"))


COUPON_DISCOUNT_LINE_COUNT_SQL = """
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE coupon_discount IS NOT NULL AND coupon_discount <> 0) AS n_coupon_lines,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (WHERE coupon_discount IS NOT NULL AND coupon_discount <> 0)
         AS n_coupon_customers
FROM transactions
"""


def brand_coupon_discount_share(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand: lines, revenue, coupon discount given and its share of revenue.

    Lines are summed per item before the brand is attached, so the join sees
    one row per item however many lines an item has.
    """
    per_item = transactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("selling_price").alias("revenue"),
        F.sum("coupon_discount").alias("coupon_discount_total"))
    per_brand = with_item_attributes(per_item, products).groupBy("brand").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("coupon_discount_total").cast("decimal(28,2)").alias("coupon_discount_total"))
    share = F.when(F.col("revenue") != 0,
                   -F.col("coupon_discount_total").cast("double") / F.col("revenue").cast("double"))
    return per_brand.select("brand", "n_lines", "revenue", "coupon_discount_total",
                            share.alias("discount_share"))


BRAND_COUPON_DISCOUNT_SHARE_SQL = """
SELECT p.brand, count(*) AS n_lines,
       CAST(sum(t.selling_price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(t.coupon_discount) AS DECIMAL(28,2)) AS coupon_discount_total,
       CASE WHEN sum(t.selling_price) <> 0
            THEN -CAST(sum(t.coupon_discount) AS DOUBLE) / CAST(sum(t.selling_price) AS DOUBLE) END
         AS discount_share
FROM transactions t LEFT JOIN products p ON t.item_id = p.item_id
GROUP BY p.brand
"""


def top_items_by_lines(transactions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k items on the most purchase lines, ties to the smaller item id.

    Lines are counted per (item, customer) first, then per item, so buyers
    are counted exactly without a distinct aggregate on the raw lines.
    """
    per_item = (transactions.groupBy("item_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("item_id").agg(F.sum("n").alias("n_lines"),
                                        F.count(F.lit(1)).alias("n_buyers")))
    top = per_item.orderBy(F.desc("n_lines"), F.asc("item_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_lines"), F.asc("item_id")))
    return (with_item_attributes(top, products)
            .select(rank.cast("int").alias("rank"), "item_id", "n_lines", "n_buyers",
                    "brand", "category"))


TOP_ITEMS_BY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, t.item_id) AS INTEGER) AS rank,
       t.item_id, n_lines, n_buyers, p.brand, p.category
FROM (SELECT item_id, count(*) AS n_lines, count(DISTINCT customer_id) AS n_buyers
      FROM transactions GROUP BY item_id ORDER BY n_lines DESC, item_id LIMIT 10) t
LEFT JOIN products p ON t.item_id = p.item_id
"""


def unknown_item_references(transactions: DataFrame, coupon_items: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Items named in purchases or coupon mappings but missing from the product table."""
    lines = transactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_lines"))
    mapping = coupon_items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_coupon_rows"), F.count_distinct("coupon_id").alias("n_coupons"))
    named = lines.join(mapping, "item_id", "full")
    unknown = named.join(products.select("item_id"), "item_id", "left_anti")
    return unknown.select(
        "item_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_coupon_rows", F.lit(0)).cast("long").alias("n_coupon_rows"),
        F.coalesce("n_coupons", F.lit(0)).cast("long").alias("n_coupons"))


UNKNOWN_ITEM_REFERENCES_SQL = """
WITH l AS (SELECT item_id, count(*) AS n_lines FROM transactions GROUP BY item_id),
m AS (SELECT item_id, count(*) AS n_coupon_rows, count(DISTINCT coupon_id) AS n_coupons
      FROM coupon_items GROUP BY item_id),
n AS (SELECT coalesce(l.item_id, m.item_id) AS item_id, l.n_lines, m.n_coupon_rows, m.n_coupons
      FROM l FULL JOIN m ON l.item_id = m.item_id)
SELECT item_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_coupon_rows, 0) AS n_coupon_rows,
       coalesce(n_coupons, 0) AS n_coupons
FROM n WHERE item_id NOT IN (SELECT item_id FROM products WHERE item_id IS NOT NULL)
"""


def approx_distinct_buyers_per_item(transactions: DataFrame) -> DataFrame:
    """Exact line count and approximate distinct buyers per item.

    Each item keeps a HyperLogLog sketch of its buyers that merges map-side,
    so a hot item never gathers its buyer list in one place.  Small buyer sets
    stay in the sketch's exact list mode.
    """
    return transactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("long")
        .alias("n_buyers"))


def campaign_window_sales(campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Lines, revenue, coupon lines and buyers inside each campaign's date window.

    The overlapping windows are expanded into one row per (campaign, day),
    a table bounded by the campaigns' total length, so the range condition
    becomes an equi-join on the day.  Lines are first rolled up per (day,
    customer), so the join and the distinct-buyer count see far fewer rows.
    """
    typed = campaign_durations(campaigns).where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    days = typed.select("campaign_id", F.explode(F.when(
        F.col("end_date") >= F.col("start_date"),
        F.sequence("start_date", "end_date")).otherwise(F.array())).alias("day"))
    days = broadcast_if_small(days, MAX_BROADCAST_ROWS)
    daily = (transactions.withColumn("day", parse_iso_strict("date"))
             .where(F.col("day").isNotNull())
             .groupBy("day", "customer_id").agg(
                 F.count(F.lit(1)).alias("n_lines"), F.sum("selling_price").alias("revenue"),
                 F.count_if(is_coupon_line()).alias("n_coupon_lines")))
    per_campaign = days.join(daily, "day").groupBy("campaign_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"),
        F.sum("n_coupon_lines").alias("n_coupon_lines"),
        F.count_distinct("customer_id").alias("n_customers"))
    return typed.select("campaign_id").join(per_campaign, "campaign_id", "left").select(
        "campaign_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("n_coupon_lines", F.lit(0)).cast("long").alias("n_coupon_lines"),
        F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"))


def redemption_rate_by_campaign(campaigns: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers, redemptions and rate per campaign, with its type and duration."""
    per = offers.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("redemption_status") == 1).alias("n_redeemed"))
    camp = broadcast_if_small(
        campaign_durations(campaigns).select("campaign_id", "campaign_type", "duration_days"),
        MAX_BROADCAST_ROWS)
    return per.join(camp, "campaign_id", "left").select(
        "campaign_id", "campaign_type", "duration_days", "n_offers", "n_redeemed",
        ratio("n_redeemed", "n_offers").alias("redemption_rate"))


def redemption_rate_by_segment(demographics: DataFrame, offers: DataFrame) -> DataFrame:
    """Redemption rate per age range and imputed marital status of the offered customer.

    Offers are counted per customer first, so the join with demographics sees
    one row per offered customer.
    """
    per_customer = offers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("redemption_status") == 1).alias("r"))
    segs = clean_demographics(demographics).select("customer_id", "age_range", "marital_status")
    return (per_customer.join(segs, "customer_id", "left")
            .groupBy("age_range", "marital_status")
            .agg(F.sum("n").alias("n_offers"), F.sum("r").alias("n_redeemed"))
            .select("age_range", "marital_status", "n_offers", "n_redeemed",
                    ratio("n_redeemed", "n_offers").alias("redemption_rate")))


def offers_without_demographics(demographics: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers, and their share, whose customer has no demographics row."""
    per_customer = offers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = demographics.select("customer_id").distinct().withColumn("_known", F.lit(True))
    flagged = per_customer.join(known, "customer_id", "left")
    missing = F.col("_known").isNull()
    return flagged.agg(
        F.sum("n").cast("long").alias("n_offers"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("n_without"),
        F.count_if(missing).alias("n_customers_without"),
    ).select("n_offers", "n_without",
             (100.0 * ratio("n_without", "n_offers")).alias("pct_without"),
             "n_customers_without")


CAMPAIGN_WINDOW_SALES_SQL = """
WITH c AS (
  SELECT campaign_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                        || substr(end_date, 1, 2), '%Y-%m-%d')::DATE END AS e
  FROM campaigns),
t AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day FROM transactions)
SELECT c.campaign_id, count(t.day) AS n_lines,
       CAST(coalesce(sum(t.selling_price), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE t.coupon_discount IS NOT NULL AND t.coupon_discount <> 0) AS n_coupon_lines,
       count(DISTINCT t.customer_id) AS n_customers
FROM c LEFT JOIN t ON t.day IS NOT NULL AND t.day BETWEEN c.s AND c.e
WHERE c.s IS NOT NULL AND c.e IS NOT NULL
GROUP BY c.campaign_id
"""

REDEMPTION_RATE_BY_CAMPAIGN_SQL = """
WITH d AS (
  SELECT campaign_id, campaign_type,
         CAST(CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                        || substr(end_date, 1, 2), '%Y-%m-%d')::DATE END
         - CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS INTEGER) AS duration_days
  FROM campaigns)
SELECT o.campaign_id, d.campaign_type, d.duration_days, count(*) AS n_offers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed,
       (count(*) FILTER (WHERE o.redemption_status = 1)) / count(*) AS redemption_rate
FROM offers o LEFT JOIN d ON o.campaign_id = d.campaign_id
GROUP BY o.campaign_id, d.campaign_type, d.duration_days
"""

REDEMPTION_RATE_BY_SEGMENT_SQL = """
WITH t AS (
  SELECT customer_id, age_range, marital_status,
         CASE WHEN family_size = '5+' THEN 5 ELSE TRY_CAST(family_size AS INTEGER) END
           - COALESCE(CASE WHEN no_of_children = '3+' THEN 3
                           ELSE TRY_CAST(no_of_children AS INTEGER) END, 0) AS adults
  FROM demographics),
d AS (SELECT customer_id, age_range,
             COALESCE(marital_status, CASE WHEN adults = 1 THEN 'Single'
                                           WHEN adults = 2 THEN 'Married' END) AS marital_status
      FROM t)
SELECT d.age_range, d.marital_status, count(*) AS n_offers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed,
       (count(*) FILTER (WHERE o.redemption_status = 1)) / count(*) AS redemption_rate
FROM offers o LEFT JOIN d ON o.customer_id = d.customer_id
GROUP BY d.age_range, d.marital_status
"""

OFFERS_WITHOUT_DEMOGRAPHICS_SQL = """
WITH o AS (SELECT offers.customer_id,
                  offers.customer_id NOT IN (SELECT customer_id FROM demographics) AS missing
           FROM offers)
SELECT count(*) AS n_offers, count(*) FILTER (WHERE missing) AS n_without,
       100.0 * (count(*) FILTER (WHERE missing)) / count(*) AS pct_without,
       count(DISTINCT customer_id) FILTER (WHERE missing) AS n_customers_without
FROM o
"""
