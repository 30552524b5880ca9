"""The purchases behind redeemed offers.

Coupon-discounted lines are summed per customer, item and day first.  A
redeemed offer then meets those sums over its coupon's items, on customer and
item, and keeps the days of its campaign.  Neither key of the join has a
dominant value: the busiest item is spread over its buyers, and a customer who
buys much is spread over items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_iso_strict
from offerlens.functions.exprs import cents, cents_to_money, is_coupon_line
from offerlens.operators.affinity import covered_items
from offerlens.operators.cleaning import campaign_durations
from offerlens.operators.joins import broadcast_if_small


def redeemed_offer_purchases(campaigns: DataFrame, coupon_items: DataFrame, transactions: DataFrame,
                             offers: DataFrame) -> DataFrame:
    """Per redeemed offer, the discounted lines that its customer bought with it.

    A line counts when the coupon covers its item, a coupon discount applied
    and its day lies within the campaign, both ends included.  It counts for
    every offer it fits.  Returns the offer's keys, ``n_lines``, ``first_date``,
    ``revenue`` and ``coupon_discount``; an offer without such lines, or whose
    campaign dates are unknown, has 0, null, 0 and 0.
    """
    redeemed = offers.where("redemption_status = 1").select("id", "campaign_id", "coupon_id", "customer_id")
    days = broadcast_if_small(campaign_durations(campaigns).where("start_date <= end_date")
                              .select("campaign_id", "start_date", "end_date"), 100_000)
    # Offers alike in customer, coupon and campaign have the same lines, which are found once.
    keys = ["customer_id", "coupon_id", "campaign_id"]
    wanted = redeemed.select(*keys).distinct().join(days, "campaign_id")
    lines = (transactions.where(is_coupon_line()).withColumn("day", parse_iso_strict("date")).where("day is not null")
             .join(wanted.select("customer_id").distinct(), "customer_id", "left_semi")
             .groupBy("customer_id", "item_id", "day")
             .agg(F.count("*").alias("n"), F.sum(cents("selling_price")).alias("price"),
                  F.sum(cents("coupon_discount")).alias("discount")))
    found = (wanted.join(covered_items(coupon_items), "coupon_id").join(lines, ["customer_id", "item_id"])
             .where(F.col("day").between(F.col("start_date"), F.col("end_date")))
             .groupBy(*keys).agg(F.sum("n").alias("n_lines"), F.min("day").alias("first_date"),
                                 F.sum("price").alias("price"), F.sum("discount").alias("discount")))
    none = F.lit(0).cast("long")
    return redeemed.join(found, keys, "left").select(
        "id", "campaign_id", "coupon_id", "customer_id", F.coalesce("n_lines", none).alias("n_lines"), "first_date",
        cents_to_money(F.coalesce("price", none)).alias("revenue"),
        cents_to_money(F.coalesce("discount", none)).alias("coupon_discount"))


REDEEMED_OFFER_PURCHASES_SQL = """
WITH camp AS (
  SELECT campaign_id, s, e FROM (
    SELECT campaign_id,
      CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
        try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                     || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                     || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS s,
      CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
        try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                     || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                     || substr(end_date, 1, 2), '%Y-%m-%d')::DATE END AS e
    FROM campaigns)),
t AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM transactions WHERE coupon_discount <> 0),
hit AS (
  SELECT o.id, t.day, t.selling_price, t.coupon_discount
  FROM offers o JOIN camp ON o.campaign_id = camp.campaign_id
  JOIN t ON t.customer_id = o.customer_id AND t.day BETWEEN camp.s AND camp.e
  WHERE o.redemption_status = 1
    AND EXISTS (SELECT 1 FROM coupon_items c WHERE c.coupon_id = o.coupon_id AND c.item_id = t.item_id))
SELECT o.id, o.campaign_id, o.coupon_id, o.customer_id, count(hit.id) AS n_lines, min(hit.day) AS first_date,
       CAST(coalesce(sum(hit.selling_price), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(hit.coupon_discount), 0) AS DECIMAL(28,2)) AS coupon_discount
FROM offers o LEFT JOIN hit ON hit.id = o.id
WHERE o.redemption_status = 1
GROUP BY o.id, o.campaign_id, o.coupon_id, o.customer_id
"""
