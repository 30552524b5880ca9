"""Customer-coupon affinity: has the customer bought an item the coupon covers?

The join behind it is many-to-many on item_id: a popular item multiplies its
buyers by the coupons that cover it.  Both sides are reduced to distinct
pairs before they meet, so repeated purchase lines and repeated mapping rows
never multiply the fan-out.  A hot item's buyers are spread over many tasks
by adaptive execution's skew-join split, which cuts the oversized partition
of the larger side and pairs each slice with that item's coupons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.cleaning import campaign_durations
from offerlens.operators.joins import broadcast_if_small


def bought_items(transactions: DataFrame) -> DataFrame:
    """Distinct (customer_id, item_id) pairs ever bought."""
    return transactions.select("customer_id", "item_id").distinct()


def covered_items(coupon_items: DataFrame) -> DataFrame:
    """Distinct (coupon_id, item_id) pairs of the mapping."""
    return coupon_items.select("coupon_id", "item_id").distinct()


def coupon_affinity_pairs(transactions: DataFrame, coupon_items: DataFrame) -> DataFrame:
    """Every (customer, coupon) pair where the customer bought an item the coupon covers.

    ``n_items_bought`` counts the distinct covered items the customer bought.
    """
    triples = bought_items(transactions).join(covered_items(coupon_items), "item_id")
    return triples.groupBy("customer_id", "coupon_id").agg(
        F.count(F.lit(1)).alias("n_items_bought"))


COUPON_AFFINITY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM transactions),
c AS (SELECT DISTINCT coupon_id, item_id FROM coupon_items)
SELECT b.customer_id, c.coupon_id, count(*) AS n_items_bought
FROM b JOIN c ON b.item_id = c.item_id
GROUP BY b.customer_id, c.coupon_id
"""


def offered_pair_affinity(offers: DataFrame, transactions: DataFrame, coupon_items: DataFrame) -> DataFrame:
    """Affinity restricted to the (customer, coupon) pairs that were offered.

    Each offered pair meets two lists, the items of its coupon and those its
    customer bought, and stays if they share one.  So there is one row per
    offered pair, never one per item, and the work does not grow with the
    buyers of the most popular item.  Returns the distinct offered pairs that
    have affinity.
    """
    offered = offers.select("customer_id", "coupon_id").distinct()
    # Sets form before the shuffle, so each task sends a customer's items once, without repeats.
    covered = coupon_items.groupBy("coupon_id").agg(F.collect_set("item_id").alias("covered"))
    owned = transactions.groupBy("customer_id").agg(F.collect_set("item_id").alias("owned"))
    return (offered.join(covered, "coupon_id").join(owned, "customer_id")
            .where(F.arrays_overlap("covered", "owned")).select("customer_id", "coupon_id"))


def with_affinity_flag(offers: DataFrame, pairs: DataFrame,
                       name: str = "bought_coupon_item") -> DataFrame:
    """Left-join a 0/1 flag: 1 when (customer_id, coupon_id) is among ``pairs``."""
    flagged = pairs.select("customer_id", "coupon_id").withColumn("_hit", F.lit(1))
    return (offers.join(flagged, ["customer_id", "coupon_id"], "left")
            .withColumn(name, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_hit"))


def affinity_redemption_lift(offers: DataFrame, transactions: DataFrame,
                             coupon_items: DataFrame) -> DataFrame:
    """Redemption rate of offers with and without customer-coupon affinity."""
    flagged = with_affinity_flag(offers, offered_pair_affinity(offers, transactions, coupon_items))
    return flagged.groupBy("bought_coupon_item").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("redemption_status") == 1).alias("redeemed"),
    ).withColumn("redemption_rate", F.col("redeemed") / F.col("offers"))


AFFINITY_REDEMPTION_LIFT_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM transactions),
c AS (SELECT DISTINCT coupon_id, item_id FROM coupon_items),
p AS (SELECT DISTINCT b.customer_id, c.coupon_id FROM b JOIN c ON b.item_id = c.item_id),
f AS (SELECT o.*, CASE WHEN p.customer_id IS NULL THEN 0 ELSE 1 END AS bought_coupon_item
      FROM offers o LEFT JOIN p ON o.customer_id = p.customer_id AND o.coupon_id = p.coupon_id)
SELECT CAST(bought_coupon_item AS INTEGER) AS bought_coupon_item, count(*) AS offers,
       count(*) FILTER (WHERE redemption_status = 1) AS redeemed,
       (count(*) FILTER (WHERE redemption_status = 1)) / count(*) AS redemption_rate
FROM f GROUP BY bought_coupon_item
"""


# Two-sided 95% normal quantile of the uplift interval.
Z_95 = 1.959963984540054
# The campaign table does not grow with the data; above this many rows it is
# joined by shuffle instead of broadcast.
MAX_BROADCAST_CAMPAIGNS = 100_000


def campaign_uplift_by_affinity(campaigns: DataFrame, offers: DataFrame,
                                transactions: DataFrame, coupon_items: DataFrame) -> DataFrame:
    """Per campaign type: redemption rates with and without affinity, and their difference.

    The difference (with minus without) has a 95% Wald interval,
    diff +- z sqrt(p1 (1 - p1) / n1 + p0 (1 - p0) / n0); it is null when
    either group is empty.  Offers of an unknown campaign have a null type.
    The campaign table is broadcast only after its size is checked.
    """
    flagged = with_affinity_flag(offers, offered_pair_affinity(offers, transactions, coupon_items))
    per_campaign = flagged.groupBy("campaign_id").agg(
        F.count_if(F.col("bought_coupon_item") == 1).alias("n1"),
        F.count_if((F.col("bought_coupon_item") == 1) & (F.col("redemption_status") == 1))
        .alias("r1"),
        F.count_if(F.col("bought_coupon_item") == 0).alias("n0"),
        F.count_if((F.col("bought_coupon_item") == 0) & (F.col("redemption_status") == 1))
        .alias("r0"))
    types = broadcast_if_small(campaign_durations(campaigns).select("campaign_id", "campaign_type"),
                               MAX_BROADCAST_CAMPAIGNS)
    per_type = (per_campaign.join(types, "campaign_id", "left").groupBy("campaign_type")
                .agg(*(F.sum(c).alias(c) for c in ("n1", "r1", "n0", "r0"))))
    p1 = F.try_divide(F.col("r1").cast("double"), F.col("n1").cast("double"))
    p0 = F.try_divide(F.col("r0").cast("double"), F.col("n0").cast("double"))
    se = F.sqrt(F.try_divide(p1 * (1 - p1), F.col("n1").cast("double"))
                + F.try_divide(p0 * (1 - p0), F.col("n0").cast("double")))
    return per_type.select(
        "campaign_type", F.col("n1").alias("offers_with_affinity"),
        p1.alias("rate_with_affinity"), F.col("n0").alias("offers_without_affinity"),
        p0.alias("rate_without_affinity"), (p1 - p0).alias("uplift"),
        (p1 - p0 - F.lit(Z_95) * se).alias("uplift_lower"),
        (p1 - p0 + F.lit(Z_95) * se).alias("uplift_upper"))

CAMPAIGN_UPLIFT_BY_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM transactions),
c AS (SELECT DISTINCT coupon_id, item_id FROM coupon_items),
p AS (SELECT DISTINCT b.customer_id, c.coupon_id FROM b JOIN c ON b.item_id = c.item_id),
f AS (SELECT o.*, CASE WHEN p.customer_id IS NULL THEN 0 ELSE 1 END AS k
      FROM offers o LEFT JOIN p ON o.customer_id = p.customer_id AND o.coupon_id = p.coupon_id),
g AS (SELECT cm.campaign_type,
             count(*) FILTER (WHERE k = 1) AS n1,
             count(*) FILTER (WHERE k = 1 AND redemption_status = 1) AS r1,
             count(*) FILTER (WHERE k = 0) AS n0,
             count(*) FILTER (WHERE k = 0 AND redemption_status = 1) AS r0
      FROM f LEFT JOIN campaigns cm ON f.campaign_id = cm.campaign_id
      GROUP BY cm.campaign_type),
r AS (SELECT *, CASE WHEN n1 > 0 THEN r1 / n1 END AS p1, CASE WHEN n0 > 0 THEN r0 / n0 END AS p0
      FROM g)
SELECT campaign_type, n1 AS offers_with_affinity, p1 AS rate_with_affinity,
       n0 AS offers_without_affinity, p0 AS rate_without_affinity, p1 - p0 AS uplift,
       p1 - p0 - 1.959963984540054 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS uplift_lower,
       p1 - p0 + 1.959963984540054 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS uplift_upper
FROM r
"""
