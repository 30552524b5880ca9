"""The offer feature table: one row per offer with campaign, coupon and customer features.

The plan is one lazy DataFrame.  Purchase lines meet the products once and
then their customer, where every customer feature is formed; coupon
features come from the mapping; the campaign table, small and bounded, is
broadcast after its size is checked.  The table is written partitioned by
campaign, so the training and test splits later read only their campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField, StructType)

from offerlens.functions.dates import parse_iso_strict
from offerlens.operators.affinity import coupon_affinity_pairs, offered_pair_affinity, with_affinity_flag
from offerlens.operators.cleaning import campaign_durations
from offerlens.operators.coupons import coupon_breadth
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.history import (affinity_as_of, item_first_days, profile_as_of,
                                         recency_as_of)
from offerlens.operators.purchases import customer_profile, purchase_rollup
from offerlens.sources.tables import read_csv, read_csv_table, write_csv_table

FEATURE_SCHEMA = StructType([
    StructField("id", LongType()), StructField("customer_id", LongType()),
    StructField("coupon_id", LongType()), StructField("campaign_id", LongType()),
    StructField("redemption_status", IntegerType()), StructField("duration_days", IntegerType()),
    StructField("coupon_n_items", LongType()), StructField("coupon_n_brands", LongType()),
    StructField("coupon_n_categories", LongType()), StructField("bought_n_brands", LongType()),
    StructField("bought_n_categories", LongType()), StructField("redeemed_n_items", LongType()),
    StructField("redeemed_n_brand_types", LongType()),
    StructField("redeemed_n_categories", LongType()),
    StructField("bought_coupon_item", IntegerType()), StructField("avg_price", DoubleType()),
    StructField("avg_quantity", DoubleType()), StructField("avg_other_discount", DoubleType()),
    StructField("avg_brand_coupon_discount", DoubleType()),
    StructField("campaign_type_y", IntegerType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# Purchase-history columns; the rest describe the offer, campaign or coupon.
HISTORY_COLUMNS = ["bought_n_brands", "bought_n_categories", "redeemed_n_items",
                   "redeemed_n_brand_types", "redeemed_n_categories", "bought_coupon_item",
                   "avg_price", "avg_quantity", "avg_other_discount", "avg_brand_coupon_discount"]
# Counts that mean "none" when the customer has no matching purchase.
ZERO_WHEN_ABSENT = ["redeemed_n_items", "redeemed_n_brand_types", "redeemed_n_categories",
                    "bought_coupon_item"]

# The campaign table does not grow with the data; above this many rows it is
# joined by shuffle instead of broadcast.
MAX_BROADCAST_CAMPAIGNS = 100_000


def _campaign_columns(campaigns: DataFrame) -> DataFrame:
    typed = campaign_durations(campaigns)
    type_y = F.when(F.col("campaign_type").isNotNull(),
                    (F.col("campaign_type") == "Y").cast("int"))
    return typed.select("campaign_id", "start_date", "duration_days",
                        type_y.alias("campaign_type_y"))


def _profile_columns(profile: DataFrame, keys: list[str]) -> DataFrame:
    return profile.select(*keys, "bought_n_brands", "bought_n_categories", "redeemed_n_items",
                          "redeemed_n_brand_types", "redeemed_n_categories", "avg_price",
                          "avg_quantity", "avg_other_discount", "avg_brand_coupon_discount")


def _finish(df: DataFrame) -> DataFrame:
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_WHEN_ABSENT})
    return filled.select(*(F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in FEATURE_SCHEMA.fields))


def build_offer_features(campaigns: DataFrame, products: DataFrame, coupon_items: DataFrame,
                         transactions: DataFrame, offers: DataFrame) -> DataFrame:
    """One feature row per offer (lazy plan).

    Purchase features use every purchase line, whatever its date.  A key with
    no match gives null, except the redeemed counts and the affinity flag,
    which become 0.  Demographics are not used.
    """
    affinity = offered_pair_affinity(offers, transactions, coupon_items)
    return _with_context(with_affinity_flag(offers, affinity), campaigns, products, coupon_items, transactions)


def _with_context(offers: DataFrame, campaigns: DataFrame, products: DataFrame, coupon_items: DataFrame,
                  transactions: DataFrame) -> DataFrame:
    """Feature rows of offers that carry their affinity flag."""
    coupons = coupon_breadth(coupon_items, products).drop("coupon_n_brand_types")
    profile = _profile_columns(customer_profile(transactions, products), ["customer_id"])
    camp = broadcast_if_small(_campaign_columns(campaigns).drop("start_date"),
                              MAX_BROADCAST_CAMPAIGNS)
    df = (offers.join(camp, "campaign_id", "left")
          .join(coupons, "coupon_id", "left")
          .join(profile, "customer_id", "left"))
    return _finish(df)


def build_candidate_features(campaigns: DataFrame, products: DataFrame, coupon_items: DataFrame,
                             transactions: DataFrame, offers: DataFrame) -> DataFrame:
    """Feature rows of offers that could be made: coupons for customers who never had them.

    Candidates are customers who bought an item that a coupon covers, without
    any offer of that coupon.  Each is taken as an offer of the latest campaign:
    of those with a type and two usable dates the one that starts last, ties to
    the higher id.  Without such a campaign there are none.  ``id`` and
    ``redemption_status`` are null.
    """
    latest = (campaign_durations(campaigns).where("campaign_type in ('X', 'Y') and duration_days is not null")
              .orderBy(F.desc("start_date"), F.desc("campaign_id")).first())
    pairs = coupon_affinity_pairs(transactions, coupon_items).select("customer_id", "coupon_id")
    new = pairs.join(offers.select("customer_id", "coupon_id").distinct(), ["customer_id", "coupon_id"], "left_anti")
    new = new.where(F.lit(latest is not None)).withColumns({
        "id": F.lit(None).cast("long"), "redemption_status": F.lit(None).cast("int"), "bought_coupon_item": F.lit(1),
        "campaign_id": F.lit(latest.campaign_id if latest else None).cast("long")})
    return _with_context(new, campaigns, products, coupon_items, transactions)


def build_offer_features_as_of_campaign(campaigns: DataFrame, products: DataFrame,
                                        coupon_items: DataFrame, transactions: DataFrame,
                                        offers: DataFrame) -> DataFrame:
    """The feature table built only from purchases dated before each offer's campaign.

    Purchase lines with a usable date are rolled up per (customer, item, day).
    History features for each distinct (customer, campaign start) cut-off are
    running totals over the customer's days (see :mod:`offerlens.operators.history`),
    so purchase rows are never repeated per cut-off.  The affinity flag
    compares the first day the customer bought one of the coupon's items with
    the campaign start.
    """
    camp = broadcast_if_small(_campaign_columns(campaigns), MAX_BROADCAST_CAMPAIGNS)
    dated = (transactions.withColumn("day", parse_iso_strict("date"))
             .where(F.col("day").isNotNull()))
    daily = purchase_rollup(dated, keys=("customer_id", "day"))
    items = item_first_days(daily, products)
    offers_c = offers.join(camp, "campaign_id", "left")
    cutoffs = (offers_c.where(F.col("start_date").isNotNull())
               .select("customer_id", "start_date").distinct())
    profile = profile_as_of(daily, products, cutoffs, items)
    affinity = affinity_as_of(offers_c.select("customer_id", "coupon_id").distinct(),
                              coupon_items, items)
    coupons = coupon_breadth(coupon_items, products).drop("coupon_n_brand_types")
    hit = F.col("first_affinity_day") < F.col("start_date")
    df = (offers_c.join(affinity, ["customer_id", "coupon_id"], "left")
          .withColumn("bought_coupon_item", F.when(hit, 1))
          .join(coupons, "coupon_id", "left")
          .join(profile, ["customer_id", "start_date"], "left"))
    return _finish(df)


def build_customer_recency(campaigns: DataFrame, transactions: DataFrame,
                           offers: DataFrame) -> DataFrame:
    """Per offer: days from the customer's last purchase, and last coupon line, to campaign start.

    Only lines with a usable date strictly before the campaign's start count.
    Null when there is none, or when the campaign or its start is unknown.
    """
    camp = broadcast_if_small(_campaign_columns(campaigns).select("campaign_id", "start_date"),
                              MAX_BROADCAST_CAMPAIGNS)
    dated = (transactions.withColumn("day", parse_iso_strict("date"))
             .where(F.col("day").isNotNull()))
    offers_c = offers.join(camp, "campaign_id", "left")
    cutoffs = (offers_c.where(F.col("start_date").isNotNull())
               .select("customer_id", "start_date").distinct())
    return (offers_c.join(recency_as_of(dated, cutoffs), ["customer_id", "start_date"], "left")
            .select("id", "customer_id", "campaign_id", "days_since_last_purchase",
                    "days_since_last_redemption"))


# Upper edges, in days, of the recency bands of redemption_by_recency: 0-7, 8-30,
# 31-90, 91-365 and over 365 days since the last coupon-discounted purchase.
RECENCY_BAND_EDGES = (7, 30, 90, 365)


def recency_band(days: str) -> Column:
    """Band label of a day count: 'none' when null, else '<=7' ... '>365'."""
    c = F.col(days)
    out = F.when(c.isNull(), F.lit("none"))
    for edge in RECENCY_BAND_EDGES:
        out = out.when(c <= edge, F.lit(f"<={edge}"))
    return out.otherwise(F.lit(f">{RECENCY_BAND_EDGES[-1]}"))


def redemption_by_recency(recency: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers, redemptions and rate per band of days since the last coupon line.

    ``recency`` is the per-offer table of :func:`build_customer_recency`; it
    is joined back to the offers by id to read the label.
    """
    labelled = recency.join(offers.select("id", "redemption_status"), "id")
    return labelled.groupBy(recency_band("days_since_last_redemption").alias("recency_band")).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("redemption_status") == 1).alias("n_redeemed"),
    ).withColumn("redemption_rate", F.col("n_redeemed") / F.col("n_offers"))


AS_OF_COLUMNS = ["id", "campaign_id", "redemption_status", *HISTORY_COLUMNS]


def write_features(df: DataFrame, path: str) -> None:
    """Write a feature table partitioned by campaign, replacing the whole table.

    Rows are sorted by campaign within each task so that every task keeps one
    file open at a time; no shuffle is added for the write.
    """
    (df.sortWithinPartitions("campaign_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("campaign_id").parquet(path))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feature table back with its declared types and column order."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


CSV_FEATURES = StructType([f for f in FEATURE_SCHEMA.fields if f.name != "id"])


def csv_offer_features(spark: SparkSession, csv_dir: str, path: str) -> DataFrame:
    """Build the feature table from raw CSV files and hand it to modelling as CSV.

    ``csv_dir`` holds one folder or file ``<table>.csv`` per raw table.  The
    table is written without offer ids to ``path``, replacing an earlier run,
    and returned as read back from there.
    """
    raw = {name: read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
           for name in ("campaigns", "products", "coupon_items", "transactions", "offers")}
    write_csv_table(build_offer_features(**raw).select(*CSV_FEATURES.names), path)
    return read_csv(spark, path, CSV_FEATURES)


OFFER_FEATURES_SQL = """
WITH camp AS (
  SELECT campaign_id,
         CASE WHEN campaign_type IS NULL THEN NULL WHEN campaign_type = 'Y' THEN 1 ELSE 0 END AS campaign_type_y,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                        || substr(end_date, 1, 2), '%Y-%m-%d')::DATE END AS e
  FROM campaigns),
cp AS (
  SELECT c.coupon_id, count(DISTINCT c.item_id) AS coupon_n_items,
         count(DISTINCT p.brand) + max(CASE WHEN p.brand IS NULL THEN 1 ELSE 0 END) AS coupon_n_brands,
         count(DISTINCT p.category) + max(CASE WHEN p.category IS NULL THEN 1 ELSE 0 END) AS coupon_n_categories
  FROM coupon_items c LEFT JOIN products p ON c.item_id = p.item_id GROUP BY c.coupon_id),
ci AS (
  SELECT t.customer_id, t.item_id, p.brand, p.brand_type, p.category,
         count(*) FILTER (WHERE t.coupon_discount IS NOT NULL AND t.coupon_discount <> 0) AS k
  FROM transactions t LEFT JOIN products p ON t.item_id = p.item_id
  GROUP BY t.customer_id, t.item_id, p.brand, p.brand_type, p.category),
cb AS (
  SELECT customer_id,
         count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS bought_n_brands,
         count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS bought_n_categories,
         count(*) FILTER (WHERE k > 0) AS redeemed_n_items,
         count(DISTINCT brand_type) FILTER (WHERE k > 0)
           + coalesce(max(CASE WHEN brand_type IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_brand_types,
         count(DISTINCT category) FILTER (WHERE k > 0)
           + coalesce(max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_categories
  FROM ci GROUP BY customer_id),
ca AS (
  SELECT customer_id, avg(CAST(selling_price AS DOUBLE)) AS avg_price,
         avg(CAST(quantity AS DOUBLE)) AS avg_quantity,
         avg(CAST(other_discount AS DOUBLE)) AS avg_other_discount
  FROM transactions GROUP BY customer_id),
bm AS (
  SELECT customer_id, avg(m) AS avg_brand_coupon_discount
  FROM (SELECT t.customer_id, p.brand, avg(CAST(t.coupon_discount AS DOUBLE)) AS m
        FROM transactions t LEFT JOIN products p ON t.item_id = p.item_id
        GROUP BY t.customer_id, p.brand) GROUP BY customer_id),
aff AS (
  SELECT DISTINCT b.customer_id, c.coupon_id
  FROM (SELECT DISTINCT customer_id, item_id FROM transactions) b
  JOIN (SELECT DISTINCT coupon_id, item_id FROM coupon_items) c ON b.item_id = c.item_id)
SELECT o.id, o.customer_id, o.coupon_id, o.campaign_id, o.redemption_status,
       CAST(camp.e - camp.s AS INTEGER) AS duration_days,
       cp.coupon_n_items, cp.coupon_n_brands, cp.coupon_n_categories,
       cb.bought_n_brands, cb.bought_n_categories,
       coalesce(cb.redeemed_n_items, 0) AS redeemed_n_items,
       coalesce(cb.redeemed_n_brand_types, 0) AS redeemed_n_brand_types,
       coalesce(cb.redeemed_n_categories, 0) AS redeemed_n_categories,
       CASE WHEN aff.customer_id IS NULL THEN 0 ELSE 1 END AS bought_coupon_item,
       ca.avg_price, ca.avg_quantity, ca.avg_other_discount, bm.avg_brand_coupon_discount,
       camp.campaign_type_y
FROM offers o
LEFT JOIN camp ON o.campaign_id = camp.campaign_id
LEFT JOIN cp ON o.coupon_id = cp.coupon_id
LEFT JOIN cb ON o.customer_id = cb.customer_id
LEFT JOIN ca ON o.customer_id = ca.customer_id
LEFT JOIN bm ON o.customer_id = bm.customer_id
LEFT JOIN aff ON o.customer_id = aff.customer_id AND o.coupon_id = aff.coupon_id
"""

OFFER_FEATURES_AS_OF_CAMPAIGN_SQL = """
WITH camp AS (
  SELECT campaign_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS s
  FROM campaigns),
o AS (SELECT offers.*, camp.s FROM offers LEFT JOIN camp ON offers.campaign_id = camp.campaign_id),
cut AS (SELECT DISTINCT customer_id, s FROM o WHERE s IS NOT NULL),
tr AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
       FROM transactions),
h AS (SELECT cut.s, tr.* FROM tr JOIN cut ON tr.customer_id = cut.customer_id
      WHERE tr.day IS NOT NULL AND tr.day < cut.s),
ci AS (
  SELECT h.customer_id, h.s, h.item_id, p.brand, p.brand_type, p.category,
         count(*) FILTER (WHERE h.coupon_discount IS NOT NULL AND h.coupon_discount <> 0) AS k
  FROM h LEFT JOIN products p ON h.item_id = p.item_id
  GROUP BY h.customer_id, h.s, h.item_id, p.brand, p.brand_type, p.category),
cb AS (
  SELECT customer_id, s,
         count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS bought_n_brands,
         count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS bought_n_categories,
         count(*) FILTER (WHERE k > 0) AS redeemed_n_items,
         count(DISTINCT brand_type) FILTER (WHERE k > 0)
           + coalesce(max(CASE WHEN brand_type IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_brand_types,
         count(DISTINCT category) FILTER (WHERE k > 0)
           + coalesce(max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_categories
  FROM ci GROUP BY customer_id, s),
ca AS (
  SELECT customer_id, s, avg(CAST(selling_price AS DOUBLE)) AS avg_price,
         avg(CAST(quantity AS DOUBLE)) AS avg_quantity,
         avg(CAST(other_discount AS DOUBLE)) AS avg_other_discount
  FROM h GROUP BY customer_id, s),
bm AS (
  SELECT customer_id, s, avg(m) AS avg_brand_coupon_discount
  FROM (SELECT h.customer_id, h.s, p.brand, avg(CAST(h.coupon_discount AS DOUBLE)) AS m
        FROM h LEFT JOIN products p ON h.item_id = p.item_id
        GROUP BY h.customer_id, h.s, p.brand) GROUP BY customer_id, s),
aff AS (
  SELECT DISTINCT h.customer_id, h.s, c.coupon_id
  FROM h JOIN (SELECT DISTINCT coupon_id, item_id FROM coupon_items) c ON h.item_id = c.item_id)
SELECT o.id, o.campaign_id, o.redemption_status,
       cb.bought_n_brands, cb.bought_n_categories,
       coalesce(cb.redeemed_n_items, 0) AS redeemed_n_items,
       coalesce(cb.redeemed_n_brand_types, 0) AS redeemed_n_brand_types,
       coalesce(cb.redeemed_n_categories, 0) AS redeemed_n_categories,
       CASE WHEN aff.customer_id IS NULL THEN 0 ELSE 1 END AS bought_coupon_item,
       ca.avg_price, ca.avg_quantity, ca.avg_other_discount, bm.avg_brand_coupon_discount
FROM o
LEFT JOIN cb ON o.customer_id = cb.customer_id AND o.s = cb.s
LEFT JOIN ca ON o.customer_id = ca.customer_id AND o.s = ca.s
LEFT JOIN bm ON o.customer_id = bm.customer_id AND o.s = bm.s
LEFT JOIN aff ON o.customer_id = aff.customer_id AND o.s = aff.s AND o.coupon_id = aff.coupon_id
"""

CUSTOMER_RECENCY_SQL = """
WITH camp AS (
  SELECT campaign_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS s
  FROM campaigns),
o AS (SELECT offers.*, camp.s FROM offers LEFT JOIN camp ON offers.campaign_id = camp.campaign_id),
tr AS (SELECT customer_id, coupon_discount,
              CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
       FROM transactions),
l AS (SELECT o.id, max(tr.day) AS last_day,
             max(tr.day) FILTER (WHERE tr.coupon_discount IS NOT NULL AND tr.coupon_discount <> 0)
               AS last_coupon_day
      FROM o JOIN tr ON o.customer_id = tr.customer_id AND tr.day < o.s
      GROUP BY o.id)
SELECT o.id, o.customer_id, o.campaign_id,
       CAST(o.s - l.last_day AS INTEGER) AS days_since_last_purchase,
       CAST(o.s - l.last_coupon_day AS INTEGER) AS days_since_last_redemption
FROM o LEFT JOIN l ON o.id = l.id
"""

REDEMPTION_BY_RECENCY_SQL = "WITH r AS (" + CUSTOMER_RECENCY_SQL + """),
b AS (SELECT CASE WHEN r.days_since_last_redemption IS NULL THEN 'none'
                  WHEN r.days_since_last_redemption <= 7 THEN '<=7'
                  WHEN r.days_since_last_redemption <= 30 THEN '<=30'
                  WHEN r.days_since_last_redemption <= 90 THEN '<=90'
                  WHEN r.days_since_last_redemption <= 365 THEN '<=365'
                  ELSE '>365' END AS recency_band, o.redemption_status
      FROM r JOIN offers o ON r.id = o.id)
SELECT recency_band, count(*) AS n_offers,
       count(*) FILTER (WHERE redemption_status = 1) AS n_redeemed,
       (count(*) FILTER (WHERE redemption_status = 1)) / count(*) AS redemption_rate
FROM b GROUP BY recency_band
"""
