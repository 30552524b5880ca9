"""Coupon-side features and reports over the coupon-item mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.exprs import is_coupon_line, n_values_with_null
from offerlens.operators.purchases import with_item_attributes


def coupon_item_attributes(coupon_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every coupon-item mapping row, repeats kept, with its item's attributes."""
    return with_item_attributes(coupon_items, products).select(
        "coupon_id", "item_id", "brand", "brand_type", "category")


COUPON_ITEM_ATTRIBUTES_SQL = """
SELECT c.coupon_id, c.item_id, p.brand, p.brand_type, p.category
FROM coupon_items c LEFT JOIN products p ON c.item_id = p.item_id
"""


def coupon_breadth(coupon_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items, brands, brand types and categories each coupon covers.

    A missing attribute (or an unknown item) counts as a value of its own.
    """
    return with_item_attributes(coupon_items, products).groupBy("coupon_id").agg(
        F.count_distinct("item_id").alias("coupon_n_items"),
        n_values_with_null("brand").alias("coupon_n_brands"),
        n_values_with_null("brand_type").alias("coupon_n_brand_types"),
        n_values_with_null("category").alias("coupon_n_categories"))


COUPON_BREADTH_SQL = """
SELECT c.coupon_id,
       count(DISTINCT c.item_id) AS coupon_n_items,
       count(DISTINCT p.brand) + max(CASE WHEN p.brand IS NULL THEN 1 ELSE 0 END) AS coupon_n_brands,
       count(DISTINCT p.brand_type) + max(CASE WHEN p.brand_type IS NULL THEN 1 ELSE 0 END) AS coupon_n_brand_types,
       count(DISTINCT p.category) + max(CASE WHEN p.category IS NULL THEN 1 ELSE 0 END) AS coupon_n_categories
FROM coupon_items c LEFT JOIN products p ON c.item_id = p.item_id
GROUP BY c.coupon_id
"""


def mapping_rows_by(coupon_items: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Coupon-item mapping rows per value of an item attribute, null a value of its own."""
    return (with_item_attributes(coupon_items, products)
            .groupBy(attribute).agg(F.count(F.lit(1)).alias("n_rows")))


COUPON_ITEMS_BY_CATEGORY_SQL = """
SELECT p.category, count(*) AS n_rows
FROM coupon_items c LEFT JOIN products p ON c.item_id = p.item_id GROUP BY p.category
"""

COUPON_ITEMS_BY_BRAND_TYPE_SQL = """
SELECT p.brand_type, count(*) AS n_rows
FROM coupon_items c LEFT JOIN products p ON c.item_id = p.item_id GROUP BY p.brand_type
"""


def top_brands_by_coupon_items(coupon_items: DataFrame, products: DataFrame,
                               k: int = 10) -> DataFrame:
    """The k brands on the most coupon-item mapping rows, ties to the smaller brand.

    The count per brand is aggregated before ranking, so the final sort sees
    one row per brand; ``limit`` after ``orderBy`` becomes a top-k that keeps
    k rows per task.
    """
    counts = (with_item_attributes(coupon_items, products).where(F.col("brand").isNotNull())
              .groupBy("brand").agg(F.count(F.lit(1)).alias("n_rows")))
    top = counts.orderBy(F.desc("n_rows"), F.asc("brand")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("brand")))
    return top.select(rank.cast("int").alias("rank"), "brand", "n_rows")


TOP_BRANDS_BY_COUPON_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, brand) AS INTEGER) AS rank, brand, n_rows
FROM (SELECT p.brand, count(*) AS n_rows
      FROM coupon_items c JOIN products p ON c.item_id = p.item_id
      WHERE p.brand IS NOT NULL GROUP BY p.brand)
ORDER BY n_rows DESC, brand LIMIT 10
"""


# An item that more coupons than this cover has its buyers counted once per set of such items, not per coupon.
WIDELY_COVERED = 32


def coupon_covered_sales(coupon_items: DataFrame, transactions: DataFrame,
                         widely_covered: int = WIDELY_COVERED) -> DataFrame:
    """Purchase lines, buyers, revenue and coupon lines of the items each coupon covers.

    Lines and revenue are summed per item before they meet the coupon mapping.
    Buyers are counted once per coupon, whatever number of its items they
    bought (see :func:`_coupon_buyers`).  Coupons that sold nothing have zeros.
    """
    covers = coupon_items.select("coupon_id", "item_id").distinct()
    per_item = transactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("selling_price").alias("revenue"),
        F.count_if(is_coupon_line()).alias("n_coupon_lines"))
    sales = covers.join(per_item, "item_id", "left").drop("item_id")
    buyers = _coupon_buyers(covers, transactions, widely_covered)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("n_lines", "n_buyers", "revenue", "n_coupon_lines")}
    return sales.unionByName(buyers, allowMissingColumns=True).groupBy("coupon_id").agg(*(
        n.cast("decimal(28,2)" if c == "revenue" else "long").alias(c) for c, n in total.items()))


def _coupon_buyers(covers: DataFrame, transactions: DataFrame, widely_covered: int) -> DataFrame:
    """Rows (coupon_id, n_buyers) that add up to the distinct buyers of each coupon's items.

    The buyers of an item that very many coupons cover would be repeated for
    each of them.  Coupons that share the same widely covered items share the
    buyers of those, who are counted once; a coupon's other items then add
    only the customers who are not among them.
    """
    bought = transactions.where(F.col("customer_id").isNotNull()).select("item_id", "customer_id").distinct()
    marked = covers.withColumn("wide", F.count(F.lit(1)).over(Window.partitionBy("item_id")) > widely_covered)
    shared = marked.where("wide").groupBy("coupon_id").agg(F.sort_array(F.collect_set("item_id")).alias("wide_items"))
    shared_buyers = (shared.select("wide_items").distinct().select("wide_items", F.explode("wide_items").alias("item_id"))
                     .join(bought, "item_id").select("wide_items", "customer_id").distinct())
    others = marked.where("not wide").join(bought, "item_id").select("coupon_id", "customer_id").distinct()
    sets = shared.withColumnRenamed("coupon_id", "sharing")
    added = (others.join(sets, F.col("coupon_id").eqNullSafe(F.col("sharing")), "left")
             .join(shared_buyers, ["wide_items", "customer_id"], "left_anti"))
    per_set = shared_buyers.groupBy("wide_items").agg(F.count(F.lit(1)).alias("n_buyers"))
    return (shared.join(per_set, "wide_items").select("coupon_id", "n_buyers")
            .unionByName(added.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("n_buyers"))))


COUPON_COVERED_SALES_SQL = """
WITH c AS (SELECT DISTINCT coupon_id, item_id FROM coupon_items)
SELECT c.coupon_id,
       count(t.item_id) AS n_lines,
       count(DISTINCT t.customer_id) AS n_buyers,
       CAST(coalesce(sum(t.selling_price), 0) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE t.coupon_discount IS NOT NULL AND t.coupon_discount <> 0) AS n_coupon_lines
FROM c LEFT JOIN transactions t ON c.item_id = t.item_id
GROUP BY c.coupon_id
"""


def coupon_category_mix(coupon_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per coupon and category: distinct covered items and their share of the coupon's items.

    Repeated mapping rows count once; an unknown item or a missing category
    forms a null category of its own.  The shares of a coupon add up to 1.
    The per-coupon total is a window over the coupon's categories, which are
    few, after the rows are reduced to distinct (coupon, item) pairs.
    """
    pairs = with_item_attributes(coupon_items.select("coupon_id", "item_id").distinct(), products)
    per = pairs.groupBy("coupon_id", "category").agg(F.count(F.lit(1)).alias("n_items"))
    total = F.sum("n_items").over(Window.partitionBy("coupon_id"))
    return per.select("coupon_id", "category", "n_items",
                      (F.col("n_items") / total).alias("item_share"))


COUPON_CATEGORY_MIX_SQL = """
WITH c AS (SELECT DISTINCT coupon_id, item_id FROM coupon_items),
a AS (SELECT c.coupon_id, p.category FROM c LEFT JOIN products p ON c.item_id = p.item_id),
g AS (SELECT coupon_id, category, count(*) AS n_items FROM a GROUP BY coupon_id, category)
SELECT coupon_id, category, n_items,
       n_items / sum(n_items) OVER (PARTITION BY coupon_id) AS item_share
FROM g
"""
