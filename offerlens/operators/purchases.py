"""Per-customer purchase history features.

Single reports, and the features as of a date, start from a roll-up of the
purchase lines to one row per customer and item, with exact sums and counts.
It is combined before the shuffle, so an item on a tenth of all lines arrives
as a handful of partial rows.  All features together (:func:`customer_profile`)
take one way for the lines instead: to the products, then to the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.exprs import (cents, cents_mean, cents_to_money, decimal_mean,
                                      is_coupon_line, n_values_with_null)

ATTRIBUTES = ("brand", "brand_type", "category")


ROLLUP_MEASURES = ("n_lines", "n_coupon_lines", "price_cents", "price_n", "coupon_cents",
                   "coupon_n", "quantity_sum", "quantity_n", "other_cents", "other_n")


def purchase_rollup(transactions: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """One row per (keys..., item_id) with line counts and exact sums.

    Columns: n_lines, n_coupon_lines, and for price, coupon discount and
    other discount ``<v>_cents`` / ``<v>_n`` (exact sum in cents and count of
    non-null values); for quantity ``quantity_sum`` / ``quantity_n``.  The
    measures add up, so a finer roll-up can be rolled up again with
    :func:`merge_rollup`.
    """
    def money(column: str, name: str):
        return [F.sum(cents(column)).alias(f"{name}_cents"), F.count(column).alias(f"{name}_n")]

    return (transactions.groupBy(*keys, "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_coupon_line()).alias("n_coupon_lines"),
        *money("selling_price", "price"),
        *money("coupon_discount", "coupon"),
        F.sum("quantity").alias("quantity_sum"), F.count("quantity").alias("quantity_n"),
        *money("other_discount", "other")))


def merge_rollup(rollup: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Roll a purchase roll-up up again to (keys..., item_id)."""
    return rollup.groupBy(*keys, "item_id").agg(
        *(F.sum(m).alias(m) for m in ROLLUP_MEASURES))


def with_item_attributes(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join brand, brand type and category by item_id (null for unknown items)."""
    return df.join(products.select("item_id", *ATTRIBUTES), "item_id", "left")


def customer_revenue(transactions: DataFrame) -> DataFrame:
    """Exact total selling price per customer, not multiplied by quantity."""
    return transactions.groupBy("customer_id").agg(
        cents_to_money(F.sum(cents("selling_price"))).alias("revenue"))


CUSTOMER_REVENUE_SQL = """
SELECT customer_id, CAST(sum(selling_price) AS DECIMAL(28,2)) AS revenue
FROM transactions GROUP BY customer_id
"""


def customer_averages(transactions: DataFrame) -> DataFrame:
    """Mean price, coupon discount, quantity and other discount per customer.

    Means run over all lines, zeros and repeated lines included, nulls skipped.
    """
    def mean(column: str):
        return cents_mean(F.sum(cents(column)), F.count(column))

    return transactions.groupBy("customer_id").agg(
        mean("selling_price").alias("avg_price"),
        mean("coupon_discount").alias("avg_coupon_discount"),
        decimal_mean(F.sum("quantity"), F.count("quantity")).alias("avg_quantity"),
        mean("other_discount").alias("avg_other_discount"))


CUSTOMER_AVERAGES_SQL = """
SELECT customer_id,
       avg(CAST(selling_price AS DOUBLE)) AS avg_price,
       avg(CAST(coupon_discount AS DOUBLE)) AS avg_coupon_discount,
       avg(CAST(quantity AS DOUBLE)) AS avg_quantity,
       avg(CAST(other_discount AS DOUBLE)) AS avg_other_discount
FROM transactions GROUP BY customer_id
"""


def _breadth_aggs(prefix: str, where=None):
    """Distinct items and attribute values over roll-up rows (one row per item)."""
    items = F.count(F.lit(1)) if where is None else F.count_if(where)
    return [items.alias(f"{prefix}_n_items"),
            n_values_with_null("brand", where).alias(f"{prefix}_n_brands"),
            n_values_with_null("brand_type", where).alias(f"{prefix}_n_brand_types"),
            n_values_with_null("category", where).alias(f"{prefix}_n_categories")]


def customer_breadth(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items, brands, brand types and categories each customer bought.

    A missing attribute (or an item unknown to the product table) counts as a
    value of its own.
    """
    items = with_item_attributes(
        transactions.select("customer_id", "item_id").distinct(), products)
    return items.groupBy("customer_id").agg(*_breadth_aggs("bought"))


CUSTOMER_BREADTH_SQL = """
WITH t AS (SELECT DISTINCT customer_id, item_id FROM transactions),
a AS (SELECT t.customer_id, t.item_id, p.brand, p.brand_type, p.category
      FROM t LEFT JOIN products p ON t.item_id = p.item_id)
SELECT customer_id,
       count(*) AS bought_n_items,
       count(DISTINCT brand) + max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) AS bought_n_brands,
       count(DISTINCT brand_type) + max(CASE WHEN brand_type IS NULL THEN 1 ELSE 0 END) AS bought_n_brand_types,
       count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS bought_n_categories
FROM a GROUP BY customer_id
"""


def customer_redeemed_breadth(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """As customer_breadth, over coupon-discounted lines only; 0 where there are none."""
    items = with_item_attributes(
        transactions.groupBy("customer_id", "item_id")
        .agg(F.count_if(is_coupon_line()).alias("n_coupon_lines")), products)
    return items.groupBy("customer_id").agg(
        *_breadth_aggs("redeemed", F.col("n_coupon_lines") > 0))


CUSTOMER_REDEEMED_BREADTH_SQL = """
WITH t AS (SELECT customer_id, item_id,
                  count(*) FILTER (WHERE coupon_discount IS NOT NULL AND coupon_discount <> 0) AS k
           FROM transactions GROUP BY customer_id, item_id),
a AS (SELECT t.customer_id, t.item_id, t.k, p.brand, p.brand_type, p.category
      FROM t LEFT JOIN products p ON t.item_id = p.item_id)
SELECT customer_id,
       count(*) FILTER (WHERE k > 0) AS redeemed_n_items,
       count(DISTINCT brand) FILTER (WHERE k > 0)
         + coalesce(max(CASE WHEN brand IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_brands,
       count(DISTINCT brand_type) FILTER (WHERE k > 0)
         + coalesce(max(CASE WHEN brand_type IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_brand_types,
       count(DISTINCT category) FILTER (WHERE k > 0)
         + coalesce(max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FILTER (WHERE k > 0), 0) AS redeemed_n_categories
FROM a GROUP BY customer_id
"""


def customer_brand_coupon_discount(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Unweighted mean over brands of each customer's mean coupon discount per brand.

    Unknown items form a null brand, which is a group of its own.
    """
    per_item = transactions.groupBy("customer_id", "item_id").agg(
        F.sum(cents("coupon_discount")).alias("coupon_cents"),
        F.count("coupon_discount").alias("coupon_n"))
    return _brand_mean_of_means(with_item_attributes(per_item, products))


def _brand_mean_of_means(rollup_with_brand: DataFrame,
                         keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    per_brand = rollup_with_brand.groupBy(*keys, "brand").agg(
        cents_mean(F.sum("coupon_cents"), F.sum("coupon_n")).alias("brand_mean"))
    return per_brand.groupBy(*keys).agg(
        F.avg("brand_mean").alias("avg_brand_coupon_discount"))


CUSTOMER_BRAND_COUPON_DISCOUNT_SQL = """
WITH t AS (SELECT tr.customer_id, p.brand, avg(CAST(tr.coupon_discount AS DOUBLE)) AS m
           FROM transactions tr LEFT JOIN products p ON tr.item_id = p.item_id
           GROUP BY tr.customer_id, p.brand)
SELECT customer_id, avg(m) AS avg_brand_coupon_discount FROM t GROUP BY customer_id
"""


def customer_profile(transactions: DataFrame, products: DataFrame,
                     keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """All per-customer features: one row per key.

    Line count, revenue, the four bought and four redeemed breadth counts, the
    four means and the mean of per-brand mean coupon discounts.  What needs no
    attributes is summed from the lines, which combine before they move.  The
    rest moves twice whatever the number of features: to the products, then to
    the customer's brands, so that a customer with very many lines is not one
    task.  Items and brands are formed there, and only brands move on.
    """
    def mean(column: str):
        return cents_mean(F.sum(cents(column)), F.count(column))

    totals = transactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        cents_to_money(F.sum(cents("selling_price"))).alias("revenue"),
        mean("selling_price").alias("avg_price"),
        mean("coupon_discount").alias("avg_coupon_discount"),
        decimal_mean(F.sum("quantity"), F.count("quantity")).alias("avg_quantity"),
        mean("other_discount").alias("avg_other_discount"))
    lines = transactions.select(*keys, "item_id", cents("coupon_discount").alias("coupon_cents"))
    items = with_item_attributes(lines, products).repartition(*keys, "brand").groupBy(*keys, "item_id", *ATTRIBUTES).agg(
        F.sum("coupon_cents").alias("coupon_cents"), F.count("coupon_cents").alias("coupon_n"),
        F.count_if(is_coupon_line("coupon_cents")).alias("n_coupon_lines"))
    redeemed = F.col("n_coupon_lines") > 0
    few = ("brand_type", "category")
    # Values stand in structs, so that a missing one is a value of its own.
    brands = items.groupBy(*keys, "brand").agg(
        F.count(F.lit(1)).alias("bought"), F.count_if(redeemed).alias("redeemed"),
        cents_mean(F.sum("coupon_cents"), F.sum("coupon_n")).alias("brand_mean"),
        *(F.collect_set(F.struct(c)).alias(f"bought_{c}") for c in few),
        *(F.collect_set(F.when(redeemed, F.struct(c))).alias(f"redeemed_{c}") for c in few))

    def n_values(column: str):
        return F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("long")

    breadth = brands.groupBy(*keys).agg(*(a for p in ("bought", "redeemed") for a in (
        F.sum(p).alias(f"{p}_n_items"), F.count_if(F.col(p) > 0).alias(f"{p}_n_brands"),
        n_values(f"{p}_brand_type").alias(f"{p}_n_brand_types"),
        n_values(f"{p}_category").alias(f"{p}_n_categories"))),
        F.avg("brand_mean").alias("avg_brand_coupon_discount"))
    return totals.join(breadth, list(keys), "left")
