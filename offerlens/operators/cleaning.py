"""Cleaning and encoding of campaigns, demographics and offer labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_day_first


def campaign_durations(campaigns: DataFrame) -> DataFrame:
    """Type the day-first campaign dates and compute each campaign's length.

    The length is end minus start in days with no +1 (01/02/13 to 03/03/13 is
    30 days); it is null when either date is unusable and negative when the end
    comes first.
    """
    typed = campaigns.select(
        "campaign_id", "campaign_type",
        parse_day_first("start_date").alias("start_date"),
        parse_day_first("end_date").alias("end_date"))
    return typed.withColumn("duration_days", F.date_diff("end_date", "start_date").cast("int"))


CAMPAIGN_DURATIONS_SQL = """
WITH t AS (
  SELECT campaign_id, campaign_type,
         CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(start_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(start_date, 7, 2) || '-' || substr(start_date, 4, 2) || '-'
                        || substr(start_date, 1, 2), '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN
           try_strptime((CASE WHEN CAST(substr(end_date, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END)
                        || substr(end_date, 7, 2) || '-' || substr(end_date, 4, 2) || '-'
                        || substr(end_date, 1, 2), '%Y-%m-%d')::DATE END AS end_date
  FROM campaigns)
SELECT campaign_id, campaign_type, start_date, end_date,
       CAST(end_date - start_date AS INTEGER) AS duration_days
FROM t
"""


def _bucket_to_int(text_col: str, open_bucket: str, cap: int):
    """Open-ended bucket text (such as ``5+``) to its cap; other whole numbers cast."""
    c = F.col(text_col)
    return F.when(c == open_bucket, F.lit(cap)).otherwise(c.try_cast("int"))


def _household(demographics: DataFrame) -> tuple[Column, Column, Column]:
    """Family size and children as whole numbers, and the marital status that they suggest.

    One adult (household size minus children) gives ``Single``, two give
    ``Married``, anything else nothing.
    """
    children = (F.when(F.col("no_of_children").isNull(), F.lit(0))
                .otherwise(_bucket_to_int("no_of_children", "3+", 3)))
    family = _bucket_to_int("family_size", "5+", 5)
    adults = family - children
    return family, children, F.when(adults == 1, F.lit("Single")).when(adults == 2, F.lit("Married"))


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Cap open-ended buckets, fill missing child counts and impute marital status.

    ``3+`` children becomes 3 and a missing child count 0, but a count that is
    not a whole number stays unknown; ``5+`` household becomes 5.  A missing
    marital status is imputed from the number of adults; otherwise it stays
    missing.
    """
    family, children, imputed = _household(demographics)
    return demographics.select(
        "customer_id", "age_range", F.coalesce(F.col("marital_status"), imputed).alias("marital_status"),
        "rented", family.alias("family_size"), children.alias("no_of_children"), "income_bracket")


def household_rule_check(demographics: DataFrame) -> DataFrame:
    """Known marital status against family size, with what the household rule would have said.

    One row per combination of values that occur, as stored.  ``n_rule_single``
    and ``n_rule_married`` count the customers for whom the rule gives these.
    """
    _, _, rule = _household(demographics)
    known = demographics.where("marital_status is not null and family_size is not null")
    counts = known.groupBy("marital_status", "family_size").agg(
        F.count("*").alias("n_customers"), F.count_if(rule == "Single").alias("n_rule_single"),
        F.count_if(rule == "Married").alias("n_rule_married"))
    # Every status meets every size; these are a handful of category levels.
    sizes = counts.agg(F.collect_set("family_size").alias("sizes"))
    levels = (counts.groupBy("marital_status").agg(F.count("*")).select("marital_status", F.lit(1).alias("_all"))
              .join(F.broadcast(sizes.withColumn("_all", F.lit(1))), "_all")
              .select("marital_status", F.explode("sizes").alias("family_size")))
    zero = F.lit(0).cast("long")
    return levels.join(counts, ["marital_status", "family_size"], "left").select(
        "marital_status", "family_size",
        *(F.coalesce(c, zero).alias(c) for c in ("n_customers", "n_rule_single", "n_rule_married")))


HOUSEHOLD_RULE_CHECK_SQL = """
WITH known AS (
  SELECT marital_status, family_size,
         CASE WHEN family_size = '5+' THEN 5 ELSE TRY_CAST(family_size AS INTEGER) END
         - CASE WHEN no_of_children IS NULL THEN 0 WHEN no_of_children = '3+' THEN 3
                ELSE TRY_CAST(no_of_children AS INTEGER) END AS adults
  FROM demographics WHERE marital_status IS NOT NULL AND family_size IS NOT NULL),
levels AS (
  SELECT * FROM (SELECT DISTINCT marital_status FROM known), (SELECT DISTINCT family_size FROM known))
SELECT l.marital_status, l.family_size, count(k.marital_status) AS n_customers,
       count(*) FILTER (WHERE k.adults = 1) AS n_rule_single,
       count(*) FILTER (WHERE k.adults = 2) AS n_rule_married
FROM levels l LEFT JOIN known k ON k.marital_status = l.marital_status AND k.family_size = l.family_size
GROUP BY l.marital_status, l.family_size
"""


CLEAN_DEMOGRAPHICS_SQL = """
WITH t AS (
  SELECT customer_id, age_range, marital_status, rented,
         CASE WHEN family_size = '5+' THEN 5 ELSE TRY_CAST(family_size AS INTEGER) END AS family_size,
         CASE WHEN no_of_children IS NULL THEN 0 WHEN no_of_children = '3+' THEN 3
              ELSE TRY_CAST(no_of_children AS INTEGER) END AS no_of_children,
         income_bracket
  FROM demographics)
SELECT customer_id, age_range,
       COALESCE(marital_status, CASE WHEN family_size - no_of_children = 1 THEN 'Single'
                                     WHEN family_size - no_of_children = 2 THEN 'Married' END)
         AS marital_status,
       rented, family_size, no_of_children, income_bracket
FROM t
"""


def dummy_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column.

    The list is as long as the number of levels, which is small for the
    categorical columns it is used on.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def dummy_encode(df: DataFrame, column: str, levels: list[str],
                 keep: list[str] | None = None) -> DataFrame:
    """k-1 indicator columns; the first level is the baseline and gets none.

    Each column is named ``<column>_<level in lower case>`` and is 1 where the
    value equals the level, 0 for another level and null where the value is
    missing.
    """
    indicators = {
        f"{column}_{level.lower()}":
            F.when(F.col(column).isNotNull(), (F.col(column) == level).cast("int"))
        for level in levels[1:]}
    out = df.withColumns(indicators)
    return out.select(*(keep or df.columns), *indicators)


def campaign_type_dummies(campaigns: DataFrame) -> DataFrame:
    """Indicator columns of campaign type, the alphabetically first type as baseline."""
    levels = dummy_levels(campaigns, "campaign_type")
    return dummy_encode(campaigns, "campaign_type", levels, keep=["campaign_id"])


CAMPAIGN_TYPE_DUMMIES_SQL = """
SELECT campaign_id,
       CASE WHEN campaign_type IS NULL THEN NULL WHEN campaign_type = 'Y' THEN 1 ELSE 0 END
         AS campaign_type_y
FROM campaigns
"""

# Offers of campaigns below this id train the models, offers above it test them;
# the campaign with this id belongs to neither.
SPLIT_CAMPAIGN = 14


def split_name(campaign_id: str = "campaign_id", boundary: int = SPLIT_CAMPAIGN):
    """'train', 'test' or 'none' for a campaign id."""
    c = F.col(campaign_id)
    return (F.when(c < boundary, F.lit("train")).when(c > boundary, F.lit("test"))
            .otherwise(F.lit("none")))


def train_test_split(offers: DataFrame, boundary: int = SPLIT_CAMPAIGN) -> DataFrame:
    """Assign each offer to training or test by campaign and name its label.

    The label is ``YES`` for a redeemed offer and ``NO`` otherwise, ``YES``
    being the positive class.
    """
    label = F.when(F.col("redemption_status") == 1, F.lit("YES")).otherwise(F.lit("NO"))
    return offers.select(
        "id", "campaign_id", split_name("campaign_id", boundary).alias("split"),
        label.alias("label"), (F.col("redemption_status") == 1).alias("positive"))


TRAIN_TEST_SPLIT_SQL = """
SELECT id, campaign_id,
       CASE WHEN campaign_id < 14 THEN 'train' WHEN campaign_id > 14 THEN 'test' ELSE 'none' END AS split,
       CASE WHEN redemption_status = 1 THEN 'YES' ELSE 'NO' END AS label,
       redemption_status = 1 AS positive
FROM offers
"""
