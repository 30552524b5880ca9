"""Declared schemas of the six raw coupon-campaign tables and their readers.

The raw tables keep the text of the source files: dates stay strings until a
job types them, so that a bad date can be quarantined rather than silently
turned into a null at read time.  Money is decimal(18,2), so sums do not
depend on the order rows arrive in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "campaigns": _schema(("campaign_id", LongType()), ("campaign_type", StringType()),
                         ("start_date", StringType()), ("end_date", StringType())),
    "products": _schema(("item_id", LongType()), ("brand", LongType()),
                        ("brand_type", StringType()), ("category", StringType())),
    "coupon_items": _schema(("coupon_id", LongType()), ("item_id", LongType())),
    "demographics": _schema(("customer_id", LongType()), ("age_range", StringType()),
                            ("marital_status", StringType()), ("rented", IntegerType()),
                            ("family_size", StringType()), ("no_of_children", StringType()),
                            ("income_bracket", IntegerType())),
    "transactions": _schema(("date", StringType()), ("customer_id", LongType()),
                            ("item_id", LongType()), ("quantity", LongType()),
                            ("selling_price", MONEY), ("other_discount", MONEY),
                            ("coupon_discount", MONEY)),
    "offers": _schema(("id", LongType()), ("campaign_id", LongType()),
                      ("coupon_id", LongType()), ("customer_id", LongType()),
                      ("redemption_status", IntegerType())),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Where a table is stored: ``<data_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with the columns and types it is stored with."""
    return spark.read.parquet(table_path(data_dir, name))


# Both ways of a CSV file.  Every text is quoted and quotes are doubled, so commas,
# quotes, backslashes, line breaks and outer spaces survive.  The line separator is
# fixed because a guess could be misled by line breaks inside text.
CSV_OPTIONS = {"header": True, "nullValue": "", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Files with line breaks inside text are read by one task each, so they stay small.
CSV_ROWS_PER_FILE = 2_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, where only the empty field is missing.

    The text ``NA`` stays a string, as in the source files.  A header that
    differs from the schema, or a value of another type, is an error.
    """
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False).csv(path))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from CSV."""
    return read_csv(spark, path, RAW_SCHEMAS[name])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, replacing what was there.

    Missing and empty text both become the empty field.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll=True, emptyValue="",
                                        maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path))


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
