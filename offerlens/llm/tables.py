"""Reading corpus tables and cutting long plans at tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import WORKSPACE_CONF, checkpoint_folder

# A word is a run of bytes other than the space and the ASCII controls tab to
# carriage return; other Unicode spaces belong to words.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; the path may be in any store Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as the session names it.

    Raises when the session names none: a folder of one machine would lose
    rows on a cluster.
    """
    folder = spark.conf.get(WORKSPACE_CONF, None) or checkpoint_folder(spark)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Unlike a cached or locally checkpointed table it survives the loss of
    executors, and unlike ``checkpoint()`` it computes its input once.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text) -> "F.Column":
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def parallelism(spark: SparkSession) -> int:
    """Partitions that the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
