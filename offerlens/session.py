"""Spark session settings and the shared output folder.

Jobs that write tables (typed loads, the feature table, fitted models,
streaming checkpoints) put them under one shared folder.  On a cluster that
folder is the one named by ``spark.checkpoint.dir``: every executor can reach
it, so lineage cuts and outputs survive the loss of an executor.  A session
may instead name a dedicated folder with ``offerlens.workspace``; without
either, the table warehouse is used.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "offerlens.workspace"

# Settings every job relies on: adaptive execution re-plans joins from the
# sizes it sees at runtime (broadcasting small sides, splitting skewed
# partitions, merging tiny ones), and ANSI mode turns bad casts into errors
# instead of silent nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "offerlens") -> SparkSession:
    """A local session for tests and single-machine runs.

    ``checkpoint_dir`` is only set when the session has none, as a cluster
    names its own shared folder.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.default.parallelism", str(cores))
               .config("spark.driver.memory", "16g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        # SparkContext adds a per-application subfolder; use its parent.
        return folder.rstrip("/").rsplit("/", 1)[0]
    return spark.conf.get("spark.checkpoint.dir", None) or None


def data_tag(data_dir: str) -> str:
    """A short name for a data folder, so that outputs from two folders never share files."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared output folder.

    The folder is, in order: ``offerlens.workspace``, the checkpoint folder
    (``spark.checkpoint.dir``), or the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster places on shared storage.
    """
    base = (spark.conf.get(WORKSPACE_CONF, None) or checkpoint_folder(spark)
            or spark.conf.get("spark.sql.warehouse.dir"))
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "offerlens", *parts)
