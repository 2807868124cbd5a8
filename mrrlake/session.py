"""Spark settings the jobs are designed for.

Library functions never change session settings; the command line applies
these only where the cluster's configuration leaves a setting unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins from measured
# sizes (broadcasting only what is measured to be small), splits skewed
# partitions and coalesces small ones; scans use large splits.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def session(app_name: str = "mrrlake", master: str | None = None) -> SparkSession:
    """Get or create a session, filling in ``RECOMMENDED`` settings that are not set already."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark
