"""Scans of the raw and stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mrrlake import schemas


def read_source(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet",
                **options) -> DataFrame:
    """Scan one table with a declared schema (no inference).

    CSV inputs are read with a header by default; every raw column stays text.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        options.setdefault("header", "true")
    return reader.options(**options).load(location)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<root>/<name>.parquet``."""
    return read_source(spark, f"{root.rstrip('/')}/{name}.parquet", schemas.TABLES[name])
