"""Approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrlake.operators import sketches
from mrrlake.queries import inputs as q


def approx_active_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users with an active live subscription per cleaned country."""
    return sketches.approx_active_users_by_country(q.raw_subscriptions(spark, data_dir), q.raw_users(spark, data_dir))


def approx_mrr_percentiles_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active MRR per plan."""
    return sketches.approx_mrr_percentiles_by_plan(q.raw_subscriptions(spark, data_dir))


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners holding at least one percent of all extract rows: a skew report."""
    return sketches.approx_heavy_owners(q.extracts(spark, data_dir), 0.01)
