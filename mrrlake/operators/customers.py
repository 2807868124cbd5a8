"""The customer dimension and the per-owner rollup behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE

TOTAL_TYPE = "decimal(38,2)"


def customer_rollup(subs: DataFrame) -> DataFrame:
    """Per owner of staged subscriptions (all rows, repeats each time).

    first_subscription_date = earliest creation time over all statuses;
    total_active_mrr = sum of amounts of rows whose status is exactly 'active'
    (other rows add 0, NULL amounts are ignored, all-NULL gives NULL);
    current_plan = the greatest active plan name in binary order.
    The aggregation is partial (map-side) first, so a huge owner such as
    'unknown' or a reseller is collapsed before the shuffle.
    """
    active = F.col("status") == F.lit(ACTIVE)
    return subs.groupBy("user_id").agg(
        F.min("created_at").alias("first_subscription_date"),
        F.sum(F.when(active, F.col("mrr_amount")).otherwise(F.lit(0))).cast(TOTAL_TYPE).alias("total_active_mrr"),
        F.max(F.when(active, F.col("plan_name"))).alias("current_plan"),
    )


def customer_dimension(users: DataFrame, subs: DataFrame) -> DataFrame:
    """Every staged user row (repeats and NULL ids kept) with its rollup; users without subscriptions get NULLs.

    The rollup is one row per owner and is hash-partitioned on user_id by its
    aggregation, so the join shuffles only the users side.
    """
    rollup = customer_rollup(subs)
    return users.join(rollup, "user_id", "left").select(
        "user_id", "country", "signup_date", "first_subscription_date", "total_active_mrr", "current_plan")
