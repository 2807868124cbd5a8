"""Approximate aggregates: distinct counts, percentiles and heavy owners.

Percentiles use Spark's mergeable Greenwald-Khanna summary and distinct
counts can use HyperLogLog++; both aggregate partially on the map side, so
the shuffle carries one small sketch per group and partition instead of the
raw values. Where the data is already co-located, an exact answer is as
cheap and is preferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE
from mrrlake.operators.revenue import live_subscriptions, user_countries

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the percentile summary: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_active_users_by_country(raw_subs: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Distinct owners of active live subscriptions per owner country.

    NULL owners count as 'unknown'; owners missing from the users table and
    NULL countries form the NULL group. The join to the users table already
    brings each owner's rows together, so the (country, owner) pairs are
    de-duplicated where they are and only per-country partial counts cross the
    network: the count is exact at no extra shuffle, which also avoids the
    large relative error a sketch can show on small groups.
    """
    owners = (raw_subs.filter((F.col("status") == F.lit(ACTIVE)) & F.col("subscription_id").isNotNull())
              .select(F.coalesce(F.col("user_id"), F.lit("unknown")).alias("user_id")).distinct())
    located = owners.join(user_countries(raw_users), "user_id", "left")
    return (located.select("country", "user_id").distinct().groupBy("country")
            .agg(F.count(F.lit(1)).cast("double").alias("approx_users")))


def sketched_active_users_by_country(raw_subs: DataFrame, raw_users: DataFrame) -> DataFrame:
    """The same report from HyperLogLog++ sketches (about 1% error on large groups), for when
    the owner-country pairs are too many to de-duplicate."""
    owners = (raw_subs.filter((F.col("status") == F.lit(ACTIVE)) & F.col("subscription_id").isNotNull())
              .select(F.coalesce(F.col("user_id"), F.lit("unknown")).alias("user_id")))
    located = owners.join(user_countries(raw_users), "user_id", "left")
    return located.groupBy("country").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_users"))


def approx_mrr_percentiles_by_plan(raw_subs: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of active MRR per plan."""
    values = (live_subscriptions(raw_subs)
              .filter((F.col("status") == F.lit(ACTIVE)) & F.col("mrr_amount").isNotNull()))
    q = F.percentile_approx("mrr_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return values.groupBy("plan_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "plan_name", "n",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_heavy_owners(extracts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Owners holding at least ``min_share`` of all extract rows, with their share.

    Counts are partially aggregated per owner before the shuffle, so an owner
    holding a third of the rows costs one row per map task. The total is a
    scalar subquery over the same scan.
    """
    total = extracts.select(F.count(F.lit(1))).scalar()
    per_owner = extracts.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return (per_owner.select("user_id", (F.col("rows") / total).cast("double").alias("approx_share"))
            .filter(F.col("approx_share") >= F.lit(min_share)))
