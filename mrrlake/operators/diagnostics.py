"""Diagnostic queries over the raw table, the staged table and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions.movement import CANCELLED
from mrrlake.operators.history import current_versions

def _n():
    """count(*) of the group."""
    return F.count(F.lit(1))


def cancelled_sample(subs: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` staged rows with status exactly 'cancelled', by id (binary order, NULLs last).

    A top-k: each partition keeps its best ``n`` rows before the final merge.
    """
    return (subs.filter(F.col("status") == F.lit(CANCELLED))
            .select("subscription_id", "status", "mrr_amount", "plan_name")
            .orderBy(F.col("subscription_id").asc_nulls_last()).limit(n))


def movement_breakdown(fact: DataFrame) -> DataFrame:
    """Fact rows per movement type, largest first."""
    return fact.groupBy("mrr_movement_type").agg(_n().alias("cnt")).orderBy(F.desc("cnt"))


def version_distribution(history: DataFrame) -> DataFrame:
    """One row: subscriptions (groups), distinct ids, and how many have one or several versions.

    ``total_rows`` counts subscriptions, not versions. The two conditional
    counts are NULL on empty input, like SQL ``sum``.
    """
    per_key = history.groupBy("subscription_id").agg(_n().alias("versions"))
    return per_key.agg(
        _n().alias("total_rows"),
        F.count("subscription_id").alias("distinct_subs"),
        F.sum(F.when(F.col("versions") == 1, 1).otherwise(0)).cast("long").alias("subs_with_1_version"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).cast("long").alias("subs_with_multiple_versions"),
    )


def _repeated_keys(history: DataFrame) -> DataFrame:
    return (history.groupBy("subscription_id").agg(_n().alias("versions"))
            .filter(F.col("versions") > 1).select("subscription_id"))


def multi_version_rows(history: DataFrame) -> DataFrame:
    """All versions of subscriptions that have more than one (a semi-join on the repeated keys)."""
    return (history.join(_repeated_keys(history), "subscription_id", "left_semi")
            .select("subscription_id", "mrr_amount", "status", "plan_name", "valid_from", "valid_to"))


def raw_shape(raw_subs: DataFrame) -> DataFrame:
    """One row: all rows and distinct non-NULL subscription ids."""
    return raw_subs.agg(_n().alias("total_rows"), F.count_distinct("subscription_id").alias("distinct_subs"))


def status_counts(df: DataFrame) -> DataFrame:
    """Rows per status exactly as stored (NULL one group), largest first."""
    return df.groupBy("status").agg(_n().alias("cnt")).orderBy(F.desc("cnt"))


def current_status_counts(history: DataFrame) -> DataFrame:
    """Open versions per status (unordered)."""
    return current_versions(history).groupBy("status").agg(_n().alias("cnt"))


def status_drift(history: DataFrame, subs: DataFrame) -> DataFrame:
    """Pairs of (open version, live row) of one key whose non-NULL statuses differ."""
    h = current_versions(history).select("subscription_id", F.col("status").alias("h_status"))
    s = subs.select("subscription_id", F.col("status").alias("s_status"))
    return (h.join(s, "subscription_id", "inner")
            .filter(F.col("h_status") != F.col("s_status"))
            .agg(_n().alias("mismatch_count")))


def changed_subscription_count(history: DataFrame) -> DataFrame:
    """How many non-NULL subscription ids have several versions."""
    return (history.filter(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(_n().alias("n"))
            .filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("subs_with_history")))
