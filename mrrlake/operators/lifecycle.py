"""Per-subscription lifecycle views over the history and the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE, CANCELLED
from mrrlake.functions import movement_key
from mrrlake.functions.util import instant, micros_between
from mrrlake.operators.movements import label_versions


def version_timeline(history: DataFrame) -> DataFrame:
    """Every version numbered within its subscription, with its duration in days (NULL while open)."""
    w = Window.partitionBy("subscription_id").orderBy("valid_from")
    micros = micros_between("valid_from", "valid_to")
    return history.select(
        "subscription_id", "valid_from",
        F.rank().over(w).alias("version_no"),
        "status", "mrr_amount",
        (micros / F.lit(86_400_000_000.0)).alias("days_in_force"),
        F.col("valid_to").isNull().alias("is_open"),
    )


def subscription_tenure(history: DataFrame, last_run: datetime) -> DataFrame:
    """First recorded time, first time recorded as cancelled, and whole days between
    (up to ``last_run`` when never cancelled)."""
    is_cancelled = F.col("status") == F.lit(CANCELLED)
    per_key = history.groupBy("subscription_id").agg(
        F.min("valid_from").alias("first_seen"),
        F.min(F.when(is_cancelled, F.col("valid_from"))).alias("cancelled_at"))
    end = F.coalesce(F.col("cancelled_at"), instant(last_run))
    micros = micros_between("first_seen", end)
    return per_key.select("subscription_id", "first_seen", "cancelled_at",
                          F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("tenure_days"))


def reactivations(history: DataFrame) -> DataFrame:
    """Versions with status exactly 'active' right after one with status exactly 'cancelled'."""
    labelled = label_versions(history)
    return labelled.filter((F.col("status") == F.lit(ACTIVE)) & (F.col("previous_status") == F.lit(CANCELLED))) \
        .select("subscription_id", F.col("valid_from").alias("reactivated_at"), "previous_mrr",
                F.col("mrr_amount").alias("current_mrr"), "mrr_movement_type")


def repeated_churn(history: DataFrame) -> DataFrame:
    """Churn movements of subscriptions already cancelled in their previous version."""
    labelled = label_versions(history)
    return labelled.filter((F.col("mrr_movement_type") == F.lit("Churn"))
                           & (F.col("previous_status") == F.lit(CANCELLED))) \
        .select(movement_key("subscription_id", "valid_from").alias("movement_id"), "subscription_id",
                F.col("valid_from").alias("movement_date"), "previous_mrr",
                F.col("mrr_amount").alias("current_mrr"))


def late_change_arrivals(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct change messages received more than ``threshold_seconds`` after the change."""
    micros = micros_between("changed_at", "received_at")
    late = changes.filter(micros > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "change_id", "subscription_id", "changed_at", "received_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    ).dropDuplicates(["change_id"])




def plan_transitions(history: DataFrame) -> DataFrame:
    """Per month and (previous plan, new plan): versions that changed plan, and the MRR change.

    Plans compare as exact text; a change between NULL and a plan counts.
    mrr_change sums new minus previous amount where both are known.
    """
    w = Window.partitionBy("subscription_id").orderBy("valid_from")
    moved = history.select(
        F.trunc("valid_from", "month").alias("month"),
        F.lag("plan_name").over(w).alias("from_plan"), F.col("plan_name").alias("to_plan"),
        (F.col("mrr_amount") - F.lag("mrr_amount").over(w)).alias("delta"),
        F.lag("valid_from").over(w).isNotNull().alias("has_previous"))
    return (moved.filter(F.col("has_previous") & ~F.col("from_plan").eqNullSafe(F.col("to_plan")))
            .groupBy("month", "from_plan", "to_plan")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.coalesce(F.sum("delta"), F.lit(0)).cast("decimal(38,2)").alias("mrr_change")))
