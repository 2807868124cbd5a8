"""How subscriptions are lost: survival by age, what comes before a loss, and payments long overdue."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE, CANCELLED
from mrrlake.functions.util import instant, micros_between
from mrrlake.operators.history import effective_intervals
from mrrlake.operators.movements import label_versions

PAST_DUE = "past_due"


def _whole_days(start: str, end: Column | str) -> Column:
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("int")


def plan_survival(history: DataFrame, until: datetime) -> DataFrame:
    """Kaplan-Meier survival per plan: the share of subscriptions kept, by whole days since they were created.

    A subscription counts from when it was first recorded and is lost when it is
    cancelled or has no version in force. Those still running at ``until`` are
    at risk up to then and never counted as lost. Plan and creation time are
    those of its first version; without a creation time before that, and if lost
    at once, it is left out. The running sums go over one row per plan and age.
    """
    by_start = Window.partitionBy("subscription_id").orderBy("valid_from")
    first = history.groupBy("subscription_id").agg(F.min(F.struct("valid_from", "plan_name", "created_at")).alias("first"))
    pieces = effective_intervals(history).withColumn("next_from", F.lead("valid_from").over(by_start))
    ends = F.when(F.col("status") == CANCELLED, F.col("valid_from")).when(
        F.col("valid_to").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next_from")), F.col("valid_to"))
    kept = (pieces.groupBy("subscription_id").agg(F.min(ends).alias("lost_at"), F.min("valid_from").alias("held_from"))
            .join(first, "subscription_id").select("first.*", "lost_at", "held_from")
            # A first version that is never in force leaves a subscription without one at its entry.
            .filter((F.col("created_at") <= F.col("valid_from")) & (F.col("held_from") == F.col("valid_from"))
                    & (F.col("lost_at").isNull() | (F.col("lost_at") > F.col("valid_from")))))
    lost = F.coalesce(F.col("lost_at") <= instant(until), F.lit(False))
    ages = kept.select("plan_name", _whole_days("created_at", "valid_from").alias("entry"), lost.alias("lost"),
                       _whole_days("created_at", F.when(lost, F.col("lost_at")).otherwise(instant(until))).alias("last"))
    steps = ages.select("plan_name", F.inline(F.array(
        F.struct(F.col("entry").alias("age_days"), F.lit(1).alias("joined"), F.lit(0).alias("left"), F.lit(0).alias("lost")),
        F.struct(F.col("last").alias("age_days"), F.lit(0).alias("joined"), F.lit(1).alias("left"),
                 F.col("lost").cast("int").alias("lost")))))
    by_age = steps.groupBy("plan_name", "age_days").agg(*[F.sum(c).alias(c) for c in ("joined", "left", "lost")])
    so_far = Window.partitionBy("plan_name").orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Those who leave at an age are still at risk at that age.
    at_risk = F.sum(F.col("joined") - F.col("left")).over(so_far) + F.col("left")
    return (by_age.withColumn("at_risk", at_risk).filter("lost > 0")
            .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far))
            .select("plan_name", "age_days", "at_risk", "lost", "survival"))


def losses_after_changes(history: DataFrame, deletions: DataFrame, until: datetime, days: int = 60) -> DataFrame:
    """Per plan and movement type: active versions, and how many were cancelled or deleted within ``days``.

    Only versions that began ``days`` before ``until`` count, so that all were
    watched equally long. Versions and losses of a subscription are merged into
    one sequence in which each version looks for the next loss.
    """
    versions = label_versions(history).select(
        "subscription_id", F.col("valid_from").alias("at"), "plan_name", "mrr_movement_type", "status",
        F.lit(None).cast("timestamp_ntz").alias("loss"))
    cancelled = history.filter(F.col("status") == CANCELLED).select("subscription_id", F.col("valid_from").alias("at"))
    deleted = deletions.select("subscription_id", F.col("deleted_at").alias("at")).filter("at is not null")
    lost = cancelled.unionByName(deleted).withColumn("loss", F.col("at"))
    # What is lost at the instant of a change stands before it: only later losses follow from it.
    later = (Window.partitionBy("subscription_id").orderBy("at", F.col("loss").isNull())
             .rowsBetween(1, Window.unboundedFollowing))
    followed = versions.unionByName(lost, allowMissingColumns=True).withColumn(
        "next_loss", F.first("loss", ignorenulls=True).over(later))
    span = timedelta(days=days)
    watched = followed.filter((F.col("status") == ACTIVE) & F.col("loss").isNull() & (F.col("at") <= instant(until - span)))
    return watched.groupBy("plan_name", "mrr_movement_type").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("next_loss") <= F.col("at") + F.lit(span)).alias("lost"))


def past_due_alerts(history: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Subscriptions past due without a break for ``days``, as known at ``as_of``; one row per stretch.

    A new plan, amount or owner does not break a stretch. Owner, plan and amount
    are those just before ``alert_at``.
    """
    due = effective_intervals(history).filter(F.col("status") == PAST_DUE)
    by_start = Window.partitionBy("subscription_id").orderBy("valid_from")
    opens = F.when(F.lag("valid_to").over(by_start) == F.col("valid_from"), None).otherwise(F.col("valid_from"))
    since = due.withColumn("opens", opens).withColumn("past_due_since", F.last("opens", ignorenulls=True).over(by_start))
    alert_at = F.col("past_due_since") + F.lit(timedelta(days=days))
    # The piece that reaches the time of the alert: a stretch has none if it ends before.
    return since.withColumn("alert_at", alert_at).filter(
        (F.col("valid_from") < F.col("alert_at")) & (F.col("alert_at") <= instant(as_of))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("alert_at")))).select(
        "subscription_id", "past_due_since", "alert_at", "user_id", "plan_name", "mrr_amount")
