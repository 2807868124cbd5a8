"""The MRR movement fact: one keyed, labelled row per history version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions import classify_movement, movement_key
from mrrlake.functions.movement import ACTIVE
from mrrlake.operators.history import effective_intervals
from mrrlake.operators.staging import UNKNOWN_OWNER

FACT_COLUMNS = [
    "movement_id", "subscription_id", "user_id", "plan_name", "current_mrr",
    "previous_mrr", "status", "movement_date", "mrr_movement_type",
]


def _by_subscription():
    return Window.partitionBy("subscription_id").orderBy("valid_from")


def with_previous_mrr(history: DataFrame) -> DataFrame:
    """Attach the previous version's amount (NULL for the first; a NULL amount passes on as NULL)."""
    return history.withColumn("previous_mrr", F.lag("mrr_amount").over(_by_subscription()))


def with_previous_version(history: DataFrame) -> DataFrame:
    """Attach the previous version's amount and status in one window pass."""
    w = _by_subscription()
    return history.select(
        "*",
        F.lag("mrr_amount").over(w).alias("previous_mrr"),
        F.lag("status").over(w).alias("previous_status"),
    )


def label_versions(history: DataFrame) -> DataFrame:
    """Versions with previous_mrr, previous_status and mrr_movement_type, all other columns kept."""
    prev = with_previous_version(history)
    return prev.withColumn(
        "mrr_movement_type", classify_movement("mrr_amount", "previous_mrr", "status"))


def mrr_movements(history: DataFrame) -> DataFrame:
    """The movement fact. Nothing is filtered; ``movement_date`` is the version's ``valid_from``.

    Partitioned by subscription for the lag, so a key's versions meet in one task;
    the key, label and hash are plain column expressions in the same stage.
    """
    prev = with_previous_mrr(history)
    return prev.select(
        movement_key("subscription_id", "valid_from").alias("movement_id"),
        "subscription_id",
        "user_id",
        "plan_name",
        F.col("mrr_amount").alias("current_mrr"),
        "previous_mrr",
        "status",
        F.col("valid_from").alias("movement_date"),
        classify_movement("mrr_amount", "previous_mrr", "status").alias("mrr_movement_type"),
    )


def customer_movements(history: DataFrame) -> DataFrame:
    """Instants at which a customer's MRR over all their subscriptions changes, labelled.

    An owner's changes are summed per instant before the running sum, so an
    owner of very many subscriptions costs one row per instant. A customer is
    New again when they return, and a second paid subscription is an Expansion.
    """
    paying = effective_intervals(history).filter(
        (F.col("status") == ACTIVE) & (F.col("mrr_amount") > 0) & (F.col("user_id") != UNKNOWN_OWNER)
        & F.col("valid_from").isNotNull())
    amount = F.col("mrr_amount").cast("decimal(38,2)")
    steps = paying.select("user_id", F.inline(F.array(
        F.struct(F.col("valid_from").alias("movement_date"), amount.alias("change")),
        F.struct(F.col("valid_to").alias("movement_date"), (-amount).alias("change")))))
    changes = (steps.filter(F.col("movement_date").isNotNull()).groupBy("user_id", "movement_date")
               .agg(F.sum("change").alias("change")).filter("change <> 0"))
    total = F.sum("change").over(Window.partitionBy("user_id").orderBy("movement_date"))
    before, after = F.col("previous_mrr"), F.col("current_mrr")
    return changes.withColumn("current_mrr", total.cast("decimal(38,2)")).select(
        "user_id", "movement_date", (after - F.col("change")).cast("decimal(38,2)").alias("previous_mrr"),
        "current_mrr").withColumn(
        "mrr_movement_type", F.when(before == 0, "New").when(after == 0, "Churn").when(after > before, "Expansion")
        .otherwise("Contraction"))
