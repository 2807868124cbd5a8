"""Queries over the change feed, run through the streaming job to the end of the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mrrlake.operators import losses, revenue
from mrrlake.plans.alerts import raise_alerts
from mrrlake.plans.movement_fact import MovementFact
from mrrlake.queries import inputs as q
from mrrlake.sources.storage import new_work_dir
from mrrlake.streaming.changes import ChangeFeedJob


def run_change_feed(spark: SparkSession, data_dir: str, deletions: bool = False, history: bool = True,
                    **tables) -> ChangeFeedJob:
    """Stream the whole change feed of ``data_dir`` into a new job folder and return the job.

    With ``deletions`` the feed of deletions is read along. The job keeps only
    the tables asked for. A service that keeps running gives ``ChangeFeedJob`` a
    folder of its own, which later runs resume.
    """
    job = ChangeFeedJob(spark, f"{data_dir.rstrip('/')}/subscription_changes.parquet", new_work_dir(spark, "change-feed"),
                        base_history=q.history_path(data_dir) if history else None,
                        deletions=f"{data_dir.rstrip('/')}/subscription_deletions.parquet" if deletions else None,
                        **{"keep_state": False} | tables)
    job.run()
    return job


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed changes: one per change_id, malformed messages quarantined."""
    return run_change_feed(spark, data_dir, history=False).accepted()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted change of every subscription."""
    return run_change_feed(spark, data_dir, history=False, keep_state=True).current_state()


def stream_changes_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with every accepted change applied at its event time."""
    return run_change_feed(spark, data_dir).history()


def stream_deletions_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with the changes applied and the versions of deleted subscriptions closed."""
    return run_change_feed(spark, data_dir, deletions=True).history()


def stream_daily_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily movement counts by type, kept per micro-batch; late messages correct their own day."""
    return run_change_feed(spark, data_dir, counts_from=q.FEED_FIRST_DAY).daily_movement_counts()


def stream_running_active_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day active subscriptions and MRR over the days the feed covers."""
    return revenue.running_active_mrr(run_change_feed(spark, data_dir).history(), q.FEED_FIRST_DAY, q.FEED_DAYS)


def refresh_changed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement fact of the stored history, brought up to date for the subscriptions that the feed changed."""
    fact = MovementFact(spark, new_work_dir(spark, "movement-fact"))
    fact.start(q.history(spark, data_dir))
    fact.refresh(run_change_feed(spark, data_dir))
    return fact.read()


def past_due_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions that have been past due for 14 days without a break, each stretch raised once."""
    due = losses.past_due_alerts(run_change_feed(spark, data_dir, deletions=True).history(), q.LIVE_RUN_TS)
    return raise_alerts(due, new_work_dir(spark, "past-due-alerts"), ["subscription_id", "past_due_since"])


def cancellations_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and movement type: changes, and how many were followed by a loss within 60 days."""
    changed = run_change_feed(spark, data_dir, deletions=True).history()
    return losses.losses_after_changes(changed, q.deletions(spark, data_dir), q.LIVE_RUN_TS)


def plan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plan's subscriptions that are kept, by age, up to the end of the feeds."""
    return losses.plan_survival(run_change_feed(spark, data_dir, deletions=True).history(), q.LIVE_RUN_TS)


def customer_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue each customer has brought in up to the last whole day of the feeds."""
    changed = run_change_feed(spark, data_dir, deletions=True).history()
    return revenue.customer_lifetime_revenue(changed, q.LIVE_RUN_TS.date() - timedelta(days=1))
