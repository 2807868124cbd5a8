"""Queries that build, advance or inspect the subscription history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlake.operators import diagnostics, history as h, lifecycle, prices, revenue
from mrrlake.operators.payers import daily_payers, payers_in_periods
from mrrlake.plans.jobs import backfill_run, replay_run, set_aside_rejected, snapshot_run
from mrrlake.queries import inputs as q
from mrrlake.schemas import USER_HISTORY
from mrrlake.sources.storage import HistoryStore, new_work_dir, publish_table
from mrrlake.sources.tables import read_table


def start_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First snapshot run: every live subscription opens a version at the live table's run time.

    Rows with a NULL id are set aside in a rejected table; the new history is
    committed to a fresh history store.
    """
    root = new_work_dir(spark, "start_history")
    store = HistoryStore(spark, f"{root}/history")
    return snapshot_run(spark, q.staged_subscriptions(spark, data_dir), store, q.LIVE_RUN_TS,
                        rejected_path=f"{root}/rejected")


def snapshot_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot run of the live table on top of the stored history (type 2 upsert).

    The previous history stays where it is; the new one is committed as its own version.
    """
    root = new_work_dir(spark, "snapshot")
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(data_dir))
    return snapshot_run(spark, q.staged_subscriptions(spark, data_dir), store, q.LIVE_RUN_TS,
                        rejected_path=f"{root}/rejected")


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history from every dated extract in one pass, committed to a fresh history store."""
    root = new_work_dir(spark, "backfill")
    staged = set_aside_rejected(q.staged_extracts(spark, data_dir), f"{root}/rejected")
    return backfill_run(spark, staged, HistoryStore(spark, f"{root}/history"))


def replay_extracts_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every dated extract, in time order, on top of the stored history."""
    root = new_work_dir(spark, "replay")
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(data_dir))
    staged = set_aside_rejected(q.staged_extracts(spark, data_dir), f"{root}/rejected")
    return replay_run(spark, staged, store)


def snapshot_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscriptions each replayed run found new, changed, same and missing."""
    root = new_work_dir(spark, "run_history")
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(data_dir))
    replay_run(spark, set_aside_rejected(q.staged_extracts(spark, data_dir), f"{root}/rejected"), store, log=True)
    return store.read_log()


def snapshot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot run of the users table on top of the stored user history.

    Ids with several different rows are set aside with the rows that have none.
    """
    root = new_work_dir(spark, "snapshot_users")
    store = HistoryStore(spark, f"{root}/history", f"{data_dir.rstrip('/')}/user_history.parquet", USER_HISTORY)
    staged = q.staged_users(spark, data_dir).dropDuplicates()
    several = staged.groupBy("user_id").count().filter("count > 1").select("user_id")
    publish_table(staged.join(several, "user_id", "left_semi"), f"{root}/ambiguous")
    return snapshot_run(spark, staged.join(several, "user_id", "left_anti"), store, q.LIVE_RUN_TS, f"{root}/rejected",
                        key="user_id", tracked=("country", "signup_date"), values=("country", "signup_date"))


def tracked_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tracked columns of each subscription's open version differ from the live row."""
    live = revenue.live_subscriptions(q.raw_subscriptions(spark, data_dir))
    return h.column_drift(q.history(spark, data_dir), live)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every subscription."""
    return h.current_versions(q.history(spark, data_dir)).drop("valid_to")


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions in force at the report instant."""
    return h.history_as_of(q.history(spark, data_dir), q.AS_OF).drop("valid_to")


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key sorted into new, changed, same or missing against the live table."""
    live = revenue.live_subscriptions(q.raw_subscriptions(spark, data_dir))
    return h.detect_changes(q.history(spark, data_dir), live)


def history_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose versions are not one open version over gap-free, non-overlapping intervals."""
    return h.integrity_violations(q.history(spark, data_dir))


def version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many versions the history holds per subscription, in one row."""
    return diagnostics.version_distribution(q.history(spark, data_dir))


def multi_version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of subscriptions with more than one."""
    return diagnostics.multi_version_rows(q.history(spark, data_dir))


def current_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions per status."""
    return diagnostics.current_status_counts(q.history(spark, data_dir))


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions whose status differs from the live row's."""
    return diagnostics.status_drift(q.history(spark, data_dir), q.raw_subscriptions(spark, data_dir))


def changed_subscription_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with more than one version."""
    return diagnostics.changed_subscription_count(q.history(spark, data_dir))


def ownership_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions whose live owner differs from their open version's (stale, untracked) owner."""
    return revenue.ownership_drift(q.history(spark, data_dir), q.raw_subscriptions(spark, data_dir))


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions numbered per subscription with days in force."""
    return lifecycle.version_timeline(q.history(spark, data_dir))


def subscription_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First recorded, first cancelled and tenure in days per subscription."""
    return lifecycle.subscription_tenure(q.history(spark, data_dir), q.LAST_HISTORY_RUN)


def reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled subscriptions that became active again."""
    return lifecycle.reactivations(q.history(spark, data_dir))


def repeated_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn movements of subscriptions already cancelled."""
    return lifecycle.repeated_churn(q.history(spark, data_dir))


def month_end_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions and MRR per plan at each month end of the report year."""
    return revenue.month_end_mrr(q.history(spark, data_dir), q.REPORT_YEAR)


def monthly_mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, new, expansion, contraction, churned and closing MRR per month of the report year."""
    return revenue.monthly_mrr_bridge(q.history(spark, data_dir), q.REPORT_YEAR)


def mrr_bridge_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly MRR bridge of the report year per plan, with moves between plans."""
    return revenue.mrr_bridge_by_plan(q.history(spark, data_dir), q.REPORT_YEAR)


def subscription_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention by month first recorded."""
    return revenue.subscription_cohorts(q.history(spark, data_dir), q.REPORT_YEAR)


def late_change_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that arrived more than an hour after the change."""
    return lifecycle.late_change_arrivals(q.changes(spark, data_dir), 3600)


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net and gross revenue retention of paying owners over the report year."""
    return revenue.revenue_retention(q.history(spark, data_dir), q.REPORT_YEAR)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plan-to-plan moves (upgrade and downgrade paths) with their MRR change."""
    return lifecycle.plan_transitions(q.history(spark, data_dir))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history without overlapping versions, committed beside the one it was made from."""
    store = HistoryStore(spark, f"{new_work_dir(spark, 'repair')}/history", initial=q.history_path(data_dir))
    return store.save(h.repair_history(store.read()), q.LIVE_RUN_TS)


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions whose MRR is not what the subscription was being charged when they began."""
    return prices.price_mismatches(q.history(spark, data_dir), read_table(spark, data_dir, "subscription_prices"),
                                   read_table(spark, data_dir, "exchange_rates"))


def mrr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end subscriptions, customers and MRR of the report year by plan and country, with all subtotals."""
    return revenue.mrr_cube(q.history(spark, data_dir), q.user_history(spark, data_dir), q.REPORT_YEAR)


def payers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct payers of every run of whole months of the report year, from stored daily sketches."""
    first = date(q.REPORT_YEAR, 1, 1)
    daily = publish_table(daily_payers(q.history(spark, data_dir), first, (date(q.REPORT_YEAR + 1, 1, 1) - first).days),
                          new_work_dir(spark, "daily-payers"))
    months = spark.range(12).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("from_month"))
    periods = months.withColumn("to_month", F.explode(F.sequence(
        "from_month", F.lit(date(q.REPORT_YEAR, 12, 1)), F.expr("interval 1 month"))))
    found = payers_in_periods(daily, periods.withColumns({"first_day": F.col("from_month"),
                                                          "last_day": F.last_day("to_month")}))
    return found.select("from_month", "to_month", "payers")
