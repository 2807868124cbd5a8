"""The whole refresh: stage, snapshot, rebuild the marts, check, report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mrrlake.plans.checks import check_published_marts
from mrrlake.plans.jobs import build_marts, publish_staged_subscriptions, publish_staged_users, snapshot_run
from mrrlake.sources.storage import HistoryStore


def nightly_refresh(spark: SparkSession, raw_users: DataFrame, raw_subs: DataFrame, store: HistoryStore,
                    out_root: str, run_ts: datetime, fail_on_check: bool = True) -> DataFrame:
    """Stage both raw tables, take one snapshot run, rebuild dimension and fact, run the eight checks.

    Every output is written under ``out_root`` (the history under ``store``)
    before the checks read it back. The check report is written too, and only
    then does the job fail if any check failed (unless ``fail_on_check`` is
    False). Rerunning with the same inputs and ``run_ts`` reuses the committed
    snapshot instead of applying it twice, so it yields the same tables.
    """
    users = publish_staged_users(raw_users, f"{out_root}/stg_users")
    subs = publish_staged_subscriptions(raw_subs, f"{out_root}/stg_subscriptions")
    history = snapshot_run(spark, subs, store, run_ts,
                           rejected_path=f"{out_root}/rejected_subscriptions")
    build_marts(users, subs, history, out_root)
    return check_published_marts(spark, f"{out_root}/dim_customers", f"{out_root}/fct_mrr_movements",
                                 f"{out_root}/quality_report", fail_on_check)
