"""Publishing jobs: staging, history runs and the marts.

Each job reads its inputs, composes operators into one Spark plan per output
and writes the result; downstream steps read what was written, which cuts
lineage and lets every check see exactly what was published.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlake.operators.customers import customer_dimension
from mrrlake.functions.util import instant
from mrrlake.operators.history import (
    KEY,
    advance_history,
    apply_observations,
    backfill_history,
    latest_valid_from,
    run_counts,
    start_history,
)
from mrrlake.operators.movements import mrr_movements
from mrrlake.operators.staging import stage_subscriptions, stage_users
from mrrlake.sources.storage import HistoryStore, publish_table, run_label


def publish_staged_users(raw_users: DataFrame, path: str) -> DataFrame:
    """Write the staged users table, replacing the previous one."""
    return publish_table(stage_users(raw_users), path)


def publish_staged_subscriptions(raw_subs: DataFrame, path: str) -> DataFrame:
    """Write the staged subscriptions table, replacing the previous one. A bad value fails the write."""
    return publish_table(stage_subscriptions(raw_subs), path)


def set_aside_rejected(staged: DataFrame, path: str | None, key: str = KEY) -> DataFrame:
    """Publish rows with a NULL key to ``path`` (if given); return the accepted rows."""
    if path:
        publish_table(staged.filter(F.col(key).isNull()), path)
    return staged.filter(F.col(key).isNotNull())


def snapshot_run(spark: SparkSession, staged: DataFrame, store: HistoryStore, run_ts: datetime,
                 rejected_path: str | None = None, **table) -> DataFrame:
    """Apply one snapshot run at ``run_ts`` and commit the new history as its own version.

    If the run is already committed (a restart after a stop), the committed
    version is returned and nothing is applied twice. A run older than a
    committed one is refused. Otherwise the newest version is advanced; with
    none, the history starts. ``table`` gives key, tracked and values of a
    history that is not of subscriptions.
    """
    if store.has_run(run_ts):
        return store.read(store.path_for(run_ts))
    later = [run for run in store.applied_runs() if run > run_label(run_ts)]
    if later:
        raise ValueError(f"run {run_ts} is older than the committed run {later[-1]}")
    accepted = set_aside_rejected(staged, rejected_path, table.get("key", KEY))
    previous = store.read()
    if previous is None:
        new = start_history(accepted, run_ts, **table)
    else:
        new = advance_history(previous, accepted, run_ts, **table)
    return store.save(new, run_ts)


def backfill_run(spark: SparkSession, staged_extracts: DataFrame, store: HistoryStore,
                 ts_col: str = "extracted_at") -> DataFrame:
    """Build the history from every dated extract in one pass and commit it, labelled by the last run."""
    last = staged_extracts.agg(F.max(ts_col)).first()[0]
    if last is None:
        raise ValueError("no extracts to backfill")
    if store.has_run(last):
        return store.read(store.path_for(last))
    return store.save(backfill_history(staged_extracts, ts_col), last)


def replay_run(spark: SparkSession, staged_extracts: DataFrame, store: HistoryStore,
               ts_col: str = "extracted_at", log: bool = False) -> DataFrame:
    """Apply every dated extract not yet applied, in time order, and commit the result.

    The committed version is labelled with the last applied run, which is how
    a restart knows where to resume; runs not later than the stored history's
    latest ``valid_from`` are skipped, so replaying applied runs changes nothing.
    With ``log``, the counts of each run are kept with the history (``store.read_log``).
    """
    last = staged_extracts.agg(F.max(ts_col)).first()[0]
    current = store.read(store.latest_path())
    if current is None:
        if log and last is not None:
            store.save_log(run_counts(spark.createDataFrame([], store.schema), staged_extracts, ts_col), last)
        return backfill_run(spark, staged_extracts, store, ts_col)
    after = latest_valid_from(current)
    applied = store.applied_runs()
    if applied:
        done = datetime.strptime(applied[-1], "%Y%m%dT%H%M%S%f")
        after = max(after, done) if after is not None else done
    if last is None or (after is not None and last <= after):
        return current
    pending = staged_extracts.filter(F.col(ts_col) > instant(after)) if after is not None else staged_extracts
    if log:
        store.save_log(run_counts(current, pending, ts_col), last)
    return store.save(apply_observations(current, pending, F.col(ts_col)), last)


def build_marts(users: DataFrame, subs: DataFrame, history: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the customer dimension and the movement fact; return both read back from storage."""
    dim = publish_table(customer_dimension(users, subs), f"{out_root}/dim_customers")
    fact = publish_table(mrr_movements(history), f"{out_root}/fct_mrr_movements")
    return dim, fact


__all__ = [
    "backfill_run",
    "build_marts",
    "publish_staged_subscriptions",
    "publish_staged_users",
    "replay_run",
    "set_aside_rejected",
    "snapshot_run",
]
