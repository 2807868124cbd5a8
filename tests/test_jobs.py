"""Publishing jobs: versioned history, restarts and reruns."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mrrlake.operators.quality import DataQualityError
from mrrlake.plans.jobs import replay_run, snapshot_run
from mrrlake.plans.refresh import nightly_refresh
from mrrlake.queries import inputs as q
from mrrlake.sources.storage import HistoryStore, read_published
from tests.compare import normalise

RUN = datetime(2025, 4, 6, 2)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="jobs-")


def test_snapshot_keeps_previous_and_reuses_committed_run(spark, data_root, root):
    d = f"{data_root}/sf0.001"
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(d))
    first = snapshot_run(spark, q.staged_subscriptions(spark, d), store, RUN).collect()
    assert store.latest_path().endswith("run=20250406T020000000000")
    again = snapshot_run(spark, q.staged_subscriptions(spark, d), store, RUN).collect()
    assert normalise(first) == normalise(again)
    assert spark.read.parquet(q.history_path(d)).count() == q.history(spark, d).count()


def test_replay_resumes_after_last_applied_run(spark, data_root, root):
    d = f"{data_root}/sf0.001"
    staged = q.staged_extracts(spark, d).filter(F.col("subscription_id").isNotNull())
    runs = sorted(r[0] for r in staged.select("extracted_at").distinct().collect())
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(d))
    replay_run(spark, staged.filter(F.col("extracted_at") <= F.lit(runs[5])), store)
    resumed = replay_run(spark, staged, store).collect()
    fresh = replay_run(spark, staged, HistoryStore(spark, f"{root}/other", initial=q.history_path(d))).collect()
    assert normalise(resumed) == normalise(fresh)
    assert normalise(replay_run(spark, staged, store).collect()) == normalise(fresh)


def test_nightly_refresh_publishes_then_fails_and_reruns_identically(spark, data_root, root):
    d = f"{data_root}/sf0.001"
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(d))
    args = (spark, q.raw_users(spark, d), q.raw_subscriptions(spark, d), store, root, RUN)
    with pytest.raises(DataQualityError):
        nightly_refresh(*args)
    report = read_published(spark, f"{root}/quality_report").collect()
    assert len(report) == 8
    fact = read_published(spark, f"{root}/fct_mrr_movements").collect()
    again = nightly_refresh(*args, fail_on_check=False).collect()
    assert normalise(again) == normalise(report)
    assert normalise(read_published(spark, f"{root}/fct_mrr_movements").collect()) == normalise(fact)
    assert len(store.applied_runs()) == 1
