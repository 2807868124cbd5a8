"""Several runs read from CSV and applied through the history store equal the one-pass backfill."""

import tempfile

from pyspark.sql import functions as F

from mrrlake import schemas
from mrrlake.operators.history import backfill_history
from mrrlake.operators.staging import stage_subscriptions
from mrrlake.plans.jobs import snapshot_run
from mrrlake.sources import HistoryStore, publish_view, read_source
from tests import golden
from tests.compare import normalise


def test_csv_runs_through_the_store_equal_backfill(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    store = HistoryStore(spark, f"{root}/history")
    for i, run_ts in enumerate(golden.RUNS):
        path = f"{root}/extract_{i}"
        golden.raw_extract(spark, i).write.option("header", "true").csv(path)
        raw = read_source(spark, path, schemas.RAW_SUBSCRIPTIONS, "csv")
        snapshot_run(spark, stage_subscriptions(raw), store, run_ts)
    assert len(store.applied_runs()) == 3
    one_pass = backfill_history(stage_subscriptions(golden.raw_extracts(spark), keep=["extracted_at"]))
    assert normalise(store.read().collect()) == normalise(one_pass.collect())
    # every earlier version stays readable
    first = store.read(store.path_for(golden.RUNS[0]))
    assert first.filter(F.col("valid_to").isNotNull()).count() == 0


def test_published_view_answers_sql(spark):
    publish_view(golden.raw_users(spark), "users_view")
    assert spark.sql("select count(*) from users_view where user_id like 'u%'").first()[0] == 5
