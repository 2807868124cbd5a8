"""The change-feed job gives the same result however the feed is split into micro-batches,
and a restart neither loses nor repeats a change."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrlake import schemas
from mrrlake.streaming.changes import ChangeFeedJob
from mrrlake.operators.movements import mrr_movements
from mrrlake.plans.alerts import raise_alerts
from mrrlake.plans.movement_fact import MovementFact
from mrrlake.queries import streams
from mrrlake.sources.storage import list_dirs
from tests.compare import duckdb_over, normalise


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The sf0.001 feed written as three files in arrival order (one micro-batch each)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    changes = spark.read.schema(schemas.SUBSCRIPTION_CHANGES).parquet(
        f"{data_root}/sf0.001/subscription_changes.parquet")
    ranked = changes.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "change_id")))
    for part in (1, 2, 3):
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    return folder


def run(spark, source, base):
    return ChangeFeedJob(spark, source, tempfile.mkdtemp(prefix="job-"), base_history=base,
                         counts_from=date(2025, 1, 1))


def test_restart_does_not_repeat(spark, data_root, feed):
    base = f"{data_root}/sf0.001/subscription_history.parquet"
    job = run(spark, f"{feed}/*", base)
    job.run(files_per_trigger=1)
    before = normalise(job.accepted().collect())
    job.run(files_per_trigger=1)
    assert normalise(job.accepted().collect()) == before


def test_late_message_lands_in_event_time_order(spark):
    # Made-up history and messages for the test: one subscription edited twice,
    # the earlier edit arriving late, plus a repeated delivery and a malformed one.
    root = tempfile.mkdtemp(prefix="late-")
    base = spark.createDataFrame(
        [("s1", "u1", "pro", Decimal("99.00"), "active", datetime(2024, 1, 2), datetime(2024, 12, 29, 2), None)],
        schemas.HISTORY)
    base.write.parquet(f"{root}/history.parquet")
    c2 = (2, "s1", "u1", "pro", "active", "199.00", "2024-01-02", datetime(2025, 1, 10), datetime(2025, 1, 10, 0, 1))
    c1 = (1, "s1", "u1", "pro", "cancelled", "99.00", "2024-01-02", datetime(2025, 1, 5), datetime(2025, 1, 12))
    c3 = (3, "s1", "u1", "pro", "active", "USD 5", "2024-01-02", datetime(2025, 1, 11), datetime(2025, 1, 12))
    spark.createDataFrame([c2], schemas.SUBSCRIPTION_CHANGES).write.parquet(f"{root}/feed/part1")
    spark.createDataFrame([c1, c2, c3], schemas.SUBSCRIPTION_CHANGES).write.parquet(f"{root}/feed/part2")
    job = ChangeFeedJob(spark, f"{root}/feed/*", f"{root}/job", base_history=f"{root}/history.parquet",
                        counts_from=date(2025, 1, 1))
    job.run(files_per_trigger=1)
    history = [(r["status"], r["mrr_amount"], r["valid_from"], r["valid_to"])
               for r in job.history().orderBy("valid_from").collect()]
    assert history == [
        ("active", Decimal("99.00"), datetime(2024, 12, 29, 2), datetime(2025, 1, 5)),
        ("cancelled", Decimal("99.00"), datetime(2025, 1, 5), datetime(2025, 1, 10)),
        ("active", Decimal("199.00"), datetime(2025, 1, 10), None),
    ]
    state = job.current_state().collect()
    assert [(r["mrr_amount"], r["updated_at"]) for r in state] == [(Decimal("199.00"), datetime(2025, 1, 10))]
    counts = {(r["day"], r["mrr_movement_type"]): (r["movements"], r["mrr_change"])
              for r in job.daily_movement_counts().collect()}
    assert counts == {(date(2025, 1, 5), "Churn"): (1, Decimal("0.00")),
                      (date(2025, 1, 10), "Expansion"): (1, Decimal("100.00"))}
    assert sorted(r["change_id"] for r in job.accepted().collect()) == [1, 2]
    assert [r["change_id"] for r in job.quarantined().collect()] == [3]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_deletions_close_what_is_open_then(spark, order):
    # Made-up history and messages for the test. s1: edited, deleted, then sold again at the same price.
    # s2: two open versions by mistake, both closed. s3: deleted before its version starts, so left alone.
    # s4: a change and a deletion at one instant, of which only the deletion counts. s5 has no stored version.
    root = tempfile.mkdtemp(prefix="deletions-")
    stored, price = datetime(2024, 12, 1), Decimal("10.00")
    rows = [(s, "u", "pro", price, "active", None, at, None) for s, at in (
        ("s1", stored), ("s2", stored), ("s2", datetime(2024, 12, 8)), ("s3", stored), ("s4", stored))]
    spark.createDataFrame(rows, schemas.HISTORY).write.parquet(f"{root}/history.parquet")

    def january(day):
        return datetime(2025, 1, day)

    def change(number, key, amount, day):
        return number, key, "u", "pro", "active", amount, None, january(day), january(day)

    changes = [[change(1, "s1", "20", 5)], [change(2, "s1", "20", 9)], [change(3, "s4", "30", 7)]]
    deletions = [[(1, "s1", january(7), january(7)), (2, "s2", january(8), january(8))],
                 [(3, "s3", datetime(2024, 11, 1), january(8)), (1, "s1", january(7), january(7))],
                 [(4, "s4", january(7), january(7)), (5, "s5", january(7), january(7))]]
    for part, at in enumerate(order):
        spark.createDataFrame(changes[at], schemas.SUBSCRIPTION_CHANGES).coalesce(1).write.parquet(
            f"{root}/changes/part{part}")
        spark.createDataFrame(deletions[at], schemas.SUBSCRIPTION_DELETIONS).coalesce(1).write.parquet(
            f"{root}/deletions/part{part}")
    job = ChangeFeedJob(spark, f"{root}/changes/*", f"{root}/job", base_history=f"{root}/history.parquet",
                        deletions=f"{root}/deletions/*")
    job.run(files_per_trigger=1)
    found = job.history().select("subscription_id", "mrr_amount", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2])) == [
        ("s1", price, stored, january(5)),
        ("s1", 2 * price, january(5), january(7)),
        ("s1", 2 * price, january(9), None),
        ("s2", price, stored, january(8)),
        ("s2", price, datetime(2024, 12, 8), january(8)),
        ("s3", price, stored, None),
        ("s4", price, stored, january(7)),
    ]


def test_fact_follows_the_feed(spark, data_root, feed):
    """After every refresh the fact equals a full rebuild; unchanged subscriptions are not written again."""
    root = tempfile.mkdtemp(prefix="fact-")
    base = f"{data_root}/sf0.001/subscription_history.parquet"
    job = ChangeFeedJob(spark, f"{root}/feed/*", f"{root}/job", base_history=base, keep_state=False)
    fact = MovementFact(spark, f"{root}/fact", refreshes_per_base=2)
    stored = spark.read.schema(schemas.HISTORY).parquet(base)
    fact.start(stored)
    assert normalise(fact.read().collect()) == normalise(mrr_movements(stored).collect())
    for part in (3, 1, 2):
        spark.read.parquet(f"{feed}/part{part}").write.parquet(f"{root}/feed/part{part}")
        job.run()
        fact.refresh(job)
        found = normalise(fact.read().collect())
        assert found == normalise(mrr_movements(job.history()).collect())
        folders = list_dirs(spark, f"{root}/fact/refresh")
        fact.refresh(job)
        fact.start(stored)
        assert list_dirs(spark, f"{root}/fact/refresh") == folders and normalise(fact.read().collect()) == found
    assert len(list_dirs(spark, f"{root}/fact/base")) == 2
    written = spark.read.parquet(f"{root}/fact/refresh/{folders[0]}").select("subscription_id").distinct()
    changed = spark.read.parquet(f"{feed}/part3").select("subscription_id")
    assert written.join(changed, "subscription_id", "left_anti").isEmpty()


def test_an_alert_is_raised_once(spark, tmp_path):
    def due(*rows):
        return spark.createDataFrame(rows, "key string, since int, plan string")

    path = f"{tmp_path}/alerts"
    assert normalise(raise_alerts(due(("a", 1, "x"), ("b", 1, "x")), path, ["key", "since"]).collect()) == normalise(
        [("a", 1, "x"), ("b", 1, "x")])
    # b was past due by mistake, a has another plan by now, and a second stretch has come.
    again = raise_alerts(due(("a", 1, "y"), ("a", 5, "y")), path, ["key", "since"])
    assert normalise(again.collect()) == normalise([("a", 1, "x"), ("a", 5, "y")])


def test_changes_alone_need_no_history(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/sf0.001/subscription_changes.parquet").write.parquet(
        f"{tmp_path}/subscription_changes.parquet")
    for query in (streams.stream_dedup_changes, streams.stream_current_state):
        assert normalise(query(spark, str(tmp_path)).collect()) == normalise(
            query(spark, f"{data_root}/sf0.001").collect())
