"""Laws of the type 2 history: folding runs equals one pass, idempotence, guards."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mrrlake import schemas
from mrrlake.operators.history import (
    advance_history,
    backfill_history,
    detect_changes,
    integrity_violations,
    replay_extracts,
    start_history,
)
from mrrlake.operators.staging import stage_subscriptions
from tests.compare import normalise

T0 = datetime(2024, 1, 7, 2, 0)
PLANS = ["free", "pro", "Pro", None]
STATUSES = ["active", "cancelled", None]
AMOUNTS = ["0", "29.00", "29", "99.995", None]

cell = st.one_of(st.none(), st.tuples(st.sampled_from(PLANS), st.sampled_from(STATUSES), st.sampled_from(AMOUNTS)))
runs = st.lists(st.lists(cell, min_size=3, max_size=3), min_size=1, max_size=4)


def extract(spark, run_cells):
    rows = [(f"s{k}", f"u{k}", *c, "2024-01-01") for k, c in enumerate(run_cells) if c is not None]
    return stage_subscriptions(spark.createDataFrame(rows, schemas.RAW_SUBSCRIPTIONS))


def sound(history) -> bool:
    return integrity_violations(history).count() == 0


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(runs)
def test_folding_runs_equals_backfill(spark, cells):
    times = [T0 + timedelta(days=7 * i) for i in range(len(cells))]
    # Each run's result is materialised, as a stored history would be.
    folded = spark.createDataFrame(start_history(extract(spark, cells[0]), times[0]).collect(), schemas.HISTORY)
    for t, c in zip(times[1:], cells[1:]):
        folded = spark.createDataFrame(advance_history(folded, extract(spark, c), t).collect(), schemas.HISTORY)
    staged = [extract(spark, c).withColumn("extracted_at", F.lit(t)) for t, c in zip(times, cells)]
    union = staged[0]
    for s in staged[1:]:
        union = union.unionByName(s)
    one_pass = backfill_history(union)
    assert normalise(folded.collect()) == normalise(one_pass.collect())
    assert sound(one_pass)


def test_reapplying_changes_nothing(spark):
    h = start_history(extract(spark, [("pro", "active", "29"), ("free", None, None), None]), T0)
    h = spark.createDataFrame(h.collect(), schemas.HISTORY)
    e = extract(spark, [("pro", "active", "29.00"), ("free", None, None), None])
    later = advance_history(h, e, T0 + timedelta(days=7))
    assert normalise(later.collect()) == normalise(h.collect())


def test_replay_skips_applied_runs(spark):
    cells = [[("pro", "active", "29"), None, None], [("pro", "active", "99"), ("free", "active", "0"), None]]
    times = [T0, T0 + timedelta(days=7)]
    staged = [extract(spark, c).withColumn("extracted_at", F.lit(t)) for t, c in zip(times, cells)]
    extracts = staged[0].unionByName(staged[1])
    full = spark.createDataFrame(backfill_history(extracts).collect(), schemas.HISTORY)
    again = replay_extracts(full, extracts)
    assert normalise(again.collect()) == normalise(full.collect())


def test_conflicting_rows_fail(spark):
    rows = [("s1", "u1", "pro", "active", "29", None), ("s1", "u1", "pro", "active", "30", None)]
    e = stage_subscriptions(spark.createDataFrame(rows, schemas.RAW_SUBSCRIPTIONS))
    with pytest.raises(Exception, match="two different rows in one run"):
        start_history(e, T0).collect()


def test_exact_repeats_and_null_keys(spark):
    rows = [("s1", "u1", "pro", "active", "29", None)] * 2 + [(None, "u1", "pro", "active", "29", None)]
    e = stage_subscriptions(spark.createDataFrame(rows, schemas.RAW_SUBSCRIPTIONS))
    assert start_history(e, T0).count() == 1


def test_stale_run_is_rejected(spark):
    h = spark.createDataFrame(start_history(extract(spark, [("pro", "active", "29")]), T0).collect(), schemas.HISTORY)
    with pytest.raises(ValueError, match="not after"):
        advance_history(h, extract(spark, [("pro", "active", "99")]), T0)


def test_empty_extract_changes_nothing(spark):
    h = spark.createDataFrame(start_history(extract(spark, [("pro", "active", "29")]), T0).collect(), schemas.HISTORY)
    empty = extract(spark, [None])
    assert normalise(advance_history(h, empty, T0 + timedelta(days=1)).collect()) == normalise(h.collect())


def test_change_cases(spark):
    h = start_history(extract(spark, [("pro", "active", "29"), ("pro", None, "29"), ("free", "active", "0")]), T0)
    e = extract(spark, [("pro", "active", "29"), ("pro", "active", "29"), None, ("free", "active", "0")])
    got = {r["subscription_id"]: r["change_case"] for r in detect_changes(h, e).collect()}
    assert got == {"s0": "same", "s1": "changed", "s2": "missing", "s3": "new"}
