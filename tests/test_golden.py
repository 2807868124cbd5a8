"""Hand-built cases: labels, history shape, dimension values and the two failing checks."""

from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from mrrlake.operators.customers import customer_dimension
from mrrlake.operators.history import advance_history, backfill_history, start_history
from mrrlake.operators.movements import mrr_movements
from mrrlake.operators.quality import check_accepted_values, check_relationship, quality_report
from mrrlake.operators.staging import stage_subscriptions, stage_users
from tests import golden
from tests.compare import normalise


@pytest.fixture(scope="module")
def history(spark):
    staged = stage_subscriptions(golden.raw_extracts(spark), keep=["extracted_at"])
    return backfill_history(staged).cache()


@pytest.fixture(scope="module")
def fact(history):
    return mrr_movements(history).cache()


def test_versions_and_open_versions(history):
    assert history.count() == 22
    assert history.filter("valid_to is null").count() == 11


def test_labels_per_subscription(fact):
    got = {}
    for r in fact.orderBy("subscription_id", "movement_date").collect():
        got.setdefault(r["subscription_id"], []).append(r["mrr_movement_type"])
    assert got == golden.EXPECTED_LABELS


def test_untracked_owner_stays_stale(fact):
    owners = {r["user_id"] for r in fact.filter("subscription_id = 'h'").collect()}
    assert owners == {"u1"}


def test_rounding_hides_the_last_edit(history):
    amounts = [r["mrr_amount"] for r in history.filter("subscription_id = 'd'").orderBy("valid_from").collect()]
    assert amounts == [Decimal("50.00"), Decimal("50.00")]


def test_fold_of_single_runs_equals_backfill(spark, history):
    staged = [stage_subscriptions(golden.raw_extract(spark, i)) for i in range(3)]
    folded = start_history(staged[0], golden.RUNS[0])
    for i in (1, 2):
        folded = advance_history(folded, staged[i], golden.RUNS[i]).cache()
    assert normalise(folded.collect()) == normalise(history.collect())


def test_dimension_at_last_run(spark):
    users = stage_users(golden.raw_users(spark))
    subs = stage_subscriptions(golden.raw_extract(spark, 2))
    got = {r["user_id"]: r for r in customer_dimension(users, subs).collect()}
    assert got["u1"]["country"] == "GB"
    assert got["u1"]["total_active_mrr"] == Decimal("85.00") and got["u1"]["current_plan"] == "pro"
    assert got["u2"]["country"] == "US"
    assert got["u2"]["total_active_mrr"] == Decimal("0.00") and got["u2"]["current_plan"] is None
    assert str(got["u2"]["first_subscription_date"]) == "2023-11-01 00:00:00"
    assert got["u3"]["country"] is None
    assert got["u3"]["total_active_mrr"] == Decimal("32.00") and got["u3"]["current_plan"] == "basic"
    assert got["u4"]["country"] == "FR" and got["u4"]["total_active_mrr"] is None
    assert got["u4"]["first_subscription_date"] is None and got["u4"]["current_plan"] is None
    assert got["u5"]["total_active_mrr"] is None and got["u5"]["current_plan"] == "basic"


def test_exactly_two_checks_fail(spark, fact):
    users = stage_users(golden.raw_users(spark))
    dim = customer_dimension(users, stage_subscriptions(golden.raw_extract(spark, 2)))
    report = {(r["relation"], r["column_name"], r["check_name"]): r["failures"]
              for r in quality_report(dim, fact).collect()}
    assert len(report) == 8
    failing = {k: v for k, v in report.items() if v}
    assert failing == {("fct_mrr_movements", "user_id", "relationships"): 1,
                       ("fct_mrr_movements", "mrr_movement_type", "accepted_values"): 1}
    orphans = check_relationship(fact, "user_id", dim, "user_id").collect()
    assert [r["subscription_id"] for r in orphans] == ["f"]
    bad = check_accepted_values(fact, "mrr_movement_type", ["New", "Expansion", "Contraction", "Churn"]).collect()
    assert [(r["mrr_movement_type"], r["rows"]) for r in bad] == [("Unchanged", 4)]


def _report(dim, fact):
    return {(r["relation"], r["column_name"], r["check_name"]): r["failures"]
            for r in quality_report(dim, fact).collect()}


def test_each_check_can_fail(spark, fact):
    users = golden.raw_users(spark)
    subs = stage_subscriptions(golden.raw_extract(spark, 2))
    # A repeated user row and a user without an id (made up for the test).
    bad_users = users.unionByName(users.limit(1)).unionByName(
        spark.createDataFrame([(None, "nl", "2023-01-05")], users.schema))
    dim = customer_dimension(stage_users(bad_users), subs)
    # A repeated fact row, and rows with NULL movement, subscription and owner ids.
    first = fact.limit(1)
    broken = (fact.unionByName(first)
              .unionByName(first.withColumn("movement_id", F.lit(None).cast("string")))
              .unionByName(first.withColumn("subscription_id", F.lit(None).cast("string")))
              .unionByName(first.withColumn("user_id", F.lit(None).cast("string"))))
    got = _report(dim, broken)
    assert all(v > 0 for v in got.values()), got
