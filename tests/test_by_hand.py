"""Queries and jobs over small tables whose results are worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from mrrlake import schemas
from mrrlake.operators.history import backfill_history, column_drift, detect_changes
from mrrlake.operators.prices import prices_with_rates
from mrrlake.operators.staging import stage_subscriptions
from mrrlake.plans.jobs import replay_run, snapshot_run
from mrrlake.queries import history, marts, raw, streams
from mrrlake.sources.storage import HistoryStore
from tests import golden

CREATED = datetime(2023, 12, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The hand-built runs as a data folder: the last run is the live table."""
    root = tmp_path_factory.mktemp("golden")
    golden.raw_users(spark).write.parquet(f"{root}/raw_users.parquet")
    golden.raw_extract(spark, 2).write.parquet(f"{root}/raw_subscriptions.parquet")
    staged = stage_subscriptions(golden.raw_extracts(spark), keep=["extracted_at"])
    backfill_history(staged).write.parquet(f"{root}/subscription_history.parquet")
    return str(root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rollup(spark, folder):
    assert {tuple(r) for r in marts.customer_rollup(spark, folder).collect()} == {
        ("u1", CREATED, Decimal("85.00"), "pro"), ("u2", datetime(2023, 11, 1), Decimal("0.00"), None),
        ("u3", CREATED, Decimal("32.00"), "basic"), ("u5", CREATED, None, "basic"),
        ("unknown", CREATED, Decimal("10.00"), "basic")}


def test_dimension(spark, folder):
    found = {r["user_id"]: tuple(r)[1:] for r in marts.build_customer_dimension(spark, folder).collect()}
    signup = datetime(2023, 1, 5)
    assert found == {
        "u1": ("GB", signup, CREATED, Decimal("85.00"), "pro"),
        "u2": ("US", signup, datetime(2023, 11, 1), Decimal("0.00"), None),
        "u3": (None, signup, CREATED, Decimal("32.00"), "basic"), "u4": ("FR", signup, None, None, None),
        "u5": ("DE", signup, CREATED, None, "basic")}
    assert marts.dim_duplicate_user_ids(spark, folder).isEmpty()
    assert marts.dim_null_user_ids(spark, folder).isEmpty()


def test_failing_checks(spark, folder):
    assert [r["subscription_id"] for r in marts.fact_orphan_owners(spark, folder).collect()] == ["f"]
    for report in (marts.quality_report(spark, folder), marts.nightly_refresh(spark, folder)):
        failed = {r["check_name"]: r["failures"] for r in report.collect() if not r["passed"]}
        assert failed == {"relationships": 1, "accepted_values": 1}


def test_lifecycle(spark, folder):
    assert [tuple(r)[:4] for r in history.reactivations(spark, folder).collect()] == [
        ("c", datetime(2024, 2, 1), Decimal("20.00"), Decimal("20.00"))]
    tenure = {r["subscription_id"]: r["tenure_days"] for r in history.subscription_tenure(spark, folder).collect()}
    assert (tenure["b"], tenure["c"], tenure["i"]) == (31, 0, 332)


def test_month_ends(spark, folder):
    found = {(r[0], r["plan_name"]): tuple(r)[2:] for r in history.month_end_mrr(spark, folder).collect()}
    # At the end of January the second run is in force. On basic are e and k, without an amount,
    # f, g and h at 10, i at 20 and j at 30; on pro are a and c at 20, and b, which is cancelled.
    assert found[date(2024, 1, 1), "basic"] == (7, Decimal("80.00"))
    assert found[date(2024, 1, 1), "pro"] == (2, Decimal("40.00"))


def test_versions_per_subscription(spark, folder):
    """f, g, h and k keep their first version; the other seven have two or three."""
    assert rows(history.version_distribution(spark, folder)) == [(11, 11, 4, 7)]
    several = {key: len(labels) for key, labels in golden.EXPECTED_LABELS.items() if len(labels) > 1}
    found = history.multi_version_rows(spark, folder)
    assert {r[0]: r[1] for r in found.groupBy("subscription_id").count().collect()} == several
    assert rows(found.filter("subscription_id = 'c'")) == [
        ("c", Decimal("20.00"), "active", "pro", golden.RUNS[1], None),
        ("c", Decimal("20.00"), "cancelled", "pro", golden.RUNS[0], golden.RUNS[1])]


def test_closed_key_opens_again(spark, tmp_path):
    closed = ("s", "u", "pro", Decimal("9.00"), "active", CREATED, datetime(2024, 1, 7), datetime(2024, 2, 4))
    spark.createDataFrame([closed], schemas.HISTORY).write.parquet(f"{tmp_path}/stored")
    live = spark.createDataFrame([("s", "u", "pro", "active", Decimal("9.00"), CREATED)], schemas.STAGED_SUBSCRIPTIONS)
    store = HistoryStore(spark, f"{tmp_path}/history", initial=f"{tmp_path}/stored")
    found = snapshot_run(spark, live, store, datetime(2024, 3, 3))
    assert rows(found.select("valid_from", "valid_to")) == [
        (datetime(2024, 1, 7), datetime(2024, 2, 4)), (datetime(2024, 3, 3), None)]
    assert snapshot_run(spark, live, store, datetime(2024, 3, 3)).count() == 2
    with pytest.raises(ValueError, match="older than the committed run"):
        snapshot_run(spark, live, store, datetime(2024, 2, 18))


@pytest.mark.parametrize("query", [
    history.start_history, history.snapshot_subscriptions, history.subscription_tenure, history.version_timeline,
    history.history_as_of, history.late_change_arrivals, history.snapshot_users], ids=lambda q: q.__name__)
def test_session_time_zone_changes_nothing(spark, data_root, query):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(rows(query(spark, f"{data_root}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] and found[0]


def test_run_log(spark, tmp_path):
    """Of the second run's keys i is new, f, h and k are the same, and g is missing; a repeated run adds no row."""
    staged = stage_subscriptions(golden.raw_extracts(spark), keep=["extracted_at"])
    store = HistoryStore(spark, f"{tmp_path}/history")
    expected = [(golden.RUNS[0], 10, 0, 0, 0), (golden.RUNS[1], 1, 6, 3, 1), (golden.RUNS[2], 0, 5, 5, 1)]
    for runs in (1, 3, 3):
        replay_run(spark, staged.unionByName(staged).filter(staged.extracted_at <= golden.RUNS[runs - 1]), store, log=True)
        assert rows(store.read_log()) == expected[:runs]


def test_changes_and_drift_have_one_row_per_key(spark):
    stored = [("s", "u", "pro", Decimal("9.00"), "active", CREATED, datetime(2024, 1, d), None) for d in (7, 14)]
    live = [("s", "u", "pro", "active", Decimal("9.00"), CREATED), ("s", "u", "pro", None, Decimal("9.00"), CREATED)]
    h, e = spark.createDataFrame(stored, schemas.HISTORY), spark.createDataFrame(live, schemas.STAGED_SUBSCRIPTIONS)
    assert rows(detect_changes(h, e)) == [("s", "changed")]
    assert rows(column_drift(h, e)) == [("s", False, True, False)]


def test_repeats_that_differ_in_number_format_count_once(spark, tmp_path):
    live = [("s", "u", "pro", "active", amount, "2024-01-01") for amount in ("29", "29.00")]
    spark.createDataFrame(live, schemas.RAW_SUBSCRIPTIONS).write.parquet(f"{tmp_path}/raw_subscriptions.parquet")
    assert rows(raw.mrr_by_plan(spark, str(tmp_path))) == [("pro", 1, Decimal("29.00"))]


def test_stream_reads_replaced_input(spark, data_root, tmp_path):
    """The same folder, filled anew, gives the new feed's result."""
    spark.read.parquet(f"{data_root}/sf0.001/subscription_history.parquet").write.parquet(
        f"{tmp_path}/subscription_history.parquet")
    for change in (1, 2):
        message = (change, "s", "u", "pro", "active", "9", "2024-01-01", datetime(2025, 1, 5), datetime(2025, 1, 5))
        spark.createDataFrame([message], schemas.SUBSCRIPTION_CHANGES).write.mode("overwrite").parquet(
            f"{tmp_path}/subscription_changes.parquet")
        assert [r["change_id"] for r in streams.stream_dedup_changes(spark, str(tmp_path)).collect()] == [change]


def test_prices(spark):
    day = datetime(2024, 1, 5, 16)
    rates = [("eur", day, Decimal("1.100000")), ("eur", datetime(2024, 1, 8, 16), Decimal("1.200000")),
             ("usd", day, Decimal("1.000000"))]
    prices = [("a", datetime(2024, 1, 8, 15), "year", "EUR", Decimal("120.00")),
              ("b", datetime(2024, 1, 8, 16), "month", "eur", Decimal("10.00")),
              ("c", datetime(2024, 5, 1), "quarter", "eur", Decimal("0.00")),
              ("d", datetime(2024, 1, 5, 15), "month", "usd", Decimal("10.00")),
              ("e", day, "one_time", "usd", Decimal("10.00")), ("f", day, "month", None, Decimal("10.00")),
              ("g", day, "month", "usd", None), ("h", day, "month", "xxx", Decimal("1.00"))]
    found = prices_with_rates(spark.createDataFrame([*prices, prices[0]], schemas.SUBSCRIPTION_PRICES),
                              spark.createDataFrame([*rates, rates[0]], schemas.EXCHANGE_RATES))
    assert {r["subscription_id"]: r["mrr_usd"] if r["reason"] is None else r["reason"] for r in found.collect()} == {
        "a": Decimal("11.00"), "b": Decimal("12.00"), "c": Decimal("0.00"), "d": "no exchange rate",
        "e": "not recurring", "f": "no currency", "g": "no price", "h": "no exchange rate"}
    assert found.count() == len(prices)
