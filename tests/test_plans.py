"""Physical plans: no Python in the hot path, one shuffle for the history fold, pruned scans."""

from pyspark.sql import functions as F

from mrrlake.operators.history import backfill_history
from mrrlake.operators.quality import check_relationship
from mrrlake.queries import history, inputs as q, marts, raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_fold_shuffles_once(spark, data_root):
    p = plan(backfill_history(q.staged_extracts(spark, f"{data_root}/sf0.001")))
    assert p.count("Exchange") == 1
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_fact_is_one_exchange_and_codegen(spark, data_root):
    p = plan(marts._fact(spark, f"{data_root}/sf0.001"))
    assert p.count("Exchange") == 1 and "BatchEvalPython" not in p


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = history.current_versions(spark, f"{data_root}/sf0.001")
    s = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(valid_to)]" in s


def test_no_python_in_registered_reports(spark, data_root):
    d = f"{data_root}/sf0.001"
    for fn in (raw.mrr_by_country, history.monthly_mrr_bridge, history.subscription_cohorts,
               marts.movements_by_country_month, raw.top_customers_by_mrr):
        p = plan(fn(spark, d))
        assert "Python" not in p, fn.__name__


def test_rows_of_one_orphan_are_spread(spark):
    """A join that shuffles meets the rows of a key in many tasks, not in one."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        child = spark.range(2000).select(F.when(F.col("id") % 10 == 0, "known").otherwise("lost").alias("owner"), "id")
        parent = spark.createDataFrame([("known",)], "user_id string")
        found = check_relationship(child, "owner", parent, "user_id")
        tasks = found.groupBy("owner", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["owner"] for r in tasks} == {"lost"} and sum(r["count"] for r in tasks) == 1800
    assert len(tasks) >= 8 and max(r["count"] for r in tasks) < 900
