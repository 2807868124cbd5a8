"""Queries that build the marts and check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACCEPTED_MOVEMENT_TYPES
from mrrlake.operators import customers, diagnostics, movements, quality, revenue
from mrrlake.plans.checks import check_published_marts
from mrrlake.plans.refresh import nightly_refresh as refresh_job
from mrrlake.queries import inputs as q
from mrrlake.sources.storage import HistoryStore, new_work_dir, publish_table


def _dimension(spark, data_dir):
    return customers.customer_dimension(q.staged_users(spark, data_dir), q.staged_subscriptions(spark, data_dir))


def _fact(spark, data_dir):
    return movements.mrr_movements(q.history(spark, data_dir))


def build_mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the MRR movement fact built from the stored history."""
    return publish_table(_fact(spark, data_dir), new_work_dir(spark, "fct_mrr_movements"))


def build_customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish when customers were won, grew, shrank or were lost, over all their subscriptions."""
    return publish_table(movements.customer_movements(q.history(spark, data_dir)),
                         new_work_dir(spark, "fct_customer_movements"))


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension."""
    return publish_table(_dimension(spark, data_dir), new_work_dir(spark, "dim_customers"))


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner of live subscriptions: first creation, active MRR, greatest active plan."""
    return customers.customer_rollup(q.staged_subscriptions(spark, data_dir))


def dim_duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness check on the dimension's user_id."""
    return quality.check_unique(_dimension(spark, data_dir), "user_id")


def dim_null_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null check on the dimension's user_id."""
    # A NULL id joins no rollup, so the staged user rows are the violating dimension rows.
    return quality.check_not_null(q.staged_users(spark, data_dir), "user_id")


def fact_duplicate_movement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness check on the fact's movement_id."""
    return quality.check_unique(_fact(spark, data_dir), "movement_id")


def fact_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null checks on the fact's movement_id, subscription_id and user_id, one row per failure."""
    fact = _fact(spark, data_dir)
    checked = ["movement_id", "subscription_id", "user_id"]
    flagged = fact.filter(F.greatest(*[F.col(c).isNull() for c in checked]))
    return flagged.select(
        F.explode(F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked])))
         .alias("column_name"),
        "subscription_id", "movement_date")


def fact_orphan_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship check: fact rows whose owner is no user of the dimension."""
    return quality.check_relationship(_fact(spark, data_dir), "user_id", _dimension(spark, data_dir), "user_id") \
        .select("movement_id", "subscription_id", "user_id")


def fact_unaccepted_movement_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-values check on the fact's movement type."""
    return quality.check_accepted_values(_fact(spark, data_dir), "mrr_movement_type", ACCEPTED_MOVEMENT_TYPES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dimension and fact, then evaluate the eight declared checks on what was written.

    The report is returned for inspection; ``check_published_marts`` with its
    default ``fail_on_check=True`` is the job that ends failed on a failing check.
    """
    out = new_work_dir(spark, "quality_report")
    publish_table(_dimension(spark, data_dir), f"{out}/dim_customers")
    publish_table(_fact(spark, data_dir), f"{out}/fct_mrr_movements")
    return check_published_marts(spark, f"{out}/dim_customers", f"{out}/fct_mrr_movements",
                                 f"{out}/quality_report", fail_on_check=False)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh at the live table's run time; returns the check report.

    The report is returned for inspection rather than failing the call; the
    job itself (``mrrlake.plans.refresh.nightly_refresh``) fails after
    publishing when a check fails.
    """
    root = new_work_dir(spark, "nightly_refresh")
    store = HistoryStore(spark, f"{root}/history", initial=q.history_path(data_dir))
    return refresh_job(spark, q.raw_users(spark, data_dir), q.raw_subscriptions(spark, data_dir), store,
                       root, q.LIVE_RUN_TS, fail_on_check=False)


def movement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per movement type, largest first."""
    return diagnostics.movement_breakdown(_fact(spark, data_dir))


def movement_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement counts and net MRR change per month and type."""
    return revenue.movement_totals_by_month(_fact(spark, data_dir))


def movements_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement counts per owner country, month and type."""
    return revenue.movements_by_country_month(_fact(spark, data_dir), q.raw_users(spark, data_dir))
