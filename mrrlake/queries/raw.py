"""Queries over the live raw tables: staging, validation and shape reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrlake.operators import diagnostics, prices, revenue, validation
from mrrlake.plans.jobs import publish_staged_subscriptions, publish_staged_users
from mrrlake.queries import inputs as q
from mrrlake.sources.storage import materialize, new_work_dir, publish_table
from mrrlake.sources.tables import read_table


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned users table (country trimmed and upper-cased, signup date parsed)."""
    out = new_work_dir(spark, "stg_users")
    return publish_staged_users(q.raw_users(spark, data_dir), out)


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed live subscriptions (owner fallback, decimal amount, timestamp)."""
    out = new_work_dir(spark, "stg_subscriptions")
    return publish_staged_subscriptions(q.raw_subscriptions(spark, data_dir), out)


def raw_subscription_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the live raw table per kind of bad or doubtful value, before staging."""
    return validation.raw_subscription_violations(q.raw_subscriptions(spark, data_dir))


def raw_user_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw users table per kind of bad or doubtful value, before staging."""
    return validation.raw_user_violations(q.raw_users(spark, data_dir))


def raw_duplicate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription ids on several live rows, with row and distinct-row counts."""
    return validation.raw_duplicate_subscriptions(q.raw_subscriptions(spark, data_dir))


def extract_shape_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated extract: rows, distinct ids, active and ownerless rows, to spot broken loads."""
    return validation.extract_shape_by_run(q.extracts(spark, data_dir))


def raw_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct subscription ids of the live raw table."""
    return diagnostics.raw_shape(q.raw_subscriptions(spark, data_dir))


def raw_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows per raw status text, largest first."""
    return diagnostics.status_counts(q.raw_subscriptions(spark, data_dir))


def staged_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per status, largest first (equal to the raw counts)."""
    return diagnostics.status_counts(q.staged_subscriptions(spark, data_dir))


def cancelled_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty cancelled live subscriptions by id."""
    return diagnostics.cancelled_sample(q.staged_subscriptions(spark, data_dir), 20)


def users_without_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who own no live subscription."""
    return revenue.users_without_subscriptions(q.raw_users(spark, data_dir), q.raw_subscriptions(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners whose every live subscription is cancelled."""
    return revenue.churned_customers(q.raw_subscriptions(spark, data_dir))


def ownerless_subscription_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live subscriptions with no owner and their active MRR."""
    return revenue.ownerless_subscription_mrr(q.raw_subscriptions(spark, data_dir))


def mrr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current active subscriptions and MRR per plan."""
    return revenue.mrr_by_plan(q.raw_subscriptions(spark, data_dir))


def mrr_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current active customers and MRR per cleaned country."""
    return revenue.mrr_by_country(q.raw_subscriptions(spark, data_dir), q.raw_users(spark, data_dir))


def top_customers_by_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with the highest current active MRR."""
    return revenue.top_customers_by_mrr(q.raw_subscriptions(spark, data_dir), q.raw_users(spark, data_dir), 100)




def normalise_prices_to_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every recurring price as monthly revenue in US dollars, and apart the prices that are none."""
    root = new_work_dir(spark, "prices")
    priced = materialize(prices.prices_with_rates(read_table(spark, data_dir, "subscription_prices"),
                                                  read_table(spark, data_dir, "exchange_rates")), "prices")
    publish_table(priced.filter("reason is not null").drop("mrr_usd"), f"{root}/set_aside")
    return publish_table(priced.filter("reason is null").select("subscription_id", "starts_at", "mrr_usd"),
                         f"{root}/mrr")
