"""Readers of the input tables of a data folder, and run parameters of the stored data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mrrlake.operators.staging import stage_subscriptions, stage_users
from mrrlake.sources.tables import read_table

# Time of the live table's state, used as the run time of a snapshot of it.
LIVE_RUN_TS = datetime(2025, 4, 6, 2, 0, 0)
# Last weekly run recorded in the stored history.
LAST_HISTORY_RUN = datetime(2024, 12, 29, 2, 0, 0)
# Instant of the as-of report on the stored history.
AS_OF = datetime(2024, 7, 1, 0, 0, 0)
# Year covered by the stored history's monthly reports.
REPORT_YEAR = 2024
# Days of the change feed covered by the running active MRR report.
FEED_FIRST_DAY = date(2025, 1, 1)
FEED_DAYS = 95


def raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_users")


def raw_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_subscriptions")


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_extracts")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_history")


def history_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/subscription_history.parquet"


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_changes")


def deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_deletions")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_history")


def staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_users(raw_users(spark, data_dir))


def staged_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_subscriptions(raw_subscriptions(spark, data_dir))


def staged_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_subscriptions(extracts(spark, data_dir), keep=["extracted_at"])
