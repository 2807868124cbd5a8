"""Staging: row-for-row cleanup of the raw tables.

Staging neither filters nor de-duplicates; it only types and cleans columns,
so row counts and status counts are preserved. Bad amounts or times fail the
job rather than becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions import clean_country, money_or_fail, timestamp_or_fail

UNKNOWN_OWNER = "unknown"

SUBSCRIPTION_COLUMNS = ["subscription_id", "user_id", "plan_name", "status", "mrr_amount", "created_at"]


def stage_users(raw: DataFrame) -> DataFrame:
    """Trim (spaces only) and upper-case the country; parse the signup date."""
    return raw.select(
        "user_id",
        clean_country("country").alias("country"),
        timestamp_or_fail("signup_date", "signup_date").alias("signup_date"),
    )


def stage_subscriptions(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type the live subscriptions: NULL owner -> 'unknown', amount as decimal(10,2), creation time.

    ``keep`` carries extra columns through unchanged (such as an extract's run time).
    """
    return raw.select(
        *keep,
        "subscription_id",
        F.coalesce(F.col("user_id"), F.lit(UNKNOWN_OWNER)).alias("user_id"),
        "plan_name",
        "status",
        money_or_fail("mrr_amount", "mrr_amount").alias("mrr_amount"),
        timestamp_or_fail("created_at", "created_at").alias("created_at"),
    )
