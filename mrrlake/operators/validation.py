"""Validation reports on the raw inputs, run before staging so bad values are counted, not fatal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions import clean_country, is_datetime_text, is_plain_decimal
from mrrlake.functions.movement import ACTIVE

def _n():
    """count(*) of the group."""
    return F.count(F.lit(1))


def _repeat_count(df: DataFrame, key: str) -> DataFrame:
    """Row counts of keys on more than one row (partial aggregation absorbs hot keys)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(_n().alias("n"))
            .filter(F.col("n") > 1).agg(F.sum("n").alias("rows")))


def raw_violations(df: DataFrame, key: str, checks: dict, repeated_name: str) -> DataFrame:
    """Counts per problem: one aggregate pass for the row-level checks plus one for repeated keys."""
    row_level = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks.items()])
    stacked = row_level.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("problem"), F.col(name).alias("rows")) for name in checks
    ])).alias("p")).select("p.problem", "p.rows")
    repeated = _repeat_count(df, key).select(
        F.lit(repeated_name).alias("problem"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return stacked.unionByName(repeated)


def raw_subscription_violations(raw: DataFrame) -> DataFrame:
    """Rows of the live raw table per problem (repeats counted; zero counts reported)."""
    checks = {
        "null_subscription_id": F.col("subscription_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "bad_mrr_amount": F.col("mrr_amount").isNotNull() & ~is_plain_decimal("mrr_amount"),
        "bad_created_at": F.col("created_at").isNotNull() & ~is_datetime_text("created_at"),
        "null_status": F.col("status").isNull(),
    }
    return raw_violations(raw, "subscription_id", checks, "repeated_subscription_id")


def raw_user_violations(raw: DataFrame) -> DataFrame:
    """Rows of the raw users table per problem (repeats counted; zero counts reported)."""
    checks = {
        "null_user_id": F.col("user_id").isNull(),
        "null_country": F.col("country").isNull(),
        "unknown_country": F.col("country").isNotNull() & ~clean_country("country").rlike(r"^[A-Z]{2}\z"),
        "bad_signup_date": F.col("signup_date").isNotNull() & ~is_datetime_text("signup_date"),
    }
    return raw_violations(raw, "user_id", checks, "repeated_user_id")


def raw_duplicate_subscriptions(raw: DataFrame) -> DataFrame:
    """Ids on several raw rows: row count and number of distinct whole rows (NULLs compare equal)."""
    cols = raw.columns
    per_row = raw.filter(F.col("subscription_id").isNotNull()).groupBy(*cols).agg(_n().alias("n"))
    return (per_row.groupBy("subscription_id")
            .agg(F.sum("n").alias("rows"), _n().alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def extract_shape_by_run(extracts: DataFrame) -> DataFrame:
    """Per run: rows, distinct ids, active rows and ownerless rows."""
    return extracts.groupBy("extracted_at").agg(
        _n().alias("total_rows"),
        F.count_distinct("subscription_id").alias("distinct_subs"),
        F.count_if(F.col("status") == F.lit(ACTIVE)).cast("long").alias("active_rows"),
        F.count_if(F.col("user_id").isNull()).cast("long").alias("ownerless_rows"),
    )

