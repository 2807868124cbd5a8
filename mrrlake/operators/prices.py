"""Prices per billing interval and currency as monthly recurring revenue in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE

MONTHS = {"month": 1, "quarter": 3, "year": 12}


def rate_days(rates: DataFrame) -> DataFrame:
    """Each currency's rates by the days on which they hold: currency, day, since, until, usd_per_unit.

    A day on which a new rate is published has two rows. The last day of the
    table also stands for all days after it.
    """
    by_time = Window.partitionBy("currency").orderBy("published_at")
    last = rates.agg(F.max(F.to_date("published_at"))).first()[0]
    return (rates.dropDuplicates()
            .withColumns({"until": F.lead("published_at").over(by_time), "last": F.lit(last).cast("date")})
            .select("currency", F.col("published_at").alias("since"), "until", "usd_per_unit",
                    F.explode(F.sequence(F.to_date("published_at"), F.coalesce(F.to_date("until"), "last"))).alias("day")))


def prices_with_rates(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct prices with mrr_usd, or with the reason why they have none.

    The rate is the last one published by the time the price took effect. It
    is found by currency and day, so no price is compared with all rates.
    """
    days = rate_days(rates)
    last_day = days.agg(F.max("day")).first()[0]
    priced = prices.dropDuplicates().withColumns({
        "code": F.lower("currency"), "on": F.least(F.to_date("starts_at"), F.lit(last_day))})
    holds = (F.col("since") <= F.col("starts_at")) & (F.col("until").isNull() | (F.col("until") > F.col("starts_at")))
    found = priced.join(days.withColumnRenamed("currency", "of"),
                        (F.col("code") == F.col("of")) & (F.col("on") == F.col("day")) & holds, "left")
    months = F.create_map(*[F.lit(x) for pair in MONTHS.items() for x in pair])[F.col("billing_interval")]
    reason = (F.when(F.col("price").isNull(), "no price")
              .when(F.col("billing_interval").isNull() | months.isNull(), "not recurring")
              .when(F.col("currency").isNull(), "no currency")
              .when(F.col("usd_per_unit").isNull(), "no exchange rate"))
    value = F.round(F.col("price") * F.col("usd_per_unit") / months.cast("decimal(2,0)"), 2)
    return found.select(*prices.columns, F.when(reason.isNull(), value).cast("decimal(38,2)").alias("mrr_usd"),
                        reason.alias("reason"))


def price_mismatches(history: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Active versions whose recorded MRR is not what was charged when they began.

    Versions and prices of a subscription are merged into one sequence, and the
    last price is carried forward to the versions after it, so no version is
    compared with all prices. A difference of up to 1% is none.
    """
    checked = history.filter((F.col("status") == ACTIVE) & F.col("mrr_amount").isNotNull()).select(
        "subscription_id", F.col("valid_from").alias("at"), "mrr_amount", F.lit(None).cast("struct<starts_at:timestamp_ntz,"
                                                                                          "mrr_usd:decimal(38,2)>").alias("price"))
    charged = prices_with_rates(prices, rates).select("subscription_id", F.col("starts_at").alias("at"),
                                                      F.struct("starts_at", "mrr_usd").alias("price"))
    # Of what falls on one instant the price comes first.
    order = Window.partitionBy("subscription_id").orderBy("at", F.col("price").isNull())
    merged = checked.unionByName(charged, allowMissingColumns=True).withColumn(
        "held", F.last("price", ignorenulls=True).over(order))
    recorded, billed = F.col("mrr_amount"), F.col("held.mrr_usd")
    return merged.filter(F.col("price").isNull() & (billed.isNull() | (F.abs(billed - recorded) * 100 > recorded))).select(
        "subscription_id", F.col("at").alias("valid_from"), recorded.alias("recorded_mrr"), billed.alias("billed_mrr"),
        F.col("held.starts_at").alias("price_starts_at"))
