"""Distinct paying customers of any period, from stored daily sketches.

A sketch of a set answers how many different members it has, and sketches can
be united: the customers of a period are the union of its days. A customer who
pays for months would have to enter every day's sketch. Instead, the days are
covered by few blocks whose lengths are powers of two, each block is sketched
once, and a day's sketch is the union of the blocks that hold it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACTIVE
from mrrlake.functions.util import instant, micros_between
from mrrlake.operators.history import effective_intervals
from mrrlake.operators.staging import UNKNOWN_OWNER

# Sketches with 2^14 registers are off by less than 1% as a rule.
SKETCH_BITS = 14


def daily_payers(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """For each of ``days`` days on which someone pays: the day and a sketch of the owners who do at some instant."""
    start = instant(datetime.combine(first_day, datetime.min.time()))
    day = F.lit(86_400_000_000)
    paying = effective_intervals(history).filter(
        (F.col("status") == ACTIVE) & (F.col("mrr_amount") > 0) & (F.col("user_id") != UNKNOWN_OWNER))
    spans = paying.select(
        "user_id", F.greatest(F.floor(micros_between(start, "valid_from") / day), F.lit(0)).alias("a"),
        F.least(F.ceil(micros_between(start, "valid_to") / day), F.lit(days)).alias("b")).filter("a < b")
    # On each level, blocks of 2^level days: the first and the last whole block that no longer one takes in.
    blocks = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(days.bit_length())))).selectExpr(
        "user_id", "level", "shiftright(a + shiftleft(1L, level) - 1, level) a", "shiftright(b, level) b").filter(
        "a < b").selectExpr("user_id", "level", "explode(array_compact(array("
                            "if(a % 2 = 1, a, null), if(b % 2 = 1, b - 1, null)))) block")
    sketched = blocks.groupBy("level", "block").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("payers"))
    each = sketched.selectExpr(
        "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)) place", "payers")
    return each.groupBy("place").agg(F.hll_union_agg("payers").alias("payers")).select(
        F.date_add(F.lit(first_day), F.col("place").cast("int")).alias("day"), "payers")


def payers_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated number of distinct payers of each period (first_day, last_day and other columns) as ``payers``."""
    days = periods.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    united = days.join(daily, "day").groupBy(*periods.columns).agg(F.hll_union_agg("payers").alias("sketch"))
    found = periods.join(united, periods.columns, "left")
    return found.select(*periods.columns, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("payers"))
