"""Point-in-time measures over a regular calendar of instants, without a range join.

A version is in force at instant t when ``valid_from <= t < valid_to`` (or
``valid_to`` is NULL). For a calendar t_0 < t_1 < ... < t_{n-1}, a version
covers the contiguous index range ``[first_index(valid_from),
first_index(valid_to))``. Instead of pairing every version with every instant
(a range join, or n rows per version), each version emits one +1/+amount
delta where its range starts and one -1/-amount delta where it ends; a
running sum over the (tiny, n-long) calendar then gives the measure at every
instant. Work is linear in the number of versions and the only shuffle is a
partially aggregated one on (group, index).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions.util import instant, micros_between


class MonthStarts:
    """Instants at midnight on the first day of ``n`` consecutive months from ``start``."""

    def __init__(self, start: date, n: int):
        self.start, self.n = start, n

    def first_index(self, ts) -> Column:
        """Smallest k with t_k >= ts, clipped to [0, n]."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        k = (F.year(ts) - self.start.year) * 12 + (F.month(ts) - self.start.month)
        on_boundary = ((F.dayofmonth(ts) == 1) & (F.hour(ts) == 0) & (F.minute(ts) == 0)
                       & (F.date_part(F.lit("SECOND"), ts) == 0))
        k = F.when(on_boundary, k).otherwise(k + 1)
        return F.least(F.greatest(k, F.lit(0)), F.lit(self.n))

    def label(self, k, months_back: int = 0) -> Column:
        """The date of instant k, shifted back by ``months_back`` months."""
        return F.add_months(F.lit(self.start), (k - months_back).cast("int"))


class EvenInstants:
    """Instants ``start + k * step_days`` days for k = 0 .. n-1 (``start`` a datetime)."""

    def __init__(self, start: datetime, n: int, step_days: int = 1):
        self.start, self.n, self.step_days = start, n, step_days

    def first_index(self, ts) -> Column:
        """Smallest k with t_k >= ts, clipped to [0, n]."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        micros = micros_between(instant(self.start), ts)
        k = F.ceil(micros / F.lit(86_400_000_000 * self.step_days)).cast("int")
        return F.least(F.greatest(k, F.lit(0)), F.lit(self.n))

    def label(self, k, steps_back: int = 0) -> Column:
        """The calendar date of instant k, shifted back by ``steps_back`` steps."""
        return F.date_add(F.lit(self.start.date()), ((k - steps_back) * self.step_days).cast("int"))


class DayStarts(EvenInstants):
    """Instants at midnight starting ``n`` consecutive days from ``start``."""

    def __init__(self, start: date, n: int):
        super().__init__(datetime.combine(start, datetime.min.time()), n, 1)


def coverage(versions: DataFrame, cal) -> DataFrame:
    """Add ``_a`` and ``_b``: the calendar index range [a, b) in which each version is in force."""
    return versions.withColumns({
        "_a": cal.first_index("valid_from"),
        "_b": F.when(F.col("valid_to").isNull(), F.lit(cal.n)).otherwise(cal.first_index("valid_to")),
    })


def in_force_totals(versions: DataFrame, cal, groups: list[str], amount: str = "mrr_amount") -> DataFrame:
    """Per group and calendar index k: ``count`` of versions in force at t_k and the ``amount`` sum.

    Returns only (group, k) pairs that some version reached; missing pairs are
    zero. ``amount`` NULLs add 0.
    """
    cov = coverage(versions, cal).filter(F.col("_a") < F.col("_b"))
    amt = F.coalesce(F.col(amount), F.lit(0)).cast("decimal(38,2)")
    deltas = cov.select(
        *groups,
        F.explode(F.array(
            F.struct(F.col("_a").alias("k"), F.lit(1).alias("dn"), amt.alias("damt")),
            F.struct(F.col("_b").alias("k"), F.lit(-1).alias("dn"), (-amt).alias("damt")),
        )).alias("d"),
    ).select(*groups, "d.k", "d.dn", "d.damt").filter(F.col("k") < cal.n)
    per_k = deltas.groupBy(*groups, "k").agg(F.sum("dn").alias("dn"), F.sum("damt").alias("damt"))
    # Fill every index of each group that appears, then accumulate. The grid is
    # groups x n, bounded by the calendar length per group; the join is
    # NULL-safe because a NULL group value is a group of its own.
    if groups:
        grid = (per_k.select(*groups).distinct()
                .select(*groups, F.explode(F.sequence(F.lit(0), F.lit(cal.n - 1))).alias("k")))
        g, p = grid.alias("g"), per_k.alias("p")
        cond = F.col("g.k") == F.col("p.k")
        for c in groups:
            cond = cond & F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}"))
        filled = g.join(p, cond, "left").select(
            *[F.col(f"g.{c}").alias(c) for c in groups], F.col("g.k").alias("k"), "p.dn", "p.damt")
    else:
        grid = versions.sparkSession.range(cal.n).select(F.col("id").cast("int").alias("k"))
        filled = grid.join(per_k, "k", "left")
    w = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        *groups, "k",
        F.sum(F.coalesce("dn", F.lit(0))).over(w).cast("long").alias("count"),
        F.sum(F.coalesce("damt", F.lit(0))).over(w).cast("decimal(38,2)").alias("amount"),
    )


def month_start(d: date, months: int) -> date:
    y, m = divmod(d.month - 1 + months, 12)
    return date(d.year + y, m + 1, 1)


