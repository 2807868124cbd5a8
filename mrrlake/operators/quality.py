"""Declared data checks on the published marts.

Each check returns its violations; an empty result passes. ``quality_report``
evaluates the eight declared checks and reports failures per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.functions.movement import ACCEPTED_MOVEMENT_TYPES


# Over so many tasks the rows of one orphan key are spread.
PARTS = 32


class DataQualityError(RuntimeError):
    """Raised after publishing when any declared check fails."""


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value on more than one row, with its row count as ``rows``."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent, and how many child rows carry each (``rows``).

    Child keys are counted before the anti-join (partial aggregation on the map
    side), so a key held by a third of the rows -- an 'unknown' owner, a
    reseller -- reaches the join as a single row.
    """
    keys = parent.select(F.col(field).alias(col)).filter(F.col(col).isNotNull()).distinct()
    counted = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(keys, col, "left_anti")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL ``col`` matching no ``parent.field`` (exact).

    The orphan keys are found on per-key counts; the rows are then picked with
    a semi-join against them. One orphan may hold a large share of the rows, so
    each key is there ``PARTS`` times and a row meets one of these by a hash of
    all its columns: the rows of a key are spread over as many tasks.
    """
    part = F.pmod(F.xxhash64(*child.columns), F.lit(PARTS)).cast("int")
    orphans = orphan_keys(child, col, parent, field).select(
        col, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    return child.withColumn("_part", part).join(orphans, [col, "_part"], "left_semi").select(*child.columns)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count as ``rows``."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def _row(relation: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"))


def quality_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The eight declared checks: (relation, column_name, check_name, failures, passed).

    unique counts distinct repeated values, not_null counts NULL rows,
    relationships counts orphan fact rows, accepted_values counts distinct
    disallowed labels. Pass the published tables so each check reads storage.
    """
    count = F.count(F.lit(1)).alias("failures")

    def n_null(df, col):
        return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))

    rows = [
        _row("dim_customers", "user_id", "unique", check_unique(dim, "user_id").agg(count)),
        _row("dim_customers", "user_id", "not_null", n_null(dim, "user_id")),
        _row("fct_mrr_movements", "movement_id", "unique", check_unique(fact, "movement_id").agg(count)),
        _row("fct_mrr_movements", "movement_id", "not_null", n_null(fact, "movement_id")),
        _row("fct_mrr_movements", "subscription_id", "not_null", n_null(fact, "subscription_id")),
        _row("fct_mrr_movements", "user_id", "not_null", n_null(fact, "user_id")),
        _row("fct_mrr_movements", "user_id", "relationships",
             orphan_keys(fact, "user_id", dim, "user_id").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))),
        _row("fct_mrr_movements", "mrr_movement_type", "accepted_values",
             check_accepted_values(fact, "mrr_movement_type", ACCEPTED_MOVEMENT_TYPES).agg(count)),
    ]
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report.withColumn("passed", F.col("failures") == 0)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Fail the job if any check failed; the (tiny, eight-row) report is inspected on the driver."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['relation']}.{r['column_name']} {r['check_name']} ({r['failures']})"
                          for r in failed)
        raise DataQualityError(f"data checks failed: {names}")
    return report
