"""The data-check job: evaluate the declared checks on the published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrlake.operators.quality import quality_report, raise_on_failure
from mrrlake.sources.storage import publish_table, read_published


def check_published_marts(spark: SparkSession, dim_path: str, fact_path: str, report_path: str,
                          fail_on_check: bool = True) -> DataFrame:
    """Run the eight checks on the current published dimension and fact, publish the report,
    then fail if any check failed (after publishing, so the report is always there)."""
    dim = read_published(spark, dim_path)
    fact = read_published(spark, fact_path)
    report = publish_table(quality_report(dim, fact).coalesce(1), report_path)
    if fail_on_check:
        raise_on_failure(report)
    return report
