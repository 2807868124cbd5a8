"""Alerts that are raised once, however often and from whichever state they are worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mrrlake.sources.storage import publish_table, read_published, published_path


def raise_alerts(due: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add the alerts in ``due`` to the table at ``path`` and return those that hold now.

    An alert already in the table keeps the values with which it was raised. One that is
    no longer due, because a late message showed it to be wrong, leaves the table;
    the versions before it still tell that it was raised. A failed run leaves
    the table as it was, and the next one raises what is missing.
    """
    spark = due.sparkSession
    if published_path(spark, path) is None:
        return publish_table(due, path)
    raised = read_published(spark, path)
    kept = raised.join(due.select(*key), key, "left_semi")
    return publish_table(kept.unionByName(due.join(raised.select(*key), key, "left_anti")), path)
