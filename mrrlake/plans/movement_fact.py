"""The MRR movement fact, kept up to date by rewriting only the subscriptions that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrlake.operators.movements import FACT_COLUMNS, mrr_movements
from mrrlake.sources.storage import list_dirs, path_exists
from mrrlake.streaming.changes import ChangeFeedJob

# Refreshes are merged into a new base after so many, so that readers open a bounded number of folders.
REFRESHES_PER_BASE = 20


class MovementFact:
    """The fact as a base and the refreshes since, one folder each under ``root``.

    A folder is named after the last batch of the change feed that it takes in,
    and counts once it is complete. A refresh that fails leaves the fact as it
    was, and the next one takes in what is missing.
    """

    def __init__(self, spark: SparkSession, root: str, refreshes_per_base: int = REFRESHES_PER_BASE):
        self.spark, self.root, self.refreshes_per_base = spark, root.rstrip("/"), refreshes_per_base

    def _complete(self, kind: str) -> dict[int, str]:
        """Complete folders of a kind by the last batch they take in."""
        paths = {int(name.split("=")[1]): f"{self.root}/{kind}/{name}" for name in list_dirs(self.spark, f"{self.root}/{kind}")}
        return {batch: path for batch, path in sorted(paths.items()) if path_exists(self.spark, f"{path}/_SUCCESS")}

    def start(self, history: DataFrame) -> None:
        """Write the fact of a stored history, unless that was done before."""
        if not self._complete("base"):
            mrr_movements(history).write.mode("overwrite").parquet(f"{self.root}/base/through=-1")

    def _parts(self) -> tuple[int, str, dict[int, str]]:
        base, path = list(self._complete("base").items())[-1]
        return base, path, {batch: p for batch, p in self._complete("refresh").items() if batch > base}

    def refresh(self, job: ChangeFeedJob) -> None:
        """Rewrite the movements of the subscriptions that the job's batches since the last refresh changed."""
        base, _, refreshes = self._parts()
        done, last = max([base, *refreshes]), job.last_rebuild()
        if last <= done:
            return
        changed = mrr_movements(job.rebuilt_history(done, last))
        changed.write.mode("overwrite").parquet(f"{self.root}/refresh/through={last}")
        if len(refreshes) + 1 >= self.refreshes_per_base:
            self.read().write.mode("overwrite").parquet(f"{self.root}/base/through={last}")

    def read(self) -> DataFrame:
        """The whole fact: of each subscription the movements written last."""
        _, path, refreshes = self._parts()
        base = self.spark.read.parquet(path).select(*FACT_COLUMNS)
        if not refreshes:
            return base
        parts = [self.spark.read.parquet(p).select(*FACT_COLUMNS, F.lit(batch).alias("_batch"))
                 for batch, p in refreshes.items()]
        changed = parts[0]
        for part in parts[1:]:
            changed = changed.unionByName(part)
        last = F.max("_batch").over(Window.partitionBy("subscription_id"))
        current = changed.withColumn("_last", last).filter("_batch = _last").select(*FACT_COLUMNS)
        return base.join(current.select("subscription_id").distinct(), "subscription_id", "left_anti").select(
            *FACT_COLUMNS).unionByName(current)
