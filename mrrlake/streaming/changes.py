"""Continuous ingestion of the subscription change feed.

The feed delivers one message per edit, in arrival order: some arrive days
late, some twice (identical copies), a few carry malformed text. The job reads
it with Structured Streaming and, per micro-batch (``foreachBatch``):

1. drops copies within the batch and copies already accepted or quarantined
   by earlier batches. Every table of the job is partitioned by a hash bucket
   of the subscription id, and a copy has the same id, so the lookup -- like
   every other read of the batch -- only reads the buckets the batch touches;
2. writes malformed messages, unchanged, to a quarantine table and the typed
   accepted changes to an append-only change log;
3. upserts the current state of every key the batch touched: the change with
   the greatest (changed_at, change_id) wins, so a late older change never
   replaces a newer one;
4. rebuilds the history of the touched keys from the stored history plus all
   their accepted changes in event-time order, so a late message lands where
   it belongs, and (optionally) their per-day movement counts.

A feed of deletions can be read along with the changes. Both are one stream, so
a batch rebuilds the history of a key from all that either feed said of it.

Every write of batch N goes to partitions tagged ``batch_id=N`` and replaces
them if the batch is retried, so a restart after a stop neither loses nor
repeats a change; the streaming checkpoint records which batches are done.
Readers merge on read: the state and history of a key come from the latest
batch that touched it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrlake import schemas
from mrrlake.functions import is_datetime_text, is_plain_decimal, parse_money, parse_timestamp
from mrrlake.operators.history import apply_observations
from mrrlake.operators.movements import label_versions
from mrrlake.operators.staging import UNKNOWN_OWNER
from mrrlake.sources.storage import list_dirs, path_exists

CHANGE_COLUMNS = [f.name for f in schemas.SUBSCRIPTION_CHANGES.fields]
ACCEPTED_COLUMNS = ["change_id", "subscription_id", "user_id", "plan_name", "status", "mrr_amount",
                    "created_at", "changed_at", "received_at"]
STATE_COLUMNS = ["subscription_id", "user_id", "plan_name", "status", "mrr_amount", "created_at", "updated_at"]

_BATCH = T.StructField("batch_id", T.IntegerType())
_BUCKET = T.StructField("key_bucket", T.IntegerType())
_TYPES = {f.name: f.dataType for f in schemas.STAGED_SUBSCRIPTIONS.fields}
_TYPES.update({"change_id": T.LongType(), "changed_at": schemas.TS, "received_at": schemas.TS,
               "updated_at": schemas.TS})
LOG_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in ACCEPTED_COLUMNS] + [_BATCH, _BUCKET])
QUARANTINE_SCHEMA = T.StructType(list(schemas.SUBSCRIPTION_CHANGES.fields) + [_BATCH, _BUCKET])
STATE_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in STATE_COLUMNS]
                            + [T.StructField("change_id", T.LongType()), _BATCH, _BUCKET])
HISTORY_UPDATES_SCHEMA = T.StructType(list(schemas.HISTORY.fields) + [_BATCH, _BUCKET])
DELETIONS_SCHEMA = T.StructType(list(schemas.SUBSCRIPTION_DELETIONS.fields) + [_BATCH, _BUCKET])
BASE_SCHEMA = T.StructType(list(schemas.HISTORY.fields) + [_BUCKET])


def is_malformed() -> F.Column:
    """A non-NULL amount that is not a plain decimal, or a non-NULL time that is not a date(-time)."""
    bad_amount = F.col("mrr_amount").isNotNull() & ~is_plain_decimal("mrr_amount")
    bad_time = F.col("created_at").isNotNull() & ~is_datetime_text("created_at")
    return F.coalesce(bad_amount | bad_time, F.lit(False))


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted and typed, malformed and unchanged) messages."""
    flagged = changes.withColumn("_malformed", is_malformed())
    accepted = flagged.filter(~F.col("_malformed")).select(
        "change_id", "subscription_id",
        F.coalesce(F.col("user_id"), F.lit(UNKNOWN_OWNER)).alias("user_id"),
        "plan_name", "status",
        parse_money("mrr_amount").alias("mrr_amount"),
        parse_timestamp("created_at").alias("created_at"),
        "changed_at", "received_at")
    return accepted, flagged.filter(F.col("_malformed")).drop("_malformed")


def latest_per_key(rows: DataFrame, ts: str = "changed_at", seq: str = "change_id") -> DataFrame:
    """The row with the greatest (ts, seq) per subscription (partially aggregated per key)."""
    cols = [c for c in rows.columns if c != "subscription_id"]
    best = F.max_by(F.struct(*cols), F.struct(F.col(ts), F.col(seq)))
    return rows.groupBy("subscription_id").agg(best.alias("r")).select("subscription_id", "r.*")


def key_bucket(buckets: int) -> F.Column:
    """Hash bucket of the subscription id: the partition key of the job's tables."""
    return F.pmod(F.xxhash64("subscription_id"), F.lit(buckets)).cast("int")


class ChangeFeedJob:
    """Streams a change feed into an accepted log, a quarantine, current state and history.

    ``source`` is a folder the feed's Parquet files arrive in (or one file).
    ``base_history`` is the stored history the changes are applied on top of.
    ``deletions`` is a feed of deleted subscriptions, stored like ``source``.
    Without ``base_history`` no history is kept, without ``counts_from`` no
    daily counts, and without ``keep_state`` no current state.
    All outputs and the streaming checkpoint live under ``root``. Every table
    of the job is partitioned by ``key_bucket`` (a hash of subscription_id
    into ``buckets`` values), so a micro-batch reads only the buckets of the
    keys it touched; the stored history is copied once into that layout.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, base_history: str | None = None,
                 buckets: int = 16, counts_from: date | None = None, deletions: str | None = None,
                 keep_state: bool = True):
        self.spark = spark
        self.keep_state = keep_state
        self.source = source.rstrip("/")
        self.root = root.rstrip("/")
        self.deletions = deletions.rstrip("/") if deletions else None
        self.base_history = base_history
        self.buckets = buckets
        self.base_path = f"{self.root}/base_history"
        self.log_path = f"{self.root}/accepted_changes"
        self.quarantine_path = f"{self.root}/quarantined_changes"
        self.deletions_path = f"{self.root}/deletions"
        self.state_path = f"{self.root}/current_state_updates"
        self.history_path = f"{self.root}/history_updates"
        self.counts_path = f"{self.root}/daily_count_updates"
        self.counts_from = counts_from
        self.checkpoint = f"{self.root}/_checkpoint"

    # -- source ---------------------------------------------------------------------------
    def _feed(self, source: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        if source.endswith(".parquet") and not self._is_dir(source):
            folder, name = source.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(source)

    def _stream(self, files_per_trigger: int | None) -> DataFrame:
        """Messages of both feeds; those of deletions have a deletion_id."""
        changes = self._feed(self.source, schemas.SUBSCRIPTION_CHANGES, files_per_trigger)
        if self.deletions is None:
            return changes.withColumns({"deletion_id": F.lit(None).cast("long"),
                                        "deleted_at": F.lit(None).cast("timestamp_ntz")})
        deleted = self._feed(self.deletions, schemas.SUBSCRIPTION_DELETIONS, files_per_trigger)
        return changes.unionByName(deleted.filter(F.col("deletion_id").isNotNull()), allowMissingColumns=True)

    def _is_dir(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def _keep_settings(self) -> None:
        """Note the bucket count with the job's tables; a resumed job goes on with the count noted."""
        path = f"{self.root}/settings"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            self.buckets = self.spark.read.schema("buckets int").parquet(path).first()["buckets"]
        else:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite").parquet(path)

    def _prepare_base(self) -> None:
        """Copy the stored history into the job's bucketed layout, once."""
        if self.base_history is None or path_exists(self.spark, f"{self.base_path}/_SUCCESS"):
            return
        base = self.spark.read.schema(schemas.HISTORY).parquet(self.base_history)
        (base.withColumn("key_bucket", key_bucket(self.buckets)).repartition("key_bucket")
         .write.mode("overwrite").partitionBy("key_bucket").parquet(self.base_path))

    def run(self, files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (rerun to continue after new files)."""
        self._keep_settings()
        self._prepare_base()
        query = (self._stream(files_per_trigger).writeStream
                 .foreachBatch(self._process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # -- one micro-batch ------------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        """All batches written so far under ``path`` (``batch_id=N`` folders), or None."""
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def _in_buckets(self, df: DataFrame | None, buckets: list[int]) -> DataFrame | None:
        return None if df is None else df.filter(F.col("key_bucket").isin(buckets))

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        """Replace this batch's folder, so a retried batch leaves exactly one copy.

        One writer task per bucket: one file per bucket and batch.
        """
        (df.repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket")
         .parquet(f"{path}/batch_id={batch_id}"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        delivered = (batch.dropDuplicates(["change_id", "deletion_id"])
                     .withColumn("key_bucket", key_bucket(self.buckets)).persist())
        # The buckets this batch touches: at most ``buckets`` small integers.
        touched_buckets = [r[0] for r in delivered.select("key_bucket").distinct().collect()]
        # A deletion that is delivered again closes nothing more, so repeats need no lookup.
        deleted = delivered.filter(F.col("deletion_id").isNotNull())
        fresh = delivered.filter(F.col("deletion_id").isNull()).drop("deletion_id", "deleted_at")
        for seen_path, schema in ((self.log_path, LOG_SCHEMA), (self.quarantine_path, QUARANTINE_SCHEMA)):
            seen = self._in_buckets(self._read(seen_path, schema), touched_buckets)
            if seen is not None:
                earlier = seen.filter(F.col("batch_id") < batch_id).select("key_bucket", "change_id")
                fresh = fresh.join(earlier, ["key_bucket", "change_id"], "left_anti")
        fresh = fresh.persist()
        accepted, malformed = split_changes(fresh.drop("key_bucket"))
        bucket = key_bucket(self.buckets)
        self._write(malformed.withColumn("key_bucket", bucket), self.quarantine_path, batch_id)
        self._write(accepted.withColumn("key_bucket", bucket), self.log_path, batch_id)
        touched = accepted.select("subscription_id").distinct().withColumn("key_bucket", bucket)
        if self.keep_state:
            self._upsert_state(touched, touched_buckets, batch_id)
        if self.deletions is not None:
            columns = [f.name for f in schemas.SUBSCRIPTION_DELETIONS.fields]
            self._write(deleted.select(*columns, "key_bucket"), self.deletions_path, batch_id)
            touched = touched.unionByName(deleted.select("subscription_id", "key_bucket")).distinct()
        self._rebuild_history(touched, touched_buckets, batch_id)
        fresh.unpersist()
        delivered.unpersist()

    def _touched_rows(self, path: str, schema: T.StructType, touched: DataFrame, buckets: list[int],
                      batch_id: int) -> DataFrame:
        rows = self._in_buckets(self._read(path, schema), buckets).filter(F.col("batch_id") <= batch_id)
        return rows.join(touched, ["key_bucket", "subscription_id"], "left_semi")

    def _upsert_state(self, touched: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Latest accepted change of each touched key, over everything accepted so far."""
        rows = self._touched_rows(self.log_path, LOG_SCHEMA, touched, buckets, batch_id).select(*ACCEPTED_COLUMNS)
        latest = latest_per_key(rows).select(*STATE_COLUMNS[:-1], F.col("changed_at").alias("updated_at"),
                                             "change_id")
        self._write(latest.withColumn("key_bucket", key_bucket(self.buckets)), self.state_path, batch_id)

    def _rebuild_history(self, touched: DataFrame, buckets: list[int], batch_id: int) -> None:
        """All versions of each touched key: its stored history plus its accepted changes in event order."""
        if self.base_history is None:
            return
        base = (self._in_buckets(self.spark.read.schema(BASE_SCHEMA).parquet(self.base_path), buckets)
                .join(touched, ["key_bucket", "subscription_id"], "left_semi"))
        rows = self._touched_rows(self.log_path, LOG_SCHEMA, touched, buckets, batch_id).select(*ACCEPTED_COLUMNS)
        deleted = None
        if self.deletions is not None:
            deleted = self._touched_rows(self.deletions_path, DELETIONS_SCHEMA, touched, buckets, batch_id)
        versions = apply_observations(base.select(*schemas.HISTORY_COLUMNS), rows, F.col("changed_at"),
                                      tie_break="change_id", deletions=deleted).persist()
        self._write(versions.select(*schemas.HISTORY_COLUMNS).withColumn("key_bucket", key_bucket(self.buckets)),
                    self.history_path, batch_id)
        if self.counts_from is not None:
            contributions = movement_contributions(versions, self.counts_from)
            self._write(contributions.withColumn("key_bucket", key_bucket(self.buckets)), self.counts_path, batch_id)
        versions.unpersist()

    # -- readers (merge on read) -----------------------------------------------------------
    def _latest_rebuilds(self) -> DataFrame | None:
        """Per touched key, the last batch that rebuilt its history."""
        updates = self._read(self.history_path, HISTORY_UPDATES_SCHEMA)
        if updates is None:
            return None
        return updates.groupBy("subscription_id").agg(F.max("batch_id").alias("batch_id"))

    def last_rebuild(self) -> int:
        """Number of the last batch whose history is complete; -1 before the first."""
        done = [int(name.removeprefix("batch_id=")) for name in list_dirs(self.spark, self.history_path)
                if path_exists(self.spark, f"{self.history_path}/{name}/_SUCCESS")]
        return max(done, default=-1)

    def rebuilt_history(self, after: int, through: int) -> DataFrame:
        """All versions of the keys that the batches after one and up to another rebuilt, as the last of these left them."""
        batches = F.col("batch_id").between(after + 1, through)
        updates = self._read(self.history_path, HISTORY_UPDATES_SCHEMA).filter(batches)
        last = F.max("batch_id").over(Window.partitionBy("subscription_id"))
        return updates.withColumn("_last", last).filter("batch_id = _last").select(*schemas.HISTORY_COLUMNS)

    def accepted(self) -> DataFrame:
        """Typed accepted changes, one row per change_id."""
        return self._read(self.log_path, LOG_SCHEMA).select(*ACCEPTED_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Malformed messages exactly as delivered, one row per change_id."""
        return self._read(self.quarantine_path, QUARANTINE_SCHEMA).select(*CHANGE_COLUMNS)

    def current_state(self) -> DataFrame:
        """One row per key with an accepted change: its latest change, as upserted batch by batch."""
        updates = self._read(self.state_path, STATE_SCHEMA)
        best = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.struct("updated_at", "change_id"))
        return updates.groupBy("subscription_id").agg(best.alias("r")).select("subscription_id", "r.*")

    def history(self) -> DataFrame:
        """The stored history with the changes applied: untouched keys as stored,
        touched keys as rebuilt by the latest batch that touched them."""
        base = self.spark.read.schema(BASE_SCHEMA).parquet(self.base_path).select(*schemas.HISTORY_COLUMNS)
        updates = self._read(self.history_path, HISTORY_UPDATES_SCHEMA)
        if updates is None:
            return base
        last = F.max("batch_id").over(Window.partitionBy("subscription_id"))
        rebuilt = (updates.withColumn("_last", last).filter(F.col("batch_id") == F.col("_last"))
                   .select(*schemas.HISTORY_COLUMNS))
        untouched = base.join(rebuilt.select("subscription_id").distinct(), "subscription_id", "left_anti")
        return untouched.unionByName(rebuilt)

    def daily_movement_counts(self) -> DataFrame:
        """Movements per day and label from ``counts_from`` on, as kept batch by batch.

        Each micro-batch wrote the per-day movements of the keys it touched; a
        key's latest batch replaces its earlier ones, so a late message corrects
        the day it belongs to. Keys the feed never touched contribute their
        stored versions.
        """
        base = self.spark.read.schema(BASE_SCHEMA).parquet(self.base_path).select(*schemas.HISTORY_COLUMNS)
        latest = self._latest_rebuilds()
        parts = []
        if latest is not None:
            kept = self._read(self.counts_path, COUNTS_SCHEMA)
            if kept is not None:
                parts.append(kept.join(latest, ["subscription_id", "batch_id"], "left_semi")
                             .select(*COUNT_COLUMNS))
            base = base.join(latest.select("subscription_id"), "subscription_id", "left_anti")
        parts.append(movement_contributions(base, self.counts_from))
        allc = parts[0]
        for p in parts[1:]:
            allc = allc.unionByName(p)
        return allc.groupBy("day", "mrr_movement_type").agg(
            F.sum("movements").cast("long").alias("movements"),
            F.sum("mrr_change").cast("decimal(38,2)").alias("mrr_change"))


COUNT_COLUMNS = ["subscription_id", "day", "mrr_movement_type", "movements", "mrr_change"]
COUNTS_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("mrr_movement_type", T.StringType()), T.StructField("movements", T.LongType()),
    T.StructField("mrr_change", T.DecimalType(38, 2)), _BATCH, _BUCKET])


def movement_contributions(versions: DataFrame, first_day: date) -> DataFrame:
    """Per key, day and label: movements of versions starting on or after ``first_day`` and their
    MRR change (amount minus previous amount where both are known)."""
    labelled = label_versions(versions).filter(F.col("valid_from") >= F.lit(first_day).cast("timestamp_ntz"))
    delta = F.col("mrr_amount") - F.col("previous_mrr")
    return labelled.groupBy("subscription_id", F.to_date("valid_from").alias("day"), "mrr_movement_type").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(delta), F.lit(0)).cast("decimal(38,2)").alias("mrr_change"))
