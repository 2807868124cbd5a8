"""Durable outputs: published tables and the versioned history store.

The subscription history is the only state kept between runs and cannot be
rebuilt from the live source, so it is never overwritten in place. Each run
writes a complete new version to its own folder, named after the run time,
and the previous versions stay readable. A version counts only once Spark has
committed it (the ``_SUCCESS`` marker), so a job that stops half way leaves
the last good version current and a restart writes the same folder again.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mrrlake import schemas


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (local, HDFS, object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting a private temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mrrlake jobs")
    folder = tempfile.mkdtemp(prefix="mrrlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared work root for one job run."""
    return f"{work_root(spark)}/mrrlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared work root and read it back.

    Cuts the lineage of an intermediate result that several later passes read
    (model fitting, for example), without recomputing it per pass or holding
    it in executor memory.
    """
    target = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under a name for SQL users (recomputed on read, like a view)."""
    df.createOrReplaceTempView(name)
    return df


def _version_label() -> str:
    """A new, unique folder label; labels sort in creation order."""
    return f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish a full new version of the table at ``path``; return a DataFrame reading it.

    Each publication is written to its own ``version=<label>`` folder under
    ``path`` and becomes the current table once Spark commits it; earlier
    versions are left in place (nothing is deleted), and readers use
    ``read_published``. A failed write therefore never damages the table
    readers see.
    """
    target = f"{path.rstrip('/')}/version={_version_label()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def published_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a published table (None if there is none)."""
    names = [n for n in list_dirs(spark, path) if n.startswith("version=")]
    committed = [n for n in names if path_exists(spark, f"{path.rstrip('/')}/{n}/_SUCCESS")]
    return f"{path.rstrip('/')}/{committed[-1]}" if committed else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``publish_table``."""
    current = published_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(current)


def run_label(run_ts: datetime) -> str:
    """Folder label of a run time; labels sort in time order."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


class HistoryStore:
    """Versions of the subscription history under one root, one folder per applied run.

    ``root/run=<label>/`` holds the complete history after that run. The newest
    committed folder is current. ``save`` never touches an existing committed
    version, so a failed write leaves the previous history intact.
    """

    def __init__(self, spark: SparkSession, root: str, initial: str | None = None,
                 schema: StructType = schemas.HISTORY):
        """``initial`` is an existing history table used until this store holds a committed run."""
        self.schema = schema
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def _committed(self) -> list[str]:
        names = [n for n in list_dirs(self.spark, self.root) if n.startswith("run=")]
        return [n for n in names if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def path_for(self, run_ts: datetime) -> str:
        return f"{self.root}/run={run_label(run_ts)}"

    def has_run(self, run_ts: datetime) -> bool:
        return path_exists(self.spark, f"{self.path_for(run_ts)}/_SUCCESS")

    def latest_path(self, before: datetime | None = None) -> str | None:
        """Newest committed version (optionally only runs before ``before``), else ``initial``."""
        committed = self._committed()
        if before is not None:
            limit = f"run={run_label(before)}"
            committed = [n for n in committed if n < limit]
        return f"{self.root}/{committed[-1]}" if committed else self.initial

    def applied_runs(self) -> list[str]:
        """Labels of the committed runs, oldest first."""
        return [n[len("run="):] for n in self._committed()]

    def read(self, path: str | None = None) -> DataFrame | None:
        path = path or self.latest_path()
        if path is None:
            return None
        return self.spark.read.schema(self.schema).parquet(path)

    def save(self, history: DataFrame, run_ts: datetime) -> DataFrame:
        """Write the history produced by the run at ``run_ts`` and return it read back.

        Only this run's own folder is (re)written: a folder left half-written by
        an interrupted attempt of the same run is replaced, committed runs are
        never touched (``has_run`` is checked first by the jobs).
        """
        target = self.path_for(run_ts)
        history.select(*self.schema.names).write.mode("overwrite").parquet(target)
        return self.read(target)

    def save_log(self, runs: DataFrame, run_ts: datetime) -> None:
        """Write one log row per run that the history of ``run_ts`` applies; call it before ``save``.

        The rows count once that history is committed, so an interrupted run leaves none.
        """
        runs.write.mode("overwrite").parquet(f"{self.root}/log/{run_label(run_ts)}")

    def read_log(self) -> DataFrame:
        """The log rows of all committed runs."""
        paths = [f"{self.root}/log/{run}" for run in self.applied_runs()]
        return self.spark.read.parquet(*[p for p in paths if path_exists(self.spark, p)])


__all__ = [
    "HistoryStore",
    "materialize",
    "list_dirs",
    "new_work_dir",
    "path_exists",
    "publish_table",
    "publish_view",
    "published_path",
    "read_published",
    "run_label",
    "work_root",
]

