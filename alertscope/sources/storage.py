"""Where jobs write, and how a write becomes visible all at once.

Outputs live under one root folder on shared storage.  The root is taken
from the job's argument, else from the session setting
``spark.alertscope.output.dir``, else from a folder under the session's
``spark.sql.warehouse.dir``.  A session that names no warehouse has Spark's
default, a folder on one machine; on a cluster the shared checkpoint folder
takes its place.

A committed write is made by writing to a fresh staging folder and renaming
it into place with the Hadoop FileSystem API; readers only look at renamed
folders, so a stopped or failed job leaves nothing visible.  Nothing is ever
deleted: a rerun commits a newer version beside the old one.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.alertscope.output.dir"


def output_root(spark: SparkSession, explicit: str | None = None) -> str:
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and _is_default_warehouse(spark, warehouse):
        checkpoints = _named_checkpoint_folder(spark)
        if not checkpoints:
            raise ValueError(f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder: {warehouse} is Spark's default, local to one machine")
        return checkpoints + "/alertscope"
    return warehouse + "/alertscope"


def _is_default_warehouse(spark: SparkSession, warehouse: str) -> bool:
    """Whether this is ``spark-warehouse`` in the folder where the session was started."""
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    return re.sub("^file:/+", "/", warehouse) == f"{started_in.rstrip('/')}/spark-warehouse"


def _named_checkpoint_folder(spark: SparkSession) -> str | None:
    """The folder given as ``spark.checkpoint.dir`` or to ``setCheckpointDir()``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    # Spark adds a folder for each session, which a later one would not find.
    return current.get().rsplit("/", 1)[0] if current.isDefined() else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; when the session names none, a folder
    under the output root."""
    return _named_checkpoint_folder(spark) or output_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


class HadoopPaths:
    """Small wrapper over the Hadoop FileSystem of a path (driver-side metadata only)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def qualified(self, p: str) -> str:
        """``p`` with the scheme and authority of its file system."""
        return str(self._fs(p).makeQualified(self._path(p)))

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return bool(self._fs(p).getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(p).listStatus(self._path(p))
                      if s.isDirectory())

    def files(self, p: str) -> list[tuple[int, int, str]]:
        """Time of change, length and path of a file, or of the Parquet files in a folder."""
        found = self._fs(p).listStatus(self._path(p))
        return [(s.getModificationTime(), s.getLen(), str(s.getPath())) for s in found
                if s.isFile() and s.getPath().getName().endswith(".parquet")]


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def commit_parquet(spark: SparkSession, df: DataFrame, root: str, final: str,
                   files: int | None = None, partition_by: str | None = None,
                   beside: dict[str, DataFrame] | None = None) -> bool:
    """Write ``df`` to a staging folder under ``root`` and rename it to ``final``.

    Returns False, leaving ``final`` untouched, when ``final`` already exists.
    ``files`` coalesces small, bounded outputs into that many files.  The tables
    of ``beside`` are written to folders of their names inside ``final``.
    """
    paths = HadoopPaths(spark)
    staging = f"{root}/_staging/{new_run_id()}"
    # A repartition, not a coalesce: the upstream stages keep their parallelism
    # and only the (bounded) result rows meet in one task.
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    for name, table in (beside or {}).items():
        table.write.parquet(f"{staging}/{name}")
    parent = final.rsplit("/", 1)[0]
    paths.mkdirs(parent)
    if paths.exists(final):
        return False
    if not paths.rename(staging, final):
        if paths.exists(final):  # another run was first
            return False
        raise OSError(f"{staging} could not be renamed to {final}")
    return True
