"""Snapshot storage.

A snapshot is the table ``(section, row_key, row_json)``.  Computed
snapshots are kept per reporting day as committed versions:

    <root>/snapshots/as_of=YYYY-MM-DD/run=<utc stamp>-<id>/

and the newest version of a day is the snapshot of that day.  Published
snapshots are kept as one committed folder per publication date:

    <root>/published/published_on=YYYY-MM-DD/

which is created once and never rewritten, so a publication is all or
nothing and cannot happen twice for one date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alertscope.config import as_date
from alertscope.sources.schemas import PUBLISHED_SECTIONS, SNAPSHOT
from alertscope.sources.storage import HadoopPaths, commit_parquet, new_run_id

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = HadoopPaths(spark)

    # ------------------------------------------------------------- computed snapshots
    def day_dir(self, as_of) -> str:
        return f"{self.root}/snapshots/as_of={as_date(as_of).isoformat()}"

    def write(self, rows: DataFrame, as_of) -> str:
        """Commit a new version of the snapshot of ``as_of``; returns its folder.

        A snapshot holds a bounded number of rows (one per dashboard row), so
        it is written as a single file.
        """
        final = f"{self.day_dir(as_of)}/run={new_run_id()}"
        commit_parquet(self.spark, rows.select(*SNAPSHOT_COLUMNS), self.root, final, files=1)
        return final

    def latest_version(self, as_of) -> str | None:
        runs = [c for c in self.paths.children(self.day_dir(as_of)) if c.startswith("run=")]
        return f"{self.day_dir(as_of)}/{runs[-1]}" if runs else None

    def read(self, as_of) -> DataFrame:
        version = self.latest_version(as_of)
        if version is None:
            raise FileNotFoundError(f"no snapshot for {as_date(as_of)}")
        return self.spark.read.schema(SNAPSHOT).parquet(version)

    # ------------------------------------------------------------- publications
    def published_dir(self, published_on) -> str:
        return f"{self.root}/published/published_on={as_date(published_on).isoformat()}"

    def published_dates(self) -> list[dt.date]:
        names = self.paths.children(f"{self.root}/published")
        return [dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("published_on=")]

    def published(self) -> DataFrame:
        """Every snapshot published through this store, with its date.

        The publication folders are one partitioned table, so this is a
        single scan whatever the number of publications.
        """
        folder = f"{self.root}/published"
        if not self.published_dates():
            return self.spark.createDataFrame([], PUBLISHED_SECTIONS)
        part = T.StructType([*SNAPSHOT.fields, T.StructField("published_on", T.DateType())])
        return (self.spark.read.schema(part).option("basePath", folder).parquet(folder)
                .select("published_on", *SNAPSHOT_COLUMNS))

    def publish(self, rows: DataFrame, published_on) -> bool:
        """Publish ``rows`` for ``published_on`` once; False if already published."""
        final = self.published_dir(published_on)
        if self.paths.exists(final):
            return False
        return commit_parquet(self.spark, rows.select(*SNAPSHOT_COLUMNS), self.root, final, files=1)
