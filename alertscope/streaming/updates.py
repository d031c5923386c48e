"""A running aggregate's output as an update log.

A streaming aggregation in update mode emits, per micro-batch, the current
value of every key that changed.  Each batch is committed under
``<root>/updates/batch=<id>`` by writing to a staging folder and renaming it;
a batch id that is already committed is skipped, so a batch replayed after a
failure (same offsets, same state, same rows) is never counted twice.  The
current table is the newest committed row of each key.

The log is compacted every ``COMPACT_EVERY`` batches: the current rows are
committed once as ``<root>/compacted/upto=<id>`` and later reads take that
base plus the batches after it, so reading stays proportional to the number
of keys, not to the length of the stream.  Nothing is deleted.

Where the keys are as many as the transactions, no running state is kept.
Each batch is grouped on its own and committed as it is, and the parts of a
key are added up when the table is read (``PartialLog``).

The stream's own checkpoint is stored with the log, so a stopped query resumes
where its last committed batch ended, and a new log starts with the first row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertscope.sources.storage import HadoopPaths, commit_parquet

BATCH = "batch"
UPTO = "upto"
# Committed batches after which the log is folded into a new compacted base.
COMPACT_EVERY = 20


@dataclass
class UpdateLog:
    spark: SparkSession
    root: str
    checkpoint_dir: str
    keys: tuple
    schema: T.StructType

    @property
    def updates_dir(self) -> str:
        return f"{self.root}/updates"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        final = f"{self.updates_dir}/{BATCH}={batch_id:012d}"
        commit_parquet(self.spark, batch, self.root, final)

    @property
    def compacted_dir(self) -> str:
        return f"{self.root}/compacted"

    def _ids(self, folder: str, name: str) -> list[int]:
        return [int(c.split("=", 1)[1]) for c in HadoopPaths(self.spark).children(folder)
                if c.startswith(f"{name}=")]

    def current(self) -> DataFrame:
        """One row per key, from the last compacted base and the batches after it."""
        bases = self._ids(self.compacted_dir, UPTO)
        upto = max(bases) if bases else -1
        batches = [b for b in self._ids(self.updates_dir, BATCH) if b > upto]
        parts = []
        if bases:
            base = self.spark.read.schema(self.schema).parquet(f"{self.compacted_dir}/{UPTO}={upto:012d}")
            parts.append(base.withColumn(BATCH, F.lit(upto).cast("long")))
        if batches:
            with_batch = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
            log = (self.spark.read.schema(with_batch).option("basePath", self.updates_dir)
                   .parquet(self.updates_dir).where(F.col(BATCH) > upto))
            parts.append(log)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.combined(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def combined(self, rows: DataFrame) -> DataFrame:
        """Newest committed value of every key."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{v}").alias(v) for v in values])

    def compact(self, every: int = COMPACT_EVERY) -> bool:
        """Fold the log into a new compacted base once ``every`` batches have
        been committed since the last one; True when a base was committed."""
        bases = self._ids(self.compacted_dir, UPTO)
        upto = max(bases) if bases else -1
        batches = [b for b in self._ids(self.updates_dir, BATCH) if b > upto]
        if len(batches) < every:
            return False
        final = f"{self.compacted_dir}/{UPTO}={max(batches):012d}"
        return commit_parquet(self.spark, self.current(), self.root, final)


@dataclass
class PartialLog(UpdateLog):
    """A log whose batches hold partial values; ``merge`` adds up those of one key."""

    merge: tuple[Column, ...]

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.merge).select(*self.schema.names)


def run_until_caught_up(rows: DataFrame, log: UpdateLog, name: str, mode: str = "update",
                        partial: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Commit ``partial`` of each batch of everything available now, then stop."""
    query = (rows.writeStream.queryName(name).outputMode(mode)
             .foreachBatch(lambda batch, batch_id: log.write_batch(partial(batch), batch_id))
             .option("checkpointLocation", log.checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    log.compact()
