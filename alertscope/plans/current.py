"""The current transactions table: one row per transaction id, maintained
load by load.

Stored transaction rows repeat, and a later copy may carry a new fraud
label.  The table is split into hash buckets of the transaction id.  Each
load merges its rows with the current rows of the buckets it touches only,
and commits those buckets as a new version (staged and renamed; a load id
that is already committed is skipped, so a rerun changes nothing).  A
bucket's current rows are those of the latest load that wrote it, so a small
load rewrites a small part of the table.  The current row of an id is chosen by, in order: the latest
load, a labelled row before an unlabelled one, the higher fraud label, the
later created_at, then the remaining columns, so the choice never depends
on how rows are split into files or tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertscope.sources.schemas import TXN_RESULTS
from alertscope.sources.storage import HadoopPaths, commit_parquet

TXN_COLUMNS = [f.name for f in TXN_RESULTS.fields]
CURRENT = T.StructType([*TXN_RESULTS.fields,
                        T.StructField("copies", T.LongType()),
                        T.StructField("last_load", T.LongType())])


def current_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``copies`` and ``last_load`` reduced to one current row per id.

    ``max_by`` is a partial aggregate, so an id with very many copies is
    reduced map-side like any other key.
    """
    rank = F.struct(F.col("last_load"), F.col("fraud_flag").isNotNull(), F.col("fraud_flag"),
                    F.col("created_at"), *[F.col(c) for c in TXN_COLUMNS if c not in ("fraud_flag", "created_at")])
    values = [c for c in TXN_COLUMNS if c != "transaction_id"]
    reduced = (rows.groupBy("transaction_id")
               .agg(F.max_by(F.struct(*values), rank).alias("v"),
                    F.sum("copies").alias("copies"), F.max("last_load").alias("last_load")))
    return reduced.select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in values],
                          F.col("copies").cast("bigint").alias("copies"),
                          F.col("last_load").cast("bigint").alias("last_load"))


# Hash buckets of the transaction id; a load rewrites only the buckets it touches.
BUCKETS = 64


def bucket_of(transaction_id: F.Column, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(transaction_id), F.lit(buckets)).cast("int")


class CurrentTransactions:
    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.paths = HadoopPaths(spark)

        # The first version fixes the number of buckets.
        for version in self.versions()[:1]:
            self.buckets = int(version.split("_buckets=")[1])

    def _version(self, load_id: int) -> str:
        """The folder of a load, or the one that it will get."""
        for version in self.versions():
            if f"_load={load_id}_" in version:
                return f"{self.root}/versions/{version}"
        return f"{self.root}/versions/version={len(self.versions()):012d}_load={load_id}_buckets={self.buckets}"

    def versions(self) -> list[str]:
        """Folders of the committed versions, oldest first: version=<number>_load=<id>_buckets=<count>."""
        return [c for c in self.paths.children(f"{self.root}/versions") if c.startswith("version=")]

    def merged(self) -> set[int]:
        """The loads that are part of the table, and the parts that they were made of."""
        versions = self.versions()
        listed = [f"{self.root}/versions/{c}/parts" for c in versions]
        listed = [folder for folder in listed if self.paths.exists(folder)]
        parts = self.spark.read.schema("part long").parquet(*listed).collect() if listed else []
        return {int(c.split("_load=")[1].split("_")[0]) for c in versions} | {r.part for r in parts}

    def bucket_paths(self) -> dict:
        """Bucket -> folder of the latest version that wrote it (metadata listing)."""
        latest = {}
        for version in self.versions():
            folder = f"{self.root}/versions/{version}"
            for child in self.paths.children(folder):
                if child.startswith("bucket="):
                    latest[int(child.split("=", 1)[1])] = f"{folder}/{child}"
        return latest

    def _read(self, folders) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CURRENT)
        return self.spark.read.schema(CURRENT).parquet(*folders)

    def read(self) -> DataFrame:
        return self._read(sorted(self.bucket_paths().values()))

    def upsert(self, rows: DataFrame, load_id: int, parts: list[int] | None = None) -> bool:
        """Merge ``rows`` as load ``load_id``; False when that load is already
        committed.  A load that arrives after later ones is merged too; its rows
        give way to theirs.  ``parts`` are the ids of the files that make up the
        load; they are recorded with it."""
        if load_id in self.merged():
            return False
        incoming = rows.select(*TXN_COLUMNS, F.lit(1).cast("bigint").alias("copies"),
                               F.lit(load_id).cast("bigint").alias("last_load"))
        # At most ``buckets`` small integers reach the driver.
        touched = [r.bucket for r in incoming.select(bucket_of(F.col("transaction_id"), self.buckets)
                                                     .alias("bucket")).distinct().collect()]
        current = self.bucket_paths()
        previous = self._read([current[b] for b in touched if b in current])
        merged = current_rows(previous.unionByName(incoming))
        staged = merged.withColumn("bucket", bucket_of(F.col("transaction_id"), self.buckets))
        beside = {"parts": self.spark.createDataFrame([(p,) for p in parts], "part long").coalesce(1)} if parts else None
        return commit_parquet(self.spark, staged, self.root, self._version(load_id), partition_by="bucket", beside=beside)
