"""Stable placement of documents on shards through a permutation-filled table.

Every shard has its own preference order over the slots of a prime-sized lookup
table, derived from a hash of its name.  The shards take turns, each claiming
its best slot that is still free, until the table is full.  All shards then own
nearly the same number of slots, and adding or removing one shard moves few
slots between the others.

A document's key is hashed to a slot, so its shard is one array access.  The
table has a fixed number of slots whatever the data, and is small enough to
travel with every task.

Defined results: documents without a ``doc_id`` are placed by their text, so
they spread like all others.  Rows repeated with the same id share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, read_table

SLOTS = 65537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the position in ``shards`` of the shard that owns it.

    ``slots`` must be prime, so that every step visits all slots.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if len(shards) > slots or slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number not below the number of shards")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    start = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = np.full(slots, -1, dtype=np.int32)
    free = slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[start[i]] >= 0:
                start[i] = (start[i] + step[i]) % slots
            owner[start[i]] = i
            free -= 1
    return owner


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns slot and shard, renamed if those names are taken."""
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot_table(shards, slots).tolist(), list(shards))],
                                  "owners array<int>, names array<string>")
    slot, shard, owners, names = (free_name(docs, n) for n in ("slot", "shard", "owners", "names"))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return (docs.join(F.broadcast(table.toDF(owners, names)))
            .withColumn(slot, F.pmod(key, F.lit(slots)).cast("int"))
            .withColumn(shard, F.get(F.col(names), F.get(F.col(owners), F.col(slot))))
            .drop(owners, names))


def write_shards(docs: DataFrame, path: str, shards: Sequence[str] = SHARDS, files_per_shard: int = 8) -> None:
    """Write the documents to ``path`` as Parquet, one folder for each shard.

    Each shard's rows are dealt to ``files_per_shard`` tasks, so no task holds a
    whole shard.  ``path`` must not exist.
    """
    placed = place(docs, shards)
    shard = placed.columns[-1]
    salt = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    placed.repartition(F.col(shard), salt).write.partitionBy(shard).parquet(path)


def place_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document: doc_id, slot and shard."""
    return place(read_table(spark, tables_dir, "documents")).select("doc_id", "slot", "shard")
