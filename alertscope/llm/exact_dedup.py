"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after lower-casing the letters A to Z.
Documents are narrowed down by ever costlier keys: the text's length, then a
hash of its first characters, then the SHA-256 of all of it.  Each step only
passes on documents whose key somebody else shares, so long digests are
compared for real candidates alone.

The keys of a document come from one read of its text, in the scan: hashing a
text there costs less than moving it to find out whether it needs hashing.
From then on only the short keys are shuffled.  Groups are reduced before each
shuffle, and the joins back to the documents are plain equi-joins, whose hot
keys adaptive execution splits.

Defined results: a null text counts as empty.  Of equal texts the largest
``doc_id`` stays; null ids are smaller than all others.  Rows repeated with the
same id and text share one verdict, and ``drop_exact_duplicates`` leaves one of
them.  An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, materialised, read_table

PREFIX_CHARS = 256
KEYS = ["size", "prefix", "digest"]


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def refinement_keys(text: Column) -> list[Column]:
    """Length, hash of the first characters, and full digest of a text."""
    whole = normalised(text)
    return [F.octet_length(whole).alias("size"),
            F.xxhash64(F.substring(whole, 1, PREFIX_CHARS)).alias("prefix"),
            F.unhex(F.sha2(whole, 256)).alias("digest")]


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` at least one other row has too.

    Joining on a struct keeps later groupings from relying on how this join is
    partitioned, which leaves adaptive execution free to split a hot key.
    """
    several = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(F.struct(*keys).alias("shared"))
    return rows.join(several, F.struct(*keys) == F.col("shared"), "left_semi")


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Groups of two rows or more with equal texts; ``rows`` has doc_id and the keys.

    Returns the keys, keep_id, group_size and keep_rows, the number of rows that
    have the id that stays.
    """
    candidates = _shared(_shared(rows, KEYS[:1]), KEYS[:2])
    by_id = candidates.groupBy(*KEYS, "doc_id").agg(F.count("*").alias("n"))
    return (by_id.groupBy(*KEYS)
            .agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
                 F.max(F.struct("doc_id", "n")).getField("n").alias("keep_rows"))
            .where("group_size > 1"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    rows = materialised(docs.select("doc_id", *refinement_keys(F.col("text"))))
    groups = duplicate_groups(rows).select(F.struct(*KEYS).alias("key"), "keep_id", "group_size")
    return (rows.join(groups, F.struct(*KEYS) == F.col("key"), "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, with all their columns."""
    own = free_name(docs, "copies")
    groups = duplicate_groups(materialised(docs.select("doc_id", *refinement_keys(F.col("text")))))
    groups = groups.select(F.struct(*KEYS).alias(f"{own}_key"), F.struct("keep_id", "keep_rows").alias(own))
    keyed = docs.withColumn(f"{own}_key", F.struct(*refinement_keys(F.col("text"))))
    kept = (keyed.join(groups, f"{own}_key", "left")
            .where(F.col(own).isNull() | F.col("doc_id").eqNullSafe(F.col(f"{own}.keep_id"))))
    once = kept.where(F.col(own).isNull() | (F.col(f"{own}.keep_rows") == 1))
    repeated = kept.where(F.col(f"{own}.keep_rows") > 1).dropDuplicates([f"{own}_key"])
    return once.unionByName(repeated).select(*[f"`{c}`" for c in docs.columns])


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
