"""A corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  Between
stages the documents are written to the shared folder and read again, so a
stage's decisions are fixed and a lost executor costs one stage at most.

``run`` returns the token ids of the mixed corpus.  A document that the mix
takes twice is in it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertscope.llm.exact_dedup import drop_exact_duplicates
from alertscope.llm.frames import read_table, shared_folder
from alertscope.llm.mixing import learned_quality, mixed_documents
from alertscope.llm.near_dedup import drop_near_duplicates
from alertscope.llm.pieces import encode_documents
from alertscope.llm.tokens import model_bytes
from alertscope.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity network rejects."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample the documents so that every source has its weight, the better ones first."""
    return mixed_documents(docs, quality=learned_quality(docs, read_table(spark, tables_dir, "labels")))


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return encode_documents(docs, model_bytes()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("token ids", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
