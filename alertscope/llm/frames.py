"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from alertscope.sources.storage import HadoopPaths, ensure_checkpoint_dir, new_run_id


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that branches that
    read it again, and a lost executor, do not repeat the work behind it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def shared_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder below the shared checkpoint folder."""
    paths, folder = HadoopPaths(spark), f"{ensure_checkpoint_dir(spark)}/{name}-{new_run_id()}"
    paths.mkdirs(folder)
    return re.sub("^file:/+", "file:///", paths.qualified(folder))


def stored(df: DataFrame, name: str) -> DataFrame:
    """As ``materialised``, but as a table of compressed columns, for many small rows."""
    path = f"{shared_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
