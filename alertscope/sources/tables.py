"""Reading the monitoring tables.

Tables are Parquet folders or files named ``<table>.parquet`` under one
directory.  Each is read with its declared schema: the file footer is checked
first, so a missing table, a missing column or a column of another type fails
the read instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertscope.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found_types:
            problems.append(f"missing column {f.name}")
        elif found_types[f.name] != f.dataType:
            problems.append(f"{f.name} is {found_types[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one monitoring table with its declared schema.

    The schema is checked on every read, as files can change between two.
    """
    declared = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    # Reading the footer schema touches metadata only, not the data.
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class MonitoringInputs:
    """The five monitoring inputs of a refresh (lazy DataFrames)."""

    txns: DataFrame
    test_accounts: DataFrame
    segments: DataFrame
    rule_versions: DataFrame
    rule_results: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> MonitoringInputs:
    return MonitoringInputs(
        txns=read_table(spark, tables_dir, "txn_results"),
        test_accounts=read_table(spark, tables_dir, "test_accounts"),
        segments=read_table(spark, tables_dir, "entity_segments"),
        rule_versions=read_table(spark, tables_dir, "rule_versions"),
        rule_results=read_table(spark, tables_dir, "rule_results"),
    )


def scan_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per monitoring table with the number of rows read.

    Each table is read with its declared schema; the counts are computed by
    Spark (a metadata-only count where Parquet statistics allow it) and stacked
    into one small DataFrame without collecting anything to the driver.
    """
    parts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SCAN_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in TABLE_SCHEMAS)
