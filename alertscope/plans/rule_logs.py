"""The parsed rule logs as a stored table, with the unreadable logs kept beside them.

Each run commits both tables together as one new version.  Readers take the
newest version, so a rerun replaces the rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from alertscope.plans import relations as R
from alertscope.sources.schemas import TABLE_SCHEMAS
from alertscope.sources.storage import HadoopPaths, commit_parquet, new_run_id

QUARANTINE = "quarantine"


class ParsedRuleLogs:
    def __init__(self, rule_results: DataFrame, root: str):
        self.logs = rule_results
        self.spark = rule_results.sparkSession
        self.root = root

    def store(self) -> None:
        version = f"{self.root}/versions/run={new_run_id()}"
        commit_parquet(self.spark, R.parse_rule_results(self.logs), self.root, version, beside={QUARANTINE: R.unreadable_rule_results(self.logs)})

    def _latest(self) -> str:
        versions = HadoopPaths(self.spark).children(f"{self.root}/versions")
        if not versions:
            raise FileNotFoundError(f"no parsed rule logs in {self.root}")
        return f"{self.root}/versions/{versions[-1]}"

    def parsed(self) -> DataFrame:
        """One row per rule result."""
        return self.spark.read.schema(R.parse_rule_results(self.logs).schema).parquet(self._latest())

    def quarantined(self) -> DataFrame:
        """logged_at and payload of each log that is not one JSON object."""
        return self.spark.read.schema(TABLE_SCHEMAS["rule_results"]).parquet(f"{self._latest()}/{QUARANTINE}")
