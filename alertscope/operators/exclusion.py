"""Excluding test accounts with ``NOT IN`` semantics.

``account_id NOT IN (test ids)`` drops a row whose account is a test account,
and also drops a row with a NULL account as soon as the list holds any
non-NULL id.  A plain ``left_anti`` join would keep the NULL rows.

The exclusion is an ordinary equi anti join, so Spark may broadcast the ids
when they are small or sort-merge them when they are not, with AQE splitting
skewed account partitions.  (A null-aware anti join, which Spark plans for a
literal ``NOT IN`` subquery, can only broadcast and degrades to a nested
loop when the list is large.)  Whether the list is empty is a scalar
subquery evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_test_accounts(test_accounts: DataFrame) -> DataFrame:
    """Distinct non-NULL test account ids, compared exactly as stored."""
    return test_accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def exclude_accounts(rows: DataFrame, test_accounts: DataFrame,
                     has_ids: bool | None = None) -> DataFrame:
    """Rows whose account_id is NOT IN the non-NULL test accounts.

    ``has_ids`` may be given when the caller already knows whether the list
    is non-empty (streaming jobs, whose static side is read once); otherwise
    it is a scalar subquery of the plan.
    """
    ids = distinct_test_accounts(test_accounts)
    kept = rows.join(ids, "account_id", "left_anti")
    if has_ids is None:
        list_is_empty = ~ids.exists()
    else:
        list_is_empty = F.lit(not has_ids)
    return kept.where(F.col("account_id").isNotNull() | list_is_empty)
