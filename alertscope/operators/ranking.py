"""Top-k selection and fixed display orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_by_total(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest total of ``measure``; ties go to the
    smaller key in binary order.  Spark runs this as a per-partition top-k
    followed by one merge of k rows per partition."""
    totals = df.groupBy(key).agg(F.sum(measure).alias("_total"))
    return totals.orderBy(F.desc("_total"), F.asc(key)).limit(k).select(key)


def display_position(col: Column, order: Sequence[str]) -> Column:
    """1-based position of ``col`` in a fixed display order, 0 when unlisted."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), col)
