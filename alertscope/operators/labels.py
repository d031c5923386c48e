"""Overlapping customer groups.

One row can belong to several reporting groups (Enterprise, Enterprise +
T1 SME, T2-T4 SME, TOTAL).  Fanning out copies a row once per group it
belongs to, so group totals must never be summed across groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope import config as C


def group_labels(fine_tier: Column, groups=C.FUNNEL_LABELS) -> Column:
    """Array of the group labels that a fine tier belongs to."""
    members = []
    for label, tiers in groups:
        if tiers is None:
            members.append(F.lit(label))
        else:
            members.append(F.when(fine_tier.isin(*tiers), F.lit(label)))
    return F.array_compact(F.array(*members))


def explode_group_labels(df: DataFrame, fine_tier: str = "fine_tier",
                         out: str = "seg_label", groups=C.FUNNEL_LABELS) -> DataFrame:
    """One row per (row, group it belongs to)."""
    return df.withColumn(out, F.explode(group_labels(F.col(fine_tier), groups)))
