"""Customer tiers and amount bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertscope import config as C


def _is_enterprise(segment: Column) -> Column:
    return segment.contains(C.ENTERPRISE_MARK)


def classify_tier(segment: Column) -> Column:
    """ENT_T1 for enterprise segments and T1 SME, T24 for T2-T4 SME, else OTH
    (NULL included).  Text is compared exactly as stored."""
    return (F.when(_is_enterprise(segment) | (segment == C.T1_SEGMENT), C.TIER_ENT_T1)
            .when(segment.isin(*C.T24_SEGMENTS), C.TIER_T24)
            .otherwise(C.TIER_OTHER))


def classify_tier_fine(segment: Column) -> Column:
    """As classify_tier with enterprise (ENT, tested first) and T1 apart."""
    return (F.when(_is_enterprise(segment), C.FINE_ENT)
            .when(segment == C.T1_SEGMENT, C.FINE_T1)
            .when(segment.isin(*C.T24_SEGMENTS), C.TIER_T24)
            .otherwise(C.TIER_OTHER))


def amount_band(amount: Column, edges=C.BAND_EDGES, labels=C.BAND_LABELS) -> Column:
    """Band of an amount; an edge belongs to the higher band, negatives to the lowest."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = amount < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def band_position(band: Column, labels=C.BAND_LABELS) -> Column:
    """Display position of a band (1-based), the subtotal last."""
    return F.array_position(F.array(*[F.lit(b) for b in (*labels, C.BAND_ALL)]), band)
