"""Exact percentages and forgiving number casts.

A rate is ``100 * num / den`` rounded half away from zero to ``scale`` places.
Dividing decimals in Spark rounds the quotient to six places first, and a
double division rounds in binary, so either can round a tie the wrong way.
``pct`` instead computes ``floor((2*|n|*10^(scale+2) + |d|) / (2*|d|))`` with
integer decimals, corrects the floor exactly, and only then divides by
``10^scale`` as a double.  Inputs must be whole numbers: counts, or money in
cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """An exact decimal amount as whole cents."""
    return (amount * F.lit(100)).cast(WHOLE)


def pct_text(num: str, den: str, scale: int) -> str:
    """Spark SQL text of ``pct`` over two SQL expressions (column names or
    aggregates), so the whole formula is parsed by the JVM in one call."""
    n = f"CAST(({num}) AS {WHOLE})"
    d = f"CAST(nullif(({den}), 0) AS {WHOLE})"
    top = f"(abs({n}) * CAST({2 * 10 ** (scale + 2)} AS {WHOLE}) + abs({d}))"
    bottom = f"(abs({d}) * CAST(2 AS {WHOLE}))"
    guess = f"floor({top} / {bottom})"
    quotient = f"(CASE WHEN {guess} * {bottom} > {top} THEN {guess} - 1 ELSE {guess} END)"
    sign = f"(CASE WHEN signum({n}) * signum({d}) < 0 THEN -1.0D ELSE 1.0D END)"
    return f"({sign} * CAST({quotient} AS DOUBLE) / {float(10 ** scale)}D)"


def pct(num: str, den: str, scale: int) -> Column:
    """100 * num / den, half away from zero at ``scale`` places; NULL when den
    is 0 or NULL.  ``num`` and ``den`` are SQL expressions, e.g. ``"alerts"``
    or ``"sum(adj)"``."""
    return F.expr(pct_text(num, den, scale))


def pct_or_zero(num: str, den: str, scale: int) -> Column:
    """As pct, with 0.0 where the rate is undefined (dashboard rows show 0)."""
    return F.expr(f"coalesce({pct_text(num, den, scale)}, 0.0D)")


def round_whole(amount: Column) -> Column:
    """Exact decimal sum rounded half away from zero to whole units, as bigint."""
    return F.round(amount, 0).cast("bigint")


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
