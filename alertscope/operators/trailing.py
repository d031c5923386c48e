"""Totals over the time before a moment, such as a client's last 28 days.

A plain range window per key would put all rows of a busy key in one task and
keep its whole range in memory.  Here time is cut into pieces.  A range then
consists of the end of its first piece, the whole pieces after it and the start
of its last piece: rows are sorted within one key and piece only, and whole
pieces are added up as one row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Measures = dict[str, Callable[[str], Column]]


def _aggregates(measures: Measures) -> list[Column]:
    return [total(name).alias(name) for name, total in measures.items()]


def trailing_totals(events: DataFrame, ends: DataFrame, key: str, length: int, pieces: int, measures: Measures) -> DataFrame:
    """Per row of ``ends``, the totals of the key's events with end - length <= at < end.

    ``events`` has the key, a whole number ``at`` and the measures; ``ends`` has
    distinct pairs of key and ``end``.  ``measures`` maps each name to F.sum or
    F.max.  Totals without events are NULL.  ``length`` must be a multiple of
    ``pieces``, which must be 2 or more.
    """
    width, rest = divmod(length, pieces)
    if rest or pieces < 2 or width < 1:
        raise ValueError(f"{length} can't be cut into {pieces} equal pieces")
    piece = lambda at: (F.col(at) - F.pmod(at, F.lit(width))).alias("piece")

    marks = ends.select(key, "end", F.explode(F.array(F.col("end"), F.col("end") - length)).alias("at"))
    rows = events.select(key, "at", *measures).unionByName(marks, allowMissingColumns=True).select("*", piece("at"))
    within = Window.partitionBy(key, "piece")
    before = within.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    onward = within.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edges = rows.select(key, "end", *[F.when(F.col("at") == F.col("end"), total(name).over(before)).otherwise(total(name).over(onward)).alias(name)
                                      for name, total in measures.items()]).where("end is not null")

    asked = ends.select(key, piece("end")).distinct().withColumn("asked", F.lit(True))
    whole = events.select(key, piece("at"), *measures).groupBy(key, "piece").agg(*_aggregates(measures))
    between = Window.partitionBy(key).orderBy("piece").rangeBetween(-(pieces - 1) * width, -1)
    middle = (whole.unionByName(asked, allowMissingColumns=True)
              .select(key, "piece", "asked", *[total(name).over(between).alias(name) for name, total in measures.items()])
              .where("asked").drop("asked"))
    inner = ends.select(key, "end", piece("end")).join(middle, [key, "piece"]).drop("piece")
    return edges.unionByName(inner).groupBy(key, "end").agg(*_aggregates(measures))


def latest_before(moments: DataFrame, key: str, at: str, day: Column) -> DataFrame:
    """Per distinct key and moment ``at``, the key's latest earlier moment as ``previous``."""
    moments = moments.select(key, at, day.alias("day")).distinct()
    days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = moments.groupBy(key, "day").agg(F.max(at).alias("last")).select(key, "day", F.max("last").over(days).alias("earlier"))
    previous = F.lag(at).over(Window.partitionBy(key, "day").orderBy(at))
    return (moments.withColumn("previous", previous).join(earlier, [key, "day"])
            .select(key, at, F.coalesce("previous", "earlier").alias("previous")))
