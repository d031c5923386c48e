"""Alert volume forecast for staffing the review team.

Per tier, and for ALL of them together, a least-squares line is fitted to the
weekly alert counts of all complete weeks on record, with Spark's
``regr_slope`` and ``regr_intercept`` aggregates, and extended over the next
weeks, starting with the week that holds ``as_of``.  Forecasts below zero are
shown as zero.  The transactions are counted per week first, so the fit runs over
as many rows as there are weeks and tiers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig, week_monday
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.tables import MonitoringInputs

# Weeks forecast, the as_of week first.
HORIZON_WEEKS = 4


def _week_index(week: F.Column, origin: dt.date) -> F.Column:
    return (F.datediff(week, F.lit(origin)) / F.lit(7)).cast("double")


def alert_volume_forecast(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(),
                          horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Per tier and forecast week: the fitted alert count, the weekly trend
    (slope) and the number of complete weeks it was fitted on."""
    current_week = week_monday(cfg.as_of)
    base = R.eligible_base(inputs.txns, inputs.test_accounts, None, current_week)
    weekly = (RP.tiered_partials(base, inputs.segments, ["week_start"], [F.count_if(RP.alert()).alias("alerts")])
              .groupBy("week_start", "tier").agg(F.sum("alerts").alias("alerts")))
    every = weekly.groupBy("week_start").agg(F.lit(C.SEGMENT_ALL).alias("tier"), F.sum("alerts").alias("alerts"))
    history = (weekly.unionByName(every)
               .select(F.col("tier").alias("segment"), _week_index(F.col("week_start"), current_week).alias("x"),
                       F.col("alerts").cast("double").alias("y")))
    fits = history.groupBy("segment").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_alerts"),
        F.count(F.lit(1)).alias("history_weeks"))
    ahead = fits.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    # With a single week there is no slope: the forecast is that week's count.
    fitted = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean_alerts"))
    return ahead.select(
        "segment",
        F.date_add(F.lit(current_week), F.col("step") * 7).alias("week_start"),
        F.greatest(fitted, F.lit(0.0)).alias("forecast_alerts"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("weekly_trend"),
        "history_weeks")
