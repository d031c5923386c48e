"""Whole-history backfills of the weekly reports, and the rolling 28-day rate.

The backfills reuse the weekly report plans with no time bound, so a week's
row is the same whether it was computed by the weekly refresh or here.  They
aggregate per (week, entity) before the tier lookup exactly like the weekly
reports, so their cost grows with the history but no group or task holds
more than one week of one entity as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.functions import dates
from alertscope.functions.rates import pct
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.tables import MonitoringInputs

# Length of the rolling alert-rate window in days, the day itself included.
ROLLING_DAYS = 28


def weekly_core_history(inputs: MonitoringInputs) -> DataFrame:
    """Weekly core report for every week holding an eligible row."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, None, None)
    return RP.weekly_core_from(base, inputs.segments)


def rule_weekly_stats_history(inputs: MonitoringInputs) -> DataFrame:
    """Weekly rule statistics over all transactions and all logs, judged by
    today's verification rule set."""
    hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions, None, None)
    return R.rule_weekly_stats(inputs.txns, inputs.test_accounts, hits, None, None)


def weekly_band_funnel(inputs: MonitoringInputs, edges=C.BAND_EDGES) -> DataFrame:
    """The amount band funnel per week over the whole history."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, None, None)
    return RP.band_funnel_from(base, inputs.segments, ["week_start"], edges)


def rolling_alert_rate(inputs: MonitoringInputs, days: int = ROLLING_DAYS) -> DataFrame:
    """Adjusted alert rate of the ``days`` days ending on each date.

    Eligible rows are reduced to (date, tier) counts first (entity partials
    before the tier lookup).  Each daily count is then copied to the ``days``
    dates whose window holds it and summed per date: a fan-out of ``days``
    rows per (date, tier), fully parallel, with no ordered window over a
    single partition.  Dates past the last event date are dropped, so every
    date from the first event to the last whose window holds rows appears.
    """
    base = R.eligible_base(inputs.txns, inputs.test_accounts, None, None)
    base = base.withColumn("day", dates.day_of(F.col("created_at")))
    daily = (RP.tiered_partials(base, inputs.segments, ["day"],
                                [F.count(F.lit(1)).alias("txns"),
                                 F.count_if(RP.adjusted_alert()).alias("adj")])
             .groupBy("day", "tier").agg(F.sum("txns").alias("txns"), F.sum("adj").alias("adj")))
    last_day = daily.agg(F.max("day")).scalar()
    spread = (daily.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
              .select(F.date_add(F.col("day"), F.col("offset")).alias("day"), "tier", "txns", "adj")
              .where(F.col("day") <= last_day))

    def tier_sum(col: str, tier: str) -> str:
        return f"sum(CASE WHEN tier = '{tier}' THEN {col} END)"

    return (spread.groupBy("day")
            .agg(F.sum("txns").cast("bigint").alias("txns"),
                 pct("sum(adj)", "sum(txns)", 3).alias("overall"),
                 pct(tier_sum("adj", C.TIER_ENT_T1), tier_sum("txns", C.TIER_ENT_T1), 3).alias("enterprise"),
                 pct(tier_sum("adj", C.TIER_T24), tier_sum("txns", C.TIER_T24), 3).alias("sme")))
