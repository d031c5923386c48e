"""The six dashboard reports.

Additive reports aggregate eligible rows per entity (and week, period or
band) first and only then look up the entity's tier: the partial aggregate
combines on the map side, so a hot entity never crosses the network as raw
rows, and the tier join sees one row per entity group instead of one per
transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig
from alertscope.functions import dates, tiers
from alertscope.functions.rates import cents, pct, round_whole
from alertscope.operators.labels import explode_group_labels
from alertscope.plans import relations as R
from alertscope.sources.tables import MonitoringInputs

def alert():
    return F.col("is_alert")


def rfi():
    return F.col("is_rfi")


def reject():
    return F.col("is_reject")


def amount():
    return F.col("amount_usd")


def is_fraud():
    return F.col("fraud_flag") == 1


def adjusted_alert():
    """An alert that was not rejected; a NULL reject flag makes it a raw alert only."""
    return alert() & ~reject()

CORE_MEASURES = ("txns", "alerts", "rfis", "rejects", "adj_alerts",
                 "reject_amt", "total_amt", "fraud_txns", "fraud_amt")
CORE_COLUMNS = ("week_start", "segment") + CORE_MEASURES


def core_partials() -> list:
    """Per-group partial measures of the weekly core report (sums stay exact)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return [
        F.count(F.lit(1)).alias("txns"),
        F.count_if(alert()).alias("alerts"),
        F.count_if(rfi()).alias("rfis"),
        F.count_if(reject()).alias("rejects"),
        F.count_if(adjusted_alert()).alias("adj_alerts"),
        F.sum(F.when(reject(), amount()).otherwise(zero)).alias("reject_amt"),
        F.sum(amount()).alias("total_amt"),
        F.count_if(is_fraud()).alias("fraud_txns"),
        F.sum(F.when(is_fraud(), amount()).otherwise(zero)).alias("fraud_amt"),
    ]


def tiered_partials(base: DataFrame, segments: DataFrame, keys: list, measures: list,
                    fine: bool = False) -> DataFrame:
    """Aggregate per (keys, entity_id), then attach the entity's tier."""
    partial = base.groupBy(*keys, "entity_id").agg(*measures)
    return R.with_tier(partial, segments, fine=fine)


def _sum_measures(names) -> list:
    return [F.sum(n).alias(n) for n in names]


# --------------------------------------------------------------------------- weekly core

def weekly_core_from(base: DataFrame, segments: DataFrame) -> DataFrame:
    """Weekly measures per tier (ENT_T1, T24) and for ALL tiers; OTH counts in
    ALL but has no row.  Amounts are exact sums rounded to whole dollars."""
    return weekly_core_from_partials(tiered_partials(base, segments, ["week_start"], core_partials()))


def weekly_core_from_partials(tiered: DataFrame) -> DataFrame:
    """Weekly core rows from partial measures keyed by (week_start, tier, ...);
    any finer keys are summed away."""
    both = (tiered.groupingSets([["week_start", "tier"], ["week_start"]], "week_start", "tier")
            .agg(*_sum_measures(CORE_MEASURES), F.grouping_id().alias("_g")))
    seg = F.when(F.col("_g") == 1, F.lit(C.SEGMENT_ALL)).otherwise(F.col("tier"))
    out = both.withColumn("segment", seg).where(F.col("segment") != C.TIER_OTHER)
    return out.select(
        "week_start", "segment",
        *[F.col(n).cast("bigint").alias(n) for n in ("txns", "alerts", "rfis", "rejects", "adj_alerts")],
        round_whole(F.col("reject_amt")).alias("reject_amt"),
        round_whole(F.col("total_amt")).alias("total_amt"),
        F.col("fraud_txns").cast("bigint").alias("fraud_txns"),
        round_whole(F.col("fraud_amt")).alias("fraud_amt"))


def weekly_core(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    return weekly_core_from(base, inputs.segments)


# --------------------------------------------------------------------------- verification hits

def weekly_verification_hits_from(hit_txns: DataFrame) -> DataFrame:
    return (hit_txns.groupBy("week_start", "segment")
            .agg(F.count_distinct("transaction_id").alias("cv_hits")))


def weekly_verification_hits(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(),
                             hits: DataFrame | None = None) -> DataFrame:
    """Distinct in-scope transactions hit by a verification rule, per
    transaction week and tier (OTH included, no ALL row).  ``hits`` may be
    given when the window's hit events are already computed."""
    start, end = cfg.trailing_start, cfg.as_of
    if hits is None:
        hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions, start, end)
    return weekly_verification_hits_from(R.hit_transactions(inputs.txns, hits, inputs.segments, start, end))


# --------------------------------------------------------------------------- rule statistics

def rule_weekly_stats(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(),
                      hits: DataFrame | None = None) -> DataFrame:
    start, end = cfg.trailing_start, cfg.as_of
    if hits is None:
        hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions, start, end)
    return R.rule_weekly_stats(inputs.txns, inputs.test_accounts, hits, start, end)


def top_rules_by_week(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(),
                      hits: DataFrame | None = None) -> DataFrame:
    """Weekly statistics of the k rules (or combinations) with the most alerts
    over the whole trailing window."""
    return R.top_rules_by_week(rule_weekly_stats(inputs, cfg, hits), cfg.top_k)


# --------------------------------------------------------------------------- trends

def _tier_rate(num: str, den: str, tier: str, scale: int):
    def in_tier(col: str) -> str:
        return f"sum(CASE WHEN tier = '{tier}' THEN {col} END)"
    return pct(in_tier(num), in_tier(den), scale)


def period_alert_trend(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Adjusted alert rate per 28-day period from the anchor, overall and per tier."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.period_anchor, cfg.as_of)
    base = base.withColumn("period_start",
                           dates.period_start(F.col("week_start"), cfg.period_anchor, cfg.period_days))
    tiered = tiered_partials(base, inputs.segments, ["period_start"],
                             [F.count(F.lit(1)).alias("txns"), F.count_if(adjusted_alert()).alias("adj")])
    return period_trend_from_partials(tiered)


def period_trend_from_partials(tiered: DataFrame) -> DataFrame:
    """Period rates from (period_start, tier, txns, adj) partials."""
    return (tiered.groupBy("period_start")
            .agg(F.sum("txns").cast("bigint").alias("txns"),
                 pct("sum(adj)", "sum(txns)", 3).alias("overall"),
                 _tier_rate("adj", "txns", C.TIER_ENT_T1, 3).alias("enterprise"),
                 _tier_rate("adj", "txns", C.TIER_T24, 3).alias("sme")))


def fraud_rate_trend(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Weekly fraud share of amount since the fixed start, overall and per tier."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.fraud_trend_start, cfg.as_of)
    return fraud_rate_from_partials(tiered_partials(base, inputs.segments, ["week_start"], fraud_partials()))


def fraud_partials() -> list:
    zero = F.lit(0).cast("decimal(18,2)")
    return [F.sum(amount()).alias("amt"),
            F.sum(F.when(is_fraud(), amount()).otherwise(zero)).alias("fraud")]


def fraud_rate_from_partials(tiered: DataFrame) -> DataFrame:
    """Weekly fraud rates from exact amount partials keyed by (week_start, tier, ...)."""
    tiered = tiered.withColumn("amt", cents(F.col("amt"))).withColumn("fraud", cents(F.col("fraud")))
    return (tiered.groupBy("week_start")
            .agg(pct("sum(fraud)", "sum(amt)", 4).alias("fraud_rate"),
                 _tier_rate("fraud", "amt", C.TIER_ENT_T1, 4).alias("ent_fraud_rate"),
                 _tier_rate("fraud", "amt", C.TIER_T24, 4).alias("sme_fraud_rate")))


# --------------------------------------------------------------------------- amount band funnel

FUNNEL_COUNTS = ("txns", "alerts", "rfis", "rejects", "actions")


def funnel_partials() -> list:
    return [F.count(F.lit(1)).alias("txns"),
            F.count_if(alert()).alias("alerts"),
            F.count_if(rfi()).alias("rfis"),
            F.count_if(reject()).alias("rejects"),
            F.count_if(rfi() | reject()).alias("actions")]


def funnel_measures(grouped) -> DataFrame:
    c = F.col
    return grouped.select(
        *[c(n) for n in grouped.columns if n not in FUNNEL_COUNTS and n != "_g"],
        *[c(n).cast("bigint").alias(n) for n in ("txns", "alerts", "rfis", "rejects")],
        pct("alerts", "txns", 3).alias("alert_pct"),
        pct("rfis", "txns", 3).alias("rfi_pct"),
        pct("rfis", "alerts", 1).alias("alert_to_rfi"),
        pct("rejects", "rfis", 1).alias("rfi_to_reject"),
        pct("rejects", "alerts", 1).alias("alert_to_reject"),
        pct("actions", "alerts", 1).alias("alert_to_action"))


def band_funnel_from(base: DataFrame, segments: DataFrame, keys: list, edges=C.BAND_EDGES) -> DataFrame:
    """Funnel counts and ratios per (keys, group label, band) plus a band ALL
    subtotal per (keys, group label).

    Counts are reduced to one row per (keys, fine tier, band) before the rows
    are copied into their overlapping groups, so the fan-out touches a few
    dozen rows, not transactions.
    """
    base = base.withColumn("band", tiers.amount_band(amount(), edges))
    tiered = tiered_partials(base, segments, keys + ["band"], funnel_partials(), fine=True)
    return band_funnel_from_partials(tiered, keys)


def band_funnel_from_partials(tiered: DataFrame, keys: list) -> DataFrame:
    """Funnel rows from count partials keyed by (keys, fine_tier, band, ...)."""
    by_tier = (tiered.groupBy(*keys, "fine_tier", "band").agg(*_sum_measures(FUNNEL_COUNTS)))
    labelled = explode_group_labels(by_tier)
    sets = [keys + ["seg_label", "band"], keys + ["seg_label"]]
    grouped = (labelled.groupingSets(sets, *keys, "seg_label", "band")
               .agg(*_sum_measures(FUNNEL_COUNTS), F.grouping_id().alias("_g")))
    grouped = grouped.withColumn(
        "band", F.when(F.col("_g") == 1, F.lit(C.BAND_ALL)).otherwise(F.col("band")))
    return funnel_measures(grouped.drop("_g"))


def amount_band_funnel(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Quarter-to-date funnel by amount band for the overlapping customer groups."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.quarter_start, cfg.as_of)
    return band_funnel_from(base, inputs.segments, [], cfg.band_edges)


# --------------------------------------------------------------------------- shared partials of a refresh

def shared_partials(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Eligible rows from the earliest start that any additive report needs,
    reduced to (day, week, band, entity) partial measures and tagged with
    tier and fine tier.

    A refresh builds this once, from one scan of the transactions, and
    derives the weekly core, period, fraud and funnel reports from it; each
    report keeps only the days of its own window.
    """
    start = min(cfg.trailing_start, cfg.period_anchor, cfg.fraud_trend_start, cfg.quarter_start)
    base = R.eligible_base(inputs.txns, inputs.test_accounts, start, cfg.as_of)
    base = (base.withColumn("day", dates.day_of(F.col("created_at")))
            .withColumn("band", tiers.amount_band(amount(), cfg.band_edges)))
    partial = (base.groupBy("day", "week_start", "band", "entity_id")
               .agg(*core_partials(), F.count_if(rfi() | reject()).alias("actions")))
    return R.with_tier(partial, inputs.segments, fine=True)


def _since(shared: DataFrame, day) -> DataFrame:
    return shared.where(F.col("day") >= F.lit(day))


def weekly_core_from_shared(shared: DataFrame, cfg: ReportConfig) -> DataFrame:
    return weekly_core_from_partials(_since(shared, cfg.trailing_start))


def period_alert_trend_from_shared(shared: DataFrame, cfg: ReportConfig) -> DataFrame:
    period = dates.period_start(F.col("week_start"), cfg.period_anchor, cfg.period_days)
    return period_trend_from_partials(_since(shared, cfg.period_anchor).select(
        period.alias("period_start"), "tier", "txns", F.col("adj_alerts").alias("adj")))


def fraud_rate_trend_from_shared(shared: DataFrame, cfg: ReportConfig) -> DataFrame:
    return fraud_rate_from_partials(_since(shared, cfg.fraud_trend_start).select(
        "week_start", "tier", F.col("total_amt").alias("amt"), F.col("fraud_amt").alias("fraud")))


def amount_band_funnel_from_shared(shared: DataFrame, cfg: ReportConfig) -> DataFrame:
    return band_funnel_from_partials(_since(shared, cfg.quarter_start), [])
