"""Dashboard views: report rows reshaped into what the dashboard shows.

Reports give NULL for an undefined rate; views show 0 instead.  Week and
period labels carry no year, so every view keeps its date column to sort and
join on.  All reshaping is conditional aggregation over the (small) report
results; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.functions.dates import quarter_label, week_label
from alertscope.functions.rates import pct_or_zero, zero_if_null
from alertscope.functions.tiers import band_position
from alertscope.operators.ranking import display_position
from alertscope.plans import reports as RP

TIER_PREFIXES = (("", C.SEGMENT_ALL), ("ent_", C.TIER_ENT_T1), ("sme_", C.TIER_T24))


def _pick(segment: str, measure: str):
    """The measure of one segment's row within a week group."""
    return F.max(F.when(F.col("segment") == segment, F.col(measure)))


def _core_wide(core: DataFrame, measures) -> DataFrame:
    """One row per week with <prefix><measure> columns, missing as 0."""
    aggs = [zero_if_null(_pick(seg, m)).cast("bigint").alias(f"{p or 'all_'}{m}")
            for p, seg in TIER_PREFIXES for m in measures]
    return core.groupBy("week_start").agg(*aggs)


def view_weekly_alert(core: DataFrame) -> DataFrame:
    w = _core_wide(core, ("txns", "adj_alerts", "rejects", "reject_amt"))
    c = F.col
    return w.select(
        "week_start", week_label(c("week_start")).alias("week"),
        pct_or_zero("all_adj_alerts", "all_txns", 3).alias("overall"),
        pct_or_zero("ent_adj_alerts", "ent_txns", 3).alias("enterprise"),
        pct_or_zero("sme_adj_alerts", "sme_txns", 3).alias("sme"),
        c("all_txns").alias("txns"), c("all_adj_alerts").alias("alerts"),
        c("all_rejects").alias("rejects"), c("all_reject_amt").alias("reject_amt"))


def _hits_wide(hits: DataFrame) -> DataFrame:
    seg = F.col("segment")
    return hits.groupBy("week_start").agg(
        F.sum(F.when(seg == C.TIER_ENT_T1, F.col("cv_hits"))).alias("ent_cv_hits"),
        F.sum(F.when(seg == C.TIER_T24, F.col("cv_hits"))).alias("sme_cv_hits"),
        F.sum("cv_hits").alias("all_cv_hits"))


def view_weekly_segment(core: DataFrame, hits: DataFrame) -> DataFrame:
    """Weeks of the core report only; hit weeks absent from it are dropped."""
    w = _core_wide(core, ("txns", "alerts", "rfis", "rejects", "reject_amt"))
    j = w.join(_hits_wide(hits), "week_start", "left")
    cols = ["week_start", week_label(F.col("week_start")).alias("week")]
    for p in ("ent_", "sme_"):
        cols += [F.col(f"{p}{m}") for m in ("txns", "alerts", "rfis", "rejects", "reject_amt")]
        cols += [F.col(f"{p}rfis").alias(f"{p}ops_rfis"),
                 zero_if_null(F.col(f"{p}cv_hits")).cast("bigint").alias(f"{p}cv_hits")]
    return j.select(*cols)


def view_weekly_rfi(core: DataFrame, hits: DataFrame) -> DataFrame:
    """Raw alerts and RFIs of ALL, with verification hits of every tier, OTH included."""
    w = _core_wide(core, ("alerts", "rfis"))
    j = w.join(_hits_wide(hits), "week_start", "left")
    c = F.col
    return j.select(
        "week_start", week_label(c("week_start")).alias("week"),
        c("all_alerts").alias("alerts"), c("all_rfis").alias("rfis"),
        pct_or_zero("all_rfis", "all_alerts", 1).alias("rfi_rate"),
        c("all_rfis").alias("ops_rfis"),
        zero_if_null(c("all_cv_hits")).cast("bigint").alias("cv_hits"))


def view_weekly_fraud(core: DataFrame) -> DataFrame:
    """Fraud amount, screened amount (all in-scope types, despite the name) and
    fraud rate from the rounded whole-dollar amounts."""
    w = _core_wide(core, ("fraud_amt", "total_amt"))
    cols = ["week_start", week_label(F.col("week_start")).alias("week")]
    for p, _ in TIER_PREFIXES:
        src = p or "all_"
        cols += [F.col(f"{src}fraud_amt").alias(f"{p}fraud_amt"),
                 F.col(f"{src}total_amt").alias(f"{p}deposit_usd"),
                 pct_or_zero(f"{src}fraud_amt", f"{src}total_amt", 4).alias(f"{p}fraud_rate")]
    return w.select(*cols)


def view_period_trend(trend: DataFrame) -> DataFrame:
    z = F.lit(0.0)
    return trend.select(
        "period_start", week_label(F.col("period_start")).alias("period"),
        F.coalesce("overall", z).alias("overall"), F.coalesce("sme", z).alias("sme"),
        F.coalesce("enterprise", z).alias("enterprise"), F.col("txns"))


def view_fraud_trend(trend: DataFrame) -> DataFrame:
    z = F.lit(0.0)
    return trend.select(
        "week_start", week_label(F.col("week_start")).alias("week"),
        *[F.coalesce(c, z).alias(c) for c in ("fraud_rate", "ent_fraud_rate", "sme_fraud_rate")])


def view_top_rules(top: DataFrame) -> DataFrame:
    """Busiest rules per week; display order is week ascending, alerts descending."""
    return top.select(
        "week_start", week_label(F.col("week_start")).alias("week"), "rule_id", "rule_name",
        *[zero_if_null(F.col(c)).cast("bigint").alias(c) for c in ("alerts", "rfis", "rejects", "clients")],
        F.coalesce(F.col("is_cv") == 1, F.lit(False)).alias("cv"))


FUNNEL_VIEW_MEASURES = ("txns", "alerts", "rfis", "rejects", "alert_pct", "rfi_pct",
                        "alert_to_rfi", "rfi_to_reject", "alert_to_reject", "alert_to_action")


def view_amount_band(funnel: DataFrame, as_of) -> DataFrame:
    """One row: the quarter label and, per customer group in display order,
    its band rows in ascending band order with the subtotal last.

    The funnel has at most (groups x bands) rows -- a bound set by the
    configuration, not by the data -- so nesting it into one row is safe.
    """
    order = [label for label, _ in C.FUNNEL_LABELS]
    rows = (funnel
            .withColumn("_seg_pos", display_position(F.col("seg_label"), order))
            .withColumn("_band_pos", band_position(F.col("band")))
            .where((F.col("_seg_pos") > 0) & (F.col("_band_pos") > 0)))
    measures = [zero_if_null(F.col(m)).alias(m) if m in ("txns", "alerts", "rfis", "rejects")
                else F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in FUNNEL_VIEW_MEASURES]
    per_segment = (rows.groupBy("_seg_pos", "seg_label")
                   .agg(F.sort_array(F.collect_list(F.struct(F.col("_band_pos"), F.col("band"), *measures)))
                        .alias("_rows")))
    per_segment = per_segment.select(
        "_seg_pos",
        F.struct(F.col("seg_label").alias("name"),
                 F.transform("_rows", lambda r: r.dropFields("_band_pos")).alias("rows")).alias("seg"))
    nested = per_segment.agg(F.sort_array(F.collect_list(F.struct("_seg_pos", "seg"))).alias("_segs"))
    return nested.select(F.lit(quarter_label(as_of)).alias("period"),
                         F.transform("_segs", lambda s: s.getField("seg")).alias("segments"))


def view_amount_band_flat(funnel: DataFrame) -> DataFrame:
    """The nested amount band view as flat rows with their display positions."""
    order = [label for label, _ in C.FUNNEL_LABELS]
    rows = (funnel
            .withColumn("segment_position", display_position(F.col("seg_label"), order))
            .withColumn("band_position", band_position(F.col("band")))
            .where((F.col("segment_position") > 0) & (F.col("band_position") > 0)))
    measures = [zero_if_null(F.col(m)).cast("bigint").alias(m) if m in ("txns", "alerts", "rfis", "rejects")
                else F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in FUNNEL_VIEW_MEASURES]
    return rows.select("segment_position", F.col("seg_label").alias("name"), "band_position", "band", *measures)
