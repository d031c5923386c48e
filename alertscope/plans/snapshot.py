"""Dashboard snapshots: from report views to ``(section, row_key, row_json)``
rows, carrying the hand-curated sections forward, diffing two snapshots and
summarising one.

``row_key`` sorts, as text, in the section's display order; ``row_json`` is a
JSON object whose keys are the view's columns, with dates as ISO text and
NULLs written as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.plans import views as V
from alertscope.sources.snapshots import SNAPSHOT_COLUMNS
from alertscope.sources.storage import ensure_checkpoint_dir
from alertscope.sources.tables import MonitoringInputs

JSON_OPTIONS = {"ignoreNullFields": "false"}
# Largest alert count that the descending top-rules key can order.
_DESC_BASE = 10 ** 18


class RefreshError(RuntimeError):
    """A refresh that must not produce or publish a snapshot."""


def row_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def iso(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd")


def section_rows(section: str, view: DataFrame, key: Column) -> DataFrame:
    return view.select(F.lit(section).alias("section"), key.alias("row_key"),
                       row_json(view).alias("row_json"))


def top_rules_key() -> Column:
    """Week ascending, then alerts descending, then rule id: unique per row."""
    inverted = F.lpad((F.lit(_DESC_BASE) - F.col("alerts")).cast("string"), 19, "0")
    return F.concat_ws("|", iso("week_start"), inverted, F.col("rule_id"))


@dataclass
class DashboardViews:
    """The computed views of one refresh."""

    period_trend: DataFrame
    weekly_alert: DataFrame
    weekly_segment: DataFrame | None
    weekly_rfi: DataFrame | None
    weekly_fraud: DataFrame | None
    fraud_trend: DataFrame
    top_rules: DataFrame
    amount_band: DataFrame | None


@dataclass
class ReportSet:
    """The six reports of one refresh, each computed once and cached (they are
    small: weeks x tiers, rules x weeks, labels x bands)."""

    weekly_core: DataFrame
    weekly_hits: DataFrame
    top_rules: DataFrame
    period_trend: DataFrame
    fraud_trend: DataFrame
    funnel: DataFrame

    def release(self) -> None:
        for df in (self.weekly_core, self.weekly_hits, self.top_rules,
                   self.period_trend, self.fraud_trend, self.funnel):
            df.unpersist()


def compute_reports(inputs: MonitoringInputs, cfg: ReportConfig) -> ReportSet:
    """The six reports of a refresh.  The four additive reports come from one
    shared partial aggregate and the two rule reports from one set of parsed
    hits; both are checkpointed to the shared checkpoint folder, so their
    lineage (the scans of transactions and logs) is cut and a lost executor
    does not recompute them."""
    ensure_checkpoint_dir(inputs.txns.sparkSession)
    shared = RP.shared_partials(inputs, cfg).checkpoint(eager=True)
    # The rule logs are parsed once; both rule reports use the same hits.
    hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions,
                                     cfg.trailing_start, cfg.as_of).checkpoint(eager=True)
    return ReportSet(
        weekly_core=RP.weekly_core_from_shared(shared, cfg).cache(),
        weekly_hits=RP.weekly_verification_hits(inputs, cfg, hits).cache(),
        top_rules=RP.top_rules_by_week(inputs, cfg, hits).cache(),
        period_trend=RP.period_alert_trend_from_shared(shared, cfg).cache(),
        fraud_trend=RP.fraud_rate_trend_from_shared(shared, cfg).cache(),
        funnel=RP.amount_band_funnel_from_shared(shared, cfg).cache())


def build_views(reports: ReportSet, cfg: ReportConfig) -> DashboardViews:
    return DashboardViews(
        period_trend=V.view_period_trend(reports.period_trend),
        weekly_alert=V.view_weekly_alert(reports.weekly_core),
        weekly_segment=V.view_weekly_segment(reports.weekly_core, reports.weekly_hits),
        weekly_rfi=V.view_weekly_rfi(reports.weekly_core, reports.weekly_hits),
        weekly_fraud=V.view_weekly_fraud(reports.weekly_core),
        fraud_trend=V.view_fraud_trend(reports.fraud_trend),
        top_rules=V.view_top_rules(reports.top_rules),
        amount_band=V.view_amount_band(reports.funnel, cfg.as_of))


def stamp_rows(spark, as_of) -> DataFrame:
    return spark.range(1).select(
        F.lit(C.STAMP_SECTION).alias("section"), F.lit("0").alias("row_key"),
        F.to_json(F.struct(F.lit(as_of.isoformat()).alias("lastUpdated"))).alias("row_json"))


def snapshot_rows(views: DashboardViews, as_of, spark) -> DataFrame:
    """The computed sections and the date stamp.  The computed weekly fraud
    view is not written: the curated weekly fraud section replaces it."""
    parts = [
        section_rows("period_trend", views.period_trend, iso("period_start")),
        section_rows("weekly_alert", views.weekly_alert, iso("week_start")),
        section_rows("weekly_segment", views.weekly_segment, iso("week_start")),
        section_rows("weekly_rfi", views.weekly_rfi, iso("week_start")),
        section_rows("fraud_trend", views.fraud_trend, iso("week_start")),
        section_rows("top_rules", views.top_rules, top_rules_key()),
        section_rows("amount_band", views.amount_band, F.lit("0")),
        stamp_rows(spark, as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise RefreshError(f"{what} is empty; no snapshot is written")


# --------------------------------------------------------------------------- previous snapshot

def previous_snapshot(published: DataFrame, as_of) -> DataFrame:
    """Rows of the latest publication strictly before ``as_of``."""
    earlier = published.where(F.col("published_on") < F.lit(as_of))
    latest = earlier.agg(F.max("published_on")).scalar()
    return earlier.where(F.col("published_on") == latest).select(*SNAPSHOT_COLUMNS)


def carry_forward(fresh: DataFrame, previous: DataFrame,
                  curated=C.CURATED_SECTIONS) -> DataFrame:
    """Fresh rows of computed sections plus the previous snapshot's curated
    sections, byte for byte.  Fails when the previous snapshot has no targets."""
    if previous.where(F.col("section") == "targets").isEmpty():
        raise RefreshError("the previous snapshot has no targets section")
    section = F.col("section")
    return (fresh.where(~section.isin(*curated)).select(*SNAPSHOT_COLUMNS)
            .unionByName(previous.where(section.isin(*curated)).select(*SNAPSHOT_COLUMNS)))


# --------------------------------------------------------------------------- diff and summary

def snapshot_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Multiset difference both ways, ignoring the date stamp."""
    keep = F.col("section") != C.STAMP_SECTION
    n = new.where(keep).select(*SNAPSHOT_COLUMNS)
    o = old.where(keep).select(*SNAPSHOT_COLUMNS)
    added = n.exceptAll(o).select(F.lit("added").alias("change"), *SNAPSHOT_COLUMNS)
    removed = o.exceptAll(n).select(F.lit("removed").alias("change"), *SNAPSHOT_COLUMNS)
    return added.unionByName(removed)


def latest_two_publications(published: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(newest, next newest) publication of a published_sections table."""
    newest = published.agg(F.max("published_on")).scalar()
    before = published.where(F.col("published_on") < newest).agg(F.max("published_on")).scalar()
    return (published.where(F.col("published_on") == newest).select(*SNAPSHOT_COLUMNS),
            published.where(F.col("published_on") == before).select(*SNAPSHOT_COLUMNS))


def summary_views(inputs: MonitoringInputs, cfg: ReportConfig) -> DashboardViews:
    """Only the four views that the summary counts.  The three additive ones
    share one partial aggregate; within the single summary query Spark reuses
    its exchange, so the transactions are scanned once."""
    shared = RP.shared_partials(inputs, cfg)
    return DashboardViews(
        period_trend=V.view_period_trend(RP.period_alert_trend_from_shared(shared, cfg)),
        weekly_alert=V.view_weekly_alert(RP.weekly_core_from_shared(shared, cfg)),
        weekly_segment=None, weekly_rfi=None, weekly_fraud=None,
        fraud_trend=V.view_fraud_trend(RP.fraud_rate_trend_from_shared(shared, cfg)),
        top_rules=V.view_top_rules(RP.top_rules_by_week(inputs, cfg)),
        amount_band=None)


def snapshot_summary(views: DashboardViews) -> DataFrame:
    """One row of counts and the week range, from one stacked aggregation."""
    null_date = F.lit(None).cast("date")
    null_rule = F.lit(None).cast("string")
    stacked = (views.weekly_alert.select(F.lit("weeks").alias("src"), "week_start", null_rule.alias("rule_id"))
               .unionByName(views.period_trend.select(F.lit("periods").alias("src"),
                                                      null_date.alias("week_start"), null_rule.alias("rule_id")))
               .unionByName(views.top_rules.select(F.lit("top").alias("src"),
                                                   null_date.alias("week_start"), "rule_id"))
               .unionByName(views.fraud_trend.select(F.lit("fraud").alias("src"),
                                                     null_date.alias("week_start"), null_rule.alias("rule_id"))))
    src = F.col("src")
    return stacked.agg(
        F.count_if(src == "weeks").alias("weeks"),
        F.count_if(src == "periods").alias("periods"),
        F.count_if(src == "top").alias("top_rule_rows"),
        F.count_if(src == "fraud").alias("fraud_weeks"),
        F.min(F.when(src == "weeks", F.col("week_start"))).alias("first_week"),
        F.max(F.when(src == "weeks", F.col("week_start"))).alias("last_week"),
        F.count_distinct(F.when(src == "top", F.col("rule_id"))).alias("rules"))


SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT max(published_on) AS newest FROM published_sections),
p AS (SELECT max(published_on) AS before FROM published_sections, d WHERE published_on < d.newest),
n AS (SELECT section, row_key, row_json FROM published_sections, d
      WHERE published_on = d.newest AND section <> 'last_updated'),
o AS (SELECT section, row_key, row_json FROM published_sections, p
      WHERE published_on = p.before AND section <> 'last_updated')
SELECT 'added' AS change, * FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
"""
