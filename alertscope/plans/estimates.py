"""Approximate reports for windows too large for exact distinct counts and
sorts.

Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``),
which keeps exact coupon lists while a group is small and switches to an HLL
array as it grows, and quantiles use the Greenwald-Khanna summary
(``percentile_approx``).  Both are
partial aggregates of bounded size per group that merge map-side, so a hot
group never gathers its raw values in one task.  Heavy hitters come from a
frequent-items sketch (``approx_top_k``), which tracks a fixed number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.config import ReportConfig
from alertscope.functions import dates
from alertscope.plans import relations as R
from alertscope.sources.tables import MonitoringInputs

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error
# of about 0.8%, so estimates stay well inside a 5% bound; about 16 KB each.
HLL_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


# Accuracy of the quantile summaries: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Share of all alerts from which an entity is certain to be reported, and half of
# which it is certain not to be.
TOP_ENTITY_SHARE = 0.01
# Items that the frequent-items sketch tracks.  Its counts are at most 3.5 / 10000 of
# all rows too large.
TRACKED_ITEMS = 10_000


def approx_rule_clients(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Estimated distinct clients per (week, rule) of the rule statistics.

    The raw events go straight into the sketches.
    """
    start, end = cfg.trailing_start, cfg.as_of
    hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions, start, end)
    events = R.rule_events(inputs.txns, inputs.test_accounts, hits, start, end)
    return (events.groupBy("week_start", "rule_id")
            .agg(approx_distinct("entity_id").alias("clients_est")))


def approx_weekly_hit_transactions(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Estimated distinct verification-hit transactions per week and tier."""
    start, end = cfg.trailing_start, cfg.as_of
    hits = R.verification_hit_events(inputs.rule_results, inputs.rule_versions, start, end)
    rows = R.transactions_among(R.in_scope(inputs.txns, start, end), hits, start, end)
    matched = R.with_hit_tier(rows.withColumn("week_start", dates.week_start(F.col("created_at"))), inputs.segments)
    return (matched.groupBy("week_start", "segment")
            .agg(approx_distinct("transaction_id").alias("cv_hits_est")))


def approx_amount_quantiles(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Approximate median, 90th and 99th percentile of eligible amounts per
    week and tier, with the exact row count."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    tiered = R.with_tier(base.select("week_start", "entity_id", "amount_usd"), inputs.segments)
    q = F.percentile_approx(F.col("amount_usd").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (tiered.groupBy("week_start", "tier")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("week_start", "tier", "n",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_entities(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(),
                        share: float = TOP_ENTITY_SHARE) -> DataFrame:
    """Entities with a large share of the window's alerts, found in one pass.

    Every entity with at least ``share`` of the alerts is there, and none with less
    than half of it.  Their total is exact, and so is the bound on what the sketch
    gets wrong, so the cut lies halfway between the two.
    """
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    alerts = base.where(F.col("is_alert") & F.col("entity_id").isNotNull())
    top = F.expr(f"approx_top_k(entity_id, {int(2 / share)}, {TRACKED_ITEMS})")
    return (alerts.agg(F.count("*").alias("total"), top.alias("top")).select("total", F.inline("top"))
            .where(F.col("count") >= 0.75 * share * F.col("total"))
            .select(F.col("item").alias("entity_id"), F.col("count").alias("alerts_est"), (F.col("count") / F.col("total")).alias("share")))
