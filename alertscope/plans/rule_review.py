"""What each rule adds: its saved versions, its overlap with others, and its logs.

These reports support changes to the rule set.  They split the rule list of a
transaction, but count whole lists and time slots first, so what is split or
compared afterwards grows with the rules, not with the transactions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig, week_monday
from alertscope.functions import dates
from alertscope.functions.rules import listed_rules
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.storage import ensure_checkpoint_dir
from alertscope.sources.tables import MonitoringInputs

OUTCOMES = ("alerts", "rfis", "rejects", "fraud_txns")


def saved_versions(rule_versions: DataFrame) -> DataFrame:
    """Distinct active transaction-checkpoint versions: profile_id, rule_id, created_at."""
    return (rule_versions.where((F.col("checkpoint") == C.RULE_CHECKPOINT) & (F.col("status") == C.RULE_ACTIVE_STATUS))
            .select("profile_id", "rule_id", "created_at").distinct())


def with_slot(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Add day and place, the number of ``moments`` on that day before the row's created_at.

    Rows created between two neighbouring moments share a slot of each day, so
    they can be counted together before they are held against the moments.
    """
    by_day = (moments.select(dates.day_of(F.col("created_at")).alias("day"), "created_at").distinct()
              .groupBy("day").agg(F.collect_list("created_at").alias("moments")))
    earlier = F.size(F.filter("moments", lambda m: m < F.col("created_at")))
    return (rows.withColumn("day", dates.day_of(F.col("created_at"))).join(by_day, "day", "left")
            .withColumn("place", F.when(F.col("moments").isNull(), 0).otherwise(earlier)).drop("moments"))


def counts_until(counts: DataFrame, moments: DataFrame, keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    """keys, created_at and, per measure, the sums up to that moment and over all time.

    ``counts`` has keys, day, place and the measures; ``moments`` has keys and created_at.
    A moment stands between the slot that ends with it and the next one.
    """
    marks = with_slot(moments, moments if not keys else moments.select("created_at")).withColumn("after", F.lit(1))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("day", "place", "after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = counts.withColumn("after", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    return (both.select(*keys, "created_at", *[total(m, ordered).alias(m) for m in measures], *[total(m, group).alias(f"all_{m}") for m in measures])
            .where("created_at is not null"))


def rule_version_impact(inputs: MonitoringInputs) -> DataFrame:
    """Transactions and alerts while each saved version of a rule was in force.

    A version is in force from its created_at, exclusive, to that of the next
    version of the same profile and rule, inclusive.  Transactions are counted by
    time slot, and a version's numbers are the difference of two running counts.
    """
    versions = saved_versions(inputs.rule_versions)
    moments = versions.select("created_at").distinct()
    rows = with_slot(R.eligible_base(inputs.txns, inputs.test_accounts, None, None), moments)
    txns = rows.groupBy("day", "place").agg(F.count("*").alias("txns"))
    lists = (rows.where(F.col("is_alert") & F.col("rule_ids").isNotNull()).groupBy("day", "place", "rule_ids")
             .agg(F.count("*").alias("alerts"), F.count_if(F.col("is_rfi")).alias("rfis"),
                  F.count_if(F.col("is_reject")).alias("rejects"), F.count_if(RP.is_fraud()).alias("fraud_txns")))
    alerts = (lists.withColumn("rule_id", F.explode(listed_rules(F.col("rule_ids")))).groupBy("rule_id", "day", "place")
              .agg(*[F.sum(m).alias(m) for m in OUTCOMES]))
    measures = ("txns", *OUTCOMES)
    until = (versions.join(counts_until(txns, moments, [], ("txns",)), "created_at")
             .join(counts_until(alerts, versions.select("rule_id", "created_at").distinct(), ["rule_id"], OUTCOMES), ["rule_id", "created_at"]))
    history = Window.partitionBy("profile_id", "rule_id").orderBy("created_at")
    during = lambda m: (F.coalesce(F.lead(m).over(history), F.col(f"all_{m}")) - F.col(m)).cast("bigint").alias(m)
    return (until.select("profile_id", "rule_id", "created_at", F.lead("created_at").over(history).alias("replaced_at"), *map(during, measures))
            .withColumn("alert_pct", F.when(F.col("txns") > 0, 100 * F.col("alerts") / F.col("txns"))))


def rule_overlap(inputs: MonitoringInputs) -> DataFrame:
    """Pairs of rules that are listed on the same alerts, and the share of each one's alerts that have both."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, None, None)
    lists = (base.where(F.col("is_alert") & F.col("rule_ids").isNotNull()).groupBy("rule_ids").agg(F.count("*").alias("n"))
             .groupBy(F.array_sort(listed_rules(F.col("rule_ids"))).alias("rules")).agg(F.sum("n").alias("n")))
    single = lists.select(F.explode("rules").alias("rule"), "n").groupBy("rule").agg(F.sum("n").alias("alerts"))
    pairs = (lists.select("rules", "n", F.posexplode("rules").alias("at", "rule_a"))
             .select("rule_a", F.explode(F.slice("rules", F.col("at") + 2, F.size("rules"))).alias("rule_b"), "n")
             .groupBy("rule_a", "rule_b").agg(F.sum("n").alias("both")))
    of = lambda side: single.select(F.col("rule").alias(f"rule_{side}"), F.col("alerts").alias(f"{side}_alerts"))
    return (pairs.join(of("a"), "rule_a").join(of("b"), "rule_b")
            .select("rule_a", "rule_b", "both", "a_alerts", "b_alerts",
                    (F.col("both") / F.col("a_alerts")).alias("a_covered"), (F.col("both") / F.col("b_alerts")).alias("b_covered")))


def rule_source_reconciliation(txns: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Rules listed on transactions against hits in the rule logs, with a reason for each gap.

    Both sides are reduced to one set of rules for each transaction, and the sets
    meet in one join.  Of the rules only listed, ``unlogged`` counts those whose
    transaction has no log and ``not_hit`` the others; of those only hit, ``orphans``
    counts those whose transaction is not stored and ``not_listed`` the others.
    """
    lists = F.transform(F.collect_set("rule_ids"), listed_rules)
    listed = (txns.where("transaction_id is not null").groupBy("transaction_id")
              .agg(F.array_distinct(F.flatten(lists)).alias("listed")))
    hit = (R.parse_rule_results(rule_results).where("transaction_id is not null").groupBy("transaction_id")
           .agg(F.collect_set(F.when(F.col("is_hit"), F.col("hit_rule_id"))).alias("hit")))
    none = F.array().cast("array<string>")
    a, b = F.coalesce("listed", none), F.coalesce("hit", none)
    kinds = {"in_both": F.array_intersect(a, b),
             "unlogged": F.when(F.col("hit").isNull(), a), "not_hit": F.when(F.col("hit").isNotNull(), F.array_except(a, b)),
             "orphans": F.when(F.col("listed").isNull(), b), "not_listed": F.when(F.col("listed").isNotNull(), F.array_except(b, a))}
    tagged = lambda kind: F.transform(F.coalesce(kinds[kind], none), lambda r: F.struct(r.alias("rule_id"), F.lit(kind).alias("kind")))
    return (listed.join(hit, "transaction_id", "full").select(F.inline(F.concat(*map(tagged, kinds))))
            .groupBy("rule_id").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]))


def alert_lists(inputs: MonitoringInputs, *keys: str, end: dt.date | None = None) -> DataFrame:
    """Eligible alerts with a rule list, counted by ``keys`` and list: rules, alerts, rfis, rejects, fraud_txns and last_alert."""
    alerts = R.eligible_base(inputs.txns, inputs.test_accounts, None, end).where(F.col("is_alert") & F.col("rule_ids").isNotNull())
    return (alerts.groupBy(*keys, "rule_ids")
            .agg(F.count("*").alias("alerts"), F.count_if(RP.rfi()).alias("rfis"), F.count_if(RP.reject()).alias("rejects"),
                 F.count_if(RP.is_fraud()).alias("fraud_txns"), F.max("created_at").alias("last_alert"))
            .withColumn("rules", listed_rules(F.col("rule_ids"))).drop("rule_ids"))


def rule_retirement_review(inputs: MonitoringInputs) -> DataFrame:
    """What would be lost without a rule: the alerts, rejections and fraud that it alone raised.

    Covers every rule that an alert lists or that is active now, fired or not.
    """
    sole = {"sole_alerts": "alerts", "sole_rfis": "rfis", "sole_rejects": "rejects", "sole_fraud": "fraud_txns"}
    fired = (alert_lists(inputs).withColumn("alone", F.size("rules") == 1).withColumn("rule_id", F.explode("rules")).groupBy("rule_id")
             .agg(F.sum("alerts").alias("alerts"), F.sum("fraud_txns").alias("fraud_txns"),
                  *[F.sum(F.when(F.col("alone"), F.col(of))).alias(name) for name, of in sole.items()], F.max("last_alert").alias("last_alert")))
    active = R.latest_rule_versions(inputs.rule_versions).select("rule_id").distinct().withColumn("active", F.lit(True))
    return (fired.join(active, "rule_id", "full").na.fill(0).na.fill(False)
            .select("rule_id", "active", "alerts", "fraud_txns", *sole, "last_alert"))


def rule_volume_shifts(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig(), weeks: int = 12) -> DataFrame:
    """Each rule's weekly alerts against the mean of the ``weeks`` before, for every complete week with that much history.

    ``score`` is the difference in units of the square root of the mean (1 at
    least), as chance alone would spread it.
    """
    end = week_monday(cfg.as_of)
    lists = alert_lists(inputs, "week_start", end=end)
    counts = lists.withColumn("rule_id", F.explode("rules")).groupBy("rule_id", "week_start").agg(F.sum("alerts").alias("alerts"))
    calendar = F.sequence(lists.agg(F.min("week_start")).scalar(), F.lit(end - dt.timedelta(days=7)), F.expr("interval 7 days"))
    history = Window.partitionBy("rule_id").orderBy("week_start")
    return (counts.select("rule_id").distinct().withColumn("week_start", F.explode(calendar))
            .join(counts, ["rule_id", "week_start"], "left").na.fill(0, ["alerts"])
            .withColumn("expected", F.sum("alerts").over(history.rowsBetween(-weeks, -1)) / F.lit(float(weeks)))
            .withColumn("week", F.row_number().over(history)).where(F.col("week") > weeks)
            .select("week_start", "rule_id", "alerts", "expected",
                    ((F.col("alerts") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))).alias("score")))


def rule_fraud_coverage(inputs: MonitoringInputs, at_once: int = 12) -> DataFrame:
    """Rules in the order in which each adds most confirmed fraud to the rules before it.

    Each pass takes the ``at_once`` rules with most uncovered fraud and counts the
    alerts by which of these rules they list, 2**at_once groups at most.  From
    these groups several rules can be placed, until one outside might add more.
    """
    spark = inputs.txns.sparkSession
    ensure_checkpoint_dir(spark)
    left = alert_lists(inputs).groupBy(F.array_sort("rules").alias("rules")).agg(F.sum("alerts").alias("alerts"), F.sum("fraud_txns").alias("fraud"))
    left = left.where(F.size("rules") > 0).checkpoint()  # read in every pass
    placed, total, covered = [], None, 0
    while True:
        best = (left.where("fraud > 0").select(F.explode("rules").alias("rule"), "fraud").groupBy("rule").agg(F.sum("fraud").alias("fraud"))
                .orderBy(F.desc("fraud"), "rule").limit(at_once + 1).collect())
        if not best:
            break
        near, outside = {r.rule for r in best[:at_once]}, best[at_once].fraud if len(best) > at_once else 0
        listed = F.array_intersect("rules", F.array(*map(F.lit, sorted(near))))
        groups = left.groupBy(listed.alias("rules")).agg(F.sum("alerts").alias("alerts"), F.sum("fraud").alias("fraud")).collect()
        total = total or sum(g.fraud for g in groups)
        before = len(placed)
        while near:
            adds = {rule: sum(g.fraud for g in groups if rule in g.rules) for rule in near}
            rule = min(near, key=lambda r: (-adds[r], r))
            if not adds[rule] or len(placed) > before and adds[rule] <= outside:
                break
            covered += adds[rule]
            placed.append((len(placed) + 1, rule, adds[rule], sum(g.alerts for g in groups if rule in g.rules), covered / total))
            groups = [g for g in groups if rule not in g.rules]
            near.remove(rule)
        left = left.where(~F.arrays_overlap("rules", F.array(*[F.lit(p[1]) for p in placed[before:]])))
    return spark.createDataFrame(placed, "position int, rule_id string, new_fraud bigint, new_alerts bigint, fraud_share double")
