"""Case-review and data-quality reports.

These explain the dashboard numbers: which entities and rules drive alerts,
how verification hits end, which stored rows repeat or disagree, and why a
transaction was or was not counted.  Each one reduces rows to its own key
(entity, rule, transaction id, week) with partial aggregation before any
join, so a hot key never travels as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig
from alertscope.functions import dates, tiers
from alertscope.functions.rules import listed_rules
from alertscope.operators.components import component_roots
from alertscope.operators.exclusion import distinct_test_accounts
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.schemas import TXN_RESULTS
from alertscope.sources.tables import MonitoringInputs


def _hits(inputs: MonitoringInputs, cfg: ReportConfig) -> DataFrame:
    return R.verification_hit_events(inputs.rule_results, inputs.rule_versions,
                                     cfg.trailing_start, cfg.as_of)


# --------------------------------------------------------------------------- rules

def single_rule_alerts(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Weekly alert counts per individual rule id of the trailing window.

    A rule combination 'R1, R2' counts once for R1 and once for R2; ``combos``
    counts the rows where the rule appeared together with another rule.
    """
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    split = (base.where(F.col("is_alert") & F.col("rule_ids").isNotNull())
             .select("week_start", "entity_id", "is_rfi", "is_reject", listed_rules(F.col("rule_ids")).alias("ids"))
             .select("*", F.explode("ids").alias("rule_id")))
    return (split.groupBy("week_start", "rule_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("is_rfi")).alias("rfis"),
                 F.count_if(F.col("is_reject")).alias("rejects"),
                 F.count_if(F.size("ids") > 1).alias("combos"),
                 F.count_distinct("entity_id").alias("clients")))


def transaction_outcomes(txns: DataFrame, ids: DataFrame) -> DataFrame:
    """Per transaction id in ``ids``: whether any stored row alerted, requested,
    rejected or was fraud, and its first creation time.  The ids are applied
    as a semi join before the aggregation, so only hit transactions are
    grouped."""
    return (txns.join(ids, "transaction_id", "left_semi")
            .groupBy("transaction_id")
            .agg(F.bool_or(F.coalesce(F.col("is_alert"), F.lit(False))).alias("alerted"),
                 F.bool_or(F.coalesce(F.col("is_rfi"), F.lit(False))).alias("rfi"),
                 F.bool_or(F.coalesce(F.col("is_reject"), F.lit(False))).alias("rejected"),
                 F.bool_or(F.coalesce(F.col("fraud_flag") == 1, F.lit(False))).alias("fraud"),
                 F.min("created_at").alias("first_created_at")))


def verification_rule_outcomes(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per verification rule: hit rows, distinct hit transactions, how many of
    them are stored, and how many of those alerted, requested, rejected or
    turned out to be fraud."""
    per_txn = (_hits(inputs, cfg).groupBy("rule_id", "transaction_id")
               .agg(F.count(F.lit(1)).alias("events")))
    ids = per_txn.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    joined = per_txn.join(transaction_outcomes(inputs.txns, ids), "transaction_id", "left")
    matched = F.col("first_created_at").isNotNull() | F.col("alerted").isNotNull()
    return (joined.groupBy("rule_id")
            .agg(F.sum("events").cast("bigint").alias("hit_events"),
                 F.count("transaction_id").alias("hit_txns"),
                 F.count_if(matched).alias("matched_txns"),
                 F.count_if(F.col("alerted")).alias("alerted"),
                 F.count_if(F.col("rfi")).alias("rfi"),
                 F.count_if(F.col("rejected")).alias("rejected"),
                 F.count_if(F.col("fraud")).alias("fraud")))


def hit_week_shift(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per log week: hits whose transaction was created in the same, an
    earlier or a later week, and orphan hits with no stored transaction."""
    hits = _hits(inputs, cfg).select(dates.week_start(F.col("logged_at")).alias("log_week"),
                                     "transaction_id")
    per_key = hits.groupBy("log_week", "transaction_id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_key.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    first = (inputs.txns.join(ids, "transaction_id", "left_semi")
             .groupBy("transaction_id").agg(F.min("created_at").alias("first_created_at")))
    joined = per_key.join(first, "transaction_id", "left")
    txn_week = dates.week_start(F.col("first_created_at"))
    log_week = F.col("log_week")
    n = F.col("n")

    def count_where(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return (joined.groupBy("log_week")
            .agg(F.sum(n).cast("bigint").alias("hits"),
                 count_where(F.col("first_created_at").isNull()).alias("orphans"),
                 count_where(txn_week == log_week).alias("same_week"),
                 count_where(txn_week < log_week).alias("earlier_week"),
                 count_where(txn_week > log_week).alias("later_week")))


# --------------------------------------------------------------------------- entities

def entity_alert_summary(inputs: MonitoringInputs, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Per entity totals of the trailing window; NULL entity_id is one row."""
    base = R.eligible_base(inputs.txns, inputs.test_accounts, cfg.trailing_start, cfg.as_of)
    per_entity = base.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(RP.alert()).alias("alerts"),
        F.count_if(RP.rfi()).alias("rfis"),
        F.count_if(RP.reject()).alias("rejects"),
        F.count_if(RP.adjusted_alert()).alias("adj_alerts"),
        F.count_if(RP.is_fraud()).alias("fraud_txns"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("total_amt"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))
    return R.with_tier(per_entity, inputs.segments).select(
        "entity_id", "tier", "txns", "alerts", "rfis", "rejects", "adj_alerts", "fraud_txns",
        "total_amt", "first_seen", "last_seen")


def entity_segment_conflicts(segments: DataFrame, txns: DataFrame) -> DataFrame:
    """Entities with more than one distinct segment text, the segment the
    reports use (the greatest) and the entity's stored transaction count."""
    seg = F.col("segment")
    conflicts = (segments.where(F.col("entity_id").isNotNull() & seg.isNotNull())
                 .groupBy("entity_id")
                 .agg(F.array_sort(F.collect_set(seg)).alias("segments"), F.max(seg).alias("chosen"))
                 .where(F.size("segments") > 1))
    counts = (txns.join(conflicts.select("entity_id"), "entity_id", "left_semi")
              .groupBy("entity_id").agg(F.count(F.lit(1)).alias("txns")))
    return (conflicts.join(counts, "entity_id", "left")
            .select("entity_id", "segments", "chosen",
                    tiers.classify_tier(F.col("chosen")).alias("chosen_tier"),
                    F.coalesce(F.col("txns"), F.lit(0)).cast("bigint").alias("txns")))


# --------------------------------------------------------------------------- rows

def duplicate_transaction_ids(txns: DataFrame) -> DataFrame:
    """Transaction ids stored more than once: copies, distinct versions (all
    columns, NULLs equal), distinct fraud labels and whether they disagree.

    Ids are counted first, so that only rows of repeated ids are shuffled
    whole.  These are reduced to distinct versions with their counts, so a
    transaction with very many identical copies costs one row per version in
    the last aggregation.
    """
    columns = [f.name for f in TXN_RESULTS.fields]
    repeated = (txns.groupBy(F.col("transaction_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    rows = txns.join(repeated, F.col("transaction_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    versions = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = (versions.groupBy("transaction_id")
              .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                   F.array_sort(F.collect_set("fraud_flag")).alias("fraud_flags")))
    return per_id.select("transaction_id", F.col("copies").cast("bigint").alias("copies"),
                         F.col("versions").cast("bigint").alias("versions"), "fraud_flags",
                         (F.size("fraud_flags") > 1).alias("conflicting"))


def eligibility_exclusions(txns: DataFrame, test_accounts: DataFrame,
                           cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Rows of the trailing window per week and the first reason each one was
    left out of the reports (or 'eligible')."""
    ids = distinct_test_accounts(test_accounts).withColumn("_test", F.lit(True))
    rows = (txns.where(dates.in_range(F.col("created_at"), cfg.trailing_start, cfg.as_of))
            .select("account_id", "txn_type", "amount_usd",
                    dates.week_start(F.col("created_at")).alias("week_start")))
    marked = rows.join(ids, "account_id", "left")
    reason = (F.when(~F.coalesce(F.col("txn_type").isin(*C.IN_SCOPE_TYPES), F.lit(False)), "out_of_scope_type")
              .when(F.col("amount_usd").isNull(), "null_amount")
              .when(F.col("_test").isNotNull(), "test_account")
              .when(F.col("account_id").isNull() & ids.exists(), "null_account")
              .otherwise("eligible"))
    return (marked.groupBy("week_start", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


# --------------------------------------------------------------------------- networks

ACCOUNT_MARK, ENTITY_MARK = "a:", "e:"


def linked_account_groups(txns: DataFrame) -> DataFrame:
    """Accounts tied together through shared client entities.

    Accounts and entities are the nodes of one graph (marked 'a:' and 'e:',
    so every component's smallest node is its smallest account), and each
    distinct (account, entity) pair is an edge.  Per account: the smallest
    account of its component and the component's account and entity counts.
    An account never seen with an entity is a group of its own.
    """
    pairs = (txns.where(F.col("account_id").isNotNull() & F.col("entity_id").isNotNull())
             .select(F.concat(F.lit(ACCOUNT_MARK), "account_id").alias("u"),
                     F.concat(F.lit(ENTITY_MARK), "entity_id").alias("v"))
             .distinct())
    roots = component_roots(pairs)
    sizes = roots.groupBy("root").agg(
        F.count_if(F.col("node").startswith(ACCOUNT_MARK)).alias("accounts"),
        F.count_if(F.col("node").startswith(ENTITY_MARK)).alias("entities"))
    accounts = (txns.where(F.col("account_id").isNotNull()).select("account_id").distinct()
                .withColumn("node", F.concat(F.lit(ACCOUNT_MARK), "account_id")))
    labelled = (accounts.join(roots, "node", "left")
                .withColumn("root", F.coalesce(F.col("root"), F.col("node"))))
    return (labelled.join(sizes, "root", "left")
            .select("account_id",
                    F.expr(f"substring(root, {len(ACCOUNT_MARK) + 1})").alias("group_id"),
                    F.coalesce(F.col("accounts"), F.lit(1)).cast("bigint").alias("accounts"),
                    F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities")))


# --------------------------------------------------------------------------- reference SQL


DUPLICATE_TRANSACTION_IDS_SQL = """
WITH per_id AS (
  SELECT transaction_id, count(*) AS copies,
         count(DISTINCT (account_id, entity_id, created_at, txn_type, amount_usd, is_alert, is_rfi,
                         is_reject, fraud_flag, rule_ids, rule_names)) AS versions,
         list_sort(list_distinct(list(fraud_flag) FILTER (WHERE fraud_flag IS NOT NULL))) AS fraud_flags
  FROM txn_results GROUP BY transaction_id HAVING count(*) > 1
)
SELECT transaction_id, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
       coalesce(fraud_flags, []) AS fraud_flags, len(coalesce(fraud_flags, [])) > 1 AS conflicting
FROM per_id"""
