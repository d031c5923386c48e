"""Shared domain relations: the populations that the reports are built on.

Three different populations feed the reports and must not be shared:

* eligible transactions (window, in-scope type, no test account, amount
  present) feed the weekly, trend and funnel reports and the transaction
  part of the rule statistics;
* verification hits are matched to transactions of any account and amount,
  filtered by type only for the weekly hit counts;
* the hit part of the rule statistics applies no transaction filter at all
  and keeps hits that match no transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.functions import dates, rules, tiers
from alertscope.operators.exclusion import distinct_test_accounts, exclude_accounts
from alertscope.operators.ranking import top_k_by_total
from alertscope.operators.versions import latest_per_key
from alertscope.sources.storage import ensure_checkpoint_dir

ELIGIBLE_COLUMNS = ("transaction_id", "account_id", "entity_id", "created_at", "txn_type",
                    "amount_usd", "is_alert", "is_rfi", "is_reject", "fraud_flag")


# --------------------------------------------------------------------------- dimensions

def test_account_set(test_accounts: DataFrame) -> DataFrame:
    """Distinct non-NULL test accounts that the reports exclude."""
    return distinct_test_accounts(test_accounts)


def entity_segment(segments: DataFrame) -> DataFrame:
    """One segment and tier per entity: the greatest non-NULL segment in
    binary order (so 'T3 SME' beats 'Enterprise'), text as stored."""
    seg = F.col("segment")
    return (segments.where(F.col("entity_id").isNotNull())
            .groupBy("entity_id")
            .agg(F.max(seg).alias("segment"), F.count(F.lit(1)).alias("segment_rows"))
            .select("entity_id", "segment",
                    tiers.classify_tier(seg).alias("tier"),
                    tiers.classify_tier_fine(seg).alias("fine_tier"),
                    "segment_rows"))


def segment_lookup(segments: DataFrame) -> DataFrame:
    """(entity_id, segment): the dimension side of every tier join."""
    return (segments.where(F.col("entity_id").isNotNull())
            .groupBy("entity_id").agg(F.max("segment").alias("segment")))


def with_tier(rows: DataFrame, segments: DataFrame, fine: bool = False) -> DataFrame:
    """Attach segment and tier by entity_id; unmatched and NULL entities get a
    NULL segment and tier OTH.

    The join is left to AQE: it broadcasts the lookup when it is small and
    otherwise sort-merges, splitting skewed entity partitions.
    """
    out = rows.join(segment_lookup(segments), "entity_id", "left")
    out = out.withColumn("tier", tiers.classify_tier(F.col("segment")))
    if fine:
        out = out.withColumn("fine_tier", tiers.classify_tier_fine(F.col("segment")))
    return out


# --------------------------------------------------------------------------- transactions

def in_scope(txns: DataFrame, start, end) -> DataFrame:
    """Transactions created in [start, end) of an in-scope type (exact text)."""
    return txns.where(dates.in_range(F.col("created_at"), start, end)
                      & F.col("txn_type").isin(*C.IN_SCOPE_TYPES))


def eligible_base(txns: DataFrame, test_accounts: DataFrame, start, end,
                  has_test_ids: bool | None = None) -> DataFrame:
    """Eligible rows with week_start, before the segment lookup.

    Range and type predicates reach the Parquet scan; repeated rows are kept.
    """
    rows = in_scope(txns, start, end).where(F.col("amount_usd").isNotNull())
    rows = exclude_accounts(rows, test_accounts, has_test_ids)
    return rows.withColumn("week_start", dates.week_start(F.col("created_at")))


def eligible_transactions(txns: DataFrame, test_accounts: DataFrame, segments: DataFrame,
                          start, end) -> DataFrame:
    """Eligible rows, one per kept row, tagged with week_start, segment and tier."""
    base = eligible_base(txns, test_accounts, start, end)
    return with_tier(base, segments).select(*ELIGIBLE_COLUMNS, "week_start", "segment", "tier")


# --------------------------------------------------------------------------- rules

def latest_rule_versions(rule_versions: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Newest active transaction-checkpoint version per (profile, rule), ties
    to the smallest actions text (NULL first), with its action types.

    ``before`` restricts the versions to those saved strictly earlier, before
    any other step, to see the rule set as it stood then.
    """
    rv = rule_versions
    if before is not None:
        rv = rv.where(F.col("created_at") < F.lit(before).cast("timestamp_ntz"))
    active = rv.where((F.col("checkpoint") == C.RULE_CHECKPOINT)
                      & (F.col("status") == C.RULE_ACTIVE_STATUS))
    latest = latest_per_key(active, ["profile_id", "rule_id"],
                            [F.col("created_at").desc(), F.col("actions").asc_nulls_first()])
    return latest.select("profile_id", "rule_id", "created_at", "actions",
                         rules.action_types(F.col("actions")).alias("action_types"))


def verification_rules(rule_versions: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Rule ids whose chosen version, in at least one profile, accepts, has
    another action, and has no three-factor action."""
    latest = latest_rule_versions(rule_versions, before)
    return (latest.where(rules.is_verification_action_set(F.col("action_types")))
            .select("rule_id").distinct())


# --------------------------------------------------------------------------- rule logs

def parse_rule_results(rule_results: DataFrame) -> DataFrame:
    """One typed row per element of ``results``, verdict decoded."""
    return rule_results.select("logged_at", F.inline(rules.result_rows(F.col("payload"))))


def unreadable_rule_results(rule_results: DataFrame) -> DataFrame:
    """Log rows whose payload is NULL or not one JSON object, set aside as they are."""
    payload = F.col("payload")
    return (rule_results.where(rules.parse_payload(payload).isNull())
            .select("logged_at", "payload"))


def verification_hit_events(rule_results: DataFrame, rule_versions: DataFrame, start, end,
                            verification: DataFrame | None = None) -> DataFrame:
    """Hits of verification rules logged in [start, end): one row per hit
    element.  The rule id is the one inside errMessage."""
    logs = rule_results.where(dates.in_range(F.col("logged_at"), start, end) & rules.may_have_hit(F.col("payload")))
    results = parse_rule_results(logs).where(F.col("is_hit"))
    rule_set = verification if verification is not None else verification_rules(rule_versions)
    hits = results.join(rule_set.withColumnRenamed("rule_id", "hit_rule_id"),
                        "hit_rule_id", "left_semi")
    return hits.select("logged_at", "transaction_id",
                       F.col("hit_rule_id").alias("rule_id"), "rule_name")


def transactions_among(txns: DataFrame, ids: DataFrame, start, end) -> DataFrame:
    """Rows created in [start, end) whose transaction_id is in ``ids``.

    Few transactions are ever hit, so reports on hits begin with this filter:
    what they group or join afterwards grows with the hits.
    """
    return (txns.where(dates.in_range(F.col("created_at"), start, end))
            .join(ids.select("transaction_id"), "transaction_id", "left_semi"))


def transaction_entities(txns: DataFrame, start, end) -> DataFrame:
    """(transaction_id, entity_id, copies) of transactions created in [start, end).

    Collapsing repeated rows before a hit is matched keeps a transaction with
    many stored copies from landing whole in one join task; ``copies`` keeps
    the row multiplicity that the statistics count.
    """
    return (txns.where(dates.in_range(F.col("created_at"), start, end))
            .groupBy("transaction_id", "entity_id")
            .agg(F.count(F.lit(1)).alias("copies")))


# --------------------------------------------------------------------------- rule events

RULE_EVENT_COLUMNS = ("week_start", "rule_id", "rule_name", "entity_id",
                      "alerts", "rfis", "rejects", "is_cv")


def alert_rule_events(eligible: DataFrame) -> DataFrame:
    """Eligible alerted rows with rule ids, keyed by their rule combination text."""
    return (eligible.where(F.col("is_alert") & F.col("rule_ids").isNotNull())
            .select("week_start",
                    F.col("rule_ids").alias("rule_id"),
                    F.col("rule_names").alias("rule_name"),
                    "entity_id",
                    F.lit(1).alias("alerts"),
                    F.when(F.col("is_rfi"), 1).otherwise(0).alias("rfis"),
                    F.when(F.col("is_reject"), 1).otherwise(0).alias("rejects"),
                    F.lit(0).alias("is_cv")))


def rule_events(txns: DataFrame, test_accounts: DataFrame, hits: DataFrame,
                start, end) -> DataFrame:
    """Row-level rule events: alerted eligible transactions plus verification
    hits, one hit row per matching transaction row (one with a NULL entity when
    none matches)."""
    eligible = eligible_base(txns, test_accounts, start, end)
    alerts = alert_rule_events(eligible)
    ensure_checkpoint_dir(txns.sparkSession)
    hits = hits.checkpoint()  # read three times below
    rows = transactions_among(txns, hits, start, end).select("transaction_id", "entity_id")
    # An inner join can be split on both sides if one transaction has very many rows; an outer join can't.
    matched = hits.join(rows, "transaction_id").unionByName(
        hits.join(rows, "transaction_id", "left_anti"), allowMissingColumns=True)
    hit_rows = (matched
                .select(dates.week_start(F.col("logged_at")).alias("week_start"),
                        "rule_id", "rule_name", "entity_id",
                        F.lit(1).alias("alerts"), F.lit(1).alias("rfis"),
                        F.lit(0).alias("rejects"), F.lit(1).alias("is_cv")))
    return alerts.select(*RULE_EVENT_COLUMNS).unionByName(hit_rows.select(*RULE_EVENT_COLUMNS))


def rule_weekly_stats(txns: DataFrame, test_accounts: DataFrame, hits: DataFrame,
                      start, end) -> DataFrame:
    """Per (week_start, rule_id): greatest name, summed alerts, RFIs and
    rejections, distinct clients, and whether any event was a verification hit.

    Equal to aggregating ``rule_events``, but each part is reduced to one row
    per (week, rule, entity) first, with hit rows weighted by the number of
    matching transaction copies, so no row multiplicity is ever materialised.
    """
    eligible = eligible_base(txns, test_accounts, start, end)
    ensure_checkpoint_dir(txns.sparkSession)
    hit_groups = hit_rule_partials(hits).checkpoint()  # read twice: to find the transactions and to weigh them
    hit_txns = transactions_among(txns, hit_groups, start, end)
    return rule_weekly_stats_from_parts(alert_rule_partials(eligible), hit_groups,
                                        transaction_entities(hit_txns, start, end))


def alert_rule_partials(eligible: DataFrame) -> DataFrame:
    """Alerted eligible rows with rule ids, per (week, rule combination, entity)."""
    return (eligible.where(F.col("is_alert") & F.col("rule_ids").isNotNull())
            .groupBy("week_start", F.col("rule_ids").alias("rule_id"), "entity_id")
            .agg(F.max("rule_names").alias("rule_name"),
                 F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("is_rfi")).alias("rfis"),
                 F.count_if(F.col("is_reject")).alias("rejects")))


def hit_rule_partials(hits: DataFrame) -> DataFrame:
    """Verification hits per (log week, rule, transaction)."""
    return (hits.groupBy(dates.week_start(F.col("logged_at")).alias("week_start"),
                         "rule_id", "transaction_id")
            .agg(F.max("rule_name").alias("rule_name"), F.count(F.lit(1)).alias("n_hits")))


def rule_weekly_stats_from_parts(alert_part: DataFrame, hit_groups: DataFrame,
                                 txn_entities: DataFrame) -> DataFrame:
    """Rule statistics from the alert partials, the hit partials and the
    (transaction_id, entity_id, copies) of the window's transactions."""
    events = rule_events_from_parts(alert_part, hit_groups, txn_entities)
    return (events.groupBy("week_start", "rule_id")
            .agg(F.max("rule_name").alias("rule_name"),
                 F.sum("alerts").cast("bigint").alias("alerts"),
                 F.sum("rfis").cast("bigint").alias("rfis"),
                 F.sum("rejects").cast("bigint").alias("rejects"),
                 F.count_distinct("entity_id").alias("clients"),
                 F.max("is_cv").cast("int").alias("is_cv")))


def rule_events_from_parts(alert_part: DataFrame, hit_groups: DataFrame,
                           txn_entities: DataFrame) -> DataFrame:
    """Rule events reduced to one row per (week, rule, entity) of each part,
    hit rows weighted by the number of matching transaction copies."""
    alert_part = alert_part.withColumn("is_cv", F.lit(0))
    weighted = (hit_groups.join(txn_entities, "transaction_id", "left")
                .withColumn("weight", F.col("n_hits") * F.coalesce(F.col("copies"), F.lit(1))))
    hit_part = (weighted.groupBy("week_start", "rule_id", "entity_id")
                .agg(F.max("rule_name").alias("rule_name"),
                     F.sum("weight").alias("alerts"),
                     F.sum("weight").alias("rfis"),
                     F.lit(0).cast("bigint").alias("rejects"),
                     F.lit(1).alias("is_cv")))
    cols = ["week_start", "rule_id", "entity_id", "rule_name", "alerts", "rfis", "rejects", "is_cv"]
    return alert_part.select(*cols).unionByName(hit_part.select(*cols))


def top_rules_by_week(stats: DataFrame, k: int) -> DataFrame:
    """Weekly rows of the k rules with the most alerts over the whole window.

    Both the ranking and the kept rows read the statistics, so they are
    checkpointed once to the shared checkpoint folder (one row per week and
    rule, small next to their inputs) instead of being computed twice.  The
    top set has at most k rows, so broadcasting it to the semi join is
    bounded by k regardless of data size.
    """
    ensure_checkpoint_dir(stats.sparkSession)
    stats = stats.checkpoint(eager=True)
    top = top_k_by_total(stats, "rule_id", "alerts", k)
    return stats.join(F.broadcast(top), "rule_id", "left_semi").select(
        "week_start", "rule_id", "rule_name", "alerts", "rfis", "rejects", "clients", "is_cv")


def hit_transactions(txns: DataFrame, hits: DataFrame, segments: DataFrame, start, end) -> DataFrame:
    """Distinct (week_start, segment, transaction_id) of in-window, in-scope
    transactions hit by a verification rule; test accounts and NULL amounts
    are kept.  The week is the transaction's."""
    keys = (transactions_among(in_scope(txns, start, end), hits, start, end)
            .select("transaction_id", "entity_id", dates.week_start(F.col("created_at")).alias("week_start")))
    return with_hit_tier(keys.distinct(), segments)


def hit_transactions_from(txn_keys: DataFrame, hit_ids: DataFrame, segments: DataFrame) -> DataFrame:
    """Tiered (week_start, segment, transaction_id) of the in-scope transaction
    keys whose id is among the hit ids."""
    return with_hit_tier(txn_keys.join(hit_ids, "transaction_id", "left_semi"), segments)


def with_hit_tier(hit_keys: DataFrame, segments: DataFrame) -> DataFrame:
    """Hit transactions with their entity's tier as ``segment``."""
    return with_tier(hit_keys, segments).select("week_start", F.col("tier").alias("segment"), "transaction_id")


# --------------------------------------------------------------------------- reference SQL

TEST_ACCOUNT_SET_SQL = "SELECT DISTINCT account_id FROM test_accounts WHERE account_id IS NOT NULL"
