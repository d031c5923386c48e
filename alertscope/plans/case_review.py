"""Material for the people who review alerts, and for finding what was missed.

All reports here read the whole history of eligible transactions.  One client
may hold a large share of them, so nothing sorts or collects a client's rows in
one place: alerts are summed by short stretches of time before they are joined
into cases, and trailing totals are put together from pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.functions import dates, rules, tiers
from alertscope.operators.trailing import latest_before, trailing_totals
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources.storage import ensure_checkpoint_dir
from alertscope.sources.tables import MonitoringInputs

HOUR = 3_600_000_000  # microseconds
HISTORY_DAYS = 28
MONEY = "decimal(38,2)"


def _eligible(inputs: MonitoringInputs) -> DataFrame:
    return R.eligible_base(inputs.txns, inputs.test_accounts, None, None)


def alert_cases(inputs: MonitoringInputs, gap_days: int = 7) -> DataFrame:
    """Each client's alerts grouped into cases, which end when ``gap_days`` pass without an alert.

    Alerts within one stretch of ``gap_days`` calendar days always share a case.
    They are summed by stretch and account first; the search for gaps then sees
    one row per client and stretch.  An alert without a client is its own case.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be 1 or more")
    alerts = _eligible(inputs).where("is_alert")
    stretch = F.floor(F.unix_date(dates.day_of(F.col("created_at"))) / gap_days)
    ensure_checkpoint_dir(alerts.sparkSession)
    parts = (alerts.where("entity_id is not null").groupBy("entity_id", stretch.alias("stretch"), "account_id")
             .agg(F.min("created_at").alias("opened"), F.max("created_at").alias("last_alert"), F.count("*").alias("alerts"),
                  F.sum("amount_usd").alias("total_amt"), *_outcomes(F.count_if))
             .checkpoint())  # read twice: to find the gaps and to sum the cases

    in_order = Window.partitionBy("entity_id").orderBy("stretch")
    opens = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    cases = (parts.groupBy("entity_id", "stretch").agg(F.min("opened").alias("first"), F.max("last_alert").alias("last"))
             .withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int"))
             .select("entity_id", "stretch", F.sum("opens").over(in_order).alias("case")))
    grouped = (parts.join(cases, ["entity_id", "stretch"]).groupBy("entity_id", "case")
               .agg(F.min("opened").alias("opened"), F.max("last_alert").alias("last_alert"), F.sum("alerts").alias("alerts"),
                    F.count_distinct("account_id").alias("accounts"), F.sum("total_amt").cast(MONEY).alias("total_amt"),
                    *[F.sum(m).alias(m) for m in ("rfis", "rejects", "fraud_txns")]).drop("case"))
    single = alerts.where("entity_id is null").select(
        "entity_id", F.col("created_at").alias("opened"), F.col("created_at").alias("last_alert"), F.lit(1).cast("bigint").alias("alerts"),
        F.col("account_id").isNotNull().cast("bigint").alias("accounts"), F.col("amount_usd").cast(MONEY).alias("total_amt"),
        *_outcomes(lambda happened: F.coalesce(happened, F.lit(False)).cast("bigint")))
    return grouped.unionByName(single)


def _outcomes(count) -> list[Column]:
    return [count(RP.rfi()).alias("rfis"), count(RP.reject()).alias("rejects"), count(RP.is_fraud()).alias("fraud_txns")]


def alert_review_file(inputs: MonitoringInputs) -> DataFrame:
    """One row per alert: the client's 28 days before it, its last alert, and the rules that hit it in the logs."""
    rows = _eligible(inputs).withColumn("end", dates.micros(F.col("created_at")))
    alerts = rows.where("is_alert")
    of_clients = alerts.where("entity_id is not null")
    history = rows.where("entity_id is not null").select(
        "entity_id", F.col("end").alias("at"), F.lit(1).alias("prior_txns"), F.coalesce(RP.alert(), F.lit(False)).cast("int").alias("prior_alerts"),
        F.coalesce(RP.rfi(), F.lit(False)).cast("int").alias("prior_rfis"), F.col("amount_usd").alias("prior_amt"), F.col("amount_usd").alias("prior_max"))
    totals = trailing_totals(history, of_clients.select("entity_id", "end").distinct(), "entity_id", HISTORY_DAYS * 24 * HOUR, HISTORY_DAYS,
                             {"prior_txns": F.sum, "prior_alerts": F.sum, "prior_rfis": F.sum, "prior_amt": F.sum, "prior_max": F.max})
    earlier = latest_before(of_clients, "entity_id", "created_at", dates.day_of(F.col("created_at"))).withColumnRenamed("previous", "last_alert")
    logs = inputs.rule_results.where(rules.may_have_hit(F.col("payload")))
    hits = (R.parse_rule_results(logs).where("is_hit and hit_rule_id is not null and transaction_id is not null")
            .groupBy("transaction_id").agg(F.array_sort(F.collect_set("hit_rule_id")).alias("hit_rules")))

    counted = lambda name, kind: F.when(F.col("entity_id").isNotNull(), F.coalesce(name, F.lit(0))).cast(kind).alias(name)
    return (R.with_tier(alerts, inputs.segments).join(totals, ["entity_id", "end"], "left")
            .join(earlier, ["entity_id", "created_at"], "left").join(hits, "transaction_id", "left")
            .select("transaction_id", "entity_id", "tier", "created_at", "amount_usd",
                    *[counted(name, "bigint") for name in ("prior_txns", "prior_alerts", "prior_rfis")], counted("prior_amt", MONEY), "prior_max",
                    "last_alert", F.coalesce("hit_rules", F.array().cast("array<string>")).alias("hit_rules")))


def split_payment_backtest(inputs: MonitoringInputs, limit: int = C.BAND_EDGES[0], hours: int = 24) -> DataFrame:
    """What a rule against split-up payments would have added, per week.

    The rule fires on a payment below ``limit`` when the client's payments below
    it in the last ``hours``, this one included, reach the limit together.
    """
    rows = _eligible(inputs)
    small = (rows.where((F.col("amount_usd") > 0) & (F.col("amount_usd") < limit) & F.col("entity_id").isNotNull())
             .withColumn("at", dates.micros(F.col("created_at"))).withColumn("end", F.col("at") + 1))
    totals = trailing_totals(small.select("entity_id", "at", F.col("amount_usd").alias("together")), small.select("entity_id", "end").distinct(),
                             "entity_id", hours * HOUR, max(hours, 2), {"together": F.sum}).where(F.col("together") >= limit)
    new = ~F.coalesce(RP.alert(), F.lit(False))
    fired = (small.join(totals, ["entity_id", "end"]).groupBy("week_start", "entity_id")
             .agg(F.count("*").alias("fired"), F.count_if(new).alias("new_alerts"), F.count_if(RP.is_fraud()).alias("fraud_txns"),
                  F.count_if(new & RP.is_fraud()).alias("new_fraud"))
             .groupBy("week_start").agg(F.count("*").alias("clients"), *[F.sum(m).alias(m) for m in ("fired", "new_alerts", "fraud_txns", "new_fraud")]))
    return (rows.groupBy("week_start").agg(F.count("*").alias("txns")).join(fired, "week_start", "left").na.fill(0)
            .select("week_start", "txns", "fired", "clients", "new_alerts", "fraud_txns", "new_fraud"))


def unalerted_review_sample(inputs: MonitoringInputs, per_cell: int = 50, seed: int = 1) -> DataFrame:
    """Transactions without an alert or a review, drawn from every tier and amount band.

    A transaction's draw is a hash of the seed and its id, so an auditor can repeat
    it.  ``weight`` is how many transactions of its cell each drawn one stands for.
    """
    order = [C.TIER_ENT_T1, C.TIER_OTHER, C.TIER_T24]  # ties between rows go to the first
    settled = RP.alert() | F.col("fraud_flag").isNotNull()
    per_client = (_eligible(inputs).groupBy("transaction_id", "entity_id")
                  .agg(F.bool_or(F.coalesce(settled, F.lit(False))).alias("settled"), F.max(F.struct("created_at", "amount_usd")).alias("newest")))
    place = -F.array_position(F.array(*map(F.lit, order)), F.col("tier"))
    ensure_checkpoint_dir(inputs.txns.sparkSession)
    candidates = (R.with_tier(per_client, inputs.segments).groupBy("transaction_id")
                  .agg(F.bool_or("settled").alias("settled"), F.max(F.struct("newest", place.alias("place"), "tier")).alias("row")).where("not settled")
                  .select("transaction_id", "row.tier", tiers.amount_band(F.col("row.newest.amount_usd")).alias("band"))
                  .checkpoint())  # read twice: to count the cells and to draw
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), "transaction_id"), 256)
    drawn = (candidates.withColumn("draw", draw).withColumn("turn", F.row_number().over(Window.partitionBy("tier", "band").orderBy("draw")))
             .where(F.col("turn") <= per_cell))
    cells = candidates.groupBy("tier", "band").agg(F.count("*").alias("population"))
    return (drawn.join(cells, ["tier", "band"])
            .select("transaction_id", "tier", "band", "population", (F.col("population") / F.least("population", F.lit(per_cell))).alias("weight")))
