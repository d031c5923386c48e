"""Checks of the hand-curated dashboard sections against the data.

The refresh carries the curated sections forward unchanged; these reports
put the published figures beside what the monitoring tables say today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.functions.rates import pct
from alertscope.functions.rules import json_object
from alertscope.plans import relations as R
from alertscope.plans.snapshot import previous_snapshot
from alertscope.sources.tables import MonitoringInputs

RECALL_FIELDS = "struct<quarter:string, recall:double, note:string>"


def latest_publication(published: DataFrame) -> DataFrame:
    newest = published.agg(F.max("published_on")).scalar()
    return published.where(F.col("published_on") == newest)


def quarter_text(ts: F.Column) -> F.Column:
    """'2026 Q3' for a timestamp."""
    return F.format_string("%d Q%d", F.year(ts), F.quarter(ts))


def fraud_recall(inputs: MonitoringInputs, published: DataFrame) -> DataFrame:
    """Per quarter: monitored fraud transactions, how many were alerted, the
    recall in percent (one decimal), and the recall the dashboard shows.

    A transaction is monitored when it has an eligible row; it is fraud when
    any of its rows has fraud_flag 1 and caught when any alerted; its quarter
    is that of its first eligible row.  Only fraud ids are grouped: they are
    picked first and applied as a semi join.
    """
    eligible = R.eligible_base(inputs.txns, inputs.test_accounts, None, None)
    fraud_ids = eligible.where(F.col("fraud_flag") == 1).select("transaction_id").distinct()
    per_txn = (eligible.join(fraud_ids, "transaction_id", "left_semi")
               .groupBy("transaction_id")
               .agg(F.min("created_at").alias("first_at"),
                    F.bool_or(F.coalesce(F.col("is_alert"), F.lit(False))).alias("caught")))
    measured = (per_txn.groupBy(quarter_text(F.col("first_at")).alias("quarter"))
                .agg(F.count(F.lit(1)).alias("fraud_cases"), F.count_if(F.col("caught")).alias("caught"))
                .withColumn("recall", pct("caught", "fraud_cases", 1)))
    shown = (latest_publication(published).where(F.col("section") == "fraud_recall")
             .select(F.from_json("row_json", RECALL_FIELDS).alias("r"))
             .select(F.col("r.quarter").alias("quarter"), F.col("r.recall").alias("published_recall"),
                     F.col("r.note").alias("published_note")))
    return (measured.join(shown, "quarter", "full")
            .select("quarter",
                    F.coalesce(F.col("fraud_cases"), F.lit(0)).alias("fraud_cases"),
                    F.coalesce(F.col("caught"), F.lit(0)).alias("caught"),
                    "recall", "published_recall", "published_note"))


def _number(value: F.Column) -> F.Column:
    """NULL for the texts NaN and Infinity, which the JSON reader takes for numbers."""
    return F.when(F.abs(value) < float("inf"), value)


def target_tracking(weekly_alert: DataFrame, weekly_rfi: DataFrame, published: DataFrame, as_of) -> DataFrame:
    """Each week's alert, request and fraud rates beside the targets of the last publication before ``as_of``.

    The fraud rate is the curated one of that publication, since the dashboard
    shows it in place of the computed one.
    """
    shown = previous_snapshot(published, as_of)
    target = json_object(F.col("row_json"), "struct<metric:string, target:double>")
    targets = (shown.where("section = 'targets'").select("row_key", target.alias("t"))
               .select("row_key", "t.metric", _number(F.col("t.target")).alias("target")).where("target is not null"))
    fraud = shown.where("section = 'weekly_fraud'").select(
        F.col("row_key").alias("week"), _number(json_object(F.col("row_json"), "struct<fraudRate:double>")["fraudRate"]).alias("fraud_rate"))
    actual = (weekly_alert.select("week_start", "overall").join(weekly_rfi.select("week_start", "rfi_rate"), "week_start", "left")
              .join(fraud, F.col("week_start").cast("string") == F.col("week"), "left")
              .select("week_start", F.explode(F.create_map(F.lit("alertRate"), "overall", F.lit("rfiRate"), "rfi_rate", F.lit("fraudRate"), "fraud_rate"))
                      .alias("metric", "actual")))
    return (actual.join(targets, "metric")
            .select("week_start", "row_key", "metric", "target", "actual", (F.col("actual") - F.col("target")).alias("gap")))
