"""Fraud score for ranking unreviewed transactions for review.

A logistic regression (Spark MLlib, trained with distributed tree
aggregation) on features of a transaction's own row and its entity's tier:
amount, type, the alert, request and rejection flags, the number of rules
that fired, and the tier.  Identifiers and the label never enter the
features.  A transaction is labelled when a row carries fraud_flag 0 or 1,
and is fraud when any of its rows carries 1.  One fifth of the labelled
transaction ids, chosen by a hash of the id (so all rows of an id fall on
the same side, and the split is the same on every run), is held out of
training.  A transaction's score is the highest score of its rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.plans import relations as R
from alertscope.sources.tables import MonitoringInputs

HELD_OUT_PERCENT = 20
SPLIT_SEED = 17
REG_PARAM = 0.01
MAX_ITER = 100


def _flag(name: str) -> list:
    col = F.col(name)
    return [F.coalesce(col.cast("double"), F.lit(0.0)).alias(f"{name}_true"),
            col.isNull().cast("double").alias(f"{name}_null")]


def row_features(inputs: MonitoringInputs) -> DataFrame:
    amount = F.col("amount_usd").cast("double")
    rules = F.filter(F.split(F.coalesce(F.col("rule_ids"), F.lit("")), ","), lambda x: F.trim(x) != F.lit(""))
    rows = R.with_tier(inputs.txns, inputs.segments)
    return rows.select(
        "transaction_id", "fraud_flag",
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("negative_amount"),
        amount.isNull().cast("double").alias("amount_null"),
        *_flag("is_alert"), *_flag("is_rfi"), *_flag("is_reject"),
        F.size(rules).cast("double").alias("rule_count"),
        F.coalesce(F.upper(F.trim(F.col("txn_type"))), F.lit("NONE")).alias("txn_kind"),
        "tier")


NUMERIC = ("log_amount", "negative_amount", "amount_null", "is_alert_true", "is_alert_null",
           "is_rfi_true", "is_rfi_null", "is_reject_true", "is_reject_null", "rule_count")


def transaction_labels(txns: DataFrame) -> DataFrame:
    """Per labelled transaction id: whether it is fraud and whether it is held out."""
    flag = F.col("fraud_flag")
    bucket = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(SPLIT_SEED)), F.lit(100))
    return (txns.where(flag.isin(0, 1)).groupBy("transaction_id")
            .agg(F.max((flag == 1).cast("double")).alias("label"))
            .withColumn("held_out", bucket < HELD_OUT_PERCENT))


def fraud_score_model(inputs: MonitoringInputs) -> DataFrame:
    features = row_features(inputs)
    labels = transaction_labels(inputs.txns)
    training = features.join(labels.where(~F.col("held_out")), "transaction_id")
    positives = training.agg(F.avg("label")).scalar()
    # Balance the rare fraud class: each class carries half of the weight.
    # With only one class present the weights fall back to 1.
    share = F.when(F.col("label") == 1, positives).otherwise(F.lit(1.0) - positives)
    weighted = training.withColumn("weight", F.coalesce(F.try_divide(F.lit(0.5), share), F.lit(1.0)))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["txn_kind", "tier"], outputCols=["txn_kind_ix", "tier_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["txn_kind_ix", "tier_ix"], outputCols=["txn_kind_vec", "tier_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "txn_kind_vec", "tier_vec"], outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=REG_PARAM, maxIter=MAX_ITER),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(features).select(
        "transaction_id", vector_to_array(F.col("probability"))[1].alias("p"))
    per_txn = scored.groupBy("transaction_id").agg(F.max("p").alias("score"))
    return (per_txn.join(labels.select("transaction_id", "held_out"), "transaction_id", "left")
            .select("transaction_id", "score", F.coalesce(F.col("held_out"), F.lit(False)).alias("held_out")))
