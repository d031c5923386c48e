"""Declared schemas of the monitoring tables.  Every column is nullable."""

from pyspark.sql import types as T

TXN_RESULTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("amount_usd", T.DecimalType(18, 2)),
    T.StructField("is_alert", T.BooleanType()),
    T.StructField("is_rfi", T.BooleanType()),
    T.StructField("is_reject", T.BooleanType()),
    T.StructField("fraud_flag", T.IntegerType()),
    T.StructField("rule_ids", T.StringType()),
    T.StructField("rule_names", T.StringType()),
])

TEST_ACCOUNTS = T.StructType([T.StructField("account_id", T.StringType())])

ENTITY_SEGMENTS = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("segment", T.StringType()),
])

RULE_VERSIONS = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("actions", T.StringType()),
])

RULE_RESULTS = T.StructType([
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

PUBLISHED_SECTIONS = T.StructType([
    T.StructField("published_on", T.DateType()),
    T.StructField("section", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("row_json", T.StringType()),
])

# A snapshot as the refresh produces it (no publication date yet).
SNAPSHOT = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("row_json", T.StringType()),
])

# Shape of the JSON rule-evaluation payload.  The elements of results are kept as
# text and parsed one by one, so that a bad one costs none of the others.
RULE_PAYLOAD = "struct<transactionId: string, results: array<string>>"
RULE_RESULT = "struct<ruleId: string, ruleName: string, errMessage: string>"

# errMessage is itself JSON text.  Its fields are read as text, so that JSON true
# and the string "true" both come back as 'true'.
ERR_MESSAGE = "struct<hit: string, ruleId: string>"

TABLE_SCHEMAS = {
    "txn_results": TXN_RESULTS,
    "test_accounts": TEST_ACCOUNTS,
    "entity_segments": ENTITY_SEGMENTS,
    "rule_versions": RULE_VERSIONS,
    "rule_results": RULE_RESULTS,
    "published_sections": PUBLISHED_SECTIONS,
}
