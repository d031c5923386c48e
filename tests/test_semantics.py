"""Hand-built rows for the rules that are easy to get wrong, invariants over
the test tables, and plan checks.

All ids, names and log payloads below are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import inspect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.config import ReportConfig
from alertscope.plans import jobs
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.sources import schemas
from alertscope.sources.tables import MonitoringInputs, SchemaMismatch, load_inputs, read_table
from conftest import as_multiset, tables_dir

CFG = ReportConfig(as_of=dt.date(2026, 8, 19))   # a Wednesday; the window starts Monday 2026-05-25


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def txn(tid, account, entity, created, ttype="DEPOSIT", amount="100.00", alert=False, rfi=False,
        reject=False, fraud=0, rule_ids=None, rule_names=None):
    return (tid, account, entity, ts(created), ttype, None if amount is None else Decimal(amount),
            alert, rfi, reject, fraud, rule_ids, rule_names)


TXNS = [
    txn("t1", "A1", "E1", "2026-08-18 10:00:00", alert=True),                        # ENT_T1, last week
    txn("t2", "A2", "E2", "2026-08-19 00:00:00", alert=True),                        # on as_of: outside
    txn("t3", "A3", "E3", "2026-05-25 00:00:00", ttype="PAYMENT", amount="50000.00",
        alert=True, reject=None),                                                    # first instant; NULL reject
    txn("t4", "TEST1", "E1", "2026-06-01 09:00:00"),                                 # test account
    txn("t5", None, "E1", "2026-06-01 09:00:00"),                                    # NULL account, list not empty
    txn("t6", "A6", "E1", "2026-06-01 09:00:00", ttype="deposit"),                   # type compared exactly
    txn("t7", "A7", "E1", "2026-06-01 09:00:00", amount=None),                       # no amount
    txn("t8", "A8", None, "2026-06-02 12:00:00", ttype="DIRECT_DEBIT", amount="-5.00",
        alert=True, rfi=True),                                                       # no entity: OTH
    txn("t9", "A9", "E1", "2026-05-24 23:59:59"),                                    # just before the window
    txn("t1", "A1", "E1", "2026-08-18 10:00:00", alert=True),                        # repeated row counts again
]
TEST_ACCOUNTS = [("TEST1",), (None,)]
SEGMENTS = [("E1", "Enterprise Gold"), ("E2", "T2 SME"), ("E3", "Enterprise"), ("E3", "T3 SME"),
            ("E3", None), (None, "T1 SME")]
COMPACT = '[{"type":"ACCEPT"},{"type":"REQUEST_DOCS"}]'
RULE_VERSIONS = [
    ("P1", "R1", ts("2026-01-01 00:00:00"), "transaction", 1, COMPACT),
    ("P1", "R2", ts("2026-01-01 00:00:00"), "transaction", 1,
     '[{"type":"ACCEPT"},{"type":"THREE_FACTOR_AUTH_ACTION"}]'),
    ("P1", "R3", ts("2026-01-01 00:00:00"), "transaction", 1, COMPACT),
    ("P1", "R3", ts("2026-03-01 00:00:00"), "transaction", 0, '[{"type":"BLOCK"}]'),   # newer but inactive
    ("P1", "R4", ts("2026-01-01 00:00:00"), "transaction", 1,
     '[{"type": "ACCEPT"},{"type": "REQUEST_DOCS"}]'),                                 # spaced: no match
    ("P1", "R5", ts("2026-01-01 00:00:00"), "transaction", 1, '[{"type":"ACCEPT"}]'),   # accept only
    ("P1", "R6", ts("2026-01-01 00:00:00"), "login", 1, COMPACT),                      # other checkpoint
]


def log(tid, err):
    return ('{"transactionId":"%s","results":[{"ruleId":"OUTER","ruleName":"made-up rule",'
            '"errMessage":%s}]}' % (tid, err))


RULE_RESULTS = [
    (ts("2026-08-18 11:00:00"), log("t1", '"{\\"hit\\":true,\\"ruleId\\":\\"R1\\"}"')),
    (ts("2026-08-18 11:00:00"), log("t1", '"{\\"hit\\":\\"true\\",\\"ruleId\\":\\"R3\\"}"')),
    (ts("2026-08-18 11:00:00"), log("t1", '"{\\"hit\\":\\"TRUE\\",\\"ruleId\\":\\"R1\\"}"')),
    (ts("2026-08-18 11:00:00"), log("t1", '"{\\"hit\\":1,\\"ruleId\\":\\"R1\\"}"')),
    (ts("2026-08-18 11:00:00"), log("t1", '"{\\"hit\\":true,\\"ruleId\\":\\"R2\\"}"')),
    (ts("2026-08-18 11:00:00"), '{"transactionId":"t1","results":[{"ruleId"'),        # truncated payload
    (ts("2026-08-18 11:00:00"), None),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return MonitoringInputs(
        txns=spark.createDataFrame(TXNS, schemas.TXN_RESULTS),
        test_accounts=spark.createDataFrame(TEST_ACCOUNTS, schemas.TEST_ACCOUNTS),
        segments=spark.createDataFrame(SEGMENTS, schemas.ENTITY_SEGMENTS),
        rule_versions=spark.createDataFrame(RULE_VERSIONS, schemas.RULE_VERSIONS),
        rule_results=spark.createDataFrame(RULE_RESULTS, schemas.RULE_RESULTS))


def test_window_exclusions_tiers_and_null_reject(tiny):
    rows = {(str(r.week_start), r.segment): r for r in RP.weekly_core(tiny, CFG).collect()}
    assert set(rows) == {("2026-08-17", "ALL"), ("2026-08-17", "ENT_T1"), ("2026-05-25", "ALL"),
                         ("2026-05-25", "T24"), ("2026-06-01", "ALL")}
    assert rows[("2026-08-17", "ENT_T1")].txns == 2                     # repeated rows count
    last = rows[("2026-05-25", "T24")]                                 # 'T3 SME' beats 'Enterprise'
    assert (last.txns, last.alerts, last.adj_alerts, last.rejects) == (1, 1, 0, 0)
    oth = rows[("2026-06-01", "ALL")]                                  # t8 only; t4 to t7 are out
    assert (oth.txns, oth.alerts, oth.rfis, oth.total_amt) == (1, 1, 1, -5)


def test_null_account_kept_when_the_list_is_empty(spark, tiny):
    empty = dataclasses.replace(tiny, test_accounts=spark.createDataFrame([(None,)], schemas.TEST_ACCOUNTS))
    kept = {r.transaction_id for r in R.eligible_base(empty.txns, empty.test_accounts,
                                                       CFG.trailing_start, CFG.as_of).collect()}
    assert {"t4", "t5"} <= kept and "t6" not in kept and "t7" not in kept


def test_negative_amount_in_lowest_band(tiny):
    rows = RP.amount_band_funnel(tiny, CFG).collect()
    assert not any(r.band == "1m+" for r in rows)
    total = {r.band: r.txns for r in rows if r.seg_label == "TOTAL"}
    assert total == {"0-10k": 2, "ALL": 2}                            # quarter to date: t1 twice


def test_verification_rules_and_hit_verdicts(tiny):
    rules = {r.rule_id for r in R.verification_rules(tiny.rule_versions).collect()}
    assert rules == {"R1", "R3"}
    parsed = R.parse_rule_results(tiny.rule_results).collect()
    assert sorted((r.hit_rule_id, r.is_hit) for r in parsed) == [
        ("R1", False), ("R1", False), ("R1", True), ("R2", True), ("R3", True)]
    assert {r.outer_rule_id for r in parsed} == {"OUTER"}
    assert len(R.unreadable_rule_results(tiny.rule_results).collect()) == 2
    hits = R.verification_hit_events(tiny.rule_results, tiny.rule_versions, CFG.trailing_start, CFG.as_of)
    assert sorted(r.rule_id for r in hits.collect()) == ["R1", "R3"]


@pytest.fixture(scope="module")
def rule_inputs(spark, tiny):
    alerts = [txn("a1", "A1", "E1", "2026-08-18 10:00:00", alert=True, rfi=True, rule_ids="R1,R2", rule_names="one,two"),
              txn("a2", "A2", "E2", "2026-08-18 10:00:00", alert=True, rule_ids="R1,R2"),
              txn("a3", "A3", None, "2026-08-18 10:00:00", alert=True, reject=True, rule_ids="R9")]
    gone = (ts("2026-08-18 11:00:00"), log("gone", '"{\\"hit\\":true,\\"ruleId\\":\\"R1\\"}"'))    # no such transaction
    return dataclasses.replace(tiny, txns=spark.createDataFrame(TXNS + alerts, schemas.TXN_RESULTS),
                               rule_results=spark.createDataFrame([*RULE_RESULTS, gone], schemas.RULE_RESULTS))


def test_rule_statistics_and_a_tie_at_the_last_rank(rule_inputs):
    week = dt.date(2026, 8, 17)
    combined = (week, "R1,R2", "one,two", 2, 1, 0, 2, 0)
    hit = (week, "R1", "made-up rule", 3, 3, 0, 1, 1)                  # both rows of t1, and the unknown one
    expected = [combined, hit, (week, "R3", "made-up rule", 2, 2, 0, 1, 1), (week, "R9", None, 1, 0, 1, 0, 0)]
    assert as_multiset(RP.rule_weekly_stats(rule_inputs, CFG).collect()) == as_multiset(expected)
    two = dataclasses.replace(CFG, top_k=2)                            # "R1,R2" and R3 have two alerts each
    assert as_multiset(RP.top_rules_by_week(rule_inputs, two).collect()) == as_multiset([combined, hit])


def test_rule_events_repeat_with_the_transaction(rule_inputs):
    hits = R.verification_hit_events(rule_inputs.rule_results, rule_inputs.rule_versions, CFG.trailing_start, CFG.as_of)
    events = R.rule_events(rule_inputs.txns, rule_inputs.test_accounts, hits, CFG.trailing_start, CFG.as_of)
    assert as_multiset((r.rule_id, r.entity_id, r.is_cv) for r in events.collect()) == as_multiset([
        ("R1,R2", "E1", 0), ("R1,R2", "E2", 0), ("R9", None, 0),
        ("R1", "E1", 1), ("R1", "E1", 1), ("R1", None, 1), ("R3", "E1", 1), ("R3", "E1", 1)])


def test_hits_are_matched_before_transactions_are_grouped(spark, tiny):
    hits = spark.createDataFrame([("t1",), ("t1",), (None,)], "transaction_id string")
    found = R.hit_transactions(tiny.txns, hits, tiny.segments, CFG.trailing_start, CFG.as_of)
    assert [tuple(r) for r in found.collect()] == [(dt.date(2026, 8, 17), "ENT_T1", "t1")]
    above, below = found._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")
    matching, _ = below.split("Aggregate [entity_id", 1)               # then comes the lookup of segments
    assert "Aggregate" in above and "Aggregate" not in matching


def test_a_table_that_loses_a_column_between_two_reads_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/test_accounts.parquet"
    spark.createDataFrame(TEST_ACCOUNTS, schemas.TEST_ACCOUNTS).write.parquet(path)
    assert read_table(spark, scratch_dir, "test_accounts").count() == 2
    spark.range(2).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "test_accounts")


# --------------------------------------------------------------------------- invariants

@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, tables_dir("sf0.01"))


def test_core_invariants(inputs):
    by_week = {}
    for r in RP.weekly_core(inputs, CFG).collect():
        by_week.setdefault(r.week_start, {})[r.segment] = r
        assert r.adj_alerts <= r.alerts
    for week, segs in by_week.items():
        parts = [segs[s] for s in ("ENT_T1", "T24") if s in segs]
        assert segs["ALL"].txns >= sum(p.txns for p in parts)
        assert segs["ALL"].alerts >= sum(p.alerts for p in parts)


def test_funnel_bands_sum_to_their_subtotal(inputs):
    rows = RP.amount_band_funnel(inputs, CFG).collect()
    for label in {r.seg_label for r in rows}:
        bands = [r for r in rows if r.seg_label == label]
        subtotal = next(r for r in bands if r.band == C.BAND_ALL)
        assert sum(r.txns for r in bands if r.band != C.BAND_ALL) == subtotal.txns


def test_top_rules_has_at_most_k_rules(inputs):
    assert len({r.rule_id for r in RP.top_rules_by_week(inputs, CFG).collect()}) <= CFG.top_k


def test_results_do_not_depend_on_input_partitioning(inputs):
    spread = dataclasses.replace(inputs, txns=inputs.txns.repartition(13, "account_id"),
                                 rule_results=inputs.rule_results.repartition(5))
    for report in (RP.weekly_core, RP.rule_weekly_stats, RP.amount_band_funnel, RP.weekly_verification_hits):
        assert as_multiset(report(inputs, CFG).collect()) == as_multiset(report(spread, CFG).collect())


# --------------------------------------------------------------------------- plans

READ_ONLY_JOBS = [name for name, fn in vars(jobs).items()
                  if name.endswith("_job") and inspect.isfunction(fn)
                  and not name.startswith(("stream_", "snapshot_write", "dashboard_refresh",
                                           "refresh_and_publish", "current_transactions"))]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_hold_no_python_udf_or_cartesian_product(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("payload,rows,readable", [
    ('{"transactionId":"t","results":[{"ruleId":"a","errMessage":"{\\"hit\\":true,\\"ruleId\\":\\"R1\\"}"}]}', [("a", True)], True),
    ('{"transactionId":"t","results":["text",{"ruleId":"b"}]}', [(None, False), ("b", False)], True),   # mixed elements
    ('{"transactionId":"t","transactionId":"u","results":[{"ruleId":"c"}]}', [("c", False)], True),     # repeated field
    ('{"transactionId":"t","results":[{"ruleId":"d"}]} trailing', [], False),
    ("{'transactionId':'t','results':[{'ruleId':'e'}]}", [], False),                                    # single quotes
    ('{"transactionId":"t","results":[{"ruleId":"f","errMessage":"{\\"hit\\":true} x"}]}', [("f", False)], True),
    (None, [], False),
])
def test_rule_logs_are_parsed_strictly(spark, payload, rows, readable):
    logs = spark.createDataFrame([(ts("2026-08-01 00:00:00"), payload)], schemas.RULE_RESULTS)
    assert [(r.outer_rule_id, r.is_hit) for r in R.parse_rule_results(logs).orderBy("position").collect()] == rows
    assert (R.unreadable_rule_results(logs).count() == 0) == readable
