"""Reports on the rule set against plain counts over the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from alertscope import config as C
from alertscope.plans import drivers, jobs, rule_review
from conftest import tables_dir

TABLES = tables_dir("sf0.001")


def table(name: str) -> list[dict]:
    return pq.read_table(f"{TABLES}/{name}.parquet").to_pylist()


def rules(text: str | None) -> set[str]:
    return {r.strip(" ") for r in (text or "").split(",")} - {""}


@pytest.fixture(scope="module")
def eligible() -> list[dict]:
    tests = {r["account_id"] for r in table("test_accounts")}
    return [t for t in table("txn_results") if t["txn_type"] in C.IN_SCOPE_TYPES and t["amount_usd"] is not None
            and t["account_id"] is not None and t["account_id"] not in tests]


def test_version_impact(spark, eligible):
    versions = defaultdict(set)
    for v in table("rule_versions"):
        if v["checkpoint"] == "transaction" and v["status"] == 1:
            versions[v["profile_id"], v["rule_id"]].add(v["created_at"])
    expected = {}
    for (profile, rule), times in versions.items():
        times = sorted(times)
        for start, end in zip(times, [*times[1:], None]):
            rows = [t for t in eligible if start < t["created_at"] and (end is None or t["created_at"] <= end)]
            alerts = [t for t in rows if t["is_alert"] and rule in rules(t["rule_ids"])]
            expected[profile, rule, start] = (end, len(rows), len(alerts), sum(t["is_rfi"] is True for t in alerts), sum(t["is_reject"] is True for t in alerts),
                                              sum(t["fraud_flag"] == 1 for t in alerts), 100 * len(alerts) / len(rows) if rows else None)
    found = jobs.rule_version_impact_job(spark, TABLES).collect()
    assert len(found) == len(expected) and {tuple(r[:3]): tuple(r[3:]) for r in found} == expected
    assert sum(r.alerts for r in found) > 0


def test_a_version_ends_with_the_next(spark):
    # Made-up rows around two versions saved on one day.
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute)
    versions = spark.createDataFrame([("p", "R1", at(10)), ("p", "R1", at(20)), ("q", "R1", at(20)), ("q", "R2", dt.datetime(2027, 1, 1))],
                                     "profile_id string, rule_id string, created_at timestamp_ntz").selectExpr("*", "'transaction' checkpoint", "1 status", "'[]' actions")
    txns = spark.createDataFrame([(at(m), r) for m, r in ((5, "R1"), (10, "R1"), (11, "R2, R1,R1"), (20, "R1"), (21, None), (30, "R1"))],
                                 "created_at timestamp_ntz, rule_ids string").selectExpr(
        "*", "'a' account_id", "'e' entity_id", "'PAYMENT' txn_type", "1.00 amount_usd", "true is_alert", "true is_rfi", "false is_reject", "1 fraud_flag")
    inputs = jobs.load_inputs(spark, TABLES)
    inputs = type(inputs)(**{**vars(inputs), "txns": txns, "rule_versions": versions})
    found = {(r.profile_id, r.rule_id, r.created_at.minute): (r.txns, r.alerts, r.rfis, r.rejects, r.fraud_txns) for r in rule_review.rule_version_impact(inputs).collect()}
    assert found == {("p", "R1", 10): (2, 2, 2, 0, 2), ("p", "R1", 20): (2, 1, 1, 0, 1), ("q", "R1", 20): (2, 1, 1, 0, 1), ("q", "R2", 0): (0, 0, 0, 0, 0)}


def test_overlap(spark, eligible):
    single, both = Counter(), Counter()
    for t in eligible:
        if t["is_alert"]:
            single.update(rules(t["rule_ids"]))
            both.update(combinations(sorted(rules(t["rule_ids"])), 2))
    expected = {(a, b, n, single[a], single[b], n / single[a], n / single[b]) for (a, b), n in both.items()}
    found = jobs.rule_overlap_job(spark, TABLES).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_reconciliation(spark):
    stored, listed, logged, hit = set(), set(), set(), set()
    for t in table("txn_results"):
        stored.add(t["transaction_id"])
        listed |= {(t["transaction_id"], r) for r in rules(t["rule_ids"])}
    for log in table("rule_results"):
        try:
            payload = json.loads(log["payload"])
        except (TypeError, ValueError):
            continue
        for element in payload.get("results") or []:
            logged.add(payload.get("transactionId"))
            try:
                message = json.loads(element.get("errMessage"))
            except (TypeError, ValueError):
                continue
            if isinstance(message, dict) and (message.get("hit") == "true" or message.get("hit") is True):
                if message.get("ruleId") and payload.get("transactionId"):
                    hit.add((payload["transactionId"], message["ruleId"]))
    expected = defaultdict(Counter)
    for txn, rule in listed | hit:
        kind = ("in_both" if (txn, rule) in listed & hit else ("not_hit" if txn in logged else "unlogged") if (txn, rule) in listed
                else "not_listed" if txn in stored else "orphans")
        expected[rule][kind] += 1
    found = jobs.rule_source_reconciliation_job(spark, TABLES).collect()
    assert {r.rule_id: Counter({k: v for k, v in r.asDict().items() if k != "rule_id" and v}) for r in found} == expected
    assert all(r.in_both + r.unlogged + r.not_hit == sum(x == r.rule_id for _, x in listed) for r in found)
    assert all(r.in_both + r.orphans + r.not_listed == sum(x == r.rule_id for _, x in hit) for r in found)


def test_effects_of_mix_and_rate():
    # 30% of 100, then 25% of 200: the first group grew and fell, the last is new.
    cells = [(120, 20, 50, 20), (60, 10, 50, 10), (20, 20, 0, 0)]
    effects = [drivers.rate_effects(*c, 200, 100, 30) for c in cells]
    assert effects == [(1.0, -14.0), (2.0, -1.0), (0.0, 7.0)]
    assert drivers.rate_effects(0, 0, 50, 20, 200, 100, 30) == (-5.0, 0.0)
    assert drivers._percent(1, 2 * 10**8) == 1e-6 and drivers._percent(-1, 2 * 10**8) == -1e-6  # ties
    assert drivers._percent(1, 10**40) == 0.0


def test_effects_add_up_to_the_change(spark):
    rows = jobs.alert_rate_drivers_job(spark, TABLES).collect()
    weeks = defaultdict(list)
    for r in rows:
        weeks[r.week_start].append(r)
    core = {r.week_start: r for r in jobs.weekly_core_job(spark, TABLES).where("segment = 'ALL'").collect()}
    assert set(weeks) == {w for w in core if w - dt.timedelta(days=7) in core}
    for week, cells in weeks.items():
        now, before = core[week], core[week - dt.timedelta(days=7)]
        assert (sum(c.txns for c in cells), sum(c.prev_adj_alerts for c in cells)) == (now.txns, before.adj_alerts)
        change = 100 * (Fraction(now.adj_alerts, now.txns) - Fraction(before.adj_alerts, before.txns))
        assert sum(c.mix_effect + c.rate_effect for c in cells) == pytest.approx(float(change), abs=1e-4)


def test_effects_of_tables_equal_those_of_single_cells(spark):
    rng = random.Random(4)
    rows = [(0, 0, 50, 20, 200, 100, 30), (50, 20, 0, 0, 200, 100, 30), (1, 1, 1, 0, 2 * 10**4, 10**4, 0)]
    for most in (3, 1000, 10**9):
        for _ in range(300):
            n, n0 = rng.randint(0, most), rng.randint(0, most)
            all_n, all_n0 = n + rng.randint(1, most), n0 + rng.randint(1, most)
            adj0 = rng.randint(0, n0)
            rows.append((n, rng.randint(0, n), n0, adj0, all_n, all_n0, adj0 + rng.randint(0, all_n0 - n0)))
    names = ["txns", "adj_alerts", "prev_txns", "prev_adj_alerts", "all_txns", "all_prev_txns", "all_prev_adj_alerts"]
    found = drivers.effect_columns(spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names))).collect()
    assert [(r.mix_effect, r.rate_effect) for r in found] == [drivers.rate_effects(*r[:7]) for r in found]
