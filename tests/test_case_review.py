"""Case review reports and rule reviews against plain loops over the stored tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.operators.trailing import trailing_totals
from alertscope.plans import curated, jobs, rule_review
from conftest import tables_dir

TABLES = tables_dir("sf0.001")
DAY = dt.timedelta(days=1)


def table(name: str) -> list[dict]:
    return pq.read_table(f"{TABLES}/{name}.parquet").to_pylist()


def rules(text: str | None) -> frozenset[str]:
    return frozenset({r.strip(" ") for r in (text or "").split(",")} - {""})


def monday(t: dt.datetime) -> dt.date:
    return t.date() - dt.timedelta(days=t.weekday())


@pytest.fixture(scope="module")
def eligible() -> list[dict]:
    tests = {r["account_id"] for r in table("test_accounts")}
    segments = defaultdict(set)
    for r in table("entity_segments"):
        if r["entity_id"] is not None and r["segment"] is not None:
            segments[r["entity_id"]].add(r["segment"])
    rows = [t for t in table("txn_results") if t["txn_type"] in C.IN_SCOPE_TYPES and t["amount_usd"] is not None
            and t["account_id"] is not None and t["account_id"] not in tests]
    for t in rows:
        segment = max(segments.get(t["entity_id"], {""}), key=str.encode)
        t["tier"] = "ENT_T1" if "Enterprise" in segment or segment == "T1 SME" else "T24" if segment in ("T2 SME", "T3 SME", "T4 SME") else "OTH"
    return rows


@pytest.fixture(scope="module")
def listed(eligible) -> list[tuple]:
    return [(rules(t["rule_ids"]), t) for t in eligible if t["is_alert"] and t["rule_ids"] is not None]


def test_trailing_totals_at_their_borders(spark):
    events = spark.createDataFrame([("a", at, at) for at in (-7, -1, 0, 4, 5, 9, 10, 19, 20, 21)] + [("b", 3, 3)], "k string, at bigint, v bigint")
    events = events.withColumn("top", F.col("v"))
    ends = spark.createDataFrame([(k, e) for k in "abc" for e in (-7, 0, 4, 10, 14, 20, 25, 60)], "k string, end bigint")
    found = {(r.k, r.end): (r.v, r.top) for r in trailing_totals(events, ends, "k", 10, 5, {"v": F.sum, "top": F.max}).collect()}
    data = defaultdict(list)
    for r in events.collect():
        data[r.k].append(r.at)
    for k, e in found:
        inside = [v for v in data[k] if e - 10 <= v < e]
        assert found[k, e] == ((sum(inside), max(inside)) if inside else (None, None)), (k, e)
    assert len(found) == 24
    with pytest.raises(ValueError):
        trailing_totals(events, ends, "k", 10, 3, {"v": F.sum})


def test_alert_cases(spark, eligible):
    by_entity, expected = defaultdict(list), Counter()
    for t in eligible:
        if t["is_alert"]:
            by_entity[t["entity_id"]].append(t)
    for entity, rows in by_entity.items():
        cases = []
        for t in sorted(rows, key=lambda t: t["created_at"]):
            if entity is not None and cases and t["created_at"] - cases[-1][-1]["created_at"] <= 7 * DAY:
                cases[-1].append(t)
            else:
                cases.append([t])
        for c in cases:
            expected[entity, c[0]["created_at"], c[-1]["created_at"], len(c), len({t["account_id"] for t in c}), sum(t["amount_usd"] for t in c),
                     sum(t["is_rfi"] is True for t in c), sum(t["is_reject"] is True for t in c), sum(t["fraud_flag"] == 1 for t in c)] += 1
    assert max(k[3] for k in expected) > 1
    assert Counter(map(tuple, jobs.alert_cases_job(spark, TABLES).collect())) == expected


def test_alert_review_file(spark, eligible):
    hits = defaultdict(set)
    for r in jobs.parse_rule_results_job(spark, TABLES).where("is_hit and hit_rule_id is not null").collect():
        hits[r.transaction_id].add(r.hit_rule_id)
    by_entity, expected = defaultdict(list), Counter()
    for t in eligible:
        by_entity[t["entity_id"]].append(t)
    for t in eligible:
        if not t["is_alert"]:
            continue
        own = (None,) * 6
        if t["entity_id"] is not None:
            at, rows = t["created_at"], by_entity[t["entity_id"]]
            before = [p for p in rows if at - 28 * DAY <= p["created_at"] < at]
            own = (len(before), sum(p["is_alert"] is True for p in before), sum(p["is_rfi"] is True for p in before),
                   sum((p["amount_usd"] for p in before), Decimal(0)), max((p["amount_usd"] for p in before), default=None),
                   max((p["created_at"] for p in rows if p["is_alert"] and p["created_at"] < at), default=None))
        expected[t["transaction_id"], t["entity_id"], t["tier"], t["created_at"], t["amount_usd"], *own, tuple(sorted(hits[t["transaction_id"]]))] += 1
    found = jobs.alert_review_file_job(spark, TABLES).collect()
    assert Counter((*r[:-1], tuple(r[-1])) for r in found) == expected
    assert any(r.hit_rules for r in found) and any(r.prior_txns for r in found)


def test_split_payment_backtest(spark, eligible):
    limit, small, weeks = 10_000, defaultdict(list), defaultdict(lambda: [0, 0, set(), 0, 0, 0])
    for t in eligible:
        weeks[monday(t["created_at"])][0] += 1
        if t["entity_id"] is not None and 0 < t["amount_usd"] < limit:
            small[t["entity_id"]].append(t)
    for entity, rows in small.items():
        for t in rows:
            if sum(p["amount_usd"] for p in rows if t["created_at"] - DAY < p["created_at"] <= t["created_at"]) >= limit:
                week, new, fraud = weeks[monday(t["created_at"])], t["is_alert"] is not True, t["fraud_flag"] == 1
                week[2].add(entity)
                for place, yes in ((1, True), (3, new), (4, fraud), (5, new and fraud)):
                    week[place] += yes
    expected = {(w, v[0], v[1], len(v[2]), *v[3:]) for w, v in weeks.items()}
    assert sum(v[1] for v in weeks.values()) > 0
    assert set(map(tuple, jobs.split_payment_backtest_job(spark, TABLES).collect())) == expected


def test_unalerted_review_sample(spark, eligible):
    by_id, cells = defaultdict(list), defaultdict(list)
    for t in eligible:
        by_id[t["transaction_id"]].append(t)
    for txn, rows in by_id.items():
        if not any(t["is_alert"] or t["fraud_flag"] is not None for t in rows):
            newest = min(sorted(rows, key=lambda t: t["tier"]), key=lambda t: (dt.datetime.max - t["created_at"], -t["amount_usd"]))
            band = C.BAND_LABELS[sum(newest["amount_usd"] >= e for e in C.BAND_EDGES)]
            cells[newest["tier"], band].append(txn)
    expected = set()
    for cell, ids in cells.items():
        drawn = sorted(ids, key=lambda i: hashlib.sha256(f"7:{i}".encode()).hexdigest())[:5]
        expected |= {(i, *cell, len(ids), len(ids) / len(drawn)) for i in drawn}
    found = jobs.unalerted_review_sample_job(spark, TABLES, per_cell=5, seed=7).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_rule_retirement_review(spark, listed):
    active = {v["rule_id"] for v in table("rule_versions") if v["checkpoint"] == "transaction" and v["status"] == 1}
    expected = set()
    for rule in active.union(*(r for r, _ in listed)):
        rows = [(r, t) for r, t in listed if rule in r]
        sole = [t for r, t in rows if len(r) == 1]
        expected.add((rule, rule in active, len(rows), sum(t["fraud_flag"] == 1 for _, t in rows), len(sole), sum(t["is_rfi"] is True for t in sole),
                      sum(t["is_reject"] is True for t in sole), sum(t["fraud_flag"] == 1 for t in sole),
                      max((t["created_at"] for _, t in rows), default=None)))
    found = jobs.rule_retirement_review_job(spark, TABLES).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_rule_volume_shifts(spark, listed):
    end = dt.date(2026, 8, 17)
    rows = [(r, monday(t["created_at"])) for r, t in listed if t["created_at"].date() < end]
    weeks = [min(w for _, w in rows)]
    while weeks[-1] + 7 * DAY < end:
        weeks.append(weeks[-1] + 7 * DAY)
    counts = Counter((rule, w) for r, w in rows for rule in r)
    expected = {}
    for rule in {rule for rule, _ in counts}:
        for i in range(12, len(weeks)):
            mean, n = sum(counts[rule, w] for w in weeks[i - 12:i]) / 12, counts[rule, weeks[i]]
            expected[weeks[i], rule] = (n, mean, (n - mean) / sqrt(max(mean, 1)))
    found = {(r.week_start, r.rule_id): tuple(r[2:]) for r in jobs.rule_volume_shifts_job(spark, TABLES).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


@pytest.mark.parametrize("at_once", [2, 12])
def test_rule_fraud_coverage(spark, listed, at_once):
    # Few small-table alerts are fraud, so every request for information is taken as fraud here.
    left, expected, covered = list(listed), [], 0
    total = sum(t["is_rfi"] is True and bool(r) for r, t in left)
    while True:
        adds = Counter(rule for r, t in left if t["is_rfi"] for rule in r)
        if not adds:
            break
        rule = min(adds, key=lambda r: (-adds[r], r))
        covered += adds[rule]
        expected.append((len(expected) + 1, rule, adds[rule], sum(rule in r for r, _ in left), covered / total))
        left = [(r, t) for r, t in left if rule not in r]
    inputs = jobs.load_inputs(spark, TABLES)
    inputs = replace(inputs, txns=inputs.txns.withColumn("fraud_flag", F.col("is_rfi").cast("int")))
    found = rule_review.rule_fraud_coverage(inputs, at_once).collect()
    assert list(map(tuple, found)) == expected and found[-1].fraud_share == 1
    assert jobs.rule_fraud_coverage_job(spark, TABLES).count() == 0


def test_target_tracking(spark):
    # Made-up publications: only JSON numbers are targets, and only the last one before the day counts.
    day, week = dt.date(2026, 8, 12), dt.date(2026, 8, 3)
    rows = [("targets", "0", {"metric": "alertRate", "target": 2}), ("targets", "1", {"metric": "fraudRate", "target": 0.5}),
            ("targets", "2", {"metric": "rfiRate", "target": "30"}), ("targets", "3", {"metric": "rfiRate", "target": "NaN"}),
            ("targets", "4", {"metric": "alertrate", "target": 1}), ("targets", "5", [{"metric": "rfiRate", "target": 1}]),
            ("targets", "6", {"metric": "rfiRate", "target": 30.5}), ("weekly_fraud", "2026-08-03", {"fraudRate": 0.75})]
    published = spark.createDataFrame([(day, s, k, json.dumps(v)) for s, k, v in rows] + [(dt.date(2026, 8, 19), "targets", "9", '{"metric":"alertRate","target":9}')],
                                      "published_on date, section string, row_key string, row_json string")
    alert = spark.createDataFrame([(week, 2.5), (week + 7 * DAY, 1.0)], "week_start date, overall double")
    rfi = spark.createDataFrame([(week, 20.0), (week + 7 * DAY, 31.0)], "week_start date, rfi_rate double")
    found = {tuple(r) for r in curated.target_tracking(alert, rfi, published, dt.date(2026, 8, 19)).collect()}
    later = week + 7 * DAY
    assert found == {(week, "0", "alertRate", 2.0, 2.5, 0.5), (later, "0", "alertRate", 2.0, 1.0, -1.0),
                     (week, "1", "fraudRate", 0.5, 0.75, 0.25), (later, "1", "fraudRate", 0.5, None, None),
                     (week, "6", "rfiRate", 30.5, 20.0, -10.5), (later, "6", "rfiRate", 30.5, 31.0, 0.5)}
    assert jobs.target_tracking_job(spark, TABLES).count() == 3 * jobs.view_weekly_alert_job(spark, TABLES).count()
