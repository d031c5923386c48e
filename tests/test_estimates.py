"""Approximate reports against brute-force exact answers and their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from alertscope.plans import jobs
from conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


def _within(est, exact, rel):
    if exact <= 1:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_clients_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = {(r.week_start, r.rule_id): r.clients for r in jobs.rule_weekly_stats_job(spark, d).collect()}
    est = {(r.week_start, r.rule_id): r.clients_est for r in jobs.approx_rule_clients_job(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_hit_transactions_within_five_percent(spark, folder):
    d = tables_dir(folder)
    exact = {(r.week_start, r.segment): r.cv_hits for r in jobs.weekly_verification_hits_job(spark, d).collect()}
    est = {(r.week_start, r.segment): r.cv_hits_est
           for r in jobs.approx_weekly_hit_transactions_job(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantile_ranks(spark, folder):
    d = tables_dir(folder)
    groups = defaultdict(list)
    for t in jobs.eligible_transactions_job(spark, d).collect():
        groups[(t.week_start, t.tier)].append(float(t.amount_usd))
    rows = jobs.approx_amount_quantiles_job(spark, d).collect()
    assert {(r.week_start, r.tier) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r.week_start, r.tier)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert at_most > 0 and below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_entities_heavy_hitter_bounds(spark, folder):
    d = tables_dir(folder)
    counts = Counter(t.entity_id for t in jobs.eligible_transactions_job(spark, d).collect() if t.is_alert and t.entity_id)
    total = sum(counts.values())
    got = {r.entity_id: r for r in jobs.approx_top_entities_job(spark, d).collect()}
    assert {e for e, a in counts.items() if a >= 0.01 * total} <= set(got)
    for e, r in got.items():
        assert counts[e] >= 0.005 * total
        assert abs(r.alerts_est - counts[e]) <= 0.001 * total
        assert r.share == pytest.approx(r.alerts_est / total)
