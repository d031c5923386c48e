"""The alert forecast against a least-squares fit done by numpy on the
weekly core rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from alertscope.config import ReportConfig, week_monday
from alertscope.plans import forecast, jobs
from alertscope.sources.tables import load_inputs
from conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_equals_numpy_fit(spark, folder):
    d = tables_dir(folder)
    cfg = ReportConfig()
    current = week_monday(cfg.as_of)
    txns = jobs.eligible_transactions_job(spark, d, "1900-01-01", current).collect()
    weekly = Counter()
    for t in txns:
        for tier in (t.tier, "ALL"):
            weekly[tier, t.week_start] += bool(t.is_alert)
    got = forecast.alert_volume_forecast(load_inputs(spark, d), cfg).collect()
    assert {r.segment for r in got} == {tier for tier, _ in weekly} >= {"OTH", "ALL"}
    assert len({week for _, week in weekly}) > 12
    for seg in {tier for tier, _ in weekly}:
        pts = [((week - current).days / 7, n) for (tier, week), n in weekly.items() if tier == seg]
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        rows = sorted((r for r in got if r.segment == seg), key=lambda r: r.week_start)
        assert [r.week_start for r in rows] == [current + dt.timedelta(days=7 * i) for i in range(4)]
        for i, r in enumerate(rows):
            assert r.forecast_alerts == pytest.approx(max(intercept + slope * i, 0.0), rel=1e-9, abs=1e-9)
            assert r.weekly_trend == pytest.approx(slope, rel=1e-9, abs=1e-9)
            assert r.history_weeks == len(pts)
