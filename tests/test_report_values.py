"""Rates, labels and periods of the reports and views against values worked out by hand.

All counts and amounts are made up for the tests.  1 of 8000 is 0.0125 percent, a
tie at three places; 1 of 2,000,000 is 0.00005 percent, a tie at four.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from alertscope.functions import dates
from alertscope.plans import reports as RP
from alertscope.plans import views as V

WEEK, NEXT = dt.date(2026, 7, 6), dt.date(2026, 7, 13)


@pytest.fixture(scope="module")
def core(spark):
    schema = "week_start date, segment string, " + ", ".join(f"{m} long" for m in RP.CORE_MEASURES)
    return spark.createDataFrame([(WEEK, "ALL", 8000, 3, 2, 1, 1, 50, 2_000_000, 1, 1), (WEEK, "ENT_T1", 4, 3, 2, 1, 1, 50, 0, 0, 0),
                                  (NEXT, "ALL", 10, 0, 0, 0, 0, 0, 3, 1, 1)], schema)


@pytest.fixture(scope="module")
def hits(spark):
    return spark.createDataFrame([(WEEK, "ENT_T1", 5), (WEEK, "OTH", 2), (dt.date(2026, 7, 20), "T24", 9)], "week_start date, segment string, cv_hits long")


def by_first(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_period_trend(spark):
    parts = spark.createDataFrame([(WEEK, "ENT_T1", 3, 1), (WEEK, "T24", 16, 1), (WEEK, "OTH", 1, 0), (NEXT, "T24", 8000, 1)],
                                  "period_start date, tier string, txns long, adj long")
    trend = RP.period_trend_from_partials(parts)
    assert by_first(trend) == {WEEK: (20, 10.0, 33.333, 6.25), NEXT: (8000, 0.013, None, 0.013)}
    assert by_first(V.view_period_trend(trend)) == {WEEK: ("Jul 6", 10.0, 6.25, 33.333, 20), NEXT: ("Jul 13", 0.013, 0.013, 0.0, 8000)}


def test_periods_begin_every_four_weeks(spark):
    anchor = dt.date(2025, 12, 1)
    starts = {anchor: anchor, dt.date(2025, 12, 22): anchor, dt.date(2025, 12, 29): dt.date(2025, 12, 29), dt.date(2025, 11, 24): dt.date(2025, 11, 3)}
    rows = spark.createDataFrame([(w,) for w in starts], "week date")
    assert by_first(rows.select("week", dates.period_start(F.col("week"), anchor, 28))) == {w: (s,) for w, s in starts.items()}
    assert dates.quarter_label("2026-08-19") == "Jul–Aug 2026"


def test_fraud_trend(spark):
    parts = spark.createDataFrame([(WEEK, "ENT_T1", Decimal("1000000.00"), Decimal("0.50")), (WEEK, "T24", Decimal("0.00"), Decimal("0.00")),
                                   (NEXT, "OTH", Decimal("3.00"), Decimal("1.00"))], "week_start date, tier string, amt decimal(28,2), fraud decimal(28,2)")
    trend = RP.fraud_rate_from_partials(parts)
    assert by_first(trend) == {WEEK: (0.0001, 0.0001, None), NEXT: (33.3333, None, None)}
    assert by_first(V.view_fraud_trend(trend)) == {WEEK: ("Jul 6", 0.0001, 0.0001, 0.0), NEXT: ("Jul 13", 33.3333, 0.0, 0.0)}


def test_funnel_ratios_and_view(spark):
    parts = spark.createDataFrame([("ENT", "0-10k", 7000, 1, 1, 0, 1), ("T1", "0-10k", 1000, 0, 0, 0, 0), ("T24", "1m+", 8, 3, 0, 1, 1)],
                                  "fine_tier string, band string, txns long, alerts long, rfis long, rejects long, actions long")
    funnel = RP.band_funnel_from_partials(parts, [])
    found = {(r.seg_label, r.band): (r.txns, r.alerts, r.alert_pct, r.rfi_pct, r.alert_to_rfi, r.rfi_to_reject, r.alert_to_reject, r.alert_to_action)
             for r in funnel.collect()}
    assert found["Enterprise + T1 SME", "0-10k"] == (8000, 1, 0.013, 0.013, 100.0, 0.0, 0.0, 100.0)
    assert found["T2-T4 SME", "1m+"] == found["T2-T4 SME", "ALL"] == (8, 3, 37.5, 0.0, 0.0, None, 33.3, 33.3)
    assert found["TOTAL", "ALL"] == (8008, 4, 0.05, 0.012, 25.0, 100.0, 25.0, 50.0)
    flat = [(r.name, r.band) for r in V.view_amount_band_flat(funnel).orderBy("segment_position", "band_position").collect()]
    assert flat == [("Enterprise", "0-10k"), ("Enterprise", "ALL"), ("Enterprise + T1 SME", "0-10k"), ("Enterprise + T1 SME", "ALL"),
                    ("T2-T4 SME", "1m+"), ("T2-T4 SME", "ALL"), ("TOTAL", "0-10k"), ("TOTAL", "1m+"), ("TOTAL", "ALL")]
    nested = V.view_amount_band(funnel, dt.date(2026, 8, 19)).first()
    assert nested.period == "Jul–Aug 2026" and [(s.name, r.band) for s in nested.segments for r in s.rows] == flat
    assert nested.segments[2].rows[0].rfi_to_reject == 0.0


def test_weekly_views(core, hits):
    assert by_first(V.view_weekly_alert(core)) == {WEEK: ("Jul 6", 0.013, 25.0, 0.0, 8000, 1, 1, 50), NEXT: ("Jul 13", 0.0, 0.0, 0.0, 10, 0, 0, 0)}
    assert by_first(V.view_weekly_rfi(core, hits)) == {WEEK: ("Jul 6", 3, 2, 66.7, 2, 7), NEXT: ("Jul 13", 0, 0, 0.0, 0, 0)}
    assert by_first(V.view_weekly_segment(core, hits)) == {WEEK: ("Jul 6", 4, 3, 2, 1, 50, 2, 5, *[0] * 7), NEXT: ("Jul 13", *[0] * 14)}
    assert by_first(V.view_weekly_fraud(core)) == {WEEK: ("Jul 6", 1, 2_000_000, 0.0001, 0, 0, 0.0, 0, 0, 0.0), NEXT: ("Jul 13", 1, 3, 33.3333, 0, 0, 0.0, 0, 0, 0.0)}


def test_top_rules_view(spark):
    rows = spark.createDataFrame([(WEEK, "R1", None, 3, None, 1, 2, 1), (WEEK, "R2", "b", 1, 1, 1, 1, None)],
                                 "week_start date, rule_id string, rule_name string, alerts long, rfis long, rejects long, clients long, is_cv int")
    assert {r[2]: tuple(r) for r in V.view_top_rules(rows).collect()} == {
        "R1": (WEEK, "Jul 6", "R1", None, 3, 0, 1, 2, True), "R2": (WEEK, "Jul 6", "R2", "b", 1, 1, 1, 1, False)}
