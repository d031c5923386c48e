"""Snapshot rows, carry-forward, diff laws, and the refresh and publication."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from alertscope import config as C
from alertscope.plans import jobs
from alertscope.plans import snapshot as S
from alertscope.plans.refresh import dashboard_store, publish_if_changed
from alertscope.sources.snapshots import SnapshotStore
from conftest import as_multiset, tables_dir

COMPUTED = {"period_trend", "weekly_alert", "weekly_segment", "weekly_rfi", "fraud_trend",
            "top_rules", "amount_band", "last_updated"}


def _rows(df):
    return df.select("section", "row_key", "row_json").collect()


def test_snapshot_write_sections_keys_and_json(spark, scratch_dir):
    rows = _rows(jobs.snapshot_write_job(spark, tables_dir("sf0.01"), out_dir=scratch_dir))
    assert {r.section for r in rows} == COMPUTED
    keys = [(r.section, r.row_key) for r in rows]
    assert len(keys) == len(set(keys))
    stamp = [json.loads(r.row_json) for r in rows if r.section == "last_updated"]
    assert stamp == [{"lastUpdated": C.DEFAULT_AS_OF.isoformat()}]
    alert_view = jobs.view_weekly_alert_job(spark, tables_dir("sf0.01"))
    weekly = sorted((r.row_key, json.loads(r.row_json)) for r in rows if r.section == "weekly_alert")
    assert [k for k, _ in weekly] == sorted(str(r.week_start) for r in alert_view.collect())
    assert set(weekly[0][1]) == set(alert_view.columns)


def test_store_write_is_versioned_and_read_back(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    rows = spark.createDataFrame([("a", "1", "{}"), ("b", "2", '{"x":null}')], "section string, row_key string, row_json string")
    first = store.write(rows, C.DEFAULT_AS_OF)
    second = store.write(rows.limit(1), C.DEFAULT_AS_OF)
    assert first != second
    assert store.latest_version(C.DEFAULT_AS_OF) == second
    assert as_multiset(store.read(C.DEFAULT_AS_OF).collect()) == as_multiset(rows.limit(1).collect())


def test_carry_forward_keeps_curated_rows_byte_for_byte(spark):
    d = tables_dir("sf0.01")
    out = _rows(jobs.snapshot_carry_forward_job(spark, d))
    published = spark.read.parquet(f"{d}/published_sections.parquet")
    prev = S.previous_snapshot(published, C.DEFAULT_AS_OF)
    curated = prev.where(F.col("section").isin(*C.CURATED_SECTIONS))
    kept = [r for r in out if r.section in C.CURATED_SECTIONS]
    assert as_multiset(kept) == as_multiset(_rows(curated))
    assert {r.section for r in out} - set(C.CURATED_SECTIONS) == COMPUTED


def test_carry_forward_fails_without_targets(spark):
    fresh = spark.createDataFrame([("weekly_alert", "k", "{}")], "section string, row_key string, row_json string")
    previous = spark.createDataFrame([("takeaways", "00", '{"t": 1}')], "section string, row_key string, row_json string")
    with pytest.raises(S.RefreshError):
        S.carry_forward(fresh, previous)


def test_diff_laws(spark):
    schema = "section string, row_key string, row_json string"
    a = spark.createDataFrame([("s", "1", "x"), ("s", "1", "x"), ("s", "2", "y"), ("last_updated", "0", "a")], schema)
    b = spark.createDataFrame([("s", "1", "x"), ("s", "3", "z"), ("last_updated", "0", "b")], schema)
    assert S.snapshot_diff(a, a).isEmpty()
    ab = as_multiset(S.snapshot_diff(a, b).collect())
    ba = as_multiset((S.snapshot_diff(b, a)
                      .select(F.when(F.col("change") == "added", "removed").otherwise("added").alias("change"),
                              "section", "row_key", "row_json")).collect())
    assert ab == ba
    assert ab == as_multiset([("added", "s", "1", "x"), ("added", "s", "2", "y"), ("removed", "s", "3", "z")])


def test_publication_happens_once(spark, scratch_dir):
    d = tables_dir("sf0.01")
    diff, published = publish_if_changed(spark, d, C.DEFAULT_AS_OF, scratch_dir)
    assert published and not diff.isEmpty()
    _, again = publish_if_changed(spark, d, C.DEFAULT_AS_OF, scratch_dir)
    assert not again
    store = dashboard_store(spark, d, scratch_dir)
    assert store.published_dates() == [C.DEFAULT_AS_OF]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_shared_partials_equal_standalone(spark, folder):
    from alertscope.config import ReportConfig
    from alertscope.plans import reports as RP
    from alertscope.sources.tables import load_inputs

    inputs, cfg = load_inputs(spark, tables_dir(folder)), ReportConfig()
    shared = RP.shared_partials(inputs, cfg).checkpoint()
    pairs = [(RP.weekly_core, RP.weekly_core_from_shared),
             (RP.period_alert_trend, RP.period_alert_trend_from_shared),
             (RP.fraud_rate_trend, RP.fraud_rate_trend_from_shared),
             (RP.amount_band_funnel, RP.amount_band_funnel_from_shared)]
    for standalone, from_shared in pairs:
        assert as_multiset(standalone(inputs, cfg).collect()) == as_multiset(from_shared(shared, cfg).collect())


def test_refresh_sections_equal_standalone_views(spark, scratch_dir):
    d = tables_dir("sf0.01")
    rows = _rows(jobs.dashboard_refresh_job(spark, d, out_dir=scratch_dir))
    views = {"period_trend": (jobs.view_period_trend_job, S.iso("period_start")),
             "weekly_alert": (jobs.view_weekly_alert_job, S.iso("week_start")),
             "weekly_segment": (jobs.view_weekly_segment_job, S.iso("week_start")),
             "weekly_rfi": (jobs.view_weekly_rfi_job, S.iso("week_start")),
             "fraud_trend": (jobs.view_fraud_trend_job, S.iso("week_start")),
             "top_rules": (jobs.view_top_rules_job, S.top_rules_key()),
             "amount_band": (jobs.view_amount_band_job, F.lit("0"))}
    for section, (job, key) in views.items():
        expected = _rows(S.section_rows(section, job(spark, d), key))
        assert as_multiset(r for r in rows if r.section == section) == as_multiset(expected), section


def test_refresh_fails_and_writes_nothing_without_targets(spark, scratch_dir):
    # The publication of 2026-08-05 has no targets section, so a refresh for
    # 2026-08-12 (whose previous publication it is) must fail.
    with pytest.raises(S.RefreshError):
        jobs.dashboard_refresh_job(spark, tables_dir("sf0.01"), as_of="2026-08-12", out_dir=scratch_dir)
    assert dashboard_store(spark, tables_dir("sf0.01"), scratch_dir).latest_version("2026-08-12") is None


def test_snapshot_write_fails_on_empty_weekly_core(spark, scratch_dir):
    import tempfile

    import pyarrow.parquet as pq

    from alertscope.plans.refresh import computed_store

    src = tables_dir("odd")
    folder = tempfile.mkdtemp(prefix="alertscope-empty-")
    for name in ("test_accounts", "entity_segments", "rule_versions", "rule_results", "published_sections"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{folder}/{name}.parquet")
    txns = pq.read_table(f"{src}/txn_results.parquet")
    pq.write_table(txns.slice(0, 0), f"{folder}/txn_results.parquet")
    with pytest.raises(S.RefreshError):
        jobs.snapshot_write_job(spark, folder, out_dir=scratch_dir)
    assert computed_store(spark, scratch_dir).latest_version(C.DEFAULT_AS_OF) is None
