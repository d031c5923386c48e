"""Runnable jobs: each takes a SparkSession and the directory holding the
monitoring tables (``<name>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler calls; they read the inputs with
their declared schemas and use the default report parameters unless told
otherwise.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from alertscope import config as C
from alertscope.config import ReportConfig, as_date
from alertscope.plans import relations as R
from alertscope.plans import reports
from alertscope.plans import (case_review, curated, current, diagnostics, drivers, estimates, forecast, history, profiles, refresh,
                              rule_review, scoring)
from alertscope.plans import views as V
from alertscope.plans.rule_logs import ParsedRuleLogs
from alertscope.streaming import reports as SR
from alertscope.sources.schemas import TXN_RESULTS
from alertscope.sources.storage import HadoopPaths, output_root
from alertscope.sources.tables import load_inputs, read_table, scan_inputs


def _cfg(as_of) -> ReportConfig:
    return ReportConfig(as_of=as_date(as_of))


def scan_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_inputs(spark, tables_dir)


def test_account_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.test_account_set(read_table(spark, tables_dir, "test_accounts"))


def entity_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.entity_segment(read_table(spark, tables_dir, "entity_segments"))


def eligible_transactions_job(spark: SparkSession, tables_dir: str,
                              start=dt.date(2026, 5, 25), as_of=C.DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    return R.eligible_transactions(i.txns, i.test_accounts, i.segments, as_date(start), as_date(as_of))


def latest_rule_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_rule_versions(read_table(spark, tables_dir, "rule_versions"))


def verification_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.verification_rules(read_table(spark, tables_dir, "rule_versions"))


def verification_rules_as_of_job(spark: SparkSession, tables_dir: str,
                                 at=dt.datetime(2026, 5, 25)) -> DataFrame:
    return R.verification_rules(read_table(spark, tables_dir, "rule_versions"), before=at)


def parse_rule_results_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the parsed rule logs of this input folder, unreadable ones aside, and return the parsed rows."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    logs = ParsedRuleLogs(read_table(spark, tables_dir, "rule_results"), f"{output_root(spark, out_dir)}/parsed_rule_results/{tag}")
    logs.store()
    return logs.parsed()


def verification_hit_events_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    cfg = _cfg(as_of)
    return R.verification_hit_events(i.rule_results, i.rule_versions, cfg.trailing_start, cfg.as_of)


def rule_events_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    i = load_inputs(spark, tables_dir)
    cfg = _cfg(as_of)
    hits = R.verification_hit_events(i.rule_results, i.rule_versions, cfg.trailing_start, cfg.as_of)
    return R.rule_events(i.txns, i.test_accounts, hits, cfg.trailing_start, cfg.as_of)


def rule_weekly_stats_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.rule_weekly_stats(load_inputs(spark, tables_dir), _cfg(as_of))


def weekly_core_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.weekly_core(load_inputs(spark, tables_dir), _cfg(as_of))


def weekly_verification_hits_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.weekly_verification_hits(load_inputs(spark, tables_dir), _cfg(as_of))


def top_rules_by_week_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.top_rules_by_week(load_inputs(spark, tables_dir), _cfg(as_of))


def period_alert_trend_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.period_alert_trend(load_inputs(spark, tables_dir), _cfg(as_of))


def fraud_rate_trend_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.fraud_rate_trend(load_inputs(spark, tables_dir), _cfg(as_of))


def amount_band_funnel_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return reports.amount_band_funnel(load_inputs(spark, tables_dir), _cfg(as_of))


# --------------------------------------------------------------------------- views

def view_weekly_alert_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_weekly_alert(weekly_core_job(spark, tables_dir, as_of))


def view_weekly_segment_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    i, cfg = load_inputs(spark, tables_dir), _cfg(as_of)
    return V.view_weekly_segment(reports.weekly_core(i, cfg), reports.weekly_verification_hits(i, cfg))


def view_weekly_rfi_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    i, cfg = load_inputs(spark, tables_dir), _cfg(as_of)
    return V.view_weekly_rfi(reports.weekly_core(i, cfg), reports.weekly_verification_hits(i, cfg))


def view_weekly_fraud_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_weekly_fraud(weekly_core_job(spark, tables_dir, as_of))


def view_period_trend_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_period_trend(period_alert_trend_job(spark, tables_dir, as_of))


def view_fraud_trend_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_fraud_trend(fraud_rate_trend_job(spark, tables_dir, as_of))


def view_top_rules_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_top_rules(top_rules_by_week_job(spark, tables_dir, as_of))


def view_amount_band_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_amount_band(amount_band_funnel_job(spark, tables_dir, as_of), as_date(as_of))


def view_amount_band_flat_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return V.view_amount_band_flat(amount_band_funnel_job(spark, tables_dir, as_of))


# --------------------------------------------------------------------------- snapshots

snapshot_write_job = refresh.snapshot_write_job
snapshot_carry_forward_job = refresh.snapshot_carry_forward_job
snapshot_diff_job = refresh.snapshot_diff_job
snapshot_summary_job = refresh.snapshot_summary_job
dashboard_refresh_job = refresh.dashboard_refresh_job
refresh_and_publish_job = refresh.refresh_and_publish_job
weekly_fraud_okr_job = refresh.weekly_fraud_okr_job


# --------------------------------------------------------------------------- history

def weekly_core_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weekly_core_history(load_inputs(spark, tables_dir))


def rule_weekly_stats_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rule_weekly_stats_history(load_inputs(spark, tables_dir))


def weekly_band_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weekly_band_funnel(load_inputs(spark, tables_dir))


def rolling_alert_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rolling_alert_rate(load_inputs(spark, tables_dir))


# --------------------------------------------------------------------------- diagnostics

def single_rule_alerts_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.single_rule_alerts(load_inputs(spark, tables_dir), _cfg(as_of))


def entity_alert_summary_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.entity_alert_summary(load_inputs(spark, tables_dir), _cfg(as_of))


def verification_rule_outcomes_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.verification_rule_outcomes(load_inputs(spark, tables_dir), _cfg(as_of))


def hit_week_shift_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.hit_week_shift(load_inputs(spark, tables_dir), _cfg(as_of))


def duplicate_transaction_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.duplicate_transaction_ids(read_table(spark, tables_dir, "txn_results"))


def entity_segment_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.entity_segment_conflicts(read_table(spark, tables_dir, "entity_segments"),
                                                read_table(spark, tables_dir, "txn_results"))


def eligibility_exclusions_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return diagnostics.eligibility_exclusions(read_table(spark, tables_dir, "txn_results"),
                                              read_table(spark, tables_dir, "test_accounts"), _cfg(as_of))


def rule_version_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_review.rule_version_impact(load_inputs(spark, tables_dir))


def rule_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_review.rule_overlap(load_inputs(spark, tables_dir))


def rule_source_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_review.rule_source_reconciliation(read_table(spark, tables_dir, "txn_results"),
                                                  read_table(spark, tables_dir, "rule_results"))


def alert_rate_drivers_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return drivers.alert_rate_drivers(load_inputs(spark, tables_dir), _cfg(as_of))


def rule_retirement_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_review.rule_retirement_review(load_inputs(spark, tables_dir))


def rule_volume_shifts_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return rule_review.rule_volume_shifts(load_inputs(spark, tables_dir), _cfg(as_of))


def rule_fraud_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_review.rule_fraud_coverage(load_inputs(spark, tables_dir))


# --------------------------------------------------------------------------- case review

def alert_cases_job(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    return case_review.alert_cases(load_inputs(spark, tables_dir), gap_days)


def alert_review_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_review.alert_review_file(load_inputs(spark, tables_dir))


def split_payment_backtest_job(spark: SparkSession, tables_dir: str, limit: int = C.BAND_EDGES[0], hours: int = 24) -> DataFrame:
    return case_review.split_payment_backtest(load_inputs(spark, tables_dir), limit, hours)


def unalerted_review_sample_job(spark: SparkSession, tables_dir: str, per_cell: int = 50, seed: int = 1) -> DataFrame:
    return case_review.unalerted_review_sample(load_inputs(spark, tables_dir), per_cell, seed)


# --------------------------------------------------------------------------- streaming

def _stream_run(spark, job, tables_dir, as_of, out_dir, max_files_per_trigger):
    return SR.StreamRun(spark, job, tables_dir, _cfg(as_of), out_dir, max_files_per_trigger)


def stream_weekly_core_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                           out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_weekly_core(_stream_run(spark, "weekly_core", tables_dir, as_of, out_dir,
                                             max_files_per_trigger))


def stream_fraud_rate_trend_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                                out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_fraud_rate_trend(_stream_run(spark, "fraud_rate_trend", tables_dir, as_of, out_dir,
                                                  max_files_per_trigger))


def stream_amount_band_funnel_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                                  out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_amount_band_funnel(_stream_run(spark, "amount_band_funnel", tables_dir, as_of, out_dir,
                                                    max_files_per_trigger))


def stream_weekly_verification_hits_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                                        out_dir: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_weekly_verification_hits(_stream_run(spark, "weekly_verification_hits", tables_dir,
                                                          as_of, out_dir, max_files_per_trigger))


def stream_rule_weekly_stats_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                                 out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_rule_weekly_stats(_stream_run(spark, "rule_weekly_stats", tables_dir, as_of, out_dir,
                                                   max_files_per_trigger))


def stream_parse_rule_results_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF,
                                  out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return SR.stream_parse_rule_results(_stream_run(spark, "parse_rule_results", tables_dir, as_of, out_dir,
                                                    max_files_per_trigger))


def stream_snapshot_refresh_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The dashboard snapshot built from the streaming reports and committed for ``as_of``."""
    reports = SR.stream_report_set(spark, tables_dir, _cfg(as_of), out_dir, max_files_per_trigger)
    return refresh.refresh(spark, tables_dir, as_of, out_dir, reports).snapshot


# --------------------------------------------------------------------------- estimates

def approx_rule_clients_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return estimates.approx_rule_clients(load_inputs(spark, tables_dir), _cfg(as_of))


def approx_weekly_hit_transactions_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return estimates.approx_weekly_hit_transactions(load_inputs(spark, tables_dir), _cfg(as_of))


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return estimates.approx_amount_quantiles(load_inputs(spark, tables_dir), _cfg(as_of))


def approx_top_entities_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return estimates.approx_top_entities(load_inputs(spark, tables_dir), _cfg(as_of))


# --------------------------------------------------------------------------- curated sections and maintained tables

def fraud_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated.fraud_recall(load_inputs(spark, tables_dir),
                                read_table(spark, tables_dir, "published_sections"))


def target_tracking_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return curated.target_tracking(view_weekly_alert_job(spark, tables_dir, as_of), view_weekly_rfi_job(spark, tables_dir, as_of),
                                   read_table(spark, tables_dir, "published_sections"), as_date(as_of))


def current_transactions_upsert_job(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Merge the transaction files that the current table does not hold yet,
    and return the table kept for this input folder.

    All new files are merged as one load, so the result does not depend on how
    a write was split into files.  A file is known by its name, length and time
    of change, and is merged once however often the job runs.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    table = current.CurrentTransactions(spark, f"{output_root(spark, out_dir)}/current_transactions/{tag}")
    files = HadoopPaths(spark).files(f"{tables_dir.rstrip('/')}/txn_results.parquet")
    merged = table.merged()
    new = {}
    for changed, size, path in files:
        name = hashlib.sha1(f"{path.rsplit('/', 1)[1]} {size} {changed}".encode()).hexdigest()
        file_id = changed * 1_000_000 + int(name[:10], 16) % 1_000_000
        if file_id not in merged:
            new[file_id] = path
    if new:  # the load with the latest file wins
        table.upsert(spark.read.schema(TXN_RESULTS).parquet(*new.values()), max(new), sorted(new))
    return table.read()


def linked_account_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.linked_account_groups(read_table(spark, tables_dir, "txn_results"))


def alert_volume_forecast_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return forecast.alert_volume_forecast(load_inputs(spark, tables_dir), _cfg(as_of))


def entity_behavior_clusters_job(spark: SparkSession, tables_dir: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    return profiles.entity_behavior_clusters(load_inputs(spark, tables_dir), _cfg(as_of))


def fraud_score_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.fraud_score_model(load_inputs(spark, tables_dir))
