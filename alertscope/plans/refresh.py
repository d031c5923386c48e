"""The weekly refresh and its publication.

A refresh reads the five monitoring inputs and the publication history,
computes the six reports once each, reshapes them into dashboard views,
keeps the curated sections of the previous publication, and commits the
snapshot for ``as_of``.  Any failing report fails the refresh, so blank
sections are never written.  Publishing compares the new snapshot with the
last publication and commits it only when something changed.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.config import ReportConfig, as_date
from alertscope.plans import snapshot as S
from alertscope.sources.snapshots import SnapshotStore
from alertscope.sources.storage import output_root
from alertscope.sources.tables import load_inputs, read_table

log = logging.getLogger(__name__)


def publication_history(spark: SparkSession, tables_dir: str, store: SnapshotStore) -> DataFrame:
    """Publications in the input table plus those committed through the store."""
    return read_table(spark, tables_dir, "published_sections").unionByName(store.published())


def dashboard_store(spark: SparkSession, tables_dir: str, out_dir: str | None) -> SnapshotStore:
    """The snapshots and publications made from one folder of tables."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return SnapshotStore(spark, f"{output_root(spark, out_dir)}/dashboard/{tag}")


def computed_store(spark: SparkSession, out_dir: str | None) -> SnapshotStore:
    return SnapshotStore(spark, output_root(spark, out_dir) + "/computed")


@dataclass
class RefreshResult:
    snapshot: DataFrame           # committed rows, read back from storage
    version: str                  # folder of the committed version
    summary: dict                 # the operator's check: row counts and week range


def fresh_snapshot(spark: SparkSession, tables_dir: str, cfg: ReportConfig, reports: S.ReportSet | None = None):
    """(rows, views, reports) of the computed sections for ``cfg.as_of``;
    fails when the weekly core report is empty.  ``reports`` may be given when
    they are kept elsewhere."""
    reports = reports or S.compute_reports(load_inputs(spark, tables_dir), cfg)
    try:
        S.require_rows(reports.weekly_core, "the weekly core report")
    except S.RefreshError:
        reports.release()  # a later run would read the cached rows
        raise
    views = S.build_views(reports, cfg)
    return S.snapshot_rows(views, cfg.as_of, spark), views, reports


def refresh(spark: SparkSession, tables_dir: str, as_of, out_dir: str | None = None,
            reports: S.ReportSet | None = None) -> RefreshResult:
    cfg = ReportConfig(as_of=as_date(as_of))
    store = dashboard_store(spark, tables_dir, out_dir)
    previous = S.previous_snapshot(publication_history(spark, tables_dir, store), cfg.as_of)
    fresh, views, reports = fresh_snapshot(spark, tables_dir, cfg, reports)
    try:
        rows = S.carry_forward(fresh, previous)
        version = store.write(rows, cfg.as_of)
        summary = S.snapshot_summary(views).first().asDict()
    finally:
        reports.release()
    log.info("refreshed %s: %s", cfg.as_of, summary)
    return RefreshResult(store.read(cfg.as_of), version, summary)


def publish_if_changed(spark: SparkSession, tables_dir: str, as_of,
                       out_dir: str | None = None) -> tuple[DataFrame, bool]:
    """Refresh, diff with the last publication before ``as_of`` (ignoring the
    stamp) and publish for ``as_of`` only when the diff is not empty.

    Returns the diff rows and whether a publication was committed.  A
    publication date is committed at most once, so a rerun never publishes
    twice; a failed refresh raises before anything is published.
    """
    day = as_date(as_of)
    result = refresh(spark, tables_dir, day, out_dir)
    store = dashboard_store(spark, tables_dir, out_dir)
    last = S.previous_snapshot(publication_history(spark, tables_dir, store), day)
    diff = S.snapshot_diff(result.snapshot, last).cache()
    published = False
    taken = publication_history(spark, tables_dir, store).where(F.col("published_on") == F.lit(day))
    if not diff.isEmpty() and taken.isEmpty():
        published = store.publish(result.snapshot, day)
    return diff, published


# --------------------------------------------------------------------------- jobs

def snapshot_write_job(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Commit the computed sections and the stamp for ``as_of``; return them."""
    cfg = ReportConfig() if as_of is None else ReportConfig(as_of=as_date(as_of))
    store = computed_store(spark, out_dir)
    rows, _, reports = fresh_snapshot(spark, tables_dir, cfg)
    try:
        store.write(rows, cfg.as_of)
    finally:
        reports.release()
    return store.read(cfg.as_of)


def snapshot_carry_forward_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    cfg = ReportConfig() if as_of is None else ReportConfig(as_of=as_date(as_of))
    published = read_table(spark, tables_dir, "published_sections")
    previous = S.previous_snapshot(published, cfg.as_of)
    rows, _, _ = fresh_snapshot(spark, tables_dir, cfg)
    return S.carry_forward(rows, previous)


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the two latest publications."""
    new, old = S.latest_two_publications(read_table(spark, tables_dir, "published_sections"))
    return S.snapshot_diff(new, old)


def snapshot_summary_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    cfg = ReportConfig() if as_of is None else ReportConfig(as_of=as_date(as_of))
    return S.snapshot_summary(S.summary_views(load_inputs(spark, tables_dir), cfg))


def dashboard_refresh_job(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    day = ReportConfig().as_of if as_of is None else as_date(as_of)
    return refresh(spark, tables_dir, day, out_dir).snapshot


def refresh_and_publish_job(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    day = ReportConfig().as_of if as_of is None else as_date(as_of)
    diff, _ = publish_if_changed(spark, tables_dir, day, out_dir)
    return diff.select("change", "section", "row_key", "row_json")


def weekly_fraud_okr_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The curated weekly fraud section that the refresh carries forward: the
    rows of the latest publication before ``as_of``, typed."""
    day = ReportConfig().as_of if as_of is None else as_date(as_of)
    prev = S.previous_snapshot(read_table(spark, tables_dir, "published_sections"), day)
    okr = prev.where(F.col("section") == "weekly_fraud")
    fields = F.from_json("row_json", "struct<week:string, fraudAmt:bigint, depositUsd:bigint, fraudRate:double>")
    return okr.select(F.to_date("row_key").alias("week_start"), fields.alias("f")).select(
        "week_start", F.col("f.week").alias("week"), F.col("f.fraudAmt").alias("fraud_amt"),
        F.col("f.depositUsd").alias("deposit_usd"), F.col("f.fraudRate").alias("fraud_rate"))
