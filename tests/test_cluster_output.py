"""Jobs that write, on a cluster whose session has Spark's default warehouse."""

from __future__ import annotations

import os

import pytest

from alertscope.plans import jobs
from alertscope.sources.storage import output_root
from conftest import tables_dir

WRITING_JOBS = [
    "current_transactions_upsert_job",
    "dashboard_refresh_job",
    "parse_rule_results_job",
    "snapshot_write_job",
    "stream_fraud_rate_trend_job",
    "stream_amount_band_funnel_job",
    "stream_parse_rule_results_job",
    "stream_rule_weekly_stats_job",
    "stream_weekly_core_job",
    "stream_snapshot_refresh_job",
    "stream_weekly_verification_hits_job",
    "refresh_and_publish_job",
]


@pytest.fixture()
def cluster(spark, monkeypatch, scratch_dir):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": scratch_dir}
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: settings.get(key) or get(conf, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://example:7077")
    return settings


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_output_goes_to_the_shared_checkpoint_folder(spark, cluster, scratch_dir, name):
    rows = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    assert rows.count() > 0
    assert os.listdir(f"{scratch_dir}/alertscope")


def test_a_named_warehouse_is_used_whatever_its_name(spark, cluster):
    cluster["spark.sql.warehouse.dir"] = "hdfs://example/user/spark-warehouse"
    assert output_root(spark) == "hdfs://example/user/spark-warehouse/alertscope"
