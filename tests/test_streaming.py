"""Streaming reports: rows arrive as files in two waves, one file per
micro-batch, with a restart between the waves.  After both waves every
streaming result equals its batch report over all rows, and a further run
with nothing new changes nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertscope.config import ReportConfig
from alertscope.plans import jobs
from alertscope.plans.snapshot import RefreshError
from alertscope.sources.schemas import TABLE_SCHEMAS
from alertscope.streaming.reports import StreamRun
from alertscope.streaming.updates import PartialLog, UpdateLog
from conftest import as_multiset, tables_dir

STREAMED = ("txn_results", "rule_results")
STATIC = ("test_accounts", "entity_segments", "rule_versions", "published_sections")
PARTS = 4

PAIRS = [
    (jobs.stream_weekly_core_job, jobs.weekly_core_job),
    (jobs.stream_fraud_rate_trend_job, jobs.fraud_rate_trend_job),
    (jobs.stream_amount_band_funnel_job, jobs.amount_band_funnel_job),
    (jobs.stream_weekly_verification_hits_job, jobs.weekly_verification_hits_job),
    (jobs.stream_rule_weekly_stats_job, jobs.rule_weekly_stats_job),
    (jobs.stream_parse_rule_results_job, jobs.parse_rule_results_job),
]


def _chunks(table, parts):
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


@pytest.fixture(scope="module")
def arriving_tables():
    """A tables folder whose streamed tables are folders of files in stored
    order; ``add_wave(i)`` adds the files of wave i (0 or 1)."""
    src = tables_dir("odd")
    dst = tempfile.mkdtemp(prefix="alertscope-stream-")
    for name in STATIC:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")
    chunks = {name: _chunks(pq.read_table(f"{src}/{name}.parquet"), PARTS) for name in STREAMED}
    for name in STREAMED:
        os.makedirs(f"{dst}/{name}.parquet")

    def add_wave(wave: int) -> None:
        for name in STREAMED:
            half = PARTS // 2
            for i in range(wave * half, (wave + 1) * half):
                pq.write_table(chunks[name][i], f"{dst}/{name}.parquet/part-{i:03d}.parquet")

    return dst, add_wave


def test_streams_resume_and_equal_batch(spark, arriving_tables):
    folder, add_wave = arriving_tables
    out = tempfile.mkdtemp(prefix="alertscope-stream-out-")
    add_wave(0)
    for stream_job, _ in PAIRS:
        stream_job(spark, folder, out_dir=out, max_files_per_trigger=1).collect()
    add_wave(1)
    for stream_job, batch_job in PAIRS:
        resumed = as_multiset(stream_job(spark, folder, out_dir=out, max_files_per_trigger=1).collect())
        batch = as_multiset(batch_job(spark, folder).collect())
        assert resumed == batch, stream_job.__name__
        again = as_multiset(stream_job(spark, folder, out_dir=out, max_files_per_trigger=1).collect())
        assert again == batch, stream_job.__name__
        if stream_job is not jobs.stream_parse_rule_results_job:
            job = batch_job.__name__.removesuffix("_job")
            table = StreamRun(spark, job, folder, ReportConfig(), out).stored()
            assert as_multiset(table.collect()) == batch, stream_job.__name__


SECOND_FOLDER_JOBS = [
    "stream_snapshot_refresh_job",
    "stream_fraud_rate_trend_job",
    "stream_amount_band_funnel_job",
    "stream_parse_rule_results_job",
    "stream_rule_weekly_stats_job",
    "stream_weekly_core_job",
    "stream_weekly_verification_hits_job",
]


@pytest.mark.parametrize("name", SECOND_FOLDER_JOBS)
def test_a_second_output_folder_gets_every_row_too(spark, scratch_dir, name):
    # One made-up transaction that a made-up verification rule hit.
    at = dt.datetime(2026, 8, 3, 9)
    hit = {"ruleId": "x", "ruleName": "n", "errMessage": json.dumps({"hit": True, "ruleId": "R1"})}
    tables = {
        "txn_results": [("t", "a", "e", at, "DEPOSIT", Decimal(100), True, False, False, 0, "R2", "m")],
        "test_accounts": [("other",)],
        "entity_segments": [("e", "Enterprise")],
        "rule_versions": [("p", "R1", dt.datetime(2026, 1, 1), "transaction", 1, '[{"type":"ACCEPT"},{"type":"REQUEST_DOCS"}]')],
        "rule_results": [(at, json.dumps({"transactionId": "t", "results": [hit]}))],
        "published_sections": [(dt.date(2026, 8, 1), "targets", "1", "{}")],
    }
    for table, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.parquet(f"{scratch_dir}/{table}.parquet")
    first, second = (as_multiset(getattr(jobs, name)(spark, scratch_dir, out_dir=f"{scratch_dir}/{out}").collect()) for out in ("one", "two"))
    assert first and first == second


def test_counts_of_several_batches_add_up(spark, scratch_dir):
    source = f"{scratch_dir}/txn_results.parquet"
    schema = "transaction_id string, entity_id string"
    run = StreamRun(spark, "copies", scratch_dir, ReportConfig(), f"{scratch_dir}/out", max_files_per_trigger=1)
    with pytest.raises(FileNotFoundError):
        run.stored()
    seen = []
    for rows in ([("a", "x"), ("a", "x"), (None, "x")], [], [("a", "x"), ("b", None), (None, "x")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(source)
        seen.append(as_multiset(run.count_copies("all", stream).collect()))
    assert seen[0] == seen[1] == as_multiset([("a", "x", 2), (None, "x", 1)])
    assert seen[2] == as_multiset([("a", "x", 3), (None, "x", 2), ("b", None, 1)])


def test_snapshot_from_streams_equals_the_refresh(spark):
    src, dst = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="alertscope-stream-")
    out = tempfile.mkdtemp(prefix="alertscope-stream-out-")
    for name in STATIC:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")
    for wave in range(2):
        for name in STREAMED:
            os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
            pq.write_table(_chunks(pq.read_table(f"{src}/{name}.parquet"), 2)[wave], f"{dst}/{name}.parquet/part-{wave}.parquet")
        if wave == 0:  # the older half has no rows for the weekly report, but is not read again
            with pytest.raises(RefreshError):
                jobs.stream_snapshot_refresh_job(spark, dst, out_dir=out)
    streamed = as_multiset(jobs.stream_snapshot_refresh_job(spark, dst, out_dir=out).collect())
    assert streamed == as_multiset(jobs.stream_snapshot_refresh_job(spark, dst, out_dir=out).collect())
    assert streamed == as_multiset(jobs.dashboard_refresh_job(spark, dst, out_dir=out).collect())


def test_compaction_of_partial_counts_loses_none(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    log = PartialLog(spark, scratch_dir, f"{scratch_dir}/ck", ("k",), schema, (F.sum("n").alias("n"),))
    for batch_id in range(4):
        log.write_batch(spark.createDataFrame([("a", 2), (f"k{batch_id % 2}", 1)], schema), batch_id)
    assert log.compact(every=3)
    log.write_batch(spark.createDataFrame([("a", 5)], schema), 4)
    assert as_multiset(log.current().collect()) == as_multiset([("a", 13), ("k0", 2), ("k1", 2)])


def test_update_log_compaction_keeps_newest_values(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    log = UpdateLog(spark, scratch_dir, f"{scratch_dir}/ck", ("k",), schema)
    for batch_id in range(5):
        log.write_batch(spark.createDataFrame([("a", batch_id), (f"k{batch_id}", 1)], schema), batch_id)
    log.write_batch(spark.createDataFrame([("a", 99)], schema), 4)          # a replayed batch is skipped
    before = as_multiset(log.current().collect())
    assert log.compact(every=3)
    assert not log.compact(every=3)
    log.write_batch(spark.createDataFrame([("a", 7)], schema), 5)
    after = as_multiset(log.current().collect())
    assert before == as_multiset([("a", 4)] + [(f"k{i}", 1) for i in range(5)])
    assert after == as_multiset([("a", 7)] + [(f"k{i}", 1) for i in range(5)])
