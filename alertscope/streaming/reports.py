"""Reports kept current while transactions and rule logs stream in.

``txn_results`` and ``rule_results`` are read as append-only file streams;
the test accounts, segments and rule versions are static.  Reports per week
or band keep the batch report's partial aggregates as streaming state with no
watermark, so late rows update their own week and nothing is dropped.  What is
counted per transaction needs no state: each micro-batch is grouped on its own
and its rows are added up later.

At the end of a run the tier lookup and the final grouping work on the
aggregated rows only, with the very code of the batch report, and the finished
report is committed as the new version of the job's result table.  Once every
row has arrived it equals the batch report row for row.

Every job processes what is available and stops (``availableNow``); run
again, it resumes from its checkpoint and adds only the new rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.config import ReportConfig
from alertscope.functions import dates, tiers
from alertscope.operators.exclusion import distinct_test_accounts
from alertscope.plans import relations as R
from alertscope.plans import reports as RP
from alertscope.plans.snapshot import ReportSet
from alertscope.sources.schemas import TABLE_SCHEMAS
from alertscope.sources.storage import HadoopPaths, commit_parquet, new_run_id, output_root
from alertscope.sources.tables import read_table, table_path
from alertscope.streaming.updates import PartialLog, UpdateLog, run_until_caught_up


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only table read as a file stream with its declared schema.

    A table stored as a folder streams its files as they are added; a table
    stored as one file is streamed from its folder, filtered to that name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if HadoopPaths(spark).is_dir(path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


class StreamRun:
    """Where one streaming job keeps its logs and checkpoints.

    The location is named after the job, the input folder and the report
    date, so the same job on the same inputs resumes, and any other run
    starts fresh.  A checkpoint is kept inside the folder of the tables that it
    tells the progress of, so neither is ever found without the other.
    """

    def __init__(self, spark: SparkSession, job: str, tables_dir: str, cfg: ReportConfig,
                 out_dir: str | None = None, max_files_per_trigger: int | None = None):
        tag = hashlib.sha1(f"{tables_dir.rstrip('/')}|{cfg.as_of.isoformat()}".encode()).hexdigest()[:16]
        self.spark = spark
        self.job = job
        self.tables_dir = tables_dir
        self.cfg = cfg
        self.max_files = max_files_per_trigger
        self.root = f"{output_root(spark, out_dir)}/streamed/{job}/{tag}"
        self.checkpoints = f"{self.root}/_checkpoints"

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.tables_dir, name, self.max_files)

    def static(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def has_test_ids(self) -> bool:
        """Whether the (static) test account list has any id; read once."""
        return not distinct_test_accounts(self.static("test_accounts")).isEmpty()

    def maintain(self, part: str, aggregate: DataFrame, keys: tuple) -> DataFrame:
        """Run ``aggregate`` until caught up and return its current rows."""
        log = UpdateLog(self.spark, f"{self.root}/{part}", f"{self.checkpoints}/{part}",
                        keys, aggregate.schema)
        run_until_caught_up(aggregate, log, f"{self.job}_{part}")
        return log.current()

    def add_up(self, part: str, rows: DataFrame, partial: Callable[[DataFrame], DataFrame],
               keys: tuple, *merge: Column) -> DataFrame:
        """Group each new batch of ``rows`` by ``partial`` until caught up and return one row per key.

        Nothing is kept in the state store, so the keys may be as many as the rows.
        ``rows`` should have only the columns that ``partial`` needs: a batch is read as a whole.
        """
        log = PartialLog(self.spark, f"{self.root}/by_batch/{part}", f"{self.checkpoints}/by_batch/{part}",
                         keys, partial(rows).schema, merge)
        run_until_caught_up(rows, log, f"{self.job}_{part}", "append", partial)
        return log.current()

    def count_copies(self, part: str, rows: DataFrame) -> DataFrame:
        """The distinct rows seen so far, each with its number of ``copies``."""
        keys = tuple(rows.columns)
        return self.add_up(part, rows, lambda batch: batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")),
                           keys, F.sum("copies").alias("copies"))

    def store(self, report: DataFrame) -> DataFrame:
        """Commit ``report`` as the newest version of the result table and return its rows."""
        version = f"{self.root}/report/run={new_run_id()}"
        commit_parquet(self.spark, report, self.root, version)
        return self.spark.read.schema(report.schema).parquet(version)

    def stored(self) -> DataFrame:
        """The result table as the last run left it, without reading any new rows."""
        versions = HadoopPaths(self.spark).children(f"{self.root}/report")
        if not versions:
            raise FileNotFoundError(f"{self.job} has not stored a report yet")
        return self.spark.read.parquet(f"{self.root}/report/{versions[-1]}")


def _eligible_stream(run: StreamRun, start, end) -> DataFrame:
    return R.eligible_base(run.stream("txn_results"), run.static("test_accounts"), start, end,
                           has_test_ids=run.has_test_ids())


def stream_weekly_core(run: StreamRun) -> DataFrame:
    cfg = run.cfg
    base = _eligible_stream(run, cfg.trailing_start, cfg.as_of)
    partial = base.groupBy("week_start", "entity_id").agg(*RP.core_partials())
    current = run.maintain("week_entity", partial, ("week_start", "entity_id"))
    return run.store(RP.weekly_core_from_partials(R.with_tier(current, run.static("entity_segments"))))


def stream_fraud_rate_trend(run: StreamRun) -> DataFrame:
    cfg = run.cfg
    base = _eligible_stream(run, cfg.fraud_trend_start, cfg.as_of)
    partial = base.groupBy("week_start", "entity_id").agg(*RP.fraud_partials())
    current = run.maintain("week_entity", partial, ("week_start", "entity_id"))
    return run.store(RP.fraud_rate_from_partials(R.with_tier(current, run.static("entity_segments"))))


def stream_period_alert_trend(run: StreamRun) -> DataFrame:
    cfg = run.cfg
    period = dates.period_start(F.col("week_start"), cfg.period_anchor, cfg.period_days)
    base = _eligible_stream(run, cfg.period_anchor, cfg.as_of).withColumn("period_start", period)
    partial = base.groupBy("period_start", "entity_id").agg(F.count(F.lit(1)).alias("txns"), F.count_if(RP.adjusted_alert()).alias("adj"))
    current = run.maintain("period_entity", partial, ("period_start", "entity_id"))
    return run.store(RP.period_trend_from_partials(R.with_tier(current, run.static("entity_segments"))))


def stream_amount_band_funnel(run: StreamRun) -> DataFrame:
    cfg = run.cfg
    base = _eligible_stream(run, cfg.quarter_start, cfg.as_of)
    base = base.withColumn("band", tiers.amount_band(F.col("amount_usd"), cfg.band_edges))
    partial = base.groupBy("band", "entity_id").agg(*RP.funnel_partials())
    current = run.maintain("band_entity", partial, ("band", "entity_id"))
    return run.store(RP.band_funnel_from_partials(R.with_tier(current, run.static("entity_segments"), fine=True), []))


def _hit_stream(run: StreamRun) -> DataFrame:
    cfg = run.cfg
    return R.verification_hit_events(run.stream("rule_results"), run.static("rule_versions"),
                                     cfg.trailing_start, cfg.as_of)


def stream_weekly_verification_hits(run: StreamRun) -> DataFrame:
    """Hit transaction ids and in-scope transaction keys are kept as two
    tables; a hit matches its transaction whichever arrives first."""
    cfg = run.cfg
    hit_ids = _hit_stream(run).where(F.col("transaction_id").isNotNull()).select("transaction_id")
    txn_keys = (R.in_scope(run.stream("txn_results"), cfg.trailing_start, cfg.as_of)
                .select("transaction_id", "entity_id", dates.week_start(F.col("created_at")).alias("week_start")))
    current_ids = run.count_copies("hit_ids", hit_ids)
    current_keys = run.count_copies("txn_keys", txn_keys)
    matched = R.hit_transactions_from(current_keys.select("transaction_id", "entity_id", "week_start"),
                                      current_ids.select("transaction_id"), run.static("entity_segments"))
    return run.store(RP.weekly_verification_hits_from(matched))


def stream_rule_weekly_stats(run: StreamRun) -> DataFrame:
    """Alert partials, hit partials and transaction entities are three
    tables; a hit gets its transaction's entity once that arrives."""
    cfg = run.cfg
    alerts = R.alert_rule_partials(_eligible_stream(run, cfg.trailing_start, cfg.as_of))
    current_alerts = run.maintain("alerts", alerts, ("week_start", "rule_id", "entity_id"))
    current_hits = run.add_up("hits", _hit_stream(run), R.hit_rule_partials, ("week_start", "rule_id", "transaction_id"),
                              F.max("rule_name").alias("rule_name"), F.sum("n_hits").alias("n_hits"))
    txns = (run.stream("txn_results").where(dates.in_range(F.col("created_at"), cfg.trailing_start, cfg.as_of))
            .select("transaction_id", "entity_id"))
    current_entities = run.count_copies("entities", txns)
    return run.store(R.rule_weekly_stats_from_parts(current_alerts, current_hits, current_entities))


def stream_parse_rule_results(run: StreamRun) -> DataFrame:
    """Append parsed result rows and unreadable log rows to two tables (file
    sinks, exactly once through their commit logs); return the parsed rows."""
    logs = run.stream("rule_results")
    outputs = {"parsed": R.parse_rule_results(logs), "quarantine": R.unreadable_rule_results(logs)}
    queries = [df.writeStream.queryName(f"{run.job}_{part}").format("parquet")
               .option("path", f"{run.root}/{part}")
               .option("checkpointLocation", f"{run.checkpoints}/{part}")
               .trigger(availableNow=True).start()
               for part, df in outputs.items()]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return run.spark.read.schema(outputs["parsed"].schema).parquet(f"{run.root}/parsed")


def quarantined_rule_results(run: StreamRun) -> DataFrame:
    """The unreadable log rows set aside by ``stream_parse_rule_results``."""
    return run.spark.read.parquet(f"{run.root}/quarantine")


def stream_report_set(spark: SparkSession, tables_dir: str, cfg: ReportConfig, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> ReportSet:
    """The six reports of a dashboard refresh from the tables that the streaming
    reports keep, each brought up to date first.

    The tables are those of the single streaming jobs, so rows that any of them has
    read are not read again.
    """
    def kept(job: str, report: Callable[[StreamRun], DataFrame]) -> DataFrame:
        return report(StreamRun(spark, job, tables_dir, cfg, out_dir, max_files_per_trigger))

    return ReportSet(
        weekly_core=kept("weekly_core", stream_weekly_core).cache(),
        weekly_hits=kept("weekly_verification_hits", stream_weekly_verification_hits).cache(),
        top_rules=R.top_rules_by_week(kept("rule_weekly_stats", stream_rule_weekly_stats), cfg.top_k).cache(),
        period_trend=kept("period_alert_trend", stream_period_alert_trend).cache(),
        fraud_trend=kept("fraud_rate_trend", stream_fraud_rate_trend).cache(),
        funnel=kept("amount_band_funnel", stream_amount_band_funnel).cache())
