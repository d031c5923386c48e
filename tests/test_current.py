"""The current transactions table, maintained over two loads."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from alertscope.plans import jobs
from alertscope.plans.current import TXN_COLUMNS, CurrentTransactions
from conftest import tables_dir


def _rank(row, load):
    flag = row["fraud_flag"]
    rest = tuple((row[c] is not None, row[c]) for c in TXN_COLUMNS if c not in ("fraud_flag", "created_at"))
    return (load, flag is not None, flag if flag is not None else -1, row["created_at"], rest)


def test_two_loads_give_one_current_row_per_id(spark, scratch_dir):
    rows = pq.read_table(f"{tables_dir('odd')}/txn_results.parquet").to_pylist()
    half = len(rows) // 2
    loads = {1: rows[:half], 2: rows[half:]}
    table = CurrentTransactions(spark, scratch_dir)
    schema = spark.read.parquet(f"{tables_dir('odd')}/txn_results.parquet").select(*TXN_COLUMNS).schema
    for load_id, part in loads.items():
        assert table.upsert(spark.createDataFrame(part, schema), load_id)
    assert not table.upsert(spark.createDataFrame(loads[2], schema), 2)

    expected, copies = {}, defaultdict(int)
    for load_id, part in loads.items():
        for r in part:
            copies[r["transaction_id"]] += 1
            best = expected.get(r["transaction_id"])
            if best is None or _rank(r, load_id) > best[0]:
                expected[r["transaction_id"]] = (_rank(r, load_id), r, load_id)

    got = {r.transaction_id: r for r in table.read().collect()}
    assert got.keys() == expected.keys()
    for tid, (_, row, load_id) in expected.items():
        g = got[tid]
        assert g.copies == copies[tid] and g.last_load == load_id
        assert g.fraud_flag == row["fraud_flag"] and g.created_at == row["created_at"]


def test_small_load_rewrites_only_its_bucket(spark, scratch_dir):
    path = f"{tables_dir('odd')}/txn_results.parquet"
    txns = spark.read.parquet(path).select(*TXN_COLUMNS)
    table = CurrentTransactions(spark, scratch_dir)
    assert table.upsert(txns, 1)
    before = {r.transaction_id: r for r in table.read().collect()}
    one_id = sorted(before)[0]
    relabelled = txns.where(txns.transaction_id == one_id).limit(1).withColumn("fraud_flag", txns.fraud_flag * 0 + 1)
    assert table.upsert(relabelled, 2)
    written = [c for c in table.paths.children(table._version(2)) if c.startswith("bucket=")]
    assert len(written) == 1
    after = {r.transaction_id: r for r in table.read().collect()}
    assert after.keys() == before.keys()
    assert after[one_id].last_load == 2 and after[one_id].copies == before[one_id].copies + 1
    assert all(after[t] == before[t] for t in before if t != one_id and after[t].last_load == 1)


def test_late_load_is_merged_and_the_bucket_count_stays(spark, scratch_dir):
    txns = spark.read.parquet(f"{tables_dir('odd')}/txn_results.parquet").select(*TXN_COLUMNS)
    ids = sorted(r.transaction_id for r in txns.select("transaction_id").distinct().collect())
    first, late = txns.where(txns.transaction_id < ids[10]), txns.where(txns.transaction_id >= ids[10])
    assert CurrentTransactions(spark, scratch_dir, buckets=8).upsert(first, 3)
    again = CurrentTransactions(spark, scratch_dir, buckets=32)
    assert again.buckets == 8 and again.upsert(late, 2) and not again.upsert(late, 2)
    got = [r.transaction_id for r in again.read().collect()]
    assert sorted(got) == ids


def test_job_merges_new_files_once(spark, scratch_dir):
    txns = spark.read.parquet(f"{tables_dir('odd')}/txn_results.parquet")
    folder = f"{scratch_dir}/tables"
    txns.limit(50).coalesce(1).write.parquet(f"{folder}/txn_results.parquet")
    job = lambda: sum(r.copies for r in jobs.current_transactions_upsert_job(spark, folder, f"{scratch_dir}/out").collect())
    assert job() == job() == 50
    txns.limit(70).coalesce(1).write.mode("append").parquet(f"{folder}/txn_results.parquet")
    assert job() == job() == 120


def test_files_of_one_write_are_one_load(spark, scratch_dir):
    txns = spark.read.parquet(f"{tables_dir('odd')}/txn_results.parquet").where("transaction_id is not null").limit(1)
    folder = f"{scratch_dir}/tables"
    for flag in ("1", "null"):  # the unlabelled copy is in the later file
        txns.withColumn("fraud_flag", F.expr(f"cast({flag} as int)")).write.mode("append").parquet(f"{folder}/txn_results.parquet")
    for _ in range(2):
        row, = jobs.current_transactions_upsert_job(spark, folder, f"{scratch_dir}/out").collect()
        assert (row.fraud_flag, row.copies) == (1, 2)
