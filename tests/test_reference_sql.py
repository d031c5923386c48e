"""Every job that has a reference statement returns the same rows as that
statement run by DuckDB over the same tables (as a multiset, exact values)."""

from __future__ import annotations

import os

import pytest

from alertscope.plans import diagnostics as D
from alertscope.plans import jobs
from alertscope.plans import relations as R
from alertscope.sources import tables as T
from conftest import assert_same_rows, duck_rows, tables_dir

CASES = [
    ("scan_inputs", jobs.scan_inputs_job, T.SCAN_INPUTS_SQL),
    ("test_account_set", jobs.test_account_set_job, R.TEST_ACCOUNT_SET_SQL),
    ("duplicate_transaction_ids", jobs.duplicate_transaction_ids_job, D.DUPLICATE_TRANSACTION_IDS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = tables_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, d).collect(), duck_rows(d, sql))
