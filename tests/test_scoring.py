"""The fraud score: one row per transaction id, scores in [0, 1], and a
held-out area under the ROC curve of at least 0.72 (computed here by the
rank statistic over the held-out ids)."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from alertscope.plans import scoring
from alertscope.sources.tables import load_inputs
from conftest import tables_dir


def auc(pairs):
    ranked = sorted(pairs)
    pos = sum(1 for _, y in ranked if y == 1)
    neg = len(ranked) - pos
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mid = (i + j + 1) / 2
        rank_sum += mid * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_held_out_auc(spark, folder):
    d = tables_dir(folder)
    rows = pq.read_table(f"{d}/txn_results.parquet", columns=["transaction_id", "fraud_flag"]).to_pylist()
    label = {}
    for r in rows:
        if r["fraud_flag"] in (0, 1):
            label[r["transaction_id"]] = max(label.get(r["transaction_id"], 0), r["fraud_flag"])
    got = scoring.fraud_score_model(load_inputs(spark, d)).collect()
    assert len(got) == len({r["transaction_id"] for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in got)
    held = [(r.score, label[r.transaction_id]) for r in got if r.held_out]
    assert all(r.transaction_id in label for r in got if r.held_out)
    assert 0.15 < len(held) / len(label) < 0.25
    assert auc(held) >= 0.72
