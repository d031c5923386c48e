"""Account groups against a brute-force union-find, on the odd-row tables and
on a made-up chain long enough to need several rounds."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from alertscope.operators.components import component_roots
from alertscope.plans.diagnostics import linked_account_groups
from alertscope.sources import schemas
from conftest import tables_dir


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(x):
        parent.setdefault(x, x)

    for account, entity in rows:
        if account is not None:
            add(("a", account))
        if account is not None and entity is not None:
            add(("e", entity))
            ra, rb = find(("a", account)), find(("e", entity))
            if ra != rb:
                parent[ra] = rb
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        accounts = sorted(n[1] for n in nodes if n[0] == "a")
        entities = [n for n in nodes if n[0] == "e"]
        for a in accounts:
            out[a] = (accounts[0], len(accounts), len(entities))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_groups_equal_union_find(spark, folder):
    path = f"{tables_dir(folder)}/txn_results.parquet"
    rows = pq.read_table(path, columns=["account_id", "entity_id"]).to_pylist()
    expected = brute_force([(r["account_id"], r["entity_id"]) for r in rows])
    got = {r.account_id: (r.group_id, r.accounts, r.entities)
           for r in linked_account_groups(spark.read.parquet(path)).collect()}
    assert got == expected


def test_long_chain_converges(spark):
    # A made-up chain acc00 - ent00 - acc01 - ent01 - ... of 40 accounts, plus a lone account.
    rows = [(f"acc{i:02d}", f"ent{i:02d}") for i in range(40)] + [(f"acc{i + 1:02d}", f"ent{i:02d}") for i in range(39)]
    rows.append(("lone", None))
    df = spark.createDataFrame([(None, a, e, None, None, None, None, None, None, None, None, None)
                                for a, e in rows], schemas.TXN_RESULTS)
    got = {r.account_id: (r.group_id, r.accounts, r.entities) for r in linked_account_groups(df).collect()}
    assert got == brute_force(rows)
    assert got["acc39"] == ("acc00", 40, 40) and got["lone"] == ("lone", 1, 0)


def test_roots_of_two_triangles(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("d", "b"), ("x", "y"), ("y", "z")], "u string, v string")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "x", "z": "x"}
