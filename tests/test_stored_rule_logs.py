"""The stored table of parsed rule logs."""

from __future__ import annotations

import datetime as dt
import json

from alertscope.plans.rule_logs import ParsedRuleLogs


def test_a_rerun_replaces_both_tables(spark, scratch_dir):
    # Made-up logs: two readable ones, one of them without results, and unreadable ones, of which one repeats.
    at = dt.datetime(2026, 8, 3, 9)
    message = json.dumps({"hit": True, "ruleId": "R1"})
    payloads = [json.dumps({"transactionId": "t", "results": [{"ruleId": "x", "ruleName": "n", "errMessage": message}, {"errMessage": "timeout"}]}),
                '{"transactionId": "u"}', None, "{cut", "{cut", "[]"]
    frame = lambda texts: spark.createDataFrame([(at, p) for p in texts], "logged_at timestamp_ntz, payload string")
    logs = ParsedRuleLogs(frame(payloads), scratch_dir)
    for _ in range(2):
        logs.store()
        assert sorted(map(tuple, logs.parsed().collect()), key=lambda r: r[2]) == [
            (at, "t", 0, "x", "n", message, "R1", True), (at, "t", 1, None, None, "timeout", None, False)]
        assert sorted((r.payload or "") for r in logs.quarantined().collect()) == ["", "[]", "{cut", "{cut"]
    later = ParsedRuleLogs(frame(payloads[1:2]), scratch_dir)
    later.store()
    assert later.parsed().count() == later.quarantined().count() == 0
