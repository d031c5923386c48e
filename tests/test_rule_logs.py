"""Rule-evaluation logs, parsed by Spark and by Python.  All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from alertscope.plans import relations as R

DAY = dt.datetime(2026, 7, 1)


def payload(message: str | None, **more) -> str:
    return json.dumps({"transactionId": "tx_1", "results": [{"ruleId": "r-1", "ruleName": "Näme", "errMessage": message}], **more})


#: errMessage, its rule id and whether it is a hit
MESSAGES = [
    ('{"hit": true, "ruleId": "R1"}', "R1", True),
    ('\n{"hit": true, "ruleId": "R1"}', "R1", True),
    ('\t {"hit":"true","ruleId":"R1"}\r\n', "R1", True),
    ('{"hit": "\\u0074rue", "ruleId": "R1"}', "R1", True),
    ('{"hit": "TRUE", "ruleId": "R1"}', "R1", False),
    ('{"hit": 1, "ruleId": 7}', "7", False),
    ('{"ruleId": "R1", "more": {"hit": true}}', "R1", False),
    ('{"hit": true, "ruleId": "R1"} true', None, False),
    ('{"hit": true, "ruleId": "R1"', None, False),
    ('[{"hit": true, "ruleId": "R1"}]', None, False),
    ("timeout", None, False), ("", None, False), (None, None, False),
]


def test_verdicts(spark):
    logs = spark.createDataFrame([(DAY, payload(m)) for m, *_ in MESSAGES], "logged_at timestamp_ntz, payload string")
    found = Counter((r.err_message, r.hit_rule_id, r.is_hit) for r in R.parse_rule_results(logs).collect())
    assert found == Counter(MESSAGES)
    assert R.unreadable_rule_results(logs).count() == 0


def test_payloads_with_space_around_them(spark):
    good = payload('{"hit": true, "ruleId": "R1"}')
    rows = {"\n" + good: 1, "\t\r\n " + good + "\n": 1, good: 1, '{"results": null}': 0, "\n{}": 0}
    bad = [None, "", "\n", good + good, good[:-1], "[" + good + "]", "null", " " + good]
    logs = spark.createDataFrame([(DAY, p) for p in [*rows, *bad]], "logged_at timestamp_ntz, payload string")
    assert R.parse_rule_results(logs).where("is_hit and position = 0 and transaction_id = 'tx_1'").count() == sum(rows.values())
    assert Counter(r.payload for r in R.unreadable_rule_results(logs).collect()) == Counter(bad)


def test_hits_of_verification_rules(spark):
    texts = [payload(m) for m, *_ in MESSAGES] + [payload('{"hit": true, "ruleId": "R2"}')]
    logs = spark.createDataFrame([(DAY, t) for t in texts] + [(dt.datetime(2026, 8, 1), texts[0])], "logged_at timestamp_ntz, payload string")
    wanted = spark.createDataFrame([("R1",)], "rule_id string")
    hits = R.verification_hit_events(logs, None, dt.date(2026, 7, 1), dt.date(2026, 8, 1), wanted)
    assert [tuple(r) for r in hits.collect()] == [(DAY, "tx_1", "R1", "Näme")] * 4


def test_logs_are_parsed_once(spark):
    logs = spark.createDataFrame([(DAY, "{}")], "logged_at timestamp_ntz, payload string")
    hits = R.verification_hit_events(logs, None, dt.date(2026, 7, 1), dt.date(2026, 8, 1), spark.createDataFrame([("R1",)], "rule_id string"))
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 3  # payload, element and message
