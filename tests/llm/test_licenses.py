"""License phrases and notices against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from alertscope.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    notices = [t for _, t in licenses.TEMPLATES]
    filler = sorted({w for t in notices for w in t.split()}) + ["cc", "by", "all", "rights", "reserved", "general", "été"]
    texts = [" ".join(rng.choices(filler, k=rng.randint(1, 90))) for _ in range(60)]
    for notice in notices:
        long = rng.choices(["lorem", "the", "of", "É"], k=rng.randint(0, 70))
        at = rng.randint(0, len(long))
        texts.append(", ".join([*long[:at], *notice.upper().split(), *long[at:]]))
    return [*texts, None, "", " .,;", "CC-BY", "cc by cc by", "All rights. Reserved!", "all rights", "allrights reserved",
            "İ general\npublic\tlicense", "word " * 50_000 + "all rights reserved"]


def expected(text: str | None) -> tuple:
    words = words_of(text)
    places, base = [], set()
    for phrase, label in licenses.PHRASES.items():
        at = [i for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places, base = places + at, base | ({label} if at else set())
    labels, best = set(base), 0.0
    for start in range(0, len(words), licenses.STEP):
        block = set(words[start:start + 2 * licenses.STEP])
        for label, notice in licenses.TEMPLATES:
            share = len(block & set(notice.split())) / len(set(notice.split()))
            if share >= licenses.CONTAINMENT:
                labels, best = labels | {label}, max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), 1.0 if places else round(best, 9))


def test_labels_equal_a_plain_search(spark):
    rows = list(enumerate(odd_texts()))
    rows += [rows[0], (None, rows[3][1]), (1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, labels string").repartition(4)
    found = Counter((r[0], *r[1:-1], round(r.score, 9)) for r in licenses.scan_licenses(docs).collect())
    assert found == Counter((i, *expected(t)) for i, t in rows)
    assert sum(1 for _, t in rows if expected(t)[5]) > len(licenses.TEMPLATES)


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
