"""Differences between sources against a term-by-term sum.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from alertscope.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], least: int, top: int) -> Counter:
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = Counter()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        usual = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(p[t] - usual[t], t) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out.update((lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < top)
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["Ka", "lo", "mi", "É", "é", "ner", "x1y", "don't", "🙂", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, " ".join(rng.choices(words[i % 5:], k=rng.randint(0, 60))), rng.choice(["en", "fr", None]), f"s{rng.randrange(19)}")
            for i in range(400)]
    rows += [(900 + i, t, "en", s) for i, (t, s) in enumerate([(None, "silent"), ("", None), ("only here", "s1"), ("lo " * 9000, "s1")])]
    return [*rows, rows[0], (None, "one", "rare", "a"), (None, None, "rare", "b"), (None, None, None, None)]


@pytest.mark.parametrize("sources, terms", [(16, 512), (4, 7)])
def test_sums_over_joint_tables(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", terms)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string").withColumn("item", divergence.F.lit(1))
    found = divergence.source_divergence(docs.repartition(3), least_documents=12, top_terms=5)
    assert Counter(map(tuple, found.collect())) == expected(made_up_rows(), 12, 5)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
