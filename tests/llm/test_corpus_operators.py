"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alertscope.llm import (backoff, exact_dedup, fertility, mixing, near_dedup, pieces, quality, sharding, tokens,
                            toxicity, warc)
from alertscope.llm.words import hashed_words

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(rng: random.Random, n: int, extra: str = "") -> str:
    syllables = ["ka", "lo", "mi", "ner", "tu", "sha", "re", "vo"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
    if extra:
        words[rng.randrange(n)] = extra
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Copies, near copies, nulls in every column, empty and long texts, repeated rows; clashing column names."""
    rng = random.Random(3)
    base = [made_up_text(rng, 120) for _ in range(12)]
    near = [" ".join(w if i != k * 7 else "changed" for i, w in enumerate(base[0].split())) for k in range(1, 6)]
    texts = [*base, *near, base[1], base[1].upper(), None, "", " \n\t ", "one two", "one two", "É é", made_up_text(rng, 30_000)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (None, base[3], "en", "s1", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_words_match_the_pattern():
    texts = [t for _, t, *_ in odd_rows()]
    chunks = [tokens.distinct_words(w) for w in hashed_words(pa.array(texts), chunk_bytes=2000)]
    found = [distinct[i] for distinct, which in chunks for i in which]
    assert found == [w for t in texts for w in WORD.findall(t or "")]


def test_exact_duplicates(docs, none):
    ids = {}
    for i, text, *_ in odd_rows():
        ids.setdefault(folded(text), []).append(i)
    expected = Counter()
    for i, text, *_ in odd_rows():
        group = ids[folded(text)]
        keep = max((g for g in group if g is not None), default=None)
        expected[i, keep, len(group), i == keep, hashlib.sha256(folded(text).encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and Counter(folded(r.text) for r in kept.collect()) == Counter(set(ids))
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    def runs(text):
        words = WORD.findall(folded(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(i, runs(t)) for i, t, *_ in odd_rows()]
    links = Counter()
    for a, (i, x) in enumerate(rows):
        links[i, sum(1 for b, (_, y) in enumerate(rows) if a != b and x and len(x & y) >= 0.8 * len(x | y))] += 1
    for block in (400, 2):  # also spread over several tasks
        assert Counter((r.doc_id, r.n_links) for r in near_dedup.similar_documents(docs, block=block).collect()) == links
    assert near_dedup.drop_near_duplicates(docs).where("doc_id in (0, 12, 13, 14, 15, 16)").count() == 1
    assert near_dedup.similar_documents(none).count() == 0


def test_one_near_duplicate_stays_without_distinct_ids(spark):
    words = made_up_text(random.Random(5), 200).split()
    near = [" ".join([*words[:-1], f"end{k}"]) for k in range(3)]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t) for t in near] + [(None, "")], "doc_id long, text string")
        assert sorted(r.text in near for r in near_dedup.drop_near_duplicates(docs).collect()) == [False, True]


def test_shards_are_even_and_stable(docs, none):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.slot_table(names, 10007), sharding.slot_table(names[:-1], 10007)
    assert max(Counter(table.tolist()).values()) - min(Counter(table.tolist()).values()) <= 1
    assert ((table != fewer) & (table != 9)).mean() < 0.1
    placed = sharding.place(docs, names, 10007)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0
    assert sharding.place(none).count() == 0


def test_mix_meets_its_targets(docs, none):
    rows = mixing.mix(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in odd_rows():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else weight[s] * unit for s in full or free}
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(2)).collect()))
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r.size for r in own) / 2
    assert mixing.mix(none).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(none).count() == 0


def test_repeated_rows_share_their_copies(spark):
    docs = spark.createDataFrame([(1, "same words here", "a")] * 7 + [(2, "other words here", "a"), (3, "more", "b")], "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id] += r.copies
    assert taken[1] % 7 and Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == taken


def test_better_documents_are_drawn_more_readily(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text", "'a' as source")
    rows = mixing.mix(docs, share=0.25, quality=F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.3)).where("copies > 0").collect()
    good = sum(r.doc_id % 2 == 0 for r in rows)
    assert len(rows) == 1000 and 2.2 < good / (1000 - good) < 3.2


def test_archives_round_trip(spark):
    rows = [(1, "http://a/x y\n", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "d", ""),
            (5, "e", "é" * 400_000), (None, "f", "<p>same</p>"), (2, None, "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, warc.shared_folder(spark, "test"), archive_bytes=500)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in warc.read_archives(archives).collect())
    latest = {"<p>same</p>": 2, "": 4, "é" * 400_000: 5}
    assert got == Counter((i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                           *(("response", None) if latest[h or ""] == i else ("revisit", latest[h or ""]))) for i, _, h in rows)
    member = warc.record(1, "u", b"text")
    for damaged in (member[:-5], member + b"junk", warc.zlib.compress(b"no header", wbits=31)):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(damaged)))


def test_token_ids_match_the_library_and_decode(docs, none):
    from sentencepiece import SentencePieceProcessor

    model = tokens.model_bytes()
    library, own = SentencePieceProcessor(model_proto=model), pieces.Transducer(model)
    rng = random.Random(5)
    texts = ["".join(rng.choices(" _ab(){}.\t\néab日12▁=-", k=rng.randrange(40))) for _ in range(2000)]
    assert [x.tolist() for x in own.encode(texts)] == library.encode(texts)
    ids = [x.tolist() for x in own.encode(texts)]
    assert own.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [t.replace("▁", " ") for t in texts]
    broken = [None, [], [own.bytes[0xFF], own.ids["a"]]]
    assert own.decode(pa.array(broken, pa.list_(pa.int32()))).to_pylist() == ["", "", "\ufffda"]
    found = pieces.encode_documents(docs, model)
    assert found.where("round_trip").count() == docs.count() and pieces.encode_documents(none, model).count() == 0
    back = found.withColumn("back", pieces.decoded(F.col("ids"), model))
    assert back.where("back <=> coalesce(text, '')").count() == docs.count()


def test_backoff_scores(docs, none):
    bags = {}
    for i, text, *_ in odd_rows():
        words = [None, *WORD.findall(folded(text))]
        bags.setdefault(i, []).append((words, Counter(zip(words, words[1:]))))
    pairs = sum((c for rows in bags.values() for _, c in rows), Counter())
    words = Counter(w for rows in bags.values() for ws, _ in rows for w in ws if w is not None)
    starts = sum(1 for rows in bags.values() for ws, _ in rows if len(ws) > 1)
    for r in backoff.score_texts(docs).collect():
        total = n = 0
        for _, own in bags[r.doc_id]:
            for (a, b), k in own.items():
                others = pairs[a, b] - k
                total += k * (math.log(others / (words[a] if a else starts)) if others
                              else math.log(0.4 * words[b] / sum(words.values())))
                n += k
        assert r.n_words == n and (r.score is None if n == 0 else r.score == pytest.approx(total / n, abs=0.02))
    assert backoff.score_texts(none).count() == 0


def test_backoff_tells_all_words_apart(spark):
    n = 20_000
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(n))), (2, None)], "doc_id long, text string")
    for most_frequent in (backoff.MOST_FREQUENT, 1):
        scores = {r.doc_id: r.score for r in backoff.score_texts(docs, most_frequent=most_frequent).collect()}
        assert scores == {1: pytest.approx(math.log(0.4 / n), abs=1e-9), 2: None}


def test_backoff_by_rare_words_alone(docs):
    results = [{r.doc_id: (r.n_words, r.unseen, r.score and round(r.score, 9)) for r in backoff.score_texts(docs, most_frequent=m, commonest=c).collect()}
               for m, c in ((backoff.MOST_FREQUENT, backoff.COMMONEST), (0, 0), (900, 5))]
    assert results[0] == results[1] == results[2]


def test_backoff_passes_on_few_rows_for_many_texts(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * k % 97}" for k in range(50))) for i in range(3000)], "doc_id long, text string").coalesce(2)
    vocabulary = backoff.numbered_words(backoff.word_counts(docs), 10)
    shared = spark.sparkContext.broadcast(vocabulary)
    pairs = backoff.text_pairs(docs, shared, 0.4, 5)
    assert pairs.count() <= 2 * 3 * 5  # tasks, kinds and buckets, not texts
    assert backoff.pair_costs(pairs, shared, 0.4, 5).count() <= 5 * 2 * 5


def test_fertility_counts(docs, none):
    vocabularies = tokens.model_bytes(), tokens.model_bytes(file=tokens.MANY_LANGUAGES_FILE)
    rows = fertility.judge(docs, *vocabularies).collect()
    encoding = tokens.byte_encoding(vocabularies[1])
    texts = {i: t for i, t, *_ in odd_rows() if i is not None}
    for r in (r for r in rows if r.doc_id is not None):
        words = WORD.findall(texts[r.doc_id] or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        if max(map(len, words), default=0) < tokens.PART:
            n_tokens = sum(len(encoding.encode_ordinary(" " + w)) for w in words)
            assert r.many_languages_chars_per_token == pytest.approx(r.word_chars / max(n_tokens, 1))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert fertility.repeated_lines("a\n\n b\na\n\n b\n b ") == 2
    assert len(rows) == docs.count() and fertility.judge(none, *vocabularies).count() == 0


def labelled(spark, column: str, bad):
    rng = random.Random(9)
    rows = [(i, bad(rng) if i % 4 == 0 else made_up_text(rng, 80), "en", f"s{i % 3}", int((i % 4 == 0) == (column == "toxic")))
            for i in range(800)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {column} int")
    return docs.drop(column), docs.select("doc_id", column)


def test_toxicity_on_held_out_texts(spark, docs):
    corpus, labels = labelled(spark, "toxic", lambda rng: made_up_text(rng, 80, rng.choice(["grumbag", "Snotwit!"])))
    net = toxicity.fit_on_labels(corpus, labels)
    rows = toxicity.score(corpus, net).join(labels, "doc_id").where(toxicity.is_held_out()).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)
    assert toxicity.score(docs, net).where("score between 0 and 1").count() == docs.count()
    assert toxicity.fit_on_labels(corpus, labels.limit(0)) is None


def test_quality_on_all_texts(spark, docs):
    corpus, labels = labelled(spark, "quality", lambda rng: made_up_text(rng, 80).upper().replace(" ", "!! "))
    rows = quality.classify(corpus, labels, "source", "lang").join(labels, "doc_id").collect()
    assert len(rows) == 800 and sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)
    assert quality.classify(docs, labels.limit(0), "source", "lang").count() == docs.count()


def test_fertility_rejects_junk_by_labelled_texts(spark, scratch_dir):
    # Made-up junk: a mark glued to every third word.
    junk = lambda rng: " ".join(w + "#" * (i % 3 == 0) for i, w in enumerate(made_up_text(rng, 400).split()))
    rng = random.Random(4)
    rows = [(i, junk(rng) if i % 4 == 0 else made_up_text(rng, 400), lang, int(i % 4 > 0)) for i, lang in enumerate(["en", "fr", None] * 134)]
    both = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    both.drop("quality").write.parquet(f"{scratch_dir}/documents.parquet")
    both.select("doc_id", "quality").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {r.doc_id: r.kept for r in fertility.judge_documents_job(spark, scratch_dir).collect()}
    assert sum(not kept[i] for i, *_, good in rows if not good) >= 95
    assert sum(kept[i] for i, *_, good in rows if good) >= 285


def test_sparse_sites_lean_on_their_host(spark):
    rows = [("h", "big", 0.9)] * 500 + [("h", "small", 0.1)] + [("g", "other", 0.3 + 0.2 * (i % 2)) for i in range(500)]
    means = {r.path: r.path_mean for r in quality.path_posteriors(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert means["small"] > 0.11 and means["big"] == pytest.approx(0.9, abs=0.02)


def test_stages_keep_the_columns(spark, docs, scratch_dir):
    corpus, labels = labelled(spark, "toxic", lambda rng: made_up_text(rng, 80, "grumbag"))
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    rows = docs.unionByName(corpus, allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch_dir)
        assert rows.columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, rows, scratch_dir).where(~F.col("round_trip")).count() == 0
