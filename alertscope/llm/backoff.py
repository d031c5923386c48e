"""Language-model scores from n-gram counts of the whole corpus (stupid backoff).

A text is scored by how well all other texts predict it.  A word costs the
logarithm of

    c(previous, word) / c(previous)       if another text has the pair,
    0.4 * c(word) / (number of words)     if none has.

Counts cover all texts.  A text's own occurrences are taken off the pair
counts, so it cannot vouch for itself.

The texts are exploded into their pairs, and the pairs are dealt into buckets by
hash, so that all occurrences of a pair meet in one bucket.  Their sum is the pair's
count, by which each occurrence is scored on the spot.  What a text's pairs cost is
then dealt into buckets by document and summed.  A bucket's values travel as lists,
many to a row, since single rows would cost far more than the sums.

Words are told apart by their full 64-bit hashes, and the table of their counts
grows with the vocabulary.  Two bounded parts of the tables travel with every
task and spare most of the traffic:

* The most frequent words are numbered.  A pair of them fits into one value, and
  their counts are at hand.  Counts of other words are joined by shuffle.
* Pairs of the very commonest words are counted beforehand and scored where the
  text is read.  They would otherwise meet in a few tasks, however many there are.

Defined results: a null or empty text has no words and a null score.  Rows that
repeat a doc_id are scored as one document, as are all rows without one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import read_table, stored
from alertscope.llm.words import Words, hashed_words, mix

BACKOFF = 0.4
NUMBER_BITS = 20
MOST_FREQUENT = 1 << NUMBER_BITS  # numbered words at most
COMMONEST = 1024  # words whose pairs are counted beforehand
START = 0  # stands before the first word of a text
RARE = np.uint64(1 << 63)  # set in the hash of a word without a number
CHUNK_BYTES = 1 << 20  # of text looked at together
HELD_PAIRS = 1 << 19  # pairs that a task keeps before it passes them on
BUCKET_WORDS = 1_500_000  # words with their pairs in one bucket, on average


@dataclass
class Vocabulary:
    """The numbered words, the most frequent first, and the counts of the commonest pairs."""

    hashes: np.ndarray  # uint64, ascending
    numbers: np.ndarray  # number of each hash
    logs: np.ndarray  # logarithm of the count, by number
    total: int  # words in all texts
    pairs: np.ndarray  # counts by the numbers of the first and the second word

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or a negative value that tells other words apart."""
        codes = (hashes | RARE).view(np.int64)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            codes = np.where(self.hashes[place] == hashes, self.numbers[place], codes)
        return codes


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n.  START counts the texts with words."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True, chunk_bytes=CHUNK_BYTES):
                known, times = np.unique(words.hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(known, np.uint64(START)).view(np.int64)),
                     pa.array(np.append(times, np.count_nonzero(words.counts)).astype(np.int64))], names=["word", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(counted, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def numbered_words(counts: DataFrame, most_frequent: int) -> Vocabulary:
    """The vocabulary of at most ``most_frequent`` words, without counts of pairs.

    Words of equal frequency are numbered together or not at all.
    """
    least, room = 1 << 62, most_frequent
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    for n, words in sizes.limit(most_frequent).collect():
        room -= words
        if room < 0:
            break
        least = n
    table = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    hashes, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    by_count, by_hash = np.lexsort((hashes, -n)), np.argsort(hashes)
    numbers = np.empty(len(n), dtype=np.int32)
    numbers[by_count] = np.arange(len(n))
    total = counts.where(F.col("word") != START).agg(F.sum("n")).first()[0] or 1
    return Vocabulary(hashes[by_hash], numbers[by_hash], np.log(n[by_count]), total, np.zeros((0, 0), np.int64))


def _pair_codes(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a run of texts as codes, and the places of each word and the one before it among them."""
    distinct, word = np.unique(np.append(words.hashes, np.uint64(START)), return_inverse=True)
    before = np.roll(word, 1)[:-1]
    before[words.offsets[:-1][words.counts > 0]] = word[-1]
    return vocabulary.codes(distinct), before, word[:-1]


def common_pair_counts(docs: DataFrame, vocabulary: Vocabulary, commonest: int) -> np.ndarray:
    """How often each two of the commonest words follow each other in all texts."""
    size = min(commonest, len(vocabulary.hashes))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True, chunk_bytes=CHUNK_BYTES):
                codes, before, word = _pair_codes(words, shared.value)
                common = (codes >= 0) & (codes < size)
                both = common[before] & common[word]
                sums += np.bincount(codes[before[both]] * size + codes[word[both]], minlength=size * size)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "n"])

    table = np.zeros(size * size, dtype=np.int64)
    if size:
        found = (docs.select(F.col("text").cast("string")).mapInArrow(counted, "cell long, n long")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
        table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


LISTS = {"doc_id": pa.int64(), "times": pa.int64(), "pair": pa.int64(), "before": pa.int64(), "word": pa.int64(),
         "unseen": pa.int64(), "total": pa.float64()}
PAIRS = "kind int, bucket int, " + ", ".join(f"{c} array<{'double' if c == 'total' else 'long'}>" for c in LISTS)
NUMBERED, HASHED, SUMS = range(3)  # pairs that consist of two numbers, other pairs, and sums by document


def packed(kind: int, bucket: np.ndarray, **values: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its values as lists; columns not given are null."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values[c], t).take(pa.array(order))) if c in values else pa.nulls(len(found), pa.list_(t))
             for c, t in LISTS.items()]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), kind, np.int32)), pa.array(found.astype(np.int32)), *lists],
                                      names=["kind", "bucket", *LISTS])


def unpacked(rows: pa.Table, kind: int, *columns: str) -> list[pa.Array]:
    """The values of all rows of one kind."""
    rows = rows.filter(pc.equal(rows["kind"], kind))
    return [pa.concat_arrays([pa.array([], LISTS[c]), *(chunk.flatten() for chunk in rows[c].chunks)]) for c in columns]


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    # Small types are sorted much faster.
    return (mix(values.view(np.uint64)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def text_pairs(docs: DataFrame, shared, backoff: float, buckets: int) -> DataFrame:
    """The distinct pairs of neighbouring words of each text that are not among the commonest, by bucket.

    ``pair`` tells pairs apart, and ``times`` is how often the text has it.  ``before``
    and ``word`` are the codes of the two words, left out where ``pair`` consists of
    their numbers.  Each text has one entry among the sums, even if it has no words:
    how many it has (``times``), and what its commonest pairs cost.
    """

    def pairs_of(words: Words, ids: pa.Array) -> Iterator[tuple]:
        known = shared.value
        codes, before, word = _pair_codes(words, known)
        n = len(words.counts)
        texts = np.repeat(np.arange(n), words.counts)
        keys, times = np.unique((texts * len(codes) + before) * len(codes) + word, return_counts=True)
        texts, pair = np.divmod(keys, len(codes) ** 2)
        before, word = codes[pair // len(codes)], codes[pair % len(codes)]
        size = len(known.pairs)
        common = (np.minimum(before, word) >= 0) & (np.maximum(before, word) < size)
        b, w, t = before[common], word[common], times[common]
        others = known.pairs[b, w] - t
        cost = t * np.where(others > 0, np.log(np.maximum(others, 1)) - known.logs[b], math.log(backoff / known.total) + known.logs[w])
        unseen, total = (np.bincount(texts[common], weights, n) for weights in (t * (others == 0), cost))
        ids = ids.slice(words.first, n)
        yield SUMS, np.arange(n), {"doc_id": ids, "times": words.counts.astype(np.int64), "unseen": unseen.astype(np.int64), "total": total}

        numbered = np.minimum(before, word) >= 0
        these = numbered & ~common
        pair = (before[these] << NUMBER_BITS) + word[these]
        yield NUMBERED, pair, {"doc_id": ids.take(pa.array(texts[these])), "times": times[these], "pair": pair}
        before, word = before[~numbered], word[~numbered]
        pair = (mix(mix(before.view(np.uint64)) + word.view(np.uint64)) | RARE).view(np.int64)
        yield HASHED, pair, {"doc_id": ids.take(pa.array(texts[~numbered])), "times": times[~numbered], "pair": pair, "before": before, "word": word}

    def joined(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        for kind in (NUMBERED, HASHED, SUMS):
            parts = [(keys, values) for k, keys, values in held if k == kind]
            if parts:
                together = {c: (pa.concat_arrays if c == "doc_id" else np.concatenate)([values[c] for _, values in parts]) for c in parts[0][1]}
                yield packed(kind, bucket_of(np.concatenate([keys for keys, _ in parts]), buckets), **together)

    def exploded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True, chunk_bytes=CHUNK_BYTES):
                for part in pairs_of(words, batch.column("doc_id")):
                    held.append(part)
                    size += len(part[1])
                if size >= HELD_PAIRS:
                    yield from joined(held)
                    held, size = [], 0
        yield from joined(held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(exploded, PAIRS)


def summed(ids: pa.Array, *values: np.ndarray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct ids, null among them, and the sums of their values."""
    coded = ids.dictionary_encode(null_encoding="encode")
    places, n = coded.indices.to_numpy(), len(coded.dictionary)
    return coded.dictionary, [np.bincount(places, v, n).astype(v.dtype) for v in values]


def pair_costs(pairs: DataFrame, shared, backoff: float, buckets: int) -> DataFrame:
    """Sums by document of ``times``, ``unseen`` and ``total``, now in buckets of documents.

    Where a cost needs the count of a word without a number, there is an entry among the
    hashed ones: ``word`` is its code, and the logarithm of the count is to be added ``times`` times.
    """

    def scored(rows: pa.Table) -> pa.Table:
        known = shared.value
        sums = [unpacked(rows, SUMS, "doc_id", "times", "unseen", "total")]
        out = []
        for kind in (NUMBERED, HASHED):
            ids, *values = unpacked(rows, kind, "doc_id", "times", "pair", *(["before", "word"] if kind == HASHED else []))
            if not len(ids):
                continue
            times, pair, *codes = (v.to_numpy() for v in values)
            order = np.argsort(pair)
            starts = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
            others = np.empty_like(times)
            others[order] = np.repeat(np.add.reduceat(times[order], starts), np.diff(np.append(starts, len(pair))))
            others -= times
            seen = others > 0
            before, word = codes or (pair >> NUMBER_BITS, pair & (MOST_FREQUENT - 1))
            needed, sign = np.where(seen, before, word), np.where(seen, -times, times)
            rare = needed < 0
            logs = np.append(known.logs, 0.0)[np.where(rare, len(known.logs), needed)]
            cost = times * np.where(seen, np.log(np.maximum(others, 1)), math.log(backoff / known.total)) + sign * logs
            sums.append([ids, np.zeros_like(times), times * ~seen, cost])
            if rare.any():
                out.append(packed(HASHED, bucket_of(needed[rare], buckets), doc_id=ids.filter(pa.array(rare)), times=sign[rare], word=needed[rare]))
        ids, (times, unseen, total) = summed(pa.concat_arrays([s[0] for s in sums]), *(np.concatenate([s[k] for s in sums]) for k in (1, 2, 3)))
        out.append(packed(SUMS, bucket_of(ids.fill_null(0).to_numpy(), buckets), doc_id=ids, times=times, unseen=unseen, total=total))
        return pa.Table.from_batches(out)

    return pairs.groupBy("bucket").applyInArrow(scored, PAIRS)


def document_sums(costs: DataFrame) -> DataFrame:
    """doc_id, n_words, unseen and total, and a row with ``needed`` and ``times`` for each count still to be looked up."""

    def added(rows: pa.Table) -> pa.Table:
        ids, *values = unpacked(rows, SUMS, "doc_id", "times", "unseen", "total")
        ids, sums = summed(ids, *(v.to_numpy() for v in values))
        names = ["doc_id", "needed", "times", "n_words", "unseen", "total"]
        lookups = unpacked(rows, HASHED, "doc_id", "word", "times")
        none = lambda n, *types: [pa.nulls(n, t) for t in types]
        return pa.concat_tables([pa.table([ids, *none(len(ids), pa.int64(), pa.int64()), *sums], names=names),
                                 pa.table([*lookups, *none(len(lookups[0]), pa.int64(), pa.int64(), pa.float64())], names=names)])

    return costs.groupBy("bucket").applyInArrow(added, "doc_id long, needed long, times long, n_words long, unseen long, total double")


def score_texts(docs: DataFrame, backoff: float = BACKOFF, most_frequent: int = MOST_FREQUENT, commonest: int = COMMONEST) -> DataFrame:
    """One row per document: doc_id, n_words, unseen (words backed off) and score, the mean log probability."""
    counts = stored(word_counts(docs), "word-counts")
    vocabulary = numbered_words(counts, most_frequent)
    vocabulary.pairs = common_pair_counts(docs, vocabulary, commonest)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    buckets = vocabulary.total // BUCKET_WORDS + 1
    costs = pair_costs(text_pairs(docs, shared, backoff, buckets), shared, backoff, buckets)
    sums = stored(document_sums(costs), "document-sums")
    rare = (sums.where("needed is not null").select("doc_id", "needed", "times")
            .join(counts.select(F.col("word").bitwiseOR(F.lit(-1 << 63)).alias("needed"), "n"), "needed")
            .select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("unseen"), (F.col("times") * F.log("n")).alias("total")))
    return (sums.where("needed is null").select(*rare.columns).unionByName(rare).groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), F.sum("unseen").alias("unseen"), F.sum("total").alias("total"))
            .select("doc_id", "n_words", "unseen", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score")))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return score_texts(read_table(spark, tables_dir, "documents"))
