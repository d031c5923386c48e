"""Toxicity of texts by a small convolutional network trained in numpy.

Words are hashed into a table of embeddings.  Filters one, two and three words
wide slide over the whole text, and each keeps its strongest response, wherever
in the text it occurs; a logistic layer turns these into a probability.  The
first coordinate of an embedding starts at the word's smoothed log-odds of
occurring in toxic texts, which lets training converge on a few thousand texts.

The cut between toxic and harmless is calibrated for each language on texts
that training has not seen, then folded into the score, so 0.5 is the cut for
all.  The language is guessed from common function words in the text itself;
no other column has a say in a score.

Training takes a bounded sample of labelled texts, as arrays of hashed words.
Scoring reads every text whole, a few megabytes at a time.

Defined results: null, empty and very short texts are padded and get the score
of a text without any evidence.  Repeated rows get equal scores.  Without a
label of either kind to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, read_table
from alertscope.llm.words import hashed_words

BUCKETS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
TRAINING_TEXTS = 12_000  # bound of the labelled sample
EPOCHS = 6

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the and of to in that with was is are for this",
    "de": "der die und das den von zu ist dem ein im auf",
    "fr": "le les des et est une dans pour qui par sur du",
    "es": "el los las y del una por con es su para al",
}
LANGUAGES = (*FUNCTION_WORDS, "other")


def _function_word_table() -> tuple[np.ndarray, np.ndarray]:
    hashes, languages = [], []
    for i, words in enumerate(FUNCTION_WORDS.values()):
        for found in hashed_words(pa.array([words])):
            hashes.extend(found.hashes)
            languages.extend([i] * len(found.hashes))
    order = np.argsort(np.array(hashes, dtype=np.uint64))
    return np.array(hashes, dtype=np.uint64)[order], np.array(languages)[order]


FUNCTION_HASHES, FUNCTION_LANGUAGES = _function_word_table()


@dataclass
class Texts:
    """Texts as bucket numbers of their words; every text ends with padding."""

    buckets: np.ndarray
    starts: np.ndarray
    language: np.ndarray


def hashed_texts(column: pa.Array) -> Iterator[Texts]:
    pad = max(WIDTHS)
    for words in hashed_words(column, fold_case=True, split_marks=True):
        texts = np.repeat(np.arange(len(words.counts)), words.counts)
        buckets = np.full(len(texts) + pad * len(words.counts), BUCKETS, dtype=np.int32)
        buckets[np.arange(len(texts)) + pad * texts] = words.hashes >> np.uint64(64 - 20)
        place = np.minimum(np.searchsorted(FUNCTION_HASHES, words.hashes), len(FUNCTION_HASHES) - 1)
        known = FUNCTION_HASHES[place] == words.hashes
        votes = np.bincount(texts[known] * len(LANGUAGES) + FUNCTION_LANGUAGES[place[known]],
                            minlength=len(words.counts) * len(LANGUAGES)).reshape(-1, len(LANGUAGES))
        language = np.where(votes.any(axis=1), votes.argmax(axis=1), len(LANGUAGES) - 1)
        yield Texts(buckets, words.offsets[:-1] + pad * np.arange(len(words.counts)), language)


@dataclass
class Network:
    embeddings: np.ndarray  # a last row of zeros serves as padding
    filters: np.ndarray  # dimensions x (widths x filters), widths one after another
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """Responses of all filters at each word."""
        products = self.embeddings[buckets] @ self.filters
        out = np.empty((len(buckets), len(WIDTHS) * FILTERS), dtype=np.float32)
        done = 0
        for i, width in enumerate(WIDTHS):
            own = out[:, i * FILTERS:(i + 1) * FILTERS]
            own[:] = products[:, done:done + FILTERS]
            for k in range(1, width):
                own[:-k] += products[k:, done + k * FILTERS:done + (k + 1) * FILTERS]
            done += width * FILTERS
        return out

    def logits(self, texts: Texts) -> np.ndarray:
        if not len(texts.starts):
            return np.zeros(0)
        strongest = np.maximum.reduceat(self.responses(texts.buckets), texts.starts, axis=0)
        return np.maximum(strongest + self.filter_bias, 0) @ self.weights + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        return _sigmoid(self.logits(texts) - self.cuts[texts.language])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _initial(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> Network:
    share, smooth = labels.mean(), 8.0
    seen = np.zeros((2, BUCKETS + 1))
    for words, label in zip(texts, labels, strict=True):
        seen[int(label), np.unique(words)] += 1
    odds = np.log((seen[1] + smooth * share) / (seen[0] + smooth * (1 - share))) - np.log(share / (1 - share))
    embeddings = np.zeros((BUCKETS + 1, DIMENSIONS), dtype=np.float32)
    known = np.flatnonzero(seen.sum(axis=0) >= 3)
    embeddings[known] = rng.normal(0, 0.1, (len(known), DIMENSIONS))
    embeddings[:, 0] = odds
    embeddings[BUCKETS] = 0
    filters = rng.normal(0, 0.2, (DIMENSIONS, sum(WIDTHS) * FILTERS)).astype(np.float32)
    filters[0] = np.abs(filters[0]) + 0.3
    n = len(WIDTHS) * FILTERS
    return Network(embeddings, filters, np.full(n, -0.5, np.float32), np.full(n, 0.1, np.float32),
                   float(np.log(share / (1 - share))))


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02,
          batch: int = 32) -> Network:
    """Fit a network to texts of bucket numbers (padding included) by Adam on the log loss."""
    rng = np.random.default_rng(7)
    net = _initial(texts, labels, rng)
    parts = {"filters": net.filters, "filter_bias": net.filter_bias, "weights": net.weights,
             "bias": np.array([net.bias], np.float32)}
    mean = {k: np.zeros_like(v) for k, v in parts.items()}
    square = {k: np.zeros_like(v) for k, v in parts.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            own = order[first:first + batch]
            buckets = np.concatenate([texts[i] for i in own])
            starts = np.concatenate(([0], np.cumsum([len(texts[i]) for i in own])))
            out = net.responses(buckets)
            # Only the strongest place of each filter passes a gradient on.
            places = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
            pooled = np.maximum(np.take_along_axis(out, places, axis=0) + net.filter_bias, 0)
            error = (_sigmoid(pooled @ net.weights + parts["bias"][0]) - labels[own]).astype(np.float32) / len(own)
            inner = error[:, None] * net.weights * (pooled > 0)
            slopes = {"weights": pooled.T @ error, "bias": np.array([error.sum()], np.float32),
                      "filter_bias": inner.sum(axis=0), "filters": np.zeros_like(net.filters)}
            done = 0
            for i, width in enumerate(WIDTHS):
                columns = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    at = np.minimum(places[:, columns] + k, len(buckets) - 1)
                    held = slice(done + k * FILTERS, done + (k + 1) * FILTERS)
                    vectors = net.embeddings[buckets[at]]
                    slopes["filters"][:, held] = np.einsum("tf,tfd->df", inner[:, columns], vectors)
                    moved = inner[:, columns, None] * net.filters[:, held].T[None]
                    np.add.at(net.embeddings, buckets[at].ravel(), -rate * 5 * moved.reshape(-1, DIMENSIONS))
                done += width * FILTERS
            net.embeddings[BUCKETS] = 0
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                parts[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
            net.bias = float(parts["bias"][0])
    return net


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the widest such gap."""
    order = np.argsort(logits)
    values, toxic = logits[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum((1 - toxic)[::-1])[::-1], [0]))
    edges = np.concatenate(([values[0] - 2], values, [values[-1] + 2]))
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    best = int(gaps.argmax())
    return float((edges[best] + edges[best + 1]) / 2)


def calibrate(net: Network, logits: np.ndarray, labels: np.ndarray, language: np.ndarray, least: int = 20) -> None:
    """Set the cut of each language; one with under ``least`` texts of either label takes the common cut."""
    if len(labels):
        net.cuts[:] = best_cut(logits, labels)
    for i in range(len(LANGUAGES)):
        own = language == i
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= least:
            net.cuts[i] = best_cut(logits[own], labels[own])


def fit(labelled: DataFrame) -> Network | None:
    """A calibrated network from the columns text and toxic of a bounded table.

    A quarter of the texts is kept from training and used to calibrate.  None
    if either label is missing.
    """

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in hashed_texts(batch.column("text")):
                n = len(texts.starts)
                offsets = pa.array(np.append(texts.starts, len(texts.buckets)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(texts.buckets)), pa.array(texts.language.astype(np.int32)),
                     batch.column("toxic").slice(done, n), batch.column("turn").slice(done, n)],
                    names=["words", "language", "toxic", "turn"])
                done += n

    rows = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("turn"))
            .mapInArrow(words, "words array<int>, language int, toxic int, turn long").toArrow())
    turn = rows["turn"].to_numpy()
    order = np.argsort(turn, kind="stable")
    texts = [np.asarray(rows["words"][int(i)].values) for i in order]
    labels = rows["toxic"].to_numpy()[order].astype(np.float32)
    language = rows["language"].to_numpy()[order]
    seen = turn[order] % 4 != 0
    if not 0 < labels[seen].sum() < seen.sum():
        return None
    net = train([t for t, s in zip(texts, seen, strict=True) if s], labels[seen])
    unseen = [t for t, s in zip(texts, seen, strict=True) if not s]
    logits = [net.logits(Texts(t, np.zeros(1, np.int64), np.zeros(1))) for t in unseen]
    calibrate(net, np.concatenate([np.zeros(0), *logits]), labels[~seen], language[~seen])
    return net


def score(docs: DataFrame, net: Network | None, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of their texts in the new column ``column``."""
    if net is None:
        return docs.withColumn(column, F.lit(0.0))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(net)  # fixed size: BUCKETS x DIMENSIONS

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.scores, hashed_texts(texts))]))

    return docs.withColumn(column, toxicity(F.col("text")))


def is_held_out():
    """A fifth of the documents, by their id, takes no part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Network | None:
    """A network from ``most`` labelled documents at most, chosen by a hash of their ids."""
    sample = (labels.where(F.col("toxic").isNotNull() & ~is_held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, cut: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``cut``."""
    own = free_name(docs, "toxicity")
    return score(docs, fit_on_labels(docs, labels), own).where(F.col(own) < cut).drop(own)


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return (score(docs, net)
            .select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
