"""Quality of documents: a text classifier combined with what is known of their site.

A logistic regression on measures of the text gives each document its own
evidence.  Sites are judged by their documents' average: the mean of a host is
drawn towards the mean of all documents, and the mean of a path towards its
host's, the more so the fewer documents there are.  How strongly is estimated
from the spread between the groups themselves (empirical Bayes), by grouped
sums alone.  The posterior of a document adds the log-odds of its text to the
log-odds by which its path differs from the average.

The classifier learns from a bounded sample of labelled documents; the site
statistics cover all documents.

Defined results: a null text counts as empty, and an empty text is rejected.
Null hosts and paths form groups of their own.  Repeated rows count one by one
and get equal scores.  Without a label of either kind to learn from, the text
says nothing and every probability is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import materialised, read_table
from alertscope.llm.words import Words, hashed_words, windows

TRAINING_TEXTS = 20_000  # bound of the labelled sample
CUT = 0.5
_LONG = 12  # bytes of a long word


def _classes() -> np.ndarray:
    """For every byte: upper case, mark, digit, line break."""
    table = np.zeros((4, 256), dtype=bool)
    for b in range(128):
        c = chr(b)
        table[:, b] = c.isupper(), not c.isalnum() and c not in " \t\n\v\f\r.,", c.isdigit(), c == "\n"
    return table


CLASSES = _classes()


def features(words: Words) -> np.ndarray:
    """Measures of each text, one row per text."""
    n = len(words.counts)
    size, count = np.maximum(np.diff(words.bounds), 1), np.maximum(words.counts, 1)
    within = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[words.bounds])
    shares = [within(table[words.data]) / size for table in CLASSES]
    text = np.repeat(np.arange(n), words.counts)
    distinct = lambda hashes, of: np.bincount(of[np.unique(_keyed(hashes, of), return_index=True)[1]], minlength=n)
    pairs, pair_counts = windows(words, 2)
    of_pair = np.repeat(np.arange(n), pair_counts)
    next_same = np.zeros(len(text), dtype=bool)
    next_same[1:] = (np.diff(words.hashes) == 0) & (np.diff(text) == 0)
    ends = np.append(words.starts[1:], len(words.data))
    long = np.bincount(text, weights=ends - words.starts > _LONG, minlength=n)
    return np.column_stack([
        *shares, *(np.sqrt(s) for s in shares[:2]), distinct(words.hashes, text) / count,
        distinct(pairs, of_pair) / np.maximum(pair_counts, 1), np.bincount(text, weights=next_same, minlength=n) / count,
        long / count, np.log1p(words.counts), size / count / 10, words.counts == 0]).astype(np.float64)


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def all_features(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(features, hashed_words(texts))


class LogisticRegression:
    """Log loss with a quadratic penalty, by Newton's method, on standardised columns."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        x = self._columns(rows)
        self.weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - labels) + penalty * self.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
            move = np.linalg.solve(curve, slope)
            self.weights -= move
            if np.abs(move).max() < 1e-6:
                break

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(z)), z, z ** 2])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._columns(rows) @ self.weights, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> LogisticRegression | None:
    """The text classifier from ``most`` labelled documents at most, chosen by a hash of their ids."""
    sample = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in all_features(texts) for row in part.tolist()], pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", measured("text").alias("x"), F.col("quality").cast("double").alias("y")).toArrow()
            .sort_by("doc_id"))  # the order of sums, and so their last digits, are the same in each run
    y = rows["y"].to_numpy()
    if len(set(y)) < 2:
        return None
    return LogisticRegression(np.array(rows["x"].to_pylist()), y)


def text_probability(text: Column, model: LogisticRegression | None) -> Column:
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.probabilities, all_features(texts))]))

    return probability(text)


def _strength(groups: DataFrame, mean: str, parent: str) -> DataFrame:
    """How many documents the parent's mean counts for, from the spread of the groups' means.

    The variance between groups is what their spread exceeds the noise of means
    of n documents by; the smaller it is, the stronger the parent.
    """
    n, inner = F.sum("n"), F.sum(F.col("squares") - F.col("n") * F.col(mean) ** 2)
    spread = F.sum(F.col("n") * (F.col(mean) - F.col(parent)) ** 2)
    noise = inner / F.greatest(n - F.count("*"), F.lit(1))
    between = F.greatest((spread - F.count("*") * noise) / n, F.lit(1e-6))
    return groups.agg(F.greatest(noise / between, F.lit(1.0)).alias("strength"))


def path_posteriors(rows: DataFrame) -> DataFrame:
    """host, path, the posterior mean quality of the path, and the mean of all documents.

    ``rows`` has host, path and the probability p of each document.
    """
    paths = materialised(rows.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares")))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = paths.agg((F.sum("total") / F.sum("n")).alias("overall"))
    hosts = hosts.join(F.broadcast(overall)).withColumn("mean", F.col("total") / F.col("n"))
    hosts = (hosts.join(F.broadcast(_strength(hosts, "mean", "overall")))
             .select(F.col("host").alias("h"), "overall",
                     ((F.col("total") + F.col("strength") * F.col("overall")) / (F.col("n") + F.col("strength"))).alias("host_mean")))
    paths = (paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
             .withColumn("mean", F.col("total") / F.col("n")))
    return (paths.join(F.broadcast(_strength(paths, "mean", "host_mean")))
            .select("host", "path", "overall",
                    ((F.col("total") + F.col("strength") * F.col("host_mean")) / (F.col("n") + F.col("strength"))).alias("path_mean")))


def classify(docs: DataFrame, labels: DataFrame, host: str = "host", path: str = "path", cut: float = CUT) -> DataFrame:
    """One row per document: doc_id, host, path, text_score, site_score, score and kept."""
    model = fit(docs, labels)
    odds = lambda c: F.log(F.greatest(F.col(c), F.lit(1e-9)) / F.greatest(1 - F.col(c), F.lit(1e-9)))
    rows = materialised(docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                                    text_probability(F.col("text"), model).alias("p")))
    sites = path_posteriors(rows).toDF("h", "q", "overall", "path_mean")
    return (rows.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
            .withColumn("score", 1 / (1 + F.exp(-(odds("p") + odds("path_mean") - odds("overall")))))
            .select("doc_id", "host", "path", F.col("p").alias("text_score"), F.col("path_mean").alias("site_score"),
                    "score", (F.col("score") >= cut).alias("kept")))


def classify_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the host, and its language the path below it."""
    return classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                    host="source", path="lang")
