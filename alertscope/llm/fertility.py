"""Quality rules from tokeniser fertility.

A text that a public vocabulary was made for breaks into few, varied tokens.
Junk breaks into many short ones, into bytes, or into the same few over and
over.  Four measures show this: characters per token of two vocabularies, one of
them for many languages, and for the other also the share of tokens that are
single bytes and the entropy of the tokens relative to the most that their
number allows.  A text outside one band of usual values is rejected.

Each language has its own bands, between outer percentiles of its texts that are
labelled good and pass the basic rules.  All such texts count.  A language with
too few of them has bands from all its texts that pass the basic rules: the
quartiles, widened by a multiple of their distance.

The basic rules count words, symbols, repeated lines and repeated word runs.

Defined results: a null or empty text has no words and fails the basic rules.
Texts without a language form a group of their own.  Repeated rows get equal
results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import materialised, read_table
from alertscope.llm.tokens import MANY_LANGUAGES_FILE, byte_encoding, distinct_words, model_bytes, token_counts, word_tokens
from alertscope.llm.words import Words, hashed_words, windows

SYMBOLS = b"#*$%&|<>"
BLANK = " \t\n\v\f\r"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # of all words, in repeated runs
RUN = 3
LEAST_GOOD = 20  # labelled texts from which a language's bands are taken
SPREAD = 1.5  # without them, how many quartile distances a band reaches beyond the quartiles
MEASURES = ("chars_per_token", "many_languages_chars_per_token", "byte_share", "entropy")
# Share of the good texts beyond either end of a band.  Characters per token of the
# vocabulary for many languages tell junk best; the others are for extremes.
TAILS = {"chars_per_token": 0.001, "many_languages_chars_per_token": 0.01, "byte_share": 0.001, "entropy": 0.001}
RARE_BYTES = 0.02  # byte share that a few rare characters may add to any text
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, run: int = RUN) -> np.ndarray:
    """Per text, the words inside runs of ``run`` words that the text has twice or more."""
    hashes, counts = windows(words, run)
    texts = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, texts))
    same = (np.diff(hashes[order]) == 0) & (np.diff(texts[order]) == 0)
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    first_words = (np.arange(len(hashes)) + np.repeat(words.offsets[:-1] - np.cumsum(counts) + counts, counts))[twice]
    covered = np.zeros(len(words.hashes), dtype=bool)
    for k in range(run):
        covered[first_words + k] = True
    return _per_text(covered, words.offsets)


def basic_counts(words: Words, texts: list[str | None]) -> dict[str, np.ndarray]:
    counted = np.repeat(np.arange(len(words.counts)), words.counts)
    leading = (words.data & 0xC0) != 0x80  # one byte of each character
    blank = np.isin(words.data, np.frombuffer(BLANK.encode(), np.uint8))
    return {
        "n_words": words.counts,
        "word_chars": _per_text(leading & ~blank, words.bounds) if len(counted) else words.counts * 0,
        "n_symbols": _per_text(_SYMBOL[words.data], words.bounds),
        "n_dup_lines": np.array([repeated_lines(t or "") for t in texts], dtype=np.int64),
        "n_repeat_words": repeated_words(words),
    }


def token_measures(words: Words, word_chars: np.ndarray, tokenizer, encoding) -> dict[str, np.ndarray]:
    """The measures of each text by the tokens of both vocabularies."""
    n = len(words.counts)
    distinct, which = distinct_words(words)
    tokens, total = word_tokens(words, distinct, which, tokenizer)
    text = np.repeat(np.arange(n), total)
    vocabulary = tokenizer.vocab_size()
    is_byte = np.array([tokenizer.is_byte(i) for i in range(vocabulary)])
    kinds, seen = np.unique(text * vocabulary + tokens, return_counts=True)
    of = kinds // vocabulary
    share = seen / np.maximum(total, 1)[of]
    entropy = np.bincount(of, weights=-share * np.log2(share), minlength=n)
    return {"chars_per_token": word_chars / np.maximum(total, 1),
            "many_languages_chars_per_token": word_chars / np.maximum(token_counts(words, distinct, which, encoding), 1),
            "byte_share": np.bincount(text, weights=is_byte[tokens], minlength=n) / np.maximum(total, 1),
            "entropy": entropy / np.log2(np.maximum(total, 2))}


def measure(docs: DataFrame, model: bytes, many_languages: bytes) -> DataFrame:
    """doc_id, lang, the basic counts and the token measures of every text."""
    shared = docs.sparkSession.sparkContext.broadcast((model, many_languages))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer = SentencePieceProcessor(model_proto=shared.value[0])
        encoding = byte_encoding(shared.value[1])
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                part = batch.slice(words.first, len(words.counts))
                counts = basic_counts(words, part.column("text").to_pylist())
                tokens = token_measures(words, counts["word_chars"], tokenizer, encoding)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
                     *(pa.array(tokens[m]) for m in MEASURES)], names=["doc_id", "lang", *COUNTS, *MEASURES])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(measured, "doc_id long, lang string, " + ", ".join(
        [f"{c} long" for c in COUNTS] + [f"{m} double" for m in MEASURES]))


def usual_bands(measured: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """For each language the lower and upper end of every measure's band, as <measure>_low and _high.

    ``labels`` has doc_id and quality, which is 1 for good texts.
    """
    ends = lambda m, low: F.percentile_approx(m, F.array(F.lit(low), F.lit(1 - low)), 10_000)
    reach = lambda m: (F.col(m)[1] - F.col(m)[0]) * SPREAD
    bands = (measured.groupBy("lang").agg(*[ends(m, 0.25).alias(m) for m in MEASURES])
             .select("lang", *[F.array(F.col(m)[0] - reach(m), F.col(m)[1] + reach(m)).alias(m) for m in MEASURES]))
    if labels is not None:
        good = (measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
                .groupBy(F.col("lang").alias("good_lang")).agg(F.count("*").alias("n"), *[ends(m, TAILS[m]).alias(f"good_{m}") for m in MEASURES])
                .where(F.col("n") >= LEAST_GOOD))
        bands = (bands.join(good, F.col("lang").eqNullSafe(F.col("good_lang")), "left")
                 .select("lang", *[F.coalesce(f"good_{m}", m).alias(m) for m in MEASURES]))
    rare = {"byte_share": RARE_BYTES}
    return bands.select("lang", *[F.col(m)[0].alias(f"{m}_low") for m in MEASURES],
                        *[(F.col(m)[1] + rare.get(m, 0.0)).alias(f"{m}_high") for m in MEASURES])


def judge(docs: DataFrame, model: bytes, many_languages: bytes, labels: DataFrame | None = None) -> DataFrame:
    """One row per document: its counts and measures, base_failed and kept.

    ``model`` is a SentencePiece vocabulary with byte fallback, ``many_languages``
    a byte vocabulary as ranks.
    """
    rows = materialised(measure(docs, model, many_languages).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) |
        (F.col("n_repeat_words") > F.lit(MOST_REPEATED) * F.col("n_words"))))
    bands = usual_bands(rows.where(~F.col("base_failed")), labels).withColumnRenamed("lang", "band_lang")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return (rows.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", *COUNTS, *MEASURES, "base_failed", (~F.col("base_failed") & usual).alias("kept")))


def judge_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The quality rules applied to every document."""
    return judge(read_table(spark, tables_dir, "documents"), model_bytes(tokenizer_dir),
                 model_bytes(tokenizer_dir, MANY_LANGUAGES_FILE), read_table(spark, tables_dir, "labels"))
