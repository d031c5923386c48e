"""Tokens of public vocabularies for whole Arrow columns.

Words are tokenised one by one: no vocabulary has a piece that spans two words,
so the distinct words of a few megabytes of text are encoded once.
"""

from __future__ import annotations

import base64
import os

import numpy as np

from alertscope.llm.words import SPACE, Words

MODEL_FILE = "piece_bpe_32k.model"
MANY_LANGUAGES_FILE = "byte_bpe_multi_50k.tiktoken"
# Where the vocabulary for many languages splits a text before it looks for tokens.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at a time: the time for one run of letters grows with its square.
PART = 200


def model_bytes(tokenizer_dir: str | None = None, file: str = MODEL_FILE) -> bytes:
    """A vocabulary file; its folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def byte_encoding(ranks: bytes):
    """The encoding of a file with one token and its rank in each line."""
    from tiktoken import Encoding

    lines = (line.split() for line in ranks.splitlines())
    return Encoding("words", pat_str=SPLITS, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines}, special_tokens={})


def distinct_words(words: Words) -> tuple[list[str], np.ndarray]:
    """The distinct words, and for each word in order which of them it is.

    ``words`` must end at white space, not at punctuation.
    """
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    ends = np.union1d(np.flatnonzero(SPACE[words.data]), words.bounds)
    starts, raw = words.starts[first], words.data.tobytes()
    stops = ends[np.searchsorted(ends, starts, side="right")]
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), stops.tolist())], which


def token_counts(words: Words, distinct: list[str], which: np.ndarray, encoding) -> np.ndarray:
    """How many tokens of a byte encoding each text has, a space before each word included."""
    encode = encoding.encode_ordinary
    sizes = np.array([len(encode(" " + w)) if len(w) < PART else sum(len(encode(part)) for part in parts(" " + w)) for w in distinct], dtype=np.int64)
    return np.diff(np.concatenate(([0], np.cumsum(sizes[which])))[words.offsets])


def parts(word: str) -> list[str]:
    return [word[k:k + PART] for k in range(0, len(word), PART)]


def word_tokens(words: Words, distinct: list[str], which: np.ndarray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in order, and how many each text has."""
    pieces = tokenizer.encode(distinct, num_threads=1) if distinct else []
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    ids = np.fromiter((i for p in pieces for i in p), dtype=np.int64, count=int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    taken = sizes[which]  # tokens of each word of the texts
    place = np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken)
    ends = np.concatenate(([0], np.cumsum(taken)))
    return ids[np.repeat(starts[which], taken) + place], np.diff(ends[words.offsets])
