"""Words of Arrow text columns as hashes, without building Python strings.

A word is a maximal run of characters other than space and the ASCII controls
9 to 13.  The functions work on the UTF-8 bytes of an Arrow string array, a few
megabytes at a time, so one very long text costs no more than its own size and
a batch of many texts never doubles in memory.

Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Word pattern for Spark's and Python's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = SPACE.copy()
_MARKS[[b for b in range(128) if not chr(b).isalnum()]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@dataclass
class Words:
    """The words of the texts ``first`` to ``first + len(counts)`` of a column."""

    first: int
    counts: np.ndarray  # words per text
    hashes: np.ndarray  # uint64, text after text
    starts: np.ndarray  # byte position of each word in ``data``
    data: np.ndarray  # the UTF-8 bytes of these texts
    bounds: np.ndarray  # byte position of each text in ``data``, and the end

    @property
    def offsets(self) -> np.ndarray:
        """Position of each text's first word, and the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    return bounds, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def hashed_words(column: pa.Array, fold_case: bool = False, split_marks: bool = False,
                 chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The hashed words of every text of ``column``, in runs of about ``chunk_bytes``.

    ``fold_case`` ignores the case of the letters A to Z.  ``split_marks`` also
    ends words at ASCII punctuation, which then belongs to no word.
    """
    all_bounds, all_data = utf8_bytes(column)
    first, rows = 0, len(all_bounds) - 1
    while first < rows:
        last = int(np.searchsorted(all_bounds, all_bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        bounds = all_bounds[first:last + 1]
        data, bounds = all_data[bounds[0]:bounds[-1]], bounds - bounds[0]
        yield _hash(first, data, bounds, fold_case, _MARKS if split_marks else SPACE)
        first = last


def _hash(first: int, data: np.ndarray, bounds: np.ndarray, fold_case: bool, gaps: np.ndarray) -> Words:
    if not len(data):
        return Words(first, np.zeros(len(bounds) - 1, np.int64), np.zeros(0, np.uint64),
                     np.zeros(0, np.int64), data, bounds)
    black = ~gaps[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    np.logical_not(black[:-1], out=begins[1:])
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & black)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return Words(first, counts, np.zeros(0, np.uint64), starts, data, bounds)
    lengths = np.diff(np.append(starts, len(data)))
    # A byte counts by its value and its place in the word; gaps count 0.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64), dtype=np.uint64)
    values = np.where(gaps, np.uint64(0), _VALUES[fold_case])[data[starts[0]:]]
    values *= powers[place]
    return Words(first, counts, mix(np.add.reduceat(values, starts - starts[0])), starts, data, bounds)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and how many each text has."""
    counts = np.maximum(words.counts - width + 1, 0)
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), counts
    out = words.hashes[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += words.hashes[k:n + k]
    ends = np.repeat(words.offsets[1:], words.counts)[:n]
    return mix(out[np.arange(n) + width <= ends]), counts
