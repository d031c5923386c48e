"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A vocabulary is compiled into three parts: a normaliser (a space in front,
spaces as a visible mark), arcs that turn the characters of a piece into its id,
and arcs that turn a character outside the vocabulary into the ids of its UTF-8
bytes.  Composed with a text they form a lattice of all ways to cut it.

Weights choose the cut.  The vocabulary is made by merging pairs in a fixed
order, so a cut is the right one if no merge would have crossed any of its
seams.  Two neighbouring pieces with such a merge weigh infinity, all others 0.
In the tropical semiring exactly one path then stays finite.  Its last piece at
any position depends on the text before it alone, so the search keeps one state
for each position, and its cost grows with the text's length.

Decoding runs the transducer the other way.

No piece spans two words, so texts are cut into words first, and each worker
remembers the paths of the words it has seen, up to a fixed number.

Defined results: null and empty texts have no ids and decode to an empty text.
All other texts come back unchanged, but for the visible mark itself, which
comes back as a space.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, read_table
from alertscope.llm.tokens import model_bytes

MARK = "▁"  # stands for a space
REMEMBERED = 100_000  # words in each of a worker's two tables
NEVER = float("inf")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Words such that no piece spans two of them.

    A word ends before a mark.  It also ends between letters and punctuation,
    unless the vocabulary joins these; characters that it joins to ASCII
    punctuation count as punctuation.
    """
    inner = [p for p in (p.lstrip(MARK) for p in pieces) if len(p) > 1]
    marks, before = {c for c in map(chr, range(128)) if not c.isalpha()}, 0
    while len(marks) > before:
        before = len(marks)
        marks.update(c for p in inner if not marks.isdisjoint(p) for c in p)
    if any(c.isascii() and c.isalpha() for c in marks):
        return re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
    own = "".join(map(re.escape, sorted(marks)))
    return re.compile(f"{MARK}*[^{own}{MARK}]+|{MARK}*[{own}]+|{MARK}+")


class Transducer:
    """A compiled vocabulary: ``encode`` and ``decode`` texts."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces \
                or not spec.normalizer_spec.add_dummy_prefix or spec.trainer_spec.model_type != 2:
            raise ValueError("only merge vocabularies that leave characters as they are can be compiled")
        source = SentencePieceProcessor(model_proto=model)
        every = range(source.vocab_size())
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in every if source.is_byte(i)}
        self.ids = {source.id_to_piece(i): i for i in every if not (
            source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
        texts = [b""] * len(every)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        #: What each id stands for, inside a text and then at its beginning.
        self.texts = pa.array(texts + [text.removeprefix(b" ") for text in texts], pa.large_binary())
        self.numbers = [np.int32(i).tobytes() for i in every]
        self.pieces = {i: p for p, i in self.ids.items()}
        order = {i: -source.get_score(i) for i in self.ids.values()}
        #: When a merge makes this piece; single characters are there from the start.
        self.made = {i: order[i] if len(p) > 1 else -1.0 for p, i in self.ids.items()}
        #: Every end of a piece; -1 unless it is a piece itself.
        self.tails = {p[k:]: self.ids.get(p[k:], -1) for p in self.ids for k in range(len(p))}
        self.words = word_pattern(self.ids)
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float, float]]] = {}
        self.weights: dict[tuple[int, int], bool] = {}
        #: The ids of words, and those of the words that filled this table before.
        self.paths: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that are merged into this one."""
        if piece not in self.halves:
            text, found = self.pieces[piece], None
            for k in range(len(text) - 1, 0, -1):
                left, right = self.ids.get(text[:k]), self.ids.get(text[k:])
                if left is not None and right is not None and self._seam_holds(left, right, self.made[piece]):
                    found = left, right
                    break
            self.halves[piece] = found
        return self.halves[piece]

    def _edge(self, piece: int, side: int) -> list[tuple[int, float, float]]:
        """The pieces that stood at the right (1) or left (0) end while this one was
        being merged, each with the times at which it was made and merged."""
        key = piece, side
        if key not in self.edges:
            out, until, at = [], NEVER, piece
            while True:
                out.append((at, self.made[at], until))
                halves = self._halves(at)
                if halves is None:
                    break
                until, at = self.made[at], halves[side]
            self.edges[key] = out
        return self.edges[key]

    def _seam_holds(self, left: int, right: int, end: float = NEVER) -> bool:
        """No merge crosses the seam between two pieces before the time ``end``."""
        for a, a_made, a_gone in self._edge(left, 1):
            for b, b_made, b_gone in self._edge(right, 0):
                if (a, b) == (left, right) and end < NEVER:
                    continue
                a_end, b_end = min(a_gone, end), min(b_gone, end)
                # Of merges with equal scores, as runs of spaces have, the leftmost comes first.
                if a_made <= b_end and b_made < a_end:
                    joined = self.ids.get(self.pieces[a] + self.pieces[b])
                    if joined is not None and self.made[joined] < a_end and self.made[joined] <= b_end:
                        return False
        return True

    def _allowed(self, left: int, right: int) -> bool:
        key = left, right
        known = self.weights.get(key)
        if known is None:
            if len(self.weights) >= 4 * REMEMBERED:
                self.weights.clear()
            known = self.weights[key] = self._seam_holds(left, right)
        return known

    def _learn(self, words: Iterable[str]) -> None:
        """Find the finite paths through normalised words and remember their ids, as 32-bit numbers.

        In sorted order a word shares the states of its beginning with the word before it.
        """
        tails, weights, before = self.tails.get, self.weights.get, ""
        last, starts = [0], [0]  # at each position the last piece (-1: bytes) and where it starts
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del last[same + 1:], starts[same + 1:]
            for end in range(same + 1, len(word) + 1):
                start = end - 1
                while start >= 0 and (piece := tails(word[start:end])) is not None:
                    if piece >= 0:
                        left = last[start]
                        if start == 0 or left < 0:
                            break
                        allowed = weights((left, piece))
                        if allowed or allowed is None and self._allowed(left, piece):
                            break
                    start -= 1
                else:
                    start, piece = end - 1, -1
                last.append(piece)
                starts.append(start)
            path, end = [], len(word)
            while end:
                piece, start = last[end], starts[end]
                path.append(self.numbers[piece] if piece >= 0 else self._bytes(word[start:end]))
                end = start
            path.reverse()
            self.paths[word] = b"".join(path)
            before = word

    def _bytes(self, character: str) -> bytes:
        return b"".join(self.numbers[self.bytes[b]] for b in character.encode())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.paths) > REMEMBERED:
            self.paths, self.older = {}, self.paths
        known, waiting, new = self.paths.get, [], set()
        found = []
        for text in texts:
            words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
            ids = list(map(known, words))
            if None in ids:
                holes = [(i, words[i]) for i, path in enumerate(ids) if path is None]
                new.update(word for _, word in holes)
                waiting.append((ids, holes))
            found.append(ids)
        older = {word: self.older[word] for word in new if word in self.older}
        self.paths.update(older)
        self._learn(new.difference(older))
        for ids, holes in waiting:
            for i, word in holes:
                ids[i] = self.paths[word]
        return [np.frombuffer(b"".join(ids), dtype=np.int32) for ids in found]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; a null list has an empty text."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        pieces = ids.flatten().to_numpy().copy()
        pieces[ends[:-1][lengths > 0]] += len(self.texts) // 2  # the first piece of a text, without its space
        _, bounds, data = self.texts.take(pa.array(pieces)).buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[ends] if len(pieces) else ends
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text has can give broken characters
            return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


_compiled: dict[bytes, Transducer] = {}


def compiled(model: bytes) -> Transducer:
    """The transducer of a vocabulary file, compiled once in each process."""
    if model not in _compiled:
        _compiled.clear()
        _compiled[model] = Transducer(model)
        gc.freeze()  # the tables live as long as the process
    return _compiled[model]


def checked_ids(texts: pa.Array, transducer: Transducer, rows: int = 300) -> pa.Array:
    """The ids of each text and whether they decode to it, as one array of structs.

    Some hundred rows are encoded and decoded at a time, into one growing
    buffer, so that an array takes little more memory than its texts and ids.
    """
    ids, lengths, same = bytearray(), [0], []
    for first in range(0, len(texts), rows):
        part = texts.slice(first, rows).cast(pa.string())
        found = transducer.encode(part.to_pylist())
        values, sizes = np.concatenate(found), [len(x) for x in found]
        ends = np.cumsum([0, *sizes]).astype(np.int32)
        back = transducer.decode(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        same += pc.equal(back, part.fill_null("")).to_pylist()
        ids += memoryview(values)
        lengths += sizes
    pa.default_memory_pool().release_unused()  # the worker lives on and may have other work next
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)),
                                     pa.array(np.frombuffer(ids, dtype=np.int32)))
    return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "round_trip"])


def encoded(text: Column, model: bytes) -> Column:
    """The ids of a text column, and whether they decode to the text again.

    One function does both: Spark would run a separate decoder in the same
    step as the encoder, and encode every text once more to feed it.
    """

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def ids(texts: pa.Array) -> pa.Array:
        return checked_ids(texts, compiled(model))

    return ids(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The texts of a column of ids."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return compiled(model).decode(rows)

    return texts(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the ids of their texts, and whether these decode to the text again.

    The new columns are ids and round_trip, renamed if those names are taken.
    """
    both, ids, same = (free_name(docs, name) for name in ("encoded", "ids", "round_trip"))
    return (docs.withColumn(both, encoded(F.col("text"), model))
            .withColumns({ids: F.col(both)["ids"], same: F.col(both)["round_trip"]}).drop(both))


def encode_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ids of every document's text, with a check that they decode to it."""
    return (encode_documents(read_table(spark, tables_dir, "documents"), model_bytes(tokenizer_dir))
            .select("doc_id", "ids", F.size("ids").alias("n_ids"), "round_trip"))
