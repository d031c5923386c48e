"""Near duplicates: all links between texts whose word sets are alike.

Two texts are linked when the Jaccard similarity of their five-word runs is at
least 0.8.  Texts with equal sets are one node with a count.

Candidates come from a MinHash forest.  Each tree orders the nodes by a signature
of eight MinHash values, so that the leaves of a trie stand side by side and nodes
that share a prefix are neighbours.  A node keeps the length of the prefix that it
shares with the one before it.  That is all a search needs to cut the tries at any
length, and it gives n - 1 edges for n nodes with a common prefix, not all pairs.

The search begins with whole signatures, which few texts without a link share, and
shortens the prefixes step by step.  Each step verifies its candidates on the
complete sets.  The similarities of the links found say how likely each was to be
found, and so how many were missed; the search ends when the target recall is
reached.  At the shortest prefix even links at the threshold are found that often.

To verify, the connected components of the edges are compared block against block
inside a task, which returns a count of links and one edge for each node.  A
component larger than a block is spread over several tasks.  The classes are the
components of the verified edges.

Defined results: a text of fewer than five words is one run.  Texts without
words (null, empty) are similar to nothing and form classes of their own.
Letters A to Z count without case.  Repeated rows count as copies.  The class
id is the largest doc_id in the class; null ids are smaller than all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, materialised, read_table, stored
from alertscope.llm.words import Words, hashed_words, mix, windows
from alertscope.operators.components import component_roots

RUN = 5
SIMILARITY = 0.8
TREES = 24
FULL_DEPTH = 8
TARGET_RECALL = 0.995
VALUE_BYTES = 2  # kept of each MinHash value
BLOCK = 400  # nodes compared with each other at a time
COLUMNS = 4096  # runs looked at together in a comparison


def found_share(similarity, depth: int, trees: int = TREES):
    """How likely two texts share a prefix of ``depth`` values in one tree at least."""
    return 1 - (1 - similarity ** depth) ** trees


def prefix_depth(similarity: float = SIMILARITY, recall: float = TARGET_RECALL, trees: int = TREES,
                 full_depth: int = FULL_DEPTH) -> int:
    """The shortest prefix a search needs: even pairs at the threshold are found by it with probability ``recall``."""
    for depth in range(full_depth, 1, -1):
        if found_share(similarity, depth, trees) >= recall:
            return depth
    return 1


def run_sets(words: Words, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each text, sorted, and how many each text has."""
    hashes, counts = windows(words, run)
    n = len(counts)
    texts = np.repeat(np.arange(n), counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < run))
    if len(short):
        # Of a short text all words together are the one run.
        place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], words.counts)
        whole = np.add.reduceat(mix(words.hashes + place.astype(np.uint64)), words.offsets[short]) \
            if len(short) == n else np.array([mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)).sum()
                                              for a, b in zip(words.offsets[short], words.offsets[short + 1])], np.uint64)
        hashes, texts = np.concatenate((hashes, whole)), np.concatenate((texts, short))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (np.diff(hashes) != 0) | (np.diff(texts) != 0)
    return hashes[first], np.bincount(texts[first], minlength=n)


def _per_set(ufunc: np.ufunc, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.cumsum(counts) - counts
    return ufunc.reduceat(values, starts[counts > 0]) if len(values) else values


def node_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One id for each set that is not empty; equal sets have equal ids."""
    return mix(_per_set(np.add, mix(hashes), counts) ^ _per_set(np.bitwise_xor, hashes, counts)).view(np.int64)


def tree_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set that is not empty, the MinHash values of all trees, one after the other."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, TREES * FULL_DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((int((counts > 0).sum()), len(factors)), dtype=f">u{VALUE_BYTES}")
    for i, factor in enumerate(factors):
        out[:, i] = mix(_per_set(np.minimum, hashes * factor, counts)) >> np.uint64(64 - 8 * VALUE_BYTES)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, and the node and signature of each text (null without words)."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True):
                part = batch.slice(words.first, len(words.counts))
                hashes, counts = run_sets(words)
                filled = np.cumsum(counts > 0) - 1
                none = counts == 0
                nodes = node_ids(hashes, counts)
                values = [row.tobytes() for row in tree_signatures(hashes, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"),
                     pa.array(nodes[filled] if len(nodes) else np.zeros(len(none), np.int64), mask=none),
                     pa.array([None if empty else values[i] for empty, i in zip(none, filled)], pa.binary())],
                    names=["doc_id", "text_key", "node", "signature"])

    return _keyed(docs).mapInArrow(signed, "doc_id long, text_key long, node long, signature binary")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))


def forest_neighbours(nodes: DataFrame, least_depth: int) -> DataFrame:
    """Neighbours in the ordered trees: u, v and shared, the longest prefix that they share in any tree.

    Prefixes shorter than ``least_depth`` are not looked at, so each tree can be
    ordered piece by piece.
    """
    size = VALUE_BYTES * FULL_DEPTH
    prefix = lambda branch, depth: F.substring(branch, 1, VALUE_BYTES * depth)
    branches = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "node", "tree", F.substring("signature", F.col("tree") * size + 1, F.lit(size)).alias("branch"))
    order = Window.partitionBy("tree", prefix("branch", least_depth)).orderBy("branch", "node")
    pairs = branches.select("node", "branch", F.lag("node").over(order).alias("v"), F.lag("branch").over(order).alias("other")).where("v is not null")
    shared = F.coalesce(*[F.when(prefix("branch", d) == prefix("other", d), d) for d in range(FULL_DEPTH, least_depth - 1, -1)])
    return pairs.groupBy(F.col("node").alias("u"), "v").agg(F.max(shared).alias("shared"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    sides = []
    for sets in (left, right):
        values = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        known = shared[place] == values if len(shared) else np.zeros(len(values), dtype=bool)
        order = np.argsort(place[known], kind="stable")
        sides.append((place[known][order], rows[known][order], len(sets)))
    for first in range(0, len(shared), COLUMNS):
        width = min(COLUMNS, len(shared) - first)
        parts = []
        for place, rows, n in sides:
            a, b = np.searchsorted(place, [first, first + width])
            part = np.zeros((n, width), dtype=np.float32)
            part[rows[a:b], place[a:b] - first] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of all sets of ``left`` with all of ``right``."""
    common = overlaps(left, right).astype(np.float64)
    return common / (np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None] - common)


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row it is connected to."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            reached = np.zeros(len(links), dtype=bool)
            reached[start] = True
            front = reached.copy()
            while front.any():
                front = links[front].any(axis=0) & ~reached
                reached |= front
            root[reached] = start
    return root


def compare_blocks(nodes: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The similarities of linked nodes of the two blocks, or of the one block there is, else 0,
    and for each node one that it is connected to through them."""
    own = blocks == blocks.min()
    if own.all():
        found = similarities(sets, sets)
        np.fill_diagonal(found, 0)
    else:
        found = np.zeros((len(nodes), len(nodes)))
        a, b = np.flatnonzero(own), np.flatnonzero(~own)
        across = similarities([sets[i] for i in a], [sets[i] for i in b])
        found[np.ix_(a, b)], found[np.ix_(b, a)] = across, across.T
    found[found < similarity - 1e-9] = 0
    return found, nodes[_roots(found > 0)]


def run_set_table(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, copies and runs (the complete set) for each of ``nodes`` (node, rep, copies)."""
    wanted = nodes.select("node", "copies", F.col("rep.doc_id").alias("d"), F.col("rep.text_key").alias("k"))
    texts = (_keyed(docs).join(wanted, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("d")))
             .select("node", "copies", "text"))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), fold_case=True):
                hashes, counts = run_sets(words)
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                part = batch.slice(words.first, len(words.counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
                    names=["node", "copies", "runs"])

    return texts.mapInArrow(sets, "node long, copies long, runs array<long>")


def verified_links(sets: DataFrame, groups: DataFrame, similarity: float, least_depth: int, block: int) -> DataFrame:
    """For every node of ``groups`` (node, root, size): its links to copies of other nodes, a connected
    node (peer), its linked nodes (near), and how many there should be for a search to find these
    (likely, for each depth from ``least_depth``)."""
    # A node meets every block of its component: (0, 3), (1, 3), (3, 3), (3, 4) for block 3.
    meetings = (sets.join(groups.withColumn("blocks", F.ceil(F.col("size") / block).cast("int")), "node")
                .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    keys = ["root", "low", "high"]

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _runs_of_equal_keys(batches, keys):
            _, one = np.unique(part.column("node").to_numpy(), return_index=True)  # repeated rows
            part = part.take(pa.array(one)).combine_chunks()
            runs = part.column("runs").combine_chunks()
            values, ends = runs.values.to_numpy(), runs.offsets.to_numpy()
            found, peers = compare_blocks(part.column("node").to_numpy(), part.column("block").to_numpy(),
                                          [values[a:b] for a, b in zip(ends, ends[1:])], similarity)
            links = found > 0
            likely = np.stack([np.divide(1, found_share(found, d), out=np.zeros_like(found), where=links).sum(axis=1)
                               for d in range(least_depth, FULL_DEPTH + 1)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("node").combine_chunks(), pa.array((links @ part.column("copies").to_numpy()).astype(np.int64)), pa.array(peers),
                 pa.array(links.sum(axis=1)), pa.FixedSizeListArray.from_arrays(likely.ravel(), likely.shape[1]).cast(pa.list_(pa.float64()))], names=["node", "links", "peer", "near", "likely"])

    return (meetings.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "node", "copies", "block", "runs")
            .mapInArrow(compared, "node long, links long, peer long, near long, likely array<double>"))


def find_links(docs: DataFrame, nodes: DataFrame, similarity: float, recall: float, block: int) -> DataFrame:
    """The verified links of the first search that reaches ``recall``, with whole signatures first."""
    least = prefix_depth(similarity, recall)
    neighbours = materialised(forest_neighbours(nodes, least))
    partners = neighbours.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    sets = stored(run_set_table(docs, nodes.join(partners, "node", "left_semi")), "run-sets")
    found = done = None
    for depth in range(FULL_DEPTH, least - 1, -1):
        roots = component_roots(neighbours.where(F.col("shared") >= depth))
        sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
        groups = materialised(roots.join(sizes, "root").select("node", "root", "size"))
        # Components only grow, so one of the same size has been compared already.
        grown = groups.join(done, ["node", "root", "size"], "left_anti") if done is not None else groups
        links = verified_links(sets, grown, similarity, least, block)
        if found is not None:
            links = links.unionByName(found.join(grown, "node", "left_anti"))
        found, done = materialised(links), groups
        near, likely = found.agg(F.sum("near"), F.sum(F.col("likely")[depth - least])).first()
        if near and near >= recall * likely:
            break
    return found


def _runs_of_equal_keys(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches where the keys change; a run may span batches."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        for a, b in zip([0, *changes], [*changes, len(batch)]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL,
                      block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, class_key, class_size and n_links.

    ``n_links`` counts the other documents that the document is linked to,
    copies included.  ``class_id`` and ``class_key`` are the doc_id and text_key of
    the document that stands for the class.
    """
    rows = materialised(signatures(docs))
    nodes = materialised(rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.max(F.struct("doc_id", "text_key")).alias("rep"), F.count("*").alias("copies"),
        F.any_value("signature").alias("signature")))
    found = find_links(docs, nodes, similarity, recall, block)
    edges = found.where("node <> peer").select(F.col("node").alias("u"), F.col("peer").alias("v"))
    members = (nodes.select("node", "copies", F.col("rep").alias("newest"))
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(component_roots(edges), "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    classes = members.groupBy("root").agg(F.max("newest").alias("class_rep"), F.sum("copies").alias("class_size"))
    known = members.join(classes, "root").select(
        "node", "class_rep", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.join(known, "node", "left")
            .select("doc_id", "text_key", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_rep.doc_id")).alias("class_id"),
                    F.coalesce("class_rep.text_key", "text_key").alias("class_key"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the largest id and then text key, with all its columns."""
    own = free_name(docs, "near")
    dropped = (similar_documents(docs, similarity)
               .where(~(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))))
               .select(F.struct("doc_id", "text_key").alias(own)).distinct())
    keyed = docs.withColumn(own, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")))
    return keyed.join(dropped, own, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents")).drop("text_key", "class_key")
