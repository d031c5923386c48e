"""The trie of conversation beginnings, and what sharing them saves.

Conversations that begin with the same turns share a path from the root.  Every
node stands for one beginning, and a model that keeps what it has read of a
beginning reads it once instead of once for each conversation.

A node is known by two 64-bit hashes of its turns and their places, so nodes are
found by a grouping and no conversation is held against another.  Sums over whole
subtrees need the tree's shape.  For them, the conversations are dealt over
shards:

* A node belongs to the smallest conversation that passes through it, and so do
  the nodes below it on that conversation's way.  Conversations that own a node go
  to a shard with their whole way, and each node counts where its owner is.
* A shard writes its tree as balanced parentheses in preorder.  The running excess
  of opening ones, with the least excess of each block, leads from a parenthesis to
  its closing one, which delimits the subtree.  Running sums of leaves and savings
  give the subtree's totals by one subtraction.
* Beginnings shared between shards are in several trees, and their totals add up.

Dealing out conversations, not beginnings, keeps shards even when many
conversations begin alike.

Defined results: null role or text counts as empty.  Turns without a number come
first, and turns with equal numbers are ordered by role and text.  Rows without a
conv_id belong to no conversation.  Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.frames import materialised, read_table
from alertscope.llm.words import WORD_PATTERN

FAMILY = 20  # conversations that may share the beginning of their first one
SHARD_ROWS = 200_000
BLOCK = 64  # parentheses with one entry of least excess
NODE = ["depth", "a", "b"]  # a and b are the two hashes
ROOT = "named_struct('depth', 0, 'a', 0L, 'b', 0L)"
ID_BITS = 12  # conversations whose ids differ in these last bits are listed together


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 0), a and b (hashes of the turn) and words."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"), F.xxhash64("role", "text").alias("a"),
                        F.xxhash64("text", F.lit(1), "role").alias("b"), F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("words"))


def with_family_beginnings(turns: DataFrame, family: int = FAMILY) -> tuple[DataFrame, DataFrame]:
    """Give conversations the first turns of the first one in their family.

    How many, 0 to 3, follows from a checksum of the conv_id.  Returns the turns
    and, for each conversation, its conv_id and length, which may be 0.
    """
    borrowed = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(4)).cast("int")
    first = F.col("conv_id") - F.col("conv_id") % family
    heads = (turns.where((F.col("conv_id") == first) & (F.col("place") < 3))
             .groupBy(F.col("conv_id").alias("first")).agg(F.array_sort(F.collect_list(F.struct("place", "a", "b", "words"))).alias("head")))
    convs = materialised(
        turns.groupBy("conv_id").agg(F.count("*").alias("own"))
        .select("conv_id", "own", borrowed.alias("borrowed"), first.alias("first")).join(heads, "first", "left")
        .select("conv_id", "own", "borrowed", F.when(F.col("borrowed") > 0, F.slice("head", 1, F.greatest("borrowed", F.lit(1)))).alias("head"))
        .withColumn("taken", F.coalesce(F.size("head"), F.lit(0))))
    begun = convs.select("conv_id", F.inline("head"))
    continued = (turns.join(convs.select("conv_id", "borrowed", "taken"), "conv_id").where("place >= borrowed")
                 .select("conv_id", (F.col("place") - F.col("borrowed") + F.col("taken")).alias("place"), "a", "b", "words"))
    lengths = convs.select("conv_id", (F.col("taken") + F.greatest(F.col("own") - F.col("borrowed"), F.lit(0))).cast("int").alias("length"))
    return begun.unionByName(continued), lengths


def paths(turns: DataFrame) -> DataFrame:
    """Every conversation's way through the trie: conv_id, node, parent and words of the node's turn."""
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = lambda name: F.bit_xor(F.xxhash64("place", name)).over(order).alias(name)
    nodes = turns.select("conv_id", "place", "words", F.struct((F.col("place") + 1).alias("depth"), so_far("a"), so_far("b")).alias("node"))
    return nodes.select("conv_id", "node", F.coalesce(F.lag("node").over(order), F.expr(ROOT)).alias("parent"), "words")


def next_at_most(values: np.ndarray, after: np.ndarray, bound: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """For each place in ``after`` the next one whose value is at most ``bound``; there must be one.

    A block without such a value is skipped by its least value.  The least values
    are searched in the same way.
    """
    blocks = np.pad(values, (0, -len(values) % block), constant_values=np.iinfo(values.dtype).max).reshape(-1, block)
    own, place = np.divmod(after, block)
    fits = (blocks[own] <= bound[:, None]) & (np.arange(block) > place[:, None])
    found = own * block + fits.argmax(axis=1)
    rest = np.flatnonzero(~fits.any(axis=1))
    if len(rest):
        there = next_at_most(blocks.min(axis=1), own[rest], bound[rest], block)
        found[rest] = there * block + (blocks[there] <= bound[rest, None]).argmax(axis=1)
    return found


def subtree_ends(depths: np.ndarray) -> np.ndarray:
    """For nodes in preorder, with the root at depth 0, where each one's subtree ends."""
    opened = 2 * np.arange(len(depths)) - depths  # place of each opening parenthesis
    signs = np.full(2 * len(depths), -1, dtype=np.int64)
    signs[opened] = 1
    excess = np.cumsum(signs)
    closed = np.concatenate([next_at_most(excess, part, excess[part] - 1) for part in np.array_split(opened, len(opened) // 65536 + 1)])
    return (closed + 1 + excess[closed]) // 2


def subtree_sums(rows: pa.Table) -> pa.Table:
    """The nodes of a shard, each with the leaves and savings of its subtree in this shard.

    ``rows`` has conv_id, depth, a, b, and leaves and saved of the node where the
    conversation owns it, else 0.
    """
    conv, depth, a, b, leaves, saved = (rows[c].to_numpy() for c in ("conv_id", *NODE, "leaves", "saved"))
    order = np.lexsort((depth, conv))
    keys = np.stack((a[order], b[order]), axis=1).tobytes()
    starts = np.flatnonzero(depth[order] == 1)
    ends = np.append(starts[1:], len(order))
    ways = sorted(range(len(starts)), key=lambda i: keys[16 * starts[i]:16 * ends[i]])
    order = np.concatenate([order[starts[i]:ends[i]] for i in ways])
    node = np.empty(len(order), dtype=[("depth", np.int64), ("a", np.int64), ("b", np.int64)])
    node["depth"], node["a"], node["b"] = depth[order], a[order], b[order]
    _, first, which = np.unique(node, return_index=True, return_inverse=True)
    preorder = np.argsort(first)
    opens = first[preorder]
    rank = np.empty(len(first), dtype=np.int64)
    rank[preorder] = np.arange(1, len(first) + 1)  # the root is 0
    stops = subtree_ends(np.concatenate(([0], depth[order][opens])))
    sums = []
    for value in (leaves, saved):
        own = np.zeros(len(first) + 1, dtype=np.int64)
        np.add.at(own, rank[which], value[order])
        running = np.concatenate(([0], np.cumsum(own)))
        sums.append(running[stops] - running[:-1])
    with_root = lambda values: np.concatenate((np.zeros(1, values.dtype), values[order][opens]))
    return pa.table([with_root(depth), with_root(a), with_root(b), *sums], names=[*NODE, "leaves", "saved"])


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the SHA-256 of the conv_ids that end there, in order and joined by commas.

    Ids are joined a few thousand at a time, and these parts are hashed one after
    the other, so a node where very many conversations end needs no more memory.
    """
    group = F.shiftright("conv_id", ID_BITS)
    parts = (ends.groupBy("node", group.alias("group")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .select("node.*", "group", "ids").repartition(*NODE).sortWithinPartitions(*NODE, "group").select(*NODE, "ids"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == key:
                    digest.update(b",")
                else:
                    done += [[*key, digest.hexdigest()]] if key else []
                    key, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield table_of(done)
        yield table_of([[*key, digest.hexdigest()]] if key else [])

    def table_of(rows: list[list]) -> pa.RecordBatch:
        types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[*NODE, "ends_sha256"])

    return parts.mapInArrow(hashed, "depth int, a long, b long, ends_sha256 string").select(F.struct(*NODE).alias("node"), "ends_sha256")


def beginnings(turns: DataFrame, lengths: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie; see ``conversation_beginnings`` for the columns.

    ``turns`` has conv_id, place, a, b and words; ``lengths`` the number of turns of
    every conversation.
    """
    ways = materialised(paths(turns))
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = materialised(
        ways.groupBy("node").agg(F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                 F.any_value("words").alias("words"))
        .unionByName(root.select(F.expr(ROOT).alias("node"), F.lit(None).alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"))))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialised(nodes.join(children, "node", "left").na.fill(0, ["n_children"]))

    owned = nodes.where("parent is not null").select(
        "conv_id", "node", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    shards = 1 + ways.count() // shard_rows
    sums = (ways.join(owned.select("conv_id").distinct(), "conv_id", "left_semi").join(owned, ["conv_id", "node"], "left")
            .select(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), "conv_id", "node.*",
                    F.coalesce("leaves", F.lit(0)).alias("leaves"), F.coalesce("saved", F.lit(0)).alias("saved"))
            .groupBy("shard").applyInArrow(subtree_sums, "depth int, a long, b long, leaves long, saved long")
            .groupBy(F.struct(*NODE).alias("node")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = ways.join(lengths, "conv_id").where("node.depth = length").select("node", "conv_id")
    digests = digests_of_ids(last.unionByName(lengths.where("length = 0").select(F.expr(ROOT).alias("node"), "conv_id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    long = lambda name: F.col(name).cast("long").alias(name)
    return (nodes.join(parents, "parent", "left").join(sums, "node", "left").join(digests, "node", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", long("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_beginnings(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    conv_id is the smallest conversation that begins so, n_convs their number and
    depth the length of the beginning.  n_children counts the beginnings that are
    one turn longer, n_leaves those in the subtree that none continues.
    saved_tokens is the number of words in the subtree that need not be read again.
    ends_sha256 identifies the conversations that consist of the beginning alone.
    """
    turns, lengths = with_family_beginnings(materialised(ordered_turns(conversations)))
    return beginnings(turns, lengths)


def conversation_beginnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations."""
    return conversation_beginnings(read_table(spark, tables_dir, "conversations"))
