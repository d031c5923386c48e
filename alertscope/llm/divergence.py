"""How far the sources of a language differ in their use of terms.

A term is a run of letters, without regard to the case of A to Z.  A language
keeps the terms that enough of its documents have, and every source of the
language gets a smoothed share for each of them, as a whole number of
billionths.  Two sources differ by the sum of the differences of their shares.

The sums come from joint tables.  For a pair of sources, the joint table says
how many terms have one level (a share) in the first and another level in the
second.  With one indicator column for each source and level, and a row for each
term, all joint tables are the product of the matrix and its transpose.  The
product is taken block by block: some hundred terms at a time, and sixteen
sources against sixteen.  Each cell is then priced with the difference of its two
levels, and the prices are summed up.  Counts in the product stay far below
2^24, where 32-bit floats are exact; prices are whole numbers throughout.

Terms that no source of a block has are not sent to it.  They are all alike, so
the pair's remaining terms are priced at once.

Defined results: null in text, lang or source counts as empty.  A source without
kept terms differs from others by the smoothing alone; in a language without
kept terms all differences are 0.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.frames import materialised, read_table
from alertscope.llm.words import utf8_bytes

LEAST_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
TERMS = 512  # terms in a block
SOURCES = 16  # sources in a block
CHUNK_BYTES = 4 << 20

#: Bytes as they stand in terms: A to Z lower-cased, other ASCII characters as gaps.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(128)]


def _terms(texts: pa.Array) -> pa.ListArray:
    bounds, data = utf8_bytes(texts)
    folded = pa.py_buffer(_FOLDED[data[bounds[0]:bounds[-1]]])
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), folded)
    return pc.ascii_split_whitespace(texts)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that have the term)."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, _ = utf8_bytes(batch.column("text"))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
                part = batch.slice(first, last - first)
                first = last
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                _, example, group = np.unique(code, return_index=True, return_inverse=True)
                lists = _terms(part.column("text"))
                terms = lists.flatten().dictionary_encode()
                text = pc.list_parent_indices(lists).to_numpy()
                term, known = terms.indices.to_numpy().astype(np.int64), max(1, len(terms.dictionary))
                in_text, times = np.unique(text * known + term, return_counts=True)
                cell, where = np.unique(group[in_text // known] * known + in_text % known, return_inverse=True)
                which = part.select(["lang", "source"]).take(pa.array(example[cell // known]))
                rows = pa.RecordBatch.from_arrays(
                    [which.column("lang"), which.column("source"), terms.dictionary.take(pa.array(cell % known)).cast(pa.string()),
                     pa.array(np.bincount(where, times, len(cell)).astype(np.int64)),
                     pa.array(np.bincount(where, minlength=len(cell)).astype(np.int64))],
                    names=["lang", "source", "term", "n", "documents"])
                yield rows.filter(pc.not_equal(rows.column("term"), ""))

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return (docs.select(text("lang"), text("source"), text("text"))
            .mapInArrow(counted, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` of ``total`` occurrences, exact, in billionths."""
    number = lambda c: c.cast("decimal(18,0)")
    whole = number(total) + SMOOTHING * number(terms)
    return F.when(whole > 0, 1 + F.call_function("div", UNIT * (number(n) + SMOOTHING), whole)).otherwise(0)


def priced_products(rows: pa.Table) -> pa.Table:
    """For each pair of sources in a block, its terms and the summed differences of their shares.

    ``rows`` has source, side (0 or 1, for the two blocks of sources that meet),
    term, level and rest, the level of a source without the term.  A row without
    a term stands for the source itself.
    """
    heads = rows.filter(pc.is_null(rows["term"])).sort_by([("side", "ascending"), ("source", "ascending")])
    cells = rows.filter(pc.is_valid(rows["term"]))
    place = pc.index_in(cells["source"], value_set=heads["source"].combine_chunks()).to_numpy()
    term = cells["term"].combine_chunks().dictionary_encode()
    rest, sides = heads["rest"].to_numpy(), heads["side"].to_numpy()
    levels = np.repeat(rest[:, None], len(term.dictionary), axis=1)
    levels[place, term.indices.to_numpy()] = cells["level"].to_numpy()

    price, column_of, indicators = [], [], []
    for i, row in enumerate(levels):
        values, which = np.unique(row, return_inverse=True)
        price.append(values)
        column_of.append(np.full(len(values), i))
        indicators.append((which[:, None] == np.arange(len(values))).astype(np.float32))
    columns, prices, owner = np.concatenate(indicators, axis=1), np.concatenate(price), np.concatenate(column_of)
    left, right, value = [], [], []
    for i in range(len(levels)):
        later = (np.arange(len(levels)) > i) & ((sides > sides[i]) | (sides[-1] == 0))
        if later.any():
            chosen = later[owner]
            joint = (indicators[i].T @ columns[:, chosen]).astype(np.int64)
            cost = (joint * np.abs(price[i][:, None] - prices[chosen])).sum(axis=0)
            others = np.flatnonzero(later)
            left += [i] * len(others)
            right += others.tolist()
            value += [int(cost[owner[chosen] == j].sum()) for j in others]
    sources = heads["source"].combine_chunks()
    lang = rows["lang"].combine_chunks()[:1].take(pa.array(np.zeros(len(left), np.int64)))
    return pa.table({"lang": lang, "source": sources.take(pa.array(left, pa.int64())), "item": sources.take(pa.array(right, pa.int64())),
                     "terms": pa.array(np.full(len(left), levels.shape[1], np.int64)), "value": pa.array(value, pa.int64()),
                     "gap": pa.array(np.abs(rest[left] - rest[right]) if left else [], pa.int64())})


def pair_divergence(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item and value for every ordered pair of sources of a language.

    ``sources`` has lang, source, terms (kept by the language) and rest; ``shares``
    has lang, source, term and level where a source has the term.
    """
    numbered = sources.withColumn("block", ((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / SOURCES).cast("int"))
    blocks = numbered.groupBy("lang").agg(F.max("block").alias("last"))
    slots = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")
    numbered = materialised(numbered.join(blocks, "lang").withColumn("slots", slots))
    heads = numbered.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("level"),
                            F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    cells = (shares.join(numbered, ["lang", "source"])
             .withColumn("slot", F.pmod(F.xxhash64("term"), F.col("slots")).cast("int")))
    meeting = (heads.unionByName(cells)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
               .select("lang", "slot", "low", "high", "source", "term", "level", "rest", (F.col("block") > F.col("low")).cast("int").alias("side")))
    found = (meeting.groupBy("lang", "slot", "low", "high")
             .applyInArrow(priced_products, "lang string, source string, item string, terms long, value long, gap long")
             .groupBy("lang", "source", "item").agg(F.sum("terms").alias("met"), F.sum("value").alias("value"), F.max("gap").alias("gap"))
             .join(sources.select("lang", "source", "terms"), ["lang", "source"])
             .select("lang", "source", "item", (F.col("value") + (F.col("terms") - F.col("met")) * F.col("gap")).alias("value")))
    return found.withColumn("way", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "lang", F.when(F.col("way") == 0, F.col("source")).otherwise(F.col("item")).alias("source"),
        F.when(F.col("way") == 0, F.col("item")).otherwise(F.col("source")).alias("item"), "value")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """The differences between sources, and the terms that set a source apart.

    Columns lang, source, part, item, value and rank.  Part ``pair`` has the other
    sources of the language, part ``term`` the terms that the source uses more than
    its language does, at most ``top_terms`` of them.
    """
    counts = materialised(term_counts(docs))
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).select("lang", "term", "all"))
    used = materialised(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all"))
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    totals = (docs.select(text("lang"), text("source")).distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .na.fill(0, ["total"]))
    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = materialised(totals.join(langs, "lang", "left").na.fill(0, ["terms", "lang_total"])
                           .withColumn("rest", share(F.lit(0), F.col("total"), F.col("terms"))))
    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("level"),
        share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual"))
    pairs = pair_divergence(sources.select("lang", "source", "terms", "rest"), shares.drop("usual"))
    own = shares.where("level > usual").select("lang", "source", F.col("term").alias("item"), (F.col("level") - F.col("usual")).alias("value"))
    ranked = lambda rows, part: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value",
        F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between all sources of the documents, by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
