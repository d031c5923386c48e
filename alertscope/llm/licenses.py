"""License notices in texts: phrases, and an exact set-similarity join with templates.

A template is the wording of a notice.  A text is cut into blocks of words, each
half covered by the next, and a block matches a template when it holds at least
the given share of the template's distinct words.  The join finds every such
block without comparing all of them with all templates:

* length: a block with fewer template words than any template needs is left out
  where the text is read;
* prefix: the words of both sides are put in one global order, rarest first, and
  only the first words of a template, of which a match must have one, are looked up;
* position: a shared word must stand early enough on both sides for the rest to
  reach the needed number.

What remains is compared in full.  Templates are a short list given by the
caller, so their words travel with every task.

Phrases are simpler: all their words must stand next to each other.

Defined results: a null or empty text has no words, no labels and the score 0.
Rows that repeat a doc_id and text get the same result.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.exact_dedup import normalised
from alertscope.llm.frames import materialised, read_table

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, after lower-casing A to Z

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    ("public-domain", "this work has been dedicated to the public domain"),
)
CONTAINMENT = 0.9
STEP = 20  # words from one block to the next; a notice of up to STEP + 1 words lies in one block as a whole


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(normalised(text), GAP), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand next to each other, counted from 0."""
    wanted = phrase.split()
    here = lambda word, i: reduce(Column.__and__, [word == wanted[0], *(F.get(words, i + k) == w for k, w in enumerate(wanted) if k)])
    places = F.array_compact(F.transform(words, lambda word, i: F.when(here(word, i), i)))
    return F.when(F.array_contains(words, max(wanted, key=len)), places).otherwise(F.array().cast("array<int>"))


def _template_sets(templates) -> list[tuple[str, set[str]]]:
    return [(label, set(re.split(GAP, text.lower())) - {""}) for label, text in templates]


def _needed(size: int, containment: float) -> int:
    return max(1, math.ceil(containment * size - 1e-9))


def matching_blocks(blocks: DataFrame, templates, containment: float = CONTAINMENT) -> DataFrame:
    """The templates that each row of ``blocks`` (key, tokens) contains: key, label, share.

    ``tokens`` holds the distinct words that any template has; others match nothing.
    """
    sets = _template_sets(templates)
    seen = {r.token: r.n for r in blocks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}
    order = sorted(set().union(*(s for _, s in sets)), key=lambda t: (seen.get(t, 0), t))
    prefixes = []
    for label, tokens in sets:
        need, whole = _needed(len(tokens), containment), sorted(tokens, key=order.index)
        prefixes += [F.struct(F.lit(t).alias("token"), F.lit(i).alias("place"), F.lit(label).alias("label"), F.lit(need).alias("need"),
                              F.lit(whole).alias("template")) for i, t in enumerate(whole[:len(whole) - need + 1])]
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    ordered = blocks.select("key", F.array_intersect(F.lit(order), "tokens").alias("tokens"))
    shared = F.size(F.array_intersect("template", "tokens"))
    return (ordered.select("key", "tokens", F.posexplode("tokens").alias("at", "token"))
            .join(F.broadcast(index), "token")
            .where(F.least(F.size("template") - F.col("place"), F.size("tokens") - F.col("at")) >= F.col("need"))
            .select("key", "label", "need", shared.alias("shared"), (shared / F.size("template")).alias("share"))
            .where("shared >= need").select("key", "label", "share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates=TEMPLATES,
                  containment: float = CONTAINMENT, step: int = STEP) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word``
    are the first and last of them.  ``score`` is 1 with a phrase, else the largest
    share of a template that a block contains.
    """
    sets = _template_sets(templates)
    least = min(_needed(len(s), containment) for _, s in sets)
    known = F.lit(sorted(set().union(*(s for _, s in sets))))
    words = F.col("words")
    blocks = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(step)),
                                  lambda start: F.array_intersect(F.slice(words, start, 2 * step), known)),
                      lambda tokens: F.size(tokens) >= least)
    rows = materialised(
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"), text_words(F.col("text")).alias("words"))
        .select("key", F.size(words).cast("long").alias("n_words"), blocks.alias("blocks"),
                F.array(*[phrase_places(words, p) for p in phrases]).alias("places")))
    found = (matching_blocks(rows.select("key", F.explode("blocks").alias("tokens")), templates, containment)
             .groupBy("key").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))
    base = F.array_compact(F.array(*[F.when(F.size(F.col("places")[i]) > 0, F.lit(label)) for i, label in enumerate(phrases.values())]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    every = F.flatten("places")
    return (rows.join(found, "key", "left")
            .select(F.col("key.doc_id").alias("doc_id"), "n_words", F.size(every).cast("long").alias("n_base"),
                    F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
                    joined(base).alias("base_labels"),
                    joined(F.concat(base, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
