"""Mix sources to target weights by weighted sampling without replacement.

A source's budget is a number of words.  Whole passes over the source come
first; what is left of the budget is filled with a weighted random choice after
Efraimidis and Spirakis: each document draws an exponential key divided by its
quality weight, and documents are taken in the order of their keys until their
sizes add up to the budget.

Nothing needs a source sorted in one place.  The keys are cut into narrow bands
whose sizes are summed first; a running sum over the bands shows the one band
in which the budget runs out, and only that band is sorted.

Defined results: a null text has no words.  Null sources form a source of their
own, ordered last.  Keys come from a hash of id and text, so reruns agree.
Repeated rows have equal keys and count one by one.  A budget ends at the
document that brings the sum nearest to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.frames import free_name, materialised, read_table
from alertscope.llm.quality import fit, text_probability
from alertscope.llm.words import WORD_PATTERN

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
SHARE = 1.5  # of all words, together
MOST_PASSES = 2.0  # over one source
BANDS = 1 << 16
LEAST_QUALITY = 0.05  # weight of the worst documents, which keep a chance to be taken


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def learned_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """How likely a text is good, by a classifier that learns from the labelled documents.

    All texts count alike where the labels say nothing about quality.
    """
    return text_probability(F.col("text"), fit(docs, labels) if "quality" in labels.columns else None)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Budget of each source from (source, source_size), adding the column target.

    The sources share ``share`` of all words by weight.  No target exceeds
    ``most_passes`` times its source; the excess goes to the others by weight.
    With f words for a unit of weight, a source gets min(weight * f, limit).
    Sources reach their limits in the order of limit / weight, so a running sum
    in that order gives f.  One row per source takes part, not one per document.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (sizes
            .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
            .withColumn("limit", F.col("source_size") * most_passes)
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * share)
            .withColumn("full", F.coalesce(F.sum("limit").over(
                filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_passes: float = MOST_PASSES, bands: int = BANDS, quality: Column | None = None) -> DataFrame:
    """How often each document enters the mix.

    ``quality`` is a column between 0 and 1; among the documents that a source's
    last, partial pass chooses from, one of twice the quality is drawn twice as
    readily.  Without it all weigh the same.

    One row per document: doc_id, source, size, source_size, target, copies and
    taken, which is copies times size; ``key`` identifies the text of the row.
    """
    draw = F.xxhash64("doc_id", "text")
    uniform = (F.shiftrightunsigned("key", 11) + 0.5) / float(1 << 53)
    rows = materialised(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("key"),
        F.greatest(quality if quality is not None else F.lit(1.0), F.lit(LEAST_QUALITY)).alias("quality"))
        .withColumn("clock", -F.log(uniform) / F.col("quality")).drop("quality")
        .withColumn("band", F.floor((1 - F.exp(-F.col("clock"))) * bands).cast("int")))

    by_band = rows.groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    targets = source_targets(by_band.groupBy("source").agg(F.sum("band_size").alias("source_size")),
                             weights, share, most_passes)
    plans = materialised(targets
                         .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(
                             F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                         .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    # The first band whose running sum reaches the rest of the budget is cut.
    running = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (by_band.withColumn("before", F.coalesce(F.sum("band_size").over(running), F.lit(0)))
            .withColumnRenamed("source", "s").join(plans, F.col("s").eqNullSafe(F.col("source")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("band_size") >= F.col("rest")))
            .select("source", F.struct("band", "before").alias("cut")))
    budgets = materialised(plans.withColumnRenamed("source", "s")
                           .join(cuts, F.col("s").eqNullSafe(F.col("source")), "left")
                           .select("s", "source_size", "target", "passes", "rest", "cut"))

    # Joined on a struct, so that the window below does not rely on how the join is
    # partitioned and adaptive execution can split a hot source.
    planned = rows.join(budgets, F.struct("source") == F.struct("s")).drop("s")
    in_cut = F.coalesce(F.col("band") == F.col("cut.band"), F.lit(False))
    whole = planned.where(~in_cut).withColumn(
        "extra", F.coalesce(F.col("band") < F.col("cut.band"), F.lit(False)).cast("int"))
    upto = Window.partitionBy("source").orderBy("clock", "key").rowsBetween(Window.unboundedPreceding, 0)
    cut = planned.where(in_cut).withColumn(
        "extra", (F.col("cut.before") + F.sum("size").over(upto) - F.col("size") / 2 <= F.col("rest")).cast("int"))
    return (whole.unionByName(cut)
            .withColumn("copies", F.col("passes") + F.col("extra"))
            .select("doc_id", "source", "key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with all their columns.

    Rows that repeat id and text share the copies that the mix gives them together.
    """
    own = free_name(docs, "mixed")
    key, rows, copies = own, f"{own}_rows", f"{own}_copies"
    taken = (mix(docs, **options).groupBy(F.col("key").alias(key)).agg(F.count("*").alias(rows), F.sum("copies").alias(copies))
             .where(F.col(copies) > 0))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    single = keyed.join(taken.where(F.col(rows) == 1), key)
    turn = F.row_number().over(Window.partitionBy(key).orderBy(key))
    shared = keyed.join(taken.where(F.col(rows) > 1), key).withColumn(
        copies, F.floor(F.col(copies) / F.col(rows)) + (turn <= F.col(copies) % F.col(rows)).cast("int")).where(F.col(copies) > 0)
    return (single.unionByName(shared).withColumn(key, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies))))
            .select(*[f"`{c}`" for c in docs.columns]))


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources."""
    docs = read_table(spark, tables_dir, "documents")
    return (mix(docs, quality=learned_quality(docs, read_table(spark, tables_dir, "labels")))
            .select("doc_id", "size", "source_size", "target", "taken"))
