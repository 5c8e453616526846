"""Mixing sources to target weights by hash thresholds.

Each source gets a share of all words by weight, never more than a fixed multiple of its
own size; what it cannot use goes to the others. A source takes every document as often as
its target fully holds the source, and for the rest those documents whose hash lies under
a threshold. The threshold comes from histograms of words by source and hash bucket: only
the bucket in which a budget ends is looked at more closely, so nothing is sorted, and a
smaller budget always takes a subset of what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BITS = 10          # each look at a bucket parts it into 2**BITS
KEY_BITS = 60


def targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): shares of all words by weight.

    A share over ``most_repeats`` times the source's size stops there, and the excess is
    shared again by weight until none is above.
    """
    state = cut_lineage(sources.withColumn("full", F.col("source_size") == 0))
    limit = most_repeats * F.col("source_size")
    while True:
        total, fixed, weight, full = state.agg(
            F.sum("source_size"), F.sum(F.when(F.col("full"), limit).otherwise(0)),
            F.sum(F.when(~F.col("full"), F.col("weight"))), F.count(F.when(F.col("full"), 1))).first()
        rate = (total - fixed) / weight if weight else 0.0
        share = F.lit(float(rate)) * F.col("weight")
        state = cut_lineage(state.withColumn("full", F.col("full") | (share > limit)))
        if state.where("full").count() == full:
            return state.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(share)).drop("full")


def _thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, cut): documents with keys under ``cut`` hold about the words of ``budget``."""
    state = sources.select("source", "budget", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("below"))
    for shift in range(KEY_BITS - BITS, -1, -BITS):
        start = F.shiftright("key", shift + BITS) == F.shiftright("low", shift + BITS)
        in_reach = (sized.select(F.col("source").alias("named"), "key", "size")
                    .join(state, F.col("named").eqNullSafe(F.col("source")) & start)
                    .withColumn("bucket", F.shiftright("key", shift)))
        counted = in_reach.groupBy("source", "budget", "low", "below", "bucket").agg(
            F.sum("size").alias("words"), F.count("*").alias("docs"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The bucket in which the budget ends, or the last one if the source is too small.
        state = cut_lineage(
            counted.withColumn("upto", F.col("below") + upto)
            .groupBy("source", "budget")
            .agg(F.min(F.when(F.col("upto") >= F.col("budget"), F.struct("bucket", "upto", "words", "docs"))).alias("end"),
                 F.max(F.struct("bucket", "upto", "words", "docs")).alias("last"))
            .withColumn("at", F.coalesce("end", "last"))
            .select("source", "budget", F.shiftleft("at.bucket", shift).alias("low"),
                    (F.col("at.upto") - F.col("at.words")).alias("below"), "at.words", "at.docs",
                    F.lit(1 << shift).cast("long").alias("width")))
        if not state.where("docs > 1").limit(1).count():
            break
        state, last = state.drop("words", "docs", "width"), state
    else:
        state = last
    # The last document goes in when that brings the words nearer to the budget.
    nearer = F.col("below") + F.col("words") - F.col("budget") <= F.col("budget") - F.col("below")
    return state.select("source", (F.col("low") + F.when(nearer, F.col("width")).otherwise(0)).alias("cut"))


def _sized(docs: DataFrame, *columns) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - KEY_BITS)
    return docs.select(*columns, "source", size.alias("size"), key.alias("key"))


def _plan(sized: DataFrame, weights: DataFrame, most_repeats: int) -> DataFrame:
    """A row per source: its size, target, whole repeats and the threshold for one more."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    aimed = cut_lineage(targets(weighed, most_repeats).withColumn("whole", whole)
                        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = _thresholds(sized, aimed.where("budget > 0"))
    plan = aimed.join(cuts.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    return written(plan.select(F.col("source").alias("named"), "source_size", "target", "whole", "cut"), "mix-plan")


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    repeats = F.col("whole") + F.when(F.col("key") < F.coalesce("cut", F.lit(0)), 1).otherwise(0)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("repeats", repeats.cast("int")))


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3) -> DataFrame:
    """doc_id, source, size, source_size, target, ``repeats`` and ``taken`` of each row of ``docs``.

    ``weights`` gives a positive weight for each source (null is a source too). ``repeats``
    is how often the mix takes the document and ``taken`` the words that makes. Null and
    empty texts have size 0. Equal rows share a hash and are taken alike.
    """
    sized = written(_sized(docs, "doc_id"), "mix-sizes")
    return _taken(sized, _plan(sized, weights, most_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", "repeats",
        (F.col("repeats") * F.col("size")).cast("long").alias("taken"))


def mixed_rows(docs: DataFrame, weights: DataFrame, most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; see :func:`mix_sources`."""
    plan = _plan(written(_sized(docs), "mix-sizes"), weights, most_repeats)
    whole_rows = _sized(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return _taken(whole_rows, plan).select(F.explode(F.array_repeat("row", F.col("repeats"))).alias("row")).select("row.*")


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources in code point order, null last, weigh 1, 2, ... ``cycle``, 1, ...

    Ranks come from counts by partition of a range-sorted table, not from one global sort.
    """
    names = cut_lineage(docs.select("source").distinct().where("source is not null")
                        .repartitionByRange(F.col("source")).sortWithinPartitions("source")
                        .select("source", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    counts = names.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # a row for each partition
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = names.withColumn("part", part).join(before, "part").select("source", (rank % cycle + 1).alias("weight"))
    null = docs.where("source is null").select("source").limit(1).select(
        "source", F.lit(names.count() % cycle + 1).alias("weight"))
    return ranked.union(null)
