"""Mixing sources to target weights by capped water-filling.

Every source asks for its weight's share of all words.  A source may be repeated
at most `max_epochs` times; what it can't give is shared among the others by
weight until every target is feasible.  Whole repetitions are taken of every
document, the rest of a target from documents in the order of a seeded hash.
All of it are aggregates per source; no document's row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxtally.llm.rows import written
from boxtally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LAST = (1 << 63) - 1
BIN_BITS = 12
PASSES = 4


def word_count(text: str) -> Column:
    """Words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: str, seed: int) -> Column:
    """The document's place in its source's sampling order, 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)


def water_fill(sources: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Add weight and target to (source, source_size).

    Weights repeat over the sources in code-point order, null last.  With the
    sources sorted by cap per weight, `level` is the words per weight left if all
    earlier ones are clamped; it is highest where the clamping ends, and that
    highest level fills every source that is below its cap.
    """
    listed = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(listed) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn(
        "cap", F.col("source_size") * float(max_epochs))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    clamped = F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - clamped) / open_weight
    return weighted.withColumn("level", level).withColumn(
        "target", F.least("cap", F.col("weight") * F.max("level").over(everything))).select(
        "source", "source_size", "target")


def picked(picks: str = "picks") -> Column:
    """Whether a row with columns size and draw is in one of its source's picks."""
    return F.exists(picks, lambda p: (F.col("size") <= p["largest"]) & (F.col("draw") <= p["limit"]))


def next_pick(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Let every source pick documents, in draw order, up to its open words.

    Only documents not larger than the open words take part, so each further
    pick brings the source nearer to its target.  The limit of a pick is found
    from sums per bin of draws, then exactly inside the one bin where it lies.
    """
    same = sized["source"].eqNullSafe(plan["source"])
    ready = sized.join(plan, same).drop(plan["source"]).where(
        (F.col("size") > 0) & (F.col("size") <= F.col("room")) & ~picked()).withColumn(
        "bin", F.shiftright("draw", 63 - BIN_BITS)).select("source", "room", "size", "draw", "bin")
    bins = ready.groupBy("source", "room", "bin").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    edges = bins.withColumn("before", running - F.col("words")).where(
        (F.col("before") <= F.col("room")) & (F.col("before") + F.col("words") > F.col("room"))).select(
        F.col("source").alias("edge_source"), F.col("bin").alias("edge"), "before")
    inside = ready.join(edges, ready["source"].eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("edge_source").orderBy("draw"))
    last = inside.withColumn("upto", upto).groupBy("edge_source").agg(
        F.max(F.when(F.col("upto") <= F.col("room"), F.struct("draw", "upto"))).alias("fit"),
        F.first("edge").alias("edge"), F.first("before").alias("before")).select(
        "edge_source",
        F.coalesce("fit.draw", F.shiftleft("edge", 63 - BIN_BITS) - 1).alias("limit"),
        F.coalesce("fit.upto", "before").alias("used"))
    sums = bins.groupBy(F.col("source").alias("sum_source")).agg(F.sum("words").alias("all_words"))
    # A source without an edge takes all its ready documents.
    return plan.join(sums, plan["source"].eqNullSafe(F.col("sum_source")), "left").join(
        last, plan["source"].eqNullSafe(F.col("edge_source")) & F.col("sum_source").eqNullSafe(F.col("edge_source"))
        & F.col("all_words").isNotNull(), "left").select(
        "source", "source_size", "target", "whole",
        F.array_append("picks", F.struct(F.floor("room").alias("largest"),
                                         F.coalesce("limit", F.lit(LAST)).alias("limit"))).alias("picks"),
        (F.col("room") - F.coalesce("used", "all_words", F.lit(0))).alias("room"))


def mixture_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Per source of (source, size, draw): source_size, target, whole repetitions, and picks for one more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = water_fill(sources, weights, max_epochs).withColumn("whole", whole).withColumn(
        "room", F.col("target") - F.col("whole") * F.col("source_size")).withColumn(
        "picks", F.array().cast("array<struct<largest:bigint,limit:bigint>>"))
    for _ in range(PASSES):
        plan = next_pick(sized, written(plan, "source-mix"))
    return written(plan.drop("room"), "source-mix")


def with_repeats(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and repeats (how often the mix takes the row) to rows with source, size and draw."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return sized.join(plan, sized["source"].eqNullSafe(F.col("plan_source"))).withColumn(
        "repeats", (F.col("whole") + F.when(picked(), 1).otherwise(0)).cast("int")).drop(
        "plan_source", "whole", "picks")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: key, source, size (words), source_size, target, repeats.

    A null text has size 0 and is taken 0 or more times without adding words;
    null is a source of its own.  Equal keys share one draw, so repeated rows are
    taken alike.  Runs with one seed agree.  Other columns are ignored.
    """
    sized = written(documents.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size"),
                                     draw(key, seed).alias("draw")), "document-sizes")
    return with_repeats(sized, mixture_plan(sized, weights, max_epochs)).drop("draw")


def document_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, with its source's size and target."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                      "source", "repeats")
