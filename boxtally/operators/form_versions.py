"""What a new version of a form changes in its boxes, and which aggregates that concerns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxtally.operators.resolution import equation_codes
from boxtally.profiles import MAPPING_DIMENSIONS

SIGNATURE = tuple(d for d in MAPPING_DIMENSIONS if d != "boxc")


def version_order(version: Column) -> Column:
    """Sort key of a version: its dot-separated whole numbers, then its text; other texts come first.

    Numbers compare by length and digits, so they may be of any size.
    """
    numbers = F.transform(F.split(version, r"\."), lambda n: F.regexp_replace(n, "^0+(?=.)", ""))
    numeric = version.rlike(r"\A[0-9]+(\.[0-9]+)*\z")
    return F.struct(numeric, F.when(numeric, F.transform(numbers, lambda n: F.struct(F.char_length(n), n))), version)


def version_changes(boxes: DataFrame, current: DataFrame) -> DataFrame:
    """Boxes added, removed or changed between successive versions of each form.

    ``boxes`` has the mapping's columns, with all versions.  A box's signature is
    the set of its values per column.  Each signature counts for its own version
    and as the old one of the next, so the versions meet in one grouping.
    """
    boxes = boxes.where("boxc IS NOT NULL")
    order = Window.partitionBy("form_name").orderBy(version_order(F.col("form_version")))
    versions = boxes.select("form_name", "form_version").distinct().select(
        "form_name", "form_version", F.lag("form_version").over(order).alias("older"),
        F.lead("form_version").over(order).alias("newer"))
    signatures = boxes.groupBy("form_name", "form_version", "boxc").agg(
        *[F.array_sort(F.collect_set(c)).alias(c) for c in SIGNATURE]).withColumn("signature", F.struct(*SIGNATURE))
    signature, none = F.col("signature"), F.when(F.lit(False), F.col("signature"))
    entry = lambda old_version, new_version, old, new: F.struct(
        F.col(old_version).alias("old_version"), F.col(new_version).alias("new_version"), old.alias("old"), new.alias("new"))
    entries = F.array(entry("older", "form_version", none, signature), entry("form_version", "newer", signature, none))
    compared = signatures.join(versions, ["form_name", "form_version"]).select(
        "form_name", "boxc", F.explode(entries).alias("e")).select("form_name", "boxc", "e.*").where(
        "old_version IS NOT NULL AND new_version IS NOT NULL").groupBy("form_name", "old_version", "new_version", "boxc").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        F.col("old") != F.col("new"), "changed")
    differing = F.array_compact(F.array(*[
        F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in sorted(SIGNATURE)]))
    names = equation_codes(current).groupBy("boxc").agg(
        F.array_sort(F.collect_set("aggregate_name")).alias("aggregate_names"))
    return compared.withColumn("change", change).where("change IS NOT NULL").join(names, "boxc", "left").select(
        "form_name", "old_version", "new_version", "boxc", "change", differing.alias("changed_columns"),
        F.coalesce("aggregate_names", F.array().cast("array<string>")).alias("aggregate_names"))
