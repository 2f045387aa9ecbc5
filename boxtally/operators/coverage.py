"""Which positions the simple aggregates count, and why the others are left out."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.operators.matching import VALUE_TYPE, evaluated, fact_cells, signature_table
from boxtally.profiles import FULL


def position_coverage(current: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Positions and amounts per reporting date, form table and outcome.

    The outcome is the first that applies: counted (some aggregate matches),
    unmapped (the mapping lacks the box), unused (no evaluated equation names it)
    or mismatched (another value, or a NULL, keeps the position out).  Each cell asks
    whether a matching signature exists and stops at the first, so a box that
    thousands of equations name costs no row per match.
    """
    used = evaluated(signature_table(current, mapping, FULL))
    others = [d for d in FULL.dimensions if d != "boxc"]
    signatures = used.select(F.explode("boxc").alias("_boxc"), *[F.col(d).alias(f"_{d}") for d in others]).distinct()
    inside = reduce(and_, [F.array_contains(f"_{d}", F.col(f"fact_{d}").outer()) for d in others])
    matches = signatures.where((F.col("_boxc") == F.col("fact_boxc").outer()) & inside).exists()
    boxes = mapping.select("boxc").distinct().join(
        used.select(F.explode("boxc").alias("boxc")).distinct().withColumn("used", F.lit(True)), "boxc", "left").select(
        "boxc", F.coalesce("used", F.lit(False)).alias("used"))
    cells = fact_cells(positions, FULL, keys=("reporting_date",)).withColumnsRenamed({d: f"fact_{d}" for d in FULL.dimensions})
    tested = cells.select("reporting_date", F.col("fact_table_c").alias("table_c"), F.col("fact_boxc").alias("boxc"),
                          "n_rows", "amount", matches.alias("counted"))
    outcome = F.when(F.col("counted"), "counted").when(F.col("used").isNull(), "unmapped").when(
        ~F.col("used"), "unused").otherwise("mismatched")
    return tested.join(boxes, "boxc", "left").groupBy("reporting_date", "table_c", outcome.alias("outcome")).agg(
        F.sum("n_rows").cast("bigint").alias("n_positions"), F.sum("amount").cast(VALUE_TYPE).alias("amount"))
