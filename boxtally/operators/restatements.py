"""Restated and late-loaded positions.

A position may be delivered more than once: an exact copy, or a restatement
with a later ``loaded_at`` and another amount.  A position is late when it is
loaded more than 45 days after the month end it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxtally.operators.matching import AMOUNT, VALUE_TYPE, cell_key, evaluated, match_signatures, signature_table
from boxtally.profiles import FULL, MAPPING_DIMENSIONS

# Days after the reporting month end beyond which a load counts as late.
LATE_AFTER_DAYS = 45


def position_restatements(positions: DataFrame) -> DataFrame:
    """Per position_id delivered more than once: rows, distinct amounts, first and
    last load, and the amount of the last load.

    One aggregate per position_id with map-side combine, so an id delivered very
    often costs no more than others.
    """
    last = F.max(F.struct("loaded_at", AMOUNT)).alias("last")
    grouped = positions.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(AMOUNT).alias("n_amounts"),
        F.min("loaded_at").alias("first_loaded_at"),
        last,
    )
    return grouped.where(F.col("n_rows") > 1).select(
        "position_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_amounts").cast("bigint").alias("n_amounts"),
        "first_loaded_at",
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col(f"last.{AMOUNT}").alias("last_amount"),
    )


def latest_cells(positions: DataFrame) -> DataFrame:
    """The full profile's cells, summed from one row per position_id: its latest load (exact copies count once).

    Ties on loaded_at are broken by the greatest amount and then the other values,
    so the pick is deterministic.  Only a key of the dimension values goes with every
    position; where rows differ in nothing else, their cells' own values decide.
    """
    leading = ["loaded_at", AMOUNT, "reporting_date", "bank_group", "country"]
    latest_first = Window.partitionBy("position_id").orderBy(*[F.desc(c) for c in leading])
    loads = positions.select("position_id", *leading, cell_key(MAPPING_DIMENSIONS).alias("cell"))
    last = loads.withColumn("place", F.rank().over(latest_first)).where("place = 1").groupBy("position_id").agg(
        F.max(AMOUNT).alias("amount"), F.array_sort(F.collect_set("cell")).alias("tied"))
    sums = last.groupBy("tied").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows"))
    cells = positions.select(*MAPPING_DIMENSIONS).distinct().withColumn("cell", cell_key(MAPPING_DIMENSIONS))
    return sums.withColumn("cell", F.explode("tied")).join(cells, "cell").groupBy("tied", "amount", "n_rows").agg(
        F.max(F.struct(*MAPPING_DIMENSIONS)).alias("own")).select("own.*", "amount", "n_rows")


def late_loaded() -> F.Column:
    """True when a position was loaded more than the allowed days after its month end."""
    month_end = F.last_day("reporting_date")
    return F.datediff(F.to_date("loaded_at"), month_end) > LATE_AFTER_DAYS


def late_loaded_positions(current: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Per evaluated aggregate: how many matching positions were loaded late, and
    their amount beside the whole value (full profile)."""
    table = signature_table(current, mapping, FULL)
    flagged = positions.withColumn("late", late_loaded())
    cells = flagged.groupBy(*FULL.dimensions, "late").agg(
        F.sum(AMOUNT).alias("amount"), F.count(F.lit(1)).alias("n_rows")
    )
    matched = match_signatures(cells, evaluated(table), FULL)
    return matched.groupBy("aggregate_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_positions"),
        F.sum(F.when(F.col("late"), F.col("n_rows")).otherwise(0)).cast("bigint").alias("n_late"),
        F.sum("amount").cast(VALUE_TYPE).alias("value"),
        F.sum(F.when(F.col("late"), F.col("amount"))).cast(VALUE_TYPE).alias("late_value"),
    )
