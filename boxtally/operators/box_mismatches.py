"""Why positions drop out of their own box's value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.matching import VALUE_TYPE, fact_cells
from boxtally.profiles import FULL, MAPPING_DIMENSIONS

COMPARED = tuple(d for d in MAPPING_DIMENSIONS if d != "boxc")


def box_signature_mismatches(mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Dimension values of positions that differ from their box's mapping, with the positions and amounts concerned.

    reason: missing (a NULL on either side), label (equal without labels) or member.
    The sole counts cover positions that this one value keeps out.  The comparison is made once per cell.
    """
    boxes = mapping.select("boxc", F.struct(*COMPARED).alias("box")).distinct()
    cells = fact_cells(positions, FULL).join(boxes, "boxc")
    differences = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(d) == F.col(f"box.{d}"), F.lit(False)), F.struct(
            F.lit(d).alias("dimension"), F.col(d).alias("position_value"), F.col(f"box.{d}").alias("mapped_value")))
        for d in COMPARED]))
    each = cells.select("boxc", "n_rows", "amount", differences.alias("all")).select(
        "boxc", "n_rows", "amount", (F.size("all") == 1).alias("sole"), F.inline("all"))
    found = each.groupBy("boxc", "dimension", "position_value", "mapped_value").agg(
        F.sum("n_rows").alias("n_positions"), F.sum("amount").cast(VALUE_TYPE).alias("amount"),
        F.sum(F.when(F.col("sole"), F.col("n_rows")).otherwise(0)).alias("n_sole"),
        F.sum(F.when(F.col("sole"), F.col("amount"))).cast(VALUE_TYPE).alias("sole_amount"))
    reason = F.when(F.col("position_value").isNull() | F.col("mapped_value").isNull(), "missing").when(
        T.strip_label("position_value") == T.strip_label("mapped_value"), "label").otherwise("member")
    return found.select("boxc", "dimension", "position_value", "mapped_value", reason.alias("reason"),
                        "n_positions", "amount", "n_sole", "sole_amount")
