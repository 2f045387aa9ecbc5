"""What new mapping versions would change in the values of simple aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.operators.form_versions import version_order
from boxtally.operators.matching import VALUE_TYPE, evaluated, fact_cells, match_signatures, signature_table
from boxtally.profiles import FULL


def latest_versions(boxes: DataFrame) -> DataFrame:
    """The rows of every form's latest version."""
    latest = boxes.groupBy("form_name").agg(F.max_by("form_version", version_order(F.col("form_version"))).alias("form_version"))
    return boxes.join(latest, ["form_name", "form_version"]).select(*boxes.columns)


def mapping_impact(current: DataFrame, mapping: DataFrame, new_mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Old and new status and value of every current equation that another mapping would change.

    Equations whose status and signature are the same in both mappings can't change
    and are set aside first.  The two signatures of the others are matched side by
    side, so the positions are read once.
    """
    signature = F.struct("status", *FULL.dimensions)
    sides = [signature_table(current, m, FULL).select("aggregate_name", signature.alias(side))
             for side, m in (("old", mapping), ("new", new_mapping))]
    differing = sides[0].join(sides[1], "aggregate_name").where("old != new")
    tagged = differing.select("aggregate_name", F.explode(F.map_from_arrays(
        F.array(F.lit("old"), F.lit("new")), F.array("old", "new"))).alias("side", "s")).select(
        F.struct("aggregate_name", "side").alias("aggregate_name"), "s.*")
    sums = match_signatures(fact_cells(positions, FULL), evaluated(tagged), FULL).groupBy("aggregate_name").agg(
        F.sum("amount").alias("amount")).groupBy("aggregate_name.aggregate_name").agg(*[
            F.max(F.when(F.col("aggregate_name.side") == side, F.col("amount"))).cast(VALUE_TYPE).alias(f"{side}_value")
            for side in ("old", "new")])
    return differing.join(sums, "aggregate_name", "left").select(
        "aggregate_name", F.col("old.status").alias("old_status"), "old_value",
        F.col("new.status").alias("new_status"), "new_value").where(
        (F.col("old_status") != F.col("new_status")) | ~F.col("old_value").eqNullSafe(F.col("new_value")))
