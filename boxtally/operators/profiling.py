"""Projections and profiles of the mapping and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.resolution import MAPPING_COLUMNS
from boxtally.profiles import LABELLED_DIMENSIONS, TEMPLATE_NAMES

# Fact columns whose distinct counts size signatures and reveal label drift.
FACT_PROFILE_COLUMNS = (
    "boxc", "row_map", "col", "z", "met", "cud", "tya", "mcy", "bas",
    "cps", "rcp", "rpr", "mcb", "bank_group", "country",
)
# Relative standard deviation asked of the distinct-count sketch: estimates
# stay well inside 5% of the exact count.
SKETCH_RSD = 0.01


def label_stripped_mapping(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        *[T.strip_label(c).alias(c) if c in LABELLED_DIMENSIONS else F.col(c) for c in MAPPING_COLUMNS]
    )


def dimension_projection(mapping: DataFrame) -> DataFrame:
    """Mapping columns the template profiles, under the template's names, unchanged."""
    cols = ("boxc", "table_c", "met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb")
    return mapping.select(*[F.col(c).alias(TEMPLATE_NAMES.get(c, c)) for c in cols])


def template_fact_view(positions: DataFrame) -> DataFrame:
    """Positions with labels stripped and the template's column names."""
    dims = ("table_c", "met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb")
    return positions.select(
        "position_id", "loaded_at", "bank_group", "country", "boxc",
        *[T.strip_label(c).alias(TEMPLATE_NAMES.get(c, c)) for c in dims],
        "sum_numeric_position",
    )


def country_group_positions(positions: DataFrame, country_groups: DataFrame, group: str) -> DataFrame:
    """Positions whose country is a member of ``group``; 'Total' keeps every row.

    The membership list is a fixed table of tens of rows, so the group's
    countries are read once and applied as an IN filter that the parquet scan
    receives (row groups without those countries are skipped).
    """
    cols = ["position_id", "reporting_date", "loaded_at", "bank_group", "country",
            "table_c", "boxc", "sum_numeric_position"]
    if group == "Total":
        return positions.select(*cols)
    members = sorted({r.country for r in country_groups.where(F.col("group_name") == group)
                      .select("country").distinct().collect()})
    return positions.where(F.col("country").isin(members)).select(*cols)


def _value_counts(df: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """(dimension, value, n) over non-null values; partial aggregation per task."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("p")
    ).select("p.dimension", "p.value").where(F.col("value").isNotNull())
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def label_variants(mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Codes written in more than one way across the mapping and the facts."""
    m = _value_counts(mapping, LABELLED_DIMENSIONS).withColumnRenamed("n", "n_mapping_rows")
    p = _value_counts(positions, LABELLED_DIMENSIONS).withColumnRenamed("n", "n_positions")
    both = m.join(p, ["dimension", "value"], "full_outer").withColumn("code", T.strip_label("value"))
    grouped = both.groupBy("dimension", "code").agg(
        F.array_sort(F.collect_set("value")).alias("variants"),
        F.coalesce(F.sum("n_mapping_rows"), F.lit(0)).cast("bigint").alias("n_mapping_rows"),
        F.coalesce(F.sum("n_positions"), F.lit(0)).cast("bigint").alias("n_positions"),
    )
    return grouped.where(F.size("variants") > 1).select(
        "dimension", "code", "variants", "n_mapping_rows", "n_positions"
    )


def approx_dimension_cardinality(positions: DataFrame) -> DataFrame:
    """Estimated distinct values per (form table, fact column), from HLL sketches.

    Each row is unpivoted into (table_c, dimension, value) inside the scan
    stage and one sketch is kept per (table_c, dimension); only sketches are
    shuffled.  One narrow sketch per group plans far better than fifteen wide
    sketches in one aggregation buffer.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in FACT_PROFILE_COLUMNS
    ])).alias("p")
    long = positions.select("table_c", pairs).select("table_c", "p.dimension", "p.value")
    counts = long.groupBy("table_c", "dimension").agg(
        F.approx_count_distinct("value", SKETCH_RSD).cast("bigint").alias("approx_distinct")
    )
    return counts.select("table_c", "dimension", "approx_distinct")
