"""Merged signatures: per aggregate, the distinct values of each dimension.

The boxes of an equation merge per dimension, so the filter is OR within a
dimension and AND across dimensions.  That admits combinations no single box
has (the cross product); it is the defined meaning of an aggregate.  NULL
values are left out of the sets and an empty set matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.matching import evaluated, signature_table
from boxtally.operators.resolution import resolve_evaluated
from boxtally.profiles import TEMPLATE, TEMPLATE_NAMES, Profile

# Dimensions whose distinct counts the template profiling step reports.
PROFILED_DIMENSIONS = ("table_c", "met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb")


def dimension_value(column: str, profile: Profile) -> F.Column:
    return T.strip_label(column) if profile.strip_labels else F.col(column)


def signatures(resolved: DataFrame, profile: Profile) -> DataFrame:
    """One row per aggregate with a sorted array of distinct values per dimension,
    from resolved mapping rows (aggregate_name plus the mapping columns).

    The group of one aggregate holds its own mapped boxes only, so it is bounded
    by the length of its equation.  ``matching.signature_table`` computes the
    same sets together with the status in one aggregation.
    """
    sets = [
        F.array_sort(F.collect_set(dimension_value(d, profile))).alias(d)
        for d in profile.dimensions
    ]
    return resolved.groupBy("aggregate_name").agg(*sets)


def template_signatures(current: DataFrame, mapping: DataFrame, bank_groups: DataFrame) -> DataFrame:
    """Template signature under the template's column names, with scope and members."""
    table = evaluated(signature_table(current, mapping, TEMPLATE, bank_groups))
    named = [F.col(d).alias(TEMPLATE_NAMES.get(d, d)) for d in TEMPLATE.dimensions]
    return table.select("aggregate_name", *named, "scope", F.col("members").alias("bank_groups"))


def dimension_cardinality(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per (aggregate, dimension): distinct stripped values over the mapped boxes."""
    resolved = resolve_evaluated(current, mapping)
    counts = resolved.groupBy("aggregate_name").agg(
        *[F.size(F.collect_set(T.strip_label(d))).alias(d) for d in PROFILED_DIMENSIONS]
    )
    stacked = counts.unpivot("aggregate_name", list(PROFILED_DIMENSIONS), "dimension", "n_distinct")
    return stacked.select(
        "aggregate_name",
        "dimension",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        (F.col("n_distinct") > 1).alias("varying"),
    )
