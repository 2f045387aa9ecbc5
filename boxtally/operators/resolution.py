"""Resolving the box codes of current equations against the box mapping.

Every operator here starts from current equations, (aggregate_name, equation),
so the same code serves delivered equations and registered definitions.
Codes are exploded per equation after ``array_distinct``, which needs no
shuffle, and then meet the mapping in one equi-join on ``boxc``; adaptive
execution broadcasts the mapping side when it is small at run time and falls
back to a shuffle join (with skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.equations import text_status
from boxtally.profiles import MAPPING_DIMENSIONS

# Mapping table columns in table order, and the order nested box listings sort by.
MAPPING_COLUMNS = (
    "boxc", "table_c", "row_map", "col", "z", "met", "cud", "tya",
    "mcy", "bas", "cps", "rcp", "rpr", "mcb", "form_name", "form_version",
)
LISTING_FIELDS = MAPPING_COLUMNS[:14]
EVALUATED = ("ok", "partial")


def evaluable(current: DataFrame) -> DataFrame:
    """Adds the cleaned text, its wide codes and the text-only status."""
    clean = T.clean_text("equation")
    return current.select(
        "aggregate_name",
        "equation",
        clean.alias("clean"),
        T.wide_codes(clean).alias("codes"),
        text_status("equation").alias("text_status"),
    )


def equation_codes(current: DataFrame) -> DataFrame:
    """(aggregate_name, boxc) for every distinct wide code of every current equation."""
    return evaluable(current).select(
        "aggregate_name", F.explode(F.array_distinct("codes")).alias("boxc")
    )


def mapping_keys(mapping: DataFrame) -> DataFrame:
    """One row per mapped box code with the number of mapping rows holding it."""
    return mapping.groupBy("boxc").agg(F.count(F.lit(1)).alias("n_mapping_rows"))


def resolution_status(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per aggregate: distinct codes, mapped codes, missing codes and status.

    Status is the first that applies: invalid, not_simple, unmapped, partial, ok.
    """
    ev = evaluable(current)
    codes = ev.select("aggregate_name", F.explode(F.array_distinct("codes")).alias("boxc"))
    marked = codes.join(mapping_keys(mapping), "boxc", "left")
    per = marked.groupBy("aggregate_name").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.count("n_mapping_rows").alias("n_mapped"),
        F.array_sort(F.collect_list(F.when(F.col("n_mapping_rows").isNull(), F.col("boxc")))).alias("missing"),
    )
    out = ev.join(per, "aggregate_name", "left")
    n_terms = F.coalesce("n_terms", F.lit(0)).cast("bigint")
    n_mapped = F.coalesce("n_mapped", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("text_status").isNotNull(), F.col("text_status"))
        .when(n_mapped == 0, "unmapped")
        .when(n_mapped < n_terms, "partial")
        .otherwise("ok")
    )
    return out.select(
        "aggregate_name",
        n_terms.alias("n_terms"),
        n_mapped.alias("n_mapped"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
        status.alias("status"),
    )


def resolve_box_codes(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every (equation, distinct code, mapping row of that code); any status."""
    return equation_codes(current).join(mapping, "boxc").select("aggregate_name", *MAPPING_COLUMNS)


def resolve_evaluated(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapped boxes of equations whose status is ok or partial.

    Those are exactly the equations the text accepts that have a mapped code,
    so the text status filter plus the inner join select them without first
    computing the per-aggregate status.  Copies of a mapping row are dropped.
    """
    codes = (
        evaluable(current)
        .where(F.col("text_status").isNull())
        .select("aggregate_name", F.explode(F.array_distinct("codes")).alias("boxc"))
    )
    boxes = mapping.select(*MAPPING_DIMENSIONS).distinct()
    return codes.join(boxes, "boxc").select("aggregate_name", *MAPPING_DIMENSIONS)


def mapping_for_codes(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapping rows whose box code some current equation names, each row once."""
    codes = equation_codes(current).select("boxc").distinct()
    return mapping.join(codes, "boxc", "left_semi").select(*MAPPING_COLUMNS)


def box_dimension_listing(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapping rows of each equation's boxes nested under its name, sorted."""
    rows = resolve_box_codes(current, mapping)
    nested = rows.groupBy("aggregate_name").agg(
        F.array_sort(F.collect_list(F.struct(*LISTING_FIELDS))).alias("boxes")
    )
    empty = F.array().cast(
        "array<struct<" + ",".join(f"{c}:string" for c in LISTING_FIELDS) + ">>"
    )
    return current.select("aggregate_name").join(nested, "aggregate_name", "left").select(
        "aggregate_name", F.coalesce("boxes", empty).alias("boxes")
    )


def box_usage(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per named code: aggregates naming it, whether mapped, mapping row count."""
    uses = equation_codes(current).groupBy("boxc").agg(
        F.count_distinct("aggregate_name").alias("n_aggregates")
    )
    return uses.join(mapping_keys(mapping), "boxc", "left").select(
        "boxc",
        "n_aggregates",
        F.col("n_mapping_rows").isNotNull().alias("mapped"),
        F.coalesce("n_mapping_rows", F.lit(0)).cast("bigint").alias("n_mapping_rows"),
    )


def mapped_boxes_without_positions(current: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Named and mapped box codes that no fact position is booked to."""
    uses = equation_codes(current).groupBy("boxc").agg(
        F.count_distinct("aggregate_name").alias("n_aggregates")
    )
    booked = positions.select("boxc").distinct()
    return (
        uses.join(mapping.select("boxc").distinct(), "boxc", "left_semi")
        .join(booked, "boxc", "left_anti")
        .select("boxc", "n_aggregates")
    )


def filter_mapping_by_codes(mapping: DataFrame, codes) -> DataFrame:
    """Mapping rows whose box code is in ``codes``: a list of codes or a DataFrame
    with a ``boxc`` column (applied as a semi-join, so the list may be large)."""
    if isinstance(codes, DataFrame):
        return mapping.join(codes.select("boxc").distinct(), "boxc", "left_semi")
    return mapping.where(F.col("boxc").isin(list(codes)))
