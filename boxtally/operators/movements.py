"""What changed from one reporting date to the next, per aggregate and per box."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxtally.operators.matching import (
    AMOUNT, VALUE_TYPE, cell_key, evaluated, match_signatures, matched_cells, signature_table)
from boxtally.profiles import FULL


def reporting_dates(positions: DataFrame) -> DataFrame:
    """Every reporting date with the one before and after it: a row per date, so one window holds the calendar."""
    order = Window.orderBy("reporting_date")
    return positions.select("reporting_date").distinct().select(
        "reporting_date", F.lag("reporting_date").over(order).alias("previous_date"),
        F.lead("reporting_date").over(order).alias("next_date"))


def beside_previous(amounts: DataFrame, dates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(keys, reporting_date, previous_date, amount, previous_amount) from amounts per keys and date.

    Every amount counts for its own date and as the previous one of the next date,
    so a series that falls to nothing still has a row for the date of its fall.
    An amount is NULL where the series has none.
    """
    none = F.lit(None).cast(VALUE_TYPE)
    amount = F.col("amount").cast(VALUE_TYPE)
    entry = lambda date, previous_date, now, before: F.struct(
        F.col(date).alias("reporting_date"), F.col(previous_date).alias("previous_date"),
        now.alias("amount"), before.alias("previous_amount"))
    entries = F.array(entry("reporting_date", "previous_date", amount, none),
                      entry("next_date", "reporting_date", none, amount))
    return amounts.join(dates, "reporting_date").select(*keys, F.explode(entries).alias("e")).select(*keys, "e.*").where(
        "reporting_date IS NOT NULL").groupBy(*keys, "reporting_date").agg(
        F.max("previous_date").alias("previous_date"), F.max("amount").alias("amount"),
        F.max("previous_amount").alias("previous_amount"))


def change() -> F.Column:
    """Amount less previous amount, none being 0."""
    zero = F.lit(0).cast(VALUE_TYPE)
    return (F.coalesce("amount", zero) - F.coalesce("previous_amount", zero)).cast(VALUE_TYPE)


def aggregate_value_movements(current: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Full-profile value of every aggregate beside that of the previous reporting date, and the change.

    An aggregate has a row for each date on which, or just before which, a
    position matches it.  A missing value counts as 0 in the change, which is
    NULL on the earliest reporting date only.
    """
    matched = matched_cells(current, mapping, positions, FULL, keys=("reporting_date",))
    values = matched.groupBy("aggregate_name", "reporting_date").agg(F.sum("amount").alias("amount"))
    moved = beside_previous(values, reporting_dates(positions), ("aggregate_name",))
    return moved.select("aggregate_name", "reporting_date", F.col("amount").alias("value"),
                        F.col("previous_amount").alias("previous_value"),
                        F.when(F.col("previous_date").isNotNull(), change()).alias("change"))


def box_movements(current: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """The boxes behind each aggregate's movement since the previous reporting date, the greatest first.

    Which cells of a box an aggregate admits doesn't hang on the date, and most
    aggregates admit the same ones.  So cells are matched without dates, and a box's
    movements are worked out once per distinct choice of its cells.  A rank's window
    holds the boxes of one equation on one date.
    """
    cells = positions.select(*FULL.dimensions).distinct().withColumn("cell", cell_key(FULL.dimensions))
    admitted = match_signatures(cells, evaluated(signature_table(current, mapping, FULL)), FULL).groupBy(
        "aggregate_name", "boxc").agg(F.array_sort(F.collect_list("cell")).alias("cells")).withColumn(
        "choice", F.md5(F.array_join("cells", "")))
    # Equal choices have equal cells, and so the same box.
    choices = admitted.groupBy("choice").agg(F.first("cells").alias("cells")).select("choice", F.explode("cells").alias("cell"))
    by_cell = positions.select(cell_key(FULL.dimensions).alias("cell"), "reporting_date", AMOUNT).groupBy(
        "cell", "reporting_date").agg(F.sum(AMOUNT).alias("amount"))
    amounts = choices.join(by_cell, "cell").groupBy("choice", "reporting_date").agg(F.sum("amount").alias("amount"))
    moved = beside_previous(amounts, reporting_dates(positions), ("choice",)).withColumn(
        "movement", change()).where("previous_date IS NOT NULL AND movement != 0")
    order = Window.partitionBy("aggregate_name", "reporting_date").orderBy(F.abs("movement").desc(), "boxc")
    zero = F.lit(0).cast(VALUE_TYPE)
    return admitted.select("aggregate_name", "boxc", "choice").join(moved, "choice").select(
        "aggregate_name", "reporting_date", "boxc", "previous_date",
        F.coalesce("previous_amount", zero).alias("previous_amount"),
        F.coalesce("amount", zero).alias("amount"), "movement",
        F.row_number().over(order).alias("movement_rank"))
