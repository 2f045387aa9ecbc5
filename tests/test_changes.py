"""Movements between reporting dates and changes between form versions, on small tables worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from boxtally.operators.form_versions import version_changes
from boxtally.operators.movements import aggregate_value_movements, box_movements
from boxtally.operators.restatements import latest_cells
from boxtally.profiles import MAPPING_DIMENSIONS

JANUARY, FEBRUARY, APRIL = date(2025, 1, 31), date(2025, 2, 28), date(2025, 4, 30)


def boxes(spark, rows):
    """Mapping rows of (form, version, box, metric), every other dimension being x0."""
    frame = spark.createDataFrame(rows, "form_name string, form_version string, boxc string, met string")
    return frame.select("form_name", "form_version", *[
        F.col(d) if d in ("boxc", "met") else F.lit("x0").alias(d) for d in MAPPING_DIMENSIONS])


def equations(spark, rows):
    return spark.createDataFrame(rows, "aggregate_name string, equation string")


def test_movements_include_the_fall_to_nothing(spark):
    mapping = boxes(spark, [("A", "1", "A1", "m:1"), ("A", "1", "A2", "m:1"), ("A", "1", "A3", "m:1")])
    current = equations(spark, [("both", "A1 + A2"), ("other", "A3")])
    booked = [("A1", JANUARY, 10), ("A2", JANUARY, 5), ("A1", FEBRUARY, 10), ("A2", FEBRUARY, -5), ("A3", APRIL, 1)]
    positions = spark.createDataFrame(booked, "boxc string, reporting_date date, n int").select(
        "boxc", "reporting_date", F.lit("m:1").alias("met"), F.col("n").cast("decimal(18,2)").alias("sum_numeric_position"),
        *[F.lit("x0").alias(d) for d in MAPPING_DIMENSIONS if d not in ("boxc", "met")])
    money = lambda n: None if n is None else Decimal(n).quantize(Decimal("0.01"))
    got = {tuple(r) for r in aggregate_value_movements(current, mapping, positions).collect()}
    assert got == {("both", JANUARY, money(15), None, None), ("both", FEBRUARY, money(5), money(15), money(-10)),
                   ("both", APRIL, None, money(5), money(-5)), ("other", APRIL, money(1), None, money(1))}
    got = {(r.aggregate_name, r.reporting_date, r.boxc, r.previous_date, r.movement, r.movement_rank)
           for r in box_movements(current, mapping, positions).collect()}
    assert got == {("both", FEBRUARY, "A2", JANUARY, money(-10), 1), ("both", APRIL, "A1", FEBRUARY, money(-10), 1),
                   ("both", APRIL, "A2", FEBRUARY, money(5), 2), ("other", APRIL, "A3", FEBRUARY, money(1), 1)}


def test_versions_compare_by_number(spark):
    mapping = boxes(spark, [
        ("A", "draft", "A1", "m:0"), ("A", "3.2", "A1", "m:1"), ("A", "3.2", "A2", "m:1"), ("A", "3.2.1", "A1", "m:1"),
        ("A", "3.2.1", "A2", None), ("A", "3.10", "A1", "m:1"), ("A", "3.10", "A1", "m:1"), ("A", "3.10", "A3", "m:1"),
        ("B", "1", "B1", "m:1")])
    got = {(r.old_version, r.new_version, r.boxc): (r.change, r.changed_columns, r.aggregate_names)
           for r in version_changes(mapping, equations(spark, [("y", "A1 + A2"), ("x", "A2 - A9")])).collect()}
    assert got == {
        ("draft", "3.2", "A1"): ("changed", ["met"], ["y"]), ("draft", "3.2", "A2"): ("added", [], ["x", "y"]),
        ("3.2", "3.2.1", "A2"): ("changed", ["met"], ["x", "y"]),
        ("3.2.1", "3.10", "A2"): ("removed", [], ["x", "y"]), ("3.2.1", "3.10", "A3"): ("added", [], [])}


def test_loads_that_tie_are_told_apart_by_their_dimensions(spark):
    loads = [(1, "2025-02-01", 5, "m:1"), (1, "2025-02-01", 5, "m:2"), (1, "2025-02-01", 5, "m:2"), (1, "2025-01-31", 9, "m:3"),
             (2, "2025-02-01", 7, None), (2, "2025-02-01", None, "m:9"), (3, "2025-02-01", 1, "m:2"), (3, "2025-02-01", 1, None)]
    positions = spark.createDataFrame(loads, "position_id long, day string, n int, met string").select(
        "position_id", F.to_timestamp("day").alias("loaded_at"), F.col("n").cast("decimal(18,2)").alias("sum_numeric_position"), "met",
        F.lit(JANUARY).alias("reporting_date"), F.lit("BSOC").alias("bank_group"), F.lit("FR").alias("country"),
        *[F.lit("x0").alias(d) for d in MAPPING_DIMENSIONS if d != "met"])
    got = {}
    for r in latest_cells(positions).collect():
        amount, n = got.get(r.met, (0, 0))
        got[r.met] = (amount + r.amount, n + r.n_rows)
    assert got == {"m:2": (6, 2), None: (7, 1)}
