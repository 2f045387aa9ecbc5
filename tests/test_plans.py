"""Plan shape of the evaluation jobs, and sketch accuracy."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boxtally.operators import matching
from boxtally.operators.equations import current_equations
from boxtally.operators.matching import aggregate_matches, aggregate_values, evaluated, fact_cells, match_signatures, signature_table
from boxtally.operators.movements import box_movements
from boxtally.operators.profiling import FACT_PROFILE_COLUMNS, approx_dimension_cardinality
from boxtally.operators.restatements import latest_cells
from boxtally.operators.script_audit import script_tests, script_values
from boxtally.profiles import FULL, TEMPLATE
from boxtally.session import stored
from boxtally.sources.tables import read_table

SLOW_OR_UNBOUNDED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def positions_scans(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("Location:") and "positions.parquet" in line)


@pytest.mark.parametrize("profile", [FULL, TEMPLATE], ids=lambda p: p.name)
def test_values_plan_is_one_scan_without_python_or_nested_loops(spark, sf001, profile):
    equations = read_table(spark, sf001, "equations")
    args = (read_table(spark, sf001, "box_mapping"), read_table(spark, sf001, "positions"), profile,
            read_table(spark, sf001, "bank_groups"))
    many = plan_text(aggregate_values(current_equations(equations), *args))
    few = plan_text(aggregate_values(current_equations(equations.limit(3)), *args))
    for text in (many, few):
        assert not any(op in text for op in SLOW_OR_UNBOUNDED)
        assert positions_scans(text) == 1
    schema = next(line for line in many.splitlines() if line.startswith("ReadSchema:") and "sum_numeric_position" in line)
    for unused in ("position_id", "reporting_date", "country", "loaded_at"):
        assert unused not in schema


def test_matches_plan_has_no_nested_loops(spark, sf001):
    text = plan_text(aggregate_matches(
        current_equations(read_table(spark, sf001, "equations")), read_table(spark, sf001, "box_mapping"),
        read_table(spark, sf001, "positions"), TEMPLATE, read_table(spark, sf001, "bank_groups")))
    assert not any(op in text for op in SLOW_OR_UNBOUNDED)


def test_matches_of_bare_codes_are_never_shuffled(spark, sf0001):
    text = plan_text(aggregate_matches(
        current_equations(read_table(spark, sf0001, "equations")), read_table(spark, sf0001, "box_mapping"),
        read_table(spark, sf0001, "positions"), TEMPLATE, read_table(spark, sf0001, "bank_groups"))).split("===== Subqueries")[0]
    # Steps are listed from the scans upwards, so these are the last join and all that follows it.
    last = text[text.rindex(") SortMergeJoin"):]
    assert "array_contains" in last and "Exchange" not in last


def test_exploded_signatures_are_never_broadcast(spark, sf0001):
    # Stored signatures are small files, but many times larger once exploded.
    table = signature_table(current_equations(read_table(spark, sf0001, "equations")), read_table(spark, sf0001, "box_mapping"), FULL)
    signatures, cells = stored(evaluated(table), "signatures"), stored(fact_cells(read_table(spark, sf0001, "positions"), FULL), "cells")
    text = plan_text(match_signatures(cells, signatures, FULL))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_scripts_are_never_broadcast_with_their_tests(spark, sf0001):
    scripts = read_table(spark, sf0001, "registry").select("aggregate_name", script_tests(F.col("sql_query")).alias("groups"))
    cells = stored(fact_cells(read_table(spark, sf0001, "positions"), FULL), "cells")
    text = plan_text(script_values(stored(scripts, "scripts").where("groups IS NOT NULL"), cells))
    assert "SortMergeJoin" in text and not re.search(r"\) BroadcastExchange\nInput \[\d+\]: \[[^\]]*groups", text)


def test_sketch_estimates_within_five_percent(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "positions.parquet")).to_pandas()
    got = {(r.table_c, r.dimension): r.approx_distinct
           for r in approx_dimension_cardinality(read_table(spark, sf001, "positions")).collect()}
    assert len(got) == table["table_c"].nunique() * len(FACT_PROFILE_COLUMNS)
    for (tc, dim), est in got.items():
        exact = table.loc[table["table_c"] == tc, dim].dropna().nunique()
        if exact == 0:
            assert est == 0
        else:
            assert abs(est - exact) <= 0.05 * exact, (tc, dim, est, exact)


def test_country_group_filter_reaches_the_scan(spark, sf001):
    from boxtally.operators.profiling import country_group_positions

    df = country_group_positions(read_table(spark, sf001, "positions"), read_table(spark, sf001, "country_groups"), "EU27")
    text = plan_text(df)
    assert "PushedFilters: [In(country," in text or "PushedFilters: [IsNotNull(country), In(country," in text
    total = country_group_positions(read_table(spark, sf001, "positions"), read_table(spark, sf001, "country_groups"), "Total")
    assert total.count() == read_table(spark, sf001, "positions").count()


def exchanged(text: str, column: str) -> list[str]:
    """The columns that each shuffle with the given column carries."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    return [i for i in inputs if re.search(rf"\b{column}#", i)]


def test_latest_loads_are_found_without_carrying_labels(spark, sf0001):
    found = exchanged(plan_text(latest_cells(read_table(spark, sf0001, "positions"))), "position_id")
    assert found and not any(re.search(r"\b(met|cps|rpr)#", columns) for columns in found)


def test_box_movements_carry_no_labels_per_date(spark, sf0001):
    found = exchanged(plan_text(box_movements(
        current_equations(read_table(spark, sf0001, "equations")), read_table(spark, sf0001, "box_mapping"),
        read_table(spark, sf0001, "positions"))), "reporting_date")
    assert found and not any(re.search(r"\b(met|cps|rpr)#", columns) for columns in found)


def test_matches_of_one_large_cell_come_from_many_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(matching, "PART_ROWS", 20, raising=False)
    mapping = read_table(spark, sf0001, "box_mapping").where("boxc = 'FRbox1'").limit(1).select(*FULL.dimensions).na.fill("x0")
    mapping = spark.createDataFrame(mapping.collect(), mapping.schema)
    positions = mapping.crossJoin(spark.range(400)).select(
        "*", F.col("id").alias("position_id"), F.lit("2025-01-31").cast("timestamp").alias("loaded_at"),
        F.lit("BSOC").alias("bank_group"), F.lit(1).cast("decimal(18,2)").alias("sum_numeric_position"))
    current = spark.range(3).select(F.col("id").cast("string").alias("aggregate_name"), F.lit("FRbox1").alias("equation"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = aggregate_matches(current, mapping, positions, FULL).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 1200 == len({(r.aggregate_name, r.position_id) for r in rows})
    assert len({r.task for r in rows}) > 2
