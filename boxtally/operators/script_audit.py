"""Published scripts run on the positions, beside the values of their equations.

A stored script is read into groups of tests, ``column = text``.  A cell passes when
every group holds one of its values.  All scripts are evaluated in one join: each is
looked up through the group that the fewest cells can pass, and its other groups are
tested on the cells found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.operators.matching import VALUE_TYPE, aggregate_cell_values, fact_cells, signature_table
from boxtally.operators.registry import latest_definitions
from boxtally.profiles import FULL
from boxtally.session import stored

# Repeats are possessive: the matcher never goes back into a long script.
TEXT = r"""(?:'(?:[^']++|'')*+'|"(?:[^"]++|"")*+")"""
COLUMN = "(?:" + "|".join(FULL.dimensions) + ")"
TEST = rf"(?:{COLUMN}\s*+=\s*+{TEXT}|1\s*+=\s*+0)"
GROUP = rf"\(\s*+{TEST}(?:\s*+\bOR\b\s*+{TEST})*+\s*+\)"
NAME = r"(?:`[^`]++`|[^\s`'\"();.]++)"
HEAD = rf"\A\s*+SELECT\s++SUM\s*+\(\s*+sum_numeric_position\s*+\)\s*+FROM\s++{NAME}(?:\s*+\.\s*+{NAME})*+\s*+WHERE\b\s*+"
SCRIPT = rf"(?i){HEAD}{GROUP}(?:\s*+AND\b\s*+{GROUP})*+\s*+;?\s*+\z"
TEST_PARTS = rf"""(?i)({COLUMN})\s*+=\s*+(?:'((?:[^']++|'')*+)'|"((?:[^"]++|"")*+)")|1\s*+=\s*+0"""


def script_tests(script: Column) -> Column:
    """The groups of a readable script, each an array of ``column=text``; '1 = 0' adds nothing.  NULL if unreadable."""
    groups = F.regexp_extract_all(F.regexp_replace(script, f"(?i){HEAD}", ""), F.lit(f"(?i){GROUP}"), 0)

    def tests(group: Column) -> Column:
        part = lambda at: F.regexp_extract_all(group, F.lit(TEST_PARTS), at)
        single = F.transform(part(2), lambda t: F.replace(t, F.lit("''"), F.lit("'")))
        double = F.transform(part(3), lambda t: F.replace(t, F.lit('""'), F.lit('"')))
        # Of the two texts, the one whose quotes were not used is empty.
        texts = F.zip_with(single, double, lambda s, d: F.concat(s, d))
        named = F.zip_with(part(1), texts, lambda c, t: F.when(c != "", F.concat(F.lower(c), F.lit("="), t)))
        return F.array_distinct(F.array_compact(named))

    return F.when(script.rlike(SCRIPT), F.transform(groups, tests))


def script_values(scripts: DataFrame, cells: DataFrame) -> DataFrame:
    """(aggregate_name, script_value) of the scripts (aggregate_name, groups) that some cell passes."""
    values = [F.when(F.col(d).isNotNull(), F.concat(F.lit(f"{d}="), F.col(d))) for d in FULL.dimensions]
    facts = cells.select(F.array_compact(F.array(*values)).alias("has"), "amount")
    # Cells per single test tell how many a group can pass at most.
    reach = facts.select(F.explode("has").alias("test")).groupBy("test").agg(F.count(F.lit(1)).alias("n"))
    tests = scripts.select("aggregate_name", F.posexplode("groups").alias("at", "group")).select(
        "aggregate_name", "at", F.explode("group").alias("test"))
    first = tests.join(reach, "test", "left").groupBy("aggregate_name", "at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")).groupBy("aggregate_name").agg(F.min(F.struct("n", "at"))["at"].alias("at"))
    usable = scripts.where(F.forall("groups", lambda g: F.size(g) > 0)).join(first, "aggregate_name").select(
        "aggregate_name", "groups", F.get("groups", F.col("at")).alias("lookup"))
    # The groups join last: a long script is never copied once per test of its own.
    # Scripts grow with the registry and are larger than their files: none is sent through the driver.
    found = facts.select("*", F.explode("has").alias("test")).join(
        usable.select("aggregate_name", F.explode("lookup").alias("test")).hint("merge"), "test").join(
        usable.hint("merge"), "aggregate_name").where(
        F.forall("groups", lambda g: F.arrays_overlap(g, F.col("has")))
        # A cell may pass several tests of the group it was found by: it counts at the first.
        & (F.get(F.array_intersect("lookup", "has"), F.lit(0)) == F.col("test")))
    return found.groupBy("aggregate_name").agg(F.sum("amount").cast(VALUE_TYPE).alias("script_value"))


def audit_scripts(registry: DataFrame, mapping: DataFrame, positions: DataFrame) -> DataFrame:
    """Per published script: whether it can be read, its value, and the value of its registered equation.

    The positions are read once, into stored cells that both sides are valued from.
    """
    latest = stored(latest_definitions(registry).where("sql_query IS NOT NULL").select(
        "aggregate_name", F.col("equation.original_equation").alias("equation"),
        script_tests(F.col("sql_query")).alias("groups")), "published-scripts")
    cells = stored(fact_cells(positions, FULL), "position-cells")
    equations = aggregate_cell_values(signature_table(latest.select("aggregate_name", "equation"), mapping, FULL), cells, FULL)
    statuses = latest.select("aggregate_name", F.when(F.col("groups").isNull(), "unreadable").otherwise("ok").alias("status"))
    return statuses.join(script_values(latest.where("groups IS NOT NULL"), cells), "aggregate_name", "left").join(
        equations.select("aggregate_name", F.col("value").alias("equation_value")), "aggregate_name").select(
        "aggregate_name", "status", "script_value", "equation_value")
