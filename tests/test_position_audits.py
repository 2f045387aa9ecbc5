"""Position coverage, the impact of new mapping versions and the script audit, against plain slow versions."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxtally.operators.coverage import position_coverage
from boxtally.operators.equations import current_equations
from boxtally.operators.script_audit import audit_scripts, script_tests
from boxtally.operators.version_impact import mapping_impact
from boxtally.plans import evaluation_jobs
from boxtally.sources.tables import read_table
from tests import brute
from tests.conftest import data_root, odd_dir
from tests.test_evaluation import EQUATION_SCHEMA, MAPPING, MAPPING_SCHEMA, POSITION_SCHEMA, POSITIONS

BASES = [os.path.join(data_root(), "sf0.001")] + ([odd_dir()] if odd_dir() else [])


def tables(spark, base, *names):
    return [[r.asDict() for r in read_table(spark, base, name).collect()] for name in names]


def plus(a, b):
    return b if a is None else a if b is None else a + b


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_every_position_has_one_outcome(spark, base):
    equations, mapping, positions = tables(spark, base, "equations", "box_mapping", "positions")
    mapped, used, signatures = {m["boxc"] for m in mapping}, set(), defaultdict(list)
    for text in brute.current(equations).values():
        if brute.status(text, mapped) in ("ok", "partial"):
            codes = set(brute.codes_of(text))
            boxes = [m for m in mapping if m["boxc"] in codes]
            sets = {d: {b[d] for b in boxes} - {None} for d in brute.FULL_DIMS}
            used |= codes
            for code in codes:
                signatures[code].append(sets)
    wanted = {}
    for p in positions:
        counted = any(all(p[d] in s[d] for d in brute.FULL_DIMS) for s in signatures[p["boxc"]])
        outcome = ("counted" if counted else "unmapped" if p["boxc"] not in mapped else
                   "unused" if p["boxc"] not in used else "mismatched")
        key = p["reporting_date"], p["table_c"], outcome
        n, amount = wanted.get(key, (0, None))
        wanted[key] = n + 1, plus(amount, p["sum_numeric_position"])
    got = evaluation_jobs.position_coverage(spark, base).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == wanted and len(got) == len(wanted)


def version_key(version):
    numeric = re.fullmatch(r"[0-9]+(\.[0-9]+)*", version) is not None
    return numeric, [int(n) for n in version.split(".")] if numeric else [], version


def test_impact_tells_null_from_zero_and_reads_positions_once(spark):
    # Made-up equation over a box whose new version matches nothing; its positions add up to 0.
    equations = spark.createDataFrame([("Z", "TTbox1", "f", 2), ("same", "TTbox2", "f", 3)], EQUATION_SCHEMA)
    positions = spark.createDataFrame([{**POSITIONS[0], "sum_numeric_position": Decimal(a)} for a in ("5", "-5")], POSITION_SCHEMA)
    old = spark.createDataFrame(MAPPING, MAPPING_SCHEMA)
    new = spark.createDataFrame([{**m, "met": "other"} if m["boxc"] == "TTbox1" else m for m in MAPPING], MAPPING_SCHEMA)
    impact = mapping_impact(current_equations(equations), old, new, positions)
    assert [tuple(r) for r in impact.collect()] == [("Z", "ok", Decimal("0.00"), "ok", None)]
    folder = os.path.join(data_root(), "sf0.001")
    for job in (evaluation_jobs.position_coverage, evaluation_jobs.mapping_version_impact):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"Relation \[position_id", plan)) == 1


TOKEN = re.compile(r"""'(?:[^']|'')*'|"(?:[^"]|"")*"|[^\s'"()=;]+|[()=;]""")


def read_script(script):
    """Groups of (column, text) by a token reader; None if the script has another form."""
    tokens = TOKEN.findall(script)
    if re.sub(r"\s", "", "".join(tokens)) != re.sub(r"\s", "", script):
        return None
    words = iter([t if t[0] in "'\"" else t.lower() for t in tokens] + [None])
    if [next(words, None) for _ in range(6)] != ["select", "sum", "(", "sum_numeric_position", ")", "from"] or not next(words) or next(words) != "where":
        return None
    groups, word = [], "and"
    while word == "and":
        if next(words) != "(":
            return None
        groups.append([])
        word = "or"
        while word == "or":
            column, equals, text = next(words), next(words), next(words)
            if equals != "=" or not text or (column not in brute.FULL_DIMS or text[0] not in "'\"") and (column, text) != ("1", "0"):
                return None
            if column != "1":
                groups[-1].append((column, text[1:-1].replace(text[0] * 2, text[0])))
            word = next(words)
        if word != ")":
            return None
        word = next(words)
    return groups if word is None or word == ";" and next(words) is None else None


def script_value(groups, positions):
    total = None
    for p in positions:
        if groups and all(any(p[c] == t for c, t in g) for g in groups):
            total = plus(total, p["sum_numeric_position"])
    return total


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_published_scripts_are_run_and_compared(spark, base):
    positions, = tables(spark, base, "positions")
    scripts = evaluation_jobs.G.latest_definitions(read_table(spark, base, "registry")).where("sql_query IS NOT NULL").collect()
    equation = {r.aggregate_name: r.value for r in evaluation_jobs.registry_aggregate_values(spark, base).collect()}
    wanted = {}
    for s in scripts:
        groups = read_script(s.sql_query)
        wanted[s.aggregate_name] = ("unreadable" if groups is None else "ok", script_value(groups, positions), equation[s.aggregate_name])
    assert {r.aggregate_name: tuple(r[1:]) for r in evaluation_jobs.published_script_audit(spark, base).collect()} == wanted


# Made-up scripts for the test: both quotes, doubled ones, odd spacing and letter case, mixed columns, and unreadable texts.
START = "SELECT SUM(sum_numeric_position) FROM positions WHERE "
SCRIPTS = {
    START + "(boxc = 'TTbox1')": [["boxc=TTbox1"]],
    "select  sum ( SUM_numeric_position )\nfrom `a b`.main.facts where(BOXC='TTbox1'or boxc=\"TTbox2\")and(1=0 OR cud = 'cu:GBP (Sterling)') ; ":
        [["boxc=TTbox1", "boxc=TTbox2"], ["cud=cu:GBP (Sterling)"]],
    START + "(met = 'it''s \"x\") AND (y = ''1''') AND (cps = \"say \"\"it's\"\"\")": [["met=it's \"x\") AND (y = '1'"], ["cps=say \"it's\""]],
    START + "(1 = 0)": [[]],
    START + "(boxc = 'TTbox1' OR met = 'm:1 (Metric)') AND (row_map = 'R0010')": [["boxc=TTbox1", "met=m:1 (Metric)"], ["row_map=R0010"]],
    START + "(" + " OR ".join(f"boxc = 'b{i}'" for i in range(5000)) + ")": [[f"boxc=b{i}" for i in range(5000)]],
    START + "boxc = 'TTbox1'": None, START + "(boxc = 'TTbox1' AND met = 'x')": None, START + "(bank = 'x')": None,
    START + "(boxc = 'TTbox1') OR (met = 'x')": None, START + "(boxc = 'TTbox1'": None, START + "(boxc = TTbox1)": None,
    "SELECT * FROM positions WHERE (boxc = 'TTbox1')": None, START + "(boxc = 'TTbox1');;": None, "": None,
}


def test_scripts_are_read_into_groups_of_tests(spark):
    frame = spark.createDataFrame(list(enumerate(SCRIPTS)), "i int, script string")
    got = {r.i: r.groups for r in frame.select("i", script_tests(F.col("script")).alias("groups")).collect()}
    assert got == dict(enumerate(SCRIPTS.values()))


def test_made_up_scripts_have_their_values(spark):
    struct = "struct<original_equation:string,operators:array<string>,box_codes:array<string>,execution_order:string>"
    registry = spark.createDataFrame(
        [(f"S{i}", ("TTbox1", [], [], "summation"), s, 1, None, None) for i, s in enumerate(SCRIPTS)],
        f"aggregate_name string, equation {struct}, sql_query string, batch_id bigint, created_at timestamp, category string")
    audit = audit_scripts(registry, spark.createDataFrame(MAPPING, MAPPING_SCHEMA), spark.createDataFrame(POSITIONS, POSITION_SCHEMA))
    for r in audit.collect():
        groups = [[tuple(t.split("=", 1)) for t in g] for g in list(SCRIPTS.values())[int(r.aggregate_name[1:])] or []]
        assert r.script_value == script_value(groups, POSITIONS) and r.equation_value == Decimal("20.00"), r.aggregate_name
