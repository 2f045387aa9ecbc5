"""Evaluation rules on small made-up tables, checked against a brute-force evaluator."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from boxtally.operators.equations import current_equations
from boxtally.operators.matching import aggregate_matches, aggregate_values
from boxtally.profiles import FULL, TEMPLATE
from tests import brute
from tests.conftest import data_root, odd_dir

DIMS = brute.FULL_DIMS
MAPPING_SCHEMA = ", ".join(f"{c} string" for c in DIMS + ("form_name", "form_version"))
POSITION_SCHEMA = (
    "position_id bigint, loaded_at timestamp, bank_group string, country string, "
    + ", ".join(f"{c} string" for c in DIMS)
    + ", sum_numeric_position decimal(18,2)"
)
EQUATION_SCHEMA = "aggregate_names string, equations string, file_name string, line_no bigint"


def box(boxc, row, col, met="m:1 (Metric)", cud="cu:GBP (Sterling)", tya="x0", cps="ct:1", table="T.01"):
    return dict(table_c=table, boxc=boxc, row_map=row, col=col, z="Z0010", met=met, cud=cud, tya=tya,
                mcy="mc:1", bas="ba:1 (Assets)", cps=cps, rcp="ga:1", rpr="x0", mcb="x0",
                form_name="T", form_version="1.0")


# Invented mapping: a 2x2 grid of boxes, a label variant, a NULL dimension and a copied row.
MAPPING = [
    box("TTbox1", "R0010", "C0010"),
    box("TTbox2", "R0010", "C0020", cud="cu:EUR (Euro)"),
    box("TTbox3", "R0020", "C0010", cud="cu:EUR"),
    box("TTbox4", "R0020", "C0020", tya="ta:9 (Other)"),
    box("TT£5", "R0030", "C0010", cps=None),
    box("TTbox1", "R0010", "C0010"),
]


def position(pid, boxc, row, col, amount, bank="BSOC", **dims):
    base = {k: v for k, v in box(boxc, row, col).items() if k not in ("form_name", "form_version")}
    base.update(dims)
    return dict(position_id=pid, loaded_at=datetime(2025, 1, 31, 12, 0, pid), bank_group=bank, country="GB", **base,
                sum_numeric_position=None if amount is None else Decimal(amount))


# Invented facts: every cell of the grid, a cross-product cell, NULLs and a repeat.
POSITIONS = [
    position(1, "TTbox1", "R0010", "C0010", "10.00"),
    position(1, "TTbox1", "R0010", "C0010", "10.00"),
    position(2, "TTbox2", "R0010", "C0020", "20.00", bank="HSBB", cud="cu:EUR (Euro)"),
    position(3, "TTbox3", "R0020", "C0010", "30.00", bank="BKSX", cud="cu:EUR"),
    position(4, "TTbox4", "R0020", "C0020", "40.00", bank=None, tya="ta:9 (Other)"),
    position(5, "TTbox1", "R0020", "C0020", "5.00"),
    position(6, "TTbox1", "R0010", "C0010", None),
    position(7, "TTbox1", "R0010", "C0010", "7.00", met=None),
    position(8, "TT£5", "R0030", "C0010", "8.00", cps="ct:1"),
    position(9, "TTbox2", "R0010", "C0020", "-2.50", bank="OTHR", cud="cu:EUR (Euro (old))"),
]

EQUATIONS = [
    ("grid", "TTbox1 + TTbox2 + TTbox3 + TTbox4", "a.csv", 2),
    ("diagonal", "TTbox1 + TTbox4", "a.csv", 3),
    ("repeat", "TTbox1 +\tTTbox1", "a.csv", 4),
    ("partial", "TTbox1 + TTbox99", "a.csv", 5),
    ("unmapped", "ZZbox1", "a.csv", 6),
    ("minus", "TTbox1 - TTbox2", "a.csv", 7),
    ("null_text", None, "a.csv", 8),
    ("blank", "  \t ", "a.csv", 9),
    ("unbalanced", "(TTbox1 + TTbox2", "a.csv", 10),
    ("societies", "BSOC(TTbox1 + TTbox2 + TTbox3)", "a.csv", 11),
    ("one_bank", "HSBB( TTbox2 )", "a.csv", 12),
    ("lower_scope", "bsoc(TTbox2)", "a.csv", 13),
    ("null_dim", "TT£5", "a.csv", 14),
    ("repeat", "TTbox2", "b.csv", 2),
    ("repeat ", "TTbox3", "a.csv", 15),
    ("no_facts", "TTbox4", "a.csv", 16),
    ("currency", "MBE9 + TTbox3", "a.csv", 17),
]


@pytest.fixture(scope="module")
def tables(spark):
    mapping = spark.createDataFrame([tuple(r[c] for c in DIMS + ("form_name", "form_version")) for r in MAPPING],
                                    MAPPING_SCHEMA)
    cols = ["position_id", "loaded_at", "bank_group", "country", *DIMS, "sum_numeric_position"]
    positions = spark.createDataFrame([tuple(r[c] for c in cols) for r in POSITIONS], POSITION_SCHEMA)
    equations = spark.createDataFrame(EQUATIONS, EQUATION_SCHEMA)
    bank_groups = spark.createDataFrame([("BSOC", "BSOC"), ("BSOC", "BKSX"), ("HSBB", "HSBB")],
                                        "group_name string, member string")
    return equations, mapping, positions, bank_groups


def eq_rows():
    return [dict(aggregate_names=a, equations=e, file_name=f, line_no=n) for a, e, f, n in EQUATIONS]


def spark_values(tables, profile):
    equations, mapping, positions, bank_groups = tables
    df = aggregate_values(current_equations(equations), mapping, positions, profile, bank_groups)
    return {r.aggregate_name: (r.value, r.status) for r in df.collect()}


def test_full_profile_matches_brute_force(tables):
    want = brute.evaluate(eq_rows(), MAPPING, POSITIONS, "full")
    got = spark_values(tables, FULL)
    assert got == want
    # Repeated position 1 counts twice; the off-diagonal cell of TTbox1 (5.00)
    # lies inside the merged signature; a NULL amount and a NULL dimension add nothing.
    assert got["grid"] == (Decimal("115.00"), "ok")
    assert got["diagonal"][1] == "ok"
    assert got["repeat"] == (Decimal("20.00"), "ok")
    assert got["repeat "] == (Decimal("30.00"), "ok")
    assert got["partial"] == (Decimal("20.00"), "partial")
    assert got["minus"] == (None, "not_simple")
    for name in ("null_text", "blank", "unbalanced"):
        assert got[name] == (None, "invalid")
    assert got["unmapped"] == (None, "unmapped")
    assert got["null_dim"] == (None, "ok")


def test_template_profile_matches_brute_force(tables):
    bank_groups = [dict(group_name=g, member=m) for g, m in [("BSOC", "BSOC"), ("BSOC", "BKSX"), ("HSBB", "HSBB")]]
    want = brute.evaluate(eq_rows(), MAPPING, POSITIONS, "template", bank_groups)
    got = spark_values(tables, TEMPLATE)
    assert got == want
    assert got["one_bank"] == (Decimal("20.00"), "ok")
    # No scope (lower case does not count); the template ignores rows and columns,
    # so TTbox3's bare 'cu:EUR' cell and the relabelled euro row also match.
    assert got["lower_scope"][0] == Decimal("47.50")


def test_matches_sum_to_values(tables):
    equations, mapping, positions, bank_groups = tables
    for profile in (FULL, TEMPLATE):
        values = spark_values(tables, profile)
        rows = aggregate_matches(current_equations(equations), mapping, positions, profile, bank_groups).collect()
        sums = {}
        for r in rows:
            if r.sum_numeric_position is not None:
                sums[r.aggregate_name] = sums.get(r.aggregate_name, Decimal(0)) + r.sum_numeric_position
        for name, (value, st) in values.items():
            if st in ("ok", "partial"):
                assert sums.get(name) == value, (profile.name, name)


def test_term_order_repeats_and_spacing_do_not_change_values(spark, sf0001):
    from boxtally.sources.tables import read_table

    equations = read_table(spark, sf0001, "equations")
    rows = [r.asDict() for r in equations.collect()]
    base = brute.current(rows)
    variants = []
    for i, (name, text) in enumerate(sorted(base.items(), key=lambda kv: kv[0])):
        if text is None or not brute.codes_of(text) or any(c in text for c in "()[]-*/"):
            continue
        codes = brute.codes_of(text)
        variants.append((name, text, "v.csv", 2 * i + 2))
        variants.append((name + "#shuffled", " +\t".join(reversed(codes + codes[:1])), "v.csv", 2 * i + 3))
    df = spark.createDataFrame(variants, EQUATION_SCHEMA)
    out = {r.aggregate_name: r.value for r in aggregate_values(
        current_equations(df), read_table(spark, sf0001, "box_mapping"), read_table(spark, sf0001, "positions"),
        FULL).collect()}
    for name, _, _, _ in variants[::2]:
        assert out[name] == out[name + "#shuffled"], name


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_real_tables_match_brute_force(spark, sf):
    base = odd_dir() if sf == "odd" else os.path.join(data_root(), sf)
    if base is None:
        pytest.skip(f"no {sf} tables")
    from boxtally.sources.tables import read_table

    def rows(name):
        return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()

    want = brute.evaluate(rows("equations"), rows("box_mapping"), rows("positions"), "full")
    got = {r.aggregate_name: (r.value, r.status) for r in aggregate_values(
        current_equations(read_table(spark, base, "equations")), read_table(spark, base, "box_mapping"),
        read_table(spark, base, "positions"), FULL).collect()}
    assert got == want
