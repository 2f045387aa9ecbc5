"""Medium equations against a brute-force reader and evaluator."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from boxtally.operators.equations import current_equations
from boxtally.operators.medium import medium_terms, medium_values
from boxtally.sources.tables import read_table
from tests import brute
from tests.conftest import data_root, odd_dir


def base_dirs():
    root = data_root()
    odd = odd_dir()
    return [os.path.join(root, "sf0.001"), os.path.join(root, "sf0.01")] + ([odd] if odd else [])


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("base", base_dirs(), ids=os.path.basename)
def test_medium_values_match_brute_force(spark, base):
    def rows(name):
        return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()

    want = brute.medium_values(rows("equations"), rows("box_mapping"), rows("positions"), rows("country_groups"))
    df = medium_values(current_equations(read_table(spark, base, "equations")), read_table(spark, base, "box_mapping"),
                       read_table(spark, base, "positions"), read_table(spark, base, "country_groups"))
    got = {r.aggregate_name: (r.value, r.status) for r in df.collect()}
    assert set(got) == set(want)
    bad = [(n, got[n], want[n]) for n in want if got[n][1] != want[n][1] or not close(got[n][0], want[n][0])]
    assert not bad, bad[:5]
    assert any(st == "ok" and v is not None for v, st in got.values())


def test_medium_shapes(spark):
    # Made-up equations covering each accepted and rejected shape.
    rows = [
        ("share", "[ CountryGroup: EU27(A1 + B2) ] * (C3 - D4) /  [ CountryGroup: Total(A1 + B2) ]"),
        ("ratio", "(A1) / (B2 + B2)"),
        ("signed", "A1 - B2 + C3"),
        ("mixed", "A1 + B2 * C3"),
        ("bare_product", "A1 * B2"),
        ("scoped", "BSOC(A1 + B2)"),
        ("unclosed", "(A1 + B2"),
        ("blank", " "),
        ("none", None),
    ]
    current = spark.createDataFrame(rows, "aggregate_name string, equation string")
    terms = medium_terms(current).collect()
    names = {r.aggregate_name for r in terms}
    assert names == {"share", "ratio", "signed"}
    share = sorted((r.factor_index, r.term_index, r.role, r.country_group, r.sign, r.boxc)
                   for r in terms if r.aggregate_name == "share")
    assert share == [
        (0, 0, "numerator", "EU27", 1, "A1"), (0, 1, "numerator", "EU27", 1, "B2"),
        (1, 0, "numerator", None, 1, "C3"), (1, 1, "numerator", None, -1, "D4"),
        (2, 0, "denominator", "Total", 1, "A1"), (2, 1, "denominator", "Total", 1, "B2"),
    ]
    for name, text in rows:
        accepted = brute.medium_factors(text) is not None
        assert accepted == (name in names), name


@pytest.mark.parametrize("base", base_dirs()[:1] + base_dirs()[2:], ids=os.path.basename)
def test_medium_values_per_bank_group_match_brute_force(spark, base):
    from boxtally.operators.medium import medium_values_by_key

    def rows(name):
        return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()

    equations, mapping, positions, groups = rows("equations"), rows("box_mapping"), rows("positions"), rows("country_groups")
    boxes = {m["boxc"]: m for m in mapping}
    members = {}
    for g in groups:
        members.setdefault(g["group_name"], set()).add(g["country"])

    def in_box(p, code, group):
        b = boxes.get(code)
        if b is None or any(b[d] is None or p[d] != b[d] for d in brute.FULL_DIMS):
            return False
        return group in (None, "Total") or p["country"] in members.get(group, set())

    overall = brute.medium_values(equations, mapping, positions, groups)
    want = {}
    for name, text in brute.current(equations).items():
        if overall[name][1] not in ("ok", "partial"):
            continue
        factors = brute.medium_factors(text)
        present = {p["bank_group"] for p in positions
                   if any(in_box(p, c, g) for _, g, terms in factors for _, c in terms)}
        for bank in present:
            subset = [p for p in positions if p["bank_group"] == bank]
            value, st = brute.medium_values([dict(aggregate_names=name, equations=text, file_name="f", line_no=1)],
                                            mapping, subset, groups)[name]
            want[(name, bank)] = (value, st)
    df = medium_values_by_key(current_equations(read_table(spark, base, "equations")),
                              read_table(spark, base, "box_mapping"), read_table(spark, base, "positions"),
                              read_table(spark, base, "country_groups"), "bank_group")
    got = {(r.aggregate_name, r.bank_group): (r.value, r.status) for r in df.collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if not close(got[k][0], want[k][0])]
    assert not bad, bad[:5]


def test_very_long_equations_are_read(spark):
    plain = "FRbox1" + " + FRbox2" * 5000
    equations = spark.createDataFrame([("plain", plain), ("ratio", f"({plain}) / ({plain})")], "aggregate_name string, equation string")
    counts = {r.aggregate_name: r["count"] for r in medium_terms(equations).groupBy("aggregate_name").count().collect()}
    assert counts == {"plain": 5001, "ratio": 10002}
