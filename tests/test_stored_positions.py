"""Stored cells, value vintages, box mismatches and the catalog run, against plain slow versions."""

from __future__ import annotations

import calendar
import os
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest
from boxtally.plans import evaluation_jobs
from boxtally.session import scratch_path
from boxtally.sources.tables import read_table
from tests import brute
from tests.test_position_audits import BASES, plus, tables


def month_end(time):
    return date(time.year, time.month, calendar.monthrange(time.year, time.month)[1])


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_vintages_equal_a_replay_of_every_month(spark, base):
    equations, mapping, positions = tables(spark, base, "equations", "box_mapping", "positions")
    rows = [dict(p) for p in {tuple(sorted(p.items(), key=lambda i: i[0])) for p in positions}]
    mapped, matching = {m["boxc"] for m in mapping}, {}
    for name, text in brute.current(equations).items():
        if brute.status(text, mapped) in ("ok", "partial"):
            boxes = [m for m in mapping if m["boxc"] in set(brute.codes_of(text))]
            sets = {d: {b[d] for b in boxes} - {None} for d in brute.FULL_DIMS}
            matching[name] = {i for i, p in enumerate(rows) if all(p[d] in sets[d] for d in brute.FULL_DIMS)}
    wanted, before = set(), defaultdict(lambda: None)
    for vintage in sorted({month_end(p["loaded_at"]) for p in rows}):
        latest = {}
        for p in rows:
            if month_end(p["loaded_at"]) <= vintage:
                latest[p["position_id"]] = max(latest.get(p["position_id"], p["loaded_at"]), p["loaded_at"])
        state = {i for i, p in enumerate(rows) if latest.get(p["position_id"]) == p["loaded_at"]}
        now = defaultdict(lambda: None)
        for name, inside in matching.items():
            for i in inside & state:
                key = name, rows[i]["reporting_date"]
                now[key] = plus(now[key], rows[i]["sum_numeric_position"])
        for key in {*now, *before}:
            if now[key] != before[key]:
                wanted.add((*key, vintage, before[key], now[key]))
        before = now
    got = [tuple(r) for r in evaluation_jobs.aggregate_value_vintages(spark, base).collect()]
    assert set(got) == wanted and len(got) == len(wanted)


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_mismatches_equal_comparing_every_position(spark, base):
    mapping, positions = tables(spark, base, "box_mapping", "positions")
    boxes, wanted = {m["boxc"]: m for m in mapping}, {}
    for p in positions:
        if box := boxes.get(p["boxc"]):
            dims = [d for d in brute.FULL_DIMS if p[d] is None or p[d] != box[d]]
            for d in dims:
                reason = ("missing" if p[d] is None or box[d] is None else
                          "label" if brute.strip_label(p[d]) == brute.strip_label(box[d]) else "member")
                n, amount, sole, sole_amount = wanted.get(key := (p["boxc"], d, p[d], box[d], reason), (0, None, 0, None))
                alone = len(dims) == 1
                wanted[key] = (n + 1, plus(amount, p["sum_numeric_position"]), sole + alone,
                               plus(sole_amount, p["sum_numeric_position"]) if alone else sole_amount)
    got = evaluation_jobs.box_signature_mismatches(spark, base).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in got} == wanted and len(got) == len(wanted)


@pytest.fixture()
def database(spark):
    location = scratch_path(spark, "catalog-test")
    name = "catalog_test_" + location.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")
