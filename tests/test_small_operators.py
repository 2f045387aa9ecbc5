"""Mapping lookups by code, single-signature filters and schema snapshots as JSON."""

from __future__ import annotations

import json

from boxtally.operators.equations import current_equations
from boxtally.operators.matching import aggregate_matches, evaluated, filter_by_signature, signature_table
from boxtally.operators.resolution import filter_mapping_by_codes
from boxtally.profiles import FULL, TEMPLATE
from boxtally.sources.catalog import schema_snapshot_json
from boxtally.sources.tables import read_table


def test_filter_mapping_by_codes_keeps_copies(spark, sf0001):
    mapping = read_table(spark, sf0001, "box_mapping")
    codes = [r.boxc for r in mapping.select("boxc").distinct().limit(4).collect()] + ["nope1"]
    by_list = filter_mapping_by_codes(mapping, codes)
    by_table = filter_mapping_by_codes(mapping, spark.createDataFrame([(c,) for c in codes], "boxc string"))
    want = mapping.where(mapping.boxc.isin(codes)).count()
    assert by_list.count() == by_table.count() == want


def test_filter_by_signature_equals_detail_rows(spark, sf0001):
    current = current_equations(read_table(spark, sf0001, "equations"))
    mapping, positions = read_table(spark, sf0001, "box_mapping"), read_table(spark, sf0001, "positions")
    groups = read_table(spark, sf0001, "bank_groups")
    for profile in (FULL, TEMPLATE):
        sigs = evaluated(signature_table(current, mapping, profile, groups))
        got = filter_by_signature(positions, sigs, profile, groups).groupBy("aggregate_name").count()
        want = aggregate_matches(current, mapping, positions, profile, groups).groupBy("aggregate_name").count()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_schema_snapshot_json(spark):
    snap = spark.createDataFrame([("t", "b", "bigint", "x"), ("t", "a", "string", None)],
                                 "table_name string, col_name string, data_type string, comment string")
    obj = json.loads(schema_snapshot_json(snap).first().json)
    assert obj == {"table_name": "t", "columns": [
        {"col_name": "a", "data_type": "string", "comment": None},
        {"col_name": "b", "data_type": "bigint", "comment": "x"}]}


def test_signature_sets_from_resolved_rows(spark, sf0001):
    from boxtally.operators.resolution import resolve_evaluated
    from boxtally.operators.signatures import signatures

    current = current_equations(read_table(spark, sf0001, "equations"))
    mapping = read_table(spark, sf0001, "box_mapping")
    for profile in (FULL, TEMPLATE):
        a = signatures(resolve_evaluated(current, mapping), profile).select("aggregate_name", *profile.dimensions)
        b = evaluated(signature_table(current, mapping, profile, read_table(spark, sf0001, "bank_groups"))).select(
            "aggregate_name", *profile.dimensions)
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
