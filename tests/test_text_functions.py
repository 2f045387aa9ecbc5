"""Column expressions over equation text and dimension values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxtally.functions import text as T


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_wide_and_basic_codes(spark):
    text = "G12(ZZ£7A + ZZE7B)"
    assert one(spark, T.wide_codes("s"), text) == ["ZZ£7A", "ZZE7B"]
    assert one(spark, T.basic_codes("s"), text) == ["G12", "ZZE7"]
    assert one(spark, T.wide_codes("s"), None) == []
    assert one(spark, T.basic_codes("s"), "MB£10 + QABE12A") == ["QABE12"]


def test_scope_names_are_skipped_with_spacing(spark):
    text = "[ CountryGroup: EU27 (DQ£91 + DQE91) ] * (DQ£2K) / [ CountryGroup: Total(DQ£91) ]"
    assert one(spark, T.wide_codes("s"), text) == ["DQ£91", "DQE91", "DQ£2K", "DQ£91"]
    assert one(spark, T.wide_codes("s"), "AB C(D1)") == ["D1"]


def test_strip_label(spark):
    assert one(spark, T.strip_label("s"), "d:x1 (Owner's (inner) [x])") == "d:x1"
    assert one(spark, T.strip_label("s"), "x0") == "x0"
    assert one(spark, T.strip_label("s"), "cu:GBP (Sterling)  ") == "cu:GBP"
    assert one(spark, T.strip_label("s"), "a(b") == "a(b"
    assert one(spark, T.strip_label("s"), None) is None
    twice = T.strip_label(T.strip_label("s"))
    assert one(spark, twice, "m:1 (A) (B)") == one(spark, T.strip_label("s"), "m:1 (A) (B)") == "m:1"


def test_clean_text_is_idempotent(spark):
    raw = "\t A +\t\tB  \n+ C£1 "
    assert one(spark, T.clean_text("s"), raw) == "A + B + C£1"
    assert one(spark, T.clean_text(T.clean_text("s")), raw) == "A + B + C£1"
    assert one(spark, T.clean_text("s"), "   ") == ""
    assert one(spark, T.clean_text("s"), None) is None


@pytest.mark.parametrize("text,ok", [
    ("A + B", True), ("BSOC(A + B)", True), ("[ G: X(A) ] * (B)", True),
    ("(A + B", False), ("A + B)", False), (")A(", False), ("[(A])", True), ("[A", False), ("", True),
])
def test_brackets_balanced(spark, text, ok):
    assert one(spark, T.brackets_balanced("s"), text) is ok


def test_bank_scope(spark):
    assert one(spark, T.bank_scope_of("s"), "HSBB(A) + BSOC(B)") == "BSOC"
    assert one(spark, T.bank_scope_of("s"), "HSBB(A)") == "HSBB"
    assert one(spark, T.bank_scope_of("s"), "bsoc(A)") is None
    assert one(spark, T.bank_scope_of("s"), None) is None


@pytest.mark.parametrize("text,body", [
    ("BSOC(A + B)", "A + B"), ("A + B", "A + B"), ("(A) + ( B )", "A + B"),
    ("((A + B) + C)", "A + B"), ("(", None), (None, None), ("[A]", "[A]"),
])
def test_bracket_body(spark, text, body):
    assert one(spark, T.bracket_body("s"), text) == body


def test_split_sum_terms(spark):
    assert one(spark, T.split_sum_terms("s"), " A +\tB ++ A ") == ["A", "B", "A"]
    assert one(spark, T.split_sum_terms("s"), None) == []


def test_operators_and_category(spark):
    assert one(spark, T.operators_of("s"), "A - B + C / D - E") == ["+", "-", "/"]
    assert one(spark, T.operators_of("s"), None) == []
    assert one(spark, T.category_of("s"), "A + B") == "simple"
    assert one(spark, T.category_of("s"), "A * B") == "medium"
    assert one(spark, T.category_of("s"), None) is None
    assert one(spark, T.has_brackets("s"), "{A}") is True


def test_or_group_quotes_apostrophes(spark):
    df = spark.createDataFrame([(["it's", "b"],), ([],)], "v array<string>")
    out = [r[0] for r in df.select(T.or_group("cps", F.col("v"))).collect()]
    assert out == ["(cps = 'it''s' OR cps = 'b')", "(1 = 0)"]
