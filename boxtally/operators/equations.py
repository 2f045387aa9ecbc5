"""Operators over the delivered equation table.

The equation table has one row per delivered CSV line: ``aggregate_names``,
``equations`` (text), ``file_name`` and ``line_no``.  A name may be delivered
several times; the row with the highest (file_name, line_no) is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T

EQUATION_STRUCT = (
    "struct<original_equation:string,operators:array<string>,"
    "box_codes:array<string>,execution_order:string>"
)
ROW_KEY = ["file_name", "line_no"]


def dedupe_equations(equations: DataFrame) -> DataFrame:
    """One row per exact aggregate name: the last delivered, with the row count.

    ``max`` over a struct led by (file_name, line_no) picks the last row.  It is
    an ordinary aggregate, so each task pre-aggregates its rows before the
    shuffle and a name delivered very often costs no more than any other.
    """
    last = F.max(F.struct("file_name", "line_no", "equations")).alias("last")
    return (
        equations.groupBy("aggregate_names")
        .agg(last, F.count(F.lit(1)).alias("n_rows"))
        .select(
            "aggregate_names",
            F.col("last.equations").alias("equations"),
            F.col("last.file_name").alias("file_name"),
            F.col("last.line_no").alias("line_no"),
            "n_rows",
        )
    )


def current_equations(equations: DataFrame) -> DataFrame:
    """Current text per aggregate: (aggregate_name, equation)."""
    return dedupe_equations(equations).select(
        F.col("aggregate_names").alias("aggregate_name"),
        F.col("equations").alias("equation"),
    )


def clean_equations(equations: DataFrame) -> DataFrame:
    return equations.select(
        *ROW_KEY, "aggregate_names", T.clean_text("equations").alias("clean")
    )


def classify_equations(equations: DataFrame) -> DataFrame:
    return equations.select(
        *ROW_KEY,
        T.category_of("equations").alias("category"),
        T.has_brackets("equations").alias("has_brackets"),
    )


def text_status(text: str = "equation") -> F.Column:
    """Status that the text alone decides: 'invalid', 'not_simple' or NULL."""
    raw = F.col(text)
    clean = T.clean_text(raw)
    invalid = (
        raw.isNull()
        | (clean == "")
        | (F.size(T.wide_codes(clean)) == 0)
        | ~T.brackets_balanced(raw)
    )
    return F.when(invalid, "invalid").when(raw.rlike(T.MEDIUM_SYMBOLS), "not_simple")


def validate_equations(equations: DataFrame) -> DataFrame:
    """Load-time status per delivered row: 'invalid', 'medium' or 'simple'."""
    status = text_status("equations")
    return equations.select(
        *ROW_KEY,
        F.when(status == "invalid", "invalid")
        .when(status == "not_simple", "medium")
        .otherwise("simple")
        .alias("status"),
        F.size(T.wide_codes(T.clean_text("equations"))).cast("bigint").alias("n_codes"),
    )


def parse_equation(text: F.Column) -> F.Column:
    """The stored form of an equation: text, operators, basic codes, order."""
    return F.struct(
        text.alias("original_equation"),
        T.operators_of(text).alias("operators"),
        T.basic_codes(text).alias("box_codes"),
        F.lit("summation").alias("execution_order"),
    )


def parse_equations(equations: DataFrame) -> DataFrame:
    """Parsed struct flattened next to the name; rows with NULL text are dropped."""
    parsed = equations.where(F.col("equations").isNotNull()).select(
        *ROW_KEY, "aggregate_names", parse_equation(F.col("equations")).alias("parsed")
    )
    return parsed.select(*ROW_KEY, "aggregate_names", "parsed.*")


def extract_codes(equations: DataFrame, mode: str) -> DataFrame:
    """Box codes per delivered row, ``mode`` 'basic' or 'wide'."""
    codes = T.basic_codes("equations") if mode == "basic" else T.wide_codes("equations")
    return equations.select(*ROW_KEY, codes.alias("codes"))


def extract_operators(equations: DataFrame) -> DataFrame:
    return equations.select(*ROW_KEY, T.operators_of("equations").alias("operators"))


def extract_bracket_body(equations: DataFrame) -> DataFrame:
    return equations.select(*ROW_KEY, T.bracket_body("equations").alias("body"))


def split_terms(equations: DataFrame) -> DataFrame:
    return equations.select(*ROW_KEY, T.split_sum_terms(T.bracket_body("equations")).alias("terms"))


def bank_scopes(current: DataFrame, bank_groups: DataFrame) -> DataFrame:
    """Scope each current equation names and the bank groups it admits.

    ``bank_groups`` is a fixed membership list (a few rows), so it is broadcast.
    """
    members = bank_groups.groupBy("group_name").agg(
        F.array_sort(F.collect_set("member")).alias("members")
    )
    scoped = current.select("aggregate_name", T.bank_scope_of("equation").alias("scope"))
    return scoped.join(F.broadcast(members), scoped.scope == members.group_name, "left").select(
        "aggregate_name",
        "scope",
        F.coalesce("members", F.array().cast("array<string>")).alias("members"),
    )
