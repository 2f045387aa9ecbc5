"""Column expressions over equation text and dimension values.

All of them are built-in Spark expressions (regular expressions and
higher-order functions), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Box code as evaluation reads it: keeps currency letters and trailing cell letters.
WIDE_CODE = "[A-Za-z][A-Za-z£]*[0-9][A-Za-z0-9]*"
# Box code as the batch path reads it: ASCII letters followed by digits.
BASIC_CODE = "[A-Za-z]+[0-9]+"
# A name written directly before an opening bracket, such as a bank or country scope.
SCOPE_NAME = r"[A-Za-z0-9]+\s*\("
# Bank-group scopes an equation can name, in the order they are tested.
BANK_SCOPES = ("BSOC", "HSBB")
# Arithmetic symbols; any of these but '+' makes an equation medium.
OPERATOR_SYMBOLS = "[-+*/]"
MEDIUM_SYMBOLS = "[-*/]"
BRACKET_SYMBOLS = r"[{}\[\]()]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_text(c: Column | str) -> Column:
    """Trim and turn every run of white space into one space; NULL stays NULL."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def strip_label(c: Column | str) -> Column:
    """Drop a trailing '(label)': a value ending in ')' loses everything from its
    first '(' on, with the white space before it.  Other values are unchanged."""
    return F.regexp_replace(_col(c), r"(?s)^([^(]*?)\s*\(.*\)\s*$", "$1")


def wide_codes(c: Column | str) -> Column:
    """Box codes in order, repeats kept, scope names skipped; [] for NULL."""
    unscoped = F.regexp_replace(_col(c), SCOPE_NAME, "(")
    return F.coalesce(F.regexp_extract_all(unscoped, F.lit(WIDE_CODE), 0), F.array().cast("array<string>"))


def basic_codes(c: Column | str) -> Column:
    """Runs of letters followed by digits, in order, repeats kept; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(BASIC_CODE), 0), F.array().cast("array<string>"))


def operators_of(c: Column | str) -> Column:
    """Distinct symbols among + - * / sorted by code point; [] for NULL."""
    found = F.regexp_extract_all(_col(c), F.lit(OPERATOR_SYMBOLS), 0)
    return F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>"))


def category_of(c: Column | str) -> Column:
    """'medium' when the text holds '*', '/' or '-', else 'simple'; NULL for NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.rlike(MEDIUM_SYMBOLS), "medium").otherwise("simple")


def has_brackets(c: Column | str) -> Column:
    """True when the text holds any of { } [ ] ( ); NULL for NULL."""
    return _col(c).rlike(BRACKET_SYMBOLS)


def brackets_balanced(c: Column | str) -> Column:
    """True when () and [] each close as often as they open and no prefix closes
    more than it opened.  Only the bracket characters are scanned."""
    chars = F.split(F.regexp_replace(_col(c), r"[^()\[\]]", ""), "")
    start = F.struct(F.lit(0).alias("r"), F.lit(0).alias("s"), F.lit(True).alias("ok"))

    def step(acc: Column, ch: Column) -> Column:
        r = acc["r"] + F.when(ch == "(", 1).when(ch == ")", -1).otherwise(0)
        s = acc["s"] + F.when(ch == "[", 1).when(ch == "]", -1).otherwise(0)
        return F.struct(r.alias("r"), s.alias("s"), (acc["ok"] & (r >= 0) & (s >= 0)).alias("ok"))

    return F.aggregate(chars, start, step, lambda acc: acc["ok"] & (acc["r"] == 0) & (acc["s"] == 0))


def bank_scope_of(c: Column | str) -> Column:
    """The bank-group scope a text names: 'BSOC' wins over 'HSBB'; NULL if none."""
    c = _col(c)
    out = F.when(c.contains(BANK_SCOPES[0]), F.lit(BANK_SCOPES[0]))
    for scope in BANK_SCOPES[1:]:
        out = out.when(c.contains(scope), F.lit(scope))
    return out


def bracket_body(c: Column | str) -> Column:
    """Text without round brackets passes through; otherwise the trimmed contents of
    every innermost (...) pair joined by ' + ', or NULL when there is none."""
    c = _col(c)
    inner = F.transform(F.regexp_extract_all(c, F.lit(r"\(([^()]*)\)"), 1), lambda x: strip_ws(x))
    joined = F.when(F.size(inner) > 0, F.array_join(inner, " + "))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(~c.rlike(r"[()]"), c).otherwise(joined)


def split_sum_terms(c: Column | str) -> Column:
    """Split a sum at every '+', trim each piece, drop empty pieces; [] for NULL."""
    pieces = F.transform(F.split(_col(c), r"\+"), lambda x: strip_ws(x))
    return F.coalesce(F.filter(pieces, lambda x: x != ""), F.array().cast("array<string>"))


def sql_literal(c: Column) -> Column:
    """A text value as a single-quoted SQL literal, apostrophes doubled."""
    return F.concat(F.lit("'"), F.regexp_replace(c, "'", "''"), F.lit("'"))


def or_group(column_name: str, values: Column) -> Column:
    """'(c = 'v1' OR c = 'v2')' over an array of values; '(1 = 0)' when it is empty."""
    terms = F.transform(values, lambda v: F.concat(F.lit(f"{column_name} = "), sql_literal(v)))
    return F.when(F.size(values) == 0, F.lit("(1 = 0)")).otherwise(
        F.concat(F.lit("("), F.array_join(terms, " OR "), F.lit(")"))
    )
