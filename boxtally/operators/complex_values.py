"""Values of equations with mixed arithmetic, nested brackets and bank-group scopes within.

An expression is one operand or several joined by + - * /.  An operand is a box code,
``(e)``, ``[ CountryGroup: G(e) ]`` or ``B(e)`` with B a bank group.  Each text becomes a
list of steps; Spark finds the sum of every box within its scopes, and the steps combine them.
"""

from __future__ import annotations

import math
import operator
import re
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.equations import text_status
from boxtally.operators.matching import AMOUNT, EVALUATED
from boxtally.operators.medium import ALL_COUNTRIES, GROUP_NAME, SHAPE
from boxtally.profiles import MAPPING_DIMENSIONS
from boxtally.session import stored

TOKEN = re.compile(
    rf"\s*(?:\[\s*CountryGroup\s*:\s*(?P<country>{GROUP_NAME})\s*\(|(?P<bank>{GROUP_NAME})\s*\(|(?P<bracket>\()"
    rf"|(?P<code>{T.WIDE_CODE})|(?P<close>\)(?:\s*\])?)|(?P<symbol>[-+*/]))\s*", re.ASCII)
RANK = {"+": 1, "-": 1, "*": 2, "/": 2}
APPLY = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": operator.truediv}
STEPS = "array<struct<symbol:string,boxc:string,scopes:array<string>>>"


def steps_of(text: str, bank_groups: frozenset[str]) -> list[tuple] | None:
    """The text as steps (symbol, boxc, scopes), each symbol after its two operands; None if it has another form."""
    steps, waiting, at, operand_next = [], [], 0, True
    while at < len(text):
        token = TOKEN.match(text, at)
        if token is None or (token.lastgroup in ("close", "symbol")) == operand_next:
            return None
        at, kind, value = token.end(), token.lastgroup, token[token.lastgroup]
        operand_next = kind not in ("code", "close")
        if kind == "code":
            steps.append((None, value, sorted({f"{k}:{v}" for k, v in waiting if k in ("country", "bank") and v != ALL_COUNTRIES})))
        elif kind in ("symbol", "close"):
            while waiting and waiting[-1][0] == "symbol" and (kind == "close" or RANK[waiting[-1][1]] >= RANK[value]):
                steps.append((waiting.pop()[1], None, None))
            if kind == "symbol":
                waiting.append((kind, value))
            elif not waiting or (waiting.pop()[0] == "country") != value.endswith("]"):
                return None
        elif kind == "bank" and value not in bank_groups:
            return None
        else:
            waiting.append((kind, value))
    if operand_next or any(kind != "symbol" for kind, _ in waiting):
        return None
    return steps + [(symbol, None, None) for _, symbol in reversed(waiting)]


def combined(steps):
    """The value of steps (place, symbol, value), reckoned exactly so that a divisor of 0 is seen; None for such a divisor."""
    stack = []
    for _, symbol, value in steps:
        if symbol is None:
            stack.append(Fraction(value))
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "/" and right == 0:
            return None
        stack.append(APPLY[symbol](left, right))
    try:
        return float(stack[0])
    except OverflowError:
        return math.copysign(math.inf, stack[0])


def admitting(groups: DataFrame, kind: str, member: str, column: str) -> DataFrame:
    """For each member of a fixed group table, the scopes that admit it."""
    return groups.groupBy(F.col(member).alias(column)).agg(
        F.array_sort(F.collect_set(F.concat(F.lit(f"{kind}:"), "group_name"))).alias(f"{kind}_scopes"))


def scoped_box_sums(wanted: DataFrame, mapping: DataFrame, positions: DataFrame, country_groups: DataFrame,
                    bank_groups: DataFrame) -> DataFrame:
    """(boxc, scopes, value) for each wanted box and its scopes: the box's positions that all of the scopes admit."""
    cells = positions.groupBy(*MAPPING_DIMENSIONS, "country", "bank_group").agg(F.sum(AMOUNT).alias("amount"))
    boxes = mapping.select(*MAPPING_DIMENSIONS).distinct()
    none = F.array().cast("array<string>")
    admitted = cells.join(boxes, list(MAPPING_DIMENSIONS)).join(
        F.broadcast(admitting(country_groups, "country", "country", "country")), "country", "left").join(
        F.broadcast(admitting(bank_groups, "bank", "member", "bank_group")), "bank_group", "left").groupBy(
        "boxc", F.concat(F.coalesce("country_scopes", none), F.coalesce("bank_scopes", none)).alias("admitted_by")).agg(
        F.sum("amount").alias("amount"))
    return wanted.join(admitted, "boxc").where(F.size(F.array_except("scopes", "admitted_by")) == 0).groupBy(
        "boxc", "scopes").agg(F.sum("amount").alias("value"))


def is_complex() -> Column:
    """Whether neither the simple nor the medium rule accepts an equation that holds -, * or /."""
    return (text_status() == "not_simple") & ~T.clean_text("equation").rlike(SHAPE)


def complex_values(current: DataFrame, mapping: DataFrame, positions: DataFrame, country_groups: DataFrame,
                   bank_groups: DataFrame) -> DataFrame:
    """Value and status of every complex equation.

    status is invalid (another form), unmapped (no code is mapped), partial (some are
    not, and count 0) or ok.  value is NULL for the first two and if a divisor is 0.
    """
    # A fixed membership table of a few names.
    names = frozenset(r.group_name for r in bank_groups.select("group_name").distinct().collect())
    read = stored(current.where(is_complex()).select(
        "aggregate_name", F.udf(lambda text: steps_of(text, names), STEPS)("equation").alias("steps")), "equation-steps")
    steps = read.select("aggregate_name", F.posexplode("steps").alias("place", "step")).select("aggregate_name", "place", "step.*")
    wanted = steps.where("boxc IS NOT NULL").select("boxc", "scopes").distinct()
    sums = scoped_box_sums(wanted, mapping, positions, country_groups, bank_groups)
    known = mapping.select("boxc").distinct().withColumn("mapped", F.lit(True))
    # A group holds the steps of one equation, bounded by its text.
    whole = steps.join(sums, ["boxc", "scopes"], "left").join(known, "boxc", "left").groupBy("aggregate_name").agg(
        F.array_sort(F.collect_list(F.struct("place", "symbol", F.coalesce("value", F.lit(0)).alias("value")))).alias("steps"),
        F.count_distinct("boxc").alias("n_codes"), F.count_distinct(F.when(F.col("mapped"), F.col("boxc"))).alias("n_mapped"))
    valued = whole.select("aggregate_name", F.udf(combined, "double")("steps").alias("value"),
                          F.when(F.col("n_mapped") == 0, "unmapped").when(F.col("n_mapped") < F.col("n_codes"), "partial")
                          .otherwise("ok").alias("status"))
    return read.select("aggregate_name").join(valued, "aggregate_name", "left").select(
        "aggregate_name", F.when(F.col("status").isin(*EVALUATED), F.col("value")).alias("value"),
        F.coalesce("status", F.lit("invalid")).alias("status"))
