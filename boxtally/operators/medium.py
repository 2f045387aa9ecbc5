"""Medium equations: signed sums, and products or ratios of bracketed sums.

Accepted shapes (white space between tokens is free):

* a signed sum of codes, ``A + B - C``, which is one numerator factor;
* factors joined by ``*`` or ``/``, each ``(signed sum)`` or
  ``[ CountryGroup: G(signed sum) ]``.

Anything else is invalid.  Parsing is a handful of regular expressions, so it
stays a column expression; the term table is then joined to per-box values.
A box value is the sum over positions whose fourteen dimensions equal that
box's mapping row exactly, restricted to the factor's country group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.matching import AMOUNT, per_country_group
from boxtally.profiles import MAPPING_DIMENSIONS

CODE = T.WIDE_CODE
# Possessive repeats keep the matcher from recursing once per term of a long equation.
SIGNED_SUM = rf"{CODE}(?:\s*[+-]\s*{CODE})*+"
GROUP_NAME = "[A-Za-z0-9]+"
FACTOR = (
    rf"(?:\(\s*{SIGNED_SUM}\s*\)"
    rf"|\[\s*CountryGroup\s*:\s*{GROUP_NAME}\s*\(\s*{SIGNED_SUM}\s*\)\s*\])"
)
SHAPE = rf"^\s*(?:{SIGNED_SUM}|{FACTOR}(?:\s*[*/]\s*{FACTOR})*+)\s*$"
# One factor with its leading operator: 1 operator, 2 plain body, 3 group, 4 scoped body.
FACTOR_PARTS = (
    rf"([*/]?)\s*(?:\(\s*({SIGNED_SUM})\s*\)"
    rf"|\[\s*CountryGroup\s*:\s*({GROUP_NAME})\s*\(\s*({SIGNED_SUM})\s*\)\s*\])"
)
# One term with its sign: 1 sign, 2 code.
TERM_PARTS = rf"([+-]?)\s*({CODE})"
ALL_COUNTRIES = "Total"


def medium_terms(current: DataFrame) -> DataFrame:
    """One row per term occurrence of every accepted equation, repeats kept."""
    text = T.clean_text("equation")
    accepted = current.select("aggregate_name", text.alias("text")).where(F.col("text").rlike(SHAPE))
    bracketed = F.col("text").rlike(r"^\s*[(\[]")

    def parts(idx: int) -> F.Column:
        return F.regexp_extract_all(F.col("text"), F.lit(FACTOR_PARTS), idx)

    factors = accepted.select(
        "aggregate_name",
        F.when(
            bracketed,
            F.arrays_zip(parts(1).alias("op"), parts(2).alias("plain"), parts(3).alias("grp"), parts(4).alias("scoped")),
        ).otherwise(
            F.array(F.struct(F.lit("").alias("op"), F.col("text").alias("plain"),
                             F.lit("").alias("grp"), F.lit("").alias("scoped")))
        ).alias("factors"),
    ).select("aggregate_name", F.posexplode("factors").alias("factor_index", "factor"))
    body = F.when(F.col("factor.grp") != "", F.col("factor.scoped")).otherwise(F.col("factor.plain"))
    with_terms = factors.select(
        "aggregate_name",
        F.col("factor_index").cast("int").alias("factor_index"),
        F.when(F.col("factor.op") == "/", "denominator").otherwise("numerator").alias("role"),
        F.when(F.col("factor.grp") != "", F.col("factor.grp")).alias("country_group"),
        F.arrays_zip(
            F.regexp_extract_all(body, F.lit(TERM_PARTS), 1).alias("sign"),
            F.regexp_extract_all(body, F.lit(TERM_PARTS), 2).alias("boxc"),
        ).alias("terms"),
    )
    terms = with_terms.select(
        "aggregate_name", "factor_index", "role", "country_group",
        F.posexplode("terms").alias("term_index", "term"),
    )
    return terms.select(
        "aggregate_name",
        "factor_index",
        F.col("term_index").cast("int").alias("term_index"),
        "role",
        "country_group",
        F.when(F.col("term.sign") == "-", -1).otherwise(1).cast("int").alias("sign"),
        F.col("term.boxc").alias("boxc"),
    )


def box_group_values(mapping: DataFrame, positions: DataFrame, country_groups: DataFrame,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """(boxc, group, *keys, value): a box's exact-signature sum per country group and
    in total, optionally broken down by further position columns.

    Positions are first summed per distinct (dimensions, country, keys), then
    equi-joined on all fourteen dimensions with the box rows; NULL never matches.
    """
    cells = positions.groupBy(*MAPPING_DIMENSIONS, "country", *keys).agg(F.sum(AMOUNT).alias("amount"))
    boxes = mapping.select(*MAPPING_DIMENSIONS).distinct()
    per_country = cells.join(boxes, list(MAPPING_DIMENSIONS)).select("boxc", "country", *keys, "amount")
    return per_country_group(per_country, country_groups, ALL_COUNTRIES).groupBy(
        "boxc", F.col("group_name").alias("country_group"), *keys).agg(F.sum("amount").alias("value"))


def medium_status(terms: DataFrame, current: DataFrame, mapping: DataFrame) -> DataFrame:
    """(aggregate_name, status) for every current equation read as a medium equation."""
    known = mapping.select("boxc").distinct().withColumn("_known", F.lit(True))
    codes = terms.select("aggregate_name", "boxc").distinct().join(known, "boxc", "left")
    counts = codes.groupBy("aggregate_name").agg(
        F.count(F.lit(1)).alias("n_terms"), F.count("_known").alias("n_mapped")
    )
    status = (
        F.when(F.col("n_terms").isNull(), "invalid")
        .when(F.col("n_mapped") == 0, "unmapped")
        .when(F.col("n_mapped") < F.col("n_terms"), "partial")
        .otherwise("ok")
    )
    return current.select("aggregate_name").join(counts, "aggregate_name", "left").select(
        "aggregate_name", status.alias("status")
    )


def combine_factors(factors: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(aggregate_name, *keys, value) from factor values: products of numerators over
    products of denominators, as double, in factor order; NULL for a zero divisor.

    One group holds the factors of one equation, bounded by its text.
    """
    per_equation = factors.groupBy("aggregate_name", *keys).agg(
        F.array_sort(F.collect_list(F.struct("factor_index", "role", F.col("factor_value").cast("double").alias("v"))))
        .alias("factors")
    )

    def product(role: str) -> F.Column:
        picked = F.filter("factors", lambda f: f["role"] == role)
        return F.aggregate(picked, F.lit(1.0).cast("double"), lambda acc, f: acc * f["v"])

    has_zero_divisor = F.exists("factors", lambda f: (f["role"] == "denominator") & (f["v"] == 0))
    value = F.when(has_zero_divisor, F.lit(None).cast("double")).otherwise(
        product("numerator") / product("denominator")
    )
    return per_equation.select("aggregate_name", *keys, value.alias("value"))


def medium_values_by_key(current: DataFrame, mapping: DataFrame, positions: DataFrame,
                         country_groups: DataFrame, key: str) -> DataFrame:
    """Medium values per (aggregate, key value), each evaluated on that key's positions.

    A key value takes part for an aggregate when some position of that key lies
    in one of its boxes; factors without such positions count 0.
    """
    terms = medium_terms(current)
    status = medium_status(terms, current, mapping)
    values = box_group_values(mapping, positions, country_groups, (key,))
    keyed = terms.withColumn("_group", F.coalesce("country_group", F.lit(ALL_COUNTRIES)))
    hits = keyed.join(values.withColumnRenamed("country_group", "_group"), ["boxc", "_group"])
    sums = hits.groupBy("aggregate_name", key, "factor_index").agg(
        F.sum(F.col("sign") * F.col("value")).alias("factor_value")
    )
    # One group holds the factors of one equation, bounded by its text.
    found = sums.groupBy("aggregate_name", key).agg(
        F.map_from_entries(F.collect_list(F.struct("factor_index", "factor_value"))).alias("found"))
    factor_list = terms.select("aggregate_name", "factor_index", "role").distinct()
    factors = found.join(factor_list, "aggregate_name").select(
        "aggregate_name", key, "factor_index", "role",
        F.coalesce(F.element_at("found", F.col("factor_index")), F.lit(0)).alias("factor_value"))
    out = combine_factors(factors, (key,)).join(status, "aggregate_name")
    return out.where(F.col("status").isin("ok", "partial")).select("aggregate_name", key, "value", "status")


def medium_values(current: DataFrame, mapping: DataFrame, positions: DataFrame,
                  country_groups: DataFrame) -> DataFrame:
    """Value and status of every current equation read as a medium equation.

    value = product of numerator factors / product of denominator factors, as
    double; NULL when a divisor is 0 or the status is not ok/partial.
    """
    terms = medium_terms(current)
    status = medium_status(terms, current, mapping)
    values = box_group_values(mapping, positions, country_groups)
    keyed = terms.withColumn("_group", F.coalesce("country_group", F.lit(ALL_COUNTRIES)))
    term_values = keyed.join(
        values.withColumnRenamed("country_group", "_group"), ["boxc", "_group"], "left"
    )
    factors = term_values.groupBy("aggregate_name", "factor_index", "role").agg(
        F.sum(F.col("sign") * F.coalesce("value", F.lit(0))).alias("factor_value")
    )
    out = status.join(combine_factors(factors), "aggregate_name", "left")
    return out.select(
        "aggregate_name",
        F.when(F.col("status").isin("ok", "partial"), F.col("value")).alias("value"),
        "status",
    )
