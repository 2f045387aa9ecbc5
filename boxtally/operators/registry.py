"""The registry of stored aggregate definitions, and the text it stores.

Registry rows: aggregate_name, equation (the parsed struct), sql_query,
batch_id, created_at and category.  The registry is append-only; readers take
the latest row per name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.equations import current_equations, dedupe_equations, parse_equation
from boxtally.operators.matching import evaluated, signature_table
from boxtally.profiles import FULL, TEMPLATE

REGISTRY_COLUMNS = ("aggregate_name", "equation", "sql_query", "batch_id", "created_at", "category")
# Order of the OR groups in a readable definition, per profile.
FULL_DEFINITION_ORDER = FULL.dimensions
TEMPLATE_DEFINITION_ORDER = ("met", "rcp", "mcy", "bas", "table_c", "cud", "cps", "rpr", "mcb")
ROW_LISTING = "SELECT *"
SUM_LISTING = "SELECT SUM(sum_numeric_position)"
DEFINITION_PREFIX = "SELECT * FROM positions WHERE "


def latest_definitions(registry: DataFrame) -> DataFrame:
    """One row per name: highest batch_id, then latest created_at, then the greatest
    sql_query (NULL lowest); n_versions counts its distinct batches.

    ``max`` over a struct led by the ordering keys is a plain aggregate, so it is
    pre-aggregated in each task before the shuffle.
    """
    latest = F.max(F.struct("batch_id", "created_at", "sql_query", "category", "equation")).alias("last")
    grouped = registry.groupBy("aggregate_name").agg(latest, F.count_distinct("batch_id").alias("n_versions"))
    return grouped.select(
        "aggregate_name",
        F.col("last.equation").alias("equation"),
        F.col("last.sql_query").alias("sql_query"),
        F.col("last.batch_id").alias("batch_id"),
        F.col("last.created_at").alias("created_at"),
        F.col("last.category").alias("category"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def skipped_definitions(registry: DataFrame) -> DataFrame:
    """Names whose latest definition has no text, and whether an older one had."""
    latest = latest_definitions(registry).where(F.col("sql_query").isNull())
    older = registry.groupBy("aggregate_name").agg(
        F.max(F.col("sql_query").isNotNull()).alias("has_older_text")
    )
    return latest.join(older, "aggregate_name").select(
        "aggregate_name", "batch_id", "created_at", "has_older_text"
    )


def registry_duplicate_pairs(equations: DataFrame, registry: DataFrame) -> DataFrame:
    """Every (equations row, registry row) pair of the same exact name."""
    reg = registry.select(F.col("aggregate_name"), "batch_id", "created_at")
    eq = equations.select(F.col("aggregate_names").alias("aggregate_name"), "file_name", "line_no")
    return eq.join(reg, "aggregate_name").select(
        "aggregate_name", "file_name", "line_no", "batch_id", "created_at"
    )


def registry_new_equations(equations: DataFrame, registry: DataFrame) -> DataFrame:
    """Current equations whose name has no registry row."""
    current = dedupe_equations(equations).drop("n_rows")
    names = registry.select(F.col("aggregate_name").alias("aggregate_names")).distinct()
    return current.join(names, "aggregate_names", "left_anti")


def registry_counts(equations: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry size and overlap with incoming names, without building the pairs.

    The pair count is the sum over shared names of (equation rows x registry rows).
    """
    eq = equations.groupBy(F.col("aggregate_names").alias("aggregate_name")).agg(F.count(F.lit(1)).alias("ne"))
    reg = registry.groupBy("aggregate_name").agg(F.count(F.lit(1)).alias("nr"))
    pairs = F.coalesce(F.sum(F.col("ne") * F.col("nr")), F.lit(0)).cast("bigint")
    return reg.join(eq, "aggregate_name", "left").agg(
        F.coalesce(F.sum("nr"), F.lit(0)).cast("bigint").alias("n_rows"),
        pairs.alias("n_duplicate_pairs"),
        F.count("ne").cast("bigint").alias("n_duplicate_names"),
        (pairs > 0).alias("any_duplicate"),
    )


def definition_text(signature_rows: DataFrame, order: tuple[str, ...], with_scope: bool = False) -> F.Column:
    """'SELECT * FROM positions WHERE (c = 'v' OR ...) AND ...' over signature arrays."""
    groups = [T.or_group(c, F.col(c)) for c in order]
    text = F.concat(F.lit(DEFINITION_PREFIX), F.concat_ws(" AND ", *groups))
    if not with_scope:
        return text
    scope = F.concat(F.lit(" AND "), T.or_group("bank_group", F.col("members")))
    return F.when(F.col("scope").isNull(), text).otherwise(F.concat(text, scope))


def full_definitions(current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Readable full-profile definition of every evaluated equation."""
    sigs = evaluated(signature_table(current, mapping, FULL))
    return sigs.select("aggregate_name", definition_text(sigs, FULL_DEFINITION_ORDER).alias("definition"))


def template_definitions(current: DataFrame, mapping: DataFrame, bank_groups: DataFrame) -> DataFrame:
    """Readable template definition with the bank-group scope, per evaluated equation."""
    sigs = evaluated(signature_table(current, mapping, TEMPLATE, bank_groups))
    return sigs.select(
        "aggregate_name", "scope",
        definition_text(sigs, TEMPLATE_DEFINITION_ORDER, with_scope=True).alias("definition"),
    )


def to_sum_query(text: F.Column) -> F.Column:
    """Every exact 'SELECT *' becomes 'SELECT SUM(sum_numeric_position)'; NULL stays NULL."""
    return F.replace(text, F.lit(ROW_LISTING), F.lit(SUM_LISTING))


def definition_sum_rewrite(definitions: DataFrame) -> DataFrame:
    return definitions.select("aggregate_name", to_sum_query(F.col("definition")).alias("sql_query"))


def stamp_definitions(definitions: DataFrame, current: DataFrame, batch_id: int, created_at: datetime) -> DataFrame:
    """Adds the caller's batch number and time, and the equation's category."""
    cats = current.select("aggregate_name", T.category_of("equation").alias("category"))
    return definitions.join(cats, "aggregate_name", "left").select(
        "aggregate_name",
        "sql_query",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
        "category",
    )


def new_registrations(equations: DataFrame, mapping: DataFrame, registry: DataFrame,
                      batch_id: int, created_at: datetime) -> DataFrame:
    """Registry rows for every evaluated current equation whose name is new."""
    current = current_equations(equations)
    sigs = evaluated(signature_table(current, mapping, FULL))
    registered = registry.select("aggregate_name").distinct()
    fresh = sigs.join(registered, "aggregate_name", "left_anti")
    clean = current.select("aggregate_name", T.clean_text("equation").alias("clean"))
    rows = fresh.join(clean, "aggregate_name")
    return rows.select(
        "aggregate_name",
        parse_equation(F.col("clean")).alias("equation"),
        to_sum_query(definition_text(rows, FULL_DEFINITION_ORDER)).alias("sql_query"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
        F.lit("simple").alias("category"),
    )


def next_batch_id(registry: DataFrame) -> DataFrame:
    """One row: the highest registry batch_id plus one (1 for an empty registry)."""
    return registry.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).cast("bigint").alias("batch_id"))


def definitions_json(registry: DataFrame) -> DataFrame:
    """Each registry row as one JSON object, NULLs written, times in ISO-8601 UTC."""
    obj = F.struct(*REGISTRY_COLUMNS)
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return registry.select("aggregate_name", "batch_id", F.to_json(obj, options).alias("json"))


def script_rows(registry: DataFrame, base: str) -> DataFrame:
    """Publishable scripts: latest definition per name with text, and its path."""
    latest = latest_definitions(registry).where(F.col("sql_query").isNotNull())
    return latest.select(
        "aggregate_name",
        F.concat(F.lit(base.rstrip("/") + "/"), F.col("aggregate_name")).alias("path"),
        F.col("sql_query").alias("script"),
    )


def export_manifest(registry: DataFrame, base: str) -> DataFrame:
    """One import record per publishable script, content base64 of its UTF-8 text."""
    scripts = script_rows(registry, base)
    content = F.regexp_replace(F.base64(F.encode("script", "UTF-8")), r"[\r\n]", "")
    return scripts.select(
        "aggregate_name", "path",
        F.lit("SOURCE").alias("format"), F.lit("SQL").alias("language"),
        content.alias("content"), F.lit(True).alias("overwrite"),
    )
