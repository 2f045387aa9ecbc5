"""Jobs over the registry and the definition text it stores.

Each takes (spark, base_dir).  Registration time and batch are parameters; the
defaults below make the jobs repeatable.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from boxtally.operators import registry as G
from boxtally.operators.equations import current_equations
from boxtally.session import scratch_path
from boxtally.sources.tables import read_table

# Registration stamp used when the caller gives none.
DEFAULT_CREATED_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_BATCH_ID = 7
# Folder the published scripts are addressed under.
EXPORT_BASE = "/exports/aggregates"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def registry_duplicate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming equation rows paired with registry rows of the same name."""
    return G.registry_duplicate_pairs(_t(spark, base_dir, "equations"), _t(spark, base_dir, "registry"))


def registry_new_equations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current equations whose names are not registered yet."""
    return G.registry_new_equations(_t(spark, base_dir, "equations"), _t(spark, base_dir, "registry"))


def registry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry size and overlap with the incoming names."""
    return G.registry_counts(_t(spark, base_dir, "equations"), _t(spark, base_dir, "registry"))


def latest_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standing definition of every registered aggregate."""
    return G.latest_definitions(_t(spark, base_dir, "registry"))


def skipped_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregates whose latest definition has no text."""
    return G.skipped_definitions(_t(spark, base_dir, "registry"))


def definition_text_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable full-profile definition of every evaluated equation."""
    current = current_equations(_t(spark, base_dir, "equations"))
    return G.full_definitions(current, _t(spark, base_dir, "box_mapping"))


def template_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable template definition, bank scope included."""
    current = current_equations(_t(spark, base_dir, "equations"))
    return G.template_definitions(current, _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "bank_groups"))


def definition_sum_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile definitions turned into sums of the position amount."""
    return G.definition_sum_rewrite(definition_text_full(spark, base_dir))


def definition_stamping(spark: SparkSession, base_dir: str, batch_id: int = DEFAULT_BATCH_ID,
                        created_at: datetime = DEFAULT_CREATED_AT) -> DataFrame:
    """Summing definitions stamped with batch, time and category."""
    current = current_equations(_t(spark, base_dir, "equations"))
    return G.stamp_definitions(definition_sum_rewrite(spark, base_dir), current, batch_id, created_at)


def definitions_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry row as one JSON object text."""
    return G.definitions_json(_t(spark, base_dir, "registry"))


def export_manifest(spark: SparkSession, base_dir: str, base: str = EXPORT_BASE) -> DataFrame:
    """Workspace import records with base64 script content."""
    return G.export_manifest(_t(spark, base_dir, "registry"), base)
