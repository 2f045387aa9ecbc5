"""Reading the project's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, each stored as <folder>/<name>.parquet.
TABLE_NAMES = (
    "positions", "box_mapping", "box_mapping_revisions", "mapping_documents", "equations",
    "registry", "bank_groups", "country_groups",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)
