"""Registering a delivered batch of equation files into the registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.operators.equations import current_equations
from boxtally.operators.registry import new_registrations, next_batch_id
from boxtally.operators.resolution import resolution_status
from boxtally.sinks.registry_store import append_definitions, read_registry
from boxtally.sources.equations_csv import scan_equations_csv


def register_equation_batch(spark: SparkSession, csv_path: str, mapping: DataFrame, registry_path: str,
                            status_path: str, created_at: datetime, batch_id: int | None = None) -> DataFrame:
    """Append every new evaluated equation of the CSV files as one registry batch.

    Reads the files with a fixed string schema, keeps the last row per name,
    writes a status row per current equation to ``status_path``, and appends
    the definitions of names the registry lacks.  Returns the appended rows.
    Names already registered are skipped, so a rerun after a stop adds nothing.
    """
    equations = scan_equations_csv(spark, csv_path)
    registry = read_registry(spark, registry_path)
    if batch_id is None:
        batch_id = next_batch_id(registry).first()["batch_id"]
    current = current_equations(equations)
    resolution_status(current, mapping).write.mode("overwrite").parquet(status_path)
    rows = new_registrations(equations, mapping, registry, batch_id, created_at)
    append_definitions(rows, registry_path)
    return read_registry(spark, registry_path).where(
        (F.col("batch_id") == batch_id) & (F.col("created_at") == F.lit(created_at).cast("timestamp"))
    ).select("aggregate_name", "equation", "sql_query", "batch_id", "created_at", "category")
