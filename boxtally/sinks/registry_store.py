"""The registry as an append-only parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_definitions(definitions: DataFrame, path: str) -> None:
    """Append rows; new columns are accepted and old files are never rewritten."""
    definitions.write.mode("append").parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry, merging schemas so columns added later read NULL in old rows."""
    return spark.read.option("mergeSchema", True).parquet(path)
