"""Schema snapshot of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_SCHEMA = "table_name string, col_name string, data_type string, comment string"


def catalog_schemas(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """(table_name, col_name, data_type, comment) for the named tables of a database.

    Tables of the database outside ``names`` are ignored.  This reads catalog
    metadata only (a few rows per table), never table data.
    """
    present = {t.name for t in spark.catalog.listTables(database)}
    rows = []
    for table in sorted(n for n in names if n in present):
        for c in spark.catalog.listColumns(f"{database}.{table}"):
            rows.append((table, c.name, c.dataType.replace(" ", "").lower(), c.description))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def schema_snapshot_json(snapshot: DataFrame) -> DataFrame:
    """One JSON object per table: {"table_name": ..., "columns": [{col_name, data_type, comment}]}.

    A table's group holds its columns only.
    """
    from pyspark.sql import functions as F

    columns = F.array_sort(F.collect_list(F.struct("col_name", "data_type", "comment")))
    grouped = snapshot.groupBy("table_name").agg(columns.alias("columns"))
    return grouped.select(
        "table_name",
        F.to_json(F.struct("table_name", "columns"), {"ignoreNullFields": "false"}).alias("json"),
    )
