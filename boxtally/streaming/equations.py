"""Registering equations as their files arrive.

Each micro-batch gives every arriving row a status as in the value queries;
the first usable arrival of a name (lowest file and line within the batch) is
registered unless the registry already holds that name.  Registrations are
appended to the registry, whose own contents make a replayed batch a no-op;
unusable rows go to a side folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxtally.functions import text as T
from boxtally.operators.equations import parse_equation
from boxtally.operators.matching import signature_table
from boxtally.operators.registry import FULL_DEFINITION_ORDER, definition_text, to_sum_query
from boxtally.profiles import FULL
from boxtally.sinks.registry_store import append_definitions, read_registry

ROW_KEY_SEP = "\u0001"


def registrations_of_batch(rows: DataFrame, mapping: DataFrame, registry: DataFrame,
                           batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(registry rows to append, unusable rows with status) for one batch of rows."""
    keyed = rows.withColumn(
        "_key", F.concat_ws(ROW_KEY_SEP, "aggregate_names", "file_name", F.col("line_no").cast("string"))
    )
    sig = signature_table(keyed.select(F.col("_key").alias("aggregate_name"), F.col("equations").alias("equation")),
                          mapping, FULL).withColumnRenamed("aggregate_name", "_key")
    rated = keyed.join(sig, "_key")
    usable = rated.where(F.col("status").isin("ok", "partial"))
    unusable = rated.where(~F.col("status").isin("ok", "partial")).select(
        "aggregate_names", "equations", "file_name", "line_no", "status"
    )
    registered = registry.select(F.col("aggregate_name").alias("aggregate_names")).distinct()
    fresh = usable.join(registered, "aggregate_names", "left_anti")
    first = fresh.groupBy("aggregate_names").agg(F.min(F.struct("file_name", "line_no", "_key")).alias("first"))
    chosen = fresh.join(first.select(F.col("first._key").alias("_key")), "_key")
    out = chosen.select(
        F.col("aggregate_names").alias("aggregate_name"),
        parse_equation(T.clean_text("equations")).alias("equation"),
        to_sum_query(definition_text(chosen, FULL_DEFINITION_ORDER)).alias("sql_query"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("created_at"),
        F.lit("simple").alias("category"),
    )
    return out, unusable


def start_registration_stream(spark: SparkSession, equations: DataFrame, mapping: DataFrame,
                              registry_path: str, side_path: str, batch_id: int,
                              checkpoint: str) -> StreamingQuery:
    """Start registering a streaming equations DataFrame into ``registry_path``."""

    def register(batch: DataFrame, epoch: int) -> None:
        registry = read_registry(spark, registry_path)
        new_rows, unusable = registrations_of_batch(batch, mapping, registry, batch_id)
        append_definitions(new_rows, registry_path)
        unusable.write.mode("overwrite").parquet(f"{side_path.rstrip('/')}/epoch={epoch}")

    return (
        equations.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(register)
        .trigger(availableNow=True)
        .start()
    )
