"""Aggregate values kept up to date while fact positions arrive.

The equations and the mapping are fixed tables: their signatures are written once
at the start.  The positions of a micro-batch are summed into cells, matched, and
added to the values of earlier batches.  Late-loaded rows are never dropped.  Each
micro-batch writes the aggregates it changed into its own batch folder (overwritten
if the batch is replayed, and built from earlier folders only, so no row counts
twice); the current value of an aggregate is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxtally.operators.matching import AMOUNT, VALUE_TYPE, evaluated, fact_cells, match_signatures, signature_table
from boxtally.profiles import FULL
from boxtally.session import stored
from boxtally.sinks.named_files import folder_exists


def start_value_stream(positions: DataFrame, current: DataFrame, mapping: DataFrame,
                       output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running-sum query over a streaming positions DataFrame."""
    sigs = stored(evaluated(signature_table(current, mapping, FULL)), "stream-signatures")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = match_signatures(fact_cells(batch, FULL), sigs, FULL).groupBy("aggregate_name").agg(
            F.sum("amount").alias("added"), F.sum("n_rows").alias("n_added"))
        before = latest_values(batch.sparkSession, output_path, batch_id)
        updated = sums.join(before, "aggregate_name", "left").select(
            "aggregate_name", F.coalesce(F.col("value") + F.col("added"), "value", "added").cast(VALUE_TYPE).alias("value"),
            (F.coalesce("n_rows", F.lit(0)) + F.col("n_added")).alias("n_rows"))
        updated.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        positions.select(*FULL.dimensions, AMOUNT).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_values(spark: SparkSession, output_path: str, before: int | None = None) -> DataFrame:
    """(aggregate_name, value, n_rows) as of the latest batch, or the latest one before a given batch."""
    schema = f"aggregate_name string, value {VALUE_TYPE}, n_rows bigint, batch_id bigint"
    if not folder_exists(spark, output_path):
        return spark.createDataFrame([], schema).drop("batch_id")
    written = spark.read.schema(schema).parquet(output_path)
    if before is not None:
        written = written.where(F.col("batch_id") < before)
    return written.groupBy("aggregate_name").agg(F.max(F.struct("batch_id", "value", "n_rows")).alias("last")).select(
        "aggregate_name", "last.value", "last.n_rows")


def current_values(spark: SparkSession, output_path: str, current: DataFrame, mapping: DataFrame) -> DataFrame:
    """Latest value per current aggregate from the stream's output, with status."""
    table = signature_table(current, mapping, FULL).select("aggregate_name", "status")
    out = table.join(latest_values(spark, output_path), "aggregate_name", "left")
    return out.select(
        "aggregate_name",
        F.when(F.col("status").isin("ok", "partial"), F.col("value")).cast(VALUE_TYPE).alias("value"),
        "status",
    )
