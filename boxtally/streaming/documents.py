"""Ingesting mapping documents as they arrive in the mapping folder.

Every micro-batch (epoch) reads the forms taken by earlier epochs, takes the
first usable document (earliest modified_at, then file name) of each form
that is neither loaded in the mapping nor taken before, writes that form's
CSV file (never replacing an existing one), and records what it took and the
rows it extracted in folders of its own epoch.  A replayed epoch overwrites
only its own folders and sees only earlier epochs, so after a restart no form
is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxtally.operators.ingest import attribute_order
from boxtally.operators.mapping_documents import USABLE, document_rows, form_identity, loaded_forms
from boxtally.sinks.mapping_csv import write_form_csvs


def _earlier(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).where(F.col("epoch") < epoch)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def start_document_stream(spark: SparkSession, documents: DataFrame, mapping: DataFrame,
                          csv_folder: str, state_folder: str, checkpoint: str) -> StreamingQuery:
    """Start ingesting a streaming documents DataFrame (file_name, xml, modified_at)."""
    taken_path = f"{state_folder.rstrip('/')}/taken"
    rows_path = f"{state_folder.rstrip('/')}/rows"
    rejected_path = f"{state_folder.rstrip('/')}/rejected"

    def ingest(batch: DataFrame, epoch: int) -> None:
        # The parsed batch feeds rows, CSV files, rejects and the taken list;
        # it is kept in memory for this batch only, so the XML is parsed once.
        ident = form_identity(batch).persist()
        before = _earlier(spark, taken_path, epoch, "form_id string, file_name string, epoch bigint")
        usable = (
            ident.where(F.col("status").isin(*USABLE))
            .join(loaded_forms(mapping), ["form_name", "form_version"], "left_anti")
            .join(before.select("form_id"), "form_id", "left_anti")
        )
        first = usable.groupBy("form_id").agg(F.min(F.struct("modified_at", "file_name")).alias("first"))
        taken = usable.join(first.select("form_id", F.col("first.file_name").alias("file_name")),
                            ["form_id", "file_name"])
        rows = document_rows(taken, "form_id")
        order = attribute_order(taken.join(batch.select("file_name", "xml"), "file_name"))
        write_form_csvs(rows, csv_folder, order).write.mode("overwrite").parquet(
            f"{state_folder.rstrip('/')}/written/epoch={epoch}")
        rows.write.mode("overwrite").parquet(f"{rows_path}/epoch={epoch}")
        ident.where(~F.col("status").isin(*USABLE)).select("file_name", F.col("status").alias("reason")).write.mode(
            "overwrite").parquet(f"{rejected_path}/epoch={epoch}")
        taken.select("form_id", "file_name").write.mode("overwrite").parquet(f"{taken_path}/epoch={epoch}")
        ident.unpersist()

    return (
        documents.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )


def ingested_rows(spark: SparkSession, state_folder: str) -> DataFrame:
    """All rows the stream has emitted so far, one per form and row index."""
    return spark.read.parquet(f"{state_folder.rstrip('/')}/rows").drop("epoch")
