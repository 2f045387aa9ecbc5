"""Delivered equation CSV files: headered, two text columns, read as text.

Lines are read in splits, in parallel.  Whether a line starts a record depends on all
quotes before it in its file, so each split counts its lines for both cases; the
quotes of the earlier splits then tell which case holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxtally.functions.file_names import read_name

FIELD = r'(?:\A|,)(?:"(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(record: Column) -> Column:
    """The fields of one record; an empty unquoted field is NULL, a quoted one stays as it is."""
    def field(found: Column) -> Column:
        text = F.regexp_replace(found, r"\A,", "")
        quoted = F.replace(F.substring(text, F.lit(2), F.char_length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text.startswith('"'), quoted).when(text != "", text)

    return F.transform(F.regexp_extract_all(record, F.lit(FIELD), 0), field)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, record) of CSV files; a quoted line break doesn't end a record.

    line_no numbers the records of a file from 1.  Quotes stand around whole fields,
    and inner ones are doubled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", read_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        (F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))).alias("quotes"))
    # A task holds the lines of one split.
    split = Window.partitionBy("file_name", "block").orderBy("at")
    lines = lines.withColumn("open", F.pmod(F.sum("quotes").over(split) - F.col("quotes"), F.lit(2))).withColumns({
        f"starts_{case}": F.count_if(F.col("open") == case).over(split) for case in (0, 1)})
    splits = lines.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"), *[F.max(f"starts_{case}").alias(f"all_{case}") for case in (0, 1)])
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0))
    places = splits.withColumn("case", F.pmod(before("quotes"), F.lit(2))).withColumn(
        "before", before(F.when(F.col("case") == 0, F.col("all_0")).otherwise(F.col("all_1")))).select(
        "file_name", "block", "case", "before")
    number = F.col("before") + F.when(F.col("case") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    return lines.join(places, ["file_name", "block"]).groupBy("file_name", number.alias("line_no")).agg(
        parts.alias("parts")).select("file_name", "line_no", F.regexp_replace(
            F.array_join("parts.value", "\n"), r"\r\z", "").alias("record"))


def scan_equations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read equation CSV files as text, with file name and line as an order.

    No type inference, so a name such as '007' stays text.  An empty unquoted field
    is NULL; a quoted empty field stays ''.  Lines count records, the header being 1.
    """
    fields = csv_records(spark, path).where("line_no > 1 AND record != ''").withColumn("fields", csv_fields(F.col("record")))
    return fields.select(F.get("fields", F.lit(0)).alias("aggregate_names"), F.get("fields", F.lit(1)).alias("equations"),
                         "file_name", F.col("line_no").cast("bigint").alias("line_no"))
