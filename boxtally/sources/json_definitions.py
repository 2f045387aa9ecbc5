"""Definition records delivered as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.operators.equations import EQUATION_STRUCT

DEFINITION_RECORD = (
    f"aggregate_name string, equation {EQUATION_STRUCT}, sql_query string, "
    "batch_id bigint, created_at timestamp, category string"
)
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "mode": "FAILFAST"}


def scan_json_definitions(texts: DataFrame, column: str = "json") -> DataFrame:
    """One typed registry row per JSON object; a text holds one object or an array.

    Missing keys give NULL and unknown keys are ignored.
    """
    value = F.col(column)
    records = F.when(
        F.ltrim(value).startswith("["),
        F.from_json(value, f"array<struct<{_struct_fields()}>>", JSON_OPTIONS),
    ).otherwise(F.array(F.from_json(value, DEFINITION_RECORD, JSON_OPTIONS)))
    return texts.select(F.inline(records))


def _struct_fields() -> str:
    return (
        f"aggregate_name:string,equation:{EQUATION_STRUCT},sql_query:string,"
        "batch_id:bigint,created_at:timestamp,category:string"
    )
