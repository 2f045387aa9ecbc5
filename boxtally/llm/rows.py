"""Shared helpers of the text operators: per-row functions over Arrow batches, and written intermediates."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxtally.session import scratch_path

# Results go back in small batches, so that neither side holds those of a whole input batch.
ROWS_AT_ONCE = 256


def map_last_column(frame: DataFrame, start: Callable[[], Callable], added: str, keep: bool = False,
                    finish: Callable[[], None] = lambda: None) -> DataFrame:
    """Append the columns `added` (DDL), computed from the last column, which is dropped unless `keep` is set.

    `start` runs once per task and returns the function of one value that gives a
    tuple of the added columns; `finish` runs at the task's end, to free what a
    reused worker would hold on to.  One value at a time is turned into a Python
    object, and few results wait at once, so memory follows the largest value.
    """
    last = len(frame.columns) - 1
    kept = last + keep
    schema = StructType(frame.schema.fields[:kept] + StructType.fromDDL(added).fields)

    def run(batches):
        function = start()
        arrow = to_arrow_schema(schema)
        try:
            for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, max(whole.num_rows, 1), ROWS_AT_ONCE)):
                rows = [function(value.as_py()) for value in batch.column(last)]
                made = zip(*rows) if rows else [()] * (len(arrow) - kept)
                arrays = [pa.array(values, field.type) for values, field in zip(made, list(arrow)[kept:])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *arrays], schema=arrow)
        finally:
            finish()

    return frame.mapInArrow(run, schema)


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared scratch folder and read back: later steps neither recompute it nor need its executors."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
