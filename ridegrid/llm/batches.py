"""Row functions over Arrow batches, in slices that bound a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 512
# Spark's own 10,000 texts a batch take hundreds of MB of an executor's memory, outside its heap.
BATCH_ROWS = 2 * SLICE_ROWS
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Unless the session sets a size of Arrow batches, it gets one of ``BATCH_ROWS`` rows."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def column_slices(batches: Iterable[pa.RecordBatch], slice_rows: int = SLICE_ROWS) -> Iterator[list[list]]:
    """The batches' columns as Python lists, at most ``slice_rows`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, slice_rows):
            yield [c.to_pylist() for c in batch.slice(at, slice_rows).columns]


def map_slices(df: DataFrame, rows_of: Callable[..., Iterable[tuple]], schema: str,
               slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows_of(*columns)`` gets a slice's columns and returns the result's rows."""
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in column_slices(batches, slice_rows):
            rows = list(rows_of(*columns))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)
