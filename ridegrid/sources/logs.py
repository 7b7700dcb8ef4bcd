"""Landed JSONL log files: reading them as numbered lines, and writing them.

Producers publish closed, uniquely named files (a file is never appended
to after it lands). Each file is read whole and split into lines, which
gives exact line numbers; the producer's rotation bounds a file's size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ridegrid.schemas import WIRE_COLUMNS


def _file_name(files: DataFrame) -> Column:
    """The file's path, or the name that a folder laid out as ``file_name=<name>/`` gives it."""
    return F.col("file_name" if "file_name" in files.columns else "_metadata.file_path").alias("file_name")


def _with_text_names(reader: DataFrameReader | DataStreamReader, path: str, schema: T.StructType) -> DataFrame:
    """Read with ``file_name``, if folders give it, as text: inferred, ``007`` would become 7."""
    if "file_name" in schema.names:
        fields = [T.StructField(f.name, T.StringType()) if f.name == "file_name" else f for f in schema]
        reader = reader.schema(T.StructType(fields))
    return reader.load(path)


def _numbered_lines(files: DataFrame) -> DataFrame:
    lines = F.split(F.col("value"), "\n")
    return (files.select("file_name",
                         F.posexplode(lines).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``path`` and ``uri`` of the JSONL files under ``path``; their content is not read."""
    reader = spark.read.format("binaryFile")
    files = _with_text_names(reader, path, reader.load(path).schema)
    return files.select(_file_name(files), "path", F.col("_metadata.file_path").alias("uri"))


def read_landed_files(spark: SparkSession, path: str, chosen: DataFrame | None = None) -> DataFrame:
    """All lines of the JSONL files under ``path`` as (file_name, line_no, line).

    A final empty line (after the last newline) is returned too; the
    ingest skips blank lines. Only the ``chosen`` rows of ``landed_files`` are opened, if given.
    """
    if chosen is None:
        reader = spark.read.format("text").option("wholetext", True)
        files = _with_text_names(reader, path, reader.load(path).schema)
        return _numbered_lines(files.select("value", _file_name(files)))
    # The reader takes names as patterns. It lists its files on the driver in any case.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path) for r in chosen.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    files = spark.read.text(paths, wholetext=True).select("value", F.col("_metadata.file_path").alias("uri"))
    return _numbered_lines(files.join(chosen.select("uri", "file_name"), "uri"))


def stream_landed_files(spark: SparkSession, path: str, max_files_per_batch: int = 1) -> DataFrame:
    """The same, as a stream over newly landed files, a bounded number per batch."""
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFilesPerTrigger", max_files_per_batch)
    files = _with_text_names(reader, path, spark.read.text(path, wholetext=True).schema)
    return _numbered_lines(files.select("value", _file_name(files)))


def write_wire_jsonl(wire: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Write wire records as JSON lines: every key present (nulls written as
    null), Unicode unescaped, at most ``max_records_per_file`` per file."""
    (wire.select(*WIRE_COLUMNS).write.mode("overwrite")
     .option("ignoreNullFields", False)
     .option("maxRecordsPerFile", max_records_per_file)
     .json(path))
