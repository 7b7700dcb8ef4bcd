"""Reading tables with declared schemas, and the partitioned table store.

Tables live as Parquet. A folder of single tables (``<dir>/<name>.parquet``)
is read as is; a ``FleetStore`` holds the tables that jobs write, each one
partitioned by a UTC date so that nightly merges rewrite only the days they
touch (dynamic partition overwrite) and readers prune by date.

The store has one writer at a time and no transaction log: a write is
atomic per job commit, not across tables. Jobs that write two tables make
each write idempotent so that a retry repairs a half-done run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions.scalar import utc_date
from ridegrid.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


# Partition column of each stored table and how it is derived.
_PARTITIONS: dict[str, tuple[str, callable]] = {
    "telemetry": ("event_date", lambda: utc_date("ts")),
    "alerts": ("event_date", lambda: utc_date("timestamp")),
    "trips": ("start_date", lambda: utc_date("started_at")),
    # One row per day (revenue) or per day and cell of one city's grid
    # (hotspots): small tables, kept in month partitions.
    "daily_hotspots": ("report_month", lambda: F.trunc("report_date", "month")),
    "daily_revenue": ("report_month", lambda: F.trunc("report_date", "month")),
    "rejects": ("reject_date", lambda: utc_date("ingested_at")),
    "loaded_files": ("load_date", lambda: utc_date("loaded_at")),
    "alert_counts": ("bucket_date", lambda: utc_date("bucket_start")),
    "hotspot_sketches": ("report_date", lambda: F.col("report_date")),
    "late_readings": ("report_date", lambda: F.col("report_date")),
}


def partition_column(name: str) -> str:
    return _PARTITIONS[name][0]


def partition_value(name: str) -> Column:
    return _PARTITIONS[name][1]()


def _store_schema(name: str) -> T.StructType:
    schema = TABLE_SCHEMAS[name]
    part = partition_column(name)
    if part in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(part, T.DateType())])


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_batch: int | None = None, max_bytes_per_batch: int = 1 << 30) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a stream with the table's declared schema.

    The table may be one file (the stream watches ``base_dir`` for files of
    that name) or a folder of part files (the stream watches the folder). A
    batch takes ``max_files_per_batch`` files or, if that is not given, files of
    up to ``max_bytes_per_batch``; a larger file is a batch of its own.
    """
    limit = ("maxFilesPerTrigger", max_files_per_batch) if max_files_per_batch else ("maxBytesPerTrigger", max_bytes_per_batch)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(*limit)
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


APPEND_ONLY = ("telemetry", "alerts", "rejects")


@dataclass
class FleetStore:
    """Partitioned Parquet tables below one root folder.

    An append-only table (telemetry, alerts, rejects) may sit on a read-only
    base table held elsewhere (``attach``): reads see the base plus what this
    store appended, and appends never copy or touch the base.
    """

    spark: SparkSession
    root: str
    bases: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, with_partition: bool = False) -> DataFrame:
        """The table, or an empty one when it has never been written."""
        schema = _store_schema(name)
        if self.exists(name):
            df = self.spark.read.schema(schema).parquet(self.path(name))
        else:
            df = self.spark.createDataFrame([], schema)
        if name in self.bases:
            base = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.bases[name])
            if partition_column(name) not in TABLE_SCHEMAS[name].fieldNames():
                base = base.withColumn(partition_column(name), partition_value(name))
            df = base.unionByName(df)
        if with_partition:
            return df
        return df.select(*TABLE_SCHEMAS[name].fieldNames())

    def read_partitions(self, name: str, dates: Column) -> DataFrame:
        """Rows of the table whose partition date satisfies ``dates``."""
        part = partition_column(name)
        df = self.read(name, with_partition=True)
        return df.filter(dates(F.col(part)) if callable(dates) else dates).select(
            *TABLE_SCHEMAS[name].fieldNames())

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        part = partition_column(name)
        cols = TABLE_SCHEMAS[name].fieldNames()
        df = df.select(*cols)
        if part in cols:
            return df
        return df.withColumn(part, partition_value(name))

    def append(self, name: str, df: DataFrame) -> None:
        (self._with_partition(name, df).write.mode("append")
         .partitionBy(partition_column(name)).parquet(self.path(name)))

    def _no_base(self, name: str) -> None:
        if name in self.bases:
            raise ValueError(f"{name} sits on a read-only base table and only takes appends")

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the date partitions present in ``df``.

        Safe to call on a plan that reads the same table: the new files are
        staged and swapped in only when the job commits.
        """
        (self._with_partition(name, df).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_column(name)).parquet(self.path(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table (``df`` must not read this table)."""
        self._no_base(name)
        (self._with_partition(name, df).write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .partitionBy(partition_column(name)).parquet(self.path(name)))

    def load_from(self, base_dir: str, names: list[str]) -> "FleetStore":
        """Seed the store from single-file tables (``<base_dir>/<name>.parquet``).

        Append-only tables are attached as read-only bases; the others (small
        rollup tables that merges rewrite) are copied in, partitioned.
        """
        for name in names:
            if name in APPEND_ONLY:
                self.attach(name, table_path(base_dir, name))
            else:
                self.replace(name, read_table(self.spark, base_dir, name))
        return self

    def attach(self, name: str, base_path: str) -> "FleetStore":
        if name not in APPEND_ONLY:
            raise ValueError(f"only append-only tables take a base: {APPEND_ONLY}")
        self.bases[name] = base_path
        return self
