"""Merging the many small files that frequent ingest leaves in a stored table.

The merged days are first written beside the table and checked against it. Only
then do they replace its partitions. A run cut short is finished by another with
the same stage folder, from the copy that was checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.plans.ingest import saved
from ridegrid.sources.tables import FleetStore, partition_column, path_exists

FULL_FILE_BYTES = 160 * 1024 * 1024


def stored_files(store: FleetStore, name: str) -> DataFrame:
    """Per day partition: ``reading_count``, and the ``files`` and ``bytes`` that hold it."""
    day = F.col(partition_column(name)).alias("day")
    return (store.read(name, with_partition=True).groupBy(day, "_metadata.file_path")
            .agg(F.count("*").alias("n"), F.max("_metadata.file_size").alias("size"))
            .groupBy("day").agg(F.sum("n").alias("reading_count"), F.count("*").alias("files"), F.sum("size").alias("bytes")))


def _digest(rows: DataFrame, day: str) -> DataFrame:
    """Per day: rows, and a sum over hashes of whole rows, in which their order doesn't matter."""
    return rows.groupBy(day).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("digest"))


def compact_days(store: FleetStore, name: str, stage: str, full_bytes: int = FULL_FILE_BYTES) -> DataFrame:
    """Merge each day's files into as few as ``full_bytes`` a file needs; days that have no more are left alone.

    Returns one row per day: ``reading_count`` as read back, ``files_before`` and ``files_after``.
    A large day's rows are dealt evenly to its files, each written by a task of its own.
    """
    spark, day = store.spark, partition_column(name)
    before = saved(spark, f"{stage}/before", lambda: stored_files(store, name))
    wanted = F.greatest(F.ceil(F.col("bytes") / full_bytes), F.lit(1)).cast("int")
    # One row a day, so the driver can number the files to write.
    plan, total = [], 0
    for row in before.select("day", wanted.alias("wanted")).filter("files > wanted").orderBy("day").collect():
        plan.append((row.day, total, row.wanted))
        total += row.wanted
    if plan:
        _merge(store, name, stage, spark.createDataFrame(plan, "day date, first_file int, n_files int"), total)
    after = stored_files(store, name).select("day", "reading_count", F.col("files").alias("files_after"))
    return (after.join(before.select("day", F.col("files").alias("files_before")), after["day"].eqNullSafe(before["day"]))
            .select(after["day"].alias(day), "reading_count", "files_before", "files_after"))


def _merge(store: FleetStore, name: str, stage: str, plan: DataFrame, total: int) -> None:
    spark, day = store.spark, partition_column(name)

    def dealt(rows: DataFrame) -> DataFrame:
        file = F.col("first_file") + F.pmod(F.xxhash64(*rows.columns), F.col("n_files")).cast("int")
        return (rows.join(F.broadcast(plan), rows[day].eqNullSafe(plan["day"])).withColumn("file", file)
                .repartitionById(total, "file").select(*rows.columns))

    stored = store.read(name, with_partition=True)
    merged = saved(spark, f"{stage}/merged", lambda: dealt(stored))
    if not path_exists(spark, f"{stage}/checked/_SUCCESS"):
        ours, theirs = _digest(merged, day), _digest(stored.join(F.broadcast(plan), stored[day].eqNullSafe(plan["day"]), "left_semi"), day)
        wrong = ours.exceptAll(theirs).union(theirs.exceptAll(ours)).take(1)
        if wrong:
            raise RuntimeError(f"the merged files of {wrong[0][0]} differ from the stored ones, which are unchanged")
        ours.write.mode("overwrite").parquet(f"{stage}/checked")
    store.overwrite_partitions(name, dealt(merged))
