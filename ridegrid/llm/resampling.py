"""Importance resampling: the documents that look most like a target collection.

Word features are hashed into buckets and counted on both sides. A bucket's gain
is the logarithm of how much likelier it is in the target, in thousandths, and a
document weighs the sum of its features' gains. With Gumbel noise added, taking the highest
scores draws documents without replacement, in proportion to their weights.

The scores are written once. Where the drawn ones end is found by bisection:
jobs that only count rows up to a threshold narrow it down, first by score and
then, among equal scores, by id. Only the drawn rows are then sorted, in ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import column_slices
from ridegrid.llm.words import LETTERS_AND_DIGITS, split_words
from ridegrid.session import new_work_dir

BUCKETS = 10_000
MEASURES = ("n_words", "n_features", "weight", "score")
# Thresholds that one job counts; 31 of them halve the range five times.
THRESHOLDS = 31
LAST_ID = 2 ** 63 - 1
# monotonically_increasing_id has the partition above these bits and the place in it below.
PLACE_BITS = 33


def features(text: bytes | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``longest`` words."""
    words = split_words(text, LETTERS_AND_DIGITS)
    runs = [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs if runs else words


class BucketOf(dict):
    """Feature to bucket; emptied by ``trim`` when it has grown large."""

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = crc32(feature) % BUCKETS
        return bucket

    def trim(self, most: int = 1_000_000) -> None:
        if len(self) > most:
            self.clear()


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. A task sends at most one row a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket_of = np.zeros(BUCKETS, np.int64), BucketOf()
        for (slice_,) in column_slices(batches):
            found = chain.from_iterable(features(t, longest)[1] for t in slice_)
            total += np.bincount(np.fromiter(map(bucket_of.__getitem__, found), np.int64), minlength=BUCKETS)
            bucket_of.trim()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Log ratio of the smoothed bucket shares, target to source, in thousandths."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return [floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())]


def _weights(text: Column, gains: list[int], longest: int) -> Column:
    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bucket_of, gain_of = BucketOf(), np.array(gains, np.int64)
        for part in parts:
            rows = []
            for text in part:
                n_words, found = features(text, longest)
                buckets = np.fromiter(map(bucket_of.__getitem__, found), np.int64, len(found))
                rows.append((n_words, len(found), int(gain_of[buckets].sum())))
                bucket_of.trim()
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = 1, seed: int = 2024) -> DataFrame:
    """The documents with ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``target`` has a ``text`` column. The noise in a score depends on ``seed`` and
    ``doc_id`` alone, so repeated runs agree. Null and empty texts weigh 0; a null
    ``doc_id`` counts as an empty one. Texts are read whole. An empty target
    makes rare words weigh more than common ones. Repeated rows each keep their
    row. Columns with the names of the measures are replaced, others stay.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0 ** 32)))
    weighed = docs.select(F.struct(*own).alias("own"), _weights(F.col("text"), gains, longest).alias("found"),
                          noise.alias("noise"))
    return weighed.select("own.*", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))


def last_drawn(rows: DataFrame, keys: list[str], wanted: int) -> Column:
    """Whether a row is among the first ``wanted`` (at least 1) by ascending ``keys``.

    The keys are integers and never null; no two rows may agree in all of them.
    """
    before, tied = F.lit(False), F.lit(True)
    for key in keys:
        among = rows.filter(tied)
        low, high = among.agg(F.min(key), F.max(key)).first()
        below = 0  # Rows with a key under ``low``.
        while low < high:
            steps = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} - {high})
            counts = among.agg(*(F.count_if(F.col(key) <= F.lit(s)) for s in steps)).first()
            for step, count in zip(steps, counts):
                if count >= wanted:
                    high = step
                    break
                low, below = step + 1, count
        before, tied = before | (tied & (F.col(key) < F.lit(low))), tied & (F.col(key) == F.lit(low))
        wanted -= below
        if among.filter(F.col(key) == F.lit(low)).count() == wanted:
            break
    return before | tied


def rank_highest(scored: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """All rows with ``rank``: 1, 2, 3... for the ``percent`` % highest scores of eligible rows, else null.

    Equal scores go by ``doc_id``, nulls last; rows equal in both, by their place in the
    input. A share under one row draws none. A column named ``rank`` is replaced.
    """
    spark = scored.sparkSession
    own = [F.col(f"`{c}`") for c in scored.columns if c != "rank"]
    path = new_work_dir(spark, "scores")
    keys = ["high", "id", "place"]
    scored.select(F.struct(*own).alias("own"), F.coalesce(eligible, F.lit(False)).alias("eligible"), (-F.col("score")).alias("high"),
                  F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("id"),
                  F.monotonically_increasing_id().alias("place")).write.parquet(path)
    rows = spark.read.parquet(path)
    wanted = rows.filter("eligible").count() * percent // 100
    no_rank = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return rows.select("own.*", no_rank)
    drawn = F.col("eligible") & last_drawn(rows.filter("eligible"), keys, wanted)

    # Written once: the bounds of ranges come from a sample, and ranks must not change if a task is repeated.
    sorted_path = new_work_dir(spark, "ranks")
    (rows.filter(drawn).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select("own", F.monotonically_increasing_id().alias("place")).write.parquet(sorted_path))
    ranges = spark.read.parquet(sorted_path).withColumn("range", F.shiftright("place", PLACE_BITS))
    # One row a range, so a single task can add them up and all tasks can hold them.
    sizes = ranges.groupBy("range").count().select(
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit(2 ** PLACE_BITS - 1)) + 1
    return (ranges.join(F.broadcast(sizes), "range").select("own.*", rank.alias("rank"))
            .union(rows.filter(~drawn).select("own.*", no_rank)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             seed: int = 2024) -> DataFrame:
    """The drawn documents with their measures and ``rank``; those under ``min_words`` words are never drawn."""
    scored = importance_scores(docs, target, longest, seed)
    return rank_highest(scored, percent, F.col("n_words") >= min_words).filter("rank is not null")
