"""Mixing sources to target weights.

Each source gets a share of the words by its weight, but no document is repeated
more than a set number of times. A source's documents are dealt at random into
about as many blocks as each has documents. Which output shard takes how many blocks of each
source is drawn down a binary tree of shards: at each node, a multivariate
hypergeometric draw splits the exact block quotas between the two halves. Shards
then take disjoint runs of each source's blocks and shuffle their rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import map_slices
from ridegrid.llm.joins import broadcast_if_small
from ridegrid.session import checkpoint_root, new_work_dir

# Every task holds one row a source.
MOST_SOURCES = 100_000


def share_words(sizes: list[int], weights: list[int], most_repeats: int) -> list[Fraction]:
    """Words to take from each source: all words, shared by weight, up to ``most_repeats`` times its size.

    What a source can't take is shared among the others, again by weight.
    """
    targets = [Fraction(0)] * len(sizes)
    left, open_ = Fraction(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= sizes[i] * most_repeats}
        for i in full or open_:
            targets[i] = Fraction(sizes[i] * most_repeats) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def source_targets(docs: DataFrame, weights: Iterable[int] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``source``, its ``source_size`` and ``source_rows``, and its ``target`` in words.

    ``docs`` has ``source`` and ``size`` (words). Sources take the ``weights`` in turn, in
    code point order, null last. Fails for more than ``MOST_SOURCES`` sources.
    """
    found = (docs.groupBy("source").agg(F.sum("size"), F.count_if(F.col("size") > 0))
             .orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect())
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    cycle = list(weights)
    targets = share_words([r[1] for r in found], [cycle[i % len(cycle)] for i in range(len(found))], most_repeats)
    return docs.sparkSession.createDataFrame(
        [(*r, float(t)) for r, t in zip(found, targets)],
        "source string, source_size bigint, source_rows bigint, target double")


def split_quotas(quotas: list[int], shards: int, shard: int, seed: int) -> tuple[list[int], list[int]]:
    """First block and number of blocks that ``shard`` takes of each source.

    Walks down the tree of shards. A node's draw depends on the seed and the node
    alone, so every shard sees the same splits, and all blocks are given out.
    """
    def room(first: int, last: int) -> int:
        return (last - first) * (total // shards) + min(last, total % shards) - min(first, total % shards)

    total, low, high = sum(quotas), 0, shards
    start, here = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(here, room(low, middle), method="marginals")
        if shard < middle:
            here, high = left, middle
        else:
            start, here, low = start + left, here - left, middle
    return start.tolist(), here.tolist()


def mix_sources(docs: DataFrame, targets: DataFrame, shards: int = 40, seed: int = 42) -> DataFrame:
    """The mix: one row for each time that a document is taken.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); ``targets`` comes from
    ``source_targets``. All own columns stay, with ``copy`` (0 for the first time),
    ``words_taken``, ``shard`` and ``slot`` (gapless from 0 in each shard) replaced or added. Every source gives its target,
    rounded to a word: the last document taken may be taken in part, from its start. Documents
    without words are left out. Repeated rows count as documents of their own,
    null ids and sources are values like others, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    added = ("copy", "words_taken", "shard", "slot")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    sources = spark.createDataFrame(
        # A source of n documents has about sqrt(n) blocks, so neither blocks nor their number get large.
        [(i, r["source"], isqrt(r["source_rows"]) + 1, *divmod(round(r["target"]), max(1, r["source_size"])))
         for i, r in enumerate(targets.collect())],
        "number int, name string, n_blocks bigint, rounds bigint, rest bigint")
    path = new_work_dir(spark, "mix")
    (docs.filter("size > 0")
     .select(F.struct(*own).alias("own"), "source", F.col("size").cast("bigint").alias("size"),
             F.xxhash64(F.lit(seed), "doc_id", "size").alias("key"), F.monotonically_increasing_id().alias("row"))
     .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
     .select("own", "number", "rounds", "rest", "size", "key", "row", F.expr("pmod(key, n_blocks)").alias("block"))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    in_order = Window.partitionBy("number").orderBy("block")
    blocks = (rows.groupBy("number", "block").agg(F.sum("size").alias("words"), F.first("rounds").alias("rounds"),
                                                  F.first("rest").alias("rest"))
              .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
              .withColumn("place", F.row_number().over(in_order) - 1)
              .withColumn("times", F.col("rounds") + (F.col("before") < F.col("rest")).cast("int")).checkpoint())
    quotas = {r[0]: r[1:] for r in blocks.groupBy("number").agg(F.sum("times"), F.count("*")).collect()}
    numbers = sorted(quotas)
    block_quotas, n_blocks = [quotas[n][0] for n in numbers], {n: quotas[n][1] for n in numbers}

    def leaves(chosen: list[int]) -> Iterator[tuple]:
        for shard in chosen:
            for number, start, count in zip(numbers, *split_quotas(block_quotas, shards, shard, seed)):
                for taken in range(start, start + count):
                    copy, place = divmod(taken, n_blocks[number])
                    yield number, place, copy, shard

    given = map_slices(spark.range(shards), leaves, "number int, place int, copy int, shard int")
    dealt = given.join(blocks, ["number", "place"]).select("number", "block", "copy", "shard", "before", "words").checkpoint()

    # The one block of a source in which the last, partial round ends is taken document by document.
    last = blocks.filter("before < rest and before + words > rest").select("number", "block", "before")
    so_far = Window.partitionBy("number", "block").orderBy("key", "row")
    ends = (rows.join(F.broadcast(last), ["number", "block"])
            .select("row", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.sum("size").over(so_far)
                                                        + F.col("size"))).alias("part")).checkpoint())
    taken = (rows.join(broadcast_if_small(dealt), ["number", "block"]).join(broadcast_if_small(ends), "row", "left")
             .withColumn("words_taken", F.when(F.col("copy") < F.col("rounds"), F.col("size"))
                         .otherwise(F.coalesce("part", "size"))).filter("words_taken > 0"))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 1), "key", "row", "copy"), "row", "copy")
    return taken.select("own.*", "copy", "words_taken", "shard", (F.row_number().over(shuffled) - 1).cast("bigint").alias("slot"))
