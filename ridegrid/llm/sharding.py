"""A uniform shuffle into shards of exact size.

How many rows each part of the input sends to each shard is drawn first, from
the multivariate hypergeometric law that a full shuffle would follow. Then
every part permutes its rows and deals them out by those counts, and every
shard permutes what it got. The result is distributed like a permutation of the
whole table, though no row was compared with more than its own part and shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.session import checkpoint_root


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that part i sends to shard j; shard sizes differ by one at most."""
    total = sum(part_rows)
    free = np.array([total // shards + (j < total % shards) for j in range(shards)], np.int64)
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(part_rows), shards), np.int64)
    for i, rows in enumerate(part_rows):
        # Shard by shard, so that totals beyond numpy's limit for one call stay exact enough.
        left, others = rows, int(free.sum())
        for j in range(shards):
            others -= int(free[j])
            drawn = left if not others else _hypergeometric(random, int(free[j]), others, left)
            matrix[i, j] = drawn
            left -= drawn
        free -= matrix[i]
    return matrix


def _hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """A hypergeometric draw; above numpy's limit of 1e9 its normal approximation, within bounds."""
    if not good or not drawn:
        return 0
    if good + bad < 1_000_000_000:
        return int(random.hypergeometric(good, bad, drawn))
    share, total = good / (good + bad), good + bad
    spread = (drawn * share * (1 - share) * (total - drawn) / (total - 1)) ** 0.5
    return int(min(max(round(random.normal(drawn * share, spread)), 0, drawn - bad), good, drawn))


def _random(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 42, block_rows: int = 1_000_000) -> DataFrame:
    """The rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Every row gets a place of its own: nulls, empty texts and repeated rows are
    rows like any other. Shard sizes differ by one at most. An empty table gives
    no rows. Columns named ``shard`` or ``slot`` are replaced; others stay.
    ``block_rows`` bounds how many rows of a shard one task sorts.
    """
    checkpoint_root(df.sparkSession)
    own = [c for c in df.columns if c not in ("shard", "slot")]
    # Written once, so that a lost task finds every row in the same part and place again.
    rows = df.select(*(F.col(f"`{c}`") for c in own), F.spark_partition_id().alias("_part"),
                     F.monotonically_increasing_id().alias("_row")).checkpoint()
    parts = sorted(rows.groupBy("_part").count().collect())
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    bounds = df.sparkSession.createDataFrame(
        [(p[0], [int(x) for x in row]) for p, row in zip(parts, matrix.cumsum(axis=1))],
        "_part int, _bounds array<bigint>")

    order = Window.partitionBy("_part").orderBy(_random(seed, "_row"), "_row")
    dealt = (rows.withColumn("_rank", F.row_number().over(order)).join(bounds, "_part")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_rank")))))

    blocks = max(1, -(-sum(n for _, n in parts) // (shards * block_rows)))
    dealt = dealt.withColumn("_key", _random(seed + 1, "_row")).withColumn("_block", F.pmod("_key", F.lit(blocks)))
    sizes = dealt.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_block").orderBy("_key", "_row")
    return (dealt.withColumn("_place", F.row_number().over(within)).join(sizes, ["shard", "_block"])
            .select(*(F.col(f"`{c}`") for c in own), "shard",
                    (F.col("_before") + F.col("_place") - 1).alias("slot")))
