"""Joins with a table that is often, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With rows of some 32 bytes, a broadcast stays under 64 MB.
BROADCAST_ROWS = 2_000_000
# A broadcast stays in every executor's memory beyond its join, so it gets less where only narrow rows move without it.
NARROW_ROWS = 250_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; a larger one is joined by a shuffle.

    ``rows`` is its size in rows of 32 bytes, if that is known; else it is counted,
    so it should be a checkpoint.
    """
    return F.broadcast(df) if (df.count() if rows is None else rows) <= most else df
