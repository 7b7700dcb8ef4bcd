"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``: those with the smallest hashes of ``key``.

    Rows whose hash is too large to be among them are left out first. So the one
    task that orders the rest gets little more than ``rows``, however many ``df`` has.
    """
    order = F.xxhash64(key)
    # Eight standard deviations more than needed on average.
    share = (rows + 8 * rows ** 0.5 + 64) / max(1, df.count())
    if share < 1:
        df = df.filter(order <= int(share * 2 ** 64) - 2 ** 63)
    return df.orderBy(order).limit(rows)
