"""Keyed merge of new rows into a stored table, without a MERGE statement.

Stored and new rows are tagged (0 and 1), unioned and grouped on the key,
one shuffle with map-side combining:

* replaced columns take the value of the new row whenever the key is in
  the new rows, even a null (``max_by`` on the tag);
* kept columns take the stored value when the key is stored, otherwise the
  inserted value (``min_by`` on the tag);
* keys only in the new rows are inserted. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = "_from_new"


def keyed_merge(stored: DataFrame, new: DataFrame, keys: list[str], replace: list[str],
                columns: list[str], insert_values: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``new`` into ``stored`` on ``keys``.

    ``replace`` columns take the new value for every key present in ``new``;
    all other non-key columns keep the stored value. A key only in ``new`` is
    inserted with its new values, or ``insert_values[col]`` where given.
    """
    insert_values = insert_values or {}
    types = {f.name: f.dataType for f in stored.schema.fields}
    old = stored.select(*[F.col(c) for c in columns], F.lit(0).alias(_TAG))
    fresh = new.select(*[
        (insert_values[c] if c in insert_values and c not in replace
         else F.col(c) if c in new.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in columns], F.lit(1).alias(_TAG))
    tag = F.col(_TAG)
    aggs = []
    for c in columns:
        if c in keys:
            continue
        pick = F.max_by(c, tag) if c in replace else F.min_by(c, tag)
        aggs.append(pick.alias(c))
    return old.unionByName(fresh).groupBy(*keys).agg(*aggs).select(*columns)
