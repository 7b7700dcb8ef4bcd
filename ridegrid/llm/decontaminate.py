"""Benchmark items inside training documents, by MinHash containment search.

An item that is contained to a share ``t`` misses at most ``(1 - t) * n`` of
its ``n`` shingles. So of its shingles with the smallest hashes, one more than
that suffice: at least one of them is in every document that holds the item.
Items are partitioned by size, and each partition has its own sketch length,
which stays a few hashes for a short item however long the documents are.
Candidates are then verified by counting exactly the item's shingles they hold.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.joins import broadcast_if_small
from ridegrid.session import checkpoint_root

SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(df: DataFrame, key: str) -> DataFrame:
    """One row per position: ``key`` and the five words from there on."""
    words = df.select(key, _words(F.col("text")).alias("w")).filter(F.size("w") >= SHINGLE_WORDS)
    count = F.size("w") - (SHINGLE_WORDS - 1)
    shifted = [F.slice("w", i + 1, count) for i in range(SHINGLE_WORDS)]
    names = [f"w{i}" for i in range(SHINGLE_WORDS)]
    zipped = F.arrays_zip(*(s.alias(n) for s, n in zip(shifted, names)))
    return words.select(key, F.inline(zipped).alias(*names))


def _hashed() -> Column:
    return F.xxhash64(*(f"w{i}" for i in range(SHINGLE_WORDS)))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``item_shingles``, ``shared`` and ``containment`` of every leak.

    A leak is an item of which a document holds at least ``threshold`` of the
    distinct five-word shingles. Case and punctuation don't count. Null texts,
    and texts of fewer than five words on either side, match nothing. Rows that
    share an id count as one document or item with the shingles of all; other
    columns are ignored. Without documents or items there are no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    texts = (_shingles(items.filter("item_id is not null"), "item_id")
             .select("item_id", F.concat_ws(" ", *(f"w{i}" for i in range(SHINGLE_WORDS))).alias("shingle"),
                     _hashed().alias("hash")).distinct())
    sizes = texts.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes"),
                                         F.count("*").alias("item_shingles")).checkpoint()
    # Partition n holds items of 2^n to 2^(n+1) - 1 shingles; its sketch serves the largest of them.
    largest = F.pow(2.0, F.floor(F.log2("item_shingles")) + 1) - 1
    sketch = F.slice("hashes", 1, (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int"))
    sketches = sizes.select("item_id", F.explode(sketch).alias("hash")).checkpoint()

    positions = _shingles(docs, "doc_id")
    candidates = (positions.select("doc_id", _hashed().alias("hash")).join(broadcast_if_small(sketches), "hash")
                  .select("doc_id", "item_id").distinct().checkpoint())

    nominated = docs.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    held = (_shingles(nominated, "doc_id")
            .select("doc_id", F.concat_ws(" ", *(f"w{i}" for i in range(SHINGLE_WORDS))).alias("shingle"))
            .join(broadcast_if_small(texts), "shingle").select("doc_id", "item_id", "shingle").distinct()
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")))
    return (held.join(candidates, ["doc_id", "item_id"], "left_semi")
            .join(broadcast_if_small(sizes.select("item_id", "item_shingles")), "item_id")
            .withColumn("containment", F.col("shared") / F.col("item_shingles"))
            .filter(F.col("containment") >= threshold)
            .select("doc_id", "item_id", "item_shingles", "shared", "containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they were."""
    leaks = contained_items(docs, items, threshold).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
