"""SimHash near-duplicates, searched by meeting in the middle of the Hamming ball.

Two fingerprints at most ``r`` bits apart meet at a point half way between
them. So every fingerprint emits the points within half the radius, and those
that emit the same point are near each other:

* Points one bit away (65 with the fingerprint itself). Whoever shares one is
  at most 2 bits apart, so links to the smallest of a point are all valid and
  connect the whole group without its pairs. A point has 65 neighbours at most.
* An odd radius leaves one more bit between the two points. It lies in one of
  three blocks of the fingerprint, so the points are emitted again with one
  block blanked. Here a shared point only nominates a pair. Pairs already
  connected by the first step need no check; the rest are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import map_slices
from ridegrid.llm.components import components
from ridegrid.llm.joins import broadcast_if_small
from ridegrid.session import checkpoint_root

HASH_SEED = 42
# First bit and width of each block that the second search blanks.
BLOCKS = [(0, 21), (21, 21), (42, 22)]
# Each emits some 130 points, which a task groups in memory.
FINGERPRINTS_PER_TASK = 10_000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def _signed(bits: int) -> int:
    """An unsigned 64-bit pattern as Spark's bigint."""
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED)
                          for s in zip(*(words[i:] for i in range(shingle_words)))),
                         np.uint64, len(words) - shingle_words + 1)
    # Count each byte value in each of the eight places, then the bits they set.
    places = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``fingerprint`` (bigint with the 64 bits) of every document."""
    def rows(ids, versions, texts):
        return ((i, v, _signed(fingerprint(t, shingle_words))) for i, v, t in zip(ids, versions, texts))

    return map_slices(docs.select("doc_id", F.xxhash64("text"), "text"), rows,
                      "doc_id bigint, version bigint, fingerprint bigint")


def _points(fp: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.array(*(F.lit(_signed(m)) for m in masks)), lambda m: fp.bitwiseXOR(m)))


def _in_even_tasks(prints: DataFrame) -> DataFrame:
    return prints.repartition(prints.count() // FINGERPRINTS_PER_TASK + 1, "fp")


def _links_within_two(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at most 2 bits apart."""
    points = _in_even_tasks(prints).select("fp", _points(F.col("fp"), [0] + [1 << i for i in range(64)]).alias("point"))
    return (points.withColumn("low", F.min("fp").over(Window.partitionBy("point")))
            .filter("fp > low").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct())


def _blanked_points(prints: DataFrame) -> DataFrame:
    """Points one bit away outside a blanked block, which carries the block's number instead."""
    prints, parts = _in_even_tasks(prints), []
    for number, (first, width) in enumerate(BLOCKS, 1):
        block = ((1 << width) - 1) << first
        flips = [0] + [1 << i for i in range(64) if not block >> i & 1]
        rest = F.col("fp").bitwiseAND(F.lit(_signed(~block & (1 << 64) - 1)))
        parts.append(_points(rest, [m | number << first for m in flips]))
    rows = prints.select("fp", "part", parts[0].alias("point"))
    for part in parts[1:]:
        rows = rows.union(prints.select("fp", "part", part.alias("point")))
    return rows


def _links_at_three(prints: DataFrame) -> DataFrame:
    """Links at most 3 bits apart between fingerprints of different parts."""
    points = _blanked_points(prints)
    mixed = (points.groupBy("point").agg(F.min("part").alias("lo"), F.max("part").alias("hi"))
             .filter("lo < hi").select("point").checkpoint())
    met = points.join(broadcast_if_small(mixed), "point").checkpoint()
    other = met.select("point", F.col("fp").alias("b"), F.col("part").alias("other"))
    return (met.join(other, "point").filter("part < other")
            .select(F.col("fp").alias("a"), "b").distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 3))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits (2 or 3)
    are linked; ``component_id`` is the smallest ``doc_id`` reachable over
    links. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows and equal ``doc_id`` values each keep their row; other
    columns are ignored. No documents give no rows.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, with its columns as they were.

    The smallest ``doc_id`` of a group stays, null ones last. Of rows equal in
    ``doc_id`` and text one stays, of different texts with one ``doc_id`` each
    is judged by itself.
    """
    grouped = _grouped(docs, shingle_words, max_bits).select("doc_id", "version", "part").checkpoint()
    place = F.struct(F.isnull("doc_id"), "doc_id", "version")
    first = (grouped.groupBy("part").agg(F.min(place).alias("first"), F.count("*").alias("rows"))
             .filter("rows > 1").select("part", "first").checkpoint())
    judged = (grouped.join(broadcast_if_small(first), "part").groupBy("doc_id", "version")
              .agg(F.max(place == F.col("first")).alias("stays"), F.count("*").alias("rows"))
              .filter("rows > 1 or not stays").select("doc_id", "version", "stays").checkpoint())
    own = F.col("own")
    joined = docs.select(F.struct("*").alias("own")).join(
        broadcast_if_small(judged), own["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(own["text"]) == F.col("version")), "left")
    repeated = joined.filter("stays").dropDuplicates(["doc_id", "version"])
    return joined.filter("stays is null").union(repeated).select(*(own[c].alias(c) for c in docs.columns))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``fingerprints`` with ``component_id`` and ``part``, which tells groups apart whatever their ids."""
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3")
    checkpoint_root(docs.sparkSession)
    printed = fingerprints(docs, shingle_words).checkpoint()
    prints = printed.select(F.col("fingerprint").alias("fp")).distinct().checkpoint()
    links = _links_within_two(prints).checkpoint()
    if max_bits == 3:
        parts = components(links)
        parted = (prints.join(parts, prints.fp == parts.node, "left")
                  .select("fp", F.coalesce("component", "fp").alias("part")).checkpoint())
        links = links.union(_links_at_three(parted)).checkpoint()
    parts = components(links)
    smallest = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    smallest = (smallest.join(parts, smallest.fingerprint == parts.node, "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part")))
    groups = smallest.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = smallest.join(groups, "part").select("fingerprint", "component_id", "part")
    return printed.join(groups, "fingerprint")
