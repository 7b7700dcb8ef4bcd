"""How much the sources of a language differ in the words they use.

A term's smoothed share in a source is compared with its share in another source,
or in the whole language, by a chi-squared-like distance in whole numbers.

Comparing all sources over all terms would take (sources squared) x terms steps.
But most terms are missing in most sources, and a source has one share for all
its missing terms. So a pair's distance starts as if all terms were missing, and
is corrected for those that are not. Terms become rows of (source, count) in
the order of sources. The rows form a frequent-pattern tree: rows that begin alike
share a path, with the number of rows on it. A pair of counts on a path is then
corrected once for all terms below it.

Tasks take ranges of the sorted rows, so that rows with a common path meet.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import column_slices, map_slices
from ridegrid.llm.joins import broadcast_if_small
from ridegrid.llm.words import LETTERS, split_words
from ridegrid.session import new_work_dir

SCALE = 1_000_000_000
# A source's number and a term's share in it are one number on a tree's path.
SOURCE = 1 << 31
# A task sends its counts on when it holds so many.
MOST_COUNTS = 500_000


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of ``SCALE``, never 0; null without terms."""
    whole = F.nullif(total + 2 * terms, F.lit(0))
    near, far = (F.call_function("div", (c + 2) * SCALE, whole) for c in (count, count.cast("decimal(25,0)")))
    return F.when(count < 9_000_000_000, near).otherwise(far) + 1


def _distance(p: str, q: str) -> Column:
    difference = F.col(p) - F.col(q)
    return F.call_function("div", difference * difference, F.col(p) + F.col(q))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` (never null), ``term``, and ``n`` occurrences in ``n_docs`` documents, in parts to be added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, documents) in groups.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(words)), pa.repeat(source, len(words)), pa.array(words, pa.binary()),
                     pa.array(words.values(), pa.int64()), pa.array(map(documents.__getitem__, words), pa.int64())],
                    names=["lang", "source", "term", "n", "n_docs"])
            groups.clear()

        for langs, sources, texts in column_slices(batches):
            for lang, source, text in zip(langs, sources, texts):
                found = split_words(text, LETTERS)
                words, documents = groups[lang, source]
                words.update(found)
                documents.update(set(found))
            if sum(len(words) for words, _ in groups.values()) > MOST_COUNTS:
                yield from held()
        yield from held()

    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary"))
    return named.mapInArrow(run, "lang string, source string, term binary, n bigint, n_docs bigint")


class TermTree:
    """Frequent-pattern tree of paths, each with its number of terms, inserted in sorted order.

    A path has ``SOURCE`` * source + share for each source that has the term.
    """

    def __init__(self, rows: list[tuple[list[int], int]]):
        parents, items, terms = [], [], []
        nodes: list[int] = []
        last: list[int] = []
        for path, n in rows:
            same = 0
            for a, b in zip(path, last):
                if a != b:
                    break
                same += 1
            del nodes[same:]
            for item in path[same:]:
                parents.append(nodes[-1] if nodes else -1)
                nodes.append(len(items))
                items.append(item)
                terms.append(0)
            terms[nodes[-1]] += n
            last = path
        # Children come after their parents, so one way back adds up the terms below each node.
        for node in range(len(parents) - 1, -1, -1):
            if parents[node] >= 0:
                terms[parents[node]] += terms[node]
        self.parents, self.items, self.terms = (np.array(column, np.int64) for column in (parents, items, terms))
        self.sources, self.shares = np.divmod(self.items, SOURCE)

    def corrections(self, absent: np.ndarray) -> np.ndarray:
        """Matrix of what the terms add to each pair's distance; ``absent`` has each source's share for missing terms."""
        def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) ** 2 // (p + q)

        found = np.zeros((len(absent), len(absent)), np.int64)
        # Terms that one source has, as if all others lacked them.
        items, of_node = np.unique(self.items, return_inverse=True)
        times = np.zeros(len(items), np.int64)
        np.add.at(times, of_node, self.terms)
        sources, shares = np.divmod(items, SOURCE)
        alone = apart(shares[:, None], absent) - apart(absent[sources][:, None], absent)
        np.add.at(found, sources, times[:, None] * alone)
        # Each node with its parent, then with the parent's parent, and so on.
        nodes, above = np.arange(len(self.parents)), self.parents
        while (inside := above >= 0).any():
            nodes, above = nodes[inside], above[inside]
            a, b, p, q = self.sources[nodes], self.sources[above], self.shares[nodes], self.shares[above]
            both = apart(p, q) - apart(p, absent[b]) - apart(absent[a], q) + apart(absent[a], absent[b])
            np.add.at(found, (a, b), self.terms[nodes] * both)
            above = self.parents[above]
        found += found.T
        np.fill_diagonal(found, 0)
        return found


def _pair_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``."""
    absent: dict[str, list[int]] = defaultdict(list)
    # One row a source; the result has one for each pair of them.
    for lang, share in groups.filter("n_terms > 0").orderBy("lang", "number").select("lang", "absent").collect():
        absent[lang].append(share)

    def run(langs: list[str], paths: list[list[int]], numbers: list[int]) -> Iterator[tuple]:
        for lang, rows in groupby(zip(langs, paths, numbers), key=itemgetter(0)):
            found = TermTree([row[1:] for row in rows]).corrections(np.array(absent[lang], np.int64))
            for a, b in zip(*np.nonzero(found)):
                yield lang, int(a), int(b), int(found[a, b])

    path = F.sort_array(F.collect_list(F.col("number") * F.lit(SOURCE) + F.col("p"))).alias("path")
    corrections = (map_slices(kept.groupBy("lang", "term").agg(path).groupBy("lang", "path").agg(F.count("*").alias("n_terms"))
                              .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"),
                              run, "lang string, number int, other int, value bigint", slice_rows=8192)
                   .groupBy("lang", "number", "other").agg(F.sum("value").alias("correction")))
    other = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    start = F.when(F.col("n_terms") > 0, F.col("n_terms") * _distance("absent", "other_absent")).otherwise(0)
    return (groups.join(other, "lang").filter("number <> other").join(corrections, ["lang", "number", "other"], "left")
            .select("lang", "source", "item", (start + F.coalesce("correction", F.lit(0))).alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    Terms are runs of letters, with only A-Z lower-cased; those in fewer than ``min_docs``
    documents of the language are left out. Part ``pair`` has the distance to each other source of the
    language (0 without terms), part ``term`` the ``top`` terms that a source uses more than
    its language does. ``rank`` counts from 1 in each part, largest ``value`` first, then by ``item``.
    Null texts, languages and sources count as empty ones, repeated rows count each, very long texts are read
    whole, other columns are ignored, and no documents give no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "terms")
    term_counts(docs).write.parquet(path)
    counts = spark.read.parquet(path)
    # Most terms are rare and leave here, before their parts are added up.
    common = (counts.groupBy("term", "lang").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("lang_docs"))
              .filter(F.col("lang_docs") >= min_docs).drop("lang_docs").checkpoint())
    terms = (counts.join(broadcast_if_small(common), ["term", "lang"]).groupBy("term", "lang", "source", "lang_n")
             .agg(F.sum("n").alias("n")).checkpoint())
    of_lang = common.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = (docs.select(*names).distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(of_lang, "lang", "left").fillna({"total": 0, "lang_total": 0, "n_terms": 0})
              .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
              .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("n_terms"))).checkpoint())

    kept = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")).checkpoint()
    columns = ["lang", "source", "part", "item", "value"]
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = _pair_distances(kept, groups).withColumn("part", F.lit("pair"))
    marking = kept.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                          _distance("p", "q").alias("value"))
    return pairs.select(*columns, ranks).union(marking.select(*columns, ranks).filter(F.col("rank") <= top))
