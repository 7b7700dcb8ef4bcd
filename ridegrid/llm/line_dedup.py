"""Removal of lines repeated across documents, up to a few changed words.

Equal lines are grouped by a 128-bit digest. Lines that differ in one word
(changed, added or dropped) are found by their deletion neighbourhood: every
line emits itself without each of its words, and near lines emit an equal
variant. Half of a line is untouched by a single change, so only lines that
share a half with another line emit variants, without a word of the other half;
no near pair is lost by that.

Within a group of lines that agree but for the word at one place, all are near
each other. Each then looks at the earliest alone, so no pairs are listed.

Longer lines may differ in one word of five. They are found by an unbroken run
of words that both have: of every ``RUN_WORDS`` words in a row, the passage of
``PASSAGE_WORDS`` with the least hash is a key, so lines with such a run share a
key. Of equal lines only the first is looked at, and each is compared with the first line
that has the key, so a passage that many lines quote costs no more than others. The
edit distance of the whole lines decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import ne

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import map_slices
from ridegrid.llm.joins import NARROW_ROWS, broadcast_if_small
from ridegrid.session import checkpoint_root

MIN_WORDS = 3
MIN_WORDS_NEAR = 8
# One word in so many may differ between near lines that share a run of RUN_WORDS words.
WORDS_PER_EDIT = 5
RUN_WORDS = 20
PASSAGE_WORDS = 6

# A Mersenne prime and a base of no special form, for hashes from which a word can be taken out.
PRIME = (1 << 61) - 1
BASE = 0x1B873593CC9E2D51 % PRIME
BASE_INVERSE = pow(BASE, -1, PRIME)
# An odd number, for hashes modulo 2**64 of runs within a longer row.
RUN_BASE = 0x9E3779B97F4A7C15

LINES_SCHEMA = ("doc_id bigint, version bigint, line_no int, digest binary, beside int, "
                "half1 bigint, half2 bigint, half3 bigint, half4 bigint, passages array<bigint>")
PLACE = ["doc_id", "version", "line_no"]
PLACE_TYPE = "struct<doc_id: bigint, version: bigint, line_no: int>"


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of ``values``; equal runs have the same, wherever they start."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(values) + 1, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(RUN_BASE)[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(RUN_BASE, -1, 1 << 64))[starts]


def word_hashes(lines: list[str]) -> np.ndarray:
    """A hash of each word of lines that have one space between words."""
    text = " ".join(lines).encode()
    codes = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(codes == ord(" ")), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    # Equal words are found as numbers, so that each is taken from the text and hashed once.
    _, first, which = np.unique(run_hashes(codes, starts, ends), return_index=True, return_inverse=True)
    distinct = (text[start:end] for start, end in zip(starts[first].tolist(), ends[first].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(first))[which]


def halves(hashes: np.ndarray, counts: np.ndarray) -> list[list[int | None]]:
    """Keys of each line's first and last half, such that any near line shares one.

    ``hashes`` are those of all lines' words, ``counts`` the lines' numbers of words.
    A half is measured by the shorter line of a pair, which may be this one or
    one a word shorter, so both measures count.
    """
    ends = np.cumsum(counts)
    own, shorter = np.maximum(counts - 1, 0) // 2, np.maximum(counts - 2, 0) // 2
    keep = np.stack([own, own, shorter, shorter])
    start = np.stack([ends - counts, ends - own, ends - counts, ends - shorter])
    side = np.array([[0], [1], [0], [1]])
    keys = (run_hashes(hashes, start, start + keep) * np.uint64(RUN_BASE) + (2 * keep + side).astype(np.uint64)).view(np.int64)
    # Both measures are the same in lines with an even number of words.
    return [[None] * 4 if n < MIN_WORDS_NEAR else [*of_line] if n % 2 else [*of_line[:2], None, None]
            for n, of_line in zip(counts.tolist(), keys.T.tolist())]


def variants(words: list[str], front: bool = False, back: bool = False) -> Iterator[tuple[int, int]]:
    """(place, key) of the line without the word at each place; the whole line at place -1.

    If only the ``front`` or ``back`` half is shared, places in it are left out.
    """
    hashes = [xxhash.xxh64_intdigest(w) % PRIME for w in words]
    terms, power = [], 1
    for h in hashes:
        terms.append((h + 1) * power % PRIME)
        power = power * BASE % PRIME
    total = sum(terms) % PRIME
    yield -1, total
    before, half = 0, (len(words) - 2) // 2
    first, last = half if front and not back else 0, len(words) - (half if back and not front else 0)
    for place, term in enumerate(terms):
        if first <= place < last:
            yield place, (before + (total - before - term) * BASE_INVERSE) % PRIME
        before += term


def within_one_word(x: list[str], y: list[str]) -> bool:
    """Whether the lines' words are at edit distance 0 or 1."""
    if abs(len(x) - len(y)) > 1:
        return False
    i = 0
    while i < min(len(x), len(y)) and x[i] == y[i]:
        i += 1
    return x[i + (len(x) >= len(y)):] == y[i + (len(y) >= len(x)):]


def word_distance(a: list[str], b: list[str]) -> int:
    """Edit distance in words, a column of the table at a time as the bits of two numbers."""
    if not a or not b:
        return max(len(a), len(b))
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (every & ~(across | up)), up & across
        distance += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & every, less << 1 & every
        equal |= down
        up, down = less | (every & ~(equal | more)), more & equal
    return distance


def are_near(a: str, b: str) -> bool:
    """Whether one word differs or, in lines of ``RUN_WORDS``, at most one in ``WORDS_PER_EDIT``."""
    x, y = a.split(), b.split()
    shorter, longer = sorted((len(x), len(y)))
    if shorter < RUN_WORDS:
        return within_one_word(x, y)
    most = longer // WORDS_PER_EDIT
    # Equal words at both ends cost no edit.
    start, end = 0, 0
    while start < shorter and x[start] == y[start]:
        start += 1
    while end < shorter - start and x[-1 - end] == y[-1 - end]:
        end += 1
    x, y, longer = x[start:len(x) - end], y[start:len(y) - end], longer - start - end
    # Changing word by word is one way to edit, so this is never below the distance.
    if sum(map(ne, x, y)) + abs(len(x) - len(y)) <= most:
        return True
    # Words that one line has more often than the other each cost an edit; counting them is quicker.
    return longer - sum((Counter(x) & Counter(y)).values()) <= most and word_distance(x, y) <= most


def passages(hashes: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    """Keys of the chosen passages of each line; none for lines under ``RUN_WORDS`` words."""
    if len(hashes) < RUN_WORDS:
        return [[] for _ in counts]
    line_of = np.repeat(np.arange(len(counts)), counts)
    count = len(hashes) - PASSAGE_WORDS + 1
    keys = np.zeros(count, np.uint64)
    for i in range(PASSAGE_WORDS):
        keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    runs = len(hashes) - RUN_WORDS + 1
    least = np.lib.stride_tricks.sliding_window_view(keys, RUN_WORDS - PASSAGE_WORDS + 1).argmin(axis=1) + np.arange(runs)
    chosen = np.unique(least[line_of[:runs] == line_of[RUN_WORDS - 1:]])
    found = keys[chosen].view(np.int64).tolist()
    ends = np.searchsorted(line_of[chosen], np.arange(len(counts) + 1)).tolist()
    return [found[start:end] for start, end in zip(ends, ends[1:])]


def _lines(ids: list, versions: list, texts: list) -> Iterator[tuple]:
    rows, lines, counts = [], [], []
    for doc_id, version, text in zip(ids, versions, texts):
        of_text = [line.split() for line in text.split("\n")]
        full = sum(len(words) >= MIN_WORDS for words in of_text)
        for line_no, words in enumerate(of_text):
            # Short lines only matter beside others, whose number they carry.
            if len(words) >= MIN_WORDS or (words and full):
                lines.append(" ".join(words))
                counts.append(len(words))
                rows.append((doc_id, version, line_no, xxhash.xxh3_128_digest(lines[-1]),
                             full if len(words) < MIN_WORDS else None))
    if not rows:
        return
    hashes, counts = word_hashes(lines), np.array(counts)
    yield from ((*row, *half, keys or None) for row, half, keys in zip(rows, halves(hashes, counts), passages(hashes, counts)))


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``place`` and ``other`` of the pairs, a checkpoint, with the ``line`` at ``place``."""
    wanted = pairs.groupBy("place.doc_id", "place.version").agg(
        F.collect_list(F.struct("place.line_no", "other")).alias("wanted"))

    def rows(ids, versions, chosen, texts):
        for doc_id, version, of_doc, text in zip(ids, versions, chosen, texts):
            lines = text.split("\n")
            yield from (((doc_id, version, w["line_no"]), w["other"], lines[w["line_no"]]) for w in of_doc)

    return map_slices(
        docs.join(broadcast_if_small(wanted, 2 * pairs.count()), ["doc_id", "version"])
        .select("doc_id", "version", "wanted", "text"), rows,
        f"place {PLACE_TYPE}, other {PLACE_TYPE}, line string")


def _line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``place`` and ``line`` of distinct places, a checkpoint."""
    alone = places.select("place", F.lit(None).cast(PLACE_TYPE).alias("other"))
    # Rows that repeat a document repeat its lines.
    return _texts(docs, alone).select("place", "line").dropDuplicates(["place"])


def _near_lines(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``first``, the places of pairs whose line is near to the ``other``."""
    pairs = pairs.distinct().checkpoint()
    others = _line_texts(docs, pairs.select(F.col("other").alias("place")).distinct().checkpoint()).select(
        F.col("place").alias("other"), F.col("line").alias("other_line")).checkpoint()
    rows = (others.agg(F.sum(F.octet_length("other_line") + 32)).first()[0] or 0) // 32

    def verify(places, ours, theirs):
        return ((p,) for p, a, b in zip(places, ours, theirs) if are_near(a, b))

    ours = _texts(docs, pairs)
    # The lines move once in any case; else they would be taken from texts and compared in one task,
    # by two Python workers at once. Many others move too, as they would fill each executor's memory.
    if rows <= NARROW_ROWS:
        ours = ours.repartition("place")
    both = ours.join(broadcast_if_small(others, rows, NARROW_ROWS), "other")
    return map_slices(both.select("place", "line", "other_line"), verify, f"first {PLACE_TYPE}").distinct()


def _near_copies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``place`` and earlier ``other`` of distinct lines that may be one word apart."""
    halves_of_line = F.posexplode(F.array("half1", "half2", "half3", "half4")).alias("side", "half")
    keyed = distinct.select("first", halves_of_line).filter("half is not null")
    shared = keyed.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    places = keyed.join(shared, "half").groupBy(F.col("first").alias("place")).agg(
        F.max(F.col("side") % 2 == 0).alias("front"), F.max(F.col("side") % 2 == 1).alias("back")).checkpoint()
    # Numbered in the order of their places, as numbers take less room in the many variants.
    lines = (_line_texts(docs, places).join(broadcast_if_small(places, most=NARROW_ROWS), "place")
             .repartitionByRange("place").sortWithinPartitions("place")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())

    def emit(ids, fronts, backs, texts):
        for number, front, back, text in zip(ids, fronts, backs, texts):
            words = text.split()
            for at, variant in variants(words, front, back):
                yield variant, len(words), at, number

    emitted = map_slices(lines.select("id", "front", "back", "line"), emit,
                         "variant bigint, words int, at int, id bigint").checkpoint()
    dropped = emitted.filter("at >= 0")
    # Lines equal but for the word at one place: each against the earliest.
    same_place = ["variant", "words", "at"]
    earliest = dropped.groupBy(*same_place).agg(F.min("id").alias("other"), F.count("*").alias("n"))
    changed = dropped.join(earliest.filter("n > 1").drop("n"), same_place).filter("id > other").select("id", "other")
    # A line and those with one word more.
    whole = emitted.filter("at = -1").select("variant", F.col("id").alias("other"))
    longer = dropped.join(broadcast_if_small(whole, lines.count()), "variant").select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other"))
    ids = changed.union(longer).filter("id <> other").distinct()
    places = lines.select("id", "place")
    return ids.join(places, "id").join(places.toDF("other", "other_place"), "other").select(
        "place", F.col("other_place").alias("other"))


def _lines_with_a_passage(distinct: DataFrame) -> DataFrame:
    """``place`` of long distinct lines and ``other``, the first line that has one of their passages."""
    keyed = distinct.select(F.col("first").alias("place"), F.explode("passages").alias("key"))
    # Most passages occur once and leave here, by a count that is combined before it moves.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key").checkpoint()
    n_keys = shared.count()
    shared = keyed.join(broadcast_if_small(shared, n_keys), "key").checkpoint()
    first = shared.groupBy("key").agg(F.min("place").alias("other"))
    return (shared.join(broadcast_if_small(first, n_keys, NARROW_ROWS), "key")
            .filter("place > other").select("place", "other"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``repeated`` line numbers of each document with any."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).filter("doc_id is not null and text is not null")
    lines = map_slices(docs.select("doc_id", "version", "text"), _lines, LINES_SCHEMA, slice_rows=128).checkpoint()
    distinct = lines.groupBy("digest").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"),
        *(F.max(f"half{i}").alias(f"half{i}") for i in range(1, 5)), F.first("passages").alias("passages")).checkpoint()
    near = _near_lines(docs, _near_copies(docs, distinct).union(_lines_with_a_passage(distinct)))
    near = near.withColumn("near", F.lit(True)).checkpoint()
    judged = (distinct.select("digest", "first", "copies").join(broadcast_if_small(near), "first", "left")
              .filter("copies > 1 or near").select("digest", "first", F.coalesce("near", F.lit(False)).alias("near")).checkpoint())
    repeated = (lines.select("digest", *PLACE, "beside").join(broadcast_if_small(judged), "digest")
                .filter(F.col("near") | (F.struct(*PLACE) != F.col("first"))).select(*PLACE, "beside"))
    full, short = (F.collect_set(F.when(which, F.col("line_no"))) for which in (F.isnull("beside"), F.isnotnull("beside")))
    return (repeated.groupBy("doc_id", "version").agg(full.alias("full"), short.alias("short"), F.max("beside").alias("beside"))
            .select("doc_id", "version", F.when(F.size("full") == F.col("beside"), F.concat("full", "short"))
                    .otherwise(F.col("full")).alias("repeated"))
            .filter(F.size("repeated") > 0).checkpoint())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat an earlier one, with ``lines_dropped``.

    A line is dropped if an equal or near one comes before it in the order of
    ``doc_id`` and line number; the earliest stays. Near lines are a single word
    apart, or differ in at most one word of ``WORDS_PER_EDIT``. The latter are
    sure to be found if they have ``RUN_WORDS`` unchanged words in a row that no
    other line has. White
    space within a line doesn't count. Lines under ``MIN_WORDS`` words
    go only if an equal one comes before and all longer lines of their document
    go too, so that nothing is left of a copy. Those under ``MIN_WORDS_NEAR`` words are dropped for equal lines
    only. Null and empty texts and rows without a ``doc_id`` come back
    unchanged; rows equal in ``doc_id`` and text are the same document and
    treated alike. All other columns stay as they are. ``lines_dropped`` is
    null-free; a document can end up with an empty text.
    """
    found = repeated_lines(docs)
    numbers = found.agg(F.sum(F.size("repeated"))).first()[0] or 0
    own = F.col("own")
    joined = docs.select(F.struct("*").alias("own")).join(
        broadcast_if_small(found, numbers), (own["doc_id"] == F.col("doc_id")) & (F.xxhash64(own["text"]) == F.col("version")), "left")

    def without_repeated(lines):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As the element of an array, the lines are split once and not again for each that is kept.
    split_once = F.array(F.split(own["text"], "\n", -1))
    text = F.when(F.col("repeated").isNull(), own["text"]).otherwise(F.get(F.transform(split_once, without_repeated), F.lit(0)))
    return joined.select(*((text if c == "text" else own[c]).alias(c) for c in docs.columns if c != "lines_dropped"),
                         F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated")).alias("lines_dropped"))
