"""Secrets in text: known forms, and strings that pass for random.

Known forms (assignments to secret names, access keys, long hex runs) are found
by pattern. Other runs of 20 or more key characters are put to three tests of
randomness over the alphabet of their encoding: uniform use of the symbols,
runs above and below the middle symbol, and correlation of neighbours. A run
whose combined p-value is rejected is text or an identifier and is let go. The
rejection level is set for each length class by the Benjamini-Hochberg rule, so
that real secrets are at most a set share of what is let go, though short
strings have weaker tests than long ones. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.session import checkpoint_root

# Kinds in the order in which equal starts are listed: pattern, the group whose length counts, least length.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    # Shorter runs can't reach the least length, so the pattern need not stop at them.
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
KINDS = [*KNOWN_FORMS, "random"]
SPAN = "struct<start: bigint, rank: int, end: bigint>"

# Vowels first and the commonest consonants last. Words alternate between the two, which the
# tests of runs and of neighbours then see, while random letters stay random in any order.
LETTERS = "aeiouyqjxzkvwpgbfmcdhlstrn"

# Alphabets in the order in which encodings are tried.
ENCODINGS = [
    ("^[0-9]+$", "0123456789"),
    ("^[a-z]+$", LETTERS),
    ("^[A-Z]+$", LETTERS.upper()),
    ("^[A-Za-z]+$", "".join(c + c.upper() for c in LETTERS)),
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
]
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

FALSE_DISCOVERY = 0.05
# Matches are added up in blocks, as each step copies what was found so far.
BLOCK = 128
# p-values are counted in steps of a tenth of a decimal order, down to 1e-12.
P_STEPS, P_LAST = 10, 120


def _positions(text: Column, pattern: str, group: int) -> Column:
    """start, end, matched text and length of the counted group of every match."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    before = F.split(text, pattern, -1)
    matches = F.arrays_zip(F.transform(F.slice(before, 1, F.size(whole)), F.length).alias("gap"),
                           whole.alias("hit"), F.transform(counted, F.length).alias("counted"))
    none = F.array().cast("array<struct<start: bigint, end: bigint, hit: string, counted: int>>")

    def step(state, m):
        begin = state["at"] + m["gap"]
        end = begin + F.length(m["hit"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(
            begin.alias("start"), end.alias("end"), m["hit"].alias("hit"), m["counted"].alias("counted"))).alias("found"))

    def block(s, number):
        return F.slice(s["matches"], number * BLOCK + 1, F.lit(BLOCK))

    def begins(s):
        """Where each block begins in the text."""
        lengths = F.transform(s["numbers"], lambda i: F.aggregate(
            block(s, i), F.lit(0).cast("bigint"), lambda n, m: n + m["gap"] + F.length(m["hit"])))
        return F.aggregate(lengths, F.array(F.lit(0).cast("bigint")), lambda at, n: F.array_append(at, F.element_at(at, -1) + n))

    def located(s):
        return F.flatten(F.transform(F.arrays_zip(s["numbers"].alias("number"), F.slice(begins(s), 1, F.size(s["numbers"])).alias("at")),
                                     lambda b: F.aggregate(block(s, b["number"]), F.struct(b["at"], none.alias("found")), step,
                                                           lambda state: state["found"])))

    numbers = F.sequence(F.lit(0), F.call_function("div", F.size(whole), F.lit(BLOCK)).cast("int"))
    # A one-element array lets the steps refer to the matches without searching again.
    once = F.array(F.struct(matches.alias("matches"), numbers.alias("numbers")))
    return F.get(F.transform(once, located), F.lit(0))


def known_spans(text: Column) -> Column:
    """Spans of all known forms, by start, then kind."""
    found = []
    for rank, (pattern, group, least) in enumerate(KNOWN_FORMS.values()):
        spans = F.transform(F.filter(_positions(text, pattern, group), lambda m: m["counted"] >= least),
                            lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"]))
        found.append(F.when(text.rlike(pattern), spans.cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def _normal_tail(z: Column) -> Column:
    """P(Z > z) by the logistic approximation, good to 0.0002 and to the order of magnitude far out."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(hit: Column) -> Column:
    """Combined p-value of the battery under uniform random symbols."""
    alphabet = F.lit(BASE64)
    for pattern, symbols in reversed(ENCODINGS):
        alphabet = F.when(hit.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    code = F.translate(F.rtrim(hit, F.lit("=")), "-_", "+/")

    def tests(s):
        # Symbol numbers 0 to k - 1; characters outside the alphabet count as its last symbol.
        values, k = s["values"], s["k"].cast("double")
        n = F.size(values).cast("double")
        squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda a, v: a + F.pow(
            F.size(F.filter(values, lambda w: w == v)).cast("double"), F.lit(2.0)))
        chi, df = squares * k / n - n, k - 1
        uniform = _normal_tail((F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        middle = (k - 1) / 2
        pairs = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        runs = 2 * _normal_tail(F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        products = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle))
        serial = 2 * _normal_tail(F.abs(products / ((k * k - 1) / 12)) / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    # One-element arrays let each step refer to the one before without computing it again.
    known = F.array(F.struct(code.alias("code"), alphabet.alias("alphabet")))
    numbered = F.transform(known, lambda s: F.struct(
        F.transform(F.split(s["code"], ""), lambda c: F.pmod(F.instr(s["alphabet"], c) - 1, F.length(s["alphabet"]))).alias("values"),
        F.length(s["alphabet"]).alias("k")))
    return F.get(F.transform(numbered, tests), F.lit(0))


def _candidates(text: Column) -> Column:
    """Runs of key characters, each with its p-value."""
    tested = F.transform(_positions(text, CANDIDATE, 1), lambda m: F.struct(m["start"], m["end"], randomness(m["hit"]).alias("p")))
    kind = "array<struct<start: bigint, end: bigint, p: double>>"
    return F.when(text.rlike(CANDIDATE), tested.cast(kind)).otherwise(F.array().cast(kind))


def _length_class(start: Column, end: Column) -> Column:
    """0 for 20 to 31 characters, then one more for each doubling, up to 7."""
    return F.least(F.greatest(F.floor(F.log2((end - start).cast("double"))) - 4, F.lit(0)), F.lit(7)).cast("int")


def _p_step(p: Column) -> Column:
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * P_STEPS), F.lit(P_LAST)).cast("int")


def rejection_steps(found: DataFrame) -> dict[int, int]:
    """Per length class, the first p-value step that is rejected as not random.

    Reads a table of at most 8 x 121 counts, whatever the number of candidates.
    """
    counts = (found.select(F.explode("candidates").alias("c"))
              .groupBy(_length_class(F.col("c.start"), F.col("c.end")).alias("length_class"),
                       _p_step(F.col("c.p")).alias("step")).count().collect())
    steps = {}
    for length_class in {r["length_class"] for r in counts}:
        by_step = {r["step"]: r["count"] for r in counts if r["length_class"] == length_class}
        total, below = sum(by_step.values()), 0
        steps[length_class] = P_LAST + 1
        for step in range(P_LAST, -1, -1):
            below += by_step.get(step, 0)
            # Every p-value of the step is at most 10^(-step / P_STEPS).
            if below and 10 ** (-step / P_STEPS) <= FALSE_DISCOVERY * below / total:
                steps[length_class] = step
    return steps


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of every document, by start, then kind.

    Positions count code points from 0, the end excluded. Known forms are all
    reported; a random string is reported unless it overlaps one. Null and
    empty texts have no spans. Repeated rows each keep their row; other columns
    are ignored; no documents give no rows. The time grows in line with a text's length.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_spans(text).alias("known"), _candidates(text).alias("candidates")).checkpoint()
    steps = rejection_steps(found)

    def stays(c):
        limit = F.lit(P_LAST + 1)
        for length_class, step in steps.items():
            limit = F.when(_length_class(c["start"], c["end"]) == length_class, step).otherwise(limit)
        return (_p_step(c["p"]) < limit) & ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))

    random = F.transform(F.filter("candidates", stays),
                         lambda c: F.struct(c["start"], F.lit(len(KNOWN_FORMS)).alias("rank"), c["end"]))
    spans = F.array_sort(F.concat("known", random.cast(f"array<{SPAN}>")))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"], s["end"], F.get(kinds, s["rank"]).alias("kind"))).alias("spans"))
