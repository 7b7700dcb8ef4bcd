"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule for low quality grows threshold by threshold on one
part of the labelled rows and is pruned on the other; the rows it covers are set
aside and the next rule is learned from the rest. The list becomes one ordered
Spark conditional expression that people can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import map_slices
from ridegrid.llm.samples import hashed_sample
from ridegrid.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_lines", "n_distinct_words", "n_upper", "n_punctuation", "n_digits"]

# What rules may test: shares and means that don't depend on the text's length.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"), "upper_share": ("n_upper", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"), "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight found at least twice."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    level = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Number the windows of 2, 4 and 8 words by the pair of halves, so equal numbers mean equal words.
    width = 1
    while width < WINDOW_WORDS:
        pairs = level[:-width] * len(words) + level[width:]
        _, level, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() < 2:
            return 0
        width *= 2
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[level] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW_WORDS, -1)
    return int((covered.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` and ``MORE_COUNTS`` of a text. Words are runs without ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen, dup_lines, lines = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    # Letters in capitals, by what lower case changes.
    upper = int((np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) != np.frombuffer(
        low.encode("utf-32-le", "replace"), np.uint32)).sum()) if len(low := text.lower()) == len(text) else sum(
        c.isupper() for c in text)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), dup_lines,
            repeated_window_words(words), lines, len(set(words)), upper, sum(map(text.count, ".,;:!?")),
            sum(map(text.count, "0123456789")))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document; null and empty texts count nothing."""
    def rows(ids, texts):
        return ((i, *measure(t)) for i, t in zip(ids, texts))

    return map_slices(docs.select("doc_id", "text"), rows,
                      ", ".join(f"{c} bigint" for c in ["doc_id", *COUNTS, *MORE_COUNTS]))


def feature(name: str) -> Column:
    part, whole = FEATURES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


@dataclass(frozen=True)
class Test:
    """One threshold on one statistic."""
    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.limit if self.above else value <= self.limit

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.limit) == self.above


Rule = tuple[Test, ...]


def covers(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(and_, (t.holds(table) for t in rule), np.ones(size, bool))


def _grow(table: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Add the test of highest information gain until only low quality is covered."""
    rule: Rule = ()
    inside = np.ones(len(low), bool)
    while (inside & ~low).any() and len(rule) < 4:
        p0, n0 = (inside & low).sum(), (inside & ~low).sum()
        best = (1e-9, None)
        for name, values in table.items():
            here = values[inside]
            for limit in np.unique(np.quantile(here, np.linspace(0.005, 0.995, 100))):
                over = here > limit
                for above, chosen in ((True, over), (False, ~over)):
                    p = (chosen & low[inside]).sum()
                    n = chosen.sum() - p
                    if p:
                        gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))
                        best = max(best, (gain, Test(name, above, float(limit))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], low: np.ndarray) -> float:
    inside = covers(rule, table, len(low))
    return ((inside & low).sum() - (inside & ~low).sum()) / max(1, inside.sum())


def learn_rules(table: dict[str, np.ndarray], low: np.ndarray, seed: int = 42, most_rules: int = 12,
                least_precision: float = 0.8) -> list[Rule]:
    """Ordered rules that each cover mostly rows marked ``low``."""
    rules: list[Rule] = []
    part = np.random.default_rng(seed).random(len(low)) < 2 / 3
    live = np.ones(len(low), bool)
    while len(rules) < most_rules and (live & part & low).sum() >= 3:
        grown = _grow({k: v[live & part] for k, v in table.items()}, low[live & part])
        test = {k: v[live & ~part] for k, v in table.items()}
        if not grown:
            break
        # Of the rule's beginnings, the shortest that does best on the rows held back.
        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=lambda r: (_worth(r, test, low[live & ~part]), -len(r)))
        inside = live & covers(rule, table, len(low))
        if (inside & low).sum() < least_precision * inside.sum():
            break
        rules.append(rule)
        live &= ~inside
    return rules


def low_quality(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; 0 if none does."""
    chain = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        chain = chain.when(reduce(and_, (t.column() for t in rule)), number)
    return chain.otherwise(0)


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated: float = 0.3,
                  sample_rows: int = 20_000) -> DataFrame:
    """Counts, ``base_failed``, the deciding ``rule`` and ``kept`` of every document.

    ``base_failed`` marks texts of fewer than ``least_words`` words or more than
    ``most_repeated`` repeated ones, which null and empty texts are. Rules are
    learned from at most ``sample_rows`` rows of ``labels`` (``quality`` 0 or 1),
    those with the smallest hashes; without labels of both kinds there are none
    and only the base check decides. Repeated rows each keep their row; other
    columns are ignored; no documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    known = labels.select(F.col("doc_id").alias("_labelled"), "quality").filter("quality in (0, 1)").dropDuplicates(["_labelled"])
    labelled = (counts.join(known, F.col("doc_id") == F.col("_labelled"))
                .select("doc_id", *(feature(f).alias(f) for f in FEATURES), "quality"))
    sample = hashed_sample(labelled, "doc_id", sample_rows).toPandas()
    rules = learn_rules({f: sample[f].to_numpy(float) for f in FEATURES}, sample["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (counts.withColumn("base_failed", failed).withColumn("rule", low_quality(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
