"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers mark insults, targets, threats, negation and reported speech.
Composed, they read a clause once and give its pattern, so "he said you are no
idiot" weighs less than "you idiot". One insult aimed at someone, or one threat,
makes a text toxic. Any other match, such as a lone insult, does so only together
with more. Insult words and word stems that the built-in list lacks, and the
weights of insults aimed at someone and of threats, are learned from labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import map_slices
from ridegrid.llm.samples import hashed_sample
from ridegrid.session import checkpoint_root

# Word classes of the grammar: Insult, Violence, Will, Target, Negation, Speech; all else is "o".
WORDS = {
    "I": "idiot idiots moron morons stupid scum trash loser losers clown worthless pathetic disgusting vermin imbecile",
    "V": "kill hurt beat stab shoot hang burn strangle destroy punch",
    "W": "will shall gonna going ll",
    "T": "you your u he she they him her them his their",
    "N": "not no never nobody isn aren wasn without",
    "S": "said says say wrote writes called calls claimed quoted reported told",
}
SEED_CLASSES = {word: kind for kind, words in WORDS.items() for word in words.split()}
TOKEN = re.compile(r"\w+|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")
STEM_LENGTHS = range(4, 9)

# Chance that a document is toxic if this is all it holds.
# Letters: Insult, Directed insult, tHreat; then n if negated, s if in reported speech.
PATTERN_PRIORS = {"I": 0.4, "D": 0.8, "H": 0.8, "In": 0.2, "Dn": 0.25, "Hn": 0.25,
                  "Is": 0.3, "Ds": 0.4, "Hs": 0.4, "Ins": 0.15, "Dns": 0.2, "Hns": 0.2}
PRIOR_ROWS = 4
# Patterns that can decide alone. Their weights are fitted to labels; the others stay below a half.
DECIDING = ("D", "H")
# A word tells of toxicity if toxic texts with it outnumber clean ones so many times (all but one
# of the clean, which may be a mistake), and so many toxic texts in a row are less likely than CHANCE.
TOXIC_TO_CLEAN = 50
TOXIC_TO_FIRST_CLEAN = 10
CHANCE = 2e-4
# So many telling words of a text are learned. More would let near copies of a text teach all its words.
WORDS_A_TEXT = 3
CLEAN_SCORE = 0.05


@dataclass(frozen=True)
class Transducer:
    """A sequential transducer: (state, symbol) to (state, symbol); what is not listed keeps both or resets.

    ``fade`` states fall back by one on each unlisted symbol, so a mark reaches a few words only.
    """
    moves: dict[tuple[int, str], tuple[int, str]]
    fade: bool = False

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        if (move := self.moves.get((state, symbol))) is not None:
            return move
        return (max(0, state - 1) if self.fade else state), symbol


def _with_suffix(kinds: str, scope: int, trigger: str, suffix: str, fade: bool) -> Transducer:
    """Adds ``suffix`` to the patterns found within ``scope`` states after ``trigger``."""
    moves = {(s, trigger): (scope, trigger) for s in range(scope + 1)}
    for s in range(1, scope + 1):
        for kind in kinds.split():
            moves[s, kind] = (s - 1 if fade else s, kind + suffix)
    return Transducer(moves, fade)


# An insult within six words after its target is directed at it.
DIRECTED = Transducer({(s, "T"): (6, "T") for s in range(7)} | {(s, "I"): (s - 1, "D") for s in range(1, 7)}, fade=True)
# "will", then violence within three words, then its target within three: the target completes the threat.
THREAT = Transducer({(s, "W"): (3, "W") for s in range(7)} | {(s, "V"): (6, "V") for s in range(1, 4)}
                    | {(s, "T"): (0, "H") for s in range(4, 7)}, fade=True)
NEGATED = _with_suffix("I D H", 4, "N", "n", fade=True)
REPORTED = _with_suffix("I D H In Dn Hn", 1, "S", "s", fade=False)
CASCADE = (THREAT, DIRECTED, NEGATED, REPORTED)


class Grammar:
    """The composed transducers; their product states are built as clauses reach them."""

    def __init__(self, cascade: tuple[Transducer, ...] = CASCADE):
        self.cascade = cascade
        self.table: dict[tuple, tuple] = {}

    def _step(self, states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], str]:
        after, out = [], symbol
        for transducer, state in zip(self.cascade, states):
            state, out = transducer.step(state, out)
            after.append(state)
        return tuple(after), out

    def patterns(self, symbols: Iterable[str]) -> Iterator[str]:
        """Patterns of ``PATTERN_PRIORS`` that the clause's word classes hold."""
        state = (0,) * len(self.cascade)
        for symbol in symbols:
            move = self.table.get((state, symbol))
            if move is None:
                move = self.table[state, symbol] = self._step(state, symbol)
            state, out = move
            if out in PATTERN_PRIORS:
                yield out


class Matcher:
    """Finds grammar patterns in texts. ``stems`` are beginnings of insults, ``words`` whole ones."""

    def __init__(self, words: Iterable[str] = (), stems: Iterable[str] = (), memory: int = 1_000_000):
        self.classes = SEED_CLASSES | {w: "I" for w in words}
        self.stems = frozenset(stems)
        self.grammar = Grammar()
        self.plain: set[str] = set()
        self.memory = memory

    def kind(self, word: str) -> str:
        found = self.classes.get(word)
        if found:
            return found
        return "I" if any(word[:n] in self.stems for n in STEM_LENGTHS if len(word) >= n) else "o"

    def patterns(self, text: str | None) -> Counter:
        """How often the text's clauses hold each pattern."""
        tokens = TOKEN.findall((text or "").lower())
        new = set(tokens) - self.plain
        kinds = {w: self.kind(w) for w in new}
        if len(self.plain) > self.memory:
            self.plain.clear()
        self.plain.update(w for w, k in kinds.items() if k == "o")
        found: Counter = Counter()
        if not {"I", "V"} & set(kinds.values()):
            return found
        clause: list[str] = []
        for token in [*tokens, "\n"]:
            if token not in CLAUSE_ENDS:
                clause.append(kinds.get(token, "o"))
            elif clause:
                if "I" in clause or "V" in clause:
                    found.update(self.grammar.patterns(clause))
                clause = []
        return found


@dataclass(frozen=True)
class Model:
    """What was learned: insult words and stems, and the weight of each pattern."""
    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    weights: tuple[tuple[str, float], ...] = tuple(PATTERN_PRIORS.items())

    def score(self, found: Counter) -> float:
        """The matches' weights combined as independent signs."""
        weights = dict(self.weights)
        return 1 - (1 - CLEAN_SCORE) * math.prod((1 - weights[p]) ** n for p, n in found.items())


def _features(text: str | None) -> set[str]:
    """A text's words, and their beginnings marked by a final ``*``."""
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= 4}
    return words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n}


def _feature_counts(texts: Iterable[str | None], labels: Iterable[int]) -> Iterator[tuple[str, int, int]]:
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else clean).update(_features(text))
    for feature in toxic.keys() | clean.keys():
        yield feature, toxic[feature], clean[feature]


def _telling(counts: DataFrame, toxic: int, clean: int) -> frozenset[str]:
    """Features that mark toxic texts; of stems in the same texts only the longest."""
    if not toxic or not clean:
        return frozenset()
    least = max(3, math.log(CHANCE) / math.log(toxic / (toxic + clean)))
    found = counts.filter((F.col("toxic") >= least) & (F.col("toxic") >= TOXIC_TO_FIRST_CLEAN * F.col("clean"))
                          & (F.col("toxic") >= TOXIC_TO_CLEAN * (F.col("clean") - 1))).collect()
    shorter = {(r.feature[:-2] + "*", r.toxic) for r in found if r.feature.endswith("*")}
    return frozenset(r.feature for r in found if (r.feature, r.toxic) not in shorter)


def choose_insults(documents: list[set[str]]) -> list[str]:
    """Features of most documents first, until each document has ``WORDS_A_TEXT`` of them or no others.

    Of features in the same number of documents a stem serves more than a word.
    """
    chosen, left = [], [(set(d), WORDS_A_TEXT) for d in documents]
    while counts := Counter(f for d, _ in left for f in d):
        best = max(counts, key=lambda f: (counts[f], f.endswith("*"), len(f), f))
        chosen.append(best)
        stem = best.rstrip("*") if best.endswith("*") else None
        left = [({f for f in d if f != best and not (stem and f.startswith(stem))}, n - 1) if best in d else (d, n)
                for d, n in left if n > (best in d)]
    return chosen


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000) -> Model:
    """Fit insults and pattern weights to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``sample_rows`` labelled documents are used, a quarter of them toxic at
    most, chosen by the smallest hash of ``doc_id``. Equal texts count once.
    Without labels the built-in words and weights remain.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.select("doc_id", "toxic").filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    ids = hashed_sample(known.filter("toxic = 1"), "doc_id", sample_rows // 4).union(
        hashed_sample(known.filter("toxic = 0"), "doc_id", sample_rows - sample_rows // 4))
    # At most sample_rows pairs of two numbers, so broadcasting them is bounded.
    sample = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")
              .withColumn("_same", F.xxhash64("text")).dropDuplicates(["_same"]).select("text", "toxic").checkpoint())

    counts = (map_slices(sample, _feature_counts, "feature string, toxic bigint, clean bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    sizes = dict(sample.groupBy("toxic").count().collect())
    telling = _telling(counts, sizes.get(1, 0), sizes.get(0, 0))

    def insults(texts, _labels):
        return ((sorted(_features(t) & telling),) for t in texts)

    toxic = map_slices(sample.filter("toxic = 1"), insults, "features array<string>")
    chosen = choose_insults([set(r[0]) for r in toxic.collect()])
    words = tuple(f for f in chosen if not f.endswith("*"))
    stems = tuple(f[:-1] for f in chosen if f.endswith("*"))

    def single(texts, toxic_labels):
        matcher = Matcher(words, stems)
        for text, label in zip(texts, toxic_labels):
            found = matcher.patterns(text)
            if sum(found.values()) == 1:
                yield *found, label

    rows = map_slices(sample, single, "pattern string, toxic bigint").groupBy("pattern", "toxic").count().collect()
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for pattern, label, n in rows:
        seen[pattern][label] += n
    fitted = {p: (PATTERN_PRIORS[p] * PRIOR_ROWS + seen[p][1]) / (PRIOR_ROWS + sum(seen[p])) for p in DECIDING}
    return Model(words, stems, tuple((PATTERN_PRIORS | fitted).items()))


def toxicity(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score as clean."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.words, model.stems)
        for part in parts:
            yield pd.Series([model.score(matcher.patterns(t)) for t in part], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``toxicity`` (0 to 1), all other columns as they were.

    Repeated rows each keep their row; no documents give no rows.
    """
    model = learn(docs, labels)
    return docs.withColumn("toxicity", toxicity(F.col("text"), model))
