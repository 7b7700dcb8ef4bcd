"""Resampling, mixing and comparing whole collections, against plain versions of their rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ridegrid.llm import divergence, jobs, mixing, resampling
from tests.llm.rows import made_up_text, odd_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, own string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(seed=5):
    """Odd texts of four sources in two languages; one source has most rows, some have neither words nor a name."""
    r = random.Random(seed)
    rows = [(i, t, r.choice(["en", "fr"]), r.choice(["web", "web", "web", "wiki", "books", None]), "s", "o")
            for i, (_, t, *_) in enumerate(odd_documents(seed))]
    rows += [(900 + i, "Über ÉTÉ été THE the 42 x_y " * i, None if i % 2 else "en", "web", None, None) for i in range(14)]
    return rows + [rows[0], (None, "no id but words " * 9, "en", "wiki", None, None), (990, None, "xx", "", None, None),
                   (991, "", "xx", "empty", None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows_of(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(i, made_up_text(random.Random(i), 30)) for i in range(4)] + [(9, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def plain_scores(rows, items, longest=1):
    def buckets(text):
        words = plain_words(text)
        found = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(f.encode()) % 10000 for f in found]

    s, t = Counter(b for r in rows for b in buckets(r[1])), Counter(b for x in items for b in buckets(x))
    all_s, all_t = s.total() + 10000, t.total() + 10000
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        yield doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(plain_words(text))


def test_target_like_documents(spark, folder):
    items = [r.text for r in jobs.read(spark, folder, "benchmark").collect()]
    want = list(plain_scores(rows_of(), items))
    able = sorted((r for r in want if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = Counter((r[0], r[1], r[2], r[3], i + 1 if i < len(able) // 10 else None) for i, r in enumerate(able))
    ranks += Counter((*r[:4], None) for r in want if r[4] < 20)
    got = jobs.target_like_documents(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == ranks


def test_resample_keeps_texts_and_takes_word_runs(spark):
    docs = spark.createDataFrame(rows_of(), SCHEMA)
    target = spark.createDataFrame([("the 42 x y über",), (None,)], "text string")
    got = resampling.resample(docs, target, percent=25, min_words=5, longest=2).orderBy("rank").collect()
    want = sorted((r for r in plain_scores(rows_of(), ["the 42 x y über"], 2) if r[4] >= 5),
                  key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    assert [(r.doc_id, r.weight, r.score, r["rank"]) for r in got] == [
        (*r[:1], *r[2:4], i + 1) for i, r in enumerate(want[:len(want) // 4])]
    assert all(r.text for r in got) and got[0].own in ("o", None)
    assert resampling.resample(docs.limit(0), target).count() == resampling.resample(docs, target, percent=0).count() == 0


def test_ties_are_cut_by_id(spark):
    rows = [(i * 7 - 300, 5 if i % 3 else -2, i % 5 > 0) for i in range(200)] + [(None, 5, True)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, score bigint, able boolean").repartition(6)
    for percent in (1, 10, 70, 100):
        able = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] is None, r[0] or 0))
        got = resampling.rank_highest(docs, percent, docs["able"])
        ranked = sorted((r["rank"], r.doc_id) for r in got.collect() if r["rank"])
        assert ranked == [(i + 1, r[0]) for i, r in enumerate(able[:len(able) * percent // 100])]
        assert got.count() == len(rows)


def test_words_are_shared_by_weight_up_to_the_repeats():
    assert mixing.share_words([], [], 3) == []
    assert mixing.share_words([0, 0], [1, 2], 3) == [0, 0]
    assert mixing.share_words([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert mixing.share_words([10, 1000, 990], [3, 1, 1], 3) == [30, 985, 985]
    r = random.Random(4)
    for _ in range(200):
        sizes, weights = [r.choice([0, 1, 10, 1000, 9999]) for _ in range(7)], [r.randint(1, 4) for _ in range(7)]
        got = mixing.share_words(sizes, weights, 3)
        assert sum(got) == sum(sizes) and all(t <= 3 * s for t, s in zip(got, sizes))
        # Sources below their limit all have the same share for each unit of weight, and none of the others has more.
        free = {t / w for t, s, w in zip(got, sizes, weights) if t < 3 * s}
        assert len(free) <= 1 and all(t / w <= max(free, default=Fraction(10 ** 9)) for t, w in zip(got, weights))


def test_shards_take_disjoint_blocks_in_hypergeometric_numbers():
    quotas, shards = [40, 0, 7, 113], 9
    drawn = []
    for seed in range(1500):
        taken = [mixing.split_quotas(quotas, shards, s, seed) for s in range(shards)]
        assert [sum(t[1][k] for t in taken) for k in range(4)] == quotas
        assert all(taken[s + 1][0][k] == taken[s][0][k] + taken[s][1][k] for s in range(shards - 1) for k in range(4))
        assert max(sum(t[1]) for t in taken) - min(sum(t[1]) for t in taken) <= 1
        drawn.append(taken[4][1][0])
    mean = sum(drawn) / len(drawn)
    size, share = sum(mixing.split_quotas(quotas, shards, 4, 0)[1]), 40 / 160
    assert abs(mean - size * share) < 0.2
    assert abs(sum((d - mean) ** 2 for d in drawn) / len(drawn) - size * share * (1 - share) * (160 - size) / 159) < 0.4


def test_mixed_documents(spark, folder):
    got = jobs.mixed_documents(spark, folder).collect()
    sizes = Counter((r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows_of())
    assert Counter((r.doc_id, r["size"]) for r in got) == sizes
    source = {r[0]: r[3] for r in rows_of()}
    taken = defaultdict(int)
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[source[r.doc_id]] - r.target) <= 0.5 for r in got)
    assert {r.source_size for r in got if source[r.doc_id] is None} == {
        sum(len((r[1] or "").split()) for r in rows_of() if r[3] is None)}
    assert sorted(map(str, jobs.mixed_documents(spark, folder).collect())) == sorted(map(str, got))


def test_mix_has_even_shards_and_keeps_columns(spark):
    docs = spark.createDataFrame([(i, "abc"[i * i % 3 % 2 + i % 2], i % 9 + 1, "x") for i in range(3000)],
                                 "doc_id bigint, source string, size bigint, shard string").repartition(4)
    got = mixing.mix_sources(docs, mixing.source_targets(docs), shards=5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.5 * min(map(len, slots.values()))
    assert len({(r.doc_id, r["copy"]) for r in got}) == len(got)
    assert mixing.mix_sources(docs.limit(0), mixing.source_targets(docs.limit(0))).count() == 0


def plain_divergence(rows, min_docs):
    texts = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)))
    for lang in {k[0] for k in texts}:
        of_lang = {s: Counter(w for words in found for w in words) for (x, s), found in texts.items() if x == lang}
        n_docs = Counter(w for (x, _), found in texts.items() if x == lang for words in found for w in set(words))
        kept = [w for w, n in n_docs.items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}

        whole = shares(sum(of_lang.values(), Counter()))
        for source, counts in of_lang.items():
            p = shares(counts)
            pairs = [(-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), other)
                     for other, q in ((o, shares(c)) for o, c in of_lang.items() if o != source)]
            terms = [(-((p[w] - whole[w]) ** 2 // (p[w] + whole[w])), w) for w in kept if counts[w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda t: (t[0], t[1].encode()))[:10])):
                yield from ((lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found))


def test_source_divergence(spark, folder):
    for min_docs in (3, 10):
        got = divergence.source_divergence(jobs.read(spark, folder, "documents"), min_docs)
        assert Counter(map(tuple, got.collect())) == Counter(plain_divergence(rows_of(), min_docs))
    assert jobs.source_differences(spark, folder).columns == ["lang", "source", "part", "item", "value", "rank"]
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
