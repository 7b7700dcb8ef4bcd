"""Sharding and packing: exact sizes, whole contents."""

import os
import tracemalloc
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from ridegrid.llm import packing, sharding
from tests.llm.rows import documents, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_have_equal_sizes_and_gapless_slots(spark):
    docs = documents(spark).repartition(7)
    got = sharding.shuffle_to_shards(docs, 6, block_rows=4).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in odd_documents())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_to_shards(documents(spark, []), 6).count() == 0


def test_communication_matrix_is_uniform_over_many_draws():
    parts = [5, 0, 30, 65]
    drawn = np.array([sharding.communication_matrix(parts, 4, seed) for seed in range(4000)])
    assert (drawn.sum(axis=1) == 25).all() and (drawn.sum(axis=2) == parts).all()
    assert np.abs(drawn.mean(axis=0) - np.array(parts)[:, None] / 4).max() < 0.15
    # Variance of the hypergeometric law for 30 rows into a shard of 25 out of 100.
    assert abs(drawn[:, 2, 1].var() - 30 * 0.25 * 0.75 * 70 / 99) < 0.4


def test_windows_cover_everything_without_much_padding():
    r = np.random.default_rng(1)
    for lengths in ([], [1], [2048], [5000, 1], r.integers(1, 3000, 500).tolist(), [1025] * 99):
        windows = packing.plan_windows(lengths, 2048, 8)
        filled = [sum(p[2] for p in w) for w in windows]
        assert all(n <= 2048 and (n >= 2040 or n & (n - 1) == 0) for n in filled)
        pieces = defaultdict(list)
        for doc, start, length in (p for w in windows for p in w):
            pieces[doc].append((start, length))
        for doc, length in enumerate(lengths):
            at = 0
            for start, part in sorted(pieces[doc]):
                assert start == at and part > 0
                at += part
            assert at == length


def test_every_character_has_the_tokenizer_s_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    every = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Co", "Cn")]
    texts = [f"a{c}b {c} {c}." for c in every if ord(c) < 0x3400 or ord(c) > 0x9FFF and not 0xAC00 <= ord(c) < 0xD7A4 and ord(c) < 0x20000]
    texts += [" ".join(every[i:i + 500]) for i in range(0, len(every), 500)] + ["पढ़ना লেখায় ড়"]
    got = packing.WordEncoder(tokenizer.to_str()).encode(texts)
    want = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [t[:20] for t, g, w in zip(texts, got, want) if np.frombuffer(g, "<u4").tolist() != w.ids]
    assert wrong == []


def test_each_distinct_piece_is_encoded_once():
    class Counted:
        """Passes texts on to a tokenizer and notes their words."""

        def __init__(self, tokenizer):
            self.tokenizer, self.words = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.words += [w for t in texts for w in t.split()]
            return self.tokenizer.encode_batch_fast(texts, **options)

    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoder = packing.WordEncoder(tokenizer.to_str())
    encoder.tokenizer = counted = Counted(encoder.tokenizer)
    texts = ["Tram tram. tram, (tram) tram!! 7 77 tram-7", "", " tram? J\u030c T\u0308. "]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == [c.ids for c in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert sorted(counted.words) == sorted(set(counted.words)) and counted.words.count("tram") == 1


def test_encoded_words_leave_a_worker_s_memory():
    encoder = packing.WordEncoder(Tokenizer.from_file(TOKENIZER).to_str())
    tracemalloc.start()
    try:
        for part in "abc":
            encoder.encode(" ".join(part + "".join(w) for w in product("lmnoprst", repeat=4)) for _ in range(2))
        assert tracemalloc.get_traced_memory()[0] < 200_000
    finally:
        tracemalloc.stop()


def test_packed_ids_are_the_tokenizer_s(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [r for r in odd_documents() if r[0] != 3]
    rows += [(500, "ΑΣ İ don't x\x1cy\x85z 日本語 é, ﬁn. A.B.", "", "", "", "")]
    pieces = defaultdict(list)
    for r in packing.pack(documents(spark, rows), TOKENIZER, size=256, block_tokens=5000).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.length, r.doc_tokens))
    for doc_id, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(pieces[doc_id])
        assert sum((ids for _, ids, _, _ in got), []) == want
        assert all(len(ids) == length and total == len(want) for _, ids, length, total in got)
    assert packing.pack(documents(spark, []), TOKENIZER).count() == 0
