"""SimHash groups, repeated lines and benchmark leaks against brute force."""

import re
import time
from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ridegrid.llm import decontaminate, line_dedup, simhash
from ridegrid.llm.batches import map_slices
from ridegrid.llm.components import components
from tests.llm.rows import documents, made_up_text, odd_documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_near_duplicates(spark):
    rows = odd_documents()
    got = simhash.near_duplicates(documents(spark)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = groups(links, prints)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == {(i, prints[i], want[i]) for i in prints}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(7, text), (7, text), (3, text), (3, "another text that is clean, with words of its own"), (5, text.upper()),
            (None, text), (None, "no id but clean and only here"), (None, "no id but clean and only here"), (None, "a third text"),
            (8, "seen twice under one id"), (8, "seen twice under one id"), (9, None), (10, "")]
    # The other columns bear names that the search uses itself.
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id bigint, text string, version int, part string, stays string")
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in got.collect())) == sorted([
        (3, text), (3, rows[3][1]), (0, rows[6][1]), (0, "a third text"), (8, "seen twice under one id"), (9, "")])
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_three_bits_apart_are_linked_across_all_blocks(spark):
    base = 0x0123456789ABCDEF
    flips = [(0, 1, 2), (0, 30, 50), (20, 21, 22), (41, 42, 63), (61, 62, 63), (5, 6, 45)]
    prints = [base] + [base ^ sum(1 << b for b in f) for f in flips] + [base ^ 0xF << 8]
    signed = [(simhash._signed(p), simhash._signed(p)) for p in prints]
    found = simhash._links_at_three(spark.createDataFrame(signed, "fp bigint, part bigint")).collect()
    near = {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}
    assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in found} == near


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines(spark):
    docs = [r for r in odd_documents() if r[0] is not None and len(r[1] or "") < 5000]
    line = "one line with a good number of words for a test"
    docs += [(900, line, "", "", "", ""), (901, line.replace("good", "fair"), "", "", "", ""),
             (902, line + " more", "", "", "", ""), (903, "some " + line.replace("good", "bad"), "", "", "", ""),
             (904, line.replace("with a", "a with"), "", "", "", ""), (None, line, "", "", "", "")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, docs)).collect()}
    seen, seen_short = [], []
    for doc_id, text, *_ in sorted({d[:2] for d in docs if d[0] is not None}, key=lambda d: d[0]):
        kept, rest = [], []
        for one in (text or "").split("\n"):
            words = one.split()
            if len(words) < line_dedup.MIN_WORDS:
                kept.append(one)
                if not words or words not in seen_short:
                    rest.append(one)
                seen_short.append(words)
                continue
            near = any(words == w or (min(len(words), len(w)) >= line_dedup.MIN_WORDS_NEAR and abs(len(w) - len(words)) < 9
                                      and word_distance(words, w) <= (max(len(words), len(w)) // 5 if min(len(words), len(w)) >= 20 else 1))
                       for w in seen)
            seen.append(words)
            if not near:
                kept.append(one)
        full = [x for x in (text or "").split("\n") if len(x.split()) >= line_dedup.MIN_WORDS]
        if full and not any(len(x.split()) >= line_dedup.MIN_WORDS for x in kept):
            kept = rest
        assert (got[doc_id].text or "") == "\n".join(kept), doc_id
    assert got[None].text == line
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_nothing_is_left_of_a_copy_with_short_lines(spark):
    text = "Title.\n\nA line with enough words.\nAnother line with enough words.\nThe end."
    rows = [(1, text, "", "", "", ""), (2, text, "", "", "", ""), (3, text.replace("Title", "Own"), "", "", "", ""), (4, "Title.", "", "", "", "")]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text"))
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: text, 3: "Own.\n", 4: "Title."}


def test_long_lines_with_several_changed_words(spark):
    import random
    r = random.Random(7)
    line = made_up_text(r, 147).replace("\n", " ").split()
    docs = [(0, " ".join(line), "", "", "", "")]
    for i in range(1, 60):
        words = list(line)
        for _ in range(i):
            at = r.randrange(len(words))
            words[at:at + 1] = r.choice([[], [f"new{i}"], [words[at], f"more{i}"]])
        docs.append((i, " ".join(words), "", "", "", ""))
    # Not near the first line with its passages, but near a later one.
    other = made_up_text(r, 60).replace("\n", " ").split()
    docs += [(100, " ".join(line[:25] + other), "", "", "", ""), (101, " ".join(line[:25] + other[:30] + ["x", "y"] + other[30:]), "", "", "", "")]
    got = {x.doc_id: x.text for x in line_dedup.drop_repeated_lines(documents(spark, docs)).collect()}
    texts = {d[0]: d[1].split() for d in docs}
    for i, words in texts.items():
        near = [j for j in texts if j < i and word_distance(texts[j], words) <= max(len(texts[j]), len(words)) // 5]
        runs = {tuple(words[k:k + 20]) for k in range(len(words) - 19)}
        sure = any(tuple(texts[j][k:k + 20]) in runs for j in near for k in range(len(texts[j]) - 19))
        assert not sure or got[i] == "", i
        assert near or got[i] == " ".join(words), i
    assert got[0] and got[100] and not got[3] and not got[101]
    for i in range(0, 60, 7):
        assert line_dedup.word_distance(texts[0], texts[i]) == word_distance(texts[0], texts[i])


def test_lines_are_compared_in_a_stage_of_their_own(spark):
    """Two Python steps in one stage would keep twice the Python workers in an executor's memory."""
    line_dedup.checkpoint_root(spark)
    line = "one line with a good number of words for a test"
    docs = documents(spark, [(i, t, "", "", "", "") for i, t in enumerate([line, line + " more", "something else altogether"])]).select(
        "doc_id", "text", F.xxhash64("text").alias("version"))
    places = docs.select(F.struct("doc_id", "version", F.lit(0).alias("line_no")).alias("place"))
    first = places.filter("place.doc_id = 0").select(F.col("place").alias("other"))
    near = line_dedup._near_lines(docs, places.filter("place.doc_id > 0").crossJoin(first))
    _, between, _ = near._jdf.queryExecution().executedPlan().toString().split("MapInArrow")
    assert "Exchange hashpartitioning(place" in between
    assert [r.first.doc_id for r in near.collect()] == [1]


def test_texts_reach_python_in_small_batches(spark):
    """Large ones would stay in an executor's memory outside its heap."""
    def sizes(session):
        rows = session.range(0, 5000, 1, 1)
        map_slices(rows, zip, "id bigint")
        counted = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n bigint")
        return [r.n for r in counted.collect()]

    assert sizes(spark.newSession()) == [1024] * 4 + [904]
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3000")
    assert sizes(own) == [3000, 2000]


def test_many_lines_to_compare_with_are_not_broadcast(spark):
    """They would all stay in the memory of each executor."""
    line_dedup.checkpoint_root(spark)
    docs = documents(spark, [(i, f"{'many words ' * 200_000}{i // 2} {i % 2}", "", "", "", "") for i in range(12)]).select(
        "doc_id", "text", F.xxhash64("text").alias("version")).checkpoint()
    places = docs.select("doc_id", F.struct("doc_id", "version", F.lit(0).alias("line_no")).alias("place"))
    firsts = places.filter("doc_id % 2 = 0").select((F.col("doc_id") + 1).alias("doc_id"), F.col("place").alias("other"))
    near = line_dedup._near_lines(docs, places.join(firsts, "doc_id").select("place", "other"))
    last_join = near._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[1]
    assert "SortMergeJoin" in last_join and "BroadcastHashJoin" not in last_join
    assert sorted(r.first.doc_id for r in near.collect()) == [1, 3, 5, 7, 9, 11]


def test_many_lines_in_one_document(spark):
    lines = [f"line number {i} of a long list" for i in range(40_000)]
    docs = [(1, lines[0], "", "", "", ""), (2, "\n".join(lines), "", "", "", "")]
    began = time.monotonic()
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, docs)).collect()}
    assert got == {1: lines[0], 2: "\n".join(lines[1:])}
    assert time.monotonic() - began < 60


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_contained_items(spark):
    import random
    r = random.Random(5)
    items = [(i, made_up_text(r, n)) for i, n in enumerate([4, 5, 9, 16, 31, 60, 120])] + [(50, None), (51, ""), (None, "a b c d e f")]
    long = made_up_text(r, 5000).split(" ")
    docs = odd_documents()[:20] + [(100 + i, t, "", "", "", "") for i, (_, t) in enumerate(items)]
    for i, (_, text) in enumerate(items[2:7]):
        words = text.replace("\n", " ").split(" ")
        for changed in (0, 1, len(words) // 20, len(words) // 8):
            cut = list(words)
            for _ in range(changed):
                cut[r.randrange(len(cut))] = "other"
            docs.append((1000 + len(docs), " ".join(long[:2500] + [w.replace("a", "A") for w in cut] + long[2500:]), "", "", "", ""))
    known = {i: shingles(t) for i, t in items if i is not None and shingles(t)}
    want = {(d[0], i) for d in docs for i, s in known.items() if len(s & shingles(d[1])) >= 0.8 * len(s)}
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.contained_items(documents(spark, docs), table).collect()
    assert len(want) > 10 and {(x.doc_id, x.item_id) for x in got} == want and len(got) == len(want)
    clean = decontaminate.drop_contaminated(documents(spark, docs).withColumn("_leaked", F.lit(1)), table)
    assert {x.doc_id for x in clean.collect()} == {d[0] for d in docs} - {d for d, _ in want}
    assert decontaminate.contained_items(documents(spark, []), table).count() == 0
