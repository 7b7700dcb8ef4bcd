"""Small made-up corpora with the odd rows that real ones have."""

import random

SCHEMA = "doc_id bigint, text string, shard string, fingerprint string, lines_dropped string, toxicity string"


def made_up_text(random_: random.Random, words: int) -> str:
    parts = ["".join(random_.choice(["an", "er", "on", "th", "in", "é", "ß"]) for _ in range(random_.randint(2, 5)))
             for _ in range(words)]
    return "".join(w + random_.choice([" ", " ", " ", " ", ", ", ".\n"]) for w in parts).strip()


def odd_documents(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, nulls, empty and very long ones, and a repeated row."""
    r = random.Random(seed)
    texts = [made_up_text(r, r.randint(15, 120)) for _ in range(40)]
    for text in texts[:12]:
        words = text.split(" ")
        for _ in range(3):
            words[r.randrange(len(words))] = r.choice(["changed", "words", "here"])
            texts.append(" ".join(words))
    texts += texts[:5] + [None, "", " \n\t", "one", "two words", made_up_text(r, 9000), "a\nb\n\na\nb"]
    rows = [(i, t, "x", "y", "z", None) for i, t in enumerate(texts)]
    return rows + [rows[3]]


def documents(spark, rows=None):
    """The columns beside doc_id and text bear names that the operators use themselves."""
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
