"""The whole pipeline over a small folder with odd rows."""

import random

import corpus_pipeline
from tests.llm.rows import made_up_text


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    r = random.Random(4)
    clean = {i: made_up_text(r, 80) for i in range(20)}
    item = made_up_text(r, 40).replace("\n", " ")
    rows = list(clean.items())
    rows += [(20, "पढ़ना और लड़का एक साथ यहाँ है"), (21, "লেখায় এবং পড়া এখানে আছে আজ"), (22, None), (None, "a text that has no id at all")]
    rows += [(30, clean[3]), (5, clean[5]), (31, clean[4].replace("\n", " "))]  # copies
    rows += [(40, f"{made_up_text(r, 30)} {item} {made_up_text(r, 30)}")]  # holds a benchmark item
    # Insults made up for the test.
    rows += [(50, made_up_text(r, 30) + ". You are an idiot. You are a moron."), (51, made_up_text(r, 30) + " idiot " + made_up_text(r, 30))]
    docs = [(i, t, None, "s", len(t or "")) for i, t in rows]
    for name, table, schema in (
            ("documents", docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
            ("labels", [(0, 1, 0), (None, None, None)], "doc_id bigint, quality int, toxic int"),
            ("benchmark", [(1, item), (2, None)], "item_id bigint, text string")):
        spark.createDataFrame(table, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed - {31, 4} == set(clean) - {4} | {20, 21, 22, None, 51}
    assert packed & {31, 4}
