"""The corpus pipeline's stages on documents made up for these tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))


def through(spark, texts, stages):
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:stages]:
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in docs.collect()}


def test_one_of_many_near_copies_stays_and_code_keeps_its_braces(spark):
    body = [prose(i, 12) for i in range(20)]
    copies = ["\n".join([*body, prose(1000 + i, 6)]) for i in range(150)]
    code = [f"def {prose(5000 + i, 1)} {{\n{prose(2000 + i, 20)}\n}}\n{prose(3000 + i, 20)}" for i in range(150)]
    left = through(spark, copies + code + [None, ""], 2)
    assert [i for i in left if i < 150] == [0]
    assert {i: t for i, t in left.items() if i >= 150} == {150 + i: t for i, t in enumerate(code)}


def test_empty_tables_pass_through_all_stages(spark):
    assert through(spark, [], 4) == {}
