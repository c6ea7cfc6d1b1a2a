"""The corpus pipeline on small made-up documents with copies, repeated rows, NULLs and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from riskframe.session import written

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, hash string, component_id long, size long"


def after_each_stage(spark, docs):
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = out[name] = written(spark, stage(spark, docs, ""), "pipeline_test")
    return out


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    words = lambda n: [rng.choice(["alba", "bruno", "cedro", "dolce", "estate", "fiore", "gatto"]) + rng.choice("aeiou") for _ in range(n)]
    texts = {i: " ".join(words(60)) for i in range(30)}
    long = words(300)
    texts[40], texts[41] = " ".join(long), " ".join(long[:-1] + ["altro"])
    texts[50] = texts[51] = texts[0]
    rows = [(i, t, "it", "abc"[i % 3], None, "x", i, None) for i, t in texts.items()]
    rows += [rows[5]] * 3
    rows += [(60, None, None, None, None, None, None, None), (61, "", "it", "a", None, None, None, None), (62, "12 34 .", "it", "a", None, None, None, None)]
    return rows + [(None, " ".join(words(50)), None, None, None, None, None, None)] * 2


def test_stages_drop_copies_and_keep_clean_documents(spark, documents):
    out = after_each_stage(spark, spark.createDataFrame(documents, SCHEMA))
    ids = {name: sorted((r["doc_id"] is None, r["doc_id"]) for r in df.select("doc_id").collect()) for name, df in out.items() if name != "pack"}
    known = lambda name: [i for missing, i in ids[name] if not missing]
    assert known("language") == sorted([*range(30), 5, 5, 5, 40, 41, 50, 51])
    assert known("exact_copies") == [*range(1, 30), 40, 41, 51]
    assert known("near_copies") == [*range(1, 30), 40, 51]
    assert sum(missing for missing, _ in ids["near_copies"]) == 1
    assert set(ids["mix"]) <= set(ids["near_copies"])
    for name in ids:
        assert [f.name for f in out[name].schema] == [c.split()[0] for c in SCHEMA.split(", ")]
    # Every document of the mix is placed as often as the mix holds it.
    placed = out["pack"].where("piece = 0").select("doc_id").collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in placed) == ids["mix"]


def test_only_the_copy_itself_is_dropped(spark):
    rng = random.Random(4)
    a, b, c, d = ([rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(50)) for _ in range(100)] for _ in range(4))
    edited = lambda words: " ".join([*words[:-1], "changed"])
    a, b, c_edited, c, d_edited, d = " ".join(a), " ".join(b), edited(c), " ".join(c), edited(d), " ".join(d)
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage, rows: sorted(map(tuple, stage(spark, table(rows), "").collect()), key=str)
    exact = left(corpus_pipeline.drop_exact_copies, [(7, a), (7, b), (9, a), (None, c), (3, c)])
    assert exact == sorted([(7, b), (9, a), (3, c)], key=str)
    near = left(corpus_pipeline.drop_near_copies, [(7, c_edited), (7, b), (5, c), (None, d_edited), (8, d)])
    assert near == sorted([(7, b), (5, c), (8, d)], key=str)


def test_empty_table(spark):
    assert all(df.isEmpty() for df in after_each_stage(spark, spark.createDataFrame([], SCHEMA)).values())
