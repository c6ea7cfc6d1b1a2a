"""Manifest, lexical search and repetition rules against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.llm import lexical_search, manifest, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}
# Columns that bear the names of columns the operators add.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, rank int, n long, shard string, key int"


def made_up_documents() -> list[tuple]:
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ñandú", "Mixed", "mixed", "a-b", "#tag", "x|y", "3.14"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [rng.choice(" \n\t").join(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 8))) for _ in range(90)]
    refrain, lines = line(12), [line(9) for _ in range(4)]
    texts += [refrain + "\n" + line(40) + "\n" + refrain, "\n".join(lines * 5), "\n\n \n", "", None, "one", " ".join(["la"] * 50), line(9000), "a\x1cb c"]
    rows = [(i, rng.choice(["b", "b", "b", "a", "é", None]), rng.choice(["en", None]), rng.choice([len(t or ""), None]), t) for i, t in enumerate(texts)]
    rows += [rows[3]] * 3 + [(4, "b", None, None, "another row"), (None, "b", "en", 1, "no id"), (None, None, None, None, None), (500, "only", "en", 2, "ab")]
    return [row + ("x", 1, 2, 3, "y", 4) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and the siblings on the way up from each of them."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for first in runs:
            run = nodes[first : first + fanout]
            for k in range(len(run)):
                for leaf in below[first + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        below = [sum(below[first : first + fanout], []) for first in runs]
        nodes = [sha("".join(nodes[first : first + fanout])) for first in runs]
    return nodes[0], ways


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_equals_a_tree_built_in_memory(docs, rows, fanout):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(field, (row[0], *row[1:5]))))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    expected = Counter()
    for g, (subroot, ways), top in zip(names, trees, tops):
        for (_, _, leaf), way in zip(sorted(groups[g]), ways):
            expected[leaf, subroot, tuple(way + top)] += 1

    built = manifest.build(docs, fanout=fanout)
    assert built.root == root
    proven = manifest.prove(built, built.leaves).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r["leaf"], r["subroot"], tuple(map(tuple, r["proof"]))) for r in proven) == expected
    assert {r["folded"] for r in proven} == {root}


def test_a_changed_row_fails_its_proof(docs):
    built = manifest.build(docs.withColumn("altered", F.lower("text")), keep=["altered", "lang", "n_chars"])
    asked = built.leaves.where("row.key IN (7, 8, 93, 500)")
    shown = manifest.leaf_digest(*[F.col(f"row.{f}") for f in ("key", "group", "lang", "n_chars", "altered")])
    proven = manifest.prove(built, asked).withColumn("holds", manifest.folded_root(shown, F.col("proof")) == built.root)
    same = {r["row"]["key"]: r["holds"] for r in proven.collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id IN (7, 8, 93, 500)").collect()}
    assert same == {i: t == (t and t.lower()) or t is None for i, t in texts.items()} and len(set(same.values())) == 2


def test_manifest_of_nothing_and_of_one_row(docs, empty):
    nothing = manifest.build(empty)
    assert nothing.root is None and manifest.prove(nothing, nothing.leaves).count() == 0
    one = manifest.build(docs.where("doc_id = 500"))
    (row,) = manifest.prove(one, one.leaves).collect()
    assert row["leaf"] == row["subroot"] == one.root and row["proof"] == []


def ranked(documents: list[tuple], queries: dict, k: int) -> set[tuple]:
    """Scores of all documents for all queries, term by term."""
    counts = [Counter(TERM.findall((text or "").translate(SMALL))) for _, text in documents]
    sizes = [sum(c.values()) for c in counts]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    holding = Counter(term for c in counts for term in c)
    out = set()
    for query, text in queries.items():
        scored = []
        for (key, _), c, size in zip(documents, counts, sizes):
            scaled = 10 + 90 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * scaled))
                        for t in set(TERM.findall((text or "").translate(SMALL))) if t in c)
            if score:
                scored.append((-score, key is None, key))
        out |= {(query, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k])}
    return out


@pytest.mark.parametrize("k,shard_terms", [(10, 300), (3, 4_000_000), (100, 2_000)])
def test_search_equals_scoring_every_document(spark, docs, rows, k, shard_terms):
    queries = {1: "w1 w2 w3 MIXED w4 w5 w6 w7 w8 w9", 2: "É ñandú unknown w10", 3: "unknown", 4: None, 5: "", 6: "w11", 7: " ".join(f"w{i}" for i in range(60))}
    asked = spark.createDataFrame([*queries.items(), (8, "w1 w2"), (8, "w2 w3")], "item_id long, text string")
    found = lexical_search.search(lexical_search.build_index(docs, shard_terms=shard_terms), asked, k=k).collect()
    assert set(map(tuple, found)) == ranked([(r[0], r[4]) for r in rows], queries | {8: "w1 w2 w3"}, k)


def test_search_without_documents_or_queries(spark, docs, empty):
    asked = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(empty), asked).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), asked.where("false")).count() == 0


def test_pairs_bound_tighter_than_single_terms():
    import numpy as np
    import pandas as pd

    # Term a is at its best in the first document, b in the last; only the middle one holds both.
    lists = pd.DataFrame({"shard": 0, "term": [None, "a", "b"], "keys": [np.array([5, 6, 7]), np.array([]), np.array([])],
                          "places": [None, np.array([0, 1]), np.array([1, 2])], "counts": [np.array([9, 30, 9]), np.array([9, 1]), np.array([1, 9])]})
    shard = lexical_search._Shard(lists, {"a": 1000, "b": 1000}, 3, 48)
    (joint,) = shard.joint("a", "b", 5)
    assert joint == shard.lists["a"][1][1] + shard.lists["b"][1][0] < shard.most["a"] + shard.most["b"]
    assert shard.best(["a", "b"], {("a", "b"): np.array([joint])}, 2)[0].tolist() == [0, 2]


def repeated(words: list[str], width: int) -> list[int]:
    runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    times = Counter(runs)
    return sorted({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(width)})


def test_repetition_equals_counting_runs(docs, rows, empty):
    expected = Counter()
    for row in rows:
        text = row[4] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        times = Counter(lines)
        covered = {n: repeated(words, n) for n in (2, 8)}
        expected[row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(times),
                 sum(len("".join(WORD.findall(line))) for line in lines if times[line] > 1),
                 *[len(c) for c in covered.values()], *[sum(len(words[i]) for i in c) for c in covered.values()]] += 1
    found = repetition.repetition(docs, widths=(2, 8)).collect()
    assert Counter((*r[:6], r[6][2], r[6][8], r[7][2], r[7][8]) for r in found) == expected
    assert repetition.repetition(empty).count() == 0


def test_repetitive_texts_break_rules_and_honest_ones_do_not(spark):
    honest = " ".join(f"word{i}" for i in range(200))
    texts = {1: honest, 2: "\n".join(["buy it now here today"] * 20), 3: " ".join(["la"] * 60), 4: None, 5: honest + " " + " ".join(honest.split()[:20])}
    judged = repetition.repetition(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).withColumn("broken", repetition.broken_rules())
    broken = {r["doc_id"]: r["broken"] for r in judged.collect()}
    assert broken[1] == broken[4] == broken[5] == [] and "repeated_lines" in broken[2] and "repeated_runs_10" in broken[3]
