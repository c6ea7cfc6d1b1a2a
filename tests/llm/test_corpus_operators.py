"""Corpus operators against brute force, on small made-up texts with empty, NULL, repeated and very long ones."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import exact_dedup, language, mixing, near_dedup, packing, secret_scan, sketches, substring_dedup, token_counts, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, hash string"


def made_up_texts() -> dict[int, str | None]:
    """Texts of invented words: near copies, shared passages, repeats within a text, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)] + ["É", "ñandú", "Mixed", "MIXED"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = words(35), words(120)
    texts = [words(rng.randint(1, 150)) for _ in range(40)]
    for i in range(12):
        texts.append(words(15) + passage + words(rng.randint(0, 20)))
        copy = list(base)
        for _ in range(i % 6 * 3):
            copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(1000)
        texts.append(copy)
    texts += [passage + passage, words(6000), ["one"], ["one", "two"], ["ONE", "two"]]
    joined = [rng.choice([" ", "\n", "\t"]).join(t) for t in texts] + ["", None, " \n ", " ", "a\x1cb"]
    joined += joined[:5] + [joined[41]] * 6
    ids = rng.sample(range(-50, 1000), len(joined))
    return dict(zip(ids, joined))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c", "a"][n % 5], ["en", None][n % 2], "x") for n, (i, t) in enumerate(texts.items())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    rows = exact_dedup.duplicate_groups(docs, capacity=5).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_texts_that_share_a_hash_stay_apart(docs, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_hash", lambda text: F.xxhash64(F.length(text) % 7))
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.duplicate_groups(docs, capacity=2).collect()}
    assert found == {i: (max(groups[t or ""]), len(groups[t or ""])) for i, t in texts.items()}


def test_overfull_buckets_split_until_they_fit():
    counts = {0: 9, 1: 1, 5: 4, 7: 3}
    slots = dict(exact_dedup.split_buckets(counts, 3, 5))
    held = Counter()
    for slot, bucket in slots.items():
        held[bucket] += counts.get(slot, 0)
    assert sorted(slots) == list(range(8)) and all(n <= 5 or list(slots.values()).count(b) == 1 for b, n in held.items())


def test_near_groups_equal_all_pairs(docs, texts, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    for r in near_dedup.near_duplicates(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]]), r
        assert r["kept"] == (r["component_id"] == r["doc_id"])
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_passages_equal_a_scan_in_order(docs, texts, empty):
    seen, expected = set(), {}
    for i in sorted(texts):
        w = WORD.findall(texts[i] or "")
        gone = set()
        for p in range(len(w) - 19):
            run = tuple(w[p : p + 20])
            if run in seen:
                gone.update(range(p, p + 20))
            seen.add(run)
        expected[i] = (len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone))
    rows = substring_dedup.remove_repeats(docs, parts=3, chunk_words=300).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_first_of_repeated_rows_keeps_its_passages(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(25))
    rows = spark.createDataFrame([(7, a), (7, a), (7, b), (3, b), (None, a), (9, "short"), (9, "short")], "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in substring_dedup.remove_repeats(rows).collect()]
    assert Counter(kept) == Counter([(7, 60, 0, a), (7, 60, 60, ""), (7, 25, 25, ""), (3, 25, 0, b), (None, 60, 0, a), (9, 1, 0, "short"), (9, 1, 0, "short")])


def test_fingerprints(spark, docs, texts, empty):
    following = sketches.with_next(docs.select("doc_id", "text"), "doc_id", ["text"], group_rows=7)
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    assert {r["doc_id"]: r["next_text"] for r in following.collect()} == {i: texts[after[i]] for i in texts}
    assert sketches.with_next(empty, "doc_id", ["text"]).count() == 0

    a, b = " ".join(map(str, range(3000))), " ".join(map(str, range(1000, 4000)))
    row = spark.createDataFrame([(a, b, "x y")], "a string, b string, c string").select(*[sketches.sketch(F.col(c)).alias(c) for c in "abc"])
    r = row.select(sketches.resemblance(F.col("a"), F.col("b")).alias("near"), sketches.containment(F.col("a"), F.col("b")).alias("within"),
                   sketches.distinct_shingles(F.col("a")).alias("n"), sketches.resemblance(F.col("a"), F.col("c")).alias("far")).first()
    assert abs(r["near"] - 0.5) < 0.15 and abs(r["within"] - 2 / 3) < 0.2 and abs(r["n"] - 2996) < 900 and r["far"] == 0
    parts = spark.createDataFrame([(1, " ".join(map(str, range(i, i + 504)))) for i in range(0, 2500, 500)], "g int, t string")
    whole = spark.createDataFrame([(1, " ".join(map(str, range(3004))))], "g int, t string").where("false")
    merged = sketches.merge_sketches(parts.select("g", sketches.sketch(F.col("t")).alias("s")).unionByName(
        whole.select("g", sketches.sketch(F.col("t")).alias("s"))), ["g"], "s").first()["s"]
    one = spark.createDataFrame([(" ".join(map(str, range(2504))),)], "t string").select(sketches.sketch(F.col("t")).alias("s")).first()["s"]
    assert merged == one


def test_secrets(spark, empty):
    # Made-up credentials; none was ever valid.
    key, live = "AKIA" + "Q7" * 9, "Zx9" * 8
    rows = [(1, f"é token = '{key}' and again PASSWORD:abc secret=token:abcdef1", "a"), (2, f"api_key=\"{key}\" {live}", "b"), (3, live + "x", "a"),
            (4, "0123456789abcdef" * 2, "c"), (5, None, "c"), (6, f"({live}x)", "b"), (7, "", None)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    spans = {(r["key"], r["kind"], r["start"], r["end"]): r["live"] for r in found}
    text = rows[0][1]
    assert spans[(1, "assign", text.index("token"), text.index(key) + len(key))] is False
    assert spans[(1, "access", text.index(key), text.index(key) + len(key))] is False
    assert spans[(4, "hex", 0, 32)] is True
    # A bare token of one owner is reported, one that two owners share is not.
    assert [k for k in spans if k[1] == "bare"] == [(2, "bare", rows[1][1].index(live), len(rows[1][1]))]
    assert not [k for k in spans if k[0] == 1 and k[1] == "assign" and k[2] > text.index("PASSWORD")]
    assert secret_scan.scan(empty).count() == 0


def test_copied_documents_do_not_make_secrets_examples(spark):
    # Made-up credentials; none was ever valid.
    live, example = "Zx9" * 8, "Qy7" * 8
    rows = [(1, f"use {live} here", "b"), (2, f"use {live} here", "a"), (3, f"now {live}", "b"), (4, f"password={live}", "b"),
            (5, f"see {example}", "a"), (6, f"try {example}", "b"), (7, f"token={example}", None)]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["key"], r["kind"], r["repositories"], r["owners"], r["live"]) for r in found} == {
        (1, "bare", 4, 1, True), (2, "bare", 4, 1, True), (3, "bare", 4, 1, True), (4, "assign", 4, 1, True), (7, "assign", 3, 3, False)}


def test_secrets_of_rows_without_an_id_of_their_own(spark):
    # Made-up credentials; none was ever valid.
    rows = [(None, "password=abcdef1", "a"), (None, "none", "a"), (7, "token=abcdef2 token=abcdef3", "a"), (7, "secret: abcdef4", "b"), (8, None, "b")]
    found = secret_scan.secrets_by_document(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert Counter((r["doc_id"], r["n_assign"], r["spans"]) for r in found) == Counter(
        [(None, 1, "assign:0:16"), (None, 0, ""), (7, 2, "assign:0:13,assign:14:27"), (7, 1, "assign:0:15"), (8, 0, "")])


def test_mix_meets_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("b", 100), ("a", 10), ("c", 1000), (None, 50), ("d", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, "source").collect()}
    # Weights a 5, b 2, c 1, d 5, NULL 2: all but c reach twice their size, and c takes the rest.
    assert got == {"a": 20.0, "b": 200.0, "c": pytest.approx(1740 - 320), "d": 0.0, None: 100.0}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in mixing.mix(docs).collect())
    assert mixing.mix(empty).count() == 0


def test_words_in_another_case_or_before_other_signs_are_known(monkeypatch):
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    list(encoder.encode(["a quarrelsome neighbour"]))
    sent, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: sent.append(text) or ids(text))
    again = list(encoder.encode(["A Quarrelsome NEIGHBOUR!", "neighbour, quarrelsome."]))
    assert not any(c.isalpha() for text in sent for c in text.replace("<|endoftext|>", ""))
    assert [len(x) for x in again] == [len(ids("A Quarrelsome NEIGHBOUR!")), len(ids("neighbour, quarrelsome."))]


def test_words_of_any_script_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(c) for c in [*range(33, 0x600), *range(0x900, 0xA00), *range(0x1E00, 0x2000), 0xAC00, 0x4E00, 0xFB1D, 0x1F600]]
    texts = [f"{c} {c}. A{c} a{c}'s {c}B! Ab{c}'" for c in letters if not c.isspace()] + ["ΟΔΟΣ, οδος ΟΔΟΣ", "don't DON'T 'so' it's. <|endoftext|> x<|endoftext|>."]
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, packing.WordEncoder(path).encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_token(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    packed = packing.pack(docs, capacity=512, keep_ids=True).cache()
    pieces, held = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r["doc_id"]].append((r["piece"], r["ids"]))
        held[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in pieces.items()} == expected
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 512
    assert sum(r["n"] for r in packing.sequences(packed).select(F.size("ids").alias("n")).collect()) == sum(map(len, expected.values()))
    assert packing.pack(empty).count() == 0


def test_plan_places_each_piece_once():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([10, 64, 100])
        counts = {n: rng.choice([0, 1, 2, 7, 50]) for n in range(1, capacity + 1) if rng.random() < 0.4}
        load, ranks = Counter(), defaultdict(list)
        for length, first, n, sequence, each, offset in packing.plan_sequences(counts, capacity):
            ranks[length] += range(first, first + n)
            for k in range(n):
                load[sequence + k // each] += length
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
        assert all(v <= capacity for v in load.values())


def test_language_on_held_out_texts(spark, sf_dir, empty):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = language.fit_language_model(docs.where("doc_id % 4 != 2"), sample=60)
    told = language.identify(docs.where("doc_id % 4 = 2"), model).where("trim(text) != ''")
    assert told.where("lang = lang_pred").count() >= 0.97 * told.count() and told.where("rejected").count() == 0
    odd = language.identify(spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string"), model).collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in odd] == [("und", 0.0, True)] * 3
    assert language.identify(docs, language.fit_language_model(empty)).where("NOT rejected").isEmpty()


def test_tokens_of_sections_add_up(spark, docs, texts):
    encoding, _ = token_counts._encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    for rule in token_counts.RULES:
        total, cut = Counter(), defaultdict(list)
        for r in token_counts.count_sections(docs, rule=rule).orderBy("doc_id", "section").collect():
            total[r["doc_id"]] += r["n_tokens"]
            cut[r["doc_id"]].append((texts[r["doc_id"]] or "")[r["start"] : r["end"]])
        assert dict(total) == {i: len(encoding.encode_ordinary(t or "")) for i, t in texts.items()}
        assert {i: "".join(c) for i, c in cut.items()} == {i: t or "" for i, t in texts.items()}
    # Tokens end at 3, 7 and 12; the second crosses the boundary at 4, the third those at 8 and 9.
    ends, sections = np.array([3, 7, 12]), np.array([4, 8, 9, 12])
    assert token_counts.attribute(ends, sections, "first").tolist() == [2, 1, 0, 0]
    assert token_counts.attribute(ends, sections, "most").tolist() == [1, 1, 0, 1]


def test_a_blank_last_line_is_a_section(spark):
    rows = [(1, "a\n\n"), (2, "a\n"), (3, "\n\n\n"), (4, "a\r\n\r\n"), (5, "")]
    counted = token_counts.count_sections(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ends = {i: sorted(r["end"] for r in counted if r["doc_id"] == i) for i, _ in rows}
    assert ends == {1: [2, 3], 2: [2], 3: [1, 2, 3], 4: [3, 5], 5: [0]}


def test_web_records(spark, tmp_path):
    page = "<html><head><title>A &amp; B</title><script>var x='<p>no</p>'</script></head><body><p>café<br>two  words<a href='/l?a=1&amp;b=2'>go</a><!-- no"
    http = lambda kind, body: f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Two: a\r\nX-Two: b\r\n\r\n".encode() + body
    rows = [("<r1>", "http://h.example/x", "2026-01-01T00:00:00Z", http("text/html; charset=latin-1", page.encode("latin-1"))),
            ("<r2>", "http://h.example/i", None, http("image/png", b"\x89PNG")), ("<r3>", None, None, None), (None, "u", None, b"x")]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    found = {(r["refers_to"], r["record_type"]): r for r in records.collect()}
    assert set(found) == {("<r1>", "metadata"), ("<r1>", "conversion"), ("<r2>", "metadata"), ("<r3>", "metadata")}
    text, about = found["<r1>", "conversion"], found["<r1>", "metadata"]
    assert text["block"] == "A & B\ncafé\ntwo wordsgo" and about["concurrent_to"] == text["record_id"]
    assert '"http://h.example/l?a=1&b=2"' in about["block"] and about["block"].count("X-Two") == 2
    assert about["payload_digest"] == text["payload_digest"] == warc.digest(page.encode("latin-1"))
    warc.write_warc(records.where("record_type = 'conversion'").coalesce(1), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    head, body = part.read_bytes().split(b"\r\n\r\n", 1)
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert head.startswith(b"WARC/1.1\r\n") and body[length:] == b"\r\n\r\n" and hashlib.sha1(body[:length]).digest()


def test_next_rows_where_ids_are_clustered(spark):
    ids = [*range(300), *range(10**12, 10**12 + 300), -(10**15)]
    rows = sketches.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), "doc_id", ["text"], group_rows=50)
    down = sorted(ids, reverse=True)
    assert {r["doc_id"]: int(r["next_text"]) for r in rows.collect()} == dict(zip(down, down[1:] + down[:1]))


def test_links_and_titles():
    page = """<A class=x HREF = "a>b">1</a><a href=/two>2</a><abbr href=no><a name=q>3</a> href=no <a href='' id=1><a <a href=last"""
    assert warc.page_links(page) == ["a>b", "/two", "", "last"]
    assert warc.page_title("<title >A\n b</TITLE ><title>c</title>") == "A b"
    assert warc.page_title("<title>open") is None and warc.page_title("</title><title") is None
    assert warc.plain_text("a<br>b < c <i>d</i> <a") == "a\nb < c d <a"


@pytest.mark.parametrize("part", ["<title>", "<title ", "<a ", "<a href=x ", "<a href=", "<", "<!--", "<script>", "</script ", "<p ", "href="])
def test_pages_of_unclosed_tags_take_linear_time(part):
    start = time.process_time()
    page = part * 100_000
    for text in (page, page + ">"):
        warc.plain_text(text), warc.page_title(text), warc.page_links(text)
    assert time.process_time() - start < 5


def test_all_members_of_a_compressed_page_are_read():
    members = gzip.compress(b"one ") + gzip.compress(b"two ") + gzip.compress(b"three")
    for payload in (members, members + bytes(8)):
        assert warc.decoded({"content-encoding": "gzip"}, payload) == "one two three"
    assert warc.decoded({"content-encoding": "gzip"}, b"not packed") == "not packed"


def test_very_long_blank_runs_are_counted(spark, monkeypatch):
    encoding, _ = token_counts._encoding(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    texts = [a + blank * 40 + b for a in ("", "é", "x.") for b in ("", "a", "7", "!", "\u3042") for blank in (" ", "\n", "\t \u2003", " \r\n")]
    monkeypatch.setattr(token_counts, "LONG_BLANKS", re.compile(token_counts.LONG_BLANKS.pattern.replace("10000", "20")))
    assert all(token_counts.encode(encoding, t) == encoding.encode_ordinary(t) for t in [*texts, " ".join(texts)])
    rows = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b"), (1, "\u00a0" * 1_100_000)], "doc_id long, text string")
    counted = token_counts.count_sections(rows).collect()
    assert sorted(r["end"] for r in counted) == [1_100_000, 1_200_002] and all(r["n_tokens"] > 1000 for r in counted)
    assert token_counts.count_sections(rows.where("false")).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "one two three", "ab"[i % 2], "t", 1, 2, 3, 4, "i") for i in range(40)]
    names = "doc_id long, text string, source string, target string, source_size int, copies int, _size int, size int, id string"
    docs = spark.createDataFrame(rows, names)
    plain = mixing.mix(docs.select("doc_id", "text", "source"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {rows[0][3:]}
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in plain.collect())


def test_languages_of_rows_that_share_ids(spark):
    # Made-up texts in two invented languages; every id stands for one text of each.
    rng = random.Random(8)
    text = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60))
    rows = [(i, text(s), lang) for i in range(40) for lang, s in (("xx", ["sha", "the", "ing", "ow"]), ("yy", ["ello", "ata", "zzi", "che"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit_language_model(docs)).where("lang = lang_pred").count() == len(rows)


def test_long_texts_in_an_unknown_language_are_rejected(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    model = language.fit_language_model(docs.where("lang != 'de'"))
    judged = language.identify(docs, model).where("length(text) > 400").groupBy(F.col("lang") == "de").agg(F.avg(F.col("rejected").cast("int")))
    rejected = dict(judged.collect())
    assert rejected[True] > 0.8 and rejected[False] == 0
    short = model.predict(["Avec.", "the", "Как дела, что нового?"])
    assert list(short["rejected"]) == [False, False, True]
