"""Packing documents into training sequences of a fixed number of tokens.

A document is its token ids and an end id. Only a document longer than a
sequence is cut. Pieces above a third of a sequence fit at most two to a
sequence, so they are matched first: the longest left takes the longest partner
that fits. Shorter pieces then fill the tightest gap that holds them, longest first.

The plan needs only the number of pieces of each length, at most one number per
possible length whatever the size of the corpus. It tells for each length which
sequences its first, second, ... piece goes to. Pieces are numbered within their
length in parallel and look up their place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.words import in_parts
from riskframe.session import written
from riskframe.sources.tables import read_raw

SEQUENCE_TOKENS = 4096
END_ID = 1
# Words whose ids a task remembers: those it met last.
KNOWN_WORDS = 400_000
# The first character after the Latin, Greek and Cyrillic letters. In other scripts, a letter may be normalised to a letter and a mark.
# A capital sigma is excepted too, as its small form depends on its place in the word.
FIRST_OTHER = "\u0530"
# Pieces of one length that are numbered by one task.
NUMBERED_TOGETHER = 100_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering the ids of the words it met last.

    Words are kept in two halves. When the newer half is full, it becomes the older one and
    what was there is forgotten; a word of the older half that occurs again moves to the newer.
    Common words therefore stay, however many rare ones come by.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``: no token of
    such a tokenizer depends on what lies beyond the next blank.
    """

    def __init__(self, path: str, special: str = "<|endoftext|>"):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = special
        self._special_id = self._tokenizer.token_to_id(special)
        # The last token of each run of letters or of signs is marked in the vocabulary.
        vocabulary = self._tokenizer.get_vocab()
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of new words, put together from their letters and the signs after them.

        Letters and signs never share a token and case does not count, so a word that is known
        in another case, or with other signs after it, needs no new encoding.
        """
        found, stems, parts = {}, {}, []
        for word in words:
            letters = word.rstrip(punctuation)
            lower = letters.lower()
            if lower.isalpha() and max(letters) < FIRST_OTHER and "Σ" not in letters:
                parts.append((word, lower, word[len(letters) :]))
                stems[lower] = self._known.get(lower) or self._older.get(lower)
            else:
                found[word] = b""
        found = self._encode_apart(list(found))
        stems |= self._encode_letters([stem for stem, ids in stems.items() if ids is None])
        signs = self._encode_apart(list({after for _, _, after in parts}))
        return found | stems | {word: stems[stem] + signs[after] for word, stem, after in parts}

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """One call for all words, each a single run of letters, which its last token ends."""
        if not words:
            return {}
        ids = self._ids(" ".join(words))
        ends = np.flatnonzero(self._ends_run[ids]) + 1
        return self._encode_apart(words) if len(ends) != len(words) else _cut(words, ids, np.concatenate([[0], ends[:-1]]), ends)

    def _encode_apart(self, words: list[str]) -> dict[str, bytes]:
        """One call for all words, kept apart by the special token; a word that holds it goes alone."""
        plain = [w for w in words if self._special not in w]
        found = {w: self._ids(w).tobytes() for w in words if self._special in w}
        if plain:
            ids = self._ids(self._special.join(plain))
            ends = np.append(np.flatnonzero(ids == self._special_id), len(ids))
            found |= _cut(plain, ids, np.concatenate([[0], ends[:-1] + 1]), ends)
        return found

    def _ids(self, text: str) -> np.ndarray:
        # This call leaves out the character spans, which take as long as the ids.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for first in range(0, len(texts), 256):
            split = [text.replace("\n", " ").split(" ") for text in texts[first : first + 256]]
            missing = set().union(*split).difference(self._known)
            again = {w: self._older[w] for w in missing if w in self._older}
            self._known |= again | self._encode(missing.difference(again))
            ids = self._known.__getitem__
            for words in split:
                yield np.frombuffer(b"".join(map(ids, words)), "<u4")
            if len(self._known) > KNOWN_WORDS // 2:
                self._known, self._older = {}, self._known


def _cut(words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, bytes]:
    data = ids.tobytes()
    return {w: data[4 * a : 4 * b] for w, a, b in zip(words, starts.tolist(), ends.tolist())}


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that each starts with the words of the last."""
    return WordEncoder(path)


def _pieces(path: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for batch in in_parts(batches):
            rows = []
            for key, ids in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((key, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if keep_ids else None))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "ids"])

    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first piece, pieces, first sequence, pieces per sequence, offset).

    ``counts`` has the number of pieces of each length. Sequences are handled in runs of
    equal content, so the work depends on the number of lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    plan = []
    used = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], pieces, sequence, each, offset))
        placed[length] += pieces

    def open_gap(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[fits - 1] if fits else None
        if partner is None:
            n = left[longest]
            put(longest, n, used, 1, 0)
            left[longest] = 0
        elif partner == longest:
            n = left[longest] // 2
            put(longest, 2 * n, used, 2, 0)
            left[longest] -= 2 * n
        else:
            n = min(left[longest], left[partner])
            put(longest, n, used, 1, 0)
            put(partner, n, used, 1, longest)
            left[longest] -= n
            left[partner] -= n
        open_gap(capacity - longest - (partner or 0), used, n)
        used += n
        large = [x for x in large if left[x]] if not left[longest] or partner is not None and not left[partner] else large

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        pieces = left[length]
        while pieces:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, sequence, n = capacity, used, -(-pieces // (capacity // length))
                used += n
            each = min(gap // length, pieces)
            full = min(n, pieces // each)
            put(length, full * each, sequence, each, capacity - gap)
            pieces -= full * each
            open_gap(gap - each * length, sequence, full)
            open_gap(gap, sequence + full, n - full)
    return plan


def numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add ``rank``, the number of each piece among those of its length, from 0.

    A length with many pieces is numbered in several parts, whose sizes give the offsets.
    The two small tables hold one row per length, and one per part.
    """
    spark = pieces.sparkSession
    parts = spark.createDataFrame([(n, -(-c // NUMBERED_TOGETHER)) for n, c in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.expr("pmod(xxhash64(id, piece), parts)"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("id", "piece")
    return dealt.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before")).drop("part", "parts", "before")


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None,
         end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with its place in the packed sequences.

    Returns ``key``, ``piece``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; with ``keep_ids`` also ``ids``. A NULL or
    empty text is its end id alone. Rows that repeat a key are packed each on their own.
    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to the variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    pieces = written(spark, texts.mapInPandas(_pieces(path, capacity, end_id, keep_ids), schema), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_sequences(counts, capacity),
                                  "length long, first_rank long, pieces long, first_sequence long, each long, slot_offset long")
    nth = F.col("rank") - F.col("first_rank")
    placed = numbered(pieces, counts).join(F.broadcast(slots), "length").where((nth >= 0) & (nth < F.col("pieces")))
    columns = [F.col("id").alias(key), "piece", "start", "length", "ids_crc32",
               (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
               (F.col("slot_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset")]
    return placed.select(*columns, *(["ids"] if keep_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: (sequence_id, ids), from a packing that kept the ids."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 4,096 tokens."""
    return pack(read_raw(spark, data_dir, "documents"))
