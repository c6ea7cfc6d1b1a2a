"""Removal of passages that occur earlier in the corpus, found through fixed blocks.

A repeated run of 20 words contains, wherever it lies, one whole block of 10
words that starts at a multiple of 10 in the other text. So it is enough to

1. index the non-overlapping 10-word blocks of every text;
2. probe the index with every rolling 10-word window of every text;
3. around the hits, extend to 20-word windows and keep the first occurrence of each.

The union of the windows that are not first is the set of maximal repeats.

Texts are read in chunks of about a million words. Hashes are sent, packed, to
the task that owns their range; what it finds goes back to the chunk. A hash
that a chunk holds several times is settled within the chunk and sent at most once, so a
passage found in a third of all documents does not load its owner.
The index works on short hashes, which only select windows to look at; windows
themselves are compared on 96 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.rows import numbered
from riskframe.llm.words import rolling_hashes, split_words, word_hashes
from riskframe.sources.tables import read_raw

WINDOW = 20
BLOCK = 10
CHUNK_WORDS = 1_000_000
_OTHER_STEP = np.uint64(0xD6E8FEB86659FD93)
_SENT = "part int, chunk long, ids binary, starts binary, hashes binary, more binary, docs binary, places binary, aligned long, found binary"
_FOUND = "chunk long, ids binary, starts binary, found binary"


def _pack(numbers: np.ndarray) -> bytes:
    """Mostly growing integers as differences, bytes of equal weight together, so that the shuffle compresses them."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


class _Chunk:
    """Texts in order of their ids, with their word hashes end to end. ``starts`` has the first place of each text."""

    def __init__(self, number: int, rows: list[tuple]):
        rows.sort(key=lambda r: r[0])
        self.number = number
        self.ids = np.array([r[0] for r in rows], np.int64)
        lengths = np.array([len(r[1]) for r in rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.words = np.concatenate([r[1] for r in rows])
        self.hits = [r[2] for r in rows]
        self.text_of = np.repeat(np.arange(len(rows)), lengths)

    def whole(self, width: int) -> np.ndarray:
        """The places where a run of ``width`` words ends within its text."""
        n = max(0, len(self.words) - width + 1)
        return np.arange(n) + width <= self.starts[1:][self.text_of[:n]]


def _chunks(batches: Iterator[pd.DataFrame], size: int, hits: bool) -> Iterator[_Chunk]:
    """Chunks of about ``size`` words of the texts that can hold a window; with ``hits``, of those with hits."""
    number = TaskContext.get().partitionId() << 32
    rows, held = [], 0
    for batch in batches:
        for doc, text, hit in zip(batch["id"], batch["text"], batch["hits"] if hits else [None] * len(batch)):
            if hits and hit is None:
                continue
            words = word_hashes(split_words(text))
            if len(words) < WINDOW:
                continue
            rows.append((doc, words, hit))
            held += len(words)
            if held >= size:
                yield _Chunk(number, rows)
                rows, held, number = [], 0, number + 1
    if rows:
        yield _Chunk(number, rows)


def _send(chunk: _Chunk, parts: int, owner: np.ndarray, settled: np.ndarray, columns: dict[str, np.ndarray], places: np.ndarray,
          aligned: np.ndarray | None = None) -> pd.DataFrame:
    """One row per owner with what the chunk asks it, and one with the table of texts and what is already settled."""
    order = np.lexsort((places, owner)) if aligned is None else np.lexsort((places, ~aligned, owner))
    bounds = np.searchsorted(owner[order], np.arange(parts + 1))
    rows = [{"part": chunk.number % parts, "chunk": chunk.number, "aligned": 0, "ids": _pack(chunk.ids), "starts": _pack(chunk.starts), "found": _pack(settled)}]
    for part in np.flatnonzero(np.diff(bounds)):
        mine = order[bounds[part] : bounds[part + 1]]
        first = 0 if aligned is None else int(aligned[mine].sum())
        row = {"part": part, "chunk": chunk.number, "aligned": first, "places": _pack(places[mine])}
        rows.append(row | {name: (_pack(v[mine]) if name == "docs" else v[mine].tobytes()) for name, v in columns.items()})
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _SENT.split(", ")]).astype({"part": "int32", "chunk": "int64", "aligned": "int64"})


def _probes(parts: int, size: int):
    """For each chunk: every rolling window of BLOCK words, sent to the owner of its hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches, size, False):
            places = np.flatnonzero(chunk.whole(BLOCK))
            hashes = rolling_hashes(chunk.words, BLOCK)[places]
            aligned = (places - chunk.starts[chunk.text_of[places]]) % BLOCK == 0
            order = np.argsort(hashes, kind="stable")
            first = np.concatenate([[True], np.diff(hashes[order]) != 0])
            group = np.cumsum(first) - 1
            repeated = np.bincount(group)[group] > 1
            settled = np.sort(places[order[repeated]])
            # Of a repeated hash, one block goes to the index, for the other chunks; its place is known to be a hit already.
            block = np.zeros(group[-1] + 1, np.int64) - 1
            in_block = aligned[order]
            block[group[in_block]] = order[in_block]
            sent = np.concatenate([order[~repeated], np.unique(block[group[repeated & (block[group] >= 0)]])])
            hashes, places, aligned = hashes[sent], places[sent], aligned[sent]
            yield _send(chunk, parts, ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), settled,
                        {"hashes": hashes.astype(np.uint32)}, places, aligned)

    return run


def _passed_on(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.loc[rows["ids"].notna(), ["chunk", "ids", "starts", "found"]]


def _found(asked: pd.DataFrame, hit: np.ndarray, lengths: list[int]) -> pd.DataFrame:
    """What an owner tells each chunk: the places among those it asked for that ``hit`` marks."""
    out = []
    for chunk, places, marks in zip(asked["chunk"], asked["places"], np.split(hit, np.cumsum(lengths)[:-1])):
        if marks.any():
            out.append({"chunk": chunk, "ids": None, "starts": None, "found": _pack(_unpack(places)[marks])})
    return pd.DataFrame(out, columns=["chunk", "ids", "starts", "found"])


def _look_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Index the blocks of one range of hashes and mark the windows that match a block elsewhere."""
    asked = rows[rows["hashes"].notna()]
    if asked.empty:
        return _passed_on(rows)
    hashes = [np.frombuffer(h, np.uint32) for h in asked["hashes"]]
    index, times = np.unique(np.concatenate([h[:n] for h, n in zip(hashes, asked["aligned"])]), return_counts=True)
    hit = np.zeros(sum(map(len, hashes)), bool)
    if len(index):
        everything = np.concatenate(hashes)
        at = np.minimum(np.searchsorted(index, everything), len(index) - 1)
        is_block = np.concatenate([np.arange(len(h)) < n for h, n in zip(hashes, asked["aligned"])])
        # A block finds itself; it needs another one.
        hit = (index[at] == everything) & (~is_block | (times[at] > 1))
    return pd.concat([_passed_on(rows), _found(asked, hit, list(map(len, hashes)))])


def _windows(parts: int, size: int):
    """For each chunk: the windows of WINDOW words around hits, sent to the owner of their hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches, size, True):
            hits = np.zeros(len(chunk.words) + 1, np.int64)
            for start, packed in zip(chunk.starts, chunk.hits):
                hits[start + 1 + _unpack(packed)] = 1
            before = np.cumsum(hits)
            n = len(chunk.words) - WINDOW + 1
            # A window holds the blocks that start in its first WINDOW - BLOCK + 1 places.
            places = np.flatnonzero(chunk.whole(WINDOW) & (before[WINDOW - BLOCK + 1 :][:n] > before[:n]))
            one, two = rolling_hashes(chunk.words, WINDOW)[places], rolling_hashes(chunk.words, WINDOW, _OTHER_STEP)[places]
            order = np.lexsort((places, two, one))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
            settled, sent = np.sort(places[order[~first]]), order[first]
            one, two, places = one[sent], two[sent], places[sent]
            yield _send(chunk, parts, ((one >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), settled,
                        {"hashes": one, "more": (two >> np.uint64(32)).astype(np.uint32), "docs": chunk.ids[chunk.text_of[places]]}, places)

    return run


def _not_first(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the windows of one range of hashes that also occur in a text with a smaller id."""
    asked = rows[rows["hashes"].notna()]
    if asked.empty:
        return _passed_on(rows)
    one = [np.frombuffer(h, np.uint64) for h in asked["hashes"]]
    lengths = list(map(len, one))
    one, two = np.concatenate(one), np.concatenate([np.frombuffer(h, np.uint32) for h in asked["more"]])
    docs = np.concatenate([_unpack(d) for d in asked["docs"]])
    order = np.lexsort((docs, two, one))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
    return pd.concat([_passed_on(rows), _found(asked, later, lengths)])


def _by_text(rows: pd.DataFrame) -> pd.DataFrame:
    """What all owners found for a chunk, as places within each text."""
    table = rows[rows["ids"].notna()].iloc[0]
    ids, starts = _unpack(table["ids"]), _unpack(table["starts"])
    places = np.unique(np.concatenate([_unpack(f) for f in rows["found"]]))
    text = np.searchsorted(starts, places, side="right") - 1
    bounds = np.searchsorted(text, np.arange(len(ids) + 1))
    some = np.flatnonzero(np.diff(bounds))
    return pd.DataFrame({"found_id": ids[some], "hits": [_pack(places[bounds[i] : bounds[i + 1]] - starts[i]) for i in some]})


def _asked(texts: DataFrame, ask, answer, parts: int, size: int) -> DataFrame:
    """Send what ``ask`` makes of the texts to the owners, ``answer`` it there, and gather the answers by text."""
    found = texts.mapInPandas(ask(parts, size), _SENT).groupBy("part").applyInPandas(answer, _FOUND)
    return found.groupBy("chunk").applyInPandas(_by_text, "found_id long, hits binary")


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, hits in zip(batch["text"], batch["hits"]):
            words = split_words(text)
            removed = np.zeros(len(words) + 1, np.int64)
            if hits is not None:
                starts = _unpack(hits)
                np.add.at(removed, starts, 1)
                np.add.at(removed, starts + WINDOW, -1)
            gone = np.cumsum(removed)[:-1] > 0
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if hits is not None else words
            rows.append((len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
        yield pd.DataFrame({"key": batch["key"]} | dict(zip(["n_words", "n_removed", "kept_text"], map(list, zip(*rows)))))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None,
                   chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Every text without the passages of 20 or more words that occur earlier.

    Words are separated by ASCII white space and compared unchanged. A word goes if a run
    of 20 words that covers it also starts earlier: in a text with a smaller key, or
    further ahead in the same text. Runs are judged on the input, not on what is left.
    Returns ``key`` (an integer), ``n_words``, ``n_removed`` and ``kept_text``, with the
    kept words joined by one space.

    A NULL text counts as empty. Rows with a NULL key are left as they are. Rows that
    repeat a key are texts of their own, one after the other, so the first of several equal
    rows keeps its passages. ``parts`` is the number of hash ranges; by default it follows the input's
    partitions, so that a range holds a bounded number of hashes at any size.
    ``chunk_words`` bounds what a task holds at a time, beyond one text.
    """
    texts = numbered(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key", "id")
    texts = texts.select("key", F.when(F.col("key").isNotNull(), F.col("id")).alias("id"), "text")
    parts = parts or 4 * texts.rdd.getNumPartitions()
    told = texts.where("id IS NOT NULL")
    hits = _asked(told, _probes, _look_up, parts, chunk_words)
    # The key is not needed here, but with the same columns both joins share one shuffle of the texts.
    with_hits = texts.join(hits, texts["id"] == hits["found_id"], "left").select("key", "id", "text", "hits")
    repeats = _asked(with_hits, _windows, _not_first, parts, chunk_words)
    marked = texts.join(repeats, texts["id"] == repeats["found_id"], "left").select("key", "id", "text", "hits")
    return marked.mapInPandas(_kept, "key long, n_words long, n_removed long, kept_text string").withColumnRenamed("key", key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many belong to passages found earlier, and a digest of the rest."""
    kept = remove_repeats(read_raw(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
