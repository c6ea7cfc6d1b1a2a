"""Quality rules on repetition: how much of a text lies in word runs and lines that it repeats.

The words of a text are hashed once. A rolling hash then gives every run of n words
for each length n, and sorting those hashes finds the runs that occur more than once.
A word counts as repeated for a length if any such run covers it, however many runs
overlap there, so the share of repeated characters lies between 0 and 1. Whole lines
that occur more than once are measured the same way.

A refrain that is varied a little escapes the long runs but not the short ones, and one
that is repeated whole shows in all of them, so every length has the same limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import in_parts, rolling_hashes, word_hashes
from riskframe.sources.tables import read_raw

# Lengths of the runs of words that are looked for.
WIDTHS = (5, 6, 7, 8, 9, 10)
# Largest share of a text's word characters that may lie in repeated runs of one length, or in repeated lines.
MOST_REPEATED = 0.3
# A text needs this many words, and at most this percentage of them in repeated runs of BASE_WIDTH words.
LEAST_WORDS = 20
BASE_WIDTH = 8
MOST_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# Characters of the texts that a task measures at once.
PART_CHARS = 2_000_000

_TEXT_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLANKS = np.zeros(256, bool)
_BLANKS[[0x20, *range(0x09, 0x0E)]] = True


def word_lengths(raw: bytes) -> np.ndarray:
    """Code points of every word of a UTF-8 text."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], ~_BLANKS[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points[edges[1::2]] - points[edges[::2]]


def repeated_words(hashes: np.ndarray, text_of: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a run of ``width`` words that its text holds at least twice, the first time included.

    ``hashes`` has the words of several texts one after the other, ``text_of`` the number of each word's text.
    """
    covered = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(text_of[: len(hashes) - width + 1] == text_of[width - 1 :]) if len(hashes) >= width else covered[:0]
    # The number of the text goes into the hash, so that a run never equals one of another text.
    runs = rolling_hashes(hashes, width)[starts] ^ (text_of[starts].astype(np.uint64) * _TEXT_STEP)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        starts = starts[twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs]
        for i in range(width):
            covered[starts + i] = True
    return covered


def repeated_lines(raw: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the word characters of all lines that occur more than once."""
    lines = Counter(line for line in raw.split(b"\n") if line.strip())
    later = sum(lines.values()) - len(lines)
    return later, sum(n * int(word_lengths(line).sum()) for line, n in lines.items() if n > 1) if later else 0


def measure(texts: list[str | None], widths: tuple[int, ...]) -> pd.DataFrame:
    """The measures of :func:`repetition` for each text, those by width as lists."""
    raws = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words = [raw.split() for raw in raws]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    text_of = np.repeat(np.arange(len(texts)), counts)
    lengths = word_lengths(b"\n".join(raws))
    summed = lambda values: np.bincount(text_of, values, len(texts)).astype(np.int64)
    hashes = word_hashes([w for part in words for w in part])
    covered = [repeated_words(hashes, text_of, width) for width in widths]
    lines = [repeated_lines(raw) for raw in raws]
    return pd.DataFrame({
        "n_words": counts, "word_chars": summed(lengths), "n_symbols": [len(r) - len(r.translate(None, SYMBOLS)) for r in raws],
        "n_dup_lines": [n for n, _ in lines], "dup_line_chars": [n for _, n in lines],
        "repeated_words": list(np.stack([summed(c) for c in covered], 1)),
        "repeated_chars": list(np.stack([summed(c * lengths) for c in covered], 1)),
    })


def _together(texts: pd.Series) -> Iterator[slice]:
    """Runs of texts to be measured at once: PART_CHARS characters, or a single longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > PART_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += length
    yield slice(first, len(texts))


def _measured(widths: tuple[int, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            for rows in _together(batch["text"]):
                yield measure(batch["text"].iloc[rows].tolist(), widths).assign(id=batch["id"].iloc[rows].to_numpy())

    return run


def repetition(docs: DataFrame, key: str = "doc_id", text: str = "text", widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """One row per row of ``docs`` with what it repeats within itself.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``dup_line_chars`` (characters of all lines that
    occur more than once), and the maps ``repeated_words`` and ``repeated_chars`` from each
    width to what lies in repeated runs of so many words.

    A NULL text, like an empty one, has none of these: all counts are 0. Rows are judged each
    on their own, so repeated rows, repeated or NULL keys and other columns change nothing. An
    empty table gives an empty result. A text is held whole by one task, in arrays of a
    few numbers per word.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, "
              "repeated_words array<long>, repeated_chars array<long>")
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(_measured(widths), schema)
    by_width = F.array(*[F.lit(w) for w in widths])
    return found.select(F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars",
                        F.map_from_arrays(by_width, "repeated_words").alias("repeated_words"),
                        F.map_from_arrays(by_width, "repeated_chars").alias("repeated_chars"))


def broken_rules(widths: tuple[int, ...] = WIDTHS, most: float = MOST_REPEATED) -> Column:
    """Names of the rules that a row of :func:`repetition` breaks, as an array; empty for a text to keep."""
    measured = {"repeated_lines": F.col("dup_line_chars")} | {f"repeated_runs_{w}": F.col("repeated_chars")[w] for w in widths}
    return F.array_compact(F.array(*[F.when(part > F.col("word_chars") * F.lit(most), F.lit(rule)) for rule, part in measured.items()]))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats within itself, and whether it is kept."""
    found = repetition(read_raw(spark, data_dir, "documents"))
    repeated = F.col("repeated_words")[BASE_WIDTH]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * F.col("n_words"))
    broken = broken_rules()
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"))
