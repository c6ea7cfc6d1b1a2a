"""Token counts of the sections of a document.

A document is encoded once, as a whole, so that its sections add up to exactly the
tokens a model would read. Every token covers a span of characters; the spans are
joined with the spans of the sections. A token that crosses a boundary goes, by the
chosen rule, to the section that holds its first character (``first``) or the most
of its bytes (``most``; the earlier one on a tie).
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import read_raw

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's makers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
# White space as the pattern understands it, in runs so long that matching them against the pattern fails.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def _encoding(path: str):
    """The encoding of a rank file, and the number of bytes of each of its tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoding, text: str) -> list[int]:
    """The tokens of a whole text, also if it has very long runs of white space.

    The pattern makes such a run one piece, but for its last character if something
    follows, which may join that. The run is therefore cut out there and encoded as it is.
    """
    ids, done = [], 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        ids += encoding.encode_ordinary(text[done : blanks.start()]) + encoding._encode_single_piece(text[blanks.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, both given by where they end; sections follow each other without gaps."""
    starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        # Only tokens that cross a boundary are looked at one by one.
        for i in np.flatnonzero(token_ends > section_ends[section]):
            last = int(np.searchsorted(section_ends, token_ends[i]))
            cuts = np.concatenate([[starts[i]], section_ends[section[i] : last], [token_ends[i]]])
            section[i] += int(np.diff(cuts).argmax())
    return np.bincount(section, minlength=len(section_ends))


def _count(path: str, rule: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = _encoding(path)
        for batch in batches:
            rows = []
            for key, names, parts in zip(batch["id"], batch["names"], batch["parts"]):
                parts = [p or "" for p in parts]
                sizes = [len(p.encode()) for p in parts]
                ids = np.array(encode(encoding, "".join(parts)), np.int64)
                tokens = attribute(np.cumsum(lengths[ids]), np.cumsum(sizes), rule) if len(ids) else np.zeros(len(parts), int)
                ends = np.cumsum([len(p) for p in parts])
                rows += zip([key] * len(parts), range(len(parts)), names, ends - [len(p) for p in parts], ends, tokens)
            yield pd.DataFrame(rows, columns=["id", "section", "name", "start", "end", "n_tokens"])

    return run


def count_fields(docs: DataFrame, key: str, fields: list[str], tokenizer_dir: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens of each field of a row, where the fields are read one after the other as one text."""
    return _counted(docs.select(F.col(key).alias("id"), F.array(*[F.lit(f) for f in fields]).alias("names"),
                                F.array(*[F.col(f).cast("string") for f in fields]).alias("parts")), key, tokenizer_dir, rule)


def count_sections(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, rule: str = "first") -> DataFrame:
    """Tokens of each line of a text; a line includes its line break.

    Returns ``key``, ``section`` (from 0), ``name`` ("line"), ``start`` and ``end`` (code
    points), ``n_tokens``. A NULL or empty text is one empty section without tokens. Rows that
    repeat a key are counted each on their own; an empty table gives an empty result. A text
    is encoded whole by one task, however long it is.
    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"(?<=\n)(?!\z)", -1)
    return _counted(docs.select(F.col(key).alias("id"), F.transform(lines, lambda _: F.lit("line")).alias("names"), lines.alias("parts")),
                    key, tokenizer_dir, rule)


def _counted(sections: DataFrame, key: str, tokenizer_dir: str | None, rule: str) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    kind = sections.schema["id"].dataType.simpleString()
    schema = f"id {kind}, section int, name string, start long, end long, n_tokens long"
    return sections.mapInPandas(_count(path, rule), schema).withColumnRenamed("id", key)


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_sections(read_raw(spark, data_dir, "documents"))
