"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by the tokenizer's pattern, and each match is merged on its
own. A match's merges run on a segment tree over its byte positions: every
leaf holds the rank of the pair that starts there, every inner node the lowest
rank below it, leftmost first. A merge updates the leaves of the live
neighbours and the nodes above them, so its price grows with the logarithm of
the match's length, and runs of thousands of equal characters stay cheap.

Ids are one binary value per document, unsigned 32-bit little-endian integers
in text order (the byte order of every platform Spark supports), which Spark can hash, store and measure without unpacking.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.rows import field
from harvestry.llm.words import Kept, Words

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FAN = 16  # children of a node
KEPT = 120_000  # entries of each of a worker's two caches
NO_PAIR = 1 << 62


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    # rank * n + position: the smallest is the lowest rank, leftmost first.
    leaves = [NO_PAIR if (rank := ranks.get(piece[i:i + 2])) is None else rank * n + i for i in range(n - 1)]
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    top, inner = levels[-1], len(levels) > 1
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while (best := min(top)) != NO_PAIR:
        start = best % n
        middle = end[start]
        stop = end[start] = end[middle]
        if stop < n:
            before[stop] = start
            rank = ranks.get(piece[start:end[stop]])
            leaves[start] = NO_PAIR if rank is None else rank * n + start
            leaves[middle] = NO_PAIR
        else:
            leaves[start] = NO_PAIR
            if middle < n - 1:
                leaves[middle] = NO_PAIR
        left = before[start]
        if left >= 0:
            rank = ranks.get(piece[left:stop])
            leaves[left] = NO_PAIR if rank is None else rank * n + left
        if inner:
            changed = {max(left, 0) // FAN, start // FAN, min(middle, n - 2) // FAN}
            for below, level in zip(levels, levels[1:]):
                for node in changed:
                    level[node] = min(below[node * FAN:node * FAN + FAN])
                changed = {node // FAN for node in changed}

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Vocabulary:
    """A rank file's encoder and decoder, with the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.bytes_of = {rank: piece for piece, rank in ranks.items()}
        pieces = Kept(lambda piece: array("I", merge(piece.encode(), ranks)).tobytes(), KEPT)
        split = regex.compile(pattern).findall
        self.encode = Words(lambda word: b"".join(map(pieces.__getitem__, split(word))), b"".join, most=KEPT)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """The vocabulary of a rank file, read once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return Vocabulary(ranks, pattern)


def encode(documents: DataFrame, ranks_path: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``documents`` plus ``token_ids``, the packed ids of each whole text.

    ``ranks_path`` names a rank file that every executor can open. A null or
    empty text has no ids (an empty value, not null). Rows are neither merged
    nor moved, so repeated rows, null keys and empty tables need no care; an
    input column named ``token_ids`` is replaced.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(ranks_path, pattern)
        for texts in batches:
            yield pd.Series([words.encode(t) if t else b"" for t in texts], dtype=object)

    return documents.withColumn("token_ids", ids(field(text)))


def decode(encoded: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` plus ``decoded``, the UTF-8 bytes that the ids stand for.

    Null ids decode to null; an input column named ``decoded`` is replaced.
    """

    @F.pandas_udf("binary")
    def text_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = vocabulary(ranks_path)
        for values in batches:
            yield pd.Series([None if v is None else words.decode(v) for v in values], dtype=object)

    return encoded.withColumn("decoded", text_bytes(field(token_ids)))
