"""Token counts of whole texts for a SentencePiece model.

No piece of a BPE model with word starts spans the start of a word or a line
break, so a text's count is the sum over its words. Most words are looked up:
first in a small table of frequent words, built once from a sample and
broadcast, then in a cache that each Python worker fills as it meets new
words. Only words in neither are encoded. Words never leave their task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from harvestry.llm.rows import field, with_fields
from harvestry.llm.words import KEPT_LENGTH, Words, parts_of

SPACE = "▁"  # how the model writes a space

FREQUENT_WORDS = 20_000
SAMPLE_ROWS = 1_000


@lru_cache(maxsize=2)
def model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def checked_model(path: str) -> str:
    """``path``, if no piece of its model crosses the start of a word."""
    pieces = model(path)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if "\n" in piece or SPACE in piece.lstrip(SPACE):
            raise ValueError(f"{path}: piece {piece!r} spans words, so counts by word would be wrong")
    return path


class Lengths:
    """Token counts of whole texts; counts of words come from ``frequent``, or are kept as words turn up."""

    def __init__(self, path: str, frequent: dict[str, int]):
        encode = model(path).encode

        def count(word: str) -> int:
            """``word``'s tokens; the model puts one space before whatever it encodes."""
            return len(encode(word)) - 1 if word[0] == "\n" else len(encode(word[1:])) or 1

        words = Words(count, sum, white=f" {SPACE}")
        words.parts.update(frequent)
        self.parts = words.parts
        self.count = lambda text: words(f" {text}") if text else 0


_lengths: dict[tuple, Lengths] = {}


def worker_lengths(path: str, table) -> Lengths:
    """This process's cache for one model and one broadcast table."""
    if (path, table.value["made"]) not in _lengths:
        _lengths.clear()
        _lengths[path, table.value["made"]] = Lengths(path, table.value["counts"])
    return _lengths[path, table.value["made"]]


def frequent_words(documents: DataFrame, model_path: str, text: str = "text", sample_rows: int = SAMPLE_ROWS,
                   words: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of the most frequent words in a sample of about ``sample_rows`` texts.

    The table only saves work: a word it lacks is counted all the same. Each
    task sends its ``words`` most frequent words, so what reaches the driver is
    bounded by the sample, not by the table.
    """
    rows = documents.count()
    if not rows:
        return {}

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for t in batch.iloc[:, 0]:
                seen.update(w for w in parts_of(t) if len(w) <= KEPT_LENGTH)
        yield pd.DataFrame(seen.most_common(words), columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    sample = documents.select(field(text)).sample(min(1.0, sample_rows / rows), seed=1).na.drop()
    seen = Counter()
    for word, n in sample.mapInPandas(tally, "word string, n long").collect():
        seen[word] += n
    lengths = Lengths(model_path, {})
    counts = {word: lengths.parts[word] for word, _ in seen.most_common(words)}
    return {word: n for word, n in counts.items() if n is not None}


def count_tokens(documents: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``documents`` plus ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_path`` names a model file that every executor can open. A null or
    empty text has no bytes and no tokens. Begin, end and other added tokens
    do not count. Rows are neither merged nor moved; input columns with the
    names of the results are replaced.
    """
    checked_model(model_path)
    counts = frequent_words(documents, model_path, text)
    table = documents.sparkSession.sparkContext.broadcast({"made": hash(frozenset(counts.items())), "counts": counts})

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = worker_lengths(model_path, table)
        for texts in batches:
            yield pd.Series([lengths.count(t) if t else 0 for t in texts], dtype="int64")

    n = tokens(field(text))
    made = F.struct(F.coalesce(F.octet_length(field(text)), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return with_fields(documents, made, ["n_bytes", "n_tokens"]).withColumn("over_limit", F.col("n_tokens") > limit)
