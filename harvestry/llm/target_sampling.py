"""Drawing the documents that are most like a target text collection.

A document's weight says how much more often its words and word pairs turn up in
the target than in all documents. Features are hashed into buckets, so that
tables of counts keep one size however many words there are. The bucket of a
run of words follows from what is known of each word alone: the CRC of two
strings put together is made from their CRCs and the length of the second.

Texts are read by an Aho-Corasick automaton over the distinct words at hand, each
between two spaces. Every match yields the word's CRC and length as one number,
and neighbouring numbers give the buckets of longer runs. The automaton is built
anew for about every eight million characters, so no vocabulary is gathered or sent
around, and every word of every text is in it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.lower_words import chunks, spaced
from harvestry.llm.rows import field
from harvestry.operators.numbering import number_rows
from harvestry.workspace import run_folder

BUCKETS = 10_000
SPACE = zlib.crc32(b" ")


def _zero_tables(powers: int = 31) -> np.ndarray:
    """For 1, 2, 4, ... zero bytes: what each byte of a CRC becomes when so many follow."""
    none = zlib.crc32(b"\0")
    one = [[zlib.crc32(b"\0", value << 8 * place) ^ none for value in range(256)] for place in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < powers:
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _look_up(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


ZEROS = _zero_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of strings put together, from the CRCs of both and the ``lengths`` of the second."""
    moved = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        moved[longer] = _look_up(ZEROS[power], moved[longer])
    return moved ^ second


def word_payloads(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every word of ``texts`` as its length times 2**32 plus its CRC, and the words per text.

    Bytes are kept as characters of the same number, so lengths are those of the UTF-8.
    """
    flat = [f" {spaced(text).decode('latin-1')} " for text in texts]
    words = set().union(*(text.split(" ") for text in flat)) - {""}
    if not words:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word} ", len(word) << 32 | zlib.crc32(word.encode("latin-1")))
    automaton.make_automaton()
    found = [np.fromiter(map(itemgetter(1), automaton.iter(text)), np.int64) for text in flat]
    return np.concatenate(found), np.array([len(f) for f in found])


def feature_buckets(texts: list[str | None], most: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``most`` words: the number of each one's text and its bucket."""
    payloads, counts = word_payloads(texts)
    text_of = np.repeat(np.arange(len(texts)), counts)
    crcs, lengths = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    runs = crcs
    one = np.ones(len(crcs), np.int64)
    for n in range(1, most + 1):
        if n > 1:
            spaced_runs = joined_crcs(runs[:-1], np.uint32(SPACE), one[n - 1:])
            runs = joined_crcs(spaced_runs, crcs[n - 1:], lengths[n - 1:])
        within = text_of[:len(runs)] == text_of[n - 1:]
        yield text_of[:len(runs)][within], runs[within] % buckets


def count_buckets(documents: DataFrame, text: str, most: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket.

    Every task adds up its own texts first and sends one row per bucket at most.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in chunks(batch["text"]):
                for _, found in feature_buckets(some, most, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "features": total[held]})

    counted = documents.select(field(text).alias("text")).mapInPandas(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        totals[bucket] = features
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a bucket's share of the target exceeds that of the documents, as a logarithm."""
    size, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, share: int = 25, seed: int = 7, least_words: int = 20,
             most: int = 2, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """Draw ``share`` percent of the documents without replacement, those like the target more often.

    One row per document: key, n_words, n_features, weight, score and rank.
    ``weight`` is the mean gain of its features, runs of up to ``most`` words;
    ``score`` adds noise drawn from ``seed`` and the key, so that taking the
    highest scores is a draw in proportion to the weights. ``rank`` counts the
    documents drawn from 1 and is null for the others. Documents of fewer than
    ``least_words`` words are never drawn and don't count for the share.

    A null text has no words and weight 0; a null key draws noise as an empty
    one and comes last among equal scores. Repeated rows stay and are ranked one
    after the other. Other columns are ignored.
    """
    spark = documents.sparkSession
    gains = bucket_gains(count_buckets(documents, text, most, buckets), count_buckets(target, target_text, most, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for some in chunks(texts):
            counts, sums = [], np.zeros(len(some), np.int64)
            for text_of, found in feature_buckets(some, most, buckets):
                counts.append(np.bincount(text_of, minlength=len(some)))
                sums += np.bincount(text_of, gains[found], len(some)).astype(np.int64)
            features = sum(counts)
            parts.append(np.stack([counts[0], features, sums // np.maximum(features, 1)], axis=1))
        return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, 3), np.int64),
                            columns=["n_words", "n_features", "weight"])

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    folder = run_folder(spark, "target_sampling")
    weighed = documents.select(field(key).alias("key"), weigh(field(text)).alias("found")).select("key", "found.*")
    weighed.withColumn("score", F.col("weight") + noise).write.parquet(folder)
    scored = spark.read.parquet(folder)
    long_enough = F.col("n_words") >= least_words
    wanted = share * scored.where(long_enough).count() // 100
    ranked = number_rows(scored.where(long_enough), F.desc("score"), F.col("key").asc_nulls_last(), name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).withColumnRenamed("key", key)
