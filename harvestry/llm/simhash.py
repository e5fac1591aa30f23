"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
``distance`` of them. To find such pairs without comparing all, a fingerprint
becomes a point: its bits are cut into 32 segments of two, and each coordinate
is the number of one bits in a segment. The Manhattan distance of two points
never exceeds the bit distance, so points further apart than ``distance``
can't be linked.

The points are range-joined on a grid. The coordinates fall into twice
``distance`` groups; if two points are at most ``distance`` apart, at least
half of the groups agree in full. Points therefore meet in the grid cells given
by the coordinates of each half of the groups. What meets in a cell is
checked by Manhattan distance and then by the fingerprints' own bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.components import components
from harvestry.llm.rows import field, free_name
from harvestry.workspace import run_folder

SEED = 42
SMALL = 16  # members of a cell that are compared as shifted columns


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 4, text: str = "text") -> DataFrame:
    """``documents`` plus ``fingerprint``, a long; an input column of that name is replaced."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", of(field(text)))


def embedding(fp: Column) -> Column:
    """The point of a fingerprint: in every two bits, 00, 01 or 11 for no, one or two ones.

    Counted this way, the Manhattan distance of two points is the number of
    bits in which they differ.
    """
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(shifted).bitwiseAND(low).bitwiseOR(F.shiftleft(fp.bitwiseAND(shifted).bitwiseAND(low), 1))


def cells(distance: int) -> list[int]:
    """The bits of each half of the coordinate groups, as signed integers."""
    groups = 2 * distance
    if not 1 <= distance <= 8:
        raise ValueError("distance must be 1 to 8")
    edges = [2 * (32 * g // groups) for g in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    halves = [sum(half) for half in combinations(masks, groups - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in halves]


def near(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are linked: first the bound by Manhattan distance, then the bits themselves."""
    close = np.bitwise_count(pa ^ pb) <= distance
    return close & (np.bitwise_count(a ^ b) <= distance) if close.any() else close


def crowd_links(fps: np.ndarray, points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of a crowded cell as all their links would.

    Members are reached from each other, and each is compared only with those
    not reached yet. A group's members are tied in a tree with few branches at
    a node, so that no fingerprint gathers the links of all others.
    """
    left = np.arange(len(fps))
    while len(left):
        group, done = [left[:1]], 0
        left = left[1:]
        queue = group[0]
        while done < len(queue) and len(left):
            at = queue[done]
            hit = near(fps[at], fps[left], points[at], points[left], distance)
            done += 1
            if hit.any():
                queue = np.concatenate([queue, left[hit]])
                left = left[~hit]
        if len(queue) > 1:
            n = np.arange(1, len(queue))
            yield fps[queue[n]], fps[queue[(n - 1) // SMALL]]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all that are linked.

    ``prints`` holds each fingerprint once, in ``fingerprint``.
    """
    fp = F.col("fingerprint")
    point = embedding(fp)
    masks = F.array(*(F.lit(m).cast("long") for m in cells(distance)))
    met = prints.select(fp, point.alias("point"), F.posexplode(masks).alias("half", "mask"))
    met = met.select(F.xxhash64("half", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"), "fingerprint")
    met = met.repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low = np.uint64(0x5555555555555555)
        one = np.uint64(1)

        def found(cell: np.ndarray, fps: np.ndarray) -> Iterator[pd.DataFrame]:
            """The links within runs of equal cells."""
            points = (fps | fps >> one) & low | (fps & fps >> one & low) << one
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            sizes = np.diff(np.r_[starts, len(cell)])
            crowded = np.repeat(sizes > SMALL, sizes)
            for shift in range(1, min(SMALL, sizes.max(initial=1))):
                at = np.flatnonzero((cell[shift:] == cell[:-shift]) & ~crowded[shift:])
                at = at[near(fps[at], fps[at + shift], points[at], points[at + shift], distance)]
                if len(at):
                    yield pd.DataFrame({"a": fps[at].view(np.int64), "b": fps[at + shift].view(np.int64)})
            for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
                for a, b in crowd_links(fps[start:start + size], points[start:start + size], distance):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        rest = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.r_[rest[0], batch["cell"].to_numpy()]
            fps = np.r_[rest[1], batch["fingerprint"].to_numpy().view(np.uint64)]
            whole = np.searchsorted(cell, cell[-1])  # the last cell may go on in the next batch
            if whole:
                yield from found(cell[:whole], fps[:whole])
            rest = cell[whole:], fps[whole:]
        if len(rest[0]):
            yield from found(*rest)

    pairs = met.mapInPandas(compare, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest key that links lead to, the
    document's own included. Null, empty and blank texts have fingerprint zero
    and are linked like any others. Repeated rows stay; null keys count only
    where a component has no other. Fingerprints are written to the shared
    folder once, so texts are read once and a lost executor costs little.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    name = free_name(documents.select(field(text)), "key")
    fingerprints(documents.select(field(key).alias(name), field(text)), words, text) \
        .select(F.col(name).alias("key"), "fingerprint").write.parquet(f"{folder}/fingerprints")
    stored = spark.read.parquet(f"{folder}/fingerprints")
    prints = stored.groupBy("fingerprint").agg(F.min("key").alias("least"))
    prints.write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct")
    labels = components(links(prints, distance), f"{folder}/components")
    grouped = prints.join(labels, prints["fingerprint"] == labels["node"], "left") \
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return stored.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
