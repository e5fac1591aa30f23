"""Exact nearest vectors by inner product, reading sorted lists only.

Every dimension of a block of vectors is a list sorted by its component. A
query reads each list from the end where its products are largest. What has
been read of a vector, with the lists' current positions for the rest, bounds
its score from above; with the lists' far ends, from below. Reading goes on
until few vectors can still reach the query's best scores, and those vectors'
final scores are then settled.

Queries and vectors meet in groups of bounded size, so no task holds a whole
table, and each group returns only its best rows for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.rows import field

QUERIES = 1024  # in a group
VECTORS = 4096  # in a group, about
DEPTHS = (0.5, 0.8, 1.0)  # shares of every list that are read before bounds are taken
FEW = 0.02  # share of a group that may be left to settle


def scaled(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """One row per key, ``id`` and ``x``: its vector times ``scale``, rounded down, as packed doubles.

    Vectors that are null or hold a null or a value that isn't finite are left
    out, as are those without a key. A repeated key stands for one vector, the first by packed value.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))

    @F.pandas_udf("binary")
    def pack(values: pd.Series) -> pd.Series:
        return pd.Series([np.floor(scale * np.asarray(v, float)).tobytes() for v in values], dtype=object)

    whole = vectors.select(field(key).alias("id"), field(vector).alias("v")).where(F.col("v").isNotNull() & F.forall("v", finite))
    return whole.where(F.col("id").isNotNull()).select("id", pack("v").alias("x")).groupBy("id").agg(F.min("x").alias("x"))


def matrix(packed: pd.Series, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(packed), width))
    for row, x in zip(rows, packed):
        row[:len(x) // 8] = np.frombuffer(x)
    return rows


def settle(x: np.ndarray, q: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, query, score) of all pairs that can be among a query's ``k`` best.

    ``own`` marks pairs to leave out, a query and itself.
    """
    plus, minus = np.maximum(q, 0).T, np.minimum(q, 0).T
    lists = np.sort(x, axis=0)
    n = len(x)
    floor = np.full(len(q), -np.inf)  # what the k-th best scores at least
    for depth in DEPTHS:
        read = min(n, int(np.ceil(n * depth)))
        # Unread components lie between the far end of their list and where reading has come to.
        high, low = lists[n - read], lists[read - 1]
        upper = np.maximum(x, high) @ plus + np.minimum(x, low) @ minus
        upper[own] = -np.inf
        if read == n:
            lower = upper
        else:
            lower = np.where(x >= high, x, lists[0]) @ plus + np.where(x <= low, x, lists[-1]) @ minus
            lower[own] = -np.inf
        if n > k:
            floor = np.maximum(floor, np.partition(lower, n - k, axis=0)[n - k])
            if read < n:
                # Vectors with the best upper bounds are read to the end first: they raise the floor most.
                first = np.argpartition(upper, n - k, axis=0)[n - k:]
                scores = np.einsum("kqd,qd->kq", x[first], q)
                scores[np.take_along_axis(own, first, axis=0)] = -np.inf
                floor = np.maximum(floor, scores.min(axis=0))
        left = (upper >= floor) & ~own
        if read == n or left.mean() <= FEW:
            break
    vector, query = np.nonzero(left)
    scores = np.empty(len(vector))
    for at in range(0, len(vector), 1 << 16):
        part = slice(at, at + (1 << 16))
        scores[part] = np.einsum("nd,nd->n", x[vector[part]], q[query[part]])
    return vector, query, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, itself excluded.

    Returns query_id, rank (from 1), the vector's key and score; ties go to the
    smaller key, and a query with fewer candidates has fewer rows. Components
    are multiplied by ``scale`` and rounded down, so scores are whole numbers,
    exact up to 2**53.
    """
    rows, asked = scaled(vectors, key, vector, scale), scaled(queries, key, vector, scale)
    parts = -(-vectors.count() // VECTORS) or 1
    turns = -(-queries.count() // QUERIES) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("part", place(parts)).withColumn("turn", every(turns))
    asked = asked.withColumn("turn", place(turns)).withColumn("part", every(parts))

    def best(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *(len(x) // 8 for x in asked["x"]), *(len(x) // 8 for x in rows["x"])])
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec": [], "score": []})
        own = rows["id"].to_numpy()[:, None] == asked["id"].to_numpy()
        v, q, score = settle(matrix(rows["x"], width), matrix(asked["x"], width), own, k)
        found = pd.DataFrame({"query_id": asked["id"].to_numpy()[q], "vec": rows["id"].to_numpy()[v], "score": score.astype("int64")})
        return found.sort_values(["query_id", "score", "vec"], ascending=[True, False, True]).groupby("query_id").head(k)

    kind = vectors.schema[key].dataType.simpleString()
    found = asked.groupBy("turn", "part").cogroup(rows.groupBy("turn", "part")) \
        .applyInPandas(best, f"query_id {kind}, vec {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("vec").alias(key), "score")
