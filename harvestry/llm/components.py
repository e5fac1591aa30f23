"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """One row per node of ``edges`` (a, b): ``node`` and ``component``.

    ``component`` is one of the component's nodes, the same for all of them.
    Each round every node joins the neighbour that comes first in an order
    drawn anew from hashes, and the graph shrinks to the nodes joined, by a
    constant factor on average, so even long chains take few rounds. Rounds
    are written to ``folder``, which every executor must reach.
    """
    spark = edges.sparkSession
    edges.where("a <> b").write.parquet(f"{folder}/edges-0")
    edges = spark.read.parquet(f"{folder}/edges-0")
    moves = []
    while not edges.isEmpty():
        turn = len(moves)
        both = edges.select("a", "b").union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("b"))
        first.select(F.col("a").alias("node"), F.least(order("a"), "b")["node"].alias("to")) \
            .write.parquet(f"{folder}/moves-{turn}")
        move = spark.read.parquet(f"{folder}/moves-{turn}")
        moves.append(move)
        moved = edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a") \
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
        moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct() \
            .write.parquet(f"{folder}/edges-{turn + 1}")
        edges = spark.read.parquet(f"{folder}/edges-{turn + 1}")
    if not moves:
        return spark.createDataFrame([], "node long, component long")
    labels = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("component"), "to")
        labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return labels
