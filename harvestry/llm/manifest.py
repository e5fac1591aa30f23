"""A Merkle tree over a data set: one digest for all rows, and a short proof for each.

A row's digest is a leaf. The leaves of a group of rows, such as a source, are
joined in order of their keys, three at a time, until one digest is left; the
digests of all groups are joined likewise into the root. Whoever knows the root
can check a single row with nothing but its proof, the digests beside its path.

Trees are persistent: a changed leaf makes a new version of the tree that copies
the nodes above that leaf and shares all others. Nodes are worked on in blocks of
3**7 neighbours, each in one task, however large their group. The tops of the
blocks are the nodes of the next, far smaller, tree: a billion rows take three
rounds. On the way back each block is handed the proof of its own top, and the
versions of its rows are continued along that to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.rows import field
from harvestry.operators.numbering import number_rows
from harvestry.workspace import run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3
LEVELS = 7
BLOCK = WIDTH ** LEVELS

# A proof has one part per level, from leaf to root: the digests of the nodes
# joined there, with HERE in place of the node on the path.
HERE, NEXT = "*", "/"


def joined(digests: str) -> str:
    """The digest of digests written one after the other."""
    return hashlib.sha256(digests.encode()).hexdigest()


def follow(digest: str, proof: str) -> str:
    """The root above a node with this digest, if the nodes beside its path are those of the proof."""
    for level in proof.split(NEXT) if proof else ():
        digest = joined(level.replace(HERE, digest))
    return digest


class Tree:
    """The nodes of a block, level by level, from its leaves to its top.

    ``total`` is the number of nodes that the whole tree has on the block's
    lowest level. A last run of fewer than three nodes, even one, is joined as
    well, but the only node of a level is the top of the tree.
    """

    def __init__(self, leaves: list[str], total: int):
        self.levels = [leaves]
        while total > 1 and len(self.levels) <= LEVELS:
            below = self.levels[-1]
            self.levels.append([joined("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
            total = -(-total // WIDTH)
        self.top = self.levels[-1][0]

    def proof(self, place: int) -> list[str]:
        """The parts of the proof of the leaf at ``place`` that lie in this block."""
        parts = []
        for nodes in self.levels[:-1]:
            start = place - place % WIDTH
            parts.append("".join([*nodes[start:place], HERE, *nodes[place + 1:start + WIDTH]]))
            place //= WIDTH
        return parts

    def version(self, place: int, leaf: str) -> list[str]:
        """The nodes, from leaf to top, that the tree doesn't share with its version where ``place`` holds ``leaf``."""
        copied = [leaf]
        for nodes in self.levels[:-1]:
            start = place - place % WIDTH
            copied.append(joined("".join([*nodes[start:place], copied[-1], *nodes[place + 1:start + WIDTH]])))
            place //= WIDTH
        return copied


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value, or a hyphen for null."""
    values = [c.cast("string") for c in columns]
    texts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*texts).cast("binary"), 256)


BLOCK_KEY = ["tree", "block"]
PROOFS = "tree long, place long, top string, proof string"


def in_blocks(nodes: DataFrame):
    """Nodes (tree, place, total, digest and others) grouped by block."""
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy(*BLOCK_KEY)


def block_tops(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks as nodes of the next tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        digests, total = block.sort_values("place")["digest"], int(block["total"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1],
                             "total": -(-total // BLOCK), "digest": Tree(list(digests), total).top})

    return in_blocks(nodes.select("tree", "place", "total", "digest")).applyInPandas(
        top, "tree long, place long, total long, digest string")


def with_proofs(nodes: DataFrame, above: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work(rows, tree, top, proof)`` on every block, given its Tree and, from ``above``, its whole tree's top and the proof of its own."""
    def on_block(block: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").reset_index(drop=True)
        return work(block, Tree(list(block["digest"]), int(block["total"].iloc[0])), over["top"].iloc[0], over["proof"].iloc[0])

    tops = above.select("tree", F.col("place").alias("block"), "top", "proof").groupBy(*BLOCK_KEY)
    return in_blocks(nodes).cogroup(tops).applyInPandas(on_block, schema)


def whole_proof(tree: Tree, place: int, rest: str) -> str:
    return NEXT.join([*tree.proof(place), *([rest] if rest else [])])


def hand_down(block: pd.DataFrame, tree: Tree, top: str, proof: str) -> pd.DataFrame:
    return pd.DataFrame({"tree": block["tree"], "place": block["place"], "top": top,
                         "proof": [whole_proof(tree, p, proof) for p in range(len(block))]})


class Rounds:
    """Trees built from stored ``nodes`` in rounds of blocks, each stored below ``folder``."""

    def __init__(self, nodes: DataFrame, folder: str):
        self.nodes = [nodes]
        while len(self.nodes) == 1 or not self.nodes[-1].where("total > 1").isEmpty():
            path = f"{folder}/{len(self.nodes)}"
            block_tops(self.nodes[-1]).write.parquet(path)
            self.nodes.append(nodes.sparkSession.read.parquet(path))

    @property
    def tops(self) -> DataFrame:
        return self.nodes[-1].select("tree", "digest")

    def proofs(self, proofs: DataFrame, down_to: int = 0) -> DataFrame:
        """The proofs of a round's nodes, 0 being the first, from those of the tops."""
        for nodes in reversed(self.nodes[down_to:-1]):
            proofs = with_proofs(nodes, proofs, hand_down, PROOFS)
        return proofs


def manifest(rows: DataFrame, now: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS,
             key: str = "doc_id", group: str = "source") -> DataFrame:
    """Every row's leaf and proof, and whether the row as it is now still belongs to the data set.

    A leaf covers the columns ``fields``. ``now`` gives what some of them hold
    today, where that may differ from what the tree was built from. Result: key,
    leaf, subroot (of the row's ``group``), root, proof, folded_root (of the
    version in which this row alone is as it is now) and verified, which is true
    where folded_root equals root.

    Groups are ordered by name, and rows within one by key, null first; rows that
    share a key are ordered by leaf, so repeated rows have places of their own. An
    empty table has no root and gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "manifest")
    before = [field(f) for f in fields]
    after = [(now or {}).get(f, field(f)) for f in fields]
    # Keys pass through pandas as text, since a missing one would turn whole numbers into fractions there.
    kind = rows.select(field(key)).schema[0].dataType
    leaves = rows.select(field(key).alias("key"), field(group).alias("group"), row_digest(*before).alias("digest"),
                         row_digest(*after).alias("changed"))
    placed = number_rows(leaves, F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest", name="place")
    groups = number_rows(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("total")),
                         "first", name="tree").withColumnRenamed("group", "name")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("place"), "total", "digest", "changed", F.col("key").cast("string"))

    within = Rounds(nodes, f"{folder}/rows")
    number = groups.count()
    across = Rounds(within.tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                       F.lit(number).cast("long").alias("total"), "digest"), f"{folder}/groups")
    root = next((r.digest for r in across.tops.collect()), None)  # one row
    proofs = across.proofs(spark.createDataFrame([(0, 0, root, "")], PROOFS)).select(
        (F.col("place") + 1).alias("tree"), "proof")
    tops = within.tops.join(proofs, "tree").select(
        "tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof")

    def check(block: pd.DataFrame, tree: Tree, top: str, proof: str) -> pd.DataFrame:
        folded = [follow(tree.version(p, leaf)[-1], proof) for p, leaf in enumerate(block["changed"])]
        return pd.DataFrame({
            "key": block["key"], "leaf": block["digest"], "subroot": top, "root": root,
            "proof": [whole_proof(tree, p, proof) for p in range(len(block))], "folded_root": folded})

    schema = "key string, leaf string, subroot string, root string, proof string, folded_root string"
    return with_proofs(nodes, within.proofs(tops, down_to=1), check, schema) \
        .withColumn("verified", F.col("folded_root") == F.col("root")) \
        .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
