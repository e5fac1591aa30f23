"""Mixing sources by temperature.

A source's weight is its share of all tokens, raised to an exponent from 0
(all sources alike) to 1 (as they are) and normalised. The exponent is found
by narrowing an interval until the mixture has the entropy asked for, or is as
even as it can be while no source is repeated more than the limit. Weights then
become token budgets. Each pass over a source is a new random order of
its blocks of documents, and the last pass ends where the budget does. Every
block has its own stretch of a pass, with its documents spread over it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.rows import field, free_name
from harvestry.workspace import run_folder

BLOCK_TOKENS = 1 << 18  # in a block at most, about
LEAST_BLOCKS = 256  # of a source, however small
STEPS = 32  # parts of the interval in one pass over the sources


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(field(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def turn(block: Column, blocks: Column, *keys: Column) -> Column:
    """A block's place, from 0, in the random order of ``blocks`` blocks that ``keys`` stand for.

    ``blocks`` is a power of two up to 2^30. Adding a number, multiplying by an odd one and folding
    high bits onto low ones each keep different blocks apart, so no place is given twice.
    """
    for i in range(3):
        drawn = F.xxhash64(F.lit(i), *keys)
        factor = F.pmod(drawn, F.lit(1 << 30)) * 2 + 1
        block = (block + F.pmod(F.shiftright(drawn, 31), blocks)) % blocks * factor % blocks
        block = block.bitwiseXOR(F.shiftright(block, 4))
    return block


@dataclass(frozen=True)
class Target:
    """What the exponent must meet: an entropy in nats, a repetition limit, or both (the limit wins)."""

    entropy: float | None = None
    repetition: float | None = None

    def exponent(self, shares: DataFrame) -> float:
        """The least exponent from 0 to 1 that meets the target; ``shares`` has one ``share`` per source.

        Only sums over the sources reach the driver, however many there are.
        """
        low, high = 0.0, 1.0
        for _ in range(4):
            tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
            share = F.col("share")
            sums = [x for i, a in enumerate(tried) for x in (
                F.sum(share ** a).alias(f"z{i}"), F.sum(share ** a * F.log(share)).alias(f"l{i}"))]
            row = shares.agg(F.max("share").alias("most"), F.min("share").alias("least"), *sums).first()
            if row["most"] is None:
                return 1.0
            met = [a for i, a in enumerate(tried) if self.met(a, row, row[f"z{i}"], row[f"l{i}"])]
            high = min(met, default=high)
            low = max((a for a in tried if a < high), default=high)
        return high

    def met(self, a: float, row, z: float, logs: float) -> bool:
        entropy = log(z) - a * logs / z
        repeats = (row["most"] / row["least"]) ** (1 - a)
        return (self.entropy is None or entropy <= self.entropy + 1e-9) and \
            (self.repetition is None or repeats <= self.repetition + 1e-9)


def mix_sources(documents: DataFrame, target: Target, budget: int | None = None, key: str = "doc_id",
                source: str = "source", text: str = "text", tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """``documents`` as often as the mixture takes them, plus ``pass_no`` and ``position``.

    Sorting by ``position`` (0 to 1) gives the mixture, with every source's
    share about the same throughout. ``budget`` is the mixture's size in
    tokens; without one it is the least size that uses every document at least
    once. A mixture ends before its budget where a source would otherwise be
    read more often than the target's repetition limit. ``tokens`` counts a document's tokens, by default its words. A null
    source is a source of its own, and documents without tokens go with their
    blocks. Input columns named ``pass_no`` or ``position`` are replaced.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "mixing")
    tokens = word_count(text) if tokens is None else tokens
    lot = F.xxhash64(F.lit(seed), field(key))
    sizes = documents.select(field(source).alias("source"), lot.alias("lot"), tokens.alias("tokens"))
    sizes.groupBy("source").agg(F.sum("tokens").alias("size")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    total = sources.agg(F.sum("size")).first()[0] or 0
    filled = sources.where("size > 0").withColumn("share", F.col("size") / F.lit(max(total, 1)))
    exponent = target.exponent(filled)
    spared = F.col("share") ** (1 - exponent)
    row = filled.agg(F.sum(F.col("share") ** exponent), F.max(spared), F.min(spared)).first()
    scale, rarest, soonest = row[0] or 1.0, row[1] or 1.0, row[2] or 1.0
    mixture = budget if budget is not None else total * scale * rarest
    if budget is not None and target.repetition is not None:
        mixture = min(mixture, target.repetition * total * scale * soonest)  # the smallest source is used up first
    passes = F.when(F.col("size") > 0, F.lit(float(mixture)) * (F.col("size") / max(total, 1)) ** exponent / scale / F.col("size")) \
        .otherwise(1.0)
    # Rounding must not take a document from a source that is to be read once.
    passes = F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes)
    wanted = F.least(F.greatest(F.col("size") / BLOCK_TOKENS, F.lit(LEAST_BLOCKS)), F.lit(1 << 30))
    blocks = F.pow(F.lit(2.0), F.ceil(F.log2(wanted))).cast("long")
    plan = sources.select("source", passes.alias("passes"), blocks.alias("blocks"),
                          F.floor((passes - F.floor(passes)) * F.col("size")).alias("rest"))
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    # The last pass: whole blocks in random order, then documents of one block, while the budget lasts.
    placed = sizes.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("block", F.pmod("lot", "blocks"))
    blocks = placed.groupBy("source", "passes", "rest", "blocks", "block").agg(F.sum("tokens").alias("tokens")) \
        .withColumn("turn", turn(F.col("block"), F.col("blocks"), F.lit(seed), F.floor("passes"), F.col("source")))
    ordered = Window.partitionBy("source").orderBy("turn", "block")
    before = F.sum("tokens").over(ordered) - F.col("tokens")
    blocks.withColumn("before", before).withColumn("left", F.col("rest") - F.col("before")) \
        .select("source", "block", "tokens", "left").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    cut = blocks.where("left > 0 and left < tokens").select(F.col("source").alias("of"), F.col("block").alias("at"), "left")
    inside = placed.select("source", "block", "lot", "tokens") \
        .join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    used = F.sum("tokens").over(Window.partitionBy("source").orderBy("lot"))
    ends = inside.withColumn("used", used).where("used <= left").groupBy("source").agg(F.max("lot").alias("last_lot"))
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends").withColumnRenamed("source", "ended")
    fates = blocks.join(ends, F.col("source").eqNullSafe(F.col("ended")), "left").select(
        F.struct("source", "block").alias("place"),
        F.when(F.col("left") >= F.col("tokens"), F.lit((1 << 63) - 1)).when(F.col("left") > 0, F.col("last_lot")).alias("last_lot"))
    fates.write.parquet(f"{folder}/fates")
    fates = spark.read.parquet(f"{folder}/fates").select("place.*", "last_lot")

    # Each document with its source's plan and its block's fate, then as many copies as it has passes.
    mine, ours, its = (free_name(documents, name) for name in ("mixing", "source_plan", "block_fate"))
    kept = [c for c in documents.columns if c.lower() not in ("pass_no", "position")]
    rows = documents.select(*(field(c) for c in kept), F.struct(field(source).alias("source"), lot.alias("lot")).alias(mine))
    planned = plan.select(F.struct("source", "passes", "blocks").alias(ours))
    rows = rows.join(planned, F.col(mine)["source"].eqNullSafe(F.col(ours)["source"]))
    block = F.pmod(F.col(mine)["lot"], F.col(ours)["blocks"])
    fate = fates.select(F.struct("source", "block", "last_lot").alias(its))
    rows = rows.join(fate, F.col(mine)["source"].eqNullSafe(F.col(its)["source"]) & (block == F.col(its)["block"]))
    whole = F.floor(F.col(ours)["passes"])
    again = F.coalesce(F.col(mine)["lot"] <= F.col(its)["last_lot"], F.lit(False)) & (F.col(ours)["passes"] > whole)
    copies = (whole + again.cast("int")).cast("int")
    pass_no = F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>")))
    place = turn(block, F.col(ours)["blocks"], F.lit(seed), F.col("pass_no").cast("long"), F.col(mine)["source"])
    within = F.col(mine)["lot"] / F.lit(2.0 ** 64) + 0.5  # documents follow each other by lot, as where the last pass ends
    reached = (place + within) / F.col(ours)["blocks"]
    rows = rows.select("*", pass_no.alias("pass_no"))
    passes = F.col(ours)["passes"]
    return rows.withColumn("position", (F.col("pass_no") + F.least(reached, passes - F.col("pass_no"))) / passes) \
        .select(*(field(c) for c in kept), "pass_no", "position")
