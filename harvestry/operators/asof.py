"""Looking up what was known at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.time import utc_date


def latest_known(asks: DataFrame, facts: DataFrame, keys: list[str], asked_at: str, known_at: str,
                 newest: list) -> DataFrame:
    """Every row of ``asks`` with the fact that stood when it was asked.

    Of the facts with the same ``keys`` (NULL matches NULL) known at or before
    ``asked_at``, the one with the greatest ``newest`` values is added as the
    struct ``fact`` of its other columns, NULL where there is none.

    Each key is split by UTC day: a running maximum inside the day meets the
    maximum of all earlier days, so a key holding much of the data is spread
    over as many tasks as it has days, and no ask is paired with every fact.
    Facts are shuffled once; of the days, only those with asks are joined.
    """
    def without_keys(frame: DataFrame) -> list[str]:
        return [c for c in frame.columns if c not in keys]

    def slot(at: str):
        return F.struct(*keys, utc_date(at).alias("_day")).alias("_slot")

    fact = F.struct(*[c.alias(f"_newest{i}") for i, c in enumerate(newest)], F.struct(*without_keys(facts)).alias("fact"))
    known = facts.select(slot(known_at), F.col(known_at).alias("_at"), fact.alias("_fact"))
    asked = asks.select(slot(asked_at), F.col(asked_at).alias("_at"), F.struct(*without_keys(asks)).alias("_ask"))

    in_day = Window.partitionBy("_slot").orderBy("_at")
    events = known.unionByName(asked, allowMissingColumns=True).select(
        "_slot", "_ask", F.max("_fact").over(in_day).alias("_today"), F.lead(F.lit(True)).over(in_day).alias("_more"),
        F.count("_ask").over(in_day).alias("_asks"))

    earlier = Window.partitionBy(*[F.col(f"_slot.{k}") for k in keys]).orderBy("_slot._day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = events.where(F.col("_more").isNull()).select(
        "_slot", "_asks", F.max("_today").over(earlier).alias("_before")).where(
        (F.col("_asks") > 0) & F.col("_before").isNotNull()).drop("_asks")
    # Structs are equal where their fields are, NULL matching NULL.
    return events.where(F.col("_ask").isNotNull()).join(days, "_slot", "left").select(
        *[F.col(f"_slot.{c}" if c in keys else f"_ask.{c}") for c in asks.columns],
        F.greatest("_today", "_before")["fact"].alias("fact"))
