"""How many farms are active, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = (1, 7, 30)  # days
PRECISION = 12  # a sketch of 2**12 registers: a standard error of 1.6 %, in 4 KB


def daily_farm_sketches(cleaned: DataFrame) -> DataFrame:
    """One row per crop and day: its readings, and a sketch of the farms that sent them.

    Sketches of any days can be merged, and a farm that is in several counts once.
    """
    return cleaned.where(F.col("date").isNotNull()).groupBy("label", "date").agg(
        F.hll_sketch_agg("farm_id", F.lit(PRECISION)).alias("farms"), F.count("*").alias("readings"))


def active_farms(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For every crop and day with a reading: about how many farms reported in the days up to it, and all their readings.

    A crop has one row per day, so each is worked on by itself whatever number of readings lies behind it.
    """
    day = F.unix_date("date")
    parts = []
    for days in spans:
        window = Window.partitionBy("label").orderBy(day).rangeBetween(1 - days, 0)
        parts.append(sketches.select(
            "label", "date", F.lit(days).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("farms").over(window)).alias("farms"),
            F.sum("readings").over(window).alias("readings")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
