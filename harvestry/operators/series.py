"""Daily stats as series over time: gaps filled, trends and lasting jumps found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import without_nan
from harvestry.operators.rollups import MEANS

GROUP = ["farm_id", "label"]


def daily_series(daily: DataFrame) -> DataFrame:
    """Every day from a farm and crop's first to its last, missing ones filled.

    A filled day's averages lie on the straight line between the nearest days
    before and after that have a value, each average by itself; without one on
    either side it is NULL. Days in ``daily`` stay as they are. Missing days are
    made from the row before the gap, which knows the values on both sides.
    """
    days = Window.partitionBy(*GROUP).orderBy("date")
    up_to_here = days.rowsBetween(Window.unboundedPreceding, 0)
    after_here = days.rowsBetween(1, Window.unboundedFollowing)

    def known(mean: str) -> Column:
        return F.when(without_nan(mean).isNotNull(), F.struct("date", F.col(mean).alias("value")))

    ends = {"_next": F.lead("date").over(days)}
    for mean in MEANS:
        ends[f"_from_{mean}"] = F.last(known(mean), ignorenulls=True).over(up_to_here)
        ends[f"_to_{mean}"] = F.first(known(mean), ignorenulls=True).over(after_here)
    gaps = F.sequence("date", F.date_sub(F.coalesce("_next", F.date_add("date", 1)), 1))
    rows = daily.where(F.col("date").isNotNull()).withColumns(ends).withColumn("_day", F.explode(gaps))
    filled = F.col("_day") != F.col("date")

    def on_line(mean: str) -> Column:
        start, end = F.col(f"_from_{mean}"), F.col(f"_to_{mean}")
        share = F.datediff("_day", start["date"]) / F.datediff(end["date"], start["date"])
        value = start["value"] * (1 - share) + end["value"] * share
        lowest, highest = F.least(start["value"], end["value"]), F.greatest(start["value"], end["value"])
        return F.when(~filled, F.col(mean)).when(start.isNotNull() & end.isNotNull(), F.least(F.greatest(value, lowest), highest))

    return rows.select(*GROUP, F.col("_day").alias("date"), filled.alias("filled"), *(on_line(m).alias(m) for m in MEANS))


SOIL = {"n": "avg_n", "p": "avg_p", "k": "avg_k", "ph": "avg_ph"}
EACH_SIDE = 5
EQUAL = 1e-9


PAIRS_AT_ONCE = 2_000_000  # differences held in memory, unless one series has more


def trends(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the median change per day over all pairs of days, which no single day can sway."""
    first, second = np.triu_indices(days.shape[1], 1)
    return np.median((values[:, second] - values[:, first]) / (days[:, second] - days[:, first]), axis=1)


def largest_jumps(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, where the median of what follows differs most from that of what went before, and by how much."""
    places = range(EACH_SIDE, values.shape[1] - EACH_SIDE + 1)
    jumps = np.stack([np.median(values[:, i:], axis=1) - np.median(values[:, :i], axis=1) for i in places], axis=1)
    size = np.abs(jumps)
    first = (size >= size.max(axis=1, keepdims=True) - EQUAL).argmax(axis=1)
    return first + EACH_SIDE, jumps[np.arange(len(jumps)), first]


def describe_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trend and largest jump of each row's series, worked out together for series of one length."""
    for batch in batches:
        for length, alike in batch.groupby(batch["days"].map(len)):
            most = max(1, PAIRS_AT_ONCE // (length * (length - 1) // 2))
            for start in range(0, len(alike), most):
                part = alike.iloc[start:start + most]
                days, values = np.stack(part["days"].to_list()), np.stack(part["found"].to_list())
                out = part[[*GROUP, "measure"]].assign(days=length, slope=trends(days, values), jump_day=None, jump=None)
                if length >= 2 * EACH_SIDE:
                    at, jump = largest_jumps(values)
                    out = out.assign(jump_day=days[np.arange(len(days)), at], jump=jump)
                yield out


def soil_trends(daily: DataFrame) -> DataFrame:
    """How each soil measure of a farm and crop changes: its trend per day and its largest lasting jump.

    One row per measure with values on at least two dates. A jump needs five
    values on each side. A series holds one value per day, so it stays small
    however many readings a farm sends.
    """
    measured = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), without_nan(c).alias("value")) for m, c in SOIL.items()]))
    values = daily.where(F.col("date").isNotNull()).select(*GROUP, F.unix_date("date").alias("day"), measured.alias("of")) \
        .select(*GROUP, "of.measure", "day", "of.value").where(F.col("value").isNotNull())
    in_order = F.array_sort(F.collect_list(F.struct("day", "value")))
    series = values.groupBy(*GROUP, "measure").agg(in_order.alias("series")).where(F.size("series") > 1)
    described = series.select(*GROUP, "measure", F.col("series.day").alias("days"), F.col("series.value").alias("found")).mapInPandas(
        describe_series, "farm_id string, label string, measure string, days bigint, slope double, jump_day int, jump double")
    return described.select(*GROUP, "measure", "days", F.round("slope", 9).alias("slope"),
                            F.date_from_unix_date("jump_day").alias("jump_date"), F.round("jump", 9).alias("jump"))
