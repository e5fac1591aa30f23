"""Weather close in time and place: for single readings, and for holes in the stored history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions import weather as W
from harvestry.operators.weather import CELL_KEYS, LAT_CELLS, LON_CELLS, cell
from harvestry.workspace import run_folder

MAX_AGE = timedelta(hours=3)


def _width(max_age: timedelta) -> int:
    return max(round(max_age.total_seconds() * 1_000_000), 1)


def _span(time: str, width: int) -> F.Column:
    """Which span of ``width`` microseconds a time falls into."""
    return F.floor(F.unix_micros(time) / F.lit(width))


def _not_older(fetched_at: F.Column, time: F.Column, max_age: timedelta) -> F.Column:
    age = F.unix_micros(time) - F.unix_micros(fetched_at)
    return age.between(0, round(max_age.total_seconds() * 1_000_000))


def attach_recent_weather(rows: DataFrame, fields: DataFrame, max_age: timedelta = MAX_AGE) -> DataFrame:
    """``rows`` with the newest reply of their own cell at their own ``timestamp``, if at most ``max_age`` old.

    Adds fetched_at, weather_status, live_temp, live_humidity and conditions.
    Without such a reply weather_status is 'Connection Error' and the others are NULL.

    Time is cut into spans of ``max_age``. The replies that can answer for a cell
    and span, its own and those of the span before, are gathered into one row, so
    every reading meets one row at most and none is multiplied.
    """
    width = _width(max_age)
    own = _span("fetched_at", width)
    reply = F.struct("fetched_at", "weather_status", "temp", "humidity", "description")
    answers = fields.select(F.col("grid_lat").alias("_glat"), F.col("grid_lon").alias("_glon"),
                            F.explode(F.array(own, own + 1)).alias("_span"), reply.alias("_reply")) \
        .groupBy("_glat", "_glon", "_span").agg(F.collect_set("_reply").alias("_replies"))
    keyed = rows.withColumns({"_glat": cell("lat", LAT_CELLS), "_glon": cell("lon", LON_CELLS), "_span": _span("timestamp", width)})
    newest = F.array_max(F.filter("_replies", lambda r: _not_older(r["fetched_at"], F.col("timestamp"), max_age)))
    joined = keyed.join(answers, ["_glat", "_glon", "_span"], "left").withColumn("_reply", newest)
    return joined.select(
        *rows.columns, F.col("_reply.fetched_at").alias("fetched_at"),
        F.coalesce("_reply.weather_status", F.lit(W.CONNECTION_ERROR)).alias("weather_status"),
        F.col("_reply.temp").alias("live_temp"), F.col("_reply.humidity").alias("live_humidity"),
        F.col("_reply.description").alias("conditions"))


RINGS = (1, 2, 4, 8)  # cells; beyond the last, all cells are looked through


def _steps(inner: int, outer: int) -> list[tuple[int, int]]:
    """The steps to all cells farther away than ``inner`` and no farther than ``outer``."""
    reach = range(-outer, outer + 1)
    return [(a, b) for a in reach for b in reach if inner ** 2 < a * a + b * b <= outer ** 2]


def repair_weather(fields: DataFrame, max_age: timedelta = MAX_AGE, rings: tuple[int, ...] = RINGS) -> DataFrame:
    """Every reply with its own values if it is whole, else with those of the nearest whole reply.

    A reply is whole if it has a temperature and a humidity. Candidates are at
    most ``max_age`` older; the nearest cell wins, then the latest reply, then
    the smaller latitude and longitude. ``from_lat``, ``from_lon`` and ``from_at``
    say where values come from; all six are NULL if there is no candidate.

    Holes look for their values in growing rings of cells, and only those that
    found none go on to the next ring, so that most meet a few cells. Those that
    the last ring leaves are compared with the whole replies of all cells.
    """
    spark = fields.sparkSession
    folder = run_folder(spark, "weather_repair")
    width = _width(max_age)
    values = ["temp", "humidity", "description"]
    fields.select(*CELL_KEYS, "fetched_at", *values).write.parquet(f"{folder}/replies")
    replies = spark.read.parquet(f"{folder}/replies")
    is_whole = F.col("temp").isNotNull() & F.col("humidity").isNotNull()
    own = _span("fetched_at", width)
    whole = replies.where(is_whole)
    sources = whole.select(
        F.col("grid_lat").alias("from_lat"), F.col("grid_lon").alias("from_lon"), F.col("fetched_at").alias("from_at"), *values,
        F.explode(F.array(own, own + 1)).alias("_span"))
    holes = replies.where(~is_whole).select(*CELL_KEYS, "fetched_at").withColumn("_span", own)
    found = [whole.select(*CELL_KEYS, "fetched_at", *values, F.col("grid_lat").alias("from_lat"),
                          F.col("grid_lon").alias("from_lon"), F.col("fetched_at").alias("from_at"))]

    def nearest(pairs: DataFrame) -> DataFrame:
        """The best source of each hole, as the struct ``best``."""
        distance = F.pow(F.col("grid_lat") - F.col("from_lat"), 2) + F.pow(F.col("grid_lon") - F.col("from_lon"), 2)
        order = F.struct(distance.alias("distance"), (-F.unix_micros("from_at")).alias("newest"), "from_lat", "from_lon", "from_at", *values)
        return pairs.where(_not_older(F.col("from_at"), F.col("fetched_at"), max_age)) \
            .groupBy(*CELL_KEYS, "fetched_at").agg(F.min(order).alias("best"))

    inner = -1
    for ring in [*rings, None]:
        if holes.isEmpty():
            break
        if ring is None:
            pairs = holes.join(sources, "_span")
        else:
            steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _steps(max(inner, 0), ring)]
                            + ([F.struct(F.lit(0).alias("a"), F.lit(0).alias("b"))] if inner < 0 else []))
            around = holes.withColumn("_step", F.explode(steps)).withColumns(
                {"from_lat": F.col("grid_lat") + F.col("_step.a"), "from_lon": F.col("grid_lon") + F.col("_step.b")})
            pairs = around.join(sources, ["from_lat", "from_lon", "_span"])
        path = f"{folder}/ring-{ring or 'all'}"
        holes.join(nearest(pairs), [*CELL_KEYS, "fetched_at"], "left").write.parquet(path)
        searched = spark.read.parquet(path)
        found.append(searched.where("best is not null").select(
            *CELL_KEYS, "fetched_at", *(F.col(f"best.{c}").alias(c) for c in [*values, "from_lat", "from_lon", "from_at"])))
        holes = searched.where("best is null").drop("best")
        inner = ring
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.unionByName(holes.drop("_span"), allowMissingColumns=True)
