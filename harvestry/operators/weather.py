"""Weather: stored service replies parsed, looked up per grid cell as of a
time, attached to status rows, and fetched live through a caller's client."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions import weather as W
from harvestry.functions.text import round_half_up, shortest_decimal_text
from harvestry.functions.time import DEFAULT_AS_OF, instant, utc_date
from harvestry.operators.asof import latest_known

CELL_KEYS = ["grid_lat", "grid_lon"]
REQUEST_TEMPLATE = "weather?lat={lat}&lon={lon}&units=metric"
# A 1-degree grid over the globe has at most 180 x 360 cells, which bounds
# every per-cell table and makes it safe to broadcast.
LAT_CELLS = (-90, 89)
LON_CELLS = (-180, 179)


def cell(degrees: str, cells: tuple[int, int]) -> F.Column:
    """The grid cell of a coordinate; the grid's far edge belongs to the last cell."""
    last = F.lit(cells[1])
    return F.when(F.col(degrees) == last + 1, last).otherwise(F.floor(degrees).cast("int"))


def weather_fields(replies: DataFrame) -> DataFrame:
    """One row per reply with its status and parsed values.

    Repeated rows are exact copies, so a distinct over the whole row leaves
    one reply per cell and fetch time.
    """
    parsed = W.with_parsed_body(replies.distinct())
    return parsed.select(*CELL_KEYS, "fetched_at", *W.reply_columns(F.col("http_status")))


def weather_status_counts(replies: DataFrame) -> DataFrame:
    """Replies per cell, UTC day and status."""
    fields = weather_fields(replies)
    return fields.groupBy(*CELL_KEYS, utc_date("fetched_at").alias("date"), "weather_status").agg(
        F.count(F.lit(1)).alias("replies")
    )


def weather_metrics(fields: DataFrame) -> DataFrame:
    """Dashboard figures: one decimal, rounded half up, zero when missing."""
    return fields.select(
        *CELL_KEYS, "fetched_at", "weather_status",
        F.coalesce(round_half_up("temp", 1), F.lit(0.0)).alias("temperature"),
        F.coalesce(round_half_up("humidity", 1), F.lit(0.0)).alias("humidity"),
        F.coalesce(F.col("description"), F.lit("N/A")).alias("conditions"),
    )


def cell_weather_asof(replies: DataFrame, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each cell's latest stored reply not after ``at``.

    A cell with no reply by then reports a connection error.
    """
    at = instant(at)
    fields = weather_fields(replies)
    ranked = fields.where(F.col("fetched_at") <= F.lit(at)).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*CELL_KEYS).orderBy(F.col("fetched_at").desc()))
    )
    latest = ranked.where(F.col("_rank") == 1).drop("_rank")
    cells = replies.select(*CELL_KEYS).distinct()
    joined = cells.join(latest, CELL_KEYS, "left")
    return joined.select(
        *CELL_KEYS, "fetched_at",
        F.coalesce(F.col("weather_status"), F.lit(W.CONNECTION_ERROR)).alias("weather_status"),
        "temp", "humidity", "description",
    )


def _grid_cells(cells: DataFrame) -> DataFrame:
    """Keep cells of the 1-degree world grid; the result is at most 64,800 rows."""
    return cells.where(
        F.col("grid_lat").between(*LAT_CELLS) & F.col("grid_lon").between(*LON_CELLS)
    )


def attach_cell_weather(rows: DataFrame, cell_weather: DataFrame, lat: str = "lat", lon: str = "lon",
                        prefix: str = "") -> DataFrame:
    """Add weather_status, live_temp, live_humidity and conditions for each
    row's own location; every row is kept exactly once.

    The per-cell table is bounded by the world grid, so it is broadcast and
    the rows are never shuffled; a row without a reply, or without a
    coordinate, reports a connection error.
    """
    cells = F.broadcast(_grid_cells(cell_weather).select(
        F.col("grid_lat").alias("_glat"), F.col("grid_lon").alias("_glon"),
        F.col("weather_status").alias("_status"), F.col("temp").alias("_temp"),
        F.col("humidity").alias("_humidity"), F.col("description").alias("_description"),
    ))
    keyed = rows.withColumn("_glat", cell(lat, LAT_CELLS)).withColumn(
        "_glon", cell(lon, LON_CELLS))
    joined = keyed.join(cells, ["_glat", "_glon"], "left")
    return joined.select(
        *rows.columns,
        F.coalesce(F.col("_status"), F.lit(W.CONNECTION_ERROR)).alias(f"{prefix}weather_status"),
        F.col("_temp").alias(f"{prefix}live_temp"),
        F.col("_humidity").alias(f"{prefix}live_humidity"),
        F.col("_description").alias(f"{prefix}conditions"),
    )


def attach_weather(status: DataFrame, replies: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status rows with the weather at their own location as of ``as_of``."""
    return attach_cell_weather(status, cell_weather_asof(replies, as_of))


def attach_weather_when(rows: DataFrame, replies: DataFrame, at: str, times: DataFrame) -> DataFrame:
    """Rows with the weather that was known at their own location at their own time ``at``.

    ``times`` holds, in a column of the same name, at least one time of every UTC
    day on which there are rows. For each of those days and every cell, the reply
    that stood when the day began and the day's own replies form one row, so the
    rows meet a small table once, however many they are.
    """
    fields = weather_fields(replies)
    reply = F.struct("fetched_at", "weather_status", "temp", "humidity", "description")
    days = times.select(utc_date(at).alias("_day")).distinct().withColumn(
        "_start", F.timestamp_seconds(F.unix_date("_day").cast("bigint") * 86_400))
    begun = latest_known(replies.select(*CELL_KEYS).distinct().crossJoin(days), fields, CELL_KEYS, "_start", "fetched_at",
                         [F.col("fetched_at")]).select(*CELL_KEYS, "_day", F.col("fact").alias("_begun"))
    during = fields.groupBy(*CELL_KEYS, utc_date("fetched_at").alias("_day")).agg(
        F.sort_array(F.collect_list(reply), asc=False).alias("_during"))
    known = begun.join(during, [*CELL_KEYS, "_day"], "left").withColumnsRenamed({"grid_lat": "_glat", "grid_lon": "_glon"})

    keyed = rows.withColumn("_glat", cell("lat", LAT_CELLS)).withColumn("_glon", cell("lon", LON_CELLS)).withColumn(
        "_day", utc_date(at))
    today = F.get(F.filter("_during", lambda r: r["fetched_at"] <= F.col(at)), F.lit(0))
    found = keyed.join(known, ["_glat", "_glon", "_day"], "left").select(
        *rows.columns, F.coalesce(today, F.col("_begun")).alias("_reply"))
    return found.select(
        *rows.columns, F.coalesce("_reply.weather_status", F.lit(W.CONNECTION_ERROR)).alias("weather_status"),
        F.col("_reply.temp").alias("live_temp"), F.col("_reply.humidity").alias("live_humidity"),
        F.col("_reply.description").alias("conditions"))


def weather_request(locations: DataFrame, template: str = REQUEST_TEMPLATE) -> DataFrame:
    """The request text for each location; the caller adds base address and key."""
    before, rest = template.split("{lat}", 1)
    middle, after = rest.split("{lon}", 1)
    text = F.concat(F.lit(before), shortest_decimal_text("lat"), F.lit(middle),
                    shortest_decimal_text("lon"), F.lit(after))
    return locations.select("lat", "lon", text.alias("request"))


def stored_service_replies(locations: DataFrame, replies: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                           key_present: bool = True) -> DataFrame:
    """What the weather service answers for each location, served from its
    stored replies: the reply of the location's cell as of ``as_of``.

    Without a key nothing is looked up and every location reports
    ``Key Missing``. ``body`` is the reply text of an OK reply, else NULL.
    """
    if not key_present:
        return locations.select("lat", "lon", F.lit(W.KEY_MISSING).alias("weather_status"),
                                F.lit(None).cast("string").alias("body"))
    at = instant(as_of)
    deduped = replies.distinct().where(F.col("fetched_at") <= F.lit(at))
    ranked = deduped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*CELL_KEYS).orderBy(F.col("fetched_at").desc())))
    latest = W.with_parsed_body(ranked.where(F.col("_rank") == 1)).select(
        *CELL_KEYS, "body", W.reply_status(F.col("http_status"), F.col(W.PARSED)).alias("weather_status"))
    cells = F.broadcast(_grid_cells(latest).select(
        F.col("grid_lat").alias("_glat"), F.col("grid_lon").alias("_glon"), "weather_status", "body"))
    keyed = locations.withColumn("_glat", cell("lat", LAT_CELLS)).withColumn("_glon", cell("lon", LON_CELLS))
    joined = keyed.join(cells, ["_glat", "_glon"], "left")
    status = F.coalesce(F.col("weather_status"), F.lit(W.CONNECTION_ERROR))
    return joined.select("lat", "lon", status.alias("weather_status"),
                         F.when(status == F.lit(W.OK), F.col("body")).alias("body"))


def ask_weather(locations: DataFrame, fetch: Callable[[float, float], tuple[int, str]] | None,
                max_per_second: int | None = None, tasks: int | None = None) -> DataFrame:
    """The weather service's answer for each of ``locations`` (lat, lon), asked in ``tasks`` parallel tasks.

    By default there are as many tasks as the session runs at once. With more,
    some wait for the others and leave their share of the limit unused.

    ``fetch(lat, lon)`` returns (HTTP status, body text) or raises. No client
    (no key configured) gives ``Key Missing`` without a call; a status other
    than 200 gives ``API Error``; an exception or a body that is not JSON
    gives ``Connection Error``. The key stays inside the client and never
    enters a column. ``asked_at`` is the time of the call.

    With ``max_per_second``, no second holds more calls, whatever the number of
    tasks that run at once: each task keeps its equal share by itself, also
    before its first call. Spark may run a task again, so calls are at least
    once; store the result before reusing it.
    """
    ok, api_error, connection_error, key_missing = W.OK, W.API_ERROR, W.CONNECTION_ERROR, W.KEY_MISSING
    if fetch is None:
        return locations.select("lat", "lon", F.lit(None).cast("timestamp").alias("asked_at"),
                                F.lit(key_missing).alias("weather_status"), F.lit(None).cast("string").alias("body"))
    tasks = tasks or locations.sparkSession.sparkContext.defaultParallelism
    if max_per_second is not None:
        tasks = min(tasks, max_per_second)
    # A hundredth more than the share needs, so that both ends of a second can't count.
    pause = 0.0 if max_per_second is None else 1.01 / (max_per_second // tasks)

    def answer(lat: float, lon: float) -> tuple[str, str | None]:
        import json

        try:
            code, body = fetch(lat, lon)
            if code != 200:
                return api_error, None
            json.loads(body)
            return ok, body
        except Exception:
            return connection_error, None

    def call(batches):
        import time

        import pandas as pd

        due = time.monotonic() + pause
        for batch in batches:
            rows = []
            for lat, lon in zip(batch["lat"], batch["lon"]):
                time.sleep(max(due - time.monotonic(), 0))
                due = time.monotonic() + pause
                rows.append((lat, lon, time.time_ns() // 1000, *answer(float(lat), float(lon))))
            yield pd.DataFrame(rows, columns=["lat", "lon", "micros", "weather_status", "body"])

    asked = locations.select("lat", "lon").repartition(tasks).mapInPandas(
        call, "lat double, lon double, micros bigint, weather_status string, body string")
    return asked.select("lat", "lon", F.timestamp_micros("micros").alias("asked_at"), "weather_status", "body")


def fetch_live_weather(locations: DataFrame, fetch: Callable[[float, float], tuple[int, str]] | None,
                       partitions: int = 8) -> DataFrame:
    """The service's answers of ``ask_weather`` without a limit and without the times of the calls."""
    return ask_weather(locations, fetch, tasks=partitions).drop("asked_at")


def reply_values(fetched: DataFrame) -> DataFrame:
    """temp, humidity and description of fetched replies, as in stored ones."""
    parsed = F.col(W.PARSED)
    ok = F.col("weather_status") == F.lit(W.OK)
    return W.with_parsed_body(fetched).select(
        *fetched.columns,
        F.when(ok, W.json_number(parsed, "$.main.temp")).alias("temp"),
        F.when(ok, W.json_number(parsed, "$.main.humidity")).alias("humidity"),
        F.when(ok, W.json_text(parsed, "$.weather[0].description")).alias("description"),
    )

