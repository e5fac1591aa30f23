"""Readings and weather replies, both arriving as streams, matched by time and place."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from harvestry import schemas
from harvestry.functions.time import utc_date
from harvestry.operators import clean, rollups
from harvestry.operators.nearby_weather import MAX_AGE, attach_recent_weather
from harvestry.operators.weather import weather_fields
from harvestry.plans.incremental import in_values, try_read
from harvestry.sources import tables
from harvestry.streaming.feeds import FILES_PER_BATCH, read_stream, run_batches

READING = schemas.struct("reading_id bigint, farm_id string, label string, timestamp timestamp, temperature double, "
                         "humidity double, lat double, lon double")
WEATHER = schemas.struct("fetched_at timestamp, weather_status string, live_temp double, live_humidity double, conditions string")
PLACE = [T.StructField("batch", T.LongType()), T.StructField("date", T.DateType())]
MATCHES = T.StructType([*READING.fields, *WEATHER.fields, T.StructField("arrived", T.BooleanType()), *PLACE])
REPLIES = T.StructType([*schemas.WEATHER_FIELDS.fields, *PLACE])


def _stored(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, days: list, around: tuple[int, int]) -> DataFrame:
    """Rows of batches up to ``batch_id`` on ``days`` and as many days before and after as ``around`` says."""
    near = sorted({d + timedelta(days=i) for d in days if d is not None for i in range(-around[0], around[1] + 1)})
    stored = try_read(spark, path, schema)
    stored = tables.empty(spark, schema) if stored is None else stored
    return stored.where((F.col("batch") <= batch_id) & in_values("date", near))


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows by UTC day; a batch that is run again replaces its own rows."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(f"{path}/batch={batch_id}")


def _days(rows: DataFrame) -> list:
    return [r.date for r in rows.select("date").distinct().collect()]


def match_batch(spark: SparkSession, readings: DataFrame, replies: DataFrame, root: str, batch_id: int,
                max_age: timedelta = MAX_AGE) -> None:
    """Match a batch's readings with all replies so far, and its replies with all readings so far.

    Whichever comes later finds the other, so no order of arrival loses a match
    and nothing has to be waited for. Only the days that the batch touches are read.
    """
    reach = -(-max_age // timedelta(days=1))
    _write(weather_fields(replies).withColumn("date", utc_date("fetched_at")), f"{root}/replies", batch_id)
    new_replies = _stored(spark, f"{root}/replies", REPLIES, batch_id, _days(replies.select(utc_date("fetched_at").alias("date"))),
                          (0, 0)).where(F.col("batch") == batch_id)

    new = clean.silver_rows(readings)
    near = _stored(spark, f"{root}/replies", REPLIES, batch_id, _days(readings.select(utc_date("timestamp").alias("date"))), (reach, 0))
    answered = attach_recent_weather(new.select(*schemas.names(READING), "date"), near, max_age).withColumn("arrived", F.lit(True))

    earlier = _stored(spark, f"{root}/matches", MATCHES, batch_id - 1, _days(new_replies), (0, reach)).where("arrived")
    improved = attach_recent_weather(earlier.select(*schemas.names(READING), "date"), new_replies, max_age) \
        .where(F.col("fetched_at").isNotNull()).withColumn("arrived", F.lit(False))
    _write(answered.unionByName(improved), f"{root}/matches", batch_id)


def stream_reading_weather(spark: SparkSession, readings: str, replies: str, root: str, checkpoint: str,
                           max_age: timedelta = MAX_AGE, available_now: bool = True,
                           files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the matches of both streams below ``root``; ``read_matches`` gives the result so far."""
    def side(source: str, schema: T.StructType, name: str) -> DataFrame:
        return read_stream(spark, source, schema, files_per_batch).select(F.struct(*schemas.names(schema)).alias(name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = [batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in ("reading", "reply")]
        match_batch(batch.sparkSession, *parts, root, batch_id, max_age)

    both = side(readings, schemas.READINGS, "reading").unionByName(side(replies, schemas.WEATHER_REPLIES, "reply"), allowMissingColumns=True)
    return run_batches(both, handle, checkpoint, available_now)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean reading: the match with the newest reply found for it; none before the first batch."""
    stored = try_read(spark, f"{root}/matches", MATCHES)
    matches = tables.empty(spark, MATCHES) if stored is None else stored
    return rollups.latest_per_key(matches, ["reading_id"], "fetched_at", ()).select(*schemas.names(READING), *schemas.names(WEATHER))
