"""Streamed histories, weather from nearby, paced calls and layer audits against plain versions of the same rules."""

import json
import math
import shutil
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from harvestry import jobs, schemas
from harvestry.operators import clean, nearby_weather, weather
from harvestry.plans import audit
from harvestry.streaming import reading_weather

NOON = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def deliver(rows, folder, name):
    """Put rows into ``folder`` as one more file."""
    staged = f"{folder}-{name}"
    rows.coalesce(1).write.parquet(staged)
    Path(folder).mkdir(exist_ok=True)
    shutil.copy(next(Path(staged).glob("*.parquet")), f"{folder}/{name}.parquet")


def is_nan(v):
    return isinstance(v, float) and math.isnan(v)


def plain(row):
    return tuple("NaN" if is_nan(v) else v for v in row)


def test_streamed_weather_equals_the_match_over_whole_tables(spark, small, scratch):
    until = F.col("sent_at") < F.lit("2026-03-12").cast("timestamp")
    feed, replies = jobs.readings(spark, small).where(until), jobs.replies(spark, small).where("fetched_at < '2026-03-12'")
    fields = defaultdict(list)
    for r in weather.weather_fields(replies).collect():
        fields[r.grid_lat, r.grid_lon].append(r)
    wanted = {}
    for r in clean.silver_rows(feed).collect():
        known = [f for f in fields[math.floor(r.lat), math.floor(r.lon)]
                 if r.timestamp and timedelta(0) <= r.timestamp - f.fetched_at <= timedelta(hours=3)]
        best = max(known, key=lambda f: f.fetched_at, default=None)
        wanted[r.reading_id] = tuple(best)[2:] if best else (None, "Connection Error", None, None, None)

    halves = lambda df, key: [df.where(F.pmod(F.hash(key), F.lit(2)) == i) for i in (0, 1)]
    files = {"readings": halves(feed, "reading_id"), "replies": halves(replies, "fetched_at")}
    for step, (name, part) in enumerate([("readings", 0), ("replies", 0), ("replies", 1), ("readings", 1), ("readings", 0)]):
        Path(f"{scratch}/replies").mkdir(exist_ok=True)
        deliver(files[name][part], f"{scratch}/{name}", str(step))
        reading_weather.stream_reading_weather(spark, f"{scratch}/readings", f"{scratch}/replies", f"{scratch}/out",
                                               f"{scratch}/progress").awaitTermination()
    got = reading_weather.read_matches(spark, f"{scratch}/out").collect()
    assert len(got) == len(wanted)
    assert {r.reading_id: tuple(r)[8:] for r in got} == wanted
    assert sum(v[0] is None for v in wanted.values()) and sum(v[0] is not None for v in wanted.values())


def test_no_matches_before_the_first_batch(spark, scratch):
    assert reading_weather.read_matches(spark, f"{scratch}/none").count() == 0


def test_exactly_the_greatest_age_still_counts(spark):
    at = lambda **age: NOON - timedelta(**age)
    fields = spark.createDataFrame([(20, 78, at(hours=3), "OK", 1.0, 2.0, "d")], schemas.WEATHER_FIELDS)
    rows = spark.createDataFrame([(1, NOON, 20.5, 78.5), (2, NOON + timedelta(microseconds=1), 20.5, 78.5), (3, at(hours=4), 20.5, 78.5),
                                  (4, None, 20.5, 78.5), (5, NOON, None, 78.5)], "id int, timestamp timestamp, lat double, lon double")
    got = nearby_weather.attach_recent_weather(rows, fields).collect()
    assert {r.id: r.live_temp for r in got} == {1: 1.0, 2: None, 3: None, 4: None, 5: None}


def test_repaired_weather_comes_from_the_nearest_whole_reply(spark, small):
    fields = weather.weather_fields(jobs.replies(spark, small).where("fetched_at < '2026-02-26'"))
    # Made up: a lone cell far from all others, which only the last step can serve, and one that nothing can.
    far = [(60, 10, datetime(2026, 2, 24, 12, tzinfo=timezone.utc), "API Error", None, None, None),
           (60, 10, datetime(2026, 1, 1, tzinfo=timezone.utc), "OK", 1.0, None, "half")]
    fields = fields.unionByName(spark.createDataFrame(far, schemas.WEATHER_FIELDS))
    rows = fields.collect()
    whole = [r for r in rows if r.temp is not None and r.humidity is not None]
    wanted = {}
    for r in rows:
        best = r if r in whole else min(
            (w for w in whole if timedelta(0) <= r.fetched_at - w.fetched_at <= timedelta(hours=3)), default=None,
            key=lambda w: ((w.grid_lat - r.grid_lat) ** 2 + (w.grid_lon - r.grid_lon) ** 2, -w.fetched_at.timestamp(), w.grid_lat, w.grid_lon))
        wanted[tuple(r)[:3]] = (best.temp, best.humidity, best.description, best.grid_lat, best.grid_lon, best.fetched_at) if best else (None,) * 6
    got = nearby_weather.repair_weather(fields, rings=(1, 2)).collect()
    assert len(got) == len(rows) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == wanted
    assert {at.month: values[0] is None for (lat, _, at), values in wanted.items() if lat == 60} == {1: True, 2: False}


def test_the_service_is_asked_once_per_location_and_never_too_often(spark, scratch):
    def fetch(lat, lon):
        if lat == 3:
            raise ConnectionError("made up for this test")
        return (500, "busy") if lat == 4 else (200, json.dumps({"at": lat}))

    places = spark.range(150).select(F.col("id").cast("double").alias("lat"), F.lit(1.5).alias("lon"))
    weather.ask_weather(places, fetch, max_per_second=60, tasks=4).write.parquet(f"{scratch}/asked")
    got = spark.read.parquet(f"{scratch}/asked").orderBy("asked_at").collect()
    assert sorted(r.lat for r in got) == list(map(float, range(150)))
    times = [r.asked_at for r in got]
    assert max(sum(timedelta(0) <= later - t <= timedelta(seconds=1) for later in times[i:i + 100]) for i, t in enumerate(times)) <= 60
    assert {r.lat: (r.weather_status, r.body) for r in got if r.lat in (3, 4, 5)} == {
        3: ("Connection Error", None), 4: ("API Error", None), 5: ("OK", '{"at": 5.0}')}


def test_calls_use_the_whole_limit_on_any_number_of_cores(spark, scratch):
    places = spark.range(480).select(F.col("id").cast("double").alias("lat"), F.lit(1.5).alias("lon"))
    weather.ask_weather(places, lambda lat, lon: (200, "{}"), max_per_second=120).write.parquet(f"{scratch}/asked")
    first, last = spark.read.parquet(f"{scratch}/asked").agg(F.min("asked_at"), F.max("asked_at")).first()
    assert 3.9 <= (last - first).total_seconds() < 6  # 480 calls at 120 a second


def test_lost_and_repeated_readings_are_found_without_moving_bronze(spark, small, scratch):
    feed = jobs.readings(spark, small)
    once, silver, quarantine = clean.dedupe_readings(feed), clean.silver_rows(feed), clean.reading_quarantine(feed)
    kept = sorted(r.reading_id for r in silver.select("reading_id").collect())
    gone = sorted(r.reading_id for r in quarantine.select("reading_id").collect())
    held = once.where(F.col("reading_id") != kept[0]).unionByName(once.where(F.col("reading_id") == gone[0]))
    bronze = audit.store_by_id(held, "audited_bronze", f"{scratch}/bronze", 8)
    wrong = silver.where(F.col("reading_id") != kept[1]).unionByName(silver.where(F.col("reading_id") == kept[2]))
    stray = quarantine.unionByName(quarantine.limit(1).withColumn("reading_id", F.lit(-5).cast("bigint")))
    found = audit.lost_readings(feed, bronze, wrong, stray)
    assert {tuple(r) for r in found.collect()} == {
        ("bronze", kept[0], "missing"), ("bronze", gone[0], "repeated"), ("silver", kept[1], "missing"),
        ("silver", kept[2], "repeated"), ("quarantine", -5, "unexpected")}
    assert audit.lost_readings(feed, once, silver, quarantine).count() == 0
    plan = bronze.groupBy("reading_id").count().join(feed.groupBy("reading_id").count().withColumnRenamed("count", "n"), "reading_id", "full")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange ") == 1  # of the feed alone
    spark.sql("DROP TABLE audited_bronze")
