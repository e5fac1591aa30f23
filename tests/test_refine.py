"""Cleaning, gold rollups and repeats on hand-written rows."""

import datetime

from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.text import normalize_label
from harvestry.operators import clean, rollups
from tests import edge_rows


def _silver_with_given_coordinates(spark):
    refined = clean.clean_readings(edge_rows.readings(spark))
    return refined.join(edge_rows.coordinates(spark), "reading_id").select(*schemas.names(schemas.SILVER))


def test_cleaning_keeps_complete_in_range_rows(spark):
    kept = clean.clean_readings(edge_rows.readings(spark))
    assert sorted(r.reading_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 12]


def test_quarantine_reasons(spark):
    rejected = {r.reading_id: r.reason for r in clean.reading_quarantine(edge_rows.readings(spark)).collect()}
    assert rejected == {7: "missing_nutrient", 8: "missing_ph", 9: "missing_ph",
                        10: "ph_out_of_range", 11: "ph_out_of_range"}


def test_labels_lose_only_outer_spaces(spark):
    df = spark.createDataFrame([(" Rice ",), ("rice\t",), (" maize",), ("",), (None,), ("Lentil  ",)], "label string")
    got = [r[0] for r in df.select(normalize_label("label")).collect()]
    assert got == ["rice", "rice\t", " maize", "", None, "lentil"]


def test_latest_status_tie_and_midnight(spark):
    status = rollups.latest_status(_silver_with_given_coordinates(spark))
    assert sorted(r.reading_id for r in status.collect()) == [3, 4, 6, 12]
    dates = {r.reading_id: r.date for r in status.collect()}
    assert dates[3] == datetime.date(2026, 4, 16)


def test_daily_stats_values(spark):
    daily = rollups.daily_stats(_silver_with_given_coordinates(spark))
    rows = {(r.farm_id, r.label, r.date.isoformat()): r for r in daily.collect()}
    assert len(rows) == 5
    maize = rows[("FARM_0", "maize", "2026-04-15")]
    assert (maize.avg_temp, maize.avg_humidity, maize.avg_ph, maize.avg_n, maize.lat, maize.lon) == (
        31.0, 61.0, 10.0, 81.0, 20.5, 79.5)
    rice = rows[("FARM_0", "rice", "2026-04-15")]
    assert (rice.avg_temp, rice.avg_humidity, rice.avg_ph, rice.lat, rice.lon) == (22.0, 82.0, 6.5, 21.0, 80.0)
    late = rows[("FARM_0", "rice", "2026-04-16")]
    assert late.avg_humidity is None and late.avg_ph == 0.0
    assert rows[("FARM_2", None, "2026-04-15")].avg_n == 10.0


def test_nan_in_a_group_makes_the_mean_nan(spark):
    rows = spark.createDataFrame(
        [("F", "India", "rice", datetime.date(2026, 4, 1), float("nan"), 1.0, 6.0, 1, 1, 1, 20.0, 78.0),
         ("F", "India", "rice", datetime.date(2026, 4, 1), 20.0, 3.0, 6.0, 1, 1, 1, 21.0, 79.0)],
        "farm_id string, region string, label string, date date, temperature double, humidity double, "
        "ph double, n int, p int, k int, lat double, lon double")
    out = rollups.daily_stats(rows).collect()[0]
    assert out.avg_temp != out.avg_temp and out.avg_humidity == 2.0


def test_repeats_count_once(spark):
    feed = edge_rows.readings(spark)
    doubled = feed.unionByName(feed)
    assert clean.clean_readings(doubled).count() == 7
    assert clean.dedupe_readings(clean.dedupe_readings(doubled)).count() == 12


def test_geotag_stays_in_bounds_and_is_stable(spark, sf001):
    from harvestry import jobs

    silver = jobs.silver(spark, sf001)
    bounds = silver.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).collect()[0]
    assert 18.59 <= bounds[0] and bounds[1] <= 22.59 and 76.96 <= bounds[2] and bounds[3] <= 80.96
    again = jobs.silver(spark, sf001).repartition(3)
    assert silver.select("reading_id", "lat", "lon").exceptAll(again.select("reading_id", "lat", "lon")).count() == 0


def test_status_is_unique_per_key_under_any_partitioning(spark, sf001):
    from harvestry import jobs

    silver = jobs.silver(spark, sf001)
    one = rollups.latest_status(silver.repartition(1))
    many = rollups.latest_status(silver.repartition(7, "reading_id"))
    assert one.groupBy("farm_id", "label").count().where("count > 1").count() == 0
    assert one.exceptAll(many).count() == 0


def test_status_without_ids_ranks_only_rows_that_may_be_latest(spark, scratch):
    nan = float("nan")
    # farm, crop, minute, temperature, humidity
    made = [("A", "rice", 5, 21.0, 60.0), ("A", "rice", 5, 20.0, 70.0), ("A", "rice", 5, 20.0, 65.0), ("A", "rice", 4, 1.0, 1.0),
            ("A", None, None, 9.0, 1.0), ("A", None, 1, None, 3.0), ("A", None, 1, nan, 2.0), ("B", "rice", None, None, 4.0)]
    rows = spark.createDataFrame(made, "farm_id string, label string, minute int, temperature double, humidity double")
    silver = rows.select(*[F.col(f.name) if f.name in rows.columns else
                           F.timestamp_seconds(F.col("minute") * 60).alias("timestamp") if f.name == "timestamp" else
                           F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SILVER_FROM_SAMPLES.fields])
    assert rollups.may_be_latest(silver).count() == 4
    got = {(r.farm_id, r.label): r.humidity for r in rollups.latest_status(silver).collect()}
    assert got == {("A", "rice"): 65.0, ("A", None): 2.0, ("B", "rice"): 4.0}
