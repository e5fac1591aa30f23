"""Forecasts and crop recommendations against what the feed shows, and layers kept over several runs."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from harvestry import jobs, schemas
from harvestry.functions.time import DEFAULT_AS_OF, utc_today
from harvestry.operators import clean, dashboard, rollups, suitability
from harvestry.plans import layers
from harvestry.sources import tables


def test_forecast_is_about_as_good_as_a_plain_mean(spark, sf001):
    today = utc_today(DEFAULT_AS_OF)
    known = jobs.readings(spark, sf001).where(F.col("sent_at") <= F.lit(DEFAULT_AS_OF))
    recent = dashboard.historical_weather(rollups.daily_stats(clean.silver_rows(known))).where(
        F.col("date").between(F.lit(today - timedelta(days=19)), F.lit(today)))
    plain = recent.groupBy("crop").agg(F.avg("temperature").alias("pt"), F.avg("humidity").alias("ph"))
    actual = jobs.historical_weather(spark, sf001).select(
        "date", "crop", F.col("temperature").alias("at"), F.col("humidity").alias("ah"))
    forecast = jobs.climate_forecast(spark, sf001)
    assert forecast.groupBy("crop").count().where("count != 10").count() == 0
    errors = forecast.join(actual, ["date", "crop"]).join(plain, "crop").agg(
        *[F.avg(F.abs(F.col(a) - F.col(b))) for a, b in
          (("temperature", "at"), ("pt", "at"), ("humidity", "ah"), ("ph", "ah"))]).first()
    print(errors)
    assert errors[0] <= 1.1 * errors[1] and errors[2] <= 1.1 * errors[3]


def test_recommended_crops_mostly_match_what_grows(spark, sf001, scratch):
    rows = jobs.crop_recommendation(spark, sf001, root=scratch)
    named = rows.withColumn("crop", suitability.crop_name())
    crops = jobs.load(spark, sf001, "crop_samples").select(suitability.crop_name().alias("crop")).distinct()
    share = named.join(crops, "crop").agg(F.avg((F.col("crop") == F.col("recommended")).cast("int"))).first()[0]
    print(share, spark.read.parquet(f"{scratch}/accuracy").first())
    assert share >= 0.9 and rows.where("recommended is null").count() == 0
    assert spark.read.parquet(f"{scratch}/accuracy").first().accuracy >= 0.9


def test_layers_do_not_depend_on_the_number_of_runs(spark, sf001, scratch):
    feed = jobs.readings(spark, sf001).where("farm_id in ('FARM_1', 'FARM_2', 'FARM_3')")
    layers.incremental_refresh(spark, feed, f"{scratch}/three")
    layers.incremental_refresh(spark, feed, f"{scratch}/one", layers.CUTOFFS[-1:])
    one, three = (layers.read_layers(spark, f"{scratch}/{n}") for n in ("one", "three"))
    for name, table in one.items():
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes]
        a, b = table.select(rounded), three[name].select(rounded)
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0, name


def test_dashboard_reads_stored_gold(spark, sf001, scratch):
    jobs.daily_stats(spark, sf001).where("date = '2026-03-05'").write.parquet(f"{scratch}/gold")
    days = jobs.centroid(spark, sf001, gold=f"{scratch}/gold").select("date").distinct().collect()
    assert [str(d.date) for d in days] == ["2026-03-05"]
    with pytest.raises(AnalysisException):  # a misspelt location is no empty dashboard
        jobs.crop_options(spark, sf001, gold=f"{scratch}/none")


def test_layer_report_takes_stored_layers_as_they_are(spark, sf001, scratch):
    status = {r.layer: r.status for r in jobs.layer_report(spark, sf001, root=f"{scratch}/none").collect()}
    assert status == {"bronze": "ok", "silver": "missing", "gold": "missing"}


def test_identical_samples_have_positions_of_their_own(spark):
    row = {"N": 1, "P": 2, "K": 3, "temperature": 20.0, "humidity": 50.0, "ph": 6.0, "rainfall": 1.0, "label": "rice",
           "multiplier_id": 0, "farm_id": "FARM_0", "timestamp": datetime(2026, 3, 1)}
    names = schemas.names(schemas.BRONZE_FROM_SAMPLES)
    bronze = spark.createDataFrame([tuple(row[n] for n in names)] * 3, schemas.BRONZE_FROM_SAMPLES)
    assert clean.silver_from_keyless(bronze).select("lat", "lon").distinct().count() == 3


def test_few_files_for_each_label(spark, scratch):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "concat('crop', id % 4) as label")
    tables.write_partitioned_by_value(rows, f"{scratch}/t", "label")
    assert len(list(Path(f"{scratch}/t").glob("*/*.parquet"))) == 4
