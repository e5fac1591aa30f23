"""The farmer dashboard, precomputed for every date and crop selection.

A selection is a date and a crop option: 'All' selects every daily-stats row
of the date, a crop selects that crop's rows. Instead of joining rows to
options, each row is emitted once under 'All' and once under its own label,
so every per-selection figure is a plain grouped aggregation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.colors import crop_color
from harvestry.functions.text import round_half_up, without_nan
from harvestry.functions.time import DEFAULT_AS_OF, utc_today
from harvestry.operators.numbering import number_rows
from harvestry.operators.weather import attach_cell_weather, cell_weather_asof
from harvestry.sources import tables

ALL = "All"
DAYS_AROUND = 10
RADIUS = 8000
HISTORICAL = "Historical Record"
FORECAST, NO_DATA, LIVE, PAST = "Forecast", "No data", "Live", "Historical"
SELECTION = ["date", "crop"]


def crop_names(daily: DataFrame) -> DataFrame:
    """'All' and the distinct non-NULL labels, in any order."""
    labels = daily.where(F.col("label").isNotNull()).select(F.col("label").alias("crop")).distinct()
    return labels.unionByName(daily.sparkSession.createDataFrame([(ALL,)], "crop string"))


def crop_options(daily: DataFrame) -> DataFrame:
    """'All' at position 0, then the distinct non-NULL labels in code-point order."""
    labels = daily.where(F.col("label").isNotNull()).select(F.col("label").alias("crop")).distinct()
    ranked = number_rows(labels, "crop").select(F.col("position").cast("int").alias("position"), "crop")
    return daily.sparkSession.createDataFrame([(0, ALL)], "position int, crop string").unionByName(ranked)


def date_spine(as_of: datetime = DEFAULT_AS_OF, days: int = DAYS_AROUND) -> list:
    today = utc_today(as_of)
    return [today + timedelta(days=i) for i in range(-days, days + 1)]


def selection_rows(daily: DataFrame) -> DataFrame:
    """Each dated daily-stats row under 'All' and under its own label."""
    options = F.array_distinct(F.array(F.lit(ALL), F.col("label")))
    dated = daily.where(F.col("date").isNotNull())
    return dated.select(F.explode(options).alias("crop"), *daily.columns).where(F.col("crop").isNotNull())


def select_day_crop(daily: DataFrame, day, crop: str = ALL) -> DataFrame:
    """The daily-stats rows of one date, and of one crop unless ``crop`` is
    'All'; both filters reach the scan of stored daily stats."""
    chosen = daily.where(F.col("date") == F.lit(day))
    return chosen if crop == ALL else chosen.where(F.col("label") == F.lit(crop))


def day_crop_selection(daily: DataFrame) -> DataFrame:
    return selection_rows(daily).select("crop", *schemas.names(schemas.DAILY_STATS))


def selection_figures(daily: DataFrame) -> DataFrame:
    """Per date and option: row count, mean position and unweighted mean
    temperature and humidity of the daily means; NaN counts as missing."""
    return selection_rows(daily).groupBy(*SELECTION).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(without_nan("lat")).alias("lat"),
        F.avg(without_nan("lon")).alias("lon"),
        F.avg(without_nan("avg_temp")).alias("temperature"),
        F.avg(without_nan("avg_humidity")).alias("humidity"),
    )


def centroid(daily: DataFrame) -> DataFrame:
    return selection_figures(daily).select("date", "crop", "row_count", "lat", "lon")


def historical_weather(daily: DataFrame) -> DataFrame:
    return selection_figures(daily).select(
        "date", "crop", "row_count", "temperature", "humidity", F.lit(HISTORICAL).alias("conditions"))


def _spine_options(daily: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Every (date, option) of the spine, generated per option without a join."""
    dates = F.array(*[F.lit(d) for d in date_spine(as_of, days)])
    return crop_names(daily).select(F.explode(dates).alias("date"), "crop")


def _mode(today) -> F.Column:
    return (
        F.when(F.col("date") > F.lit(today), F.lit(FORECAST))
        .when(F.col("row_count") == 0, F.lit(NO_DATA))
        .when(F.col("date") == F.lit(today), F.lit(LIVE))
        .otherwise(F.lit(PAST))
    )


def _spine_figures(daily: DataFrame, as_of: datetime, days: int) -> DataFrame:
    spine = _spine_options(daily, as_of, days)
    dates = date_spine(as_of, days)
    figures = selection_figures(daily).where(F.col("date").between(F.lit(dates[0]), F.lit(dates[-1])))
    joined = spine.join(figures, SELECTION, "left")
    return joined.withColumn("row_count", F.coalesce(F.col("row_count"), F.lit(0).cast("bigint"))).withColumn(
        "mode", _mode(utc_today(as_of)))


def view_mode(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = DAYS_AROUND) -> DataFrame:
    return _spine_figures(daily, as_of, days).select("date", "crop", "mode", "row_count")


def regional_summary(daily: DataFrame, replies: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     days: int = DAYS_AROUND) -> DataFrame:
    """Mode, centroid and regional weather of every spine date and option.

    Past days use the selection's own means; today uses the stored service
    reply for the centroid's cell as of ``as_of``; future days and empty
    selections carry no position or weather.
    """
    figures = _spine_figures(daily, as_of, days)
    with_live = attach_cell_weather(figures, cell_weather_asof(replies, as_of), prefix="_")
    mode = F.col("mode")
    shown = mode.isin(PAST, LIVE)
    live = mode == F.lit(LIVE)
    temp = F.when(live, F.col("_live_temp")).otherwise(F.col("temperature"))
    humidity = F.when(live, F.col("_live_humidity")).otherwise(F.col("humidity"))
    conditions = F.when(live, F.coalesce(F.col("_conditions"), F.lit("N/A"))).otherwise(F.lit(HISTORICAL))
    return with_live.select(
        "date", "crop", "mode", "row_count",
        F.when(shown, F.col("lat")).alias("lat"),
        F.when(shown, F.col("lon")).alias("lon"),
        F.when(shown, F.coalesce(round_half_up(temp, 1), F.lit(0.0))).alias("temperature"),
        F.when(shown, F.coalesce(round_half_up(humidity, 1), F.lit(0.0))).alias("humidity"),
        F.when(shown, conditions).alias("conditions"),
        F.when(live, F.col("_weather_status")).alias("weather_status"),
    )


FORECAST_HALF_LIFE = 10.0


def climate_forecast(daily: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = DAYS_AROUND,
                     half_life: float = FORECAST_HALF_LIFE) -> DataFrame:
    """Expected temperature and humidity of each crop option for the next days.

    The forecast is the mean of all past days, weighted by how many farms a day
    speaks for and halved every ``half_life`` days back, so a crop that was last
    seen long ago still gets one.
    """
    today = utc_today(as_of)
    past = selection_figures(daily.where(F.col("date") <= F.lit(today)))
    age = F.datediff(F.lit(today), F.col("date"))
    weight = F.greatest(F.pow(F.lit(0.5), age / half_life), F.lit(1e-200)) * F.col("row_count")

    def expected(measure: str):
        value = F.col(measure)
        return (F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))).alias(measure)

    levels = past.groupBy("crop").agg(expected("temperature"), expected("humidity"))
    ahead = F.array(*[F.lit(today + timedelta(days=i)) for i in range(1, days + 1)])
    return crop_names(daily).join(levels, "crop", "left").select(F.explode(ahead).alias("date"), "crop", "temperature", "humidity")


def nutrient_series(daily: DataFrame) -> DataFrame:
    """Raw N, P and K means per selected row; the chart computes no ratio."""
    return selection_rows(daily).select("date", "crop", "farm_id", "region", "label", "avg_n", "avg_p", "avg_k")


def ph_series(daily: DataFrame) -> DataFrame:
    """Raw pH means per selected row, NaN included; no binning."""
    return selection_rows(daily).select("date", "crop", "farm_id", "region", "label", "avg_ph")


def crop_colors(daily: DataFrame) -> DataFrame:
    return daily.select("label").distinct().select("label", crop_color("label").alias("color"))


def map_points(daily: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One map point per selected row: [lon, lat], colour, radius, tooltip."""
    tooltip = F.concat(F.lit("Crop: "), F.coalesce(F.col("label"), F.lit("")), F.lit("\nFarm: "), F.col("farm_id"))
    return selection_rows(daily).select(
        "date", "crop", "farm_id", "region", "label",
        F.array(F.col("lon"), F.col("lat")).alias("position"),
        crop_color("label").alias("color"),
        F.lit(radius).cast("int").alias("radius"),
        tooltip.alias("tooltip"),
    )


def coerce_daily_stats(stored: DataFrame) -> DataFrame:
    """Daily stats with date, lat and lon converted to their types.

    A value that does not convert fails the job instead of becoming NULL,
    whatever the session's ANSI setting.
    """
    def strict(column: str, type_name: str):
        converted = F.col(column).try_cast(type_name)
        bad = F.col(column).isNotNull() & converted.isNull()
        message = F.concat(F.lit(f"cannot convert {column} value '"), F.col(column).cast("string"), F.lit("'"))
        return F.when(bad, F.raise_error(message).cast(type_name)).otherwise(converted).alias(column)

    conversions = {"date": "date", "lat": "double", "lon": "double"}
    columns = [strict(c, conversions[c]) if c in conversions else F.col(c).cast(t.dataType).alias(c)
               for c, t in ((f.name, f) for f in schemas.DAILY_STATS.fields)]
    return stored.select(*columns)



def load_daily_stats(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily stats with date, lat and lon coerced, or an empty
    table when nothing readable is stored at ``path``.

    The stored types are taken from the files, since date and coordinates
    may be stored as text.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path)
    except Exception:
        return tables.empty(spark, schemas.DAILY_STATS)
    return coerce_daily_stats(stored)
