"""Runnable jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the Parquet tables
crop_samples, farm_readings, weather_replies and advice_requests, and returns
the job's result as a DataFrame. Jobs that write tables put them under
``root``, where the next run replaces or continues them; without it they use a
new folder under the session's shared folder (``spark.checkpoint.dir``).
``gold`` and ``current`` name stored tables of daily stats and current status to
work from instead of the feed, and ``as_of`` is the moment a job describes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas, workspace
from harvestry.functions.time import DEFAULT_AS_OF
from harvestry.operators import activity, clean, dashboard, expand, nearby_weather, outliers, profile, rollups, series, suitability, tiles
from harvestry.operators import advisory as advice
from harvestry.operators import weather as wx
from harvestry.plans import incremental, layers, refresh
from harvestry.sources import tables
from harvestry.streaming import feeds, history, reading_weather as matching

INPUTS = {
    "crop_samples": schemas.SAMPLES,
    "farm_readings": schemas.READINGS,
    "weather_replies": schemas.WEATHER_REPLIES,
    "advice_requests": schemas.ADVICE_REQUESTS,
}


def path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return tables.read_table(spark, path(data_dir, table), INPUTS[table])


def stream_source(data_dir: str, table: str) -> str:
    """A glob that matches exactly the stored file, so a file stream source,
    which lists a folder, picks up that one table."""
    file = path(data_dir, table)
    return f"{file[:-1]}[{file[-1]}]"


def readings(spark, data_dir):
    return load(spark, data_dir, "farm_readings")


def silver(spark, data_dir):
    return clean.silver_rows(readings(spark, data_dir))


# Raw columns daily stats need besides those cleaning keeps; the rest of the
# feed does not cross the de-duplication shuffle.
DAILY_INPUT = ["farm_id", "temperature", "humidity"]


def daily(spark, data_dir, gold=None):
    """Daily stats from the table stored at ``gold``, or from the feed where no table is named."""
    if gold:
        return dashboard.coerce_daily_stats(spark.read.option("mergeSchema", "true").parquet(gold))
    return rollups.daily_stats(clean.silver_rows(readings(spark, data_dir), columns=DAILY_INPUT))


def status(spark, data_dir, current=None):
    """Current status from the table stored at ``current``, or from the feed where no table is named."""
    if current:
        return tables.read_checked(spark, current, schemas.SILVER)
    return rollups.current_status(readings(spark, data_dir))


def replies(spark, data_dir):
    return load(spark, data_dir, "weather_replies")


def requests(spark, data_dir):
    return load(spark, data_dir, "advice_requests")


# Scans and layers


def sample_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sample file, its schema checked against the declared one."""
    return tables.read_checked(spark, path(data_dir, "crop_samples"), schemas.SAMPLES)


def guarded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading feed, or an empty typed table when it cannot be read."""
    return tables.guarded_scan(spark, path(data_dir, "farm_readings"), schemas.READINGS).frame


def layer_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The reading feed written laid out by label and read back."""
    target = f"{root or workspace.run_folder(spark, 'layer_scan')}/readings_by_label"
    tables.write_partitioned_by_value(readings(spark, data_dir), target, "label")
    return tables.read_partitioned_by_value(spark, target, schemas.READINGS, "label")


# Bronze


def expand_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = refresh.read_samples(spark, path(data_dir, "crop_samples"))
    return expand.expand_samples(samples).drop("sample_key")


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    target = f"{root or workspace.run_folder(spark, 'bronze_ingest')}/bronze"
    refresh.bronze_ingest(spark, path(data_dir, "crop_samples"), target)
    return refresh.read_bronze(spark, target)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_readings(readings(spark, data_dir))


# Silver


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_readings(readings(spark, data_dir))


def reading_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rejected readings with their reasons, written next to silver."""
    root = root or workspace.run_folder(spark, "reading_quarantine")
    refresh.write_counted(clean.reading_quarantine(readings(spark, data_dir)), f"{root}/quarantine")
    return tables.read_table(spark, f"{root}/quarantine", schemas.QUARANTINE)


def silver_enrich(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    target = f"{root or workspace.run_folder(spark, 'silver_enrich')}/silver"
    refresh.silver_enrich(spark, readings(spark, data_dir), target)
    return refresh.read_silver(spark, target)


# Gold


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily(spark, data_dir)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return status(spark, data_dir)


def gold_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "gold_build")
    refresh.silver_enrich(spark, readings(spark, data_dir), f"{root}/silver")
    return refresh.gold_build(spark, f"{root}/silver", f"{root}/{refresh.DAILY_STATS}",
                              f"{root}/{refresh.CURRENT_STATUS}")


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return refresh.full_refresh(spark, path(data_dir, "crop_samples"),
                                root or workspace.run_folder(spark, "full_refresh"))


def status_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "status_upsert")
    return incremental.status_upsert(spark, readings(spark, data_dir), root)


def daily_stats_late_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "daily_stats_late_merge")
    return incremental.daily_stats_late_merge(spark, readings(spark, data_dir), root)


def historical_averages(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """20-day temperature and pH means per farm and crop, ending at as_of."""
    recent = rollups.taken_within(readings(spark, data_dir), as_of)
    return rollups.historical_averages(rollups.daily_stats(clean.silver_rows(recent, columns=DAILY_INPUT)), as_of)


def nutrient_levels(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each farm's soil over 20 days relative to the samples of its crops."""
    recent = rollups.taken_within(readings(spark, data_dir), as_of)
    stats = rollups.daily_stats(clean.silver_rows(recent, columns=DAILY_INPUT))
    return rollups.nutrient_levels(stats, load(spark, data_dir, "crop_samples"))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than 48 hours without a reading, per farm."""
    return rollups.device_outages(readings(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    """Daily stats without missing days, for charts and forecasts."""
    return series.daily_series(daily(spark, data_dir, gold))


def soil_trends(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    """Each farm's steady soil trends and largest lasting jumps."""
    return series.soil_trends(daily(spark, data_dir, gold))


def implausible_readings(spark: SparkSession, data_dir: str, max_spreads: float = outliers.MAX_SPREADS) -> DataFrame:
    """Measures that can't be right for their crop, such as error codes."""
    return outliers.implausible_readings(clean.clean_readings(readings(spark, data_dir)), max_spreads)


def active_farms(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """About how many farms reported each crop in the last day, week and month, from stored summaries of each day."""
    target = f"{root or workspace.run_folder(spark, 'active_farms')}/farm_sketches"
    refresh.write_counted(activity.daily_farm_sketches(clean.clean_readings(readings(spark, data_dir))), target)
    return activity.active_farms(spark.read.parquet(target))


def crop_recommendation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The crop that suits each farm's latest reading, by a model learnt from the samples and stored."""
    root = root or workspace.run_folder(spark, "crop_recommendation")
    model = suitability.learn_crops(load(spark, data_dir, "crop_samples"), root)
    return suitability.crop_recommendation(status(spark, data_dir), model)


def crop_history(spark: SparkSession, data_dir: str, crop: str = "rice", root: str | None = None) -> DataFrame:
    """One crop's readings from bronze stored by label."""
    target = f"{root or workspace.run_folder(spark, 'crop_history')}/bronze"
    refresh.write_counted(clean.dedupe_readings(readings(spark, data_dir)), target, by_value="label")
    return refresh.crop_history(spark, target, crop)


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                        cutoffs: tuple[datetime, ...] = layers.CUTOFFS) -> DataFrame:
    """All layers brought up to date, in one run per cutoff, with what was sent before it."""
    root = root or workspace.run_folder(spark, "incremental_refresh")
    return layers.incremental_refresh(spark, readings(spark, data_dir), root, cutoffs)


def status_staleness(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each farm and crop has been silent at as_of."""
    return rollups.status_staleness(readings(spark, data_dir), as_of)


# Profiles


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = {name: load(spark, data_dir, name) for name in INPUTS}
    stored["clean_readings"] = clean.clean_readings(readings(spark, data_dir))
    first = {"crop_samples": "N", "farm_readings": "reading_id", "weather_replies": "grid_lat",
             "advice_requests": "request_id", "clean_readings": "reading_id"}
    return profile.table_counts(stored, first)


def crop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.crop_counts(readings(spark, data_dir))


def top_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_crops(clean.clean_readings(readings(spark, data_dir)))


def distinct_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(readings(spark, data_dir), "label")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_variants(clean.dedupe_readings(readings(spark, data_dir)))


def label_corrections(spark: SparkSession, data_dir: str, crops: tuple[str, ...] = outliers.CROPS) -> DataFrame:
    """The crops that labels naming no known crop probably mean."""
    return outliers.label_corrections(readings(spark, data_dir), crops)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile({name: load(spark, data_dir, name) for name in INPUTS})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(readings(spark, data_dir), ["farm_id", "label", "temperature", "timestamp"])


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.region_counts(status(spark, data_dir))


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(status(spark, data_dir), "region")


def distinct_crop_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(status(spark, data_dir), "label", "region")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_locations(status(spark, data_dir))


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.first_row(status(spark, data_dir), rollups.STATUS_KEYS)


def approx_distinct_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_farms(clean.clean_readings(readings(spark, data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_measure_quantiles(clean.clean_readings(readings(spark, data_dir)))


def layer_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze is the stored feed; silver and gold are those under ``root`` as they are, or else built first."""
    if root is None:
        root = workspace.run_folder(spark, "layer_report")
        gold_build(spark, data_dir, root)
    stored = [
        refresh.Layer("bronze", path(data_dir, "farm_readings"), schemas.READINGS),
        refresh.Layer("silver", f"{root}/silver", schemas.SILVER),
        refresh.Layer("gold", f"{root}/{refresh.CURRENT_STATUS}", schemas.SILVER),
    ]
    return refresh.layer_report(spark, stored)


# Dashboard: over the daily stats stored at ``gold``, if given


def crop_options(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.crop_options(daily(spark, data_dir, gold))


def day_crop_selection(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.day_crop_selection(daily(spark, data_dir, gold))


def view_mode(spark: SparkSession, data_dir: str, gold: str | None = None,
              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return dashboard.view_mode(daily(spark, data_dir, gold), as_of)


def centroid(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.centroid(daily(spark, data_dir, gold))


def historical_weather(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.historical_weather(daily(spark, data_dir, gold))


def nutrient_series(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.nutrient_series(daily(spark, data_dir, gold))


def ph_series(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.ph_series(daily(spark, data_dir, gold))


def crop_color(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.crop_colors(daily(spark, data_dir, gold))


def map_points(spark: SparkSession, data_dir: str, gold: str | None = None) -> DataFrame:
    return dashboard.map_points(daily(spark, data_dir, gold))


def map_tiles(spark: SparkSession, data_dir: str, root: str | None = None, gold: str | None = None,
              max_zoom: int = tiles.MAX_ZOOM) -> DataFrame:
    """The map's points per tile and zoom level, stored for the dashboard by date."""
    target = f"{root or workspace.run_folder(spark, 'map_tiles')}/map_tiles"
    counted = tiles.map_tiles(dashboard.map_points(daily(spark, data_dir, gold)), max_zoom)
    tables.overwrite(counted.hint("rebalance", "date"), target, partition_by=["date"])
    return spark.read.parquet(target).select(*counted.columns)


def regional_summary(spark: SparkSession, data_dir: str, gold: str | None = None,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return dashboard.regional_summary(daily(spark, data_dir, gold), replies(spark, data_dir), as_of)


def dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None, gold: str | None = None,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    root = root or workspace.run_folder(spark, "dashboard_refresh")
    return refresh.dashboard_refresh(spark, daily(spark, data_dir, gold), replies(spark, data_dir), root, as_of)


def climate_forecast(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Expected weather per crop for the ten days after as_of, from what had been delivered by then."""
    known = readings(spark, data_dir).where(F.col("sent_at") <= F.lit(as_of))
    return dashboard.climate_forecast(rollups.daily_stats(clean.silver_rows(known, columns=DAILY_INPUT + ["sent_at"])), as_of)


# Weather


def weather_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_fields(replies(spark, data_dir))


def weather_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_status_counts(replies(spark, data_dir))


def weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_metrics(wx.weather_fields(replies(spark, data_dir)))


def cell_weather_asof(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return wx.cell_weather_asof(replies(spark, data_dir), as_of)


def weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather history with the holes of failed and incomplete replies filled from nearby."""
    return nearby_weather.repair_weather(wx.weather_fields(replies(spark, data_dir)))


def attach_weather(spark: SparkSession, data_dir: str, current: str | None = None,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return wx.attach_weather(status(spark, data_dir, current), replies(spark, data_dir), as_of)


def weather_request(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    return wx.weather_request(profile.distinct_locations(status(spark, data_dir, current)))


def fetch_weather(spark: SparkSession, data_dir: str, root: str | None = None, current: str | None = None,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Service replies for every distinct status location, stored before use."""
    target = f"{root or workspace.run_folder(spark, 'fetch_weather')}/weather_replies"
    locations = profile.distinct_locations(status(spark, data_dir, current))
    refresh.write_counted(wx.stored_service_replies(locations, replies(spark, data_dir), as_of), target)
    return spark.read.parquet(target).select("lat", "lon", "weather_status", "body")


# Advisory


def advisory_context(spark: SparkSession, data_dir: str, current: str | None = None,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return advice.advisory_context(status(spark, data_dir, current), replies(spark, data_dir), as_of).drop("weather_status")


def advisory_prompt(spark: SparkSession, data_dir: str, current: str | None = None,
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    contexts = advice.advisory_context(status(spark, data_dir, current), replies(spark, data_dir), as_of)
    return advice.advisory_prompt(contexts).select("farm_id", "label", "lat", "lon", "prompt")


def farm_lookup(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    return advice.farm_lookup(requests(spark, data_dir), status(spark, data_dir, current))


def request_match_report(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    return advice.request_match_report(requests(spark, data_dir), status(spark, data_dir, current))


def request_backlog(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """Advice requests per day and channel, answerable or not."""
    return advice.request_backlog(requests(spark, data_dir), status(spark, data_dir, current))


def request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status and weather known when each advice request came in."""
    return advice.request_replay(requests(spark, data_dir), readings(spark, data_dir), replies(spark, data_dir))


# Streams, each run until the stored feed is consumed


def stream_bronze_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "stream_bronze_append")
    query = feeds.stream_bronze_append(spark, stream_source(data_dir, "farm_readings"), f"{root}/bronze",
                                       f"{root}/checkpoint")
    query.awaitTermination()
    return feeds.read_bronze(spark, f"{root}/bronze")


def late_reading_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "late_reading_quarantine")
    query = feeds.stream_bronze_append(spark, stream_source(data_dir, "farm_readings"), f"{root}/bronze",
                                       f"{root}/checkpoint", quarantine=f"{root}/late")
    query.awaitTermination()
    return feeds.read_late_quarantine(spark, f"{root}/late")


def stream_silver_enrich(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "stream_silver_enrich")
    query = feeds.stream_silver_enrich(spark, stream_source(data_dir, "farm_readings"), f"{root}/silver",
                                       f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return feeds.read_stream_silver(spark, f"{root}/silver")


def stream_current_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "stream_current_status")
    query = feeds.stream_current_status(spark, stream_source(data_dir, "farm_readings"), f"{root}/status",
                                        f"{root}/checkpoint")
    query.awaitTermination()
    return incremental.read_status(spark, f"{root}/status")


def stream_daily_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "stream_daily_stats")
    query = feeds.stream_daily_stats(spark, stream_source(data_dir, "farm_readings"), f"{root}/daily",
                                     f"{root}/checkpoint")
    query.awaitTermination()
    return incremental.read_daily(spark, f"{root}/daily")


def stream_weather_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or workspace.run_folder(spark, "stream_weather_latest")
    query = feeds.stream_weather_latest(spark, stream_source(data_dir, "weather_replies"), f"{root}/weather",
                                        f"{root}/checkpoint")
    query.awaitTermination()
    return incremental.read_weather(spark, f"{root}/weather")


def status_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every status that a farm and crop ever had, with the time it held."""
    root = root or workspace.run_folder(spark, "status_history")
    history.stream_status_changes(spark, stream_source(data_dir, "farm_readings"), f"{root}/changes",
                                  f"{root}/checkpoint").awaitTermination()
    return history.status_history(tables.read_table(spark, f"{root}/changes", history.STORED))


def reading_weather(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each reading with the weather of its own time and place, both streamed."""
    root = root or workspace.run_folder(spark, "reading_weather")
    matching.stream_reading_weather(spark, stream_source(data_dir, "farm_readings"), stream_source(data_dir, "weather_replies"),
                                    root, f"{root}/checkpoint").awaitTermination()
    return matching.read_matches(spark, root)
