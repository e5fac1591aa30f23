"""Silver to gold: daily statistics and the current status of each farm and crop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.text import normalize_label, without_nan
from harvestry.functions.time import instant, utc_today
from harvestry.operators import clean
from harvestry.workspace import run_folder

DAILY_KEYS = ["farm_id", "region", "label", "date"]
STATUS_KEYS = ["farm_id", "label"]


def daily_stats(silver: DataFrame) -> DataFrame:
    """Means of the measures per farm, region, crop and day, with the day's
    largest latitude and, separately, largest longitude.

    Spark aggregates each partition before the shuffle, so a hot farm sends
    one partial row per group and task, not its readings.
    """
    return silver.groupBy(*DAILY_KEYS).agg(
        F.avg("temperature").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("ph").alias("avg_ph"),
        F.avg("n").alias("avg_n"),
        F.avg("p").alias("avg_p"),
        F.avg("k").alias("avg_k"),
        F.max("lat").alias("lat"),
        F.max("lon").alias("lon"),
    ).select(*schemas.names(schemas.DAILY_STATS))


def newest_first(keys: list[str], time_col: str = "timestamp", tie_break: tuple[str, ...] = ("reading_id",)):
    order = [F.col(time_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return Window.partitionBy(*keys).orderBy(*order)


def latest_per_key(rows: DataFrame, keys: list[str], time_col: str = "timestamp",
                   tie_break: tuple[str, ...] = ("reading_id",)) -> DataFrame:
    """The newest whole row per key; NULL times rank last, ties go to the
    smallest ``tie_break``.

    Catalyst turns the rank filter into a group limit that keeps one row per
    key in every task before the shuffle, so a hot key costs no more than a
    cold one.
    """
    ranked = rows.withColumn("_rank", F.row_number().over(newest_first(keys, time_col, tie_break)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_status(silver: DataFrame) -> DataFrame:
    """The newest silver reading of each farm and crop.

    Equal times go to the smallest reading id; rows without an id (expanded
    samples) are ordered by their measures instead, so reruns agree.
    """
    if "reading_id" in silver.columns:
        tie_break, columns = ("reading_id",), schemas.names(schemas.SILVER)
    else:
        tie_break = ("temperature", "humidity", "ph", "n", "p", "k", "rainfall", "lat", "lon")
        columns = schemas.names(schemas.SILVER_FROM_SAMPLES)
        silver = may_be_latest(silver)
    return latest_per_key(silver, STATUS_KEYS, "timestamp", tie_break).select(*columns)


def may_be_latest(silver: DataFrame) -> DataFrame:
    """The rows of each farm and crop with its newest time and, among those, its lowest temperature.

    Copies of samples share their times, so whole groups tie, and ranking them
    would sort the whole table. Two plain aggregates leave few rows to rank.
    They are stored, so that Spark knows their size when it plans the join and
    need not move the silver rows to meet them.
    """
    folder = run_folder(silver.sparkSession, "newest_times")
    lowest = silver.groupBy(*STATUS_KEYS, "timestamp").agg(F.min("temperature").alias("temperature"))
    latest_per_key(lowest, STATUS_KEYS, "timestamp", ()).write.parquet(folder)
    first = silver.sparkSession.read.parquet(folder)
    keys = [*STATUS_KEYS, "timestamp", "temperature"]
    return silver.join(first, reduce(lambda a, b: a & b, [silver[k].eqNullSafe(first[k]) for k in keys]), "left_semi")


def current_status(readings: DataFrame) -> DataFrame:
    """``latest_status`` straight from raw readings, in one shuffle.

    Repeated deliveries are exact copies, so taking one row per farm and crop
    removes them too, and only the rows taken need coordinates.
    """
    newest = latest_per_key(clean.refine(readings), STATUS_KEYS)
    return clean.geotag(newest, ["reading_id"]).select(*schemas.names(schemas.SILVER))


HISTORY_DAYS = 20
STALE_AFTER_HOURS = 48.0
MAX_GAP = timedelta(hours=48)


def taken_within(readings: DataFrame, as_of: datetime, days: int = HISTORY_DAYS) -> DataFrame:
    """Readings taken in the ``days`` UTC days that end with as_of's date; the range reaches the scan."""
    today = utc_today(as_of)
    end = datetime(today.year, today.month, today.day, tzinfo=timezone.utc) + timedelta(days=1)
    return readings.where((F.col("timestamp") >= F.lit(end - timedelta(days=days))) & (F.col("timestamp") < F.lit(end)))


def historical_averages(daily: DataFrame, as_of: datetime, days: int = HISTORY_DAYS) -> DataFrame:
    """Per farm and crop, the means of the daily mean temperature and pH over
    the ``days`` days ending on as_of's UTC date, each day weighing the same;
    NaN days are left out. The date range reaches the scan of stored daily
    stats, and the aggregation is partial before the shuffle."""
    today = utc_today(as_of)
    window = daily.where(F.col("date").between(F.lit(today - timedelta(days=days - 1)), F.lit(today)))
    return window.groupBy("farm_id", "label").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(without_nan("avg_temp")).alias("avg_temp"),
        F.avg(without_nan("avg_ph")).alias("avg_ph"),
    )


def status_staleness(readings: DataFrame, as_of: datetime, stale_after_hours: float = STALE_AFTER_HOURS) -> DataFrame:
    """Hours between each farm and crop's newest reading up to as_of and as_of,
    and whether that exceeds ``stale_after_hours`` (a missing time is stale)."""
    known = F.col("timestamp").isNull() | (F.col("timestamp") <= F.lit(instant(as_of)))
    status = latest_per_key(clean.refine(readings.where(known)), STATUS_KEYS)
    at = int(instant(as_of).timestamp() * 1_000_000)
    hours = (F.lit(at) - F.unix_micros("timestamp")) / F.lit(3_600_000_000.0)
    return status.select("farm_id", "label", "timestamp", hours.alias("hours_since"),
                         (hours.isNull() | (hours > F.lit(stale_after_hours))).alias("stale"))


def nutrient_levels(daily: DataFrame, samples: DataFrame) -> DataFrame:
    """Each farm and crop's mean nutrients over its days, relative to the samples
    of the crop: 1 means as in the samples, less a shortage.

    A crop without samples, or without a name, has no levels; neither has a
    nutrient whose sample mean is 0.
    """
    soil = daily.groupBy("farm_id", "label").agg(
        F.count(F.lit(1)).alias("days"), F.avg("avg_n").alias("n"), F.avg("avg_p").alias("p"),
        F.avg("avg_k").alias("k"), F.avg("avg_ph").alias("avg_ph"))
    usual = samples.where(clean.keep_condition()).groupBy(normalize_label("label").alias("label")).agg(
        F.avg("N").alias("sample_n"), F.avg("P").alias("sample_p"), F.avg("K").alias("sample_k"),
        F.avg("ph").alias("sample_ph"))
    levels = [F.try_divide(F.col(m), F.col(f"sample_{m}")).alias(f"{m}_level") for m in ("n", "p", "k")]
    return soil.join(usual, "label", "left").select("farm_id", "label", "days", *levels, "avg_ph", "sample_ph")


def device_outages(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Stretches of more than ``max_gap`` in which a farm took no reading.

    Times less than ``max_gap`` apart can't bound an outage, so each farm's time
    line is cut into spans of that length and only their first and last times
    are compared: a hot farm sends two times per span and task, not its readings.
    """
    gap = max(round(max_gap.total_seconds() * 1_000_000), 1)
    micros = F.unix_micros("timestamp")
    spans = readings.where(F.col("timestamp").isNotNull()).groupBy(
        "farm_id", ((micros - F.pmod(micros, F.lit(gap))) / gap).cast("bigint").alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    before = F.lag("last").over(Window.partitionBy("farm_id").orderBy("span"))
    silent = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return spans.select("farm_id", before.alias("silent_from"), F.col("first").alias("silent_until")).where(
        silent > F.lit(round(max_gap.total_seconds() * 1_000_000))).withColumn("hours", silent / F.lit(3_600_000_000.0))


MEANS = ("avg_temp", "avg_humidity", "avg_ph", "avg_n", "avg_p", "avg_k")
TOLERANCE = 1e-9


def stale_groups(stored: DataFrame, current: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Groups of the ``current`` daily stats that the ``stored`` ones lack
    (``missing``) or hold with other means (``stale``).

    Means may differ by ``tolerance`` relative to the current value, since sums
    depend on the order of their terms. NULL equals NULL and NaN equals NaN.
    """
    def differs(mean: str):
        now, then = F.col(f"c.{mean}"), F.col(f"s.{mean}")
        number = now.isNotNull() & then.isNotNull() & ~F.isnan(now) & ~F.isnan(then)
        close = number & (F.abs(now - then) <= F.abs(now) * tolerance)
        return ~(now.eqNullSafe(then) | close)

    same_group = reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in DAILY_KEYS])
    joined = current.alias("c").join(stored.withColumn("_stored", F.lit(True)).alias("s"), same_group, "left")
    problem = F.when(F.col("s._stored").isNull(), F.lit("missing")).when(
        reduce(lambda a, b: a | b, map(differs, MEANS)), F.lit("stale"))
    return joined.select(*[f"c.{k}" for k in DAILY_KEYS], problem.alias("problem")).where("problem is not null")
