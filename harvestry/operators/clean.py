"""Bronze to silver: repeats removed, incomplete readings set aside, labels
normalised, region, date and coordinates added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import draws
from harvestry.functions.text import normalize_label
from harvestry.functions.time import utc_date

PH_MIN = 0.0
PH_MAX = 14.0
REGION = "India"
CENTRE = (20.59, 78.96)
SPREAD = 2.0
SEED = 42

MISSING_NUTRIENT = "missing_nutrient"
MISSING_PH = "missing_ph"
PH_OUT_OF_RANGE = "ph_out_of_range"


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per reading id. Repeated deliveries are exact copies, so a
    distinct over whole rows keeps every value and aggregates map-side before
    the shuffle."""
    return readings.distinct()


def keep_condition(n: str = "N", p: str = "P", k: str = "K", ph: str = "ph") -> Column:
    """Nutrients and pH present, pH not NaN and within [0, 14]."""
    return (
        F.col(n).isNotNull()
        & F.col(p).isNotNull()
        & F.col(k).isNotNull()
        & F.col(ph).isNotNull()
        & ~F.isnan(F.col(ph))
        & (F.col(ph) >= PH_MIN)
        & (F.col(ph) <= PH_MAX)
    )


def reject_reason(n: str = "N", p: str = "P", k: str = "K", ph: str = "ph") -> Column:
    """Why silver drops a row, first rule that applies; NULL when kept."""
    return (
        F.when(F.col(n).isNull() | F.col(p).isNull() | F.col(k).isNull(), F.lit(MISSING_NUTRIENT))
        .when(F.col(ph).isNull() | F.isnan(F.col(ph)), F.lit(MISSING_PH))
        .when((F.col(ph) < PH_MIN) | (F.col(ph) > PH_MAX), F.lit(PH_OUT_OF_RANGE))
    )


def _kept_rows(rows: DataFrame) -> DataFrame:
    """Filter, rename N, P, K and normalise the label."""
    kept = rows.where(keep_condition())
    return kept.withColumnsRenamed({"N": "n", "P": "p", "K": "k"}).withColumn("label", normalize_label("label"))


def _with_region_and_date(rows: DataFrame, region: str) -> DataFrame:
    return rows.withColumn("region", F.lit(region)).withColumn("date", utc_date("timestamp"))


def refine(rows: DataFrame, region: str = REGION) -> DataFrame:
    """Filter, rename N, P, K, normalise the label, add region and date.

    Works on any bronze rows, with or without a reading id.
    """
    return _with_region_and_date(_kept_rows(rows), region)


def _present(df: DataFrame, schema) -> list[str]:
    return [c for c in schemas.names(schema) if c in df.columns]


def clean_readings(readings: DataFrame, region: str = REGION, columns: list[str] | None = None,
                   repeats: bool = True) -> DataFrame:
    """Each reading once, incomplete and out-of-range rows dropped.

    The filter runs before the de-duplication so it reaches the Parquet scan
    and fewer rows cross the shuffle; repeats are copies, so the order of the
    two steps does not change the result. ``columns`` keeps only those raw
    columns (plus the ones cleaning needs) through the shuffle, for callers
    that use a few of them; a projection of exact copies is still a copy.
    Without ``repeats`` the rows hold each reading once already, as bronze does,
    and need no shuffle.
    """
    if columns is not None:
        needed = ["reading_id", "N", "P", "K", "ph", "label", "timestamp"]
        readings = readings.select(*dict.fromkeys(needed + list(columns)))
    kept = _kept_rows(readings)
    refined = _with_region_and_date(dedupe_readings(kept) if repeats else kept, region)
    return refined.select(*_present(refined, schemas.CLEAN))


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """The readings silver drops, each once, with the first reason that applies."""
    reason = reject_reason()
    rejected = readings.where(reason.isNotNull()).withColumn("reason", reason)
    return dedupe_readings(rejected).select(*schemas.names(schemas.QUARANTINE))


def geotag(rows: DataFrame, keys: list, seed: int = SEED, centre: tuple[float, float] = CENTRE,
           spread: float = SPREAD, portable: bool = True) -> DataFrame:
    """Scatter each row within +-spread degrees of the centre.

    Latitude and longitude come from independent hashed draws keyed on
    ``keys``, so a reading keeps its position whenever it is recomputed.
    ``portable`` draws use md5, which other engines reproduce; otherwise the
    cheaper xxhash64 draw is used.
    """
    draw = draws.symmetric if portable else draws.fast_symmetric
    lat = F.lit(centre[0]) + draw(seed, "lat", spread, *keys)
    lon = F.lit(centre[1]) + draw(seed, "lon", spread, *keys)
    return rows.withColumn("lat", lat).withColumn("lon", lon)


def silver_rows(readings: DataFrame, region: str = REGION, seed: int = SEED,
                columns: list[str] | None = None, repeats: bool = True) -> DataFrame:
    """Clean readings with per-reading coordinates, in the silver layout
    (restricted to ``columns`` and what cleaning needs, when given)."""
    tagged = geotag(clean_readings(readings, region, columns, repeats), ["reading_id"], seed)
    return tagged.select(*_present(tagged, schemas.SILVER))


def silver_from_keyless(bronze: DataFrame, region: str = REGION, seed: int = SEED) -> DataFrame:
    """Silver for bronze rows that carry no reading id (the expanded samples).

    Nothing identifies such a row, so its coordinates are keyed on its place in
    the input, and identical rows have positions of their own. They hold as
    long as the input's splits do; store the result before using it twice.
    """
    placed = refine(bronze, region).withColumn("place", F.monotonically_increasing_id())
    return geotag(placed, ["place"], seed, portable=False).select(*schemas.names(schemas.SILVER_FROM_SAMPLES))
