"""The batch refresh: raw samples to bronze, bronze to silver, silver to both
gold tables, plus the layer report and the precomputed dashboard.

Each writer replaces its table whole, so a run that stops part way is
repaired by running it again. Row counts are observed while the rows are
written, so no layer is scanned twice just to count it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry import schemas
from harvestry.functions.text import normalize_label
from harvestry.functions.time import DEFAULT_AS_OF
from harvestry.operators import clean, dashboard, expand, profile, rollups
from harvestry.sources import tables

BRONZE, SILVER = "bronze", "silver"
DAILY_STATS, CURRENT_STATUS = "farm_daily_stats", "farm_current_status"


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  by_value: str | None = None, gathered: bool = False) -> int:
    """Replace the table at ``path`` and return how many rows were written.

    ``by_value`` names a label column to lay the table out by; spellings of one
    crop that cleaning makes equal share a directory. ``gathered`` rows come by
    directory already.
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if by_value:
        tables.write_partitioned_by_value(observed, path, by_value, group=normalize_label, gathered=gathered)
    else:
        tables.overwrite(observed, path, partition_by=partition_by)
    rows = int(seen.get["rows"])
    tables.LOG.info("wrote %d rows to %s", rows, path)
    return rows


def read_samples(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw sample file with its declared schema, checked first, and a
    ``sample_key`` naming each row's file and position.

    Parquet rows are named by file and row index. A CSV sample file (with a
    header) has no row index, so its rows are numbered in read order, which
    holds as long as the file's splits stay the same.
    """
    if fmt == "csv":
        raw = tables.read_csv(spark, path, schemas.SAMPLES)
        keyed = raw.withColumn("sample_key", F.monotonically_increasing_id().cast("string"))
        return keyed.select(*schemas.names(schemas.SAMPLES), "sample_key")
    stored = spark.read.format(fmt).load(path)
    tables.check_schema(stored.schema, schemas.SAMPLES)
    raw = spark.read.format(fmt).schema(schemas.SAMPLES).load(path)
    return expand.sample_identity(raw).select(*schemas.names(schemas.SAMPLES), "sample_key")


def bronze_ingest(spark: SparkSession, samples_path: str, bronze_path: str, copies: int = expand.COPIES,
                  as_of: datetime = DEFAULT_AS_OF, seed: int = expand.SEED, fmt: str = "parquet") -> int:
    """Write the bronze history, laid out by label; returns the rows written.

    The samples are gathered by directory before they are copied, so the copies
    are written by the tasks that make them and never cross a shuffle.
    """
    samples = read_samples(spark, samples_path, fmt)
    directory = tables.partition_key(normalize_label("label"))
    bronze = expand.bronze_rows(samples, copies, as_of, seed, cluster_by=[directory])
    return write_counted(bronze, bronze_path, by_value="label", gathered=True)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return tables.read_partitioned_by_value(spark, bronze_path, schemas.BRONZE_FROM_SAMPLES, "label")


def crop_history(spark: SparkSession, bronze_path: str, crop: str,
                 schema: T.StructType = schemas.READINGS) -> DataFrame:
    """Every stored reading of one crop, as delivered, read from the crop's own directory."""
    wanted = normalize_label(F.lit(crop))
    stored = tables.read_partitioned_by_value(spark, bronze_path, schema, "label", only=wanted)
    return stored.where(normalize_label("label") == wanted)


def silver_enrich(spark: SparkSession, readings: DataFrame, silver_path: str, seed: int = clean.SEED) -> int:
    """Write silver partitioned by region; returns the rows written.

    Readings with an id are de-duplicated and keyed by it; expanded samples
    have no id and keep every row.
    """
    if "reading_id" in readings.columns:
        silver = clean.silver_rows(readings, seed=seed)
    else:
        silver = clean.silver_from_keyless(readings, seed=seed)
    return write_counted(silver, silver_path, partition_by=["region"])


def read_silver(spark: SparkSession, silver_path: str, keyed: bool = True) -> DataFrame:
    schema = schemas.SILVER if keyed else schemas.SILVER_FROM_SAMPLES
    return tables.read_table(spark, silver_path, schema)


def gold_build(spark: SparkSession, silver_path: str, daily_path: str, status_path: str,
               keyed: bool = True) -> DataFrame:
    """Write daily stats and current status from one silver snapshot.

    Both read the same stored silver files, which nothing rewrites in
    between; each write replaces its table's rows and schema.
    """
    silver = read_silver(spark, silver_path, keyed)
    daily = write_counted(rollups.daily_stats(silver), daily_path)
    status = write_counted(rollups.latest_status(silver), status_path)
    return spark.createDataFrame([(DAILY_STATS, daily), (CURRENT_STATUS, status)],
                                 "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, samples_path: str, root: str, copies: int = expand.COPIES,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw samples through bronze and silver to both gold tables under ``root``."""
    paths = {name: f"{root}/{name}" for name in (BRONZE, SILVER, DAILY_STATS, CURRENT_STATUS)}
    bronze_rows = bronze_ingest(spark, samples_path, paths[BRONZE], copies, as_of)
    silver_count = silver_enrich(spark, read_bronze(spark, paths[BRONZE]), paths[SILVER])
    gold = gold_build(spark, paths[SILVER], paths[DAILY_STATS], paths[CURRENT_STATUS], keyed=False)
    layers = spark.createDataFrame([(BRONZE, bronze_rows), (SILVER, silver_count)],
                                   "layer string, row_count bigint")
    return layers.unionByName(gold.withColumnRenamed("table_name", "layer"))


def replace_gold(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType = schemas.DAILY_STATS) -> DataFrame:
    """Replace a gold table's rows and schema in one write, then read it back."""
    tables.overwrite(rows.select(*schemas.names(schema)), path)
    return tables.read_table(spark, path, schema)


@dataclass
class Layer:
    name: str
    path: str
    schema: T.StructType


REPORT_SCHEMA = "layer string, status string, row_count bigint, rank int, label string, label_rows bigint"


def layer_report(spark: SparkSession, layers: list[Layer], k: int = profile.TOP_K) -> DataFrame:
    """Status, row count and the k most frequent labels of each layer.

    A missing or unreadable layer, or an empty one, gives a single row with
    no labels; no layer can fail the report.
    """
    parts = []
    for layer in layers:
        scan = tables.guarded_scan(spark, layer.path, layer.schema)
        rows = [(layer.name, scan.status, None, None, None, None)]
        if scan.status == tables.OK:
            try:
                rows = _layer_rows(layer.name, scan.frame, k)
            except Exception as error:  # damage that only reading the rows shows
                tables.LOG.warning("layer %s: %s", layer.name, str(error).splitlines()[0])
                rows = [(layer.name, tables.UNREADABLE, None, None, None, None)]
        parts += rows
    return spark.createDataFrame(parts, REPORT_SCHEMA)


def _layer_rows(name: str, frame: DataFrame, k: int) -> list[tuple]:
    """A readable layer's part of the report: at most ``k`` rows."""
    count = frame.count()
    top = profile.top_crops(frame, k).collect()
    return [(name, tables.OK, count, r["rank"], r["label"], r["row_count"]) for r in top] or \
        [(name, tables.OK, count, None, None, None)]


def dashboard_refresh(spark: SparkSession, daily: DataFrame, replies: DataFrame, root: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the dashboard's four tables from one daily-stats snapshot.

    The snapshot is checkpointed to the shared folder first, so all four
    tables see the same rows even if the daily stats change meanwhile.
    """
    snapshot = daily.checkpoint()
    outputs = {
        "dashboard_summary": dashboard.regional_summary(snapshot, replies, as_of),
        "nutrient_series": dashboard.nutrient_series(snapshot),
        "ph_series": dashboard.ph_series(snapshot),
        "map_points": dashboard.map_points(snapshot),
    }
    counts = [(name, write_counted(df, f"{root}/{name}")) for name, df in outputs.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
