"""Bringing all layers at their lasting locations up to date, run after run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions.time import instant, utc_date
from harvestry.operators import clean
from harvestry.plans import incremental, refresh
from harvestry.sources import tables
from harvestry.streaming import feeds

QUARANTINE = "quarantine"
RUNS = "_runs"
CUTOFFS = tuple(datetime(2026, *at, tzinfo=timezone.utc) for at in ((4, 1), (4, 25, 12), (6, 1)))


RUN_SCHEMA = "run bigint, cutoff timestamp, layer string, row_count bigint"


def finished_runs(spark: SparkSession, root: str) -> dict[datetime, dict[str, int]]:
    """Every layer's row count after each finished run, by cutoff in order."""
    runs = incremental.try_read(spark, f"{root}/{RUNS}", schemas.struct(RUN_SCHEMA))
    if runs is None:
        return {}
    found: dict[datetime, dict[str, int]] = {}
    for r in runs.withColumn("cutoff", F.unix_micros("cutoff")).orderBy("run").collect():
        cutoff = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=r.cutoff)
        found.setdefault(cutoff, {})[r.layer] = r.row_count
    return found


def read_layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five layers under ``root`` as they stand."""
    def stored(name: str, schema):
        frame = incremental.try_read(spark, f"{root}/{name}", schema)
        return frame if frame is not None else tables.empty(spark, schema)

    return {
        refresh.BRONZE: stored(refresh.BRONZE, schemas.READINGS),
        refresh.SILVER: stored(refresh.SILVER, schemas.SILVER),
        QUARANTINE: stored(QUARANTINE, schemas.QUARANTINE),
        refresh.DAILY_STATS: stored(refresh.DAILY_STATS, schemas.DAILY_STATS),
        refresh.CURRENT_STATUS: incremental.read_status(spark, f"{root}/{refresh.CURRENT_STATUS}"),
    }


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time, so that one uses the cores another leaves idle.

    All have ended when this returns or raises the first failure.
    """
    # Set around all of them, since each step puts the setting back as it found it.
    with tables.open_partitions(spark), ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in started:
        step.result()


def update_layers(spark: SparkSession, readings: DataFrame, root: str, cutoff: datetime) -> dict[str, int]:
    """Take the readings sent since the last finished run and before ``cutoff`` into every layer.

    Returns every layer's row count. The feed must be complete up to the cutoff.
    Each step leaves the same table when it is repeated, and a run is noted only
    once all have ended, so a stopped run is finished by running it again, with
    the same cutoff or a later one. A finished run is not repeated. The layers
    can't go back to a cutoff that lies before the last one.
    """
    cutoff = instant(cutoff)
    finished = finished_runs(spark, root)
    if cutoff in finished:
        return finished[cutoff]
    since = max(finished, default=None)
    if since is not None and cutoff < since:
        raise ValueError(f"the layers already hold readings up to {since}, later than {cutoff}")
    sent = readings.where(F.col("sent_at") < F.lit(cutoff))
    batch = sent if since is None else sent.where(F.col("sent_at") >= F.lit(since))
    run = len(finished) + 1
    if not batch.isEmpty():
        feeds.bronze_append_batch(spark, batch, f"{root}/{refresh.BRONZE}", None)
        # Bronze holds each reading once, so the other layers need not look for repeats again.
        taken = feeds.read_bronze_sent(spark, f"{root}/{refresh.BRONZE}", since, cutoff)
        rejected = clean.reading_quarantine(taken).withColumn("date", utc_date("timestamp"))
        together(
            spark,
            lambda: incremental.merge_daily_batch(spark, taken, root, refresh.SILVER, refresh.DAILY_STATS, repeats=False),
            lambda: incremental.append_once(spark, rejected, f"{root}/{QUARANTINE}", "reading_id", "date",
                                            feeds.QUARANTINE_DATED, reuse=False),
            lambda: incremental.merge_status_batch(spark, taken, f"{root}/{refresh.CURRENT_STATUS}", run))
    counts = {name: layer.count() for name, layer in read_layers(spark, root).items()}
    done = spark.createDataFrame([(run, cutoff, name, count) for name, count in counts.items()], RUN_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{root}/{RUNS}")
    return counts


def incremental_refresh(spark: SparkSession, readings: DataFrame, root: str,
                        cutoffs: tuple[datetime, ...] = CUTOFFS) -> DataFrame:
    """One run per cutoff, in order; every layer's row count after each."""
    counts = [(instant(cutoff), name, count) for cutoff in cutoffs
              for name, count in update_layers(spark, readings, root, cutoff).items()]
    return spark.createDataFrame(counts, "cutoff timestamp, layer string, row_count bigint")
