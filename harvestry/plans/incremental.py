"""Keeping gold tables current as readings arrive, without full rebuilds.

Two table shapes are maintained per batch:

* State tables (current status, live weather) hold one row per key. Each
  batch writes a new snapshot folder named by its batch id, computed from the
  previous committed snapshot and the batch; a commit log records finished
  batches. Rerunning a batch rewrites the same snapshot from the same inputs,
  and a stopped run resumes after the last committed batch.
* History-backed tables (daily stats) keep an append-only silver history
  partitioned by date. A batch appends only readings not yet in the history
  and rewrites only the date partitions it touches; within them, groups the
  batch does not touch keep their stored rows unchanged.

Every step reads only the partitions a batch can affect, and results that
are reused after a write are checkpointed to the shared folder first.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry import schemas
from harvestry.functions.time import utc_date
from harvestry.operators import clean, rollups
from harvestry.sources import tables
from harvestry.workspace import run_folder

COMMITS = "_commits"
SNAPSHOTS = "snapshots"
COMMIT_SCHEMA = "batch_id bigint, day bigint, content bigint"
MERGED_DAYS = "_merged_days"


def try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return tables.read_table(spark, path, schema)
    except AnalysisException as error:
        condition = getattr(error, "getCondition", lambda: None)()
        if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose snapshot is complete, ascending."""
    log = try_read(spark, f"{root}/{COMMITS}", schemas.struct(COMMIT_SCHEMA))
    if log is None:
        return []
    return sorted({r.batch_id for r in log.select("batch_id").distinct().collect()})


def merged_days(spark: SparkSession, log: str, order: str = "batch_id") -> dict[int, int]:
    """What each delivery day held when it was last merged, as ``day_batches`` tells it."""
    noted = try_read(spark, log, schemas.struct(f"{order} bigint, day bigint, content bigint"))
    if noted is None:
        return {}
    last = noted.where("day is not null").groupBy("day").agg(F.max_by("content", order).alias("content"))
    return {r.day: r.content for r in last.collect()}


def _snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/{SNAPSHOTS}/batch={batch_id:012d}"


def read_state(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot, or the newest one before ``before``."""
    ids = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not ids:
        return None
    return tables.read_table(spark, _snapshot_path(root, ids[-1]), schema)


def merge_state(spark: SparkSession, root: str, batch_id: int, updates: DataFrame, schema: T.StructType,
                reduce_state: Callable[[DataFrame], DataFrame], previous_id: int | None = -1,
                day: int | None = None, content: int | None = None) -> int:
    """Commit the snapshot ``reduce_state(previous ∪ updates)`` as ``batch_id``.

    ``previous_id`` names the snapshot to start from when the caller already
    knows it (None for no snapshot); by default the commit log is read.
    ``day`` and ``content`` note which delivery day was merged, and what it
    held. Returns ``batch_id``.
    """
    if previous_id == -1:
        ids = [b for b in committed_batches(spark, root) if b < batch_id]
        previous_id = ids[-1] if ids else None
    merged = updates.select(*schemas.names(schema))
    if previous_id is not None:
        merged = tables.read_table(spark, _snapshot_path(root, previous_id), schema).unionByName(merged)
    tables.overwrite(reduce_state(merged).select(*schemas.names(schema)), _snapshot_path(root, batch_id))
    spark.createDataFrame([(batch_id, day, content)], COMMIT_SCHEMA).write.mode("append").parquet(f"{root}/{COMMITS}")
    return batch_id


def merge_status_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int,
                       previous_id: int | None = -1, day: int | None = None, content: int | None = None) -> int:
    """Merge a batch of raw readings into the current-status state.

    The later timestamp wins per farm and crop, NULL losing to any time; a
    late or repeated reading leaves the stored row in place.
    """
    return merge_state(spark, root, batch_id, rollups.current_status(batch), schemas.SILVER, rollups.latest_status,
                       previous_id, day, content)


def read_status(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root, schemas.SILVER)
    return state if state is not None else tables.empty(spark, schemas.SILVER)


def in_values(column: str, values: list) -> Column:
    """``column`` is one of ``values``, NULL matching a NULL in the list."""
    present = [v for v in values if v is not None]
    condition = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        condition = condition | F.col(column).isNull()
    return condition


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def touched_partitions(rows: DataFrame, partition: str) -> tuple[list, Column]:
    """The values of ``partition`` among ``rows``, and a condition for the time span in which the rows were sent."""
    found = rows.groupBy(partition).agg(
        F.unix_micros(F.min("sent_at")).alias("first"), F.unix_micros(F.max("sent_at")).alias("last")).collect()
    first = min((r["first"] for r in found if r["first"] is not None), default=0)
    last = max((r["last"] for r in found if r["last"] is not None), default=0)
    span = F.col("sent_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return [r[partition] for r in found], span | F.col("sent_at").isNull()


def stored_keys(spark: SparkSession, path: str, schema: T.StructType, partition: str, values: list, sent: Column,
                key: str) -> DataFrame | None:
    """(partition, key) pairs of stored rows that a batch may repeat, or None if there are none.

    A repeat is an exact copy, so it lies in one of the batch's partitions and
    was sent in its time span. Only a batch that was taken in before, wholly or
    in part, usually finds any, and the others need no join.
    """
    stored = try_read(spark, path, schema)
    if stored is None or not values:
        return None
    keys = stored.where(in_values(partition, values) & sent).select(partition, key)
    return None if keys.isEmpty() else keys


def without_known(rows: DataFrame, known: DataFrame | None, partition: str, key: str) -> DataFrame:
    if known is None:
        return rows
    same = rows[partition].eqNullSafe(known[partition]) & (rows[key] == known[key])
    return rows.join(known, same, "left_anti")


def append_by(rows: DataFrame, partition: str, path: str) -> None:
    """Append ``rows`` to a table laid out by ``partition``, with about one file per partition and batch.

    Rows are gathered first: otherwise every task adds a file to every partition,
    and later batches spend their time opening small files.
    """
    with tables.open_partitions(rows.sparkSession):
        rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def append_once(spark: SparkSession, rows: DataFrame, path: str, key: str, partition: str,
                schema: T.StructType, reuse: bool = True) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet.

    The table is partitioned by ``partition``, a column every repeat of a
    row shares, so only the partitions the batch touches are read to find
    keys already stored. With ``reuse`` the appended rows are checkpointed
    and returned, so they stay the same after the write.
    """
    rows = rows.select(*schemas.names(schema))
    values, sent = touched_partitions(rows, partition)
    fresh = without_known(rows.distinct(), stored_keys(spark, path, schema, partition, values, sent, key), partition, key)
    if reuse:
        fresh = fresh.checkpoint()
    append_by(fresh, partition, path)
    return fresh


HISTORY = "silver_history"
DAILY = "daily_stats"


def merge_daily_batch(spark: SparkSession, batch: DataFrame, root: str, history: str = HISTORY,
                      daily: str = DAILY, repeats: bool = True) -> None:
    """Fold a batch of raw readings into daily stats kept under ``root``.

    The batch's new clean readings join the silver history first. Then every
    group holding a clean reading of the batch is recomputed over the
    history and replaces its stored row; the touched dates are the only
    partitions read or rewritten. Groups of those dates that the batch does
    not touch keep their stored row, and a group missing from the store
    (after an interrupted write) is recomputed. The touched groups come from
    the batch itself, not from what was new, so running a batch again, after
    a stop at any point, leaves the same table. ``repeats`` is as in ``clean_readings``.
    """
    history_path, daily_path = f"{root}/{history}", f"{root}/{daily}"
    # Read again for each use: its days and groups need few columns, while
    # keeping whole rows would cost more than reading them.
    kept = clean.refine(batch)
    dates, sent = touched_partitions(kept, "date")
    if not dates:
        return
    known = stored_keys(spark, history_path, schemas.SILVER, "date", dates, sent, "reading_id")
    append_by(without_known(clean.silver_rows(batch, repeats=repeats), known, "date", "reading_id"), "date", history_path)
    touched = kept.select(*rollups.DAILY_KEYS).distinct()
    history = tables.read_table(spark, history_path, schemas.SILVER).where(in_values("date", dates))
    # Readings of one group lie together, so adding them up first leaves far fewer rows to match than the history has.
    part = rollups.daily_stats(history)
    stored = try_read(spark, daily_path, schemas.DAILY_STATS)
    if stored is not None:
        stored_part = stored.where(in_values("date", dates))
        keep = stored_part.join(touched, _null_safe_keys(stored_part, touched, rollups.DAILY_KEYS), "left_anti")
        kept_keys = keep.select(*rollups.DAILY_KEYS)
        changed = part.join(kept_keys, _null_safe_keys(part, kept_keys, rollups.DAILY_KEYS), "left_anti")
        # Written once elsewhere, since the kept rows come from the partitions they replace.
        merged = run_folder(spark, "merged_days")
        keep.unionByName(changed).write.parquet(merged)
        part = tables.read_table(spark, merged, schemas.DAILY_STATS)
    (part.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(daily_path))


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    stored = try_read(spark, f"{root}/{DAILY}", schemas.DAILY_STATS)
    return stored if stored is not None else tables.empty(spark, schemas.DAILY_STATS)


def sent_days(readings: DataFrame) -> dict:
    """The UTC days of delivery in order, the batches of a daily feed, each with a number for what it holds.

    The number follows from the ids of all the day's rows, so it changes with
    any row that comes or goes, also where their count stays the same. Ids are
    added up by halves of their hashes, partially in every task.
    """
    mark = F.xxhash64("reading_id")
    days = readings.groupBy(utc_date("sent_at").alias("day")).agg(
        F.xxhash64(F.count("*"), F.sum(F.shiftright(mark, 32)), F.sum(mark.bitwiseAND(0xFFFFFFFF))).alias("content")).collect()
    return {r["day"]: r["content"] for r in sorted(days, key=lambda r: r["day"])}


def day_batches(readings: DataFrame, merged: dict[int, int] | None = None):
    """(day as yyyymmdd, number for its content, its rows) for each UTC delivery day, in day order.

    Days that still hold what ``merged`` notes are left out. Each batch is a
    half-open ``sent_at`` range, which reaches the Parquet scan, so a batch
    reads only the row groups of its own day.
    """
    for date, content in sent_days(readings).items():
        day = date.year * 10_000 + date.month * 100 + date.day
        if (merged or {}).get(day) != content:
            start = datetime(date.year, date.month, date.day, tzinfo=timezone.utc)
            in_day = (F.col("sent_at") >= F.lit(start)) & (F.col("sent_at") < F.lit(start + timedelta(days=1)))
            yield day, content, readings.where(in_day)


def status_upsert(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Merge each delivery day that is new or holds other readings than before into the newest status.

    Returns the status after the last merge. A day merged again changes nothing
    but what its new readings change, so a stopped run may simply be repeated.
    """
    merged = merged_days(spark, f"{root}/{COMMITS}")
    last = max(committed_batches(spark, root), default=None)
    for day, content, batch in day_batches(readings, merged):
        last = merge_status_batch(spark, batch, root, (last or 0) + 1, last, day, content)
    return read_status(spark, root)


def daily_stats_late_merge(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Fold each delivery day that is new or holds other readings than before into daily stats.

    Returns the final table. A day is noted once it has been folded in, and
    folding it in again changes nothing, so a stopped run may simply be repeated.
    """
    log = f"{root}/{MERGED_DAYS}"
    merged = merged_days(spark, log, order="noted_at")
    for day, content, batch in day_batches(readings, merged):
        merge_daily_batch(spark, batch, root)
        noted = spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("noted_at"),
                                      F.lit(day).cast("bigint").alias("day"), F.lit(content).cast("bigint").alias("content"))
        noted.coalesce(1).write.mode("append").parquet(log)
    return read_daily(spark, root)


def latest_reply_per_cell(fields: DataFrame) -> DataFrame:
    return rollups.latest_per_key(fields, ["grid_lat", "grid_lon"], "fetched_at", ())


def merge_weather_batch(spark: SparkSession, fields: DataFrame, root: str, batch_id: int) -> None:
    """Keep the newest parsed reply of every grid cell."""
    merge_state(spark, root, batch_id, fields, schemas.WEATHER_FIELDS, latest_reply_per_cell)


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    state = read_state(spark, root, schemas.WEATHER_FIELDS)
    return state if state is not None else tables.empty(spark, schemas.WEATHER_FIELDS)
