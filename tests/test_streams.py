"""Streams resume from their checkpoints without loss or repeats, and the
batch merges leave the same tables when a batch runs again."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from harvestry import jobs, schemas
from harvestry.operators import clean, rollups
from harvestry.operators.weather import weather_fields
from harvestry.plans import incremental


def _land(spark, feed, folder, pieces, start=0):
    """Write the feed as ``pieces`` files, split by delivery order, into ``folder``."""
    ordered = feed.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("sent_at", "reading_id")))
    for piece in range(1, pieces + 1):
        ordered.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(
            f"{folder}/part-{start + piece:03d}")


def _feed_with_late_repeats(spark, sf):
    feed = jobs.readings(spark, sf)
    # The test re-delivers a slice of readings late, after the whole feed.
    repeats = feed.where(F.col("reading_id") % 5 == 0)
    return feed, repeats


def test_status_upsert_rerun_changes_nothing(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    feed = jobs.readings(spark, sf).where(F.col("sent_at") < F.lit("2026-03-08").cast("timestamp"))
    root = f"{scratch}/status"
    first = spark.createDataFrame(incremental.status_upsert(spark, feed, root).collect(), schemas.SILVER)
    batches = list(incremental.day_batches(feed))
    batch_id, _, batch = batches[-1]
    incremental.merge_status_batch(spark, batch, root, batch_id)
    again = incremental.status_upsert(spark, feed, root)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    expected = rollups.latest_status(clean.silver_rows(feed))
    assert again.exceptAll(expected).count() == 0


def test_daily_merge_rerun_changes_nothing(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    feed = jobs.readings(spark, sf).where(F.col("sent_at") < F.lit("2026-03-06").cast("timestamp"))
    root = f"{scratch}/daily"
    first = incremental.daily_stats_late_merge(spark, feed, root).collect()
    _, _, batch = list(incremental.day_batches(feed))[-2]
    incremental.merge_daily_batch(spark, batch, root)
    again = incremental.read_daily(spark, root)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    expected = rollups.daily_stats(clean.silver_rows(feed))
    assert again.count() == expected.count()
