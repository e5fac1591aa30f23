"""Merging feeds that stop, grow or hold damaged files."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from harvestry import jobs, schemas
from harvestry.functions.text import normalize_label, one_decimal_text, round_half_up
from harvestry.functions.weather import reply_columns, with_parsed_body
from harvestry.operators import clean, dashboard, rollups
from harvestry.plans import incremental, refresh
from harvestry.sources import tables

NOON = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


def readings(spark, *rows):
    """Rows of (reading_id, farm number, hours after NOON taken, hours after NOON sent)."""
    made = [(i, 1, 2, 3, 20.0, 50.0, 6.5, 10.0, "rice", farm, f"FARM_{farm}", NOON + timedelta(hours=taken),
             NOON + timedelta(hours=sent)) for i, farm, taken, sent in rows]
    return spark.createDataFrame(made, schemas.READINGS)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_delivery_day_merged_in_two_parts_loses_nothing(spark, scratch):
    early = readings(spark, (1, 1, 0, 1), (2, 2, 0, 1))
    whole = early.union(readings(spark, (3, 1, 3, 4), (4, 3, -30, 5), (5, 2, 30, 31)))
    incremental.status_upsert(spark, early, f"{scratch}/status")
    merged = incremental.status_upsert(spark, whole, f"{scratch}/status")
    assert same(merged, rollups.current_status(whole))
    days = len(incremental.committed_batches(spark, f"{scratch}/status"))
    incremental.status_upsert(spark, whole, f"{scratch}/status")
    assert len(incremental.committed_batches(spark, f"{scratch}/status")) == days  # nothing new, nothing merged


def test_a_day_that_loses_a_repeat_and_gains_a_reading_is_merged(spark, scratch):
    before = readings(spark, (1, 1, 0, 1), (1, 1, 0, 1), (2, 2, 0, 1))
    after = readings(spark, (1, 1, 0, 1), (2, 2, 0, 1), (3, 1, 3, 4))
    for feed in (before, after):
        merged = incremental.status_upsert(spark, feed, f"{scratch}/status")
        assert same(merged, rollups.current_status(feed))
        daily = incremental.daily_stats_late_merge(spark, feed, f"{scratch}/daily")
        assert same(daily, rollups.daily_stats(clean.silver_rows(feed)))
    noted = spark.read.parquet(f"{scratch}/daily/{incremental.MERGED_DAYS}").count()
    incremental.daily_stats_late_merge(spark, after, f"{scratch}/daily")
    assert spark.read.parquet(f"{scratch}/daily/{incremental.MERGED_DAYS}").count() == noted == 2  # nothing new, nothing merged


def test_a_batch_adds_one_file_to_each_day(spark, scratch):
    batch = readings(spark, *((i, i % 5, 24 * (i % 3), 72) for i in range(60))).repartition(6)
    incremental.merge_daily_batch(spark, batch, scratch)
    for table in (incremental.HISTORY, incremental.DAILY):
        assert len(list(Path(scratch, table).glob("date=*/*.parquet"))) == 3, table


def test_later_runs_take_in_later_readings(spark, scratch):
    late = readings(spark, (1, 1, 0, 1), (2, 2, 0, 2400))
    late.write.parquet(f"{scratch}/farm_readings.parquet")
    run = lambda hours: {r.layer: r.row_count for r in jobs.incremental_refresh(
        spark, scratch, f"{scratch}/lake", cutoffs=(NOON + timedelta(hours=hours),)).collect()}
    first, second = run(24), run(2500)
    assert (first["bronze"], second["bronze"]) == (1, 2) and second["farm_current_status"] == 2
    assert run(24) == first and run(2500) == second  # finished runs are reported as they were
    with pytest.raises(ValueError):
        run(48)


def test_one_corrupt_file_among_good_ones_is_found(spark, scratch):
    path = f"{scratch}/readings"
    readings(spark, (1, 1, 0, 1)).write.parquet(path)
    Path(path, "part-99999-broken.parquet").write_bytes(b"PAR1 deliberately corrupt for this test PAR1")
    scan = tables.guarded_scan(spark, path, schemas.READINGS)
    assert scan.status == tables.UNREADABLE and scan.frame.count() == 0
    assert dashboard.load_daily_stats(spark, path).count() == 0
    report = refresh.layer_report(spark, [refresh.Layer("bronze", path, schemas.READINGS)]).collect()
    assert [r.status for r in report] == [tables.UNREADABLE]


def test_labels_and_numbers(spark):
    df = spark.createDataFrame([(" rice \n", 20.4499999), ("\tRice ", 2e12)], "label string, v double")
    got = df.select(normalize_label("label"), round_half_up("v", 1), one_decimal_text("v")).collect()
    assert [tuple(r) for r in got] == [("rice \n", 20.4, "20.4"), ("\trice", 2e12, "2000000000000.0")]


def test_only_whole_json_values_are_replies(spark):
    # Made-up reply bodies.
    bodies = ['{"main": {"temp": 21}}', "502 Bad Gateway", '{"main": {"temp": 21}} junk', "", "{}"]
    df = with_parsed_body(spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, s int, body string"))
    got = [tuple(r)[:2] for r in df.orderBy("i").select(*reply_columns(F.col("s"))).collect()]
    bad = ("Connection Error", None)
    assert got == [("OK", 21.0), bad, bad, bad, ("OK", None)]


def test_staleness_ignores_readings_after_the_moment_asked_about(spark):
    feed = readings(spark, (1, 1, 0, 1), (2, 1, 60, 61), (3, 2, 47, 48))
    got = {r.farm_id: (r.hours_since, r.stale) for r in
           rollups.status_staleness(feed, NOON + timedelta(hours=50)).collect()}
    assert got == {"FARM_1": (50.0, True), "FARM_2": (3.0, False)}


def test_current_status_takes_one_shuffle(spark, scratch):
    readings(spark, (1, 1, 0, 1), (1, 1, 0, 1), (2, 1, 3, 4)).write.parquet(f"{scratch}/feed")
    status = rollups.current_status(spark.read.parquet(f"{scratch}/feed"))
    plan = status._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert [r.reading_id for r in status.collect()] == [2]


def test_a_batch_sent_after_the_stored_ones_is_not_compared_with_them(spark, scratch):
    early, late = readings(spark, (1, 1, 0, 1), (2, 1, 1, 2)), readings(spark, (3, 1, 2, 30), (3, 1, 2, 30))
    incremental.merge_daily_batch(spark, early, scratch)
    stored = lambda batch: incremental.stored_keys(
        spark, f"{scratch}/{incremental.HISTORY}", schemas.SILVER, "date",
        *incremental.touched_partitions(clean.refine(batch), "date"), "reading_id")
    assert stored(late) is None and sorted(r.reading_id for r in stored(early).collect()) == [1, 2]
    for batch in (late, early, late):
        incremental.merge_daily_batch(spark, batch, scratch)
    assert same(incremental.read_daily(spark, scratch), rollups.daily_stats(clean.silver_rows(early.union(late))))
