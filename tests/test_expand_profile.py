"""Expansion laws, profiles checked against brute force, and scan and sink
round trips, including the untidy odd tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from harvestry import jobs, schemas
from harvestry.operators import clean, dashboard, profile
from harvestry.plans import refresh
from harvestry.sources import tables


@pytest.fixture(scope="session")
def odd(data_root):
    folder = f"{data_root}/../odd" if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_copies_are_written_without_a_shuffle_of_their_own(spark, sf001, scratch, monkeypatch):
    plans, write = [], tables.overwrite

    def noting(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **kwargs)

    monkeypatch.setattr(tables, "overwrite", noting)
    refresh.bronze_ingest(spark, jobs.path(sf001, "crop_samples"), f"{scratch}/bronze", copies=3)
    copied, shuffled = plans[0].index("Generate explode"), plans[0].index("Exchange")
    assert copied < shuffled and plans[0].count("Exchange") == 1  # a plan names its last step first


def test_partitioned_writes_do_not_sort_all_rows(spark, scratch):
    rows = spark.range(40).selectExpr("id", "id % 4 AS part")
    order = []
    for folder in ("first", "second"):
        tables.overwrite(rows.coalesce(1), f"{scratch}/{folder}", partition_by=["part"])
        order.append(spark.read.parquet(f"{scratch}/{folder}").where("part = 1").count())
    assert order == [10, 10] and spark.conf.get(tables.WRITERS_SETTING) == "0"


def test_column_profile_matches_brute_force(spark, odd):
    stored = {name: jobs.load(spark, odd, name) for name in ("crop_samples", "advice_requests")}
    got = {(r.table_name, r.column_name): r for r in profile.column_profile(stored).collect()}
    for name, df in stored.items():
        rows = df.collect()
        for i, column in enumerate(df.columns):
            values = [r[i] for r in rows]
            nans = sum(1 for v in values if isinstance(v, float) and math.isnan(v))
            nulls = sum(1 for v in values if v is None)
            real = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
            distinct = len(set(real)) + (1 if nans else 0)
            r = got[(name, column)]
            assert (r.row_count, r.nulls, r.nans, r.distinct_values) == (len(values), nulls, nans, distinct), column
            if real and isinstance(real[0], (int, float)):
                assert float(r.min_value) == float(min(real)) and float(r.max_value) == float(max(real)), column


def test_approx_distinct_farms_accuracy(spark, sf001):
    clean_rows = clean.clean_readings(jobs.readings(spark, sf001))
    approx = profile.approx_distinct_farms(clean_rows)
    exact = clean_rows.groupBy("label", "date").agg(F.countDistinct("farm_id").alias("exact"),
                                                    F.count(F.lit(1)).alias("n"))
    joined = approx.join(exact, [approx.label.eqNullSafe(exact.label), approx.date.eqNullSafe(exact.date)])
    errors = [abs(r.farms - r.exact) / r.exact for r in joined.collect()]
    assert len(errors) == approx.count() == exact.count()
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert joined.where(F.col("readings") != F.col("n")).count() == 0


def test_approx_quantiles_rank_error(spark, sf001):
    clean_rows = clean.clean_readings(jobs.readings(spark, sf001))
    out = profile.approx_measure_quantiles(clean_rows).where(F.col("label") == "lentil").collect()
    values = clean_rows.where(F.col("label") == "lentil").toPandas()
    for r in out:
        series = values[r.measure].dropna().sort_values().to_numpy()
        assert r.value_count == len(series)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, v in enumerate(series, start=1) if v == got]
            assert ranks, (r.measure, got)
            target = q * len(series)
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(series) + 1


def test_top_crops_and_counts(spark, sf001):
    counts = profile.crop_counts(jobs.readings(spark, sf001))
    assert counts.agg(F.sum("row_count")).collect()[0][0] == jobs.readings(spark, sf001).count()
    top = profile.top_crops(clean.clean_readings(jobs.readings(spark, sf001)), k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert all(a.row_count >= b.row_count for a, b in zip(top, top[1:]))


def test_preview_rows_are_table_rows(spark, sf001):
    cols = ["farm_id", "label", "temperature", "timestamp"]
    preview = profile.preview_rows(jobs.readings(spark, sf001), cols, 10)
    assert preview.count() == 10
    assert preview.exceptAll(jobs.readings(spark, sf001).select(*cols)).count() == 0


def test_layer_scan_round_trip_keeps_untidy_labels(spark, odd, scratch):
    feed = jobs.readings(spark, odd)
    tables.write_partitioned_by_value(feed, f"{scratch}/by_label", "label")
    back = tables.read_partitioned_by_value(spark, f"{scratch}/by_label", schemas.READINGS, "label")
    assert back.columns == feed.columns
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    assert back.where(F.col("label") == "").count() == feed.where(F.col("label") == "").count() > 0


def test_guarded_scan_statuses(spark, sf001, scratch):
    ok = tables.guarded_scan(spark, jobs.path(sf001, "farm_readings"), schemas.READINGS)
    assert ok.status == "ok" and ok.frame.columns == schemas.names(schemas.READINGS)
    missing = tables.guarded_scan(spark, f"{scratch}/nothing", schemas.READINGS)
    assert missing.status == "missing" and missing.frame.count() == 0
    # A file made up for the test: named like Parquet but holding plain text.
    junk = f"{scratch}/junk"
    os.makedirs(junk)
    with open(f"{junk}/part-0.parquet", "w") as handle:
        handle.write("this is not a table")
    bad = tables.guarded_scan(spark, junk, schemas.READINGS)
    assert bad.status == "unreadable" and bad.frame.columns == schemas.names(schemas.READINGS)
    other = tables.guarded_scan(spark, jobs.path(sf001, "crop_samples"), schemas.READINGS)
    assert other.status == "unreadable"


def test_sample_scan_names_the_bad_column(spark, sf001, scratch):
    # Sample files made up for the test: one stores pH as text, one lacks K.
    wrong = jobs.load(spark, sf001, "crop_samples").withColumn("ph", F.col("ph").cast("string"))
    wrong.write.parquet(f"{scratch}/wrong")
    with pytest.raises(tables.SchemaMismatch, match="ph"):
        tables.read_checked(spark, f"{scratch}/wrong", schemas.SAMPLES)
    jobs.load(spark, sf001, "crop_samples").drop("K").write.parquet(f"{scratch}/short")
    with pytest.raises(tables.SchemaMismatch, match="K"):
        tables.read_checked(spark, f"{scratch}/short", schemas.SAMPLES)


def test_layer_report_survives_bad_layers(spark, sf001, scratch):
    # A corrupt layer made up for the test: a Parquet name over plain text.
    os.makedirs(f"{scratch}/junk")
    with open(f"{scratch}/junk/x.parquet", "w") as handle:
        handle.write("garbage")
    tables.empty(spark, schemas.SILVER).write.parquet(f"{scratch}/empty")
    layers = [refresh.Layer("bronze", jobs.path(sf001, "farm_readings"), schemas.READINGS),
              refresh.Layer("silver", f"{scratch}/missing", schemas.SILVER),
              refresh.Layer("gold", f"{scratch}/junk", schemas.SILVER),
              refresh.Layer("empty", f"{scratch}/empty", schemas.SILVER)]
    rows = refresh.layer_report(spark, layers).collect()
    by_layer = {}
    for r in rows:
        by_layer.setdefault(r.layer, []).append(r)
    assert len(by_layer["bronze"]) == 20 and by_layer["bronze"][0].row_count == 30612
    assert [(r.status, r.row_count, r.rank) for r in by_layer["silver"]] == [("missing", None, None)]
    assert [(r.status, r.rank) for r in by_layer["gold"]] == [("unreadable", None)]
    assert [(r.status, r.row_count, r.rank) for r in by_layer["empty"]] == [("ok", 0, None)]


def test_dashboard_load_fails_on_bad_text_and_falls_back(spark, sf001, scratch):
    daily = jobs.daily(spark, sf001)
    as_text = daily.select(*[F.col(c).cast("string").alias(c) if c in ("date", "lat", "lon") else F.col(c)
                             for c in daily.columns])
    # The test corrupts one farm's latitude into text that cannot convert.
    bad = as_text.withColumn("lat", F.when(F.col("farm_id") == "FARM_0", F.lit("north")).otherwise(F.col("lat")))
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception, match="cannot convert lat"):
        dashboard.load_daily_stats(spark, f"{scratch}/bad").collect()
    empty = dashboard.load_daily_stats(spark, f"{scratch}/none")
    assert empty.count() == 0 and empty.schema == schemas.DAILY_STATS


def test_overwrite_replaces_every_partition(spark, sf001, scratch):
    silver = jobs.silver(spark, sf001)
    target = f"{scratch}/silver"
    tables.overwrite(silver.withColumn("region", F.lit("Kenya")), target, partition_by=["region"])
    refresh.silver_enrich(spark, jobs.readings(spark, sf001), target)
    refresh.silver_enrich(spark, jobs.readings(spark, sf001), target)
    back = refresh.read_silver(spark, target)
    assert back.select("region").distinct().collect()[0][0] == "India"
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0


def test_csv_samples_with_header(spark, sf001, scratch):
    samples = jobs.load(spark, sf001, "crop_samples")
    samples.coalesce(1).write.option("header", "true").csv(f"{scratch}/samples_csv")
    back = tables.read_csv(spark, f"{scratch}/samples_csv", schemas.SAMPLES)
    assert back.schema == schemas.SAMPLES and back.count() == samples.count()
    inferred = tables.read_csv(spark, f"{scratch}/samples_csv")
    assert inferred.columns == back.columns
    written = refresh.bronze_ingest(spark, f"{scratch}/samples_csv", f"{scratch}/bronze", copies=3, fmt="csv")
    assert written == 3 * samples.count()
    samples.drop("ph").coalesce(1).write.option("header", "true").csv(f"{scratch}/short_csv")
    with pytest.raises(tables.SchemaMismatch, match="ph"):
        tables.read_csv(spark, f"{scratch}/short_csv", schemas.SAMPLES)


def test_single_selection_matches_the_all_selections_table(spark, sf001):
    import datetime

    daily = jobs.daily(spark, sf001)
    day = datetime.date(2026, 4, 20)
    for crop in ("All", "lentil"):
        one = dashboard.select_day_crop(daily, day, crop)
        many = dashboard.day_crop_selection(daily).where((F.col("date") == day) & (F.col("crop") == crop)).drop("crop")
        assert one.count() == many.count() > 0 and one.exceptAll(many).count() == 0
