"""What was known at the time of a request. All rows are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from harvestry.operators.asof import latest_known

UTC = datetime.timezone.utc


def at(day, hour):
    return datetime.datetime(2026, 4, day, hour, tzinfo=UTC)


def test_lookup_of_the_newest_known_fact(spark):
    facts = spark.createDataFrame(
        [("a", None, at(1, 9), 5, "first"), ("a", None, at(3, 9), 4, "older"), ("a", None, at(3, 12), 6, "newest"),
         ("a", "x", at(2, 9), 9, "other key")], "k string, l string, known timestamp, taken int, what string")
    asks = spark.createDataFrame(
        [(i, "a", None, when) for i, when in enumerate((at(1, 8), at(1, 9), at(2, 0), at(3, 10), at(3, 12), at(9, 0)))],
        "id int, k string, l string, asked timestamp")
    found = latest_known(asks, facts, ["k", "l"], "asked", "known", [F.col("taken")])
    assert found.columns == [*asks.columns, "fact"]
    got = {r.id: r.fact and r.fact.what for r in found.collect()}
    assert got == {0: None, 1: "first", 2: "first", 3: "first", 4: "newest", 5: "newest"}
    # Sorting all facts once more, before any shuffle, spills large feeds to disk.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
