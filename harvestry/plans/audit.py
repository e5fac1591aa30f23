"""Checking stored layers against the feed they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.clean import keep_condition

BRONZE, SILVER, QUARANTINE = "bronze", "silver", "quarantine"


def store_by_id(rows: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store readings at ``path`` in ``buckets`` by their id, as the catalog table ``table``.

    Joins and groups by id then read every bucket where it lies, without a
    shuffle of the table. About 200 MB a bucket suits most clusters.
    """
    rows.repartition(buckets, "reading_id").write.mode("overwrite").bucketBy(buckets, "reading_id").sortBy("reading_id") \
        .option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)


def _problem(belongs: Column, held: Column) -> Column:
    return F.when(belongs & (held == 0), F.lit("missing")).when(~belongs & (held > 0), F.lit("unexpected")).when(
        held > 1, F.lit("repeated"))


def lost_readings(feed: DataFrame, bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Readings that a layer lacks, holds more than once or should not hold.

    Every reading of the feed belongs in bronze once, and once in silver if
    cleaning keeps it, else in quarantine. Only ids and their numbers are
    compared. Bronze, the largest table, stays where it is if ``store_by_id``
    stored it; the other two hold what cleaning makes of it.
    """
    kept = F.coalesce(keep_condition(), F.lit(False))
    known = feed.groupBy("reading_id").agg(F.max(kept).alias("kept"))
    in_bronze = bronze.groupBy("reading_id").agg(F.count("*").alias("held"))
    bronze_problems = known.join(in_bronze, "reading_id", "full").select(
        F.lit(BRONZE).alias("table_name"), "reading_id",
        _problem(F.col("kept").isNotNull(), F.coalesce("held", F.lit(0))).alias("problem"))

    belongs = feed.select(F.when(kept, F.lit(SILVER)).otherwise(F.lit(QUARANTINE)).alias("table_name"), "reading_id",
                          F.lit(True).alias("belongs"), F.lit(0).alias("held"))
    stored = [table.select(F.lit(name).alias("table_name"), "reading_id", F.lit(False).alias("belongs"), F.lit(1).alias("held"))
              for name, table in ((SILVER, silver), (QUARANTINE, quarantine))]
    counted = belongs.union(stored[0]).union(stored[1]).groupBy("table_name", "reading_id").agg(
        F.max("belongs").alias("belongs"), F.sum("held").alias("held"))
    other_problems = counted.select("table_name", "reading_id", _problem(F.col("belongs"), F.col("held")).alias("problem"))
    return bronze_problems.unionByName(other_problems).where("problem is not null")
