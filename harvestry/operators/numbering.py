"""Numbering all rows of a table in order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.workspace import run_folder

IN_PART = 33  # bits that monotonically_increasing_id leaves for the rows of one partition


def number_rows(rows: DataFrame, *order, name: str = "position") -> DataFrame:
    """``rows`` with their place in ``order``, from 1, in the column ``name`` (a bigint).

    Rows are dealt to tasks by ranges of ``order`` and sorted there; a row's
    number is its place within its range plus the rows of all earlier ranges.
    Only one count per range meets elsewhere. The sorted rows are written to the
    shared folder first, so that ranges stay the same when they are read again.
    Rows that are equal in ``order`` stay in one range, in any order among
    themselves: end ``order`` with something that tells rows apart where many are.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "numbered_rows")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    part = F.shiftright(name, IN_PART)
    counts = sorted(stored.groupBy(part.alias("part")).count().collect())
    offsets, before = [], 0
    for number, count in counts:
        offsets.append((number, before + 1 - (number << IN_PART)))
        before += count
    shifts = spark.createDataFrame(offsets, "_part bigint, _shift bigint")
    return stored.join(F.broadcast(shifts), part == F.col("_part")).select(
        *[F.col(f"`{c}`") for c in rows.columns if c != name], (F.col(name) + F.col("_shift")).alias(name))
