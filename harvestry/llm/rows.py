"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = 500  # texts


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers at most ``BATCH`` rows at a time from now on in this session.

    Texts are far longer than the values Spark's default is made for, and a
    worker keeps the memory of its largest batch. A smaller setting stays.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH:
        spark.conf.set(BATCH_SETTING, BATCH)


def field(name: str) -> Column:
    """The column ``name`` whatever characters its name holds."""
    return F.col(f"`{name}`")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores put in front until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_fields(df: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``df`` plus the fields ``names`` of the struct ``made``.

    A field takes the place of an input column of the same name.
    """
    hold = free_name(df, "made")
    new = {n.lower() for n in names}
    kept = [field(c) for c in df.columns if c.lower() not in new]
    return df.withColumn(hold, made).select(*kept, *(F.col(hold)[n].alias(n) for n in names))
