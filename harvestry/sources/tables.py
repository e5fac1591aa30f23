"""Scans and sinks for the layers.

Every read names a declared schema and restores the declared column order.
Writers replace a table whole; partitioned layouts keep values that a
directory name cannot carry (an empty string, a very long or untidy label)
by partitioning on a derived directory key and keeping the real value as an
ordinary column.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = logging.getLogger("harvestry")

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"

_MISSING_CONDITIONS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, with declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch naming the first declared column that is missing
    or has another type in ``actual``."""
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_checked(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 every_file: bool = False) -> DataFrame:
    """Read a table after checking its stored schema against the declared one.

    ``every_file`` has the footers of all files read, in a distributed job, so
    that one corrupt file among good ones is found too.

    The stored schema comes from the file footers, so the check reads no rows;
    a mismatch fails before anything is read.
    """
    stored = spark.read.format(fmt).option("mergeSchema", every_file).load(path)
    check_schema(stored.schema, schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV file or folder with a header row.

    With a declared schema the header is checked against it and no
    inference pass runs; without one, types are inferred, which reads the
    file an extra time.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    header = reader.option("inferSchema", "false").csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"column {missing[0]} is missing")
    return reader.option("enforceSchema", "false").schema(schema).csv(path).select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema, columns in declared order."""
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass
class Scan:
    frame: DataFrame
    status: str
    detail: str | None = None


def _condition(error: Exception) -> str | None:
    getter = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    return getter() if getter else None


def guarded_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> Scan:
    """Read a layer, or report why not and return an empty typed table.

    ``missing`` means nothing is at the location; ``unreadable`` means
    something is there that is not a table with the declared columns. A
    failure never propagates.
    """
    try:
        scan = Scan(read_checked(spark, path, schema, fmt, every_file=True), OK)
    except AnalysisException as error:
        status = MISSING if _condition(error) in _MISSING_CONDITIONS else UNREADABLE
        scan = Scan(empty(spark, schema), status, str(error).splitlines()[0])
    except Exception as error:
        scan = Scan(empty(spark, schema), UNREADABLE, str(error).splitlines()[0])
    LOG.log(logging.INFO if scan.status == OK else logging.WARNING, "scan %s: %s%s", path, scan.status,
            f" ({scan.detail})" if scan.detail else "")
    return scan


WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64


@contextmanager
def open_partitions(spark: SparkSession, files: int = OPEN_FILES) -> Iterator[None]:
    """Let every task of a partitioned write keep up to ``files`` partitions open.

    Otherwise Spark sorts all rows by partition first, which spills large
    tables to disk. Only a task that meets more partitions sorts what is left.
    """
    before = spark.conf.get(WRITERS_SETTING)
    spark.conf.set(WRITERS_SETTING, max(files, int(before)))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_SETTING, before)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``: rows, schema and every partition.

    Partition overwrite is forced to static for this write, so partitions
    absent from the new rows disappear too.
    """
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(df.sparkSession):
        writer.save(path)


OTHER_DIRECTORIES = 16


def partition_key(value: Column) -> Column:
    """A directory-safe key for a partition value.

    Short lower-case words become their own directory name, so tidy crops stay
    readable; the other values (empty, untidy, very long) share a fixed number
    of directories, however many there are. NULL
    stays NULL, which Spark stores as its default partition.
    """
    tidy = value.rlike(r"^[a-z0-9_]{1,48}$")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(tidy, value).otherwise(
        F.concat(F.lit("other-"), F.pmod(F.xxhash64(value), F.lit(OTHER_DIRECTORIES)).cast("string"))
    )


def write_partitioned_by_value(df: DataFrame, path: str, column: str, fmt: str = "parquet",
                               group: Callable[[Column], Column] = lambda value: value, gathered: bool = False) -> None:
    """Replace the table, laid out by the value of ``column``.

    The directory level is ``<column>_key``; the value itself stays in the data
    files, so it reads back exactly as written. Values with the same ``group``
    share a directory. Rows are gathered by directory first, and large
    directories are split, so the number of files follows the size of the data.
    ``gathered`` rows come that way already and are written where they are.
    """
    keyed = df.withColumn(f"{column}_key", partition_key(group(F.col(column))))
    overwrite(keyed if gathered else keyed.hint("rebalance", f"{column}_key"), path, fmt, [f"{column}_key"])


def read_partitioned_by_value(
    spark: SparkSession, path: str, schema: T.StructType, column: str, fmt: str = "parquet", only: Column | None = None
) -> DataFrame:
    """Read back a table written by ``write_partitioned_by_value``.

    With ``only``, a constant, just the directory of that group is read; it may
    hold other untidy values too.
    """
    with_key = T.StructType(schema.fields + [T.StructField(f"{column}_key", T.StringType(), True)])
    stored = read_table(spark, path, with_key, fmt)
    if only is not None:
        stored = stored.where(F.col(f"{column}_key") == partition_key(only))
    return stored.select(*[f.name for f in schema.fields])
