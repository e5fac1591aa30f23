"""Profiles of the layers: counts, distinct values, frequent crops, column
statistics and cheap approximate sketches for the full feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.functions.text import normalize_label, without_nan
from harvestry.functions.time import utc_text

TOP_K = 20
MEASURES = ("n", "p", "k", "temperature", "humidity", "ph", "rainfall")
QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for farm counts.
DISTINCT_RSD = 0.02


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_counts(tables: dict[str, DataFrame], first_columns: dict[str, str]) -> DataFrame:
    """Rows and distinct non-NULL values of the first column, per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"),
               F.count_distinct(F.col(first_columns[name])).alias("distinct_first"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_first")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def crop_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, compared exactly; NULL is a group of its own."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))


def top_crops(df: DataFrame, k: int = TOP_K, label: str = "label") -> DataFrame:
    """The k most frequent labels, rank 1 the largest count.

    Counting is a partial-then-final aggregation; only the per-label counts,
    one row per distinct label, reach the ordering step.
    """
    counts = crop_counts(df, label)
    order = [F.col("row_count").desc(), F.col("label").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "label", "row_count")


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).distinct()


def distinct_locations(status: DataFrame) -> DataFrame:
    """Distinct (lat, lon) pairs, exact doubles, pairs holding a NULL left out."""
    return status.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon").distinct()


def region_counts(status: DataFrame) -> DataFrame:
    return status.groupBy("region").agg(F.count(F.lit(1)).alias("row_count"))


def first_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, the first by ``keys``: each task keeps its best row, then one wins."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(1)


def preview_rows(df: DataFrame, columns: list[str], n: int = 10) -> DataFrame:
    """Any n rows; Spark reads only as many partitions as it needs."""
    return df.select(*columns).limit(n)


def label_variants(readings: DataFrame) -> DataFrame:
    """Each raw label with its normalised form, its readings and how many raw
    labels share that normalised form."""
    counts = readings.groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("readings"))
    counts = counts.withColumn("normalised", normalize_label("raw_label"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return counts.withColumn("variants", variants).select("raw_label", "normalised", "readings", "variants")


def _render(column: str, data_type: T.DataType):
    if isinstance(data_type, T.TimestampType):
        return utc_text(F.col(column))
    return F.col(column).cast("string")


def _distinct_counts(name: str, df: DataFrame) -> DataFrame:
    """Distinct non-NULL values per column: one single-column aggregation per
    column, unioned into one plan. Each reads only its own column, and
    partial aggregation leaves one row per value and task before the
    shuffle; NaN values group together."""
    parts = [
        df.where(F.col(f.name).isNotNull()).select(f.name).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .select(F.lit(f.name).alias("column_name"), "distinct_values")
        for f in df.schema.fields
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("table_name", F.lit(name))


def _column_stats(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, NaN and range of every column in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        ranged = without_nan(c) if is_float else c
        aggs += [
            F.count_if(c.isNull()).alias(f"{field.name}__nulls"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")).alias(f"{field.name}__nans"),
            F.min(ranged).alias(f"{field.name}__min"),
            F.max(ranged).alias(f"{field.name}__max"),
        ]
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"{field.name}__nulls").cast("bigint").alias("nulls"),
            F.col(f"{field.name}__nans").cast("bigint").alias("nans"),
            _render(f"{field.name}__min", field.dataType).alias("min_value"),
            _render(f"{field.name}__max", field.dataType).alias("max_value"),
        )
        for field in df.schema.fields
    ]
    wide = df.agg(*aggs)
    return wide.select(F.col("_rows").alias("row_count"), F.explode(F.array(*rows)).alias("c")).select(
        F.lit(name).alias("table_name"), "row_count", "c.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, NaN, distinct values and range of every column.

    All NaN count as one distinct value, strings compare exactly, and the
    range leaves NaN out.
    """
    parts = []
    for name, df in tables.items():
        stats = _column_stats(name, df)
        distinct = _distinct_counts(name, df)
        joined = stats.join(distinct, ["table_name", "column_name"], "left")
        parts.append(joined.select(
            "table_name", "column_name", "row_count", "nulls", "nans",
            F.coalesce(F.col("distinct_values"), F.lit(0).cast("bigint")).alias("distinct_values"),
            "min_value", "max_value"))
    return reduce(DataFrame.unionByName, parts)


def approx_measure_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each measure per label, with exact counts; NaN counts as missing.

    One aggregation keeps a bounded sketch per label and measure and merges the
    per-task sketches; only its small result is turned into a row per measure.
    """
    value = {m: without_nan(F.col(m).cast("double")) for m in MEASURES}
    sketches = [F.struct(F.lit(m).alias("measure"), F.count(v).alias("value_count"),
                         F.percentile_approx(v, list(QUARTILES), accuracy).alias("q")).alias(m)
                for m, v in value.items()]
    out = clean.groupBy("label").agg(*sketches).select("label", F.explode(F.array(*MEASURES)).alias("m"))
    return out.select("label", "m.measure", "m.value_count",
                      F.col("m.q")[0].alias("q25"), F.col("m.q")[1].alias("q50"), F.col("m.q")[2].alias("q75"))


def approx_distinct_farms(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct farms and exact readings per label and day."""
    return clean.groupBy("label", "date").agg(
        F.approx_count_distinct("farm_id", rsd).alias("farms"),
        F.count(F.lit(1)).alias("readings"),
    )
