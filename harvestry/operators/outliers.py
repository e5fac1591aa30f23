"""Readings that cannot be right, and labels that were probably mistyped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import normalize_label, without_nan

MEASURES = ("n", "p", "k", "temperature", "humidity", "ph", "rainfall")
MAX_SPREADS = 8.0
EQUAL = 1e-6
OUTER_SPACE = r"(?U)^\s+|\s+$"  # white space of any kind


def implausible_readings(cleaned: DataFrame, max_spreads: float = MAX_SPREADS) -> DataFrame:
    """Measures that differ from their crop's median by more than ``max_spreads`` times its usual difference.

    The usual difference, ``spread``, is the median of all absolute differences.
    Both medians are exact: equal values are counted first, so a crop that holds
    much of the data is a short list of values and their numbers. Where more than
    half of a crop's values are equal its spread is 0, and nothing stands out.
    """
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), without_nan(F.col(m).cast("double")).alias("value"))
                                  for m in MEASURES]))
    values = cleaned.select("reading_id", "farm_id", F.regexp_replace("label", OUTER_SPACE, "").alias("crop"), "timestamp",
                            measure.alias("of")).select("reading_id", "farm_id", "crop", "timestamp", "of.*").where("value is not null")
    keys = ["crop", "measure"]

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        named = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
        return left.join(named, same).drop(*[f"_of_{k}" for k in keys])

    def median(value: Column | str) -> Column:
        return F.percentile(value, F.lit(0.5), F.col("times"))

    counted = values.groupBy(*keys, "value").agg(F.count("*").alias("times"))
    centres = counted.groupBy(*keys).agg(median("value").alias("median"))
    spreads = joined(counted, centres).groupBy(*keys, "median").agg(median(F.abs(F.col("value") - F.col("median"))).alias("spread"))
    far = F.abs(F.col("value") - F.col("median")) - F.lit(max_spreads) * F.col("spread") >= EQUAL
    return joined(values, spreads.where("spread > 0")).where(far).select(
        "reading_id", "farm_id", "crop", "timestamp", "measure", "value", "median", "spread")


# Names of the crops that farms grow.
CROPS = (
    "rice", "maize", "chickpea", "kidneybeans", "pigeonpeas", "mothbeans", "mungbean", "blackgram", "lentil", "pomegranate", "banana",
    "mango", "grapes", "watermelon", "muskmelon", "apple", "orange", "papaya", "coconut", "cotton", "jute", "coffee",
)
MAX_DISTANCE = 2


def _shortened(text: Column, by: int) -> Column:
    """All texts that remain when up to ``by`` characters are taken out of ``text``, itself included."""
    found = F.array(text)
    for _ in range(by):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def label_corrections(readings: DataFrame, crops: tuple[str, ...] = CROPS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The known crops that a label which names none may stand for, with the number of readings that bear it.

    Two names at most ``distance`` edits apart have a common remainder when as many
    characters are taken out of each. So labels and crops meet on equal remainders,
    and only those pairs are measured; no label is compared with every crop. Labels
    that are too long or too short for every crop, such as whole sentences, are left out first.
    """
    known = readings.sparkSession.createDataFrame([(c,) for c in dict.fromkeys(crops)], "crop string")
    sizes = [len(c) for c in crops] or [0]
    labels = readings.select("reading_id", normalize_label("label").alias("label")).distinct().groupBy("label").agg(
        F.count("*").alias("readings")).where(F.col("label").isNotNull() & ~F.col("label").isin(*crops))
    near = labels.where(F.char_length("label").between(min(sizes) - distance, max(sizes) + distance))
    pairs = near.withColumn("_rest", F.explode(_shortened(F.col("label"), distance))).join(
        known.withColumn("_rest", F.explode(_shortened(F.col("crop"), distance))), "_rest").drop("_rest").distinct()
    return pairs.withColumn("distance", F.levenshtein("label", "crop")).where(F.col("distance") <= distance).select(
        "label", "crop", "distance", "readings")
