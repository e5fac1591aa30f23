"""Which crop suits a soil and climate, learnt from the sample file."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import without_nan
from harvestry.operators.clean import PH_MAX, PH_MIN
from harvestry.sources.tables import LOG, overwrite

MEASURES = ["n", "p", "k", "temperature", "humidity", "ph", "rainfall"]
NO_TEMPERATURE = -99.0
KEPT_OUT = 5


def crop_name(label: str = "label") -> F.Column:
    """The label in lower case without outer white space of any kind; NULL when nothing is left."""
    name = F.regexp_replace(F.lower(label), r"^[\s ]+|[\s ]+$", "")
    return F.when(name != "", name)


def measures(rows: DataFrame) -> DataFrame:
    """The measures as doubles, error codes and impossible values turned into NULL."""
    values = {m: without_nan(F.col(m).cast("double")) for m in MEASURES}
    values["temperature"] = F.when(values["temperature"] != NO_TEMPERATURE, values["temperature"])
    values["ph"] = F.when(values["ph"].between(PH_MIN, PH_MAX), values["ph"])
    return rows.withColumns(values)


def learn_crops(samples: DataFrame, store: str) -> PipelineModel:
    """Learn crops from samples, and store the model and its accuracy under ``store``.

    One sample in ``KEPT_OUT`` is kept out of learning and judged instead. The
    choice depends on the whole row, so copies of a sample fall on one side.
    """
    named = samples.withColumn("crop", crop_name()).where("crop is not null")
    side = F.pmod(F.xxhash64(*samples.columns), F.lit(KEPT_OUT))
    rows = measures(named.withColumn("_side", side).withColumnsRenamed({"N": "n", "P": "p", "K": "k"}))
    filled = [f"{m}_filled" for m in MEASURES]
    steps = Pipeline(stages=[
        StringIndexer(inputCol="crop", outputCol="crop_index", handleInvalid="keep"),
        Imputer(inputCols=MEASURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        NaiveBayes(modelType="gaussian", labelCol="crop_index", featuresCol="features", predictionCol="best"),
    ])
    model = steps.fit(rows.where("_side != 0"))
    model.write().overwrite().save(f"{store}/model")
    judged = recommend(rows.where("_side = 0"), model)
    accuracy = judged.agg(F.count(F.lit(1)).alias("samples"),
                          F.avg((F.col("recommended") == F.col("crop")).cast("double")).alias("accuracy"))
    overwrite(accuracy, f"{store}/accuracy")
    LOG.info("crop model: %s", samples.sparkSession.read.parquet(f"{store}/accuracy").first())
    return model


def recommend(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with the crop that suits their measures best, as ``recommended``."""
    indexer, *judges = model.stages
    best = PipelineModel(judges).transform(measures(rows))
    named = IndexToString(inputCol="best", outputCol="recommended", labels=indexer.labels).transform(best)
    return named.select(*rows.columns, "recommended")


def crop_recommendation(status: DataFrame, model: PipelineModel) -> DataFrame:
    """The best-suited crop for every farm and crop's latest reading, whatever grows there now."""
    return recommend(status.select("farm_id", "label", "reading_id", *MEASURES), model).select(
        "farm_id", "label", "reading_id", "recommended")
