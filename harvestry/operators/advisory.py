"""Advice for farms: a text context per farm and crop, a prompt for the
language model, and the model's replies, for every status row or request.

The model is a caller-supplied function ``model(prompt) -> text``. It runs in
Python tasks over the distinct prompts only, each task building one client,
and a failed call fails only its own row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions import weather as W
from harvestry import workspace
from harvestry.functions.text import normalize_label, one_decimal_text
from harvestry.functions.time import DEFAULT_AS_OF, utc_date
from harvestry.operators.asof import latest_known
from harvestry.operators.clean import geotag, refine
from harvestry.operators.rollups import historical_averages
from harvestry.operators.weather import attach_weather, attach_weather_when
from harvestry.sources.tables import overwrite

INSTRUCTION = (
    "You are an expert AI Agronomist assisting farmers. Using the data provided below, "
    "provide a short, actionable 3-bullet point advice for the farmer. Focus on specific "
    "interventions based on the pH and temperature vs. historical averages."
)
MODEL_PARTITIONS = 8

NO_FARM, UNKNOWN_FARM, UNKNOWN_CROP, MATCHED = "no_farm", "unknown_farm", "unknown_crop", "matched"


def _text(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit("N/A"))


def context_column(averages: bool = False) -> F.Column:
    """Eight lines: identity, the latest reading and the live weather.

    Values are the latest reading's; live values show only for an OK reply.
    With ``averages`` two more lines follow the reading's: its 20-day means.
    """
    ok = F.col("weather_status") == F.lit(W.OK)

    def live(column: str) -> F.Column:
        return F.when(ok, F.col(column))

    history = [
        F.concat(F.lit("Average temperature, last 20 days: "), one_decimal_text("avg_temp_20d"), F.lit("°C")),
        F.concat(F.lit("Average soil pH, last 20 days: "), one_decimal_text("avg_ph_20d")),
    ] if averages else []
    lines = [
        F.concat(F.lit("Farm ID: "), _text("farm_id")),
        F.concat(F.lit("Crop: "), _text("label")),
        F.concat(F.lit("Region: "), _text("region")),
        F.concat(F.lit("Latest reading temperature: "), one_decimal_text("temperature"), F.lit("°C")),
        F.concat(F.lit("Latest reading soil pH: "), one_decimal_text("ph")),
        *history,
        F.concat(F.lit("Current temperature: "), one_decimal_text(live("live_temp")), F.lit("°C")),
        F.concat(F.lit("Conditions: "), F.coalesce(live("conditions"), F.lit("N/A"))),
        F.concat(F.lit("Humidity: "), one_decimal_text(live("live_humidity")), F.lit("%")),
    ]
    return F.concat_ws("\n", *lines)


def advisory_context(status: DataFrame, replies: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The context of every status row, with the weather of its own location."""
    with_weather = attach_weather(status, replies, as_of)
    return with_weather.select("farm_id", "label", "lat", "lon", "weather_status",
                               context_column().alias("context"))


def prompt_column(instruction: str = INSTRUCTION) -> F.Column:
    return F.concat(F.lit(instruction), F.lit("\n"), F.col("context"))


def advisory_prompt(contexts: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    return contexts.withColumn("prompt", prompt_column(instruction))


def generate_advice(prompts: DataFrame, model: Callable[[str], str], store: str,
                    partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Ask the model once per distinct prompt and store the replies at ``store``.

    Returns the stored (prompt, advice, advice_error) table, so later joins
    reuse the replies instead of calling the model again. ``advice_error``
    holds the error message of a failed call, with ``advice`` NULL.
    """
    def answer(batches):
        import pandas as pd

        for batch in batches:
            advice, errors = [], []
            for prompt in batch["prompt"]:
                try:
                    advice.append(str(model(prompt)))
                    errors.append(None)
                except Exception as error:
                    advice.append(None)
                    errors.append(f"{type(error).__name__}: {error}")
            yield pd.DataFrame({"prompt": batch["prompt"], "advice": advice, "advice_error": errors})

    distinct = prompts.select("prompt").distinct().repartition(partitions)
    replies = distinct.mapInPandas(answer, "prompt string, advice string, advice_error string")
    overwrite(replies, store)
    return prompts.sparkSession.read.parquet(store)


def with_advice(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows joined to the stored replies of their prompts; one reply per prompt."""
    return rows.join(replies, "prompt", "left")


def farm_advisory(status: DataFrame, replies: DataFrame, model: Callable[[str], str], store: str,
                  as_of: datetime = DEFAULT_AS_OF, instruction: str = INSTRUCTION,
                  partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Context, prompt and advice for every status row.

    The prompts are stored before the model is asked, so every row finds the
    reply to its own prompt even if the readings change meanwhile.
    """
    workspace.shared_folder(status.sparkSession)
    prompts = advisory_prompt(advisory_context(status, replies, as_of), instruction).checkpoint()
    answers = generate_advice(prompts, model, store, partitions)
    return with_advice(prompts, answers).select(
        "farm_id", "label", "lat", "lon", "weather_status", "context", "prompt", "advice", "advice_error")


def farm_briefing(status: DataFrame, daily: DataFrame, replies: DataFrame, model: Callable[[str], str], store: str,
                  as_of: datetime = DEFAULT_AS_OF, instruction: str = INSTRUCTION,
                  partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Advice for every stored status row, its prompt naming the 20-day means of
    the stored daily stats, which the instruction asks to compare with.

    ``status`` and ``daily`` are the gold tables as they are stored; nothing is
    rebuilt from readings. The prompts are stored before the model is asked.
    """
    workspace.shared_folder(status.sparkSession)
    means = historical_averages(daily, as_of).select(
        F.col("farm_id").alias("_farm"), F.col("label").alias("_label"),
        F.col("avg_temp").alias("avg_temp_20d"), F.col("avg_ph").alias("avg_ph_20d"))
    known = status.join(means, status["farm_id"].eqNullSafe(means["_farm"]) & status["label"].eqNullSafe(means["_label"]),
                        "left").drop("_farm", "_label")
    contexts = attach_weather(known, replies, as_of).select(
        "farm_id", "label", "lat", "lon", "avg_temp_20d", "avg_ph_20d", context_column(averages=True).alias("context"))
    prompts = advisory_prompt(contexts, instruction).checkpoint()
    return with_advice(prompts, generate_advice(prompts, model, store, partitions)).select(
        *prompts.columns, "advice", "advice_error")


def request_replay(requests: DataFrame, readings: DataFrame, replies: DataFrame) -> DataFrame:
    """What was known when each request came in: the farm's status from the
    readings delivered by then, and the weather reply fetched last by then.

    A request without a crop asks about every crop its farm ever reports; crops
    without a clean reading delivered by then give no row.
    """
    clean_rows = refine(readings).select("farm_id", "label", "reading_id", "timestamp", "sent_at", "temperature", "ph")
    crops = clean_rows.select("farm_id", "label").distinct()
    asks = farm_lookup(requests, crops)
    # Repeated deliveries are exact copies, so the newest of them is the reading itself.
    found = latest_known(asks, clean_rows, ["farm_id", "label"], "requested_at", "sent_at",
                         [F.col("timestamp"), -F.col("reading_id")]).where(F.col("fact").isNotNull())
    status = geotag(found.select("request_id", "requested_at", "farm_id", "label", "fact.reading_id", "fact.timestamp",
                                 "fact.temperature", "fact.ph"), ["reading_id"])
    return attach_weather_when(status, replies, "requested_at", requests)


def requests_once(requests: DataFrame) -> DataFrame:
    """Each request id once; repeated submissions are exact copies."""
    return requests.distinct()


def _same_crop(label: F.Column) -> F.Column:
    """Whether a request's crop, in ``_label``, is ``label``; without one it is about every crop."""
    return F.col("_label").isNull() | (F.col("_label") == label)


def farm_lookup(requests: DataFrame, status: DataFrame) -> DataFrame:
    """The status rows each request is about.

    The farm must match exactly; a named crop must match the status label
    after normalisation, and no crop matches every crop of the farm. Farms are
    joined by equality, so adaptive execution can broadcast a small status
    table or split a hot farm's partition.
    """
    reqs = requests_once(requests).select(
        "request_id", "requested_at", F.col("farm_id").alias("_farm"),
        normalize_label("label").alias("_label"))
    status_cols = status.columns
    matched = reqs.join(status, (F.col("_farm") == status["farm_id"]) & _same_crop(status["label"]))
    return matched.select("request_id", "requested_at", *status_cols)


def request_match_report(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Whether each request found its farm and crop, and how many rows it matched."""
    reqs = requests_once(requests).select("request_id", "farm_id", "label")
    farms = status.select(F.col("farm_id").alias("_farm")).distinct().withColumn("_known", F.lit(True))
    matches = farm_lookup(requests, status).groupBy("request_id").agg(F.count(F.lit(1)).alias("_matches"))
    joined = reqs.join(farms, reqs["farm_id"] == farms["_farm"], "left").join(matches, "request_id", "left")
    count = F.coalesce(F.col("_matches"), F.lit(0).cast("bigint"))
    outcome = (
        F.when(F.col("farm_id").isNull(), F.lit(NO_FARM))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_FARM))
        .when(count == 0, F.lit(UNKNOWN_CROP))
        .otherwise(F.lit(MATCHED))
    )
    return joined.select("request_id", "farm_id", outcome.alias("outcome"),
                         F.when(outcome == F.lit(MATCHED), count).otherwise(F.lit(0).cast("bigint")).alias("matches"))


def request_advisory(requests: DataFrame, status: DataFrame, replies: DataFrame,
                     model: Callable[[str], str], store: str, as_of: datetime = DEFAULT_AS_OF,
                     instruction: str = INSTRUCTION, partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Advice for every matched request and crop.

    Prompts are built per status row, so requests about the same farm and
    crop share one prompt and one model call. The requests and the prompts they
    ask for are stored before the model is asked, so every row finds the reply to
    its own. Prompts meet their replies before they meet the requests: a farm with
    many requests would otherwise have the long texts sorted once per request.
    """
    workspace.shared_folder(status.sparkSession)
    received = requests_once(requests).checkpoint()
    asked = received.select(F.col("farm_id").alias("_farm"), normalize_label("label").alias("_label")).distinct()
    prompts = advisory_prompt(advisory_context(status, replies, as_of), instruction).select("farm_id", "label", "lat", "lon", "prompt")
    wanted = prompts.join(asked, (F.col("_farm") == F.col("farm_id")) & _same_crop(prompts["label"]), "left_semi").checkpoint()
    answered = with_advice(wanted, generate_advice(wanted, model, store, partitions))
    return farm_lookup(received, answered).select(
        "request_id", "farm_id", "label", "lat", "lon", "prompt", "advice", "advice_error")


def advisory_smoke(status: DataFrame, replies: DataFrame, model: Callable[[str], str], store: str,
                   farm_id: str | None = None, as_of: datetime = DEFAULT_AS_OF,
                   instruction: str = INSTRUCTION, partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """Advice for every crop of one farm, by default the farm of the first
    status row; an unknown farm gives no rows."""
    if farm_id is None:
        first = status.orderBy(F.col("farm_id").asc_nulls_first(), F.col("label").asc_nulls_first()).limit(1)
        chosen = status.join(first.select("farm_id"), "farm_id", "left_semi")
    else:
        chosen = status.where(F.col("farm_id") == F.lit(farm_id))
    return farm_advisory(chosen, replies, model, store, as_of, instruction, partitions)


def request_backlog(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Per UTC day and channel: requests received (each id once), how many
    matched a farm and crop, and how many could not be answered."""
    report = request_match_report(requests, status).select("request_id", "outcome")
    received = requests_once(requests).select("request_id", "channel", utc_date("requested_at").alias("date"))
    joined = received.join(report, "request_id")
    matched = F.col("outcome") == F.lit(MATCHED)
    return joined.groupBy("date", "channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(matched).alias("answerable"),
        F.count_if(~matched).alias("unanswerable"),
    )
