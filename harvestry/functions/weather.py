"""Reading the weather service's replies.

A reply is classified first: no HTTP status means the connection failed; a
status other than 200 is an API error; a 200 whose body is missing or is not
JSON also counts as a connection failure. Only an OK reply yields values, and
each value must have the JSON type it is used as: a number given as text, or
a description given as a number, is treated as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
API_ERROR = "API Error"
CONNECTION_ERROR = "Connection Error"
KEY_MISSING = "Key Missing"

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# What an object with repeated keys is read by; of equal keys the last counts.
_FIELDS = "main struct<temp: variant, humidity: variant>, weather array<struct<description: variant>>"
_JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"'


def parsed_body(body: Column) -> Column:
    """The body's JSON value, or NULL unless the whole body is one value.

    The parser takes text that merely starts with a value. So the body is parsed
    as the first of two elements of an array, and the second must be found as
    well; it is drawn from the body, so no body can hold it.

    Variants refuse objects that repeat a key, though such JSON is valid. Only
    for those are the fields read one by one, after the body has passed Spark's
    other JSON parser, which would also take single quotes and line breaks in strings.
    """
    mark = F.xxhash64(body).cast("string")
    pair = F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]'))
    elements = F.try_parse_json(pair)
    whole = F.try_variant_get(elements, "$[1]", "string") == mark
    outside = F.regexp_replace(body, _JSON_STRING, "")
    repeats_keys = elements.isNull() & (F.json_array_length(pair) == 2) & (F.get_json_object(pair, "$[1]") == mark) \
        & ~outside.rlike("[\"']")
    return F.when(whole, F.try_variant_get(elements, "$[0]", "variant")).when(
        repeats_keys, F.to_variant_object(F.from_json(body, _FIELDS)))


def reply_status(http_status: Column, parsed: Column) -> Column:
    return (
        F.when(http_status.isNull(), F.lit(CONNECTION_ERROR))
        .when(http_status != 200, F.lit(API_ERROR))
        .when(parsed.isNull(), F.lit(CONNECTION_ERROR))
        .otherwise(F.lit(OK))
    )


def _json_type(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def json_number(parsed: Column, path: str) -> Column:
    """The number at ``path`` as a double; NULL when absent or not a number."""
    return F.when(
        _json_type(parsed, path).rlike(_NUMERIC),
        F.try_variant_get(parsed, path, "double"),
    )


def json_text(parsed: Column, path: str) -> Column:
    """The string at ``path``; NULL when absent or not a string."""
    return F.when(
        _json_type(parsed, path) == F.lit("STRING"),
        F.try_variant_get(parsed, path, "string"),
    )


PARSED = "_reply"


def with_parsed_body(df, body: str = "body"):
    """``df`` with the reply body parsed once into the ``_reply`` column.

    Every field is read from that column; written inline, the parse would
    run again for each field, since expressions inside conditional branches
    are not shared.
    """
    return df.withColumn(PARSED, parsed_body(F.col(body)))


def reply_columns(http_status: Column, parsed: Column | None = None) -> list[Column]:
    """weather_status, temp, humidity and description of one reply, read
    from the parsed body column made by ``with_parsed_body``."""
    parsed = F.col(PARSED) if parsed is None else parsed
    status = reply_status(http_status, parsed)
    ok = status == F.lit(OK)
    return [
        status.alias("weather_status"),
        F.when(ok, json_number(parsed, "$.main.temp")).alias("temp"),
        F.when(ok, json_number(parsed, "$.main.humidity")).alias("humidity"),
        F.when(ok, json_text(parsed, "$.weather[0].description")).alias("description"),
    ]
