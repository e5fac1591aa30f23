"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, so a file whose layout drifts is
caught at the scan instead of deep inside a job, and columns come back in the
declared order whatever order the files store them in.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct(ddl: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...'."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SAMPLES = struct(
    "N int, P int, K int, temperature double, humidity double, ph double, "
    "rainfall double, label string"
)

BRONZE_FROM_SAMPLES = struct(
    "N int, P int, K int, temperature double, humidity double, ph double, "
    "rainfall double, label string, multiplier_id bigint, farm_id string, "
    "timestamp timestamp"
)

READINGS = struct(
    "reading_id bigint, N int, P int, K int, temperature double, humidity double, "
    "ph double, rainfall double, label string, multiplier_id bigint, "
    "farm_id string, timestamp timestamp, sent_at timestamp"
)

CLEAN = struct(
    "reading_id bigint, n int, p int, k int, temperature double, humidity double, "
    "ph double, rainfall double, label string, multiplier_id bigint, "
    "farm_id string, timestamp timestamp, sent_at timestamp, region string, "
    "date date"
)

SILVER = struct(
    "reading_id bigint, n int, p int, k int, temperature double, humidity double, "
    "ph double, rainfall double, label string, multiplier_id bigint, "
    "farm_id string, timestamp timestamp, sent_at timestamp, region string, "
    "lat double, lon double, date date"
)

SILVER_FROM_SAMPLES = struct(
    "n int, p int, k int, temperature double, humidity double, ph double, "
    "rainfall double, label string, multiplier_id bigint, farm_id string, "
    "timestamp timestamp, region string, lat double, lon double, date date"
)

DAILY_STATS = struct(
    "farm_id string, region string, label string, date date, avg_temp double, "
    "avg_humidity double, avg_ph double, avg_n double, avg_p double, "
    "avg_k double, lat double, lon double"
)

DAILY_STATS_V1 = struct(
    "farm_id string, region string, label string, date date, avg_temp double, "
    "avg_humidity double, avg_ph double, lat double, lon double"
)

WEATHER_REPLIES = struct(
    "grid_lat int, grid_lon int, fetched_at timestamp, http_status int, body string"
)

WEATHER_FIELDS = struct(
    "grid_lat int, grid_lon int, fetched_at timestamp, weather_status string, "
    "temp double, humidity double, description string"
)

ADVICE_REQUESTS = struct(
    "request_id bigint, farm_id string, label string, requested_at timestamp, "
    "channel string"
)

QUARANTINE = struct(
    "reading_id bigint, N int, P int, K int, temperature double, humidity double, "
    "ph double, rainfall double, label string, multiplier_id bigint, "
    "farm_id string, timestamp timestamp, sent_at timestamp, reason string"
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
