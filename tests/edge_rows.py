"""Hand-written readings, made up for the tests, that exercise the cleaning
and gold rules: NULLs, NaN, both pH bounds, a tie, midnight, untidy labels and
a NULL label."""

from datetime import datetime, timezone

from harvestry import schemas


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NAN = float("nan")

# reading_id, N, P, K, temperature, humidity, ph, label, farm_id, timestamp, lat, lon
EDGE = [
    (1, 90, 40, 40, 20.0, 80.0, 6.0, " Rice ", "FARM_0", "2026-04-15 08:00:00", 19.0, 80.0),
    (2, 70, 50, 30, 24.0, 84.0, 7.0, "rice", "FARM_0", "2026-04-15 23:59:59", 21.0, 77.0),
    (3, 60, 45, 35, 26.0, None, 0.0, "RICE", "FARM_0", "2026-04-16 00:00:00", 20.0, 78.0),
    (4, 80, 55, 20, 30.0, 60.0, 14.0, "maize", "FARM_0", "2026-04-15 12:00:00", 20.5, 79.0),
    (5, 82, 57, 22, 32.0, 62.0, 6.0, "maize", "FARM_0", "2026-04-15 12:00:00", 20.0, 79.5),
    (6, 20, 130, 200, 18.0, 90.0, 5.5, "apple", "FARM_10", "2026-04-15 09:00:00", 22.0, 80.5),
    (7, None, 40, 40, 20.0, 80.0, 6.0, "rice", "FARM_0", "2026-04-17 08:00:00", 19.0, 80.0),
    (8, 90, 40, 40, 20.0, 80.0, None, "rice", "FARM_0", "2026-04-17 08:00:00", 19.0, 80.0),
    (9, 90, 40, 40, 20.0, 80.0, NAN, "rice", "FARM_0", "2026-04-17 08:00:00", 19.0, 80.0),
    (10, 90, 40, 40, 20.0, 80.0, 14.01, "rice", "FARM_0", "2026-04-17 08:00:00", 19.0, 80.0),
    (11, 90, 40, 40, 20.0, 80.0, -0.01, "rice", "FARM_0", "2026-04-17 08:00:00", 19.0, 80.0),
    (12, 10, 10, 10, 25.0, 50.0, 6.5, None, "FARM_2", "2026-04-15 10:00:00", 20.5, 78.0),
]


def readings(spark):
    rows = []
    for rid, n, p, k, t, h, ph, label, farm, ts, _, _ in EDGE:
        stamp = _ts(ts)
        rows.append((rid, n, p, k, t, h, ph, 100.0, label, int(farm.split("_")[1]), farm, stamp, stamp))
    return spark.createDataFrame(rows, schemas.READINGS)


def coordinates(spark):
    return spark.createDataFrame([(r[0], r[10], r[11]) for r in EDGE], "reading_id bigint, lat double, lon double")
