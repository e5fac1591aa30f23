"""Weather replies of every shape, live fetches through a fake client, and
advice through a fake model. The replies, prompts and failures here are made
up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import weather as W
from harvestry.operators import advisory, weather
from harvestry.functions.text import one_decimal_text, round_half_up, shortest_decimal_text

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 4, 25, 9, 0, tzinfo=UTC)

# Made-up service replies, one per shape the parser must handle.
REPLIES = [
    (20, 78, T0, 200, '{"main":{"temp":31.26,"humidity":70},"weather":[{"description":"haze"}]}'),
    (20, 79, T0, 200, '{"main":{"temp":31,"humidity":70},"weather":[]}'),
    (21, 78, T0, 401, '{"cod":401,"message":"key not accepted"}'),
    (21, 79, T0, 500, "upstream unavailable"),
    (22, 78, T0, None, None),
    (22, 79, T0, 200, "not json"),
    (23, 78, T0, 200, '{"weather":[{"description":"pluie légère"}]}'),
    (23, 79, T0, 200, '{"main":{"temp":"31","humidity":null},"weather":[{"description":5}]}'),
]


def _replies(spark):
    return spark.createDataFrame(REPLIES, schemas.WEATHER_REPLIES)


def test_reply_shapes(spark):
    got = {(r.grid_lat, r.grid_lon): (r.weather_status, r.temp, r.humidity, r.description)
           for r in weather.weather_fields(_replies(spark)).collect()}
    assert got[(20, 78)] == ("OK", 31.26, 70.0, "haze")
    assert got[(20, 79)] == ("OK", 31.0, 70.0, None)
    assert got[(21, 78)] == ("API Error", None, None, None)
    assert got[(21, 79)] == ("API Error", None, None, None)
    assert got[(22, 78)] == ("Connection Error", None, None, None)
    assert got[(22, 79)] == ("Connection Error", None, None, None)
    assert got[(23, 78)] == ("OK", None, None, "pluie légère")
    assert got[(23, 79)] == ("OK", None, None, None)


def test_asof_picks_latest_reply_not_after_time(spark):
    later = T0 + datetime.timedelta(hours=3)
    rows = REPLIES + [(20, 78, later, 500, "down")]
    df = spark.createDataFrame(rows, schemas.WEATHER_REPLIES)
    at_t0 = {(r.grid_lat, r.grid_lon): r.weather_status for r in weather.cell_weather_asof(df, T0).collect()}
    at_later = {(r.grid_lat, r.grid_lon): r for r in weather.cell_weather_asof(df, later).collect()}
    assert at_t0[(20, 78)] == "OK" and at_later[(20, 78)].weather_status == "API Error"
    before = {r.weather_status for r in weather.cell_weather_asof(df, T0 - datetime.timedelta(days=1)).collect()}
    assert before == {"Connection Error"}


def test_attach_keeps_every_row_once(spark):
    rows = spark.createDataFrame([(1, 20.5, 78.5), (2, 20.9, 78.1), (3, None, 78.0), (4, 40.0, 10.0)],
                                 "id int, lat double, lon double")
    cells = weather.cell_weather_asof(_replies(spark), T0)
    out = {r.id: r.weather_status for r in weather.attach_cell_weather(rows, cells).collect()}
    assert out == {1: "OK", 2: "OK", 3: "Connection Error", 4: "Connection Error"}


def test_metrics_round_half_up_and_default(spark):
    df = spark.createDataFrame([(20.45, None), (20.44, 70.0), (-0.05, float("nan"))], "t double, h double")
    got = df.select(round_half_up("t", 1).alias("t"), F.coalesce(round_half_up("h", 1), F.lit(0.0)).alias("h"),
                    one_decimal_text("t").alias("text")).collect()
    assert [(r.t, r.h, r.text) for r in got] == [(20.5, 0.0, "20.5"), (20.4, 70.0, "20.4"), (-0.1, 0.0, "-0.1")]


def test_shortest_decimal_text_reads_back(spark):
    values = [20.59, 18.589999999999996, 0.1 + 0.2, -76.96, 22.0, 1e-05, 123456.789, 5.670623817288346e-108,
              -2.5e-30, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(shortest_decimal_text("x")).collect()]
    assert texts[:7] == ["20.59", "18.589999999999996", "0.30000000000000004", "-76.96", "22", "0.00001",
                         "123456.789"]
    assert texts[7] == "0." + "0" * 107 + "5670623817288346"
    assert texts[8] == "-0." + "0" * 29 + "25" and texts[9] == "1" + "0" * 22
    assert all(float(t) == v for t, v in zip(texts, values))


def test_request_text_has_no_key(spark):
    df = spark.createDataFrame([(20.59, 78.96)], "lat double, lon double")
    got = weather.weather_request(df).collect()[0].request
    assert got == "weather?lat=20.59&lon=78.96&units=metric"


def _fake_client():
    # A made-up weather client: each 1-degree latitude band answers in a different way.
    def fetch(lat, lon):
        cell = int(lat)
        if cell == 20:
            return 200, '{"main":{"temp":31.26,"humidity":70},"weather":[{"description":"haze"}]}'
        if cell == 21:
            return 200, '{"main":{"temp":31,"humidity":70},"weather":[]}'
        if cell == 22:
            return 401, "rejected"
        if cell == 23:
            raise ConnectionError("unreachable")
        return 200, "not json"

    return fetch


def test_live_fetch_statuses(spark):
    locations = spark.createDataFrame([(20.5, 78.0), (21.5, 78.0), (22.5, 78.0), (23.5, 78.0), (24.5, 78.0)],
                                      "lat double, lon double")
    fetched = weather.reply_values(weather.fetch_live_weather(locations, _fake_client(), partitions=2))
    got = {r.lat: (r.weather_status, r.temp, r.humidity, r.description) for r in fetched.collect()}
    assert got == {20.5: ("OK", 31.26, 70.0, "haze"), 21.5: ("OK", 31.0, 70.0, None),
                   22.5: ("API Error", None, None, None), 23.5: ("Connection Error", None, None, None),
                   24.5: ("Connection Error", None, None, None)}
    no_key = weather.fetch_live_weather(locations, None).select("weather_status").distinct().collect()
    assert [r[0] for r in no_key] == [W.KEY_MISSING]


def _status(spark):
    # Status rows made up for the tests, with a NaN temperature, a NULL label and the -99 error code.
    ts = datetime.datetime(2026, 4, 25, 8, tzinfo=UTC)
    rows = [
        (1, 90, 40, 40, 20.45, 80.0, 6.04, 100.0, "rice", 0, "FARM_0", ts, ts, "India", 20.5, 78.5,
         datetime.date(2026, 4, 25)),
        (2, 90, 40, 40, float("nan"), 80.0, None, 100.0, None, 0, "FARM_0", ts, ts, "India", 22.5, 78.5,
         datetime.date(2026, 4, 25)),
        (3, 90, 40, 40, -99.0, 80.0, 7.0, 100.0, "maize", 1, "FARM_1", ts, ts, "India", 20.5, 79.5,
         datetime.date(2026, 4, 25)),
    ]
    return spark.createDataFrame(rows, schemas.SILVER)


def test_context_lines(spark):
    ctx = {r.label: r.context for r in advisory.advisory_context(_status(spark), _replies(spark), T0).collect()}
    assert ctx["rice"].split("\n") == [
        "Farm ID: FARM_0", "Crop: rice", "Region: India", "Latest reading temperature: 20.5°C",
        "Latest reading soil pH: 6.0", "Current temperature: 31.3°C", "Conditions: haze", "Humidity: 70.0%"]
    assert ctx[None].split("\n")[1:] == [
        "Crop: N/A", "Region: India", "Latest reading temperature: N/A°C", "Latest reading soil pH: N/A",
        "Current temperature: N/A°C", "Conditions: N/A", "Humidity: N/A%"]
    assert ctx["maize"].split("\n")[3] == "Latest reading temperature: -99.0°C"
    assert ctx["maize"].split("\n")[6] == "Conditions: N/A"


def test_prompt_starts_with_instruction(spark):
    prompts = advisory.advisory_prompt(advisory.advisory_context(_status(spark), _replies(spark), T0))
    texts = [r.prompt for r in prompts.collect()]
    assert all(t.startswith(advisory.INSTRUCTION + "\n") for t in texts)
    assert len(set(texts)) == 3


def _flaky_model():
    # A made-up model: it fails for the prompt about maize and echoes a short reply otherwise.
    def model(prompt):
        if "Crop: maize" in prompt:
            raise RuntimeError("model unavailable")
        return "advice for " + prompt.split("\n")[2]

    return model


def test_failed_call_fails_only_its_row(spark, scratch):
    out = advisory.farm_advisory(_status(spark), _replies(spark), _flaky_model(), f"{scratch}/advice", T0)
    rows = {r.label: r for r in out.collect()}
    assert len(rows) == 3
    assert rows["maize"].advice is None and "model unavailable" in rows["maize"].advice_error
    assert rows["rice"].advice == "advice for Crop: rice" and rows["rice"].advice_error is None


def test_smoke_unknown_farm_gives_no_rows(spark, scratch):
    out = advisory.advisory_smoke(_status(spark), _replies(spark), _flaky_model(), f"{scratch}/a", "FARM_999", T0)
    assert out.count() == 0
    default = advisory.advisory_smoke(_status(spark), _replies(spark), _flaky_model(), f"{scratch}/b", None, T0)
    assert {r.farm_id for r in default.collect()} == {"FARM_0"} and default.count() == 2


@pytest.mark.parametrize("entered, label, outcome, matches", [
    ("FARM_0", None, "matched", 2), ("FARM_0", " Rice ", "matched", 1), ("FARM_0", "cotton", "unknown_crop", 0),
    ("farm_0", None, "unknown_farm", 0), (" FARM_0 ", "rice", "unknown_farm", 0), (None, "rice", "no_farm", 0),
    ("FARM_0123", None, "unknown_farm", 0),
])
def test_request_matching(spark, entered, label, outcome, matches):
    requests = spark.createDataFrame([(7, entered, label, T0, "sms"), (7, entered, label, T0, "sms")],
                                     schemas.ADVICE_REQUESTS)
    report = advisory.request_match_report(requests, _status(spark)).collect()
    assert [(r.outcome, r.matches) for r in report] == [(outcome, matches)]
    assert advisory.farm_lookup(requests, _status(spark)).count() == matches


def test_requests_share_the_prompt_of_their_farm_and_crop(spark, scratch, monkeypatch):
    asked, ask = [], advisory.generate_advice
    monkeypatch.setattr(advisory, "generate_advice", lambda prompts, *rest: asked.append(prompts.count()) or ask(prompts, *rest))
    requests = spark.createDataFrame(
        [(i, "FARM_0", label, T0, "sms") for i, label in enumerate((None, "rice", " Rice ", "cotton", "rice", "rice"))]
        + [(1, "FARM_0", "rice", T0, "sms")], schemas.ADVICE_REQUESTS)
    out = advisory.request_advisory(requests, _status(spark), _replies(spark), _flaky_model(), f"{scratch}/advice", T0)
    got = [(r.request_id, r.label, r.advice) for r in out.orderBy("request_id", "label").collect()]
    assert got == [(0, None, "advice for Crop: N/A"), *[(i, "rice", "advice for Crop: rice") for i in (0, 1, 2, 4, 5)]]
    assert asked == [2]  # one prompt per farm and crop, however many requests there are
