"""A reply counts as OK exactly when its whole body is JSON; the bodies are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from harvestry.functions import weather

BODIES = [
    None, "", "  ", "null", "true", "tru", "12", "01", '"x"', "1,2", '{"main":{"temp":21}}', '{"main":{"temp":21}', '{"main":{"temp":21}}] junk',
    '{"main":{"temp":21}} junk', '{"main":{"temp":21}}{}', '{"main":{"temp":21,"temp":22}}', '{"main":{"temp":21},"main":{"temp":"9"}}',
    '{"main":{"temp":21,"temp":22}} junk', '{"main":{"temp":1,"temp":2},\'a\':1}', "{'main':{'temp':1,'temp':2}}", '{"a":1,"a":"\n"}',
    '{"a":"it\'s","a":"x\\"y\'","main":{"humidity":7}}', '[{"main":{"temp":1}}]', '{"main":"x","weather":[{"description":"d"}]}',
    '{"main":{"temp":5},"x":{"q":1,"q":2},"weather":[{"description":"e","description":"f"}]}', '{"main":{"temp":5},"weather":[]}',
    '{"main":null,"weather":["s",{"description":"k"}]}', '{"weather":[{"description":5}],"main":{"temp":true,"humidity":1.5}}',
]


def expected(body):
    try:
        reply = json.loads(body)
    except (TypeError, ValueError):
        return "Connection Error", None, None, None
    at = lambda value, kind, key: value[key] if isinstance(value, kind) and (value and (kind is list or key in value)) else None
    number = lambda v: float(v) if type(v) in (int, float) else None
    main, first = at(reply, dict, "main"), at(at(reply, dict, "weather"), list, 0)
    text = at(first, dict, "description")
    return "OK", number(at(main, dict, "temp")), number(at(main, dict, "humidity")), text if isinstance(text, str) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bodies_are_read_as_a_json_library_reads_them(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
        read = weather.with_parsed_body(rows).select("i", *weather.reply_columns(F.lit(200))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert {BODIES[r.i]: tuple(r)[1:] for r in read} == {b: expected(b) for b in BODIES}
